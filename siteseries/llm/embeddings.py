"""Near-duplicate embeddings by collision-counting projections.

Vectors are projected on many random lines.  On each line the other vectors are
sorted, and those within a window centred on the query vector collide with it.  Close
vectors collide on most lines, others on few, so only pairs with enough collisions
are checked by their true cosine.  Window and count follow from the similarity asked for and
the share of links that may be missed.

Vectors are compared within their label, and of a large label only those that lie near each
other.  A section is named by the line, of as many random lines as sections are wanted,
on which a vector projects furthest.  A vector is a guest in every other section whose line
comes within a window of that; two linked vectors then share a section but for a chance of about
1 in 10,000 at the least cosine, and less above it.  The more vectors, the smaller the share of
pairs that meet.  A section of any size is dealt to blocks, and each pair of blocks is a task of its
own.  Tasks give link counts and one link per vector to the smallest of its group, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .storage import write_once

MIN_COSINE = 0.93
LINES = 32
#: Half the window's width, in units of the distance between two vectors at the least cosine.
WINDOW = 2.0
#: Chance that a pair at the least cosine has too few collisions.
MISS = 1e-6
#: Vectors of a block, and of a section on average.
BLOCK = 2048
#: How far a guest's projection may lie below its furthest one, in units of the same distance.
GUEST_WINDOW = 3.0
#: Lines that part a label at once; a label that needs more sections is parted again by new lines.
SECTION_LINES = 1024


def least_collisions(lines: int = LINES, window: float = WINDOW, miss: float = MISS) -> int:
    """The greatest count that a pair at the least cosine reaches but for the chance ``miss``."""
    p, below = erf(window / sqrt(2)), 0.0
    for count in range(lines + 1):
        below += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if below > miss:
            return count
    return lines


def _directions(size: int, lines: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, lines))


def linked_pairs(left: np.ndarray, right: np.ndarray, min_cosine: float, lines: int = LINES) -> Iterator[tuple]:
    """Index arrays of linked pairs between two blocks of unit vectors, some rows at a time."""
    directions = _directions(left.shape[1], lines)
    reach = WINDOW * sqrt(2 - 2 * min_cosine) + 1e-9
    a, b = left @ directions, right @ directions
    needed = least_collisions(lines)
    ranks, windows = [], []
    for line in range(lines):
        order = np.argsort(b[:, line])
        rank = np.empty(len(b), np.int32)
        rank[order] = np.arange(len(b))
        ranks.append(rank)
        windows.append(np.searchsorted(b[order, line], np.stack([a[:, line] - reach, a[:, line] + reach])).astype(np.int32))
    for first in range(0, len(a), 256):
        hits = np.zeros((len(a[first:first + 256]), len(b)), np.int8)
        for rank, (low, high) in zip(ranks, windows, strict=True):
            low, high = low[first:first + 256, None], high[first:first + 256, None]
            hits += (rank >= low) & (rank < high)
        i, j = np.nonzero(hits >= needed)
        for at in range(0, len(i), 100_000):
            x, y = i[at:at + 100_000] + first, j[at:at + 100_000]
            good = np.einsum("ij,ij->i", left[x], right[y]) >= min_cosine
            yield x[good], y[good]


def _links_of_blocks(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Link counts and group links of one pair of blocks (or of a block with itself).

    A pair that also meets in the guest's own section is counted in the section of the lower number.
    """
    rows = rows.sort_values("id", ignore_index=True)
    vectors = np.stack([np.asarray(v, float) for v in rows["vector"]])
    own = rows["side"].to_numpy()
    sides = [np.flatnonzero(own == 0), np.flatnonzero(own == 1)]
    alone = rows["block"].iloc[0] == rows["other"].iloc[0]
    if alone:
        sides[1] = sides[0]
    home, section = rows["home"].to_numpy(), rows["section"].iloc[0]
    visits = pd.MultiIndex.from_arrays([np.repeat(np.arange(len(rows)), rows["near"].map(len)), np.concatenate(rows["near"])])
    copies, links, root = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for x, y in linked_pairs(vectors[sides[0]], vectors[sides[1]], min_cosine):
        x, y = sides[0][x], sides[1][y]
        if alone:
            x, y = x[x != y], y[x != y]
        elif (home[y] < section).any():
            once = (home[y] >= section) | ~pd.MultiIndex.from_arrays([x, home[y]]).isin(visits)
            x, y = x[once], y[once]
        np.add.at(links, x, copies[y])
        if not alone:
            np.add.at(links, y, copies[x])
        fresh = root[x] != root[y]
        for i, j in zip(x[fresh].tolist(), y[fresh].tolist(), strict=True):
            i, j = find(i), find(j)
            root[max(i, j)] = min(i, j)
    ids = rows["id"].to_numpy()
    found = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[[find(i) for i in found]]})


def sections(vectors: np.ndarray, lines: int, levels: int, min_cosine: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each vector's own section, and all sections that it visits (its own included)."""
    reach = GUEST_WINDOW * sqrt(2 - 2 * min_cosine)
    home, near = np.zeros(len(vectors), np.int64), [np.zeros(1, np.int64)] * len(vectors)
    for level in range(levels if lines > 1 else 0):
        along = vectors @ np.random.default_rng([11, level]).standard_normal((lines, vectors.shape[1])).T
        home = home * lines + along.argmax(axis=1)
        close = along >= along.max(axis=1, keepdims=True) - reach
        near = [np.add.outer(n * lines, np.flatnonzero(c)).ravel() for n, c in zip(near, close, strict=True)]
    return home, near


def in_sections(distinct: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The vectors with ``home``, their section, and ``near``, all sections that they visit."""
    sizes = write_once(distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("wanted")), "label-sizes")
    levels = max(1, ceil(log(sizes.agg(F.max("wanted")).first()[0] or 1) / log(SECTION_LINES)))
    lines = F.ceil(F.round(F.pow("wanted", F.lit(1 / levels)), 6)).cast("int")

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for vectors, counts in batches:
            home, near = np.zeros(len(vectors), np.int64), np.empty(len(vectors), object)
            for (_, count), at in vectors.groupby([vectors.map(len), counts]).indices.items():
                home[at], visited = sections(np.stack(vectors.iloc[at].to_numpy()), count, levels, min_cosine)
                for i, numbers in zip(at, visited, strict=True):
                    near[i] = numbers
            yield pd.DataFrame({"home": home, "near": near})

    placed = F.pandas_udf(place, "home long, near array<long>")("vector", lines)
    return distinct.join(sizes, ["label", "size"]).withColumn("placed", placed).select(*distinct.columns, "placed.*")


def in_blocks(placed: DataFrame) -> DataFrame:
    """One row per vector and comparison that it takes part in: ``section``, ``block``, ``other`` and ``side``.

    Members of a section are dealt by hash to blocks of about BLOCK vectors, residents to the first
    blocks and guests to those after.  Resident blocks are compared with themselves and all
    others, guests only with residents.
    """
    key = ["label", "size", "section"]
    members = placed.withColumn("section", F.explode("near")).withColumn("guest", F.col("section") != F.col("home"))
    counts = members.groupBy(*key).agg(F.ceil(F.count_if(~F.col("guest")) / BLOCK).alias("own"),
                                       F.ceil(F.count_if("guest") / BLOCK).alias("visiting")).where("own > 0")
    dealt = F.xxhash64("vector")
    at = F.when(F.col("guest"), F.col("own") + F.pmod(dealt, "visiting")).otherwise(F.pmod(dealt, "own"))
    last = F.when(F.col("guest"), F.col("own")).otherwise(F.col("own") + F.col("visiting")) - 1
    return (members.join(counts, key).withColumn("at", at).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select(*key, F.least("at", "with").alias("block"), F.greatest("at", "with").alias("other"),
                    (F.col("with") < F.col("at")).cast("int").alias("side"), "id", "copies", "vector", "home",
                    F.when(F.col("guest"), F.array().cast("array<long>")).otherwise(F.col("near")).alias("near")))


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, vec_id: str = "vec_id",
                    embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.

    Vectors link when their labels are equal and not NULL, their lengths are equal and
    their cosine is at least ``min_cosine``.  A vector that is NULL, zero, or holds NULL
    or non-finite numbers links with nothing.  Equal vectors are compared once and counted each.
    """
    values = F.transform(F.col(embedding), lambda x: x.cast("double"))
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), values.alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("norm", F.when(fit, norm))
    usable = F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    unit = F.when(usable, F.transform("vector", lambda x: x / F.col("norm")))
    rows = write_once(rows.select("id", "label", unit.alias("vector")), "vectors")

    distinct = write_once(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn("size", F.size("vector")), "distinct-vectors")
    work = in_blocks(write_once(in_sections(distinct, min_cosine), "placed-vectors"))
    kind = dict(rows.dtypes)["id"]
    found = write_once(work.groupBy("label", "size", "section", "block", "other").applyInPandas(
        lambda frame: _links_of_blocks(frame, min_cosine), f"id {kind}, links long, root {kind}"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    members = (distinct.select("id", "label", "vector", "copies").join(counts, "id", "left").join(groups, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = rows.join(members, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return linked.select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings."""
    return near_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
