"""Exact join of near-equal documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of distinct five-word shingles share at least 80 %
of their union.  One minus that similarity is a metric, which the join uses:

1. Documents with equal sets are one point.
2. Points that can have no partner leave.  Of each set the lowest 40 % of the
   hashes are compared; linked points share a known part of these, so a point
   most of whose shingles stand nowhere else is alone.
3. The points left are dealt to regions.  Partners share one of their rarest shared shingles, and each
   shingle leads to one pivot, the lowest point that has it; a point is copied to the regions of all its pivots.
4. A region that is still large is dealt anew by whole sets, which parts points that are close but not linked.
5. In each region pivots create Voronoi cells.  A point near a border, by the triangle
   inequality, is also seen by the cells it may have partners in, and each cell is joined the
   same way until it is small.  Points that are already connected are not compared again.

A region larger than a block is joined block against block, so no task holds an
unbounded one.  Every step is exact but for equal 64-bit hashes of different text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .storage import documents, may_be_in, write_once
from .words import byte_slices, mix, word_bounds, word_hashes

WORDS = 5
#: Least similarity in percent.
MIN_PERCENT = 80
#: Share of each set's lowest hashes that is compared to find points without partners.
SAMPLE = 0.4
#: Documents whose samples a task holds at a time.
ROWS_PER_BATCH = 3000
#: Points of a group that one task takes on each side.
BLOCK = 4000
NO_ID = np.iinfo(np.int64).min


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z folded; empty without words."""
    factors = [np.uint64(f) for f in (3, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]
    for _, _, data, offsets in byte_slices(texts):
        starts, ends, at = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, lower=True)
        full = max(0, len(words) - WORDS + 1)
        hashes = np.zeros(full, np.uint64)
        for k, factor in enumerate(factors):
            hashes += words[k:k + full] * factor
        hashes = mix(hashes)
        for first, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if end - first >= WORDS:
                found = np.sort(hashes[first:end - WORDS + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif end > first:  # the whole sequence is one shingle
                n = np.uint64(end - first)
                yield mix(np.array([(words[first:end] * np.array(factors[:end - first])).sum() + n]))
            else:
                yield np.zeros(0, np.uint64)


def set_key(hashes: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty set."""
    return int(mix(mix(hashes + np.uint64(len(hashes))).sum(keepdims=True)).view(np.int64)[0]) if len(hashes) else 0


def _sample_size(n: int, sample: float = SAMPLE) -> int:
    return ceil(sample * n)


def _least_common(size: Column, percent: int, sample: float = SAMPLE) -> Column:
    """How many sampled hashes a set of ``size`` shares with a partner, at least.

    Either set lacks at most (100 - percent) % of the other, so the shorter of the two
    samples keeps the rest, and a partner has at least ``percent`` % of the size.
    """
    share = percent / 100 if sample == 1 else (sample - (100 - percent) / 100) * percent / 100
    return F.greatest(F.lit(1), F.floor(F.lit(share) * size - 1e-9)).cast("int")


def _samples(parts: int):
    """Task: ids, sizes and keys of all texts, and the sampled hashes dealt out by range.

    A hash that several sets of a batch share is sent once, without its owners, and
    counted here for them; so a passage on every page adds one entry per batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_PER_BATCH) for b in batches for i in range(0, len(b), ROWS_PER_BATCH)):
            ids = batch["id"].cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            keys, sizes, sampled, owners, seen = [], [], [], [], set()
            for found in shingle_sets(batch["text"]):
                key = set_key(found)
                keys.append(key)
                sizes.append(len(found))
                if key and key not in seen:
                    seen.add(key)
                    sampled.append(found[:_sample_size(len(found))].copy())
                    owners.append(key)
            keys, sizes = np.array(keys, np.int64), np.array(sizes, np.int64)
            rows = [(parts + int(ids[0] % parts) if len(ids) else parts, ids.tobytes(), keys.tobytes(), sizes.tobytes())]
            if sampled:
                own = np.repeat(np.array(owners, np.int64), [len(s) for s in sampled])
                hashes = np.concatenate(sampled)
                order = np.argsort(hashes)
                hashes, own = hashes[order], own[order]
                first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
                alone = first & np.concatenate([first[1:], [True]])
                shared, counts = np.unique(own[~alone], return_counts=True)
                rows.append((2 * parts + int(ids[0] % parts), shared.tobytes(), counts.astype(np.int64).tobytes(), b""))
                hashes, own = hashes[first], np.where(alone, own, 0)[first]
                cuts = np.searchsorted(hashes, (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64))
                for part, (h, o) in enumerate(zip(np.split(hashes, cuts), np.split(own, cuts), strict=True)):
                    if len(h):
                        rows.append((part, h.tobytes(), o.tobytes(), b""))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], list("pabc"))
    return run


def _shared_counts(parts: int):
    """Task: per set key, how many of its hashes in this range stand in another set too."""
    columns = ["id", "key", "size", "shared"]

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        part = int(frame["p"].iloc[0])
        a, b, c = (np.frombuffer(b"".join(frame[x]), np.int64) for x in "abc")
        if part >= 2 * parts:
            return pd.DataFrame({"id": NO_ID, "key": a, "size": -1, "shared": b}, columns=columns)
        if part >= parts:
            return pd.DataFrame({"id": a, "key": b, "size": c, "shared": 0}, columns=columns)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        fresh = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])  # a set sent by several batches
        a, b = a[fresh], b[fresh]
        again = a[1:] == a[:-1]
        elsewhere = np.concatenate([again, [False]]) | np.concatenate([[False], again])
        keys, counts = np.unique(b[elsewhere & (b != 0)], return_counts=True)
        return pd.DataFrame({"id": NO_ID, "key": keys, "size": -1, "shared": counts}, columns=columns)
    return run


class Region:
    """Sets of one group, with the links found so far as a forest over them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.size = np.array([len(s) for s in sets])
        self.sets = np.split(flat, np.cumsum(self.size)[:-1])
        self.mark = np.zeros(int(flat.max()) + 1, np.int32)
        self.percent, self.reach = percent, 1 - percent / 100
        self.root = np.arange(len(sets))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def roots(self, members: np.ndarray) -> np.ndarray:
        top = self.root[members]
        while (self.root[top] != top).any():
            top = self.root[top]
        self.root[members] = top
        return top

    def compare(self, i: int, members: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distances from ``i`` to ``members``, whose sets are ``flat``; linked ones are joined to it."""
        self.mark[self.sets[i]] = 1
        both = np.add.reduceat(self.mark[flat], starts)
        self.mark[self.sets[i]] = 0
        union = self.size[members] + self.size[i] - both
        for j in np.unique(self.roots(members[100 * both >= self.percent * union])).tolist():
            a, b = self.find(i), self.find(j)
            self.root[max(a, b)] = min(a, b)
        return 1 - both / union

    def join(self, core: np.ndarray, border: np.ndarray, pivots: int = 8, small: int = 48) -> None:
        """Link ``core`` with itself and with ``border`` (whose points are not joined with each other)."""
        work = [(core, border)]
        while work:
            core, border = work.pop()
            members = np.concatenate([core, border])
            if not len(core) or len(members) < 2 or len(np.unique(self.roots(members))) == 1:
                continue
            flat = np.concatenate([self.sets[m] for m in members])
            starts = np.concatenate([[0], np.cumsum(self.size[members])[:-1]])
            if len(core) <= small:
                for i in core.tolist():
                    if (self.roots(members) != self.find(i)).any():
                        self.compare(i, members, flat, starts)
                continue
            chosen = core[np.linspace(0, len(core) - 1, pivots).astype(int)]
            far = np.stack([self.compare(i, members, flat, starts) for i in chosen.tolist()])
            nearest = far.min(0)
            # points far from every pivot form a region of their own
            home = np.where(nearest <= 1 - 1.5 * self.reach, far.argmin(0), pivots)
            home[len(core):] = pivots + 1
            finished = np.isin(members, chosen)
            for region in range(pivots + 1):
                own = home == region
                if region < pivots:
                    seen = far[region] <= np.minimum(nearest + 2 * self.reach, 1 - 0.5 * self.reach) + 1e-9
                else:
                    seen = nearest >= 1 - 2.5 * self.reach - 1e-9
                work.append((members[own & ~finished], members[seen & (home > region) & ~finished]))


def _join_blocks(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("key").sort_values("key", ignore_index=True)
        region = Region([np.frombuffer(h, np.uint64) for h in frame["hashes"]], percent)
        side = frame["side"].to_numpy()
        first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        region.join(first, second)
        top = region.roots(np.arange(len(frame)))
        keys = frame["key"].to_numpy()
        linked = top != np.arange(len(frame))
        return pd.DataFrame({"a": keys[linked], "b": keys[top[linked]]})
    return run


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    ``doc_id`` is a whole number.  A text without words (empty, blank or NULL) has no
    shingles and links with nothing.  Repeated rows have equal sets and so one component; a NULL id counts
    as greater than others.
    """
    spark = docs.sparkSession
    parts = max(256, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    counted = write_once(rows.mapInArrow(_samples(parts), "p int, a binary, b binary, c binary").groupBy("p").applyInPandas(
        _shared_counts(parts), "id long, key long, size long, shared long"), "shingle-counts")
    points = counted.where("size >= 0").select(F.nullif("id", F.lit(NO_ID)).alias("id"), "key", "size")

    # 2. points that may have a partner
    sets = counted.where("key <> 0").groupBy("key").agg(
        F.max("size").alias("size"), F.sum("shared").alias("shared"),
        F.min(F.when(F.col("size") >= 0, F.nullif("id", F.lit(NO_ID)))).alias("id"))
    open_points = write_once(sets.where(F.col("shared") >= _least_common(F.col("size"), percent)).select("id", "key"), "open-points")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            found = [(set_key(s), s.tobytes()) for s in shingle_sets(batch["text"])]
            keys, hashes = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(hashes, pa.binary())], ["key", "hashes"])

    # few texts that are not asked for come too, and have no region below; one without an id is found by its set alone
    chosen = may_be_in(rows, "id", open_points.where("id is not null")).unionByName(rows.where("id is null"))
    points_left = write_once(chosen.select("text").mapInArrow(fetch, "key long, hashes binary"), "open-sets")
    return _label(points, _connect(points_left, percent)).withColumnRenamed("id", doc_id)


def _regions(points: DataFrame, percent: int, sample: float) -> DataFrame:
    """``key`` and ``region`` of all points that share one of their rarest hashes with another."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            sets = [np.frombuffer(h, np.int64) for h in part["hashes"].to_pylist()]
            taken = [s[:_sample_size(len(s), sample)] for s in sets]
            counts = [len(t) for t in taken]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(part["key"].to_numpy(), counts)), pa.array(np.repeat([len(s) for s in sets], counts), pa.int32()),
                pa.array(np.concatenate(taken))], ["key", "size", "hash"])

    entries = points.mapInArrow(sampled, "key long, size int, hash long")
    hashes = entries.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("pivot")).where("n > 1")
    listed = entries.join(hashes, "hash").groupBy("key", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "hash", "pivot"))).alias("rare"))
    # a partner lacks too few to lack all of these; hashes that stand nowhere else are rarer still, and were left out
    kept = F.slice("rare", F.lit(1), F.greatest(F.lit(0), F.size("rare") - _least_common(F.col("size"), percent, sample) + 1).cast("int"))
    dealt = listed.select("key", F.explode(F.array_distinct(F.transform(kept, lambda r: r["pivot"]))).alias("region"))
    return write_once(dealt, "regions")


def _sized(regions: DataFrame) -> DataFrame:
    return regions.groupBy("region").agg(F.count(F.lit(1)).alias("points")).where("points > 1")


def _connect(points: DataFrame, percent: int) -> DataFrame:
    """Components of the points ``key`` with their sets ``hashes``."""
    regions = _regions(points, percent, SAMPLE)
    large = _sized(regions).where(F.col("points") > BLOCK)
    crowded = regions.join(large, "region", "left_semi").select("key").distinct()
    if not crowded.isEmpty():
        within = _regions(points.join(crowded, "key", "left_semi"), percent, 1)
        regions = regions.join(large, "region", "left_anti").unionByName(within.withColumn("region", F.bitwise_not("region")))

    placed = (points.join(regions, "key").join(_sized(regions), "region")
              .withColumn("blocks", F.ceil(F.col("points") / BLOCK).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    work = placed.select("region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         (F.col("own") > F.col("other")).cast("int").alias("side"), "key", "hashes")
    links = write_once(work.groupBy("region", "i", "j").applyInPandas(_join_blocks(percent), "a long, b long"), "set-links")
    return components(links)


def _label(points: DataFrame, joined: DataFrame) -> DataFrame:
    """Each document's component: the smallest id among all documents of all its linked sets."""
    sets = points.where("key <> 0").groupBy("key").agg(F.min("id").alias("least"))
    named = sets.join(joined.withColumnRenamed("id", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    least = named.groupBy("group").agg(F.min("least").alias("component_id"))
    labels = write_once(named.join(least, "group").select("key", "component_id"), "set-components")
    return points.join(labels, "key", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents."""
    return similar_documents(documents(spark, data_dir))
