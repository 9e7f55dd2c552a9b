"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the ascending array of the ``SIZE`` smallest distinct 48-bit hashes of all
five-word shingles; a text with fewer words is one shingle, a text without words has an
empty sketch.  Sketches of parts merge into the sketch of the whole, and two of them tell
how much of their texts' shingles is shared.  Estimates are exact while both sketches hold
every shingle, and else err by about ``sqrt(r * (1 - r) / SIZE)`` at a resemblance ``r``.

Everything is a column expression, so it runs where the rows are, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import words

WORDS = 5
SIZE = 256
#: Hashes are whole numbers below this.
HASHES = 1 << 48


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lowest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SIZE) -> Column:
    """The sketch of a text; NULL counts as empty, and no part of a long text is left out."""
    def shingles(w: Column) -> Column:
        several = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.lit(0))),
                              lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(WORDS))))
        return F.when(F.size(w) >= WORDS, several).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(
            F.array().cast("array<long>"))

    hashes = _once(F.transform(words(text), lambda w: F.xxhash64(w)), shingles)
    # the 48 upper bits, moved up so that none is negative, keep the order
    return F.transform(_lowest(hashes, size), lambda h: F.shiftright(h, 16) + F.lit(HASHES // 2))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return _lowest(F.concat(a, b), size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """About how many distinct shingles the sketched text has; exact below ``size``."""
    last = F.element_at(a, size)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * F.lit(float(HASHES)) / (last + 1))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """About which share of all shingles of two texts stands in both, 0 to 1; 1 for two empty sketches."""
    def share(lowest: Column) -> Column:
        both = F.size(F.array_intersect(F.array_intersect(lowest, a), b))
        return F.when(F.size(lowest) == 0, F.lit(1.0)).otherwise(both / F.size(lowest))

    return _once(merged(a, b, size), share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """About which share of the first text's shingles stands in the second, 0 to 1; 1 if the first has none."""
    whole = distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, size) * whole / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as text: its hashes in base 64, 8 characters each."""
    digits = F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 12, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")


def from_text(fingerprint: Column) -> Column:
    """The sketch that ``as_text`` wrote."""
    digits = F.hex(F.unbase64(fingerprint))
    starts = F.when(F.length(digits) > 0, F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)), F.lit(12)))
    hashes = F.transform(starts, lambda at: F.conv(F.substring(digits, at, F.lit(12)), 16, 10).cast("long"))
    return F.coalesce(hashes, F.array().cast("array<long>"))


def merge_groups(sketches: DataFrame, column: str, *keys: str, size: int = SIZE) -> DataFrame:
    """One sketch per group of ``keys``, such as a source or a crawl, from those of its documents.

    Equal hashes are dropped and the lowest kept before rows of a group meet, so a group
    of any number of documents brings a few thousand numbers to its task.
    """
    hashes = sketches.select(*keys, F.explode(column).alias("_hash")).distinct()
    order = Window.partitionBy(*keys).orderBy("_hash")
    lowest = hashes.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size)
    found = lowest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))
    everyone = sketches.select(*keys).distinct()
    same = [everyone[k].eqNullSafe(found[k]) for k in keys]
    return everyone.join(found, same, "left").select(
        *(everyone[k] for k in keys), F.coalesce(found[column], F.array().cast("array<long>")).alias(column))
