"""Correlation of every site's series with every zone's.

Joining both on the hour and grouping by pair keeps the sums of every pair in every task, and
those grow with sites times zones.  Here sites and zones are cut into blocks.  One block of each
for one year is a group of its own, as matrices of hours by series, so its memory depends on neither
number; the sums of all its pairs are matrix products.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sites or zones of a block.
BLOCK = 128
#: Share of its squares below which a pair's spread is computed from its own rows, as the products round it off.
SMALL_SPREAD = 1e-9

#: Of the pairs of a site's value ``x`` and a zone's value ``y``.
SUMS = ["n", "mean_x", "mean_y", "spread_x", "spread_y", "product", "low_x", "high_x", "low_y", "high_y"]
PAIR_SCHEMA = pa.schema([("labels", pa.int32()), ("zone", pa.string()), *[(s, pa.float64()) for s in SUMS]])


class _Block:
    """A block's values by series and hour, and per hour and series their number, sum and sum of squares."""

    def __init__(self, table: pa.Table, hours: np.ndarray):
        lists = table["series"].combine_chunks()
        keys, values = lists.flatten().flatten()
        hour = np.repeat(np.searchsorted(hours, _hours(table)), lists.value_lengths().to_numpy())
        encoded = keys.dictionary_encode(null_encoding="encode")
        series = encoded.indices.to_numpy()
        order = np.lexsort((hour, series))
        self.keys, series = encoded.dictionary, series[order]
        self.hour, self.value = hour[order], values.to_numpy(zero_copy_only=False)[order]
        self.starts = np.searchsorted(series, np.arange(len(self.keys) + 1))
        finite = np.isfinite(self.value)
        known = np.where(finite, self.value, 0.0)
        self.centre = np.bincount(series, known) / np.maximum(np.bincount(series, finite), 1)
        self.whole = np.bincount(series, ~finite) == 0
        self.low, self.high = (f.reduceat(known, self.starts[:-1]) for f in (np.minimum, np.maximum))
        known = np.where(finite, known - self.centre[series], 0.0)
        shape = len(hours), len(self.keys)
        cell = self.hour * shape[1] + series
        self.count, self.sum, self.squares = (
            np.bincount(cell, weights, shape[0] * shape[1]).reshape(shape) for weights in (np.ones(len(cell)), known, known * known))

    def rows(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        return self.hour[self.starts[i]:self.starts[i + 1]], self.value[self.starts[i]:self.starts[i + 1]]


def _hours(table: pa.Table) -> np.ndarray:
    return table["time"].cast(pa.int64()).to_numpy()


def _sums_of_pair(x: _Block, i: int, y: _Block, j: int) -> list[float]:
    """``SUMS`` of one pair from its own rows; an hour's rows of one series pair with all of the other's."""
    (at_x, xs), (at_y, ys) = x.rows(i), y.rows(j)
    times_x, times_y = y.count[at_x, j], x.count[at_y, i]
    at_x, xs, times_x = (a[times_x > 0] for a in (at_x, xs, times_x))
    at_y, ys, times_y = (a[times_y > 0] for a in (at_y, ys, times_y))
    n = times_x.sum()
    mean_x, mean_y = xs @ times_x / n, ys @ times_y / n
    dx, dy = xs - mean_x, ys - mean_y
    product = np.bincount(at_x, dx, len(x.count)) @ np.bincount(at_y, dy, len(x.count))
    # NaN is the highest value, as in Spark
    return [n, mean_x, mean_y, dx * dx @ times_x, dy * dy @ times_y, product, np.fmin.reduce(xs), xs.max(), np.fmin.reduce(ys), ys.max()]


def _sums_of_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
    """One row per site and zone that share an hour, with their ``SUMS``."""
    hours = np.intersect1d(_hours(left), _hours(right))
    if not len(hours):
        return PAIR_SCHEMA.empty_table()
    x, y = (_Block(t.filter(pa.array(np.isin(_hours(t), hours))), hours) for t in (left, right))
    with np.errstate(all="ignore"):
        n = x.count.T @ y.count
        sum_x, sum_y = x.sum.T @ y.count, x.count.T @ y.sum
        squares_x, squares_y = x.squares.T @ y.count, x.count.T @ y.squares
        mean_x, mean_y = sum_x / n, sum_y / n
        spread_x, spread_y = squares_x - sum_x * mean_x, squares_y - sum_y * mean_y
        sums = np.stack(np.broadcast_arrays(
            n, mean_x + x.centre[:, None], mean_y + y.centre, spread_x, spread_y, x.sum.T @ y.sum - sum_x * mean_y,
            x.low[:, None], x.high[:, None], y.low, y.high))
        exact = ~((spread_x > SMALL_SPREAD * squares_x) & (spread_y > SMALL_SPREAD * squares_y) & x.whole[:, None] & y.whole)
        for i, j in np.argwhere(exact & (n > 0)):
            sums[:, i, j] = _sums_of_pair(x, i, y, j)
    i, j = np.nonzero(n)
    return pa.Table.from_arrays([x.keys.take(pa.array(i)), y.keys.take(pa.array(j)), *sums[:, i, j]], schema=PAIR_SCHEMA)


def _total(parts: Column, term) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda total, p: total + term(p))


def blocks_for(series: int) -> int:
    """Number of blocks that ``series`` series take."""
    return max(1, ceil(series / BLOCK))


def site_blocks(aligned: DataFrame, measure: str, blocks: int) -> DataFrame:
    """The known values of a measure in blocks of sites; all aligned rows hold the same sites in order."""
    sites = F.filter(F.slice("sites", F.col("block") * BLOCK + 1, BLOCK), lambda s: s[measure].isNotNull())
    return aligned.select("time", "sites", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).select(
        "time", "block", F.transform(sites, lambda s: F.struct(s["labels"].alias("key"), s[measure].alias("value"))).alias("series"))


def zone_blocks(rows: DataFrame, measure: str, blocks: int) -> DataFrame:
    """The known values of a measure in blocks of zones."""
    return rows.where(F.col(measure).isNotNull()).groupBy("time", F.pmod(F.xxhash64("zone"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct(F.col("zone").alias("key"), F.col(measure).alias("value"))).alias("series"))


def _for_each(rows: DataFrame, own: str, other: str, blocks: int) -> DataFrame:
    """A copy of the rows for each block of the other set, by year."""
    return rows.withColumnRenamed("block", own).withColumns({
        "year": F.year("time"), other: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}).groupBy("site_block", "zone_block", "year")


def _total(term: Callable[[Column], Column]) -> Column:
    return F.aggregate("years", F.lit(0.0), lambda total, y: total + term(y))


def site_zone_correlations(sites: DataFrame, blocks_of_sites: int, zones: DataFrame, blocks_of_zones: int) -> DataFrame:
    """Pearson correlation of each site's values with each zone's: ``labels, zone, pairs, r``.

    Both sets have rows ``time, block, series`` as ``site_blocks`` and ``zone_blocks`` give them.  Values of
    equal time make a pair.  ``r`` is NULL with fewer than two pairs or if either side is constant over them.
    """
    sums = _for_each(sites, "site_block", "zone_block", blocks_of_zones).cogroup(
        _for_each(zones, "zone_block", "site_block", blocks_of_sites)).applyInArrow(
        _sums_of_blocks, "labels int, zone string, " + ", ".join(f"{s} double" for s in SUMS))
    # years in a fixed order, so that reruns round alike
    pairs = sums.groupBy("labels", "zone").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct(*SUMS))).alias("years"),
        F.min("low_x").alias("low_x"), F.max("high_x").alias("high_x"), F.min("low_y").alias("low_y"), F.max("high_y").alias("high_y"))
    pairs = pairs.withColumns({
        "mean_x": _total(lambda y: y["n"] * y["mean_x"]) / F.col("n"), "mean_y": _total(lambda y: y["n"] * y["mean_y"]) / F.col("n")})
    pairs = pairs.withColumns({
        "spread_x": _total(lambda y: y["spread_x"] + y["n"] * (y["mean_x"] - F.col("mean_x")) ** 2),
        "spread_y": _total(lambda y: y["spread_y"] + y["n"] * (y["mean_y"] - F.col("mean_y")) ** 2),
        "product": _total(lambda y: y["product"] + y["n"] * (y["mean_x"] - F.col("mean_x")) * (y["mean_y"] - F.col("mean_y")))})
    usable = (F.col("n") >= 2) & (F.col("low_x") != F.col("high_x")) & (F.col("low_y") != F.col("high_y"))
    r = F.try_divide("product", F.sqrt("spread_x") * F.sqrt("spread_y"))
    return pairs.select("labels", "zone", F.col("n").cast("long").alias("pairs"), F.when(usable, r).alias("r"))
