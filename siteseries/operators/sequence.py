"""Ordered positions, strided sampling and dense numbering.

A position "n-th row of a group in a given order" is a global property, and a
window partitioned by the group alone puts a whole group into one task: with
one zone or one unnamed weather location holding a large share of all rows,
that task becomes the job.  Instead the order is cut into buckets by a coarse
column that is monotone in the order (typically the hour):

1. count rows per ``(keys, bucket)`` -- a partial aggregate, bounded by the
   number of distinct buckets, not by rows;
2. a running sum over that small table gives each bucket's starting offset
   (the window holds one row per bucket of a group, e.g. at most 8,784 hours
   per year);
3. rows are numbered inside their ``(keys, bucket)`` only, and the offset is
   added back with an equi-join on ``(keys, bucket)``.

Every step is deterministic, so a lost task recomputes the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def ordered_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    pos_col: str = "pos",
    size_col: str | None = "group_rows",
) -> DataFrame:
    """Add the 0-based position of each row within its ``keys`` group.

    ``order`` must be a total order within the group (break ties on an id or
    on every column), and ``bucket`` must be non-decreasing along it.  With
    ``size_col`` the group's row count is added too.
    """
    keys = list(keys)
    # One struct column per (group, bucket): struct equality treats NULL fields
    # as equal, so NULL keys form a group, and the rank window and the offset
    # join share one hash partitioning of the rows (a single shuffle of them).
    group = F.struct(*[F.col(c) for c in keys]) if keys else F.lit(0)
    staged = df.withColumn("_gk", F.struct(group.alias("k"), bucket.alias("b")))
    counts = staged.groupBy("_gk").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    running = Window.partitionBy(F.col("_gk.k")).orderBy(F.col("_gk.b"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_bucket_rows").over(running.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    if size_col:
        offsets = offsets.withColumn(
            size_col, F.sum("_bucket_rows").over(Window.partitionBy(F.col("_gk.k"))).cast("long")
        )
    inner = Window.partitionBy("_gk").orderBy(*_cols(order))
    ranked = staged.withColumn("_rank", F.row_number().over(inner) - 1)
    joined = ranked.join(offsets.drop("_bucket_rows"), "_gk", "inner")
    out = joined.withColumn(pos_col, (F.col("_offset") + F.col("_rank")).cast("long"))
    return out.drop("_gk", "_rank", "_offset")


def stride_sample(
    df: DataFrame,
    step: int,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    pos_col: str = "pos",
) -> DataFrame:
    """Rows at positions 0, step, 2*step, ... of each group, never its last row.

    A group of ``n`` rows yields ``ceil((n - 1) / step)`` rows, as a
    ``[0:-1:step]`` slice of the ordered group would.
    """
    if step is None or step < 1:
        raise ValueError("step must be a positive integer")
    positioned = ordered_positions(df, keys, order, bucket, pos_col, size_col="_n")
    keep = (F.col(pos_col) % F.lit(step) == 0) & (F.col(pos_col) < F.col("_n") - 1)
    return positioned.where(keep).drop("_n")


def dense_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    bucket: Column,
    label_col: str = "labels",
) -> DataFrame:
    """Number all rows 1..N in ``order`` (ties must be broken by ``order``)."""
    positioned = ordered_positions(df, [], order, bucket, "_pos0", size_col=None)
    return positioned.withColumn(label_col, (F.col("_pos0") + 1).cast("int")).drop("_pos0")


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    bucket: Column,
) -> DataFrame:
    """The first ``k`` rows of each ``keys`` group in ``order`` (a top-k report).

    The first pass keeps at most ``k`` rows per ``(keys, bucket)``; the second
    ranks those survivors per group, a window holding at most ``k`` rows per
    bucket.  ``bucket`` must be non-decreasing along ``order``.
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order))
    survivors = staged.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    overall = Window.partitionBy(*keys).orderBy(*_cols(order))
    ranked = survivors.withColumn("_r", F.row_number().over(overall)).where(F.col("_r") <= k)
    return ranked.drop("_bucket", "_r")
