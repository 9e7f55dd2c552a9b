"""Connected components of a link table, as repeated shuffles.

Every pass points the neighbours of a node at the smallest id among them, first those
above the node and then those below (the alternating star method).  The number of
passes grows with the logarithm of the longest chain, links never leave the cluster,
and each pass is written, so a lost executor does not restart the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import write_once


def _stars(links: DataFrame) -> DataFrame:
    """One pass over links (``high``, ``low``) with high > low."""
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        links.select(F.col("low").alias("u"), F.col("high").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("m", "u").alias("m"))
    upward = both.where("v > u").join(least, F.col("u") == F.col("of")).select(F.col("v").alias("high"), F.col("m").alias("low"))
    upward = upward.distinct()
    least = upward.groupBy("high").agg(F.min("low").alias("m")).withColumnRenamed("high", "of")
    downward = upward.join(least, F.col("high") == F.col("of"))
    return (downward.where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
            .unionByName(least.select(F.col("of").alias("high"), F.col("m").alias("low"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``) to ``id`` and ``component``, the smallest id reachable.

    Ids that are smallest in their component, or have no link, are not listed.
    Repeated links, links of an id to itself and NULL ends are passed over.
    """
    state = write_once(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                       .distinct(), "links")

    def mark(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    before, now = None, mark(state)
    while before != now:
        state = write_once(_stars(state), "links")
        before, now = now, mark(state)
    return state.select(F.col("high").alias("id"), F.col("low").alias("component"))
