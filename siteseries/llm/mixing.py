"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target number of words.  Documents carry exponential keys scaled
by their quality weight (the Efraimidis-Spirakis scheme): in ascending key order,
any prefix is a weighted sample without replacement.  A target above the source's
size first takes complete epochs, and the rest comes from such a prefix, cut where
the running word count reaches the budget.

The running count never sorts a source in one task.  Sizes are first added up over
blocks of key ranges; the block in which the budget falls is found from these sums, in
it the range, and only that range's rows are put in order.  The outcome is one cut-off key per source,
against which each document is compared in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .columns import count_of, word_count
from .storage import documents, write_once

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHT_CYCLE = (5, 2, 1)
#: Words of the mix as a share of all words.
MIX_RATIO = 1.5
#: No source gives more than this many times its size.
MAX_EPOCHS = 2.0
#: Ranges of the key over which sizes are added up first.
KEY_RANGES = 1 << 16
#: Ranges in a block.
BLOCK_RANGES = 1 << 8


def quality_weight(text: Column) -> Column:
    """A weight from 0.25 to 1 that falls with the share of digits and symbols."""
    body = F.coalesce(text, F.lit(""))
    odd = count_of(text, r"[0-9#*$%&|<>{}\[\]=_~^\\!]") / F.greatest(F.char_length(body), F.lit(1))
    return F.greatest(F.lit(0.25), 1 - 3 * odd)


def sample_key(weight: Column, *identity: Column) -> Column:
    """An exponential key with rate ``weight``; equal rows get equal keys on every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, mix_ratio: float = MIX_RATIO, max_epochs: float = MAX_EPOCHS,
                   cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources share the mix by weight; one that would pass ``max_epochs`` times its size
    stops there, and the others share the excess.  With the sources ordered by limit
    over weight, the level at which the mix is used up is the greatest of (what is left)
    / (weight left), because that ratio rises while sources stop at their limit and falls after.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(cycle)
    weighted = sizes.withColumns({"weight": F.get(F.array(*(F.lit(float(w)) for w in cycle)), place),
                                  "limit": F.col("source_size") * F.lit(float(max_epochs))})
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * mix_ratio - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levelled = weighted.withColumn("level", left / F.sum("weight").over(after))
    level = F.max("level").over(everything)
    return levelled.withColumn("target", F.least("limit", F.greatest(F.lit(0.0), level * F.col("weight")))) \
        .select("source", "source_size", "target")


def _key_range(key: Column) -> Column:
    return F.floor((1 - F.exp(-key)) * KEY_RANGES).cast("int")


def plan_mix(rows: DataFrame, **targets) -> DataFrame:
    """From ``source``, ``size`` and ``key`` of every document to one row per source.

    Gives ``target``, ``epochs`` (complete ones), and where the rest of the budget
    ends: ``cut_key``, and ``cut_words``, what each document with that key still adds.
    """
    ranges = write_once(rows.groupBy("source", _key_range(F.col("key")).alias("part"))
                        .agg(F.sum("size").alias("words")), "mix-ranges")
    plan = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    full = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("long")
    plan = write_once(plan.withColumn("epochs", full).withColumn(
        "budget", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "mix-plan")

    def crossing(frame: DataFrame, order: str, *keep: str) -> DataFrame:
        """Per source, the first row in ``order`` at which the words so far pass what is left of the budget."""
        so_far = Window.partitionBy("source").orderBy(order)
        return (frame.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
                .where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left")))
                .select("source", *keep, (F.col("left") - F.col("before")).alias("left")))

    budgets = plan.select(F.col("source").alias("of"), F.col("budget").alias("left"))
    same = F.col("source").eqNullSafe(F.col("of"))
    block_of = F.floor(F.col("part") / BLOCK_RANGES)
    blocks = ranges.groupBy("source", block_of.alias("block")).agg(F.sum("words").alias("words"))
    block = crossing(blocks.join(budgets, same).drop("of"), "block", "block")
    block = block.select(F.col("source").alias("of"), F.col("block").alias("in_block"), "left")
    part = crossing(ranges.join(block, same & (block_of == F.col("in_block"))).drop("of", "in_block"), "part", "part")
    part = part.select(F.col("source").alias("of"), F.col("part").alias("in_part"), "left")
    inside = (rows.join(part, same & (_key_range(F.col("key")) == F.col("in_part")))
              .groupBy("source", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"),
                                            F.first("left").alias("left")))
    cut = crossing(inside, "key", "key", "n").select(
        F.col("source").alias("of"), F.col("key").alias("cut_key"), F.floor(F.col("left") / F.col("n")).alias("cut_words"))
    return plan.join(cut, same, "left").drop("of")


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``copies`` to rows with ``source``, ``size`` and ``key``.

    ``taken`` counts the words the mix takes, repeats included; the document on which
    the budget ends is taken in part.  ``copies`` is that in whole documents, rounded.
    """
    plan = plan.withColumnRenamed("source", "of")
    part = (F.when(F.col("cut_key").isNull(), 0).when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
    joined = joined.withColumn("taken", (F.col("epochs") * F.col("size") + part).cast("long"))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.round(F.col("taken") / F.col("size")))
    return joined.withColumn("copies", copies.cast("int")).drop("of", "epochs", "budget", "cut_key", "cut_words")


def keyed(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``source``, ``size`` and ``key`` of each document, with all its own columns in ``row``."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       sample_key(quality_weight(F.col(text)), F.col(doc_id), F.col(text)).alias("key"))


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns it came with.

    Documents without words (empty or NULL text) add nothing and are left out.  Rows
    without a source form a source of their own, which comes last.
    """
    plan = write_once(plan_mix(write_once(keyed(docs, text, doc_id=doc_id).select("source", "size", "key"), "mix-keys")),
                      "mix-cuts")
    taken = take(keyed(docs, text, doc_id=doc_id), plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix takes, with its source's size and target."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    rows = write_once(keyed(docs).select("row.doc_id", "source", "size", "key"), "mix-keys")
    return take(rows, write_once(plan_mix(rows), "mix-cuts")).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "copies")
