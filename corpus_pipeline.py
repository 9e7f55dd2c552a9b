"""From raw documents to a tokenised training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes
every result as Parquet and hands the next stage a read of it, so a failure costs one
stage at most.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteseries.llm import bpe, line_dedup, mixing, quality_model, shingle_join
from siteseries.llm.storage import documents, write_once


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learnt from the stored labels, rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = quality_model.learn(docs, labels)
    return quality_model.score(docs, model).where("predicted = 1").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that recur on many documents of one source."""
    cleaned = line_dedup.drop_boilerplate(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"]))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-equal documents keep the one with the smallest id.

    Documents without an id, or without words, stay.  A row that repeats another one's id
    and text goes.
    """
    rows = write_once(shingle_join.similar_documents(docs), "similar-documents").where("doc_id is not null")
    by_id = write_once(rows.groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1 or not first"), "repeated-documents")
    repeated = by_id.where("first").select("doc_id")
    once = docs.join(by_id.select("doc_id"), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample documents so that each source has its target share of words."""
    return mixing.mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    coded = bpe.encode_and_decode(docs.select("doc_id", "source", "text")).drop("text")
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
