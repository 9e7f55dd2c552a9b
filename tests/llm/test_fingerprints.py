"""Sketches against the true sets of word shingles."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from siteseries.llm import fingerprints as fp

RANDOM = random.Random(5)
VOCABULARY = [f"w{i}é" for i in range(400)]


def text(words: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(words))


def shingles(body: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", body or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


LONG = text(3000)
PAIRS = [(None, ""), (" \n", "a"), ("a b c", "a  b\tc"), ("a b c", "a b"), ("a b c d e", "a b c d e f"), (LONG, LONG),
         (LONG, LONG[:9000]), (LONG, text(500) + " " + LONG), (text(200), text(200)), ("x " * 4000, "x x x x x")]


@pytest.fixture(scope="module")
def estimates(spark):
    pairs = spark.createDataFrame([(i, *p) for i, p in enumerate(PAIRS)], "id int, a string, b string")
    pairs = pairs.select("id", fp.sketch(F.col("a")).alias("a"), fp.sketch(F.col("b")).alias("b"))
    return pairs.select(
        "id", "a", fp.from_text(fp.as_text(F.col("a"))).alias("read"), fp.resemblance(F.col("a"), F.col("b")).alias("resemblance"),
        fp.containment(F.col("a"), F.col("b")).alias("containment"), fp.distinct_shingles(F.col("a")).alias("distinct"),
        fp.distinct_shingles(fp.merged(F.col("a"), F.col("b"))).alias("together")).orderBy("id").collect()


def test_estimates_are_near_the_true_shares(estimates):
    for row, (a, b) in zip(estimates, PAIRS, strict=True):
        a, b = shingles(a), shingles(b)
        exact = len(a | b) < fp.SIZE
        assert row.resemblance == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=1e-9 if exact else 0.1)
        assert row.containment == pytest.approx(len(a & b) / len(a) if a else 1, abs=1e-9 if exact else 0.2)
        assert row.distinct == pytest.approx(len(a), rel=1e-9 if exact else 0.2)
        assert row.together == pytest.approx(len(a | b), rel=1e-9 if exact else 0.2)


def test_fingerprints_read_back(estimates):
    for row in estimates:
        assert row.read == row.a == sorted(set(row.a))
        assert len(row.a) <= fp.SIZE


def test_a_group_has_the_sketch_of_all_its_texts(spark):
    texts = [("a", text(700)), ("a", text(50)), ("a", None), ("b", ""), (None, "one two three four five six"), (None, "one two three four five six")]
    docs = spark.createDataFrame(texts, "source string, text string")
    merged = fp.merge_groups(docs.withColumn("sketch", fp.sketch(F.col("text"))), "sketch", "source")
    got = {r.source: r.sketch for r in merged.collect()}
    one = {r.text: r.sketch for r in docs.withColumn("sketch", fp.sketch(F.col("text"))).collect()}
    assert set(got) == {"a", "b", None}
    assert got["a"] == sorted(set(one[texts[0][1]]) | set(one[texts[1][1]]))[:fp.SIZE]
    assert got["b"] == []
    assert got[None] == one[texts[4][1]]
    assert fp.merge_groups(merged.limit(0), "sketch", "source").count() == 0
