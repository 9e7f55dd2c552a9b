"""Ordered positions and strided sampling against a brute-force slice."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from siteseries.operators.sequence import first_rows, ordered_positions, stride_sample


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, id long")


def test_stride_edges(spark):
    for n, want in [(1, []), (2, [0]), (201, [0]), (202, [0, 200]), (401, [0, 200])]:
        df = frame(spark, [("a", i, i) for i in range(n)])
        got = sorted(r["pos"] for r in stride_sample(df, 200, ["k"], ["t", "id"], F.floor(F.col("t") / 10)).collect())
        assert got == want, n


def test_positions_match_a_sorted_slice_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        rows.append((key, rnd.randint(0, 500), i))
    df = frame(spark, rows).repartition(7)
    got = {r["id"]: (r["pos"], r["group_rows"]) for r in
           ordered_positions(df, ["k"], ["t", "id"], F.floor(F.col("t") / 16)).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(group):
            want[r[2]] = (pos, len(group))
    assert got == want
    sampled = {r["id"] for r in stride_sample(df, 50, ["k"], ["t", "id"], F.floor(F.col("t") / 16)).collect()}
    assert sampled == {i for i, (p, n) in want.items() if p % 50 == 0 and p < n - 1}


def test_first_rows_per_group(spark):
    rows = [("a", t, t) for t in [5, 3, 9, 1, 7, 2]] + [("b", 4, 100)]
    df = frame(spark, rows)
    got = sorted((r["k"], r["id"]) for r in first_rows(df, ["k"], ["t", "id"], 3, F.floor(F.col("t") / 2)).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 100)]
