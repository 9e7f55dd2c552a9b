"""Joins and repeat removal against brute force on built rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from siteseries.llm import components, embeddings, repeats, shingle_join


def near_copies(seed: int) -> list[tuple]:
    """Made-up documents: unrelated ones, groups of edited copies, a passage on many, and odd rows."""
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choices("abcdefgh", k=5))

    passage, rows = [word() for _ in range(40)], []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.4:
                copy += passage
            rows.append(" ".join(copy).capitalize())
    rows += [None, "", " \n", "one two", "ONE  two", "one two three", "é ü", rows[0], rows[0]]
    rng.shuffle(rows)
    bridge, before, after = (" ".join(word() for _ in range(n)) for n in (100, 15, 15))
    # two documents that only a text without an id links
    return list(enumerate(rows)) + [(3, rows[3]), (900, f"{before} {bridge}"), (None, bridge), (800, f"{bridge} {after}")]


def shingles(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def smallest_reachable(ids: list, linked) -> dict:
    found = {}
    for i in range(len(ids)):
        if i in found:
            continue
        group, todo = {i}, [i]
        while todo:
            a = todo.pop()
            for b in range(len(ids)):
                if b not in group and linked(a, b):
                    group.add(b)
                    todo.append(b)
        found |= {k: min(ids[g] for g in group) for k in group}
    return found


def test_similar_documents_match_brute_force(spark):
    for seed in (1, 2):
        rows = near_copies(seed)
        sets = [shingles(t) for _, t in rows]

        def linked(a: int, b: int, sets=sets) -> bool:
            return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])

        expected = smallest_reachable([float("inf") if i is None else i for i, _ in rows], linked)
        df = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, key int")
        got = sorted(map(tuple, shingle_join.similar_documents(df).collect()), key=str)
        assert got == sorted(((i, len(sets[k]), expected[k]) for k, (i, _) in enumerate(rows)), key=str)
    assert shingle_join.similar_documents(df.limit(0)).count() == 0


def test_many_close_documents_that_are_not_linked(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 40)
    rng = random.Random(4)

    def words(n: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    form = words(100)  # one form on all pages, a third of each page is its own
    rows = [(i, " ".join(form + words(50))) for i in range(400)]
    rows += [(1000 + i, " ".join([*text.split()[:-3], "changed"])) for i, text in rows[:50]]
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - 1000 if i >= 1000 else i for i, _ in rows}


def test_regions_link_what_all_pairs_link():
    rng = np.random.default_rng(3)
    base = [rng.choice(5000, 200, replace=False) for _ in range(4)]
    sets = []
    for k in range(300):  # edited copies of four bases, at distances around the limit
        own = base[k % 4].copy()
        own[rng.choice(200, rng.integers(0, 45), replace=False)] = rng.integers(10_000, 10**9)
        sets.append(np.unique(own).astype(np.uint64))
    region = shingle_join.Region(sets, 80)
    region.join(np.arange(200), np.arange(200, 300))
    plain = [set(s.tolist()) for s in sets]
    links = [(i, j) for i in range(200) for j in range(i + 1, 300)
             if 100 * len(plain[i] & plain[j]) >= 80 * len(plain[i] | plain[j])]
    root = list(range(300))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, j in links:
        a, b = find(i), find(j)
        root[max(a, b)] = min(a, b)
    assert [region.find(i) for i in range(300)] == [find(i) for i in range(300)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (None, 3), (1, 0)]
    got = {r.id: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 20)}


def test_close_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((20, 16))
    vectors = [(base[i % 20] + rng.standard_normal(16) * rng.choice([0.05, 0.25, 0.4])).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(500, vectors[0], 0), (501, vectors[0], None), (502, None, 0), (503, [0.0] * 16, 0), (504, [float("nan")] * 16, 0),
             (505, [None, 1.0], 0), (506, [1.0, 2.0], 0), (507, [2.0, 4.0], 0), (508, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def linked(a: int, b: int) -> bool:
        (_, x, k), (_, y, m) = rows[a], rows[b]
        if k is None or k != m or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        return np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93 if np.any(x) and np.any(y) else False

    ids = [r[0] for r in rows]
    group = smallest_reachable(ids, linked)
    got = sorted(map(tuple, embeddings.near_duplicates(df).collect()))
    assert got == [(i, sum(linked(k, j) for j in range(len(rows)) if j != k), group[k], i == group[k]) for k, i in enumerate(ids)]
    assert embeddings.near_duplicates(df.limit(0)).count() == 0


def test_a_dense_cluster_is_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    rng = np.random.default_rng(6)
    rows = [(i, (np.ones(8) + rng.standard_normal(8) * 1e-7).tolist(), 0) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    placed = df.selectExpr("label", "vec_id as id", "1 as copies", "embedding as vector", "8 as size")
    blocks = embeddings.in_blocks(embeddings.in_sections(placed)).where("block = other")
    sizes = [r["count"] for r in blocks.groupBy("section", "block").count().collect()]
    assert sum(sizes) == 300 and max(sizes) < 100
    assert sorted(map(tuple, embeddings.near_duplicates(df).collect())) == [(i, 299, 0, i == 0) for i in range(300)]


@pytest.mark.parametrize("section_lines", [1024, 16])
def test_large_labels_compare_few_pairs_and_keep_their_links(spark, monkeypatch, section_lines):
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    monkeypatch.setattr(embeddings, "SECTION_LINES", section_lines)  # 16: lines in two levels
    rng = np.random.default_rng(8)

    def table(n: int) -> tuple:
        base = rng.standard_normal((n // 2, 64))
        vectors = np.concatenate([base, base + 0.37 * rng.standard_normal(base.shape)])  # cosines around 0.94
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return unit, spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(unit)],
                                           "vec_id long, embedding array<double>, label int")

    def share_compared(df) -> float:
        placed = df.selectExpr("label", "vec_id as id", "1 as copies", "embedding as vector", "64 as size")
        blocks = embeddings.in_blocks(embeddings.in_sections(placed)).groupBy("section", "block", "other").agg(
            F.sum(1 - F.col("side")).alias("a"), F.sum("side").alias("b"))
        pairs = sum(r.a * (r.a / 2 if r.block == r.other else r.b) for r in blocks.collect())
        return pairs / (df.count() ** 2 / 2)

    small, (unit, large) = table(1000)[1], table(4000)
    assert share_compared(large) < 0.75 * share_compared(small)
    expected = ((unit @ unit.T) >= 0.93).sum(axis=1) - 1
    found = np.array([r.n_links for r in embeddings.near_duplicates(large).orderBy("vec_id").collect()])
    assert (found <= expected).all() and found.sum() >= 0.999 * expected.sum() > 1000


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(4)

    def text(n: int) -> str:
        return "".join(rng.choices("abc é\n", k=n))

    passages, rows = [text(n) for n in (99, 100, 130, 400)], []
    for _ in range(60):
        rows.append("".join(text(rng.randint(0, 90)) + rng.choice(passages) for _ in range(rng.randint(0, 4))))
    rows += [None, "", "a" * 350, "a" * 99, "ab" * 200, rows[5], rows[5], text(20_000)]
    for n in (100, 101, 110, 135, 167, 168, 169):  # short texts that repeat within themselves
        own = [chr(200 + n) * (n // 2), (text(37) * 5)[:n], (text(50) * 4)[:n]]
        rows += [*own, own[1], own[2] + "!"]
    docs = list(enumerate(rows))
    seen, expected = set(), {}
    for i, body in docs:
        data = (body or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        expected[i] = len(data), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest(), int(gone.sum())
    df = spark.createDataFrame([*docs, docs[2]], "doc_id long, text string")
    got = repeats.remove_repeats(df).collect()
    assert len(got) == len(docs) + 1
    for r in got:
        removed = sum(s["end"] - s["start"] for s in r.removed)
        assert (r.n_bytes, hashlib.sha256(r.kept).hexdigest(), removed) == expected[r.doc_id]
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def surroundings(rng: np.random.Generator, count: int, common: int) -> pd.DataFrame:
    """One place in each of ``count`` made-up texts, with ``common`` bytes around its anchor that are the same in all."""
    around = rng.integers(97, 123, (count, repeats.REACH + repeats.LENGTH), np.uint8)
    around[:, repeats.REACH - 20:repeats.REACH - 20 + common] = around[0, repeats.REACH - 20:repeats.REACH - 20 + common]
    return pd.DataFrame({"id": np.arange(count), "tag": 0, "at": repeats.REACH, "hash": 7, "bytes": [a.tobytes() for a in around]})


def test_a_passage_in_very_many_texts_is_compared_in_few_letters(monkeypatch):
    frame = surroundings(np.random.default_rng(5), 300, 95)
    frame.loc[200:204, "bytes"] = [b[:20] + frame["bytes"][9][20:150] + b[150:] for b in frame["bytes"][200:205]]
    letters, compare = [0], repeats._compare
    monkeypatch.setattr(repeats, "_compare", lambda rows, start: letters.append(rows.size) or compare(rows, start))
    monkeypatch.setattr(repeats, "ROWS", 50)
    expected, seen = {}, set()
    for text, data in zip(frame["id"], frame["bytes"], strict=True):
        strings = [data[i:i + repeats.LENGTH] for i in range(repeats.REACH + 1)]
        again = [i for i, string in enumerate(strings) if string in seen]
        seen.update(strings)
        if again:
            expected[text] = again[0], again[-1] + repeats.LENGTH
    got = repeats._compare_surroundings(frame)
    assert {r.id: (r.start, r.end) for r in got.itertuples()} == expected
    assert len(got) == len(expected) >= 5
    assert max(letters) <= 3 * len(frame)


def test_comparing_places_takes_little_memory_for_each():
    frame = surroundings(np.random.default_rng(6), 60_000, 40)
    tracemalloc.start()
    try:
        assert repeats._compare_surroundings(frame).empty
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()
