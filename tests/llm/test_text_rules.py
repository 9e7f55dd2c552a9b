"""Rules, line dedup, mixing and the quality model against plain Python on small rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteseries.llm import line_dedup, mixing, quality_model, quality_rules

SPACE = " \t\n\x0b\f\r"
GOOD = "the cat and the dog of a small house walk to the river with a red boat"
TEXTS = [None, "", "  \n\t ", "one", "a b c", "a b c a b c a b c", f"{GOOD}\n{GOOD}\n\n", "x\x0by\x1fz  é# ü$\r\nq",
         "same line here\nsame line here\n same line here", " ".join(f"w{i % 700}" for i in range(30_000)), GOOD * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 2}" if i else None, 7) for i, t in enumerate([*TEXTS, GOOD * 9])]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string, n_words int")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_plain_python(docs):
    rows = quality_rules.apply_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_rules_keep_prose_and_drop_symbols(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)]
    prose = " ".join(f"the {w} of" for w in words)
    df = spark.createDataFrame([(1, prose), (2, " ".join(f"{w}###" for w in words))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.apply_rules(df).collect()} == {1: True, 2: False}
    assert quality_rules.apply_rules(df.limit(0)).count() == 0


def test_boilerplate_goes_from_its_own_site_only(spark):
    rows = [(i, f"menu\nstory {i}\n\nmenu", "a") for i in range(8)] + [(100 + i, f"menu\nstory {i}", None) for i in range(3)]
    rows += [(200, None, "a"), (201, "", "a"), (202, "menu", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines_dropped) for r in line_dedup.drop_boilerplate(df).collect()}
    assert got[0] == ("story 0\n", 2)
    assert got[100] == ("menu\nstory 0", 0)  # too few pages of that site hold it
    assert (got[200], got[201], got[202]) == ((None, 0), ("", 0), ("", 1))
    assert len(got) == len(rows)
    assert line_dedup.drop_boilerplate(df.limit(0)).count() == 0


def test_boilerplate_on_a_few_percent_of_a_large_site_goes(spark):
    extra = {i: "\nsee also" for i in range(0, 600, 30)} | {i: "\nquoted" for i in range(1, 5)}
    rows = [(i, f"story {i}{extra.get(i, '')}", "large") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(df).collect()}
    assert got == {i: text.removesuffix("\nsee also") for i, text, _ in rows}


def test_source_code_keeps_its_lines(spark):
    def page(i: int) -> str:
        return (f"Our shop sells tools\ndef sum_{i}(values):\n    total = 0\n    for value in values:\n        total += value\n    return total\n\n"
                f"int size_{i}(int n)\n{{\n  if (n > 3) {{\n    n--;\n  }} else {{\n    return 0;\n  }}\n  return n;\n}}")

    df = spark.createDataFrame([(i, page(i), "code") for i in range(40)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(df).collect()}
    assert got == {i: page(i).partition("\n")[2] for i in range(40)}


def test_lines_go_as_a_plain_count_says(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "\n".join(f"line number {k}" for k in rng.zipf(1.3, 12) if k < 400), ("a", "b", None)[min(2, i % 5)]) for i in range(900)]
    pages, often = Counter(s for _, _, s in rows), Counter((s, x) for _, t, s in rows for x in set(t.split("\n")))
    want = {i: "\n".join(x for x in t.split("\n") if not (x and often[s, x] >= 5 and often[s, x] > 0.01 * pages[s])) for i, t, s in rows}
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate(df).collect()} == want


def fill(sizes: list[int]) -> list[float]:
    """Targets by repeated sharing, the plain way."""
    weights, target = [(5, 2, 1)[i % 3] for i in range(len(sizes))], [0.0] * len(sizes)
    left, open_ = 1.5 * sum(sizes), set(range(len(sizes)))
    while left > 1e-6 and open_:
        total = sum(weights[i] for i in open_)
        share = {i: left * weights[i] / total for i in open_}
        left = 0.0
        for i in list(open_):
            target[i] += share[i]
            if target[i] >= 2 * sizes[i]:
                left += target[i] - 2 * sizes[i]
                target[i] = 2.0 * sizes[i]
                open_.discard(i)
    return target


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 40))), (None, "a", "b", "ä", "c")[int(rng.integers(0, 5))]) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "w " * 5000, "b"), rows[0], rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    keyed = mixing.keyed(df)
    plan = mixing.plan_mix(keyed.select("source", "size", "key"))
    got = mixing.take(keyed, plan).toPandas()
    assert len(got) == len(rows)
    assert (got["taken"] <= 2 * got["size"]).all()
    names = ["a", "b", "c", "ä", None]
    sizes = [int(got[got["source"].isna() if n is None else got["source"] == n]["size"].sum()) for n in names]
    for name, size, target in zip(names, sizes, fill(sizes), strict=True):
        part = got[got["source"].isna() if name is None else got["source"] == name]
        assert (part["source_size"] == size).all()
        assert part["target"].iloc[0] == pytest.approx(target)
        assert abs(part["taken"].sum() - target) <= 4  # repeated rows on the border share evenly
    again = mixing.take(keyed, mixing.plan_mix(keyed.select("source", "size", "key"))).toPandas()
    assert sorted(again["taken"]) == sorted(got["taken"])
    mixed = mixing.mix_sources(df)
    assert mixed.columns == df.columns
    own = df.withColumns({"size": F.lit(-1), "budget": F.lit("mine"), "row": F.lit(3), "taken": F.lit(None)})
    clash = mixing.mix_sources(own)
    assert clash.columns == own.columns and clash.count() == mixed.count()
    assert [tuple(r) for r in clash.select("size", "budget", "row", "taken").distinct().collect()] == [(-1, "mine", 3, None)]
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_model_learns_labels_it_has_not_seen(spark):
    rng = np.random.default_rng(2)
    words = "the cat and dog of small house walk river with red boat".split()
    rows, labels = [], []
    for i in range(600):
        body = [words[k] for k in rng.integers(0, len(words), 60)]
        bad = i % 3 == 0
        rows.append((i, " ".join(w.upper() + "!!" for w in body) if bad else " ".join(body) + "."))
        labels.append((i, int(not bad)))
    rows += [(9000, None), (9001, ""), (9001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score")
    labels = spark.createDataFrame([*labels, (77777, 1), (1, None)], "doc_id long, quality int")
    model = quality_model.learn(docs, labels)
    got = quality_model.score(docs, model).withColumn("out", quality_model.is_held_out(F.col("doc_id"))).toPandas()
    assert len(got) == len(rows) and got["score"].between(0, 1).all()
    held = got[got["out"] & (got["doc_id"] < 9000)]
    assert len(held) > 50
    assert ((held["doc_id"] % 3 != 0) == (held["predicted"] == 1)).mean() > 0.98
    empty = quality_model.learn(docs, labels.limit(0))
    assert set(quality_model.score(docs, empty).toPandas()["score"]) == {0.5}
