"""Resampling towards a target collection, against every feature counted one by one."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from siteseries.llm import resampling

WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONG = "Q" * 70_000 + " zz " + "r9" * 300
TEXTS = [None, "", "?! --", "Hello, World! a-b  c", "É x é", LONG, "one two three four " * 6, "solar wind power rises in spring and falls again in late summer "
         "while demand for heat keeps on growing every year", "one two three four " * 6]
TARGET = ["solar wind power rises", None, "in late summer"]


def features(text: str | None) -> list[int]:
    words = re.findall(WORD, re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return [crc32(b" ".join(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("at_once", [1, 4, 100_000])
def test_run_hashes_equal_those_of_the_joined_words(at_once):
    found = resampling.word_runs([t.encode() if t else None for t in TEXTS], at_once=at_once)
    got = sorted((int(o), int(c)) for owners, crcs, _ in found for o, c in zip(owners, crcs, strict=True))
    assert got == sorted((i, f) for i, t in enumerate(TEXTS) for f in features(t))


def test_a_text_longer_than_a_piece_keeps_its_runs(monkeypatch):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", 7)
    text = "ab cde f ghijklmnopq r s t " * 5
    found = [int(c) for _, crcs, _ in resampling.word_runs([text.encode()]) for c in crcs]
    assert sorted(found) == sorted(features(text))


def test_scores_and_draw_equal_a_plain_count(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, TEXTS[6], 0), (6, TEXTS[6], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight int")
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in TARGET], "text string"), share_percent=50).collect()
    corpus, target = (Counter(f % 10_000 for t in texts for f in features(t)) for texts in ([r[1] for r in rows], TARGET))
    size, wanted = corpus.total() + 10_000, target.total() + 10_000

    def expected(doc_id, text):
        weight = sum(floor(1000 * log((target[f % 10_000] + 1) * size / ((corpus[f % 10_000] + 1) * wanted))) for f in features(text))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return len(features(text)), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))

    want = [(i, *expected(i, t)) for i, t, _ in rows]
    assert sorted(map(str, ((r.doc_id, r.n_features, r.weight, r.score) for r in got))) == sorted(map(str, want))
    eligible = sorted((-w[3], w[0] is None, w[0] or 0) for w, (_, t, _) in zip(want, rows, strict=True) if len((t or "").split()) >= 20)
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [r.rank for r in drawn] == list(range(1, len(eligible) // 2 + 1))
    assert [(-r.score, r.doc_id is None, r.doc_id or 0) for r in drawn] == eligible[:len(eligible) // 2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
