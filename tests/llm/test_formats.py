"""Token encoding, archives and license scan: library comparison, round trips and built cases."""

from __future__ import annotations

import hashlib

import tokenizers
from pyspark.sql import functions as F

from siteseries.llm import bpe, licenses, warc

TEXTS = [None, "", "  \n", "Hello, world! I'm 42.", "<|endoftext|>Hi <|startoftext|><|endoftext|>", "ΑΣ ΟΔΟΣ É é İ ß ﬁ",
         "x" * 3000, "ab" * 2000, "日本語 テスト 🙂", "\x00\x01 tab\tline\x85next"]


def test_encoding_equals_the_library(spark):
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, TEXTS[3]])], "doc_id long, text string")
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert sorted(map(str, bpe.encode_and_decode(docs).collect())) == sorted(map(str, rows))
    assert bpe.encode(docs.limit(0)).count() == 0


def test_archive_round_trip_and_look_up(spark):
    long = "é" * 700
    rows = [(1, "http://a.example.com/x?q=1", long), (2, "http://b.example.com:81/", long), (3, None, "short"), (4, "not a url", "short"),
            (5, "http://a.example.com/x?q=1", None), (6, "http://[bad", "<p>\r\n\r\nWARC/1.1\r\n</p>"), (None, "http://a.example.com", "n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archive(pages)
    got = {r.page_id: r for r in warc.read_archive(archive).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        body = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
    assert (got[1].record_type, got[1].refers_to, got[1].html) == ("revisit", 2, None)
    assert (got[2].record_type, got[2].refers_to, got[2].html) == ("response", None, long)
    assert {k: got[k].record_type for k in (3, 4, 5, 6)} == dict.fromkeys((3, 4, 5, 6), "response")
    assert got[6].html == rows[5][2]
    assert [r["page_id"] for r in warc.look_up(archive.folder, "http://A.example.com/x?q=1")] == [1, 5]
    assert warc.look_up(archive.folder, "http://a.example.com/none") == []
    assert warc.url_key("http://a.example.com/x") == "com,example,a)/x"
    empty = warc.write_archive(pages.limit(0))
    assert warc.read_archive(empty).count() == 0 and warc.look_up(empty.folder, "http://a.example.com/") == []


def test_look_ups_search_files_and_blocks_without_a_spark_job(spark):
    # one address holds most captures, so that it spans blocks and index files
    urls = F.when(F.col("id") % 10 < 7, "http://b.example.com/").otherwise(F.concat(F.lit("http://"), F.chr(97 + F.col("id") % 26), F.lit(".example.com/"), "id"))
    pages = spark.range(12_000).select(F.col("id").alias("page_id"), urls.alias("url"), F.lit("x").alias("html"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        archive = warc.write_archive(pages)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert archive.directory.select("file").distinct().count() > 2
    spark.sparkContext.setJobGroup("look-ups", "look-ups")
    assert [r["page_id"] for r in warc.look_up(archive.folder, "http://b.example.com/")] == [i for i in range(12_000) if i % 10 < 7]
    for i in (7, 1_238, 11_999):
        assert [r["page_id"] for r in warc.look_up(archive.folder, f"http://{chr(97 + i % 26)}.example.com/{i}")] == [i]
    assert warc.look_up(archive.folder, "http://zz.example.com/") == warc.look_up(archive.folder, "") == []
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("look-ups")
    spark.sparkContext.setJobGroup("tests", "tests")


def test_license_notices_are_found_in_place(spark):
    filler = "some words about other things " * 400
    notice = "Licensed under the Apache License, Version 2.0"
    rows = [(1, f"{filler}{notice}. {filler}"), (2, "Released under the  MIT\nlicense, and licensed under CC BY-NC 4.0!"), (3, None), (4, ""),
            (5, "a license to thrill, released under the sun"), (6, "This work is licenced under the GNU General Public License, version 3.")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id, r.license) for r in got)
    assert found == [(1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (2, "MIT"), (6, "GPL-3.0")]
    first = next(r for r in got if r.doc_id == 1)
    assert first.text == notice and (first.start, first.coverage) == (len(filler), 1.0)


def test_related_licenses_are_told_apart():
    scanner = licenses.Scanner(licenses.license_texts())
    gnu = "you can redistribute it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License"
    expected = {
        "Released under the Apache License.": "Apache", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1", gnu.format("General Public License", "2"): "GPL-2.0",
    }
    assert {text: [f[0] for f in scanner.scan(text)] for text in expected} == {text: [name] for text, name in expected.items()}


def test_whole_license_texts_are_covered():
    texts = licenses.license_texts()
    scanner = licenses.Scanner(texts)
    for file in licenses.TEXTS.glob("*.txt"):
        body = file.read_text("utf-8").strip()
        found = scanner.scan(f"Our page says this. {body} And more words follow here.")
        assert [f[0] for f in found] == [file.stem]
        assert found[0][1] > 0.99 and len(found[0][4]) > 0.97 * len(body)


def test_alignment_keeps_order():
    a, b = "x a b c d y".split(), "a q c b d d".split()
    pairs = licenses.align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs)
    assert licenses.longest_increasing([3, 1, 2, 5, 4]) in ([1, 2, 4], [1, 2, 3])
