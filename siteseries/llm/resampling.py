"""Draw the documents whose word runs look most like those of a target collection.

Features are all runs of one to three words, hashed to buckets by CRC-32.  A bucket that
is more frequent in the target than in the corpus has a positive gain, a document's
weight is the sum of its features' gains, and a Gumbel noise that follows from the
document's id turns "highest first" into sampling in proportion to the weights.

Every text is read once per pass, as its words joined by single spaces.  Only the running
CRC at the end of each word is kept; the CRC of a run follows from two of them, by moving
the earlier one over the run's length and taking it away (both are linear over bits).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import numbered
from .storage import documents, write_once

BUCKETS = 10_000
#: Words of the longest run.
RUN = 3
MIN_WORDS = 20
SHARE_PERCENT = 5
SEED = 42

#: Words that are handled at a time, and bytes of a text that are split at a time.
WORDS_AT_ONCE = 100_000
BYTES_AT_ONCE = 1 << 20

#: ASCII letters in lower case, digits and all other bytes above ASCII as they are, the rest as spaces.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() and not chr(c).isupper() else ord(chr(c).lower()) if chr(c).isupper() else 32
                   for c in range(256))


def _moved(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """CRCs moved by the distance that ``table`` is for: one entry for each value of each of the four bytes."""
    return (table[..., 0, :].ravel()[crc & 255] ^ table[..., 1, :].ravel()[crc >> 8 & 255]
            ^ table[..., 2, :].ravel()[crc >> 16 & 255] ^ table[..., 3, :].ravel()[crc >> 24])


@cache
def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables for moves by 0 to 63 bytes, and by 64, 128, 256, ... bytes."""
    step = np.array([crc32(bytes([v ^ 255])) ^ 0xFF000000 for v in range(256)], np.uint32)
    near = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        near.append(step[near[-1] & 255] ^ near[-1] >> 8)
    far = [near.pop()]
    while len(far) < 40:
        far.append(_moved(far[-1], far[-1]))
    return np.stack(near), far


def shifted(crc: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """What each CRC adds to that of a text which goes on for ``distance`` bytes."""
    near, far = _tables()
    flat, at = near.ravel(), (distance & 63) * 1024
    out = flat[at + (crc & 255)] ^ flat[at + 256 + (crc >> 8 & 255)] ^ flat[at + 512 + (crc >> 16 & 255)] ^ flat[at + 768 + (crc >> 24)]
    rest, bit = distance >> 6, 0
    while rest.any():
        rows = np.flatnonzero(rest & 1)
        out[rows] = _moved(far[bit], out[rows])
        rest, bit = rest >> 1, bit + 1
    return out


def _word_lists(texts: Iterable[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the text, some of its words in order); a long text comes in several lists."""
    for number, text in enumerate(texts):
        text, start = (text or b"").translate(WORD_BYTES), 0
        while start < len(text):
            cut = text.find(b" ", start + BYTES_AT_ONCE)
            cut = len(text) if cut < 0 else cut
            yield number, text[start:cut].split()
            start = cut


def word_runs(texts: Iterable[bytes | None], run: int = RUN, at_once: int = WORDS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """CRC-32 of every run of 1 to ``run`` words, with the number of its text and of its words.

    Runs come in arrays of bounded size and never cross texts.
    """
    space = np.uint32(crc32(b" "))
    tail = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.uint32), np.zeros(0, np.int64))
    crc, place = 0, 0

    def flush(words: list[bytes], owners: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        nonlocal tail, crc, place
        running = np.fromiter(accumulate(words, lambda c, w: crc32(w, crc32(b" ", c)), initial=crc), np.uint32, len(words) + 1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = place + np.cumsum(sizes + 1)
        numbers, counts = zip(*owners, strict=True)
        fresh = (np.repeat(numbers, counts), ends - sizes, shifted(running[:-1], np.ones(len(words), np.int64)) ^ space, running[1:], ends)
        owner, starts, before, after, ends = (np.concatenate(x) for x in zip(tail, fresh, strict=True))
        old, crc, place = len(tail[0]), int(running[-1]), int(ends[-1])
        for length in range(1, run + 1):
            last = np.arange(max(old, length - 1), len(owner))
            first = last - length + 1
            same = owner[first] == owner[last]
            first, last = first[same], last[same]
            yield owner[last], after[last] ^ shifted(before[first], ends[last] - starts[first]), np.full(len(last), length)
        tail = tuple(x[max(0, len(x) - run + 1):] for x in (owner, starts, before, after, ends))

    words, owners = [], []
    for number, some in _word_lists(texts):
        words += some
        owners.append((number, len(some)))
        if len(words) >= at_once:
            yield from flush(words, owners)
            words, owners = [], []
    if words:
        yield from flush(words, owners)


def _bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()


def bucket_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``bucket`` and ``n``: how many features of all texts fall into it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 500):
                for _, crc, _ in word_runs(_bytes(batch.column(0).slice(start, 500))):
                    total += np.bincount(crc % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text") -> np.ndarray:
    """Per bucket 1000 times the log of its share in the target over that in the corpus, each count raised by one."""
    counts = np.zeros((2, BUCKETS))
    both = bucket_counts(docs, text).withColumn("side", F.lit(0)).unionByName(bucket_counts(target, text).withColumn("side", F.lit(1)))
    for row in both.collect():  # at most two rows per bucket
        counts[row.side, row.bucket] = row.n
    source, wanted = counts.sum(1) + BUCKETS
    return np.array([floor(1000 * log((t + 1) * source / ((s + 1) * wanted))) for s, t in counts.T.tolist()], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` with ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            n_words, n_features, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            for owner, crc, length in word_runs(_bytes(batch["text"])):
                found = np.bincount(owner, minlength=len(batch))
                n_features += found
                n_words += found * int(length[0] == 1 if len(length) else 0)
                weight += np.bincount(owner, gains[crc % BUCKETS], len(batch)).astype(np.int64)  # whole numbers below 2**53
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, (n_words, n_features, weight))],
                                             [doc_id, "n_words", "n_features", "weight"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(weigh, f"`{doc_id}` {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the first drawn, NULL if not drawn).

    Of the documents with at least ``min_words`` words, ``share_percent`` % are drawn, rounded
    down: those with the highest scores, ties to the smaller id.  A NULL text has no
    features and weight 0.  Repeated rows are scored alike and drawn one by one; a NULL id
    counts as empty in the noise and comes last among ties.
    """
    gains = bucket_gains(docs, target, text)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary")
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = write_once(weighted(docs, gains, text, doc_id).withColumn("score", F.col("weight") + noise), "scored-documents")
    long_enough = F.col("n_words") >= min_words
    order = (F.desc("score"), F.asc_nulls_last(doc_id))
    ranked = numbered(scored.where(long_enough), *order, name="ranked-documents")
    drawn = ranked.count() * share_percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("position") <= drawn, F.col("position"))).drop("position")
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).select(
        doc_id, "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by their likeness to the benchmark texts and draw the best."""
    return resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
