"""Remove long passages that occurred before, byte for byte.

A byte goes when it lies in a string of 100 bytes that also starts earlier in the
corpus.  Each string of that length holds an anchor, the place with the lowest hash
among its 32-byte pieces, and equal strings hold equal anchors; so only places with equal anchors
are compared:

1. Anchors are dealt out by hash with a hash of all bytes that a string around them can
   reach.  Where an earlier place has the same surroundings, every string around the later one is a repeat.
2. Where surroundings differ, or are one short text that repeats within itself, the
   first place of each kind sends its bytes.  A
   Burrows-Wheeler transform of these is extended backwards, all intervals at once,
   so that common prefixes come out by increasing length; what is still undivided at
   100 bytes is a repeated string.  A core that the strings share counts as one letter.
3. Each text loses the union of its repeats.

Repeats within a batch are settled before the shuffle, so copies of one page, however
many, add a few entries per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import documents, write_once
from .words import byte_slices, mix, prefix_hash, range_hash

#: Bytes of a string that counts as a repeat.
LENGTH = 100
#: Bytes of an anchor.
PIECE = 32
REACH = LENGTH - PIECE
#: Stands for places outside a text; no UTF-8 text holds it.
OUTSIDE = 0xFF
#: Surroundings that one transform covers, about.
ROWS = 20_000
#: Bytes of text whose anchors one group holds, about.
GROUP_BYTES = 2 << 20
FULL, PARTLY = 0, 1


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, place, hash and surroundings' hash of all anchors of texts of 100 bytes or more."""
    running = prefix_hash(data)
    found = []
    for text, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if end - start < LENGTH:
            continue
        at = np.arange(start, end - PIECE + 1)
        hashes = mix(range_hash(running, at, at + PIECE))
        lowest = _slide(hashes, REACH + 1, np.minimum)
        padded = np.concatenate([np.zeros(REACH, np.uint64), lowest, np.zeros(REACH, np.uint64)])
        chosen = np.flatnonzero(_slide(padded, REACH + 1, np.maximum) == hashes)
        first, last = np.maximum(start, start + chosen - REACH), np.minimum(end, start + chosen + LENGTH)
        around = mix(range_hash(running, first, last) + (last - first).astype(np.uint64))
        found.append((np.full(len(chosen), text), chosen, hashes[chosen], around))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _first_of(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """In sorted order, whether a row's keys differ from those of the row before."""
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    return fresh


def _seen_before(fresh: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """In sorted order, whether the first place with a row's surroundings has them earlier.

    Anchors of one short text may all have the whole text around them, which is no repeat of itself.
    """
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
    start = np.maximum(0, (place >> 16) - REACH)
    other = (doc != doc[first]) | (place & 0xFFFF != place[first] & 0xFFFF)
    return ~fresh & (other | (start > start[first]))


def _deal_anchors(parts: int):
    """Task: the batch's anchors by hash range; repeats within the batch go straight to the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "tag"))
            found = []
            for row, _, data, offsets in byte_slices(batch["text"], 1 << 18):
                text, place, hashes, around = anchors(data, offsets)
                found.append((hashes, around, ids[row + text], place << 16 | tags[row + text]))
            if not found:
                continue
            hashes, around, doc, place = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((place >> 16, place & 0xFFFF, doc, around, hashes))
            order = order[_first_of(order, hashes, doc, place)]  # a repeated row is the same document
            again = _seen_before(_first_of(order, hashes, around), doc[order], place[order])
            known, order = order[again], order[~again]
            none = b""
            rows = [(parts + int(ids[0]) % parts, none, none, doc[known].tobytes(), place[known].tobytes())] if len(known) else []
            cuts = np.searchsorted(hashes[order], (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64))
            for part, piece in enumerate(np.split(order, cuts)):
                if len(piece):
                    rows.append((part, *(c[piece].tobytes() for c in (hashes, around, doc, place))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(
                    zip(*rows, strict=True))], list("phade"))
    return run


def _match_anchors(parts: int):
    """Task: anchors with an earlier equal place (FULL), and those whose bytes must be compared (PARTLY)."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        hashes, around = (np.frombuffer(b"".join(frame[c]), np.uint64) for c in "ha")
        doc, place = (np.frombuffer(b"".join(frame[c]), np.int64) for c in "de")
        if frame["p"].iloc[0] >= parts:
            kind, hashes = np.full(len(doc), FULL), np.zeros(len(doc), np.uint64)
        else:
            order = np.lexsort((place >> 16, place & 0xFFFF, doc, around, hashes))
            order = order[_first_of(order, hashes, doc, place)]
            hashes, around, doc, place = (c[order] for c in (hashes, around, doc, place))
            straight = np.arange(len(doc))
            again, group = _seen_before(_first_of(straight, hashes, around), doc, place), _first_of(straight, hashes)
            left = np.add.reduceat((~again).astype(np.int64), np.flatnonzero(group)) if len(doc) else again
            several = np.repeat(left > 1, np.diff(np.append(np.flatnonzero(group), len(doc))))
            wanted = again | several
            kind, hashes, doc, place = np.where(again, FULL, PARTLY)[wanted], hashes[wanted], doc[wanted], place[wanted]
        return pd.DataFrame({"id": doc, "tag": (place & 0xFFFF).astype(np.int32), "at": place >> 16,
                             "kind": kind.astype(np.int32), "hash": hashes.view(np.int64)})
    return run


def repeated_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The rotations of ``text`` in order, and which of them differ from the one before within ``length`` letters.

    The last letter must occur once.  ``differs`` starts with the first letters; each round
    extends every interval backwards by each letter: two neighbours in the extended
    interval differ if a border lay between the places they came from.
    """
    n = len(text)
    base = max(n, int(text.max()) + 1)
    rank, span = text.astype(np.int64), 1
    while True:
        key = rank * base + np.roll(rank, -span)
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        if rank[order[-1]] == n - 1:
            break
        span *= 2
    before = text[order - 1]
    came_from = np.argsort(before, kind="stable")
    letter = before[came_from]
    differs = np.concatenate([[True], letter[1:] != letter[:-1]])
    undecided = np.flatnonzero(~differs)
    for _ in range(length - 1):
        borders = np.cumsum(differs)
        split = borders[came_from[undecided]] > borders[came_from[undecided - 1]]
        differs[undecided[split]] = True
        undecided = undecided[~split]
        if not len(undecided):
            break
    return order, differs


def _compare(rows: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, offset) of the strings around a core that also start earlier.

    A row is the letters before the core, the core as one letter, and as many letters
    after it.  ``start`` orders the first letters of all rows over the whole corpus.
    """
    count, width = rows.shape
    length = width // 2 + 1
    text = np.full((count, width + 1), OUTSIDE, np.int64)
    text[:, :width] = rows
    order, differs = repeated_prefixes(np.append(text.ravel(), OUTSIDE - 1), length)
    row, offset = np.divmod(order, width + 1)
    outside = np.concatenate([np.zeros((count, 1), int), np.cumsum(rows == OUTSIDE, 1)], 1)
    whole = np.zeros((count + 1, width + 1), bool)
    whole[:count, :length] = outside[:, length:] == outside[:, :length]
    valid = whole[row, offset]
    row, offset, group = row[valid], offset[valid], np.cumsum(differs)[valid]
    if not len(row):
        return row, offset
    place = start[row] + offset
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    earliest = np.repeat(np.minimum.reduceat(place, first), np.diff(np.append(first, len(group))))
    again = place > earliest
    return row[again], offset[again]


def _shared_letters(around: np.ndarray, hashes: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of anchor and letters that strings starting from ``low`` to ``high`` share, and whether all lie in the text."""
    core = around[:, high:low + LENGTH]
    base = np.arange(len(core)) * core.shape[1]
    shared = range_hash(prefix_hash(core.ravel()), base, base + core.shape[1])
    return mix(shared) + mix(hashes.view(np.uint64)), (core != OUTSIDE).all(1)


def _join_spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of starts, overlapping or neighbouring ones made one."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    fresh = np.ones(len(first), bool)
    fresh[1:] = first[1:] > last[:-1] + 1
    return first[fresh], last[np.append(fresh[1:], True)] if len(first) else last


def _compare_surroundings(frame: pd.DataFrame) -> pd.DataFrame:
    """Task: repeated strings around anchors of one hash range, as spans of their texts."""
    frame = frame.sort_values(["id", "tag", "at"], ignore_index=True)
    around = np.frombuffer(b"".join(frame["bytes"]), np.uint8).reshape(len(frame), -1)
    ids, tags, at, hashes = (frame[c].to_numpy(np.int64) for c in ("id", "tag", "at", "hash"))
    new_text = _first_of(np.arange(len(frame)), ids, tags)
    # a place's number over all texts: the text's number, then the place in it
    place = ((np.cumsum(new_text).astype(np.int64) - 1) << 32) + at - REACH
    spans = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    # strings that start in one quarter of the reach share a long core; where it is unique there is no repeat
    todo = [(low, low + REACH // 4, np.arange(len(frame))) for low in range(0, REACH, REACH // 4)]
    while todo:
        low, high, rows = todo.pop()
        cores, whole = (np.concatenate(c) for c in zip(*(
            _shared_letters(around[part], hashes[part], low, high) for part in np.split(rows, range(ROWS, len(rows), ROWS))), strict=True))
        rows, cores = rows[whole], cores[whole]
        order = np.argsort(cores, kind="stable")
        fresh = _first_of(order, cores)
        size = np.diff(np.append(np.flatnonzero(fresh), len(order)))
        size = np.repeat(size, size)
        # a core in very many places: fewer starts at a time share a longer core and leave fewer letters to compare
        common = (size > ROWS) & (high - low > 1)
        if common.any():
            middle, often = (low + high) // 2, np.sort(rows[order[common]])
            todo += [(low, middle, often), (middle, high, often)]
        compared = (size > 1) & ~common
        order, letter = rows[order[compared]], np.cumsum(fresh)[compared] + 256
        begin = 0
        while begin < len(order):  # whole cores, about ROWS rows at a time
            end = int(np.searchsorted(letter, letter[min(begin + ROWS, len(order)) - 1], "right"))
            part = order[begin:end]
            text = np.concatenate([around[part, low:high], letter[begin:end, None],
                                   around[part, low + LENGTH:high + LENGTH]], 1)
            row, offset = _compare(text, place[part] + low)
            start = place[part[row]] + low + offset
            spans.append(_join_spans(start, start))
            begin = end
    first, last = _join_spans(*(np.concatenate(c) for c in zip(*spans, strict=True)))
    text = first >> 32
    return pd.DataFrame({"id": ids[new_text][text], "tag": tags[new_text][text].astype(np.int32), "start": first & 0xFFFFFFFF,
                         "end": (last & 0xFFFFFFFF) + LENGTH})


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``kept`` (the bytes left) and ``removed`` (spans taken out).

    ``doc_id`` is a whole number; earlier means a smaller id, or an earlier start in the
    same text.  Rows that repeat id and text count as one document.  A NULL text is empty, a NULL id
    comes first.  Cuts fall between bytes, so ``kept`` need not be valid UTF-8.
    """
    spark = docs.sparkSession
    # more text makes more groups, not larger ones
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    parts = max(256, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // GROUP_BYTES)
    least = F.lit(np.iinfo(np.int64).min).cast("long")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text")).withColumns({
        "id": F.coalesce("doc", least), "tag": F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int")})
    long = rows.where(F.octet_length("text") >= LENGTH)
    matched = write_once(long.select("id", "tag", "text").mapInArrow(
        _deal_anchors(parts), "p int, h binary, a binary, d binary, e binary").groupBy("p").applyInPandas(
        _match_anchors(parts), "id long, tag int, at long, kind int, hash long"), "anchors")

    partly = matched.where(F.col("kind") == PARTLY).groupBy("id", "tag").agg(
        F.collect_list("at").alias("places"), F.collect_list("hash").alias("hashes"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            for start in range(0, len(batch), 200):
                out = []
                for doc, tag, body, places, hashes in zip(*(batch[c].slice(start, 200).to_pylist() for c in (
                        "id", "tag", "text", "places", "hashes")), strict=True):
                    edge = b"\xff" * LENGTH
                    body = edge + body.encode("utf-8") + edge
                    for at, h in zip(places, hashes, strict=True):
                        out.append(((h >> 40) % parts, doc, tag, at, h, body[at + LENGTH - REACH:at + 2 * LENGTH]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                                     ["p", "id", "tag", "at", "hash", "bytes"])

    once = long.select("id", "tag", "text").join(partly, ["id", "tag"])
    compared = once.mapInArrow(surroundings, "p int, id long, tag int, at long, hash long, bytes binary").groupBy("p").applyInPandas(
        _compare_surroundings, "id long, tag int, start long, end long")
    full = matched.where(F.col("kind") == FULL).select("id", "tag", (F.col("at") - REACH).alias("start"), (F.col("at") + LENGTH).alias("end"))
    spans = write_once(full.unionByName(compared).groupBy("id", "tag").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "repeat-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                kept, removed, sizes = [], [], []
                for body, starts, ends in zip(*(part[c].to_pylist() for c in ("text", "starts", "ends")), strict=True):
                    body, at, gone, left = body.encode("utf-8"), 0, [], []
                    for start, end in sorted(zip(starts or (), ends or (), strict=True)):
                        start, end = max(0, start), min(end, len(body))
                        if gone and start <= gone[-1]["end"]:
                            gone[-1]["end"] = max(end, gone[-1]["end"])
                        else:
                            gone.append({"start": start, "end": end})
                    for g in gone:
                        left.append(body[at:g["start"]])
                        at = g["end"]
                    kept.append(b"".join([*left, body[at:]]))
                    removed.append(gone)
                    sizes.append(len(body))
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                                                  pa.array(removed, span)], ["doc", "n_bytes", "kept", "removed"])

    return rows.join(spans, ["id", "tag"], "left").select("doc", "text", "starts", "ends").mapInArrow(
        cut, "doc long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>").withColumnRenamed("doc", doc_id)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages that occurred before."""
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
