"""Byte-pair encoding and decoding with a published vocabulary.

Reads a tokenizer file of the kind with word ends: text is normalised to composed
lower case, cut into words by a pattern, and each word's bytes are merged pair by
pair.  The merges of a word are found with a segment tree over the ranks of adjacent
pairs: its root is the leftmost pair of lowest rank, and a merge changes two leaves,
so a word of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import documents

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose encodings a Python worker remembers.  When half of them are new, those not met since are forgotten.
REMEMBERED_WORDS = 150_000
#: Texts encoded before their tokens are handed on.
ROWS_PER_BATCH = 500


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeTree:
    """Minimum over the adjacent pairs of one word, as a segment tree of wide nodes.

    Each leaf holds rank * length + place of a pair, so the root is the leftmost pair of
    lowest rank.  A node covers ``WIDTH`` nodes below it; most words fit into the root.
    """

    WIDTH = 32

    def __init__(self, leaves: list[int]):
        self.levels = [leaves]
        while len(self.levels[-1]) > self.WIDTH:
            below = self.levels[-1]
            self.levels.append([min(below[i:i + self.WIDTH]) for i in range(0, len(below), self.WIDTH)])

    def update(self, *places: int) -> None:
        """Renew the nodes above changed leaves."""
        for below, above in zip(self.levels, self.levels[1:], strict=False):
            places = {p // self.WIDTH for p in places if 0 <= p < len(below)}
            for p in places:
                above[p] = min(below[p * self.WIDTH:(p + 1) * self.WIDTH])


class Tokenizer:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        characters, end = _byte_characters(), model["end_of_word_suffix"] or ""
        self.inner = [self.ids.get(characters[b]) for b in range(256)]
        self.last = [self.ids.get(characters[b] + end) for b in range(256)]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        #: A pair's key is first * base + second; its rank is its place in ``merged``, the ids of the joined pairs.
        self.base = 1 + max(self.ids.values())
        pairs = [(self.ids[a] * self.base + self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.ranks = {pair: rank for rank, (pair, _) in enumerate(pairs)}
        self.merged = [joined for _, joined in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        ascii_pattern = pattern.replace(r"[\p{L}]", "[A-Za-z]").replace(r"[\p{N}]", "[0-9]").replace(r"\p{L}\p{N}", "A-Za-z0-9")
        self.ascii_pattern = re.compile(ascii_pattern, re.ASCII) if r"\p" not in ascii_pattern else self.word_pattern
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.tokens = np.full(size, None, object)
        for token, i in chain(self.ids.items(), self.special.items()):
            self.tokens[i] = token
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """The ids of one word, as 32-bit numbers."""
        data = word.encode("utf-8")
        symbols = [self.inner[b] for b in data[:-1]]
        symbols.append(self.last[data[-1]])
        if None in symbols:  # bytes that the vocabulary lacks are passed over
            symbols = [s for s in symbols if s is not None]
        n, base, merged = len(symbols), self.base, self.merged
        get, no_rank = self.ranks.get, len(merged)
        none = no_rank * n
        leaves = [get(a * base + b, no_rank) * n + i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))] or [none]
        tree = MergeTree(leaves)
        top, deep = tree.levels[-1], len(tree.levels) > 1
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while (best := min(top)) < none:
            i = best % n
            j = after[i]
            after[i] = k = after[j]
            symbols[i] = joined = merged[best // n]
            symbols[j] = -1
            if k < n:
                before[k] = i
                leaves[j] = none
                leaves[i] = get(joined * base + symbols[k], no_rank) * n + i
            else:
                leaves[i] = none
            h = before[i]
            if h >= 0:
                leaves[h] = get(symbols[h] * base + joined, no_rank) * n + h
            if deep:
                tree.update(h, i, j)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii_pattern.findall(text.lower())
        # lower case is taken letter by letter, so a final sigma gets no special form
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.word_pattern.findall(text.lower())

    def encode(self, text: str) -> np.ndarray:
        out = []
        parts = self.split_special.split(text) if self.split_special else [text]
        for number, part in enumerate(parts):
            if number % 2:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            words = self.words(part)
            if len(self.known) > REMEMBERED_WORDS // 2:
                self.known, self.older = {}, self.known
            known, older = self.known, self.older
            for word in set(words).difference(known):
                known[word] = older.get(word) or self.word(word)
            out.append(b"".join(map(known.__getitem__, words)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by a space; ids outside the vocabulary are passed over."""
        inside = ids[(ids >= 0) & (ids < len(self.tokens))]
        return " ".join(t for t in self.tokens[inside].tolist() if t is not None)


@cache
def load(path: str) -> Tokenizer:
    """One tokenizer per file and Python worker."""
    return Tokenizer(path)


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _with_columns(frame: DataFrame, source: str, added: dict[str, str], convert) -> DataFrame:
    """Add columns (name to type), made from column ``source`` a few hundred rows at a time."""
    kept = [c for c in frame.columns if c not in added]
    held = "_source" if source in added else source
    selected = frame.select(*kept, *([F.col(source).alias(held)] if held != source else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *convert(part[held])], [*kept, *added])

    types = dict(frame.dtypes) | added
    return selected.mapInArrow(run, ", ".join(f"`{c}` {types[c]}" for c in [*kept, *added]))


def _encoded(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    lists = [tokenizer.encode(t or "") for t in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *lists])))


def _decoded(tokenizer: Tokenizer, lists: pa.Array) -> pa.Array:
    none = np.zeros(0, np.int32)
    return pa.array([tokenizer.decode(none if x.values is None else x.values.to_numpy(zero_copy_only=False))
                     for x in lists], pa.string())


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """Add the token ids of every whole text; NULL and blank texts give an empty list.

    ``vocabulary`` is a file that every executor can open; by default the
    49k word vocabulary in the folder of the environment variable TOKENIZER_DIR.
    """
    path = vocabulary_path(vocabulary)
    return _with_columns(docs, text, {ids: "array<int>"}, lambda texts: [_encoded(load(path), texts)])


def decode(docs: DataFrame, ids: str = "ids", text: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add the text that a row's ids stand for; a NULL list gives an empty text."""
    path = vocabulary_path(vocabulary)
    return _with_columns(docs, ids, {text: "string"}, lambda lists: [_decoded(load(path), lists)])


def encode_and_decode(docs: DataFrame, text: str = "text", ids: str = "ids", decoded: str = "decoded",
                      vocabulary: str | None = None) -> DataFrame:
    """``encode`` and then ``decode`` in one pass, for checks of what a model will see."""
    path = vocabulary_path(vocabulary)

    def convert(texts: pa.Array) -> list[pa.Array]:
        lists = _encoded(load(path), texts)
        return [lists, _decoded(load(path), lists)]

    return _with_columns(docs, text, {ids: "array<int>", decoded: "string"}, convert)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    coded = encode_and_decode(docs)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
