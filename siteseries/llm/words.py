"""Vectorised word boundaries and hashes over Arrow text columns.

Used inside Spark tasks: a batch's texts are handled as one byte array, cut into
slices of bounded size, so memory does not depend on the batch.  A word is a run of
bytes other than the space and tab to carriage return; NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets): whole texts, about ``slice_bytes`` at a time."""
    column = texts.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it."""
    inside = ~IS_SPACE[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, np.concatenate([inside[1:], [False]]) if len(data) else inside
    before[offsets] = False  # no word runs on from one text into the next
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@cache
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    size = 1 << log_size
    return (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _BASE)])),
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, inverse)])))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(20, int(size).bit_length()))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)  # A to Z
    return mix(codes + np.uint64(1))


def prefix_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash; ``range_hash`` turns two of its values into a substring's hash."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * powers(len(data))[0][:len(data)], out=running[1:])
    return running


def range_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (running[ends] - running[starts]) * powers(len(running))[1][starts]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, equal wherever the word stands; ``lower`` folds A-Z."""
    return mix(range_hash(prefix_hash(data, lower), starts, ends) + (ends - starts).astype(np.uint64))
