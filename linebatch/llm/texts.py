"""Text columns as numpy arrays: byte slices of Arrow columns and hashed words.

Operators that work on whole texts in Arrow batches share these helpers.  All
work is vectorised over the bytes of many texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_LONG_WORD = 32

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("A"):ord("Z") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[128:] = True

#: Everything but the space and the control characters 9 to 13.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null reads as the empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), offsets


def row_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (first, end) of about ``most`` bytes each; a longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield first, end
        first = end


def batch_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``most`` bytes."""
    for batch in batches:
        for first, end in row_slices(batch.column(column), most):
            yield batch.slice(first, end - first)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data`` and, for each text, the number of words before it.

    A word is a longest run of ``word_bytes`` within one text.  ``offsets`` must begin at 0.
    """
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins, ends = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; equal bytes have equal hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    lengths = ends - starts
    out = mixed(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    for at in range(0, _LONG_WORD, 8):
        todo = slice(None) if at == 0 else np.flatnonzero((lengths > at) & (lengths <= _LONG_WORD))
        if at and not len(todo):
            break
        part = words[starts[todo] + at] & keep[np.minimum(lengths[todo] - at, 8)]
        out[todo] = mixed(out[todo] * np.uint64(0x9E3779B97F4A7C15) + part)
    for i in np.flatnonzero(lengths > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def hashed_words(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, A-Z lower-cased, and the number of words before each row."""
    data, offsets = text_bytes(column)
    data, offsets = LOWER[data[offsets[0]:offsets[-1]]], offsets - offsets[0]
    starts, ends, rows = word_bounds(data, offsets, word_bytes)
    return hash_spans(data, starts, ends), rows


def int_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows of integers from one flat array and the rows' offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
