"""Columns of text as NumPy arrays: whole batches of words without a Python loop per word.

Unless said otherwise, a word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Every function takes whole texts; ``slices`` only bounds how many rows are
worked on at a time, so a text longer than the bound makes a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: Bytes that are hashed at a time.
HASH_BYTES = 1 << 19
#: Bytes that stand between words: blanks, or everything in ASCII but small letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
MARKS = np.arange(256) < 128
MARKS[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1)]] = False
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


class Words(NamedTuple):
    """The words of some texts: byte spans in ``data``; text i has words first[i]:first[i+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def binary_column(column: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """``column`` as one large binary array; null becomes empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    return column.fill_null(b"") if column.null_count else column


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and each text's offset in it (one more than texts)."""
    column = binary_column(column)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose texts hold about ``max_bytes`` each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        cuts = np.flatnonzero(np.diff(offsets[:-1] // max_bytes)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for low, high in zip(edges, edges[1:]):
            yield batch.slice(low, high - low)
    give_back_memory()


def give_back_memory() -> None:
    """Returns freed memory to the system: idle workers share an executor's limit with busy ones."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def words_of(column: pa.Array, between: np.ndarray = SPACES) -> Words:
    """The words of each text of ``column``, with the bytes that ``between`` marks between them."""
    data, offsets = text_bytes(column)
    filled = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    gap = np.concatenate([[True], ~filled, [True]])
    starts = np.flatnonzero(filled & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(filled & (gap[2:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def places_from(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's words that ``kept`` marks, joined by one space."""
    kept = np.flatnonzero(kept)
    size = words.ends[kept] - words.starts[kept] + 1
    data = np.append(words.data, np.uint8(32))[places_from(words.starts[kept], size)]
    ends = np.cumsum(size)
    data[ends - 1] = 32
    edges = np.concatenate([[0], ends])[np.searchsorted(kept, words.first)]
    texts = [bytes(data[a : max(a, b - 1)]) for a, b in zip(edges, edges[1:])]
    return pa.array(texts, pa.binary()).cast(pa.string())


def lower_ascii(column: pa.Array) -> pa.Array:
    """``column`` with A-Z lower-cased and every other character kept."""
    data, offsets = text_bytes(column)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.copy()), pa.py_buffer(data)]
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that close inputs end far apart."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2 to the 64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes alone.

    Bytes are worked on in runs of ``HASH_BYTES``, so a very long text costs little more memory
    than its words' hashes.
    """
    out = np.empty(len(words.starts), np.uint64)
    low = 0
    while low < len(out):
        origin = int(words.starts[low])
        high = int(np.searchsorted(words.ends, origin + HASH_BYTES, "right"))
        high = min(max(low + 1, high), len(out))
        size = int(words.ends[high - 1]) - origin
        room = 1 << max(HASH_BYTES.bit_length() - 1, (size - 1).bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            _byte_values()[words.data[origin : origin + size]] * _powers(_BASE, room)[:size],
            out=sums[1:],
        )
        start, end = words.starts[low:high] - origin, words.ends[low:high] - origin
        inverse = _powers(pow(_BASE, -1, 1 << 64), room)[start]
        out[low:high] = mixed((sums[end] - sums[start]) * inverse)
        low = high
    return out


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words inside one text, and where each starts."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + count]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[:count] == text[size - 1 :]) if count else np.zeros(0, np.int64)
    return mixed(total[starts]), starts
