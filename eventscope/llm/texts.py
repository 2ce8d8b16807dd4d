"""Arrow text columns as flat byte arrays, with words and word shingles as hashes.

All functions work on one Arrow batch at a time inside a Spark task. A word is a
maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_RANDOM = np.random.Generator(np.random.PCG64(20240601))
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED_CODES = BYTE_CODES.copy()
_LOWERED_CODES[65:91] = BYTE_CODES[97:123]
_PLACE_CODES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_LENGTH_CODES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64)
HASH_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the whole output."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most ``max_bytes`` (a longer text comes alone)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and the offsets at which its texts begin and end."""
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the range of its words (one offset more than texts).

    ``is_word`` says for each byte value whether it belongs to words.
    """
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= edge[1:-1] | ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= edge[1:-1] | ~inside[1:]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(HASH_BASE, -1, 2**64)
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.multiply.accumulate(np.full(n, base, np.uint64))]) for base in (HASH_BASE, inverse))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of every word; ``lower`` treats A-Z as a-z."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWERED_CODES if lower else BYTE_CODES)[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of five words of each text, in text order, and the range of each text.

    A text of one to four words gives one hash of its whole sequence, a text without words none.
    """
    counts = np.diff(ranges)
    made = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(ranges[:-1] - out[:-1], made) + np.arange(out[-1])
    size = np.minimum(np.repeat(counts, made), SHINGLE_WORDS)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = _LENGTH_CODES[size]
    for k in range(SHINGLE_WORDS):
        total = total + np.where(size > k, padded[at + k], np.uint64(0)) * _PLACE_CODES[k]
    return mixed(total), out


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over one byte array cut at the offsets."""
    data = np.ascontiguousarray(data)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
