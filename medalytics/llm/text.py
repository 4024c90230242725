"""Vectorised work on the texts of an Arrow batch.

A slice of a batch is one flat array of UTF-8 bytes plus the offsets of its
texts. Words, shingles and their 64-bit hashes are computed for the whole
slice at once, so the cost per byte is a few array operations and the memory
of a task is bounded by the slice, not by the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a single longer text forms a slice of its own.
SLICE_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20240229)
_VALUES = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]  # A-Z hash as a-z
_STEP = _rng.integers(1, 2**63, 5, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a slice: byte range, index of the text and hash of each."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(flat(batch.column(text))[1])
        group = np.cumsum(sizes) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; a null text is empty."""
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        kind = np.int64
    else:
        kind = np.int32
    if column.null_count:
        column = column.fill_null(b"" if "binary" in str(column.type) else "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at * 0
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a finaliser with two multiplications)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:n]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                 fold: bool = True) -> np.ndarray:
    """64-bit hash of each byte range ``start:end``; ``fold`` ignores ASCII case.

    Ranges with equal bytes have equal hashes wherever they stand, because
    the sum of weighted bytes is shifted back to the range's start.
    """
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _VALUES)[data] * _power_table(_BASE, n), out=sums[1:])
    h = (sums[end] - sums[start]) * _power_table(_INVERSE, n + 1)[start]
    return mix(h + (end - start).astype(np.uint64))


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every run of non-space bytes."""
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    word = ~SPACE[data]
    edge = np.zeros(n + 1, bool)  # a text begins here
    edge[offsets] = True
    before = np.concatenate([[False], word])
    after = np.concatenate([word, [False]])
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """Words of every text with their hashes."""
    start, end, doc = word_ranges(data, offsets)
    return Words(start, end, doc, range_hashes(data, start, end, fold))


def window_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` (at most 5) consecutive word hashes."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(h) - n + 1, np.uint64)
    for i in range(n):
        out += mix(h[i:len(h) - n + 1 + i] * _STEP[i])
    return mix(out)


def shingles(doc: np.ndarray, h: np.ndarray, n_docs: int, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of each distinct ``n``-word shingle, sorted by both.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.bincount(doc, minlength=n_docs)
    keys = window_hashes(h, n)
    same = doc[:len(keys)] == doc[n - 1:] if len(keys) else np.zeros(0, bool)
    owner, keys = doc[:len(keys)][same], keys[same]
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    short = [(d, mix(window_hashes(h[first[d]:first[d] + counts[d]], int(counts[d]))
                     + np.uint64(counts[d]))[0])
             for d in np.flatnonzero((counts > 0) & (counts < n))]
    if short:
        owner = np.concatenate([owner, np.array([d for d, _ in short])])
        keys = np.concatenate([keys, np.array([k for _, k in short], np.uint64)])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], keys[new]
