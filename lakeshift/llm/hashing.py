"""Vectorised 64-bit hashes of the words and word sequences in Arrow string columns.

A word's hash is a polynomial over a random value per byte, taken as a difference of
prefix sums, so a whole chunk of texts is hashed with a few NumPy passes over its bytes.
Equal words have equal hashes in every process; different words collide with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20240229))
VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = VALUES.copy()
_LOWERED[65:91] = VALUES[97:123]
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
CHUNK_BYTES = 4 << 20
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about CHUNK_BYTES of text each; one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins (one more entry ends
    the last). A null text has no bytes."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in the bytes of ``text_bytes(texts)``."""
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_IS_SPACE[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, in order, and where each text's words begin
    (one more entry ends the last). ``lower`` treats A-Z as a-z."""
    raw, offsets = text_bytes(texts)
    starts, stops = word_places(texts)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWERED if lower else VALUES)[raw] * powers(BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * powers(INVERSE, len(raw) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words that stay within one text, in order, and
    where each text's runs begin."""
    n = len(hashes) - length + 1
    counts = np.maximum(np.diff(first) - length + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0 or not begin[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(BASE) + hashes[k: k + n]
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    return mix(total[at]), begin
