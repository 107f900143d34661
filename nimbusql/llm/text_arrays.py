"""Texts of an Arrow column as flat byte arrays, with word spans and rolling hashes.

The operators that look at every word or byte work on a few megabytes of text
at a time with these arrays, so a task's memory follows the slice size or the
longest single text, never the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
#: Bytes that separate words: tab to carriage return, and space.
SPACES = (9, 10, 11, 12, 13, 32)
IN_WORD = np.ones(256, bool)
IN_WORD[list(SPACES)] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`utf8`."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        lo = 0
        while lo < len(ends):
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of ``letters`` within a text, and each text's bounds among them."""
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    ends = heads[heads > 0] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each pair of neighbouring offsets."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers_to(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _powers_to(base, 1 << max(21, int(n).bit_length()))[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, from which :func:`span_hashes` reads any span's hash."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each span; equal bytes give equal hashes wherever they lie."""
    return mix((prefix[ends] - prefix[starts]) * _powers(_INVERSE, len(prefix))[starts])


def word_runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and each text's bounds among the runs.

    A text of fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(bounds)
    at, ends = np.arange(len(hashes)), np.repeat(bounds[1:], counts)
    joined, factor = hashes.copy(), 1
    for k in range(1, size):
        factor = factor * _BASE % (1 << 64)
        there = at[: len(at) - k] + k < ends[: len(at) - k]
        joined[: len(at) - k][there] += hashes[k:][there] * np.uint64(factor)
    full = (at + size <= ends) | (at == np.repeat(bounds[:-1], counts)) & np.repeat(counts < size, counts)
    return mix(joined[full]), np.concatenate([[0], np.cumsum(np.where(counts < size, np.minimum(counts, 1), counts - size + 1))])
