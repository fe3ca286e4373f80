"""Numpy helpers for the text operators: hashes and ragged arrays within one Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Odd multiplier of the polynomial hashes (the 64-bit golden ratio).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit ``values`` over the whole word (splitmix64's finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: One random 64-bit number for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def slice_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all elements of the slices ``[start, start + length)``, one slice after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts`` and the offsets of each within them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs ``(first, length)`` of rows whose ``sizes`` add up to ``limit`` at most, or of one larger row.

    Working arrays are several times the size of a text, so operators go
    through an Arrow batch run by run to bound their memory.
    """
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, last - first
        first = last


def blocks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """``texts`` in runs of at most ``limit`` bytes, or of one longer text."""
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0), dtype=np.int64)
    return (texts.slice(*run) for run in row_blocks(sizes, limit))
