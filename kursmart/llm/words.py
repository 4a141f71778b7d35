"""Words of many texts at once: numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes outside space and 0x09-0x0D, so words never depend on a locale or a
Unicode version. Texts are handled in slices of a few megabytes, which bounds a task's memory
whatever the size of an Arrow batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def freeing(rows: Callable) -> Callable:
    """A function for ``mapInArrow`` that returns its unused memory to the system when a task ends.

    Spark keeps a Python process for later tasks, and a process keeps what it once allocated.
    """

    @wraps(rows)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from rows(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
            if trim:
                trim(0)

    return run


SLICE_BYTES = 1 << 19
WORD_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xD6E8FEB86659FD93

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUE = np.random.default_rng(20200101).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes each; a longer text is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, stop
        row = stop


REMEMBERED_POWERS = 1 << 20


def _powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i below ``length``."""
    out = []
    for value in (base, pow(base, -1, 1 << 64)):
        powers = np.full(length, value, np.uint64)
        powers[:1] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


_usual_powers = lru_cache(maxsize=2)(_powers)


def powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_powers``, kept in memory for the lengths that slices usually have."""
    if length > REMEMBERED_POWERS:
        return _powers(base, length)
    up, down = _usual_powers(base, REMEMBERED_POWERS)
    return up[:length], down[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over the whole result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last byte of every word; a word never crosses from one text to the next."""
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[:n])
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts = inside[:n].copy()
    starts[1:] &= ~inside[: n - 1] | edge[1:n]
    return np.flatnonzero(starts), np.flatnonzero(inside[:n] & (~inside[1:] | edge[1:]))


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``first`` to its ``last``: a polynomial over random byte values."""
    up, down = powers(WORD_BASE, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up, out=total[1:])
    return mix((total[last + 1] - total[first]) * down[first])


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; all others stay."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word (one more at the end)."""
    first, last = word_spans(data, offsets)
    return span_hashes(data, first, last), np.searchsorted(first, offsets, side="left")


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive words (empty if there are fewer)."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    up, down = powers(WINDOW_BASE, n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up, out=total[1:])
    return mix((total[width:] - total[:-width]) * down[: n - width + 1])


def rolling_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
