"""Whole texts as byte arrays: words, lines and their hashes, computed with numpy.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The functions
here work on that buffer directly, so no Python string is made per word.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of runs of whole texts, in order; null counts as empty.

    A block holds at most ``limit`` bytes, or a single longer text.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE):
    """(start, end, row) of every maximal run of bytes that are no separators."""
    inside = ~separator[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def line_spans(data: np.ndarray, offsets: np.ndarray):
    """(start, end, row) of every line, as splitting each text at newlines gives them."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.concatenate((offsets[:-1], breaks + 1))
    rows = np.concatenate((np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1))
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = np.empty_like(starts)
    ends[:-1] = np.where(rows[1:] == rows[:-1], starts[1:] - 1, offsets[rows[:-1] + 1])
    ends[-1:] = offsets[-1]
    return starts, ends, rows


@functools.cache
def _powers(base: int) -> np.ndarray:
    """base ** 0 .. base ** CHUNK, modulo 2 ** 64."""
    steps = np.full(CHUNK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def power_at(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponent modulo 2 ** 64, for any exponents from 0."""
    low, high = _powers(base)[exponents % CHUNK], exponents // CHUNK
    if not high.size or not high.max():
        return low
    steps = np.array([pow(base, CHUNK * k, 1 << 64) for k in range(int(high.max()) + 1)], np.uint64)
    return low * steps[high]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and don't overlap.

    A polynomial over the bytes, taken as the difference of prefix sums, which
    are kept at the span borders only.
    """
    borders = np.column_stack((starts, ends)).ravel()
    sums = np.empty(len(borders), np.uint64)
    total = np.zeros(1, np.uint64)
    for at in range(0, len(data) + 1, CHUNK):
        part = data[at:at + CHUNK]
        scale = np.array([pow(BASE, at, 1 << 64)], np.uint64)
        prefix = np.concatenate((total, (part.astype(np.uint64) + np.uint64(1)) * (_powers(BASE)[:len(part)] * scale)))
        np.cumsum(prefix, out=prefix)
        low, high = np.searchsorted(borders, (at, at + CHUNK))
        sums[low:high] = prefix[borders[low:high] - at]
        total = prefix[-1:]
    inverse = pow(BASE, -1, 1 << 64)
    return mixed((sums[1::2] - sums[::2]) * power_at(inverse, starts))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_before(mask: np.ndarray) -> np.ndarray:
    """How many true entries lie before each position, the end included."""
    return np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))


def release_unused_memory() -> None:
    """Gives back to the system what this process has freed, which the allocators would keep."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def output_schema(schema) -> str:
    """A Spark schema string from (name, type) pairs."""
    return ", ".join(f"`{name}` {kind}" for name, kind in schema)
