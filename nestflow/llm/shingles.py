"""Word shingles of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than blank and the control characters 9 to 13; A-Z count as a-z.
A document's shingles are its runs of ``width`` consecutive words; a document with fewer words has
its whole word sequence as its only shingle, and one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
# One random value per byte; upper-case letters take the value of their lower-case form.
_BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# An odd multiplier and its inverse modulo 2**64 make word hashes independent of the position.
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, SEGMENT_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hash each word from prefix sums, in segments of about a megabyte to bound memory.

    ``values`` has one random value per byte; by default, A-Z have those of a-z.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, side="right")))
        segment = values[data[low : ends[last - 1]]]
        sums = np.zeros(len(segment) + 1, dtype=np.uint64)
        np.cumsum(segment * power_table(_BASE, len(segment))[: len(segment)], out=sums[1:])
        at, to = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[to] - sums[at]) * power_table(_INVERSE, len(segment))[at]
        first = last
    return mix(out)


def in_slices(batch: pa.RecordBatch, *text_columns: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, or one row with more."""
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False) for c in text_columns)
    turns = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
    for start, end in zip([0, *turns], [*turns, batch.num_rows]):
        yield batch.slice(start, end - start)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a null text has none."""
    slices = in_slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0)
    return [shingles for part in slices for shingles in _sets(part.column(0), width)]


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    column = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(column):
        return []
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if bounds[-1] == bounds[0]:
        return [np.empty(0, dtype=np.uint64)] * len(column)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_IS_SPACE[data]
    # A word also ends where its text ends, even if the next text starts with a letter.
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    words = word_hashes(data, starts, ends)
    factors = power_table(0xD6E8FEB86659FD93, width + 1)
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * factors[k]
    rolled = mix(rolled)
    sets = []
    at = np.searchsorted(starts, bounds)
    for low, high in zip(at[:-1], at[1:]):
        if high - low >= width:
            sets.append(np.unique(rolled[low : high - width + 1]))
        elif high > low:
            short = (words[low:high] * factors[: high - low]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(high - low)], dtype=np.uint64)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
