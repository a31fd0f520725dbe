"""Words of Arrow text columns as arrays: where they stand, their hashes, and hashes of word runs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nestflow.llm.shingles import mix, power_table, word_hashes

BYTE_VALUES = np.random.Generator(np.random.PCG64(20240301)).integers(0, 2**64, 256, dtype=np.uint64)
WORDS_AT_ONCE = 1 << 15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RUN_BASE = 0xD6E8FEB86659FD93
_RUN_INVERSE = pow(_RUN_BASE, -1, 2**64)


def strings_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 strings at the given byte positions, without copying one by one."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    body = np.empty(offsets[-1], dtype=np.uint8)
    # The places of single bytes take many times the room of the text, so they are made for some words at a time.
    for low in range(0, len(sizes), WORDS_AT_ONCE):
        part, end = slice(low, low + WORDS_AT_ONCE), offsets[min(low + WORDS_AT_ONCE, len(sizes))]
        places = np.repeat(starts[part] - offsets[:-1][part], sizes[part]) + np.arange(offsets[low], end)
        body[offsets[low] : end] = data[places]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(body)]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers)


@dataclass
class Words:
    """All words of a column, text after text.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i`` are those from
    ``bounds[i]`` to ``bounds[i + 1]``; ``text`` has the number of each word's text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    def strings(self, which: np.ndarray | slice = slice(None)) -> pa.Array:
        """The chosen words themselves."""
        return strings_between(self.data, self.starts[which], self.ends[which])

    def run_hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences from ``first`` up to ``end``, equal wherever they stand."""
        n = len(self.hashes)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.hashes * power_table(_RUN_BASE, n + 1)[:n], out=sums[1:])
        return mix((sums[end] - sums[first]) * power_table(_RUN_INVERSE, n + 1)[first])


def split_words(texts: pa.Array, blanks: bytes, lower: bool = False) -> Words:
    """Split every text at the bytes of ``blanks``; null texts have no words. ``lower`` turns A-Z into a-z."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    limits = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[limits[0] : limits[-1]] if body else np.empty(0, dtype=np.uint8)
    data = _LOWER[data] if lower else data
    limits = limits - limits[0]
    blank = np.zeros(256, dtype=bool)
    blank[list(blanks)] = True
    inside = ~blank[data]
    # A word also ends where its text ends, even if the next text starts with a letter.
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[limits] = True
    starts = np.flatnonzero(inside & (~np.concatenate(([False], inside[:-1]))[: len(data)] | cut[:-1]))
    ends = np.flatnonzero(inside & (~np.concatenate((inside[1:], [False]))[: len(data)] | cut[1:])) + 1
    bounds = np.searchsorted(starts, limits)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    return Words(data, starts, ends, bounds, text, word_hashes(data, starts, ends, BYTE_VALUES))
