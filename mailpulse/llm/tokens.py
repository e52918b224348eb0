"""Word boundaries and word hashes of whole columns of text, without a Python loop.

An Arrow string column is one long byte buffer, so the words of many texts are
found at once with numpy.  Texts are handled in blocks of about ``BLOCK_BYTES``
(a longer text is a block of its own), which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Byte classes: 0 separates words, runs of one other class form a word.
SPACE_SEPARATED = np.ones(256, dtype=np.uint8)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = 0

ALPHANUMERIC = np.zeros(256, dtype=np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first : _last + 1] = 1

# As above, but runs of punctuation are words too.
WORDS_AND_MARKS = SPACE_SEPARATED * 2
WORDS_AND_MARKS[ALPHANUMERIC == 1] = 1
WORDS_AND_MARKS[: 0x09] = 0

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        held = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return held[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """The words of texts ``first_row`` and following, in reading order."""

    first_row: int
    n_rows: int
    row: np.ndarray  # of each word, counted from first_row
    bounds: np.ndarray  # words of row i: bounds[i] to bounds[i + 1]
    start: np.ndarray  # byte offsets into data
    end: np.ndarray
    kind: np.ndarray  # byte class
    data: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit number per word; equal words have equal numbers."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _powers_of(_BASE, n), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _powers_of(_INVERSE, n + 1)[self.start])


def words(
    column: pa.Array, classes: np.ndarray, fold_case: bool = False
) -> Iterator[Words]:
    """The words of every text of an Arrow string column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield _split(data, offsets, row, stop, classes, fold_case)
        row = stop


def _split(data, offsets, row, stop, classes, fold_case) -> Words:
    text = data[offsets[row] : offsets[stop]]
    edges = offsets[row : stop + 1] - offsets[row]
    if fold_case:
        text = LOWER[text]
    kind = classes[text]
    change = np.ones(len(text) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[edges] = True
    cuts = np.flatnonzero(change)
    start, end = cuts[:-1], cuts[1:]
    kept = kind[start] != 0
    start, end = start[kept], end[kept]
    bounds = np.searchsorted(start, edges)
    owner = np.repeat(np.arange(stop - row), np.diff(bounds))
    return Words(row, stop - row, owner, bounds, start, end, kind[start], text)


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; 0 for an empty stretch."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
