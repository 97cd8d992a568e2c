"""Vectorised reading of text columns inside tasks.

Operators that look at every character work on the UTF-8 bytes of an Arrow
string column with numpy, a block of rows at a time, so that a task's memory
depends on the block size and the longest single text, not on its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096
# White space that separates words: space and the characters 9 to 13.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Bytes with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. size of the rolling-hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(_BASE, -1, 2**64))
    up, down = np.full(size + 1, _BASE, np.uint64), np.full(size + 1, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class TextBlock:
    """Some rows' texts as one byte array; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int = 0
    _sums: np.ndarray | None = field(default=None, repr=False)

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that each byte position belongs to."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per byte, by row."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of bytes not marked in ``outside``;
        a run never crosses from one row into the next."""
        inside = ~outside
        before, after = np.ones(len(outside), bool), np.ones(len(outside), bool)
        before[1:], after[:-1] = outside[:-1], outside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(outside))]
        before[edges] = True
        after[edges - 1] = True
        return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        return self.spans(IS_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of every given slice, from one pass of a rolling sum."""
        size = max(2 * BLOCK_BYTES, 1 << int(len(self.data)).bit_length())
        up, down = _powers(size)
        if self._sums is None:
            codes = _BYTE_CODES[self.data] * up[: len(self.data)]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        return mix64((self._sums[ends] - self._sums[starts]) * down[starts])


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and row offsets of a string column, nulls as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, ends


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole rows of about ``block_bytes``."""
    if not len(column):
        return
    raw, ends = _bytes_of(column)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1
        last = min(max(last, row + 1), row + BLOCK_ROWS, len(column))
        yield TextBlock(raw[ends[row]: ends[last]], ends[row: last + 1] - ends[row], row)
        row = last


def byte_grams(block: TextBlock, n: int, buckets: int) -> np.ndarray:
    """The hash bucket (``buckets`` is a power of two) of the n bytes that start
    at each position; positions whose n bytes leave their row get ``buckets``."""
    data = block.data
    code = np.zeros(len(data), np.uint32)
    for k in range(n):
        code[: len(data) - k] = code[: len(data) - k] * np.uint32(0x01000193) + data[k:] + np.uint32(1)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    code ^= code >> np.uint32(13)
    code &= np.uint32(buckets - 1)
    for k in range(1, n):
        past = block.offsets[1:] - k
        code[past[past >= 0]] = buckets
    return code
