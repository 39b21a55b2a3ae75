"""Words, lines and shingles of many texts at once, as NumPy arrays.

A block holds the UTF-8 bytes of consecutive texts of an Arrow column.  Words
are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, and never reach over the end of a text.  Hashes are
64-bit and depend on the bytes alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240105).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n``."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class TextBlock:
    """The texts ``first`` to ``first + n - 1`` of a batch; nulls are empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self.first = first
        self.n = len(offsets) - 1
        self._sums: np.ndarray | None = None

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where words start and end (exclusive), in order."""
        inside = ~_SPACE[self.data]
        before = np.empty(len(inside) + 1, dtype=bool)
        before[0] = False
        before[1:] = inside
        edges = self.offsets[(self.offsets < len(inside))]
        before_start = before[:-1].copy()
        before_start[edges] = False
        starts = np.flatnonzero(inside & ~before_start)
        after = np.zeros(len(inside), dtype=bool)
        after[:-1] = inside[1:]
        ends_at = self.offsets[1:] - 1
        after[ends_at[ends_at >= 0]] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """For sorted byte positions, the index of each text's first one, and the total."""
        return np.searchsorted(positions, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges."""
        up, down = _powers_to(len(self.data) + 1)
        if self._sums is None:
            sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
            self._sums = sums
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


def text_blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of whole texts of about ``block_bytes`` (a longer text is one block)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, lower)
        first = last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every window of ``size`` consecutive word hashes (none if fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        h = h * np.uint64(_BASE) + words[k : k + n]
    return mix(h)
