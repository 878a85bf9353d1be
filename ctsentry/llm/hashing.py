"""Hashes of all words of many texts at once, in a few numpy passes.

A word is a longest run of ASCII letters, ASCII digits and non-ASCII
characters; letters count in lower case. The hash of a word is a polynomial in
its bytes, taken from prefix sums modulo 2**64, so no word becomes a Python
object.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one numpy pass; longer inputs are cut between words.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordHasher:
    """Hashes words of Arrow string arrays; keeps the power tables between calls."""

    def __init__(self, block_bytes: int = BLOCK_BYTES):
        self.block_bytes = block_bytes
        self._grow(block_bytes)

    def _grow(self, size: int) -> None:
        self.up = _powers(_BASE, size)
        self.down = _powers(pow(_BASE, -1, 1 << 64), size)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, bounds)``: text ``i`` has the hashes ``bounds[i]:bounds[i + 1]``."""
        lowered = pc.utf8_lower(texts)
        if not len(lowered):
            return np.zeros(0, np.uint64), np.zeros(1, np.int64)
        width = np.int64 if pa.types.is_large_string(lowered.type) else np.int32
        _, offsets, data = lowered.buffers()
        at = np.frombuffer(offsets, width)[lowered.offset:lowered.offset + len(lowered) + 1]
        at = at.astype(np.int64)
        bytes_ = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
        at = at - at[0]
        hashes, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        start = 0
        while start < len(bytes_):
            stop = self._cut(bytes_, start, at)
            found, end = self._block(bytes_[start:stop],
                                     at[np.searchsorted(at, start):np.searchsorted(at, stop)]
                                     - start)
            hashes.append(found)
            ends.append(end + start)
            start = stop
        return np.concatenate(hashes), np.searchsorted(np.concatenate(ends), at, side="right")

    def _cut(self, data: np.ndarray, start: int, at: np.ndarray) -> int:
        """Where the block that begins at ``start`` ends: never within a word."""
        stop = start + self.block_bytes
        if stop >= len(data):
            return len(data)
        between = np.flatnonzero(~_IN_WORD[data[start:stop]])
        texts = at[np.searchsorted(at, start, side="right"):np.searchsorted(at, stop, "right")]
        best = max(int(between[-1]) + start + 1 if len(between) else 0,
                   int(texts[-1]) if len(texts) else 0)
        if best > start:
            return best
        after = np.flatnonzero(~_IN_WORD[data[stop:]])  # a single word longer than a block
        following = at[np.searchsorted(at, stop):]
        return min(int(after[0]) + stop if len(after) else len(data),
                   int(following[0]) if len(following) else len(data))

    def _block(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) >= len(self.up):
            self._grow(len(data))
        inside = _IN_WORD[data]
        starts, ends = inside.copy(), inside.copy()
        fresh = np.zeros(len(data) + 1, bool)
        fresh[text_starts] = True
        starts[1:] &= ~inside[:-1] | fresh[1:-1]
        ends[:-1] &= ~inside[1:] | fresh[1:-1]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        hashes = (sums[last] - sums[first]) * self.down[first]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX
        return hashes ^ (hashes >> np.uint64(29)), last
