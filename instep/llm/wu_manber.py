"""Wu-Manber (1994) multi-pattern search over arrays of integer symbols."""

import numpy as np

from instep.llm.arrays import GOLDEN_GAMMA

_BLOCK_SIZE = 3
# The text is split into lanes of this many symbols, which are scanned together with vectorized ops.
_LANE_LENGTH = 128


class WuManberMatcher:
    """Finds all occurrences of equal-length patterns, given as the distinct rows of a matrix.

    The block of symbols at the cursor indexes a shift table, which gives how far the cursor can
    advance without missing a match. When the shift is zero, the block's hash selects a bucket of
    patterns ending in that block; those with a matching prefix hash are verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        n_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(_BLOCK_SIZE, (self.length + 1) // 2)
        self._bits = min(24, (16 * patterns.size).bit_length())

        symbols = patterns.ravel()
        pattern_starts = np.arange(n_patterns) * self.length
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[self._hash(symbols, pattern_starts + offset)] = (
                max_shift - 1 - offset
            )

        keys = self._bucket_and_prefix(symbols, pattern_starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        starts = self._stops(text)
        keys = self._bucket_and_prefix(text, starts)
        entry, end = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        matches = [np.empty((2, 0), np.int64)]
        has_candidates = entry < end
        while has_candidates.any():
            starts = starts[has_candidates]
            entry = entry[has_candidates]
            end = end[has_candidates]
            pattern_idx = self._by_bucket[entry]
            windows = text[starts[:, None] + np.arange(self.length)]
            is_match = (windows == self._patterns[pattern_idx]).all(axis=1)
            matches.append(np.stack([starts[is_match], pattern_idx[is_match]]))
            entry += 1
            has_candidates = (entry < end) & ~is_match
        starts, pattern_idx = np.concatenate(matches, axis=1)
        return starts, pattern_idx

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Scan the text and return the candidate offsets that the shift table cannot rule out."""
        n_starts = len(text) - self.length + 1
        cursors = np.arange(0, n_starts, _LANE_LENGTH)
        ends = np.minimum(cursors + _LANE_LENGTH, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(text, cursors + self.length - self._block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates)

    def _bucket_and_prefix(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hash = self._hash(symbols, starts + self.length - self._block)
        return suffix_hash << self._bits | self._hash(symbols, starts)

    def _hash(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[starts + offset].astype(np.uint64)
            ) * GOLDEN_GAMMA
        return (hashes >> (64 - self._bits)).view(np.int64)
