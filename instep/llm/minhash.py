"""Word n-gram sets, MinHash signatures and LSH band selection."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from instep.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from instep.llm.texts import split_words


class NgramSets(NamedTuple):
    """Each text's sorted, distinct 64-bit n-gram hashes, concatenated, and the count per text."""

    hashes: np.ndarray
    sizes: np.ndarray


def build_ngram_sets(texts: pa.Array, n: int) -> NgramSets:
    """Hash each text's word n-grams. A non-empty text with under `n` words yields one n-gram."""
    words = split_words(texts)
    offsets = lengths_to_offsets(words.counts + n - 1)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()

    ngram_counts = np.maximum(words.counts - n + 1, words.counts > 0)
    ngram_starts = concat_ranges(offsets[:-1], ngram_counts)
    hashes = np.zeros(len(ngram_starts), np.uint64)
    for position in range(n):
        hashes = hashes * GOLDEN_GAMMA + padded_hashes[position:][ngram_starts]
    hashes = mix64(hashes)

    for text_hashes in np.split(hashes, lengths_to_offsets(ngram_counts)[1:-1]):
        text_hashes.sort()
    text_indices = parent_indices(ngram_counts)
    distinct_indices, _ = runs(text_indices, hashes)
    return NgramSets(
        hashes[distinct_indices],
        np.bincount(text_indices[distinct_indices], minlength=len(ngram_counts)),
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are a candidate pair if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that still meet `recall`, to minimise false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in any band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, ngram_sets: NgramSets) -> np.ndarray:
        """Return one row of band hashes per non-empty set, salted by band to keep bands distinct."""
        set_offsets = lengths_to_offsets(ngram_sets.sizes)[:-1][ngram_sets.sizes > 0]
        elements = (ngram_sets.hashes >> 32).astype(np.uint32) | np.uint32(1)
        multipliers = mix64(np.arange(1, self.bands * self.rows + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(elements)
        hashes = np.empty((len(set_offsets), self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            band_hashes = np.full(len(set_offsets), band << 32, np.uint64)
            for multiplier in band_multipliers:
                np.multiply(elements, multiplier, out=permuted)
                band_hashes = mix64(
                    band_hashes + np.minimum.reduceat(permuted, set_offsets)
                )
            hashes[:, band] = band_hashes
        return hashes.view(np.int64)
