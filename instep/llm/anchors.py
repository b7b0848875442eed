"""Minimizer-based text segmentation: identical byte windows get the same anchor at any position.

A window's anchor is the hash of its minimizer: the leftmost substring with the smallest hash among
all its substrings of a fixed, shorter length. Adjacent windows usually share an anchor, and a
segment is a run of windows that do. A window can only be a duplicate if its anchor is.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from instep.llm.arrays import GOLDEN_GAMMA, sliding_int64_view, runs
from instep.llm.texts import concat_texts

# Windows hashed per chunk; small enough to fit in the CPU cache and to use 16-bit positions.
_CHUNK_SIZE = 1 << 15
MAX_WINDOW = 1 << 15
_MAX_SEGMENT = 1 << 10


class Segments(NamedTuple):
    """Runs of `count` windows starting at byte offset `start` of a `text` and sharing an `anchor`.

    A segment is `periodic` if the anchor occurs in it more than once, as in "na na na".
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def compute_segments(texts: pa.Array, window_size: int) -> Segments:
    """Assign every `window_size`-byte window (minimum 16) of each text to exactly one segment."""
    data, offsets = concat_texts(texts)
    chunk_results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        run_starts, minimizer, anchor = _find_minimizers(
            data[start : start + _CHUNK_SIZE + window_size - 1], window_size
        )
        chunk_results.append(np.stack([run_starts + start, minimizer + start, anchor]))
    change_points, minimizers, anchors = np.concatenate(chunk_results, axis=1)

    window_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    split_points = np.sort(np.concatenate([change_points, offsets[:-1], window_limits]))
    text_idx = np.searchsorted(offsets[:-1], split_points[:-1], "right") - 1
    is_valid = (split_points[:-1] < split_points[1:]) & (
        split_points[:-1] < window_limits[text_idx]
    )
    text_idx = text_idx[is_valid]
    run_starts = split_points[:-1][is_valid]
    run_stops = split_points[1:][is_valid]
    run_idx = np.searchsorted(change_points, run_starts, "right") - 1
    minimizer = minimizers[run_idx]
    anchor = anchors[run_idx]

    first_idx, run_counts = runs(
        text_idx, anchor, (run_starts - offsets[text_idx]) // _MAX_SEGMENT
    )
    last_idx = first_idx + run_counts - 1
    return Segments(
        text=text_idx[first_idx],
        start=run_starts[first_idx] - offsets[text_idx[first_idx]],
        count=run_stops[last_idx] - run_starts[first_idx],
        anchor=anchor[first_idx],
        periodic=minimizer[first_idx] != minimizer[last_idx],
    )


def _find_minimizers(
    data: bytes, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer changes, with its offset and hash at each."""
    hashes = _mix_bits(sliding_int64_view(data)[:-7].copy())
    gram_size = 8
    while 4 * gram_size <= window_size:
        hashes = _mix_bits(hashes[:-gram_size] * GOLDEN_GAMMA + hashes[gram_size:])
        gram_size = 2 * gram_size

    rolling_min = hashes >> 16 << 16 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    num_candidates = window_size - gram_size + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    run_starts, _ = runs(rolling_min)
    minimizer = rolling_min[run_starts].view(np.int64) & 0xFFFF
    return run_starts, minimizer, (hashes[minimizer] * GOLDEN_GAMMA).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 32
    values *= GOLDEN_GAMMA
    return values
