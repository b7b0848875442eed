"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), limited to a fixed depth.

Suffixes are bucketed by their first two bytes. Multikey quicksort sorts each bucket to a shallow
depth, which resolves most suffixes. Groups that are still tied are sorted with blind tries, which
skip over a long common prefix instead of partitioning on each of its bytes.

A group is a contiguous range of the suffix array, given by its start index and size. Each step is
vectorized over all unresolved groups, so loops run once per recursion level, not once per suffix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from instep.llm.arrays import (
    sliding_int64_view,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    stable_argsort,
)

SHALLOW_DEPTH = 16
_COMPARISON_BATCH_SIZE = 1 << 13

TiedGroups = tuple[np.ndarray, np.ndarray]


def sort_suffixes(
    data: bytes, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by group id, then by their first `depth` bytes, which must all be in bounds.

    Returns the suffix array, as indices into `starts`, and a mask of the entries that tie with
    their predecessor. The sort is stable.
    """
    if depth <= SHALLOW_DEPTH:
        raise ValueError(f"the depth must exceed {SHALLOW_DEPTH} bytes")
    keys = sliding_int64_view(data, ">u8")
    buckets = group_ids << 16 | (keys[starts] >> 48).astype(np.int64)
    order = stable_argsort(buckets)
    tied_groups = _multikey_quicksort(keys, starts, order, runs(buckets[order]))
    tails = np.frombuffer(data + bytes(depth), np.uint8)[SHALLOW_DEPTH:]
    is_tied = _blind_trie_sort(
        sliding_window_view(tails, depth - SHALLOW_DEPTH), starts, order, tied_groups
    )
    return order, is_tied


def _multikey_quicksort(
    keys: np.ndarray, starts: np.ndarray, order: np.ndarray, groups: TiedGroups
) -> TiedGroups:
    """Sort `order` in place to the shallow depth, and return the groups that are still tied.

    Each step partitions a group on a pivot's next eight bytes. Only the equal partition advances
    in depth.
    """
    group_start, group_size = groups
    depth = np.zeros(len(group_start), np.int64)
    deep_starts, deep_sizes = [], []
    rng = np.random.default_rng(0)
    while True:
        deep = np.flatnonzero((group_size > 1) & (depth == SHALLOW_DEPTH))
        deep_starts.append(group_start[deep])
        deep_sizes.append(group_size[deep])
        shallow = np.flatnonzero((group_size > 1) & (depth < SHALLOW_DEPTH))
        if not len(shallow):
            return np.concatenate(deep_starts), np.concatenate(deep_sizes)
        group_start = group_start[shallow]
        group_size = group_size[shallow]
        depth = depth[shallow]

        positions = concat_ranges(group_start, group_size)
        group_idx = parent_indices(group_size)
        suffix_idx = order[positions]
        key = keys[starts[suffix_idx] + depth[group_idx]].astype(np.uint64)
        pivot = key[
            lengths_to_offsets(group_size)[:-1]
            + (rng.random() * group_size).astype(np.int64)
        ][group_idx]
        partition = 3 * group_idx + (key >= pivot) + (key > pivot)
        order[positions] = suffix_idx[np.argsort(partition, kind="stable")]

        n_less, n_equal, n_greater = (
            np.bincount(partition, minlength=3 * len(group_size)).reshape(-1, 3).T
        )
        group_start = np.concatenate(
            [group_start, group_start + n_less, group_start + n_less + n_equal]
        )
        group_size = np.concatenate([n_less, n_equal, n_greater])
        depth = np.concatenate([depth, depth + 8, depth])


def _blind_trie_sort(
    tails: np.ndarray, starts: np.ndarray, order: np.ndarray, groups: TiedGroups
) -> np.ndarray:
    """Finish sorting `order` in place, and return a mask of entries tied with their predecessor.

    A blind trie stores only the depth at which a node branches and the first byte of each edge.
    A subtree's first suffix becomes a leaf, and one comparison with that leaf gives the depth and
    byte at which each other suffix diverges from its path. An in-order traversal of the path visits
    the edges with a smaller byte top-down, then the leaf, then those with a greater byte bottom-up.
    Suffixes on the same edge form a subtree for the next iteration.
    """
    group_start, group_size = groups
    width = tails.shape[1]
    is_tied = np.zeros(len(order), bool)
    while len(group_start):
        positions = concat_ranges(group_start, group_size)
        group_idx = parent_indices(group_size)
        suffix_idx = order[positions]
        depth, byte, leaf_byte = _find_branch_points(
            tails, starts[suffix_idx], starts[order[group_start]][group_idx]
        )
        path_rank = width + np.sign(byte - leaf_byte) * (width - depth)
        edge_key = (group_idx * (2 * width + 1) + path_rank) << 8 | byte
        edge_order = np.argsort(edge_key, kind="stable")
        order[positions] = suffix_idx[edge_order]

        matches_leaf = path_rank[edge_order] == width
        edge_start, edge_size = runs(edge_key[edge_order])
        is_tied[positions] = matches_leaf
        is_tied[positions[edge_start]] = False
        is_subtree = (edge_size > 1) & ~matches_leaf[edge_start]
        group_start = positions[edge_start[is_subtree]]
        group_size = edge_size[is_subtree]
    return is_tied


def _find_branch_points(
    tails: np.ndarray, suffixes: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Return the depth where each suffix first differs from its leaf, and both bytes there."""
    branch_points = np.empty((3, len(suffixes)), np.int64)
    for start in range(0, len(suffixes), _COMPARISON_BATCH_SIZE):
        batch_slice = slice(start, start + _COMPARISON_BATCH_SIZE)
        suffix_bytes = tails[suffixes[batch_slice]]
        leaf_bytes = tails[leaves[batch_slice]]
        depth = (suffix_bytes != leaf_bytes).argmax(axis=1)
        mismatch_idx = np.arange(len(depth)), depth
        branch_points[:, batch_slice] = (
            depth,
            suffix_bytes[mismatch_idx],
            leaf_bytes[mismatch_idx],
        )
    return branch_points
