"""Deep-shallow suffix sorting up to a fixed depth.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm"
(2004). Multikey quicksort partitions the suffixes by their leading bytes. It is slow on long common
prefixes, so groups that are still tied at the shallow depth are sorted with blind tries. Both
phases are vectorized across all unresolved groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cellmeter.llm.arrays import sliding_int64_view, prefix_sums, find_run_starts

SHALLOW_DEPTH = 16
_BYTES_PER_COMPARISON = 2**19


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing only the first ``depth`` bytes.

    Ties share the lowest rank. ``starts`` lists the suffix offsets grouped by bucket, and each
    bucket is sorted independently. Buckets must be non-empty, every suffix must have at least
    ``depth`` bytes, and ``depth`` must be at least :data:`SHALLOW_DEPTH`.
    """
    ranks = _multikey_quicksort(sliding_int64_view(data, ">u8"), starts, bucket_sizes)
    return _blind_trie_sort(sliding_window_view(data, depth), starts, ranks)


def _multikey_quicksort(
    key_view: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Rank suffixes by three-way partitioning each group around an 8-byte pivot.

    The partition equal to the pivot advances to the next 8 bytes.
    """
    rng = np.random.default_rng(0)
    ranks, indices = np.empty(len(starts), np.int64), np.arange(len(starts))
    base_ranks, depths = prefix_sums(sizes)[:-1], np.zeros(len(sizes), np.int64)
    while len(indices):
        group_starts = prefix_sums(sizes)[:-1]
        keys = key_view[starts[indices] + np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        masks = (keys < pivots, keys == pivots, keys > pivots)
        n_less, n_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int64) for mask in masks[:2]
        )

        indices = np.concatenate([indices.compress(mask) for mask in masks])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + n_less, base_ranks + n_less + n_equal]
        )
        depths = np.concatenate([depths, depths + 8, depths])
        ranks[indices] = np.repeat(base_ranks, sizes)

        is_active = (sizes > 1) & (depths < SHALLOW_DEPTH)
        indices = indices.compress(np.repeat(is_active, sizes))
        sizes, base_ranks, depths = (
            array.compress(is_active) for array in (sizes, base_ranks, depths)
        )
    return ranks


def _blind_trie_sort(
    suffixes: np.ndarray, starts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Break ties within each group of equal rank using the leaf order of its blind trie.

    A blind trie skips common substrings and stores only the depth and byte at which suffixes
    diverge. Each iteration picks a pivot leaf in every trie and finds where the other suffixes
    branch off its path. Suffixes on the same branch form a subtrie for the next iteration.
    """
    indices = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    indices = indices[np.argsort(ranks[indices])]
    while len(indices):
        trie_ranks = ranks[indices]
        trie_starts = find_run_starts(trie_ranks)
        sizes = np.diff(trie_starts, append=len(indices))
        pivots = np.repeat(indices[trie_starts + sizes // 2], sizes)
        branches = _rank_branches(suffixes, starts[indices], starts[pivots])

        order = np.argsort(trie_ranks * 512 * (suffixes.shape[1] + 1) + branches)
        indices = indices[order]
        branches = branches[order]
        subtrie_starts = find_run_starts(trie_ranks, branches)
        subtrie_sizes = np.diff(subtrie_starts, append=len(indices))
        ranks[indices] = (
            trie_ranks
            + np.repeat(subtrie_starts, subtrie_sizes)
            - np.repeat(trie_starts, sizes)
        )
        indices = indices[(branches != 0) & np.repeat(subtrie_sizes > 1, subtrie_sizes)]
    return ranks


def _rank_branches(
    suffixes: np.ndarray, starts: np.ndarray, pivot_starts: np.ndarray
) -> np.ndarray:
    """Return a sort key for each suffix's branch off its pivot's path, or 0 if it equals the pivot."""
    depth = suffixes.shape[1]
    branches = np.zeros(len(starts), np.int64)
    non_pivots = np.flatnonzero(starts != pivot_starts)
    for chunk in np.array_split(
        non_pivots, len(non_pivots) * depth // _BYTES_PER_COMPARISON + 1
    ):
        lcp = (suffixes[starts[chunk]] != suffixes[pivot_starts[chunk]]).argmax(axis=1)
        branch_byte = suffixes[starts[chunk], lcp].astype(np.int64)
        sign = np.sign(branch_byte - suffixes[pivot_starts[chunk], lcp])
        branches[chunk] = sign * (depth - lcp) * 256 + abs(sign) * branch_byte
    return branches
