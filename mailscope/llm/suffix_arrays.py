"""Build per-shard suffix arrays and merge shards within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from mailscope.llm.blocks import find_group_starts

_LANE = 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must be non-negative and end with a unique sentinel.

    Uses prefix doubling from Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes that share their first
    ``depth`` symbols form a group, ranked by its sorted position. Each pass sorts within groups by the rank ``depth``
    symbols ahead, which doubles the depth. Singleton groups are fully sorted and skipped in later passes.
    """
    n, (keys, depth, _) = len(symbols), _pack_leading_symbols(symbols)
    rank = np.empty(n, np.int64)
    positions = np.arange(n)
    suffixes = np.arange(n)
    key_order = np.argsort(keys)
    while len(positions):
        suffixes = suffixes[key_order]
        starts = find_group_starts(keys[key_order])
        sizes = np.diff(starts, append=len(positions))
        groups = np.repeat(positions[starts], sizes)
        is_tied = np.repeat(sizes > 1, sizes)
        rank[suffixes] = groups
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = groups[is_tied] * n + rank[suffixes + depth]
        # The keys are already sorted except within groups, so merge sort is efficient here.
        key_order = np.argsort(keys, kind="stable")
        depth = 2 * depth
    suffix_array = np.empty(n, np.int64)
    suffix_array[rank] = np.arange(n)
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``suffix_array``.

    Uses the algorithm of Kasai et al. (2001): suffixes are visited in text order, each starting from the previous
    match length minus one. This version is vectorised, processing many ranges of the text (lanes) in lockstep.
    """
    previous = np.empty_like(suffix_array)
    lcp = np.zeros_like(suffix_array)
    previous[suffix_array] = np.roll(suffix_array, 1)
    pos = np.arange(0, len(suffix_array) - 1, _LANE)
    ends = np.minimum(pos + _LANE, len(suffix_array))
    n_matched = np.zeros_like(pos)
    keys, width, bits = _pack_leading_symbols(symbols)
    lowest_bits = 1 << bits * np.arange(width)
    while len(pos):
        # The highest differing bit of two keys gives the number of packed symbols after their common prefix.
        n_unmatched = np.searchsorted(
            lowest_bits,
            keys[pos + n_matched] ^ keys[previous[pos] + n_matched],
            "right",
        )
        lcp[pos] = n_matched = n_matched + width - n_unmatched
        has_mismatch = n_unmatched > 0
        pos = pos + has_mismatch
        n_matched = np.maximum(n_matched - has_mismatch, 0)
        if not (is_active := pos < ends).all():
            pos = pos[is_active]
            ends = ends[is_active]
            n_matched = n_matched[is_active]
    return lcp[suffix_array]


def flag_cross_shard_duplicates(shards: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask over the concatenated shards that flags entries also present in another shard.

    Each shard must be sorted and deduplicated. Shards are merged pairwise using binary search.
    """
    is_duplicate = np.zeros(sum(map(len, shards)), bool)

    def merge(
        arrays: Sequence[np.ndarray], offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(arrays) == 1:
            return arrays[0], offset + np.arange(len(arrays[0]))
        mid = len(arrays) // 2
        left, left_indices = merge(arrays[:mid], offset)
        right, right_indices = merge(arrays[mid:], offset + sum(map(len, arrays[:mid])))
        pos = np.searchsorted(left, right)
        is_new = left.take(pos, mode="clip") != right
        is_duplicate[left_indices[pos[~is_new]]] = is_duplicate[
            right_indices[~is_new]
        ] = True
        return np.insert(left, pos[is_new], right[is_new]), np.insert(
            left_indices, pos[is_new], right_indices[is_new]
        )

    if len(is_duplicate):
        merge([shard for shard in shards if len(shard)], 0)
    return is_duplicate


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Bit-pack each suffix's leading symbols into a key. Return the keys, symbols per key and bits per symbol."""
    n = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    width = min(63 // bits, n)
    keys = np.zeros(n, np.int64)
    for offset in range(width):
        keys <<= bits
        keys[: n - offset] |= symbols[offset:]
    return keys, width, bits
