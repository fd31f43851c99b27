"""Partition token sets into segments by size band. Operates on one block of sets within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mailscope.llm.blocks import GOLDEN, sizes_to_offsets, expand_group_indices, mix64

_BAND_RATIO = 1.6
_MAX_SET_SIZE = 2**31


class BandAssignments(NamedTuple):
    """One entry per (set, band) pair. Within that band, ``needed`` differing tokens rule out a match."""

    owner: np.ndarray
    band: np.ndarray
    needed: np.ndarray


class Signatures(NamedTuple):
    """Flattened segment signatures. Those of band assignment ``i`` start at ``offsets[i]``."""

    values: np.ndarray
    segment: np.ndarray
    offsets: np.ndarray


class SizeBands:
    """Set size ranges, each of which partitions the token space into its own ``n_segments`` segments.

    Two sets are compared in the smaller set's band. Each band has slightly more segments than the allowed number of
    differing tokens, so sets can skip their empty segments, which would collide with many other sets.
    """

    def __init__(self, min_percent: int) -> None:
        if not 0 < min_percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(int(upper_bounds[-1] * _BAND_RATIO) + 1)
        self.min_percent = min_percent
        self.tops = np.array(upper_bounds)
        max_needed = self._needed(self.tops, self.tops * 100 // min_percent)
        self.n_segments = max_needed + max_needed // 16 + 2

    def places(self, sizes: np.ndarray) -> BandAssignments:
        """Assign each set to its own band and the bands of smaller sets it could match. Empty sets get no band."""
        min_band = self.tops.searchsorted(-(-sizes * self.min_percent // 100))
        own_band = self.tops.searchsorted(sizes)
        set_idx, band_offset = expand_group_indices(
            np.where(sizes > 0, own_band - min_band + 1, 0)
        )
        band = min_band[set_idx] + band_offset
        size = sizes[set_idx]
        max_candidate_size = np.where(
            band == own_band[set_idx], size * 100 // self.min_percent, self.tops[band]
        )
        return BandAssignments(set_idx, band, self._needed(size, max_candidate_size))

    def signatures(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        set_idx: np.ndarray,
        band: np.ndarray,
    ) -> tuple[Signatures, Signatures]:
        """Return the full-segment and single-token-deletion signatures for each band assignment.

        The unsigned ``tokens`` of set ``i`` start at ``offsets[i]``. Signatures are sums of token hashes, so a segment
        with one token deleted has the same signature as a full segment containing the remaining tokens.
        """
        sizes = np.diff(offsets)[set_idx]
        n_segments = self.n_segments[band]
        assignment, token_pos = expand_group_indices(sizes)
        tokens = tokens[offsets[set_idx][assignment] + token_pos]
        token_segment = (
            (tokens >> 32) * n_segments[assignment].astype(np.uint64) >> 32
        ).astype(np.int64)
        slot_offsets, (slot_assignment, segment) = sizes_to_offsets(
            n_segments
        ), expand_group_indices(n_segments)
        sums = mix64(
            (band[slot_assignment].astype(np.int64) << 40 | segment).astype(np.uint64)
            + GOLDEN
        )
        slot = slot_offsets[assignment] + token_segment
        token_hashes = mix64(tokens)
        np.add.at(sums, slot, token_hashes)
        full = Signatures(sums.view(np.int64), segment, slot_offsets)
        return full, Signatures(
            (sums[slot] - token_hashes).view(np.int64),
            token_segment,
            sizes_to_offsets(sizes),
        )

    def _needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.min_percent) // (
            100 + self.min_percent
        ) + 1
