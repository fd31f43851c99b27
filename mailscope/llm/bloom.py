"""A size-bounded Bloom filter for prefiltering rows before an exact join shuffles them.

Beyond tens of millions of keys, the false positive rate rises and the join does more of the filtering.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SLOTS = 1 << 22
# At this many keys, the false positive rate reaches about one third.
MAX_KEYS = 24 * MAX_SLOTS

_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with at most 32 MB of 64-bit slots.

    A hash's low bits select the slot, and its high bits select four bits within that slot.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hashes: Column) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes. Spark aggregates the slots, so no keys are collected."""
        slots = np.zeros(min(2 << df.count().bit_length(), MAX_SLOTS), np.int64)
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _SHIFTS
            )
        )
        by_slot = df.select(hashes.alias("hash")).groupBy(
            F.col("hash").bitwiseAND(len(slots) - 1)
        )
        slot_masks = by_slot.agg(F.bit_or(bitmask)).toArrow()
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return cls(slots)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            matches = np.flatnonzero(
                self.slots[hashes & len(self.slots) - 1] >> (hashes >> shift & 63) & 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices


def build_bloom_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate matching every row whose integer ``key`` occurs in ``df``, with few false positives.

    ``df`` should be materialized. If it has enough keys to saturate the filter, the predicate is always true.
    """
    if df.count() > MAX_KEYS:
        return F.lit(True)
    hashes = F.xxhash64(F.col(key).cast("long"))
    bloom_filter = BloomFilter.of(df, hashes)

    @F.arrow_udf("boolean")
    def might_contain(values: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(bloom_filter.passing(values.to_numpy()), minlength=len(values))
            > 0
        )

    return might_contain(hashes)
