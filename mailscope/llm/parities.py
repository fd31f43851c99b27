"""Column expressions for exact bounds on the Jaccard similarity of two shingle sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Return whether two sets with these sizes and overlap have a Jaccard similarity of at least ``min_percent``."""
    return (100 + min_percent) * overlap.cast("long") >= min_percent * (
        size.cast("long") + other_size
    )


def may_link(one: Column, other: Column, min_percent: int) -> Column:
    """Return false if the parity bitmaps of two sets prove that their Jaccard similarity is below ``min_percent``.

    ``one`` and ``other`` are structs of ``n_shingles`` and :meth:`ShingleSets.parities`. A bitmap twice as wide as
    the other is XOR-folded to the same width.
    """
    widths = F.size(one.parities), F.size(other.parities)
    width = F.least(*widths)
    is_foldable = F.greatest(*widths) <= 2 * F.least(*widths)

    def xor_fold(sketch: Column, index: Column) -> Column:
        return sketch.parities[index].bitwiseXOR(
            F.zeroifnull(F.get(sketch.parities, index + width))
        )

    def add_differing_bits(acc: Column, index: Column) -> Column:
        return acc + F.bit_count(
            xor_fold(one, index).bitwiseXOR(xor_fold(other, index))
        )

    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), width - 1), F.lit(0), add_differing_bits
    )
    max_overlap = F.shiftright(one.n_shingles + other.n_shingles - hamming_distance, 1)
    return ~is_foldable | meets_jaccard_threshold(
        max_overlap, one.n_shingles, other.n_shingles, min_percent
    )
