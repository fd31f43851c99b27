"""Shingle sets and their one-permutation MinHash signatures, computed per block of texts within a task."""

from __future__ import annotations

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailscope.llm.blocks import (
    GOLDEN,
    TextBuffer,
    TokenizedTexts,
    sizes_to_offsets,
    find_group_starts,
    mix64,
)


class ShingleSets:
    """The distinct word n-grams of each text after ASCII lowercasing, stored as sorted 64-bit hashes.

    A text with fewer than ``n`` words has one shingle, and a text without words has none.
    """

    def __init__(self, texts: pa.Array, n: int) -> None:
        words = TokenizedTexts(TextBuffer(pc.ascii_lower(texts)))
        ngram_starts, hashes = words.ngrams(n, whole_if_shorter=True)
        for start, end in pairwise(np.searchsorted(ngram_starts, words.offsets)):
            hashes[start:end].sort()
        text_idx = words.text[ngram_starts]
        distinct = find_group_starts(text_idx, hashes)
        self.text = text_idx[distinct]
        self.hashes = hashes[distinct]
        self.offsets = np.searchsorted(self.text, np.arange(len(texts) + 1))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            blake2b(self.hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(self.offsets)
        ]

    def parities(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets' parity bitmaps as 64-bit words, and the start offset of each bitmap.

        Each shingle flips one bit. A bitmap's word count is a power of two, with at least one bit per shingle. The
        Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference
        (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
        """
        widths = 1 << np.frexp(np.diff(self.offsets) >> 6)[1]
        offsets = sizes_to_offsets(widths)
        hashes = self.hashes.view(np.int64)
        bitmaps = np.zeros(offsets[-1], np.int64)
        np.bitwise_xor.at(
            bitmaps,
            offsets[self.text] + (hashes >> 6 & widths[self.text] - 1),
            1 << (hashes & 63),
        )
        return bitmaps, offsets

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return each set's MinHash signature: its minimum hash in each of ``n_bins`` equal-width hash ranges.

        An empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all sets
        (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). The probability that two
        sets collide in a bin therefore equals their Jaccard similarity, even for very small sets.
        """
        bins = ((self.hashes >> 32) * n_bins >> 32).astype(np.int64)
        bin_starts = find_group_starts(self.text, bins)
        signatures = np.zeros((len(self.offsets) - 1, n_bins), np.uint64)
        filled = np.zeros(signatures.shape, bool)
        signatures[self.text[bin_starts], bins[bin_starts]] = self.hashes[bin_starts]
        filled[self.text[bin_starts], bins[bin_starts]] = True

        probes = (
            mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * GOLDEN)
            .reshape(n_bins, -1)
            .argsort(axis=0)
        )
        text_idx, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probe in probes:
            source_bins = probe[empty_bins]
            found = filled[text_idx, source_bins]
            signatures[text_idx[found], empty_bins[found]] = signatures[
                text_idx[found], source_bins[found]
            ]
            text_idx = text_idx[~found]
            empty_bins = empty_bins[~found]
        return signatures

    def buckets(self, n_bands: int, bins_per_band: int) -> np.ndarray:
        """Hash each band of each set's signature into an LSH bucket key."""
        bands = self.signatures(n_bands * bins_per_band).reshape(
            -1, bins_per_band, n_bands
        )
        keys = np.arange(n_bands, dtype=np.uint64)
        for row in range(bins_per_band):
            keys = mix64(keys * GOLDEN + bands[:, row])
        return keys
