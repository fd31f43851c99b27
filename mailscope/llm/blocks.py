"""Vectorized array helpers for processing blocks of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``max_rows`` rows and ``max_bytes`` bytes of ``text``.

    A row that exceeds ``max_bytes`` gets its own block.
    """
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            n_rows = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            block = batch.slice(start, min(max(n_rows, 1), max_rows))
            start += len(block)
            yield block


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any key differs from its previous value."""
    is_group_start = np.ones(len(keys[0]), bool)
    is_group_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_group_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Group ``values`` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


class TextBuffer:
    """A contiguous byte buffer of texts, each terminated by a line feed. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.offsets = sizes_to_offsets(self.sizes + 1)
        padded = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), bytes(8)])
        self.bytes = np.frombuffer(padded, np.uint8)[:-8]
        self.eight_bytes = np.ndarray(len(self.bytes), "<u8", padded, strides=1)

    def __len__(self) -> int:
        return len(self.sizes)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading it in eight-byte chunks."""
        sizes = ends - starts
        hashes = mix64(self._leading(starts, sizes)) + sizes.astype(np.uint64)
        long_ranges = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_ranges] - 1) // 8
        range_indices, chunk_indices = expand_group_indices(n_extra_chunks)
        range_indices = long_ranges[range_indices]
        chunk_offsets = 8 * (chunk_indices + 1)
        chunk_hashes = mix64(
            mix64(
                self._leading(
                    starts[range_indices] + chunk_offsets,
                    sizes[range_indices] - chunk_offsets,
                )
            )
            + chunk_offsets.astype(np.uint64)
        )
        hashes[long_ranges] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes)

    def cut(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, pa.ListArray]:
        """Remove byte ranges, which may overlap. Return each text's remaining bytes and its merged removed spans."""
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.bytes)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[self.offsets[1:] - 1] = False
        text_indices = self.text_at(starts)
        sizes = self.sizes - np.bincount(text_indices, ends - starts, len(self)).astype(
            np.int64
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
            pa.py_buffer(self.bytes[keep_mask]),
        ]
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[text_indices], ends - self.offsets[text_indices]],
            ["start", "end"],
        )
        remaining_texts = pa.Array.from_buffers(pa.binary(), len(self), buffers)
        return remaining_texts, to_list_array(
            spans, np.searchsorted(starts, self.offsets)
        )

    def _leading(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


class TokenizedTexts:
    """Texts tokenized into words: runs of bytes other than ASCII whitespace, or runs flagged by the ``in_word`` mask.

    Text ``i`` has ``counts[i]`` words starting at ``offsets[i]``, and ``text`` maps each word to its text index.
    """

    def __init__(self, texts: TextBuffer, in_word: np.ndarray | None = None) -> None:
        self.in_word = (
            (texts.bytes != 0x20) & (texts.bytes - 0x09 > 4)
            if in_word is None
            else in_word
        )
        self.starts, self.ends = find_true_runs(self.in_word)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = texts.hashes(self.starts, self.ends)

    def ngrams(
        self, n: int, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram. N-grams do not cross text boundaries."""
        n_remaining = self.offsets[1:][self.text] - np.arange(len(self.text))
        hashes = self.hashes.copy()
        for shift in range(1, n):
            hashes *= GOLDEN
            hashes[:-shift] += self.hashes[shift:] * (n_remaining[:-shift] > shift)
        is_ngram_start = n_remaining >= n
        if whole_if_shorter:
            is_ngram_start[self.offsets[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_ngram_start), mix64(hashes[is_ngram_start])
