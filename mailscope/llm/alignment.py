"""Smith-Waterman alignment of word sequences, inside a task."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from mailscope.llm.blocks import sizes_to_offsets

MATCH, MISMATCH, GAP = 2, -1, -1
# An alignment that scores anything spans fewer words than this many times the item's.
MAX_SPAN_FACTOR = 1 - MATCH // max(MISMATCH, GAP)

_ALIGNMENT_CACHE_SIZE = 256


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment score of two sequences, and how much of ``passage`` lies up to its first end.

    Each row of the table takes a few array steps, because gaps along a row are a running maximum.
    """
    gaps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros((2, len(passage) + 1), np.int64)
    for word in item:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gaps) + gaps
        np.maximum(best, row, out=best)
    return int(best.max()), int(best.argmax())


class Aligner:
    """:func:`smith_waterman` without the words that cannot be in a good alignment, and once for equal input."""

    def __init__(self) -> None:
        @lru_cache(_ALIGNMENT_CACHE_SIZE)
        def remembered(item: bytes, passage: bytes) -> tuple[int, int]:
            return smith_waterman(
                np.frombuffer(item, np.int64), np.frombuffer(passage, np.int64)
            )

        self._remembered = remembered

    def __call__(
        self, item: np.ndarray, passage: np.ndarray, needed: float
    ) -> tuple[int, int]:
        """The exact score and end for two sequences of 64-bit words, or zeros if the score is below ``needed``."""
        start, stop = _find_candidate_range(passage, item, needed)
        if start == stop:
            return 0, 0
        passage = passage[start:stop]
        score, end = self._remembered(
            item[slice(*_find_candidate_range(item, passage, needed))].tobytes(),
            passage.tobytes(),
        )
        return (score, start + end) if score >= needed else (0, 0)


def score_upper_bound(may_match: np.ndarray) -> int:
    """The most that an alignment can score if only the marked words of one sequence match."""
    sums = _cumulative_scores(may_match)
    return int((sums - np.minimum.accumulate(sums)).max())


def _cumulative_scores(may_match: np.ndarray) -> np.ndarray:
    return sizes_to_offsets(np.where(may_match, MATCH, max(MISMATCH, GAP)))


def _find_candidate_range(
    words: np.ndarray, other: np.ndarray, needed: float
) -> tuple[int, int]:
    """The range of ``words`` that holds the matches of every alignment with ``other`` that scores ``needed``.

    A word adds at most a match if ``other`` has it anywhere, and costs a mismatch or a gap if not.
    """
    if not len(other):
        return 0, 0
    other = np.sort(other)
    is_shared = other.take(other.searchsorted(words), mode="clip") == words
    sums = _cumulative_scores(is_shared)
    may_end = is_shared & (sums - np.minimum.accumulate(sums) >= needed)[1:]
    if not may_end.any():
        return 0, 0
    may_start = (
        is_shared & (np.maximum.accumulate(sums[::-1])[::-1] - sums >= needed)[:-1]
    )
    return int(may_start.argmax()), len(words) - int(may_end[::-1].argmax())
