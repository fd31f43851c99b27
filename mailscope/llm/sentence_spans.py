"""Substring deduplication using a sliding window of sentences.

Each span of consecutive sentences is hashed. Grouping by hash finds each span's first occurrence in the corpus, and
only those are joined back to their documents. All other occurrences are duplicates, so a span shared by millions of
documents is aggregated map-side and never becomes a skewed join key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.blocks import (
    GOLDEN,
    TextBuffer,
    TokenizedTexts,
    sizes_to_offsets,
    expand_group_indices,
    find_group_starts,
    mix64,
    find_true_runs,
)
from mailscope.llm.documents import (
    SPANS_TYPE,
    select_id_and_text,
    map_blocks,
    deduplicate_by_key,
)

_SENTENCE_ENDS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for a span: ``sentences`` consecutive sentences with at least ``min_bytes`` non-whitespace bytes.

    Smaller spans repeat by chance. Fewer sentences also qualify if they have at least ``long_bytes``, so that
    duplicates of one or two long sentences are detected.
    """

    sentences: int = 3
    min_bytes: int = 40
    long_bytes: int = 120


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove sentences covered by a span that already occurred in a lower ``doc_id`` or earlier in the same text.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` with an optional closing quote or
    bracket. Spans are compared on the original input, using a 96-bit hash of their words that ignores whitespace.

    Returns ``doc_id``, the remaining ``text``, ``n_sentences``, ``n_removed`` sentences and the ``removed`` byte spans.
    Retained text is unchanged. Null text is treated as empty, and texts are never truncated. Null and duplicate ids are
    handled by :func:`deduplicate_by_key`, other columns are ignored, and empty input returns no rows.
    """

    def extract_distinct_spans(block: pa.RecordBatch) -> dict:
        sentences = _Sentences(TextBuffer(block["text"]))
        spans = _Spans(sentences, rule)
        key = spans.hashes(0)
        checksum = spans.hashes(1) >> 32
        order = np.argsort(key, kind="stable")
        first_idx = np.sort(
            order[find_group_starts(key[order], checksum[order], spans.text[order])]
        )
        return {
            "key": key[first_idx].view(np.int64),
            "check": checksum[first_idx].astype(np.uint32).view(np.int32),
            "doc_id": block["doc_id"].take(spans.text[first_idx]),
            "span": first_idx - spans.offsets[spans.text[first_idx]],
        }

    def remove_duplicate_spans(block: pa.RecordBatch) -> dict:
        texts = TextBuffer(block["text"])
        first_spans = block["firsts"]
        sentences = _Sentences(texts)
        spans = _Spans(sentences, rule)
        is_dup = np.ones(len(spans.text), bool)
        is_dup[
            spans.offsets[pc.list_parent_indices(first_spans).to_numpy()]
            + first_spans.flatten().to_numpy()
        ] = False
        covered = spans.covered(is_dup)
        text, removed = texts.cut(*sentences.byte_ranges(covered))
        return {
            "doc_id": block["doc_id"],
            "text": text,
            "n_sentences": np.bincount(sentences.text, minlength=len(texts)),
            "n_removed": np.bincount(sentences.text[covered], minlength=len(texts)),
            "removed": removed,
        }

    texts = select_id_and_text(deduplicate_by_key(docs))
    spans = map_blocks(
        texts, extract_distinct_spans, "key long, check int, doc_id long, span int"
    )
    first_occurrence_aggs = F.min("doc_id").alias("doc_id"), F.min_by(
        "span", "doc_id"
    ).alias("span")
    first_spans = spans.groupBy("key", "check").agg(*first_occurrence_aggs)
    # A partition rarely holds multiple spans of one document here, so aggregating before the shuffle would not help.
    first_spans = (
        first_spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("firsts"))
    )
    schema = f"doc_id long, text string, n_sentences long, n_removed long, removed {SPANS_TYPE}"
    return map_blocks(
        texts.join(first_spans, "doc_id", "left"), remove_duplicate_spans, schema
    )


class _Sentences:
    """Sentence boundaries in a block. Sentence ``i`` covers words ``bounds[i]:bounds[i + 1]``, in text ``text[i]``."""

    def __init__(self, texts: TextBuffer) -> None:
        self.texts = texts
        self.words = TokenizedTexts(texts)
        last = texts.bytes[self.words.ends - 1]
        second_last = texts.bytes[self.words.ends - 2]
        ends_sentence = np.isin(
            np.where(np.isin(last, _CLOSING_PUNCTUATION), second_last, last),
            _SENTENCE_ENDS,
        )
        # Whether a line break precedes each word. The last entry represents the end of the block.
        self.breaks = np.zeros(len(last) + 1, bool)
        self.breaks[
            [
                0,
                *np.searchsorted(
                    self.words.starts, np.flatnonzero(texts.bytes == ord("\n"))
                ),
            ]
        ] = True
        self.bounds = np.flatnonzero(
            self.breaks | np.concatenate([[False], ends_sentence])
        )
        self.text = self.words.text[self.bounds[:-1]]

    def hashes(self, seed: int) -> np.ndarray:
        _, pos = expand_group_indices(np.diff(self.bounds))
        return np.add.reduceat(
            mix64(self.words.hashes + (2 * pos + seed).astype(np.uint64) * GOLDEN),
            self.bounds[:-1],
        )

    def byte_ranges(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte range of each run of sentences selected by ``mask``.

        Each range includes the whitespace on one side, chosen so that removing it does not merge lines or words.
        """
        padded_mask = np.zeros(len(mask) + len(self.texts), bool)
        slots = np.arange(len(mask)) + self.text
        padded_mask[slots] = mask
        start, end = (
            self.bounds[np.searchsorted(slots, edge)]
            for edge in find_true_runs(padded_mask)
        )
        words = self.words
        text_idx = self.words.text[start]
        starts_text = start == words.offsets[text_idx]
        ends_text = end == words.offsets[text_idx + 1]
        include_leading_space = ~starts_text & (ends_text | self.breaks[end])
        next_start = np.where(
            ends_text,
            self.texts.offsets[text_idx + 1] - 1,
            words.starts.take(end, mode="clip"),
        )
        return (
            np.where(include_leading_space, words.ends[start - 1], words.starts[start]),
            np.where(include_leading_space, words.ends[end - 1], next_start),
        )


class _Spans:
    """Spans in a block, stored as ``first`` sentence and ``length``. Those of text ``i`` start at ``offsets[i]``."""

    def __init__(self, sentences: _Sentences, rule: SpanRule) -> None:
        cum_bytes = sizes_to_offsets(sentences.words.ends - sentences.words.starts)[
            sentences.bounds
        ]
        is_span = np.zeros((len(sentences.text), rule.sentences), bool)
        for length in range(1, min(rule.sentences, len(is_span)) + 1):
            n_windows = len(is_span) - length + 1
            min_bytes = rule.min_bytes if length == rule.sentences else rule.long_bytes
            in_same_text = sentences.text[:n_windows] == sentences.text[length - 1 :]
            is_span[:n_windows, length - 1] = in_same_text & (
                cum_bytes[length:] - cum_bytes[:n_windows] >= min_bytes
            )
        self.sentences = sentences
        self.first, self.length = np.argwhere(is_span).T + [[0], [1]]
        self.text = sentences.text[self.first]
        self.offsets = np.searchsorted(self.text, np.arange(len(sentences.texts)))

    def hashes(self, seed: int) -> np.ndarray:
        span, pos = expand_group_indices(self.length)
        positional_hashes = mix64(
            self.sentences.hashes(seed)[self.first[span] + pos]
            + pos.astype(np.uint64) * GOLDEN
        )
        return np.add.reduceat(positional_hashes, sizes_to_offsets(self.length)[:-1])

    def covered(self, mask: np.ndarray) -> np.ndarray:
        """Flag the sentences covered by any span selected by ``mask``."""
        span, pos = expand_group_indices(self.length[mask])
        covered = np.zeros(len(self.sentences.text), bool)
        covered[self.first[mask][span] + pos] = True
        return covered
