"""Quality filtering: an isolation forest on rule statistics, with a threshold calibrated from labelled rows.

The statistics are computed in a single pass over the texts. The forest is trained on a bounded sample of documents
labelled good, and a document that is isolated from them in few random splits is anomalous (Liu, Ting and Zhou,
"Isolation Forest", 2008). The threshold is the score that minimises misclassifications over all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.llm.blocks import GOLDEN, TextBuffer, TokenizedTexts, find_group_starts
from mailscope.llm.documents import (
    bloom_anti_join,
    select_id_and_text,
    map_blocks,
    deduplicate_by_key,
)
from mailscope.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_symbol_words",
    "n_letter_words",
    "n_top_word",
)

_SCORE_STEPS = 1000
_SCORING_BATCH_SIZE = 2048


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Compute the quality rule statistics over each row's full text. Words are delimited by ASCII whitespace.

    - ``word_chars``, ``n_symbols``, ``n_letters``, ``n_capitals``: counts of code points that are in words, in
      ``SYMBOLS``, ASCII letters or non-ASCII, and A to Z, respectively.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice in the text.
    - ``n_symbol_words``, ``n_letter_words``, ``n_top_word``: words containing a symbol, words containing a letter,
      and occurrences of the most frequent word.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` percent of them repeated.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return map_blocks(
        select_id_and_text(docs), _compute_block_statistics, schema
    ).withColumn("base_failed", failed)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 64,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add ``anomaly_score`` (0 to 1), ``threshold`` and ``kept`` to the output of :func:`compute_rule_statistics`.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values are ignored, and a document with
    conflicting labels is treated as bad. Training uses at most ``n_trees * rows_per_tree`` good rows; calibration uses
    all labelled rows. Both exclude rows that fail the base rules. Calibration needs at least one good and one bad
    row; otherwise only the base rules apply.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Null text has no words. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    statistics = materialize(
        compute_rule_statistics(docs), "rule-statistics"
    ).withColumn("shares", _ratio_features())
    by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    labelled = statistics.filter(~F.col("base_failed")).join(
        by_doc.agg((F.min("quality") == 1).alias("good")), "doc_id"
    )
    sample = _sample_features(labelled.filter("good"), n_trees * rows_per_tree, seed)
    forest = IsolationForest.grow(sample, n_trees, rows_per_tree, seed)

    @F.arrow_udf("double")
    def anomaly_score(features: pa.Array) -> pa.Array:
        rows = _as_matrix(features)
        batches = np.array_split(rows, len(rows) // _SCORING_BATCH_SIZE + 1)
        return pa.array(np.concatenate([forest.scores(batch) for batch in batches]))

    threshold = calibrate_threshold(
        labelled.select(anomaly_score("shares").alias("score"), "good")
    )
    scored = statistics.withColumns(
        {"anomaly_score": anomaly_score("shares"), "threshold": F.lit(threshold)}
    )
    passed = ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    return scored.select(
        "doc_id",
        *STATISTICS[:5],
        "base_failed",
        passed.alias("kept"),
        "anomaly_score",
        "threshold",
        *STATISTICS[5:],
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id`` and return the rows that pass :func:`score_quality`, with all columns."""
    docs = deduplicate_by_key(docs)
    return bloom_anti_join(
        docs, score_quality(docs, labels, **options).filter(~F.col("kept"))
    )


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the ``score`` threshold with the fewest errors against the ``good`` labels, taking the middle one on ties.

    Returns 1, which keeps every row, unless a lower threshold is strictly better.
    """
    step = F.ceil(F.col("score") * _SCORE_STEPS).alias("step")
    gain = np.zeros(_SCORE_STEPS + 1, np.int64)
    for row in (
        scored.groupBy(step)
        .agg(F.sum(F.when(F.col("good"), 1).otherwise(-1)).alias("gain"))
        .collect()
    ):
        gain[row.step] = row.gain
    cumulative_gain = np.cumsum(gain)
    best_steps = np.flatnonzero(cumulative_gain == cumulative_gain.max())
    return (
        1.0
        if best_steps[-1] == _SCORE_STEPS
        else int(best_steps[len(best_steps) // 2]) / _SCORE_STEPS
    )


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees stored as arrays indexed by tree and node. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Splits are sampled uniformly from the bounding box (``low`` to ``high``) of a node's rows, as in Guha et al.,
    "Robust Random Cut Forest" (2016). A row outside the box is isolated with probability equal to its share of the
    expanded box, so the trees also detect anomalies in features that are constant among good documents.
    """

    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    size: np.ndarray

    @classmethod
    def grow(
        cls, rows: np.ndarray, n_trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent sample of ``rows``, limited to the depth of a balanced tree."""
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        shape = (
            n_trees if sample_size else 0,
            (2 << max(sample_size - 1, 0).bit_length()) - 1,
        )
        bounds = np.zeros((2, *shape, rows.shape[1]), np.float32)
        forest = cls(
            *bounds,
            np.full(shape, -1),
            np.zeros(shape, np.float32),
            np.zeros(shape, np.int64),
        )
        for tree in range(shape[0]):
            forest._divide((tree, 0), rng.choice(rows, sample_size, replace=False), rng)
        return forest

    def _divide(
        self, index: tuple[int, int], rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        (tree, node), low, high = index, rows.min(axis=0), rows.max(axis=0)
        self.low[index], self.high[index], self.size[index] = low, high, len(rows)
        widths = (high - low).astype(np.float64)
        if 2 * node + 1 < self.size.shape[1] and widths.any():
            feature = self.feature[index] = rng.choice(
                len(widths), p=widths / widths.sum()
            )
            self.split[index] = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high, low)[feature],
            )
            is_right = rows[:, feature] > self.split[index]
            self._divide((tree, 2 * node + 1), rows[~is_right], rng)
            self._divide((tree, 2 * node + 2), rows[is_right], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Score rows as ``2 ** -(normalised mean path length)``: near 1 for anomalies, 0 if the forest is empty."""
        if not len(self.size):
            return np.zeros(len(rows))
        mean_length = np.mean(
            [self._path_lengths(tree, rows) for tree in range(len(self.size))], axis=0
        )
        return 2 ** -(mean_length / max(_average_path_length(self.size[0, 0]), 1))

    def _path_lengths(self, tree: int, rows: np.ndarray) -> np.ndarray:
        low = self.low[tree]
        high = self.high[tree]
        feature = self.feature[tree]
        widths = (high - low).sum(axis=1) + 1e-9
        leaf_adjustment = np.where(
            feature < 0, _average_path_length(self.size[tree]), 0
        )
        lengths = np.zeros(len(rows))
        row_idx = np.arange(len(rows))
        node = np.zeros(len(rows), np.int64)
        reach_prob = np.ones(len(rows))
        while len(row_idx):
            values = rows.take(row_idx, axis=0)
            box_distance = np.abs(
                values - values.clip(low.take(node, axis=0), high.take(node, axis=0))
            ).sum(axis=1)
            survival_prob = reach_prob * widths[node] / (widths[node] + box_distance)
            lengths[row_idx] += reach_prob + survival_prob * leaf_adjustment[node]
            is_internal = feature[node] >= 0
            row_idx = row_idx[is_internal]
            node = node[is_internal]
            reach_prob = survival_prob[is_internal]
            node = (
                2 * node + 1 + (rows[row_idx, feature[node]] > self.split[tree, node])
            )
        return lengths


def _average_path_length(n: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``n`` rows."""
    safe_n = np.maximum(n, 3)
    return np.where(
        n > 2,
        2 * (np.log(safe_n - 1) + np.euler_gamma - (safe_n - 1) / safe_n),
        np.maximum(n - 1, 0),
    )


def _ratio_features() -> Column:
    """Normalise the statistics to ratios from 0 to 1 that are independent of document length."""
    numerators = {
        "word_chars": ("n_words", "n_symbols", "n_letters", "n_capitals"),
        "n_words": (
            "n_repeat_words",
            "n_symbol_words",
            "n_letter_words",
            "n_top_word",
            "n_lines",
        ),
        "n_lines": ("n_dup_lines",),
    }
    ratios = (
        F.col(name) / F.greatest(denom, F.lit(1))
        for denom, names in numerators.items()
        for name in names
    )
    return F.array(*ratios).cast("array<float>")


def _sample_features(df: DataFrame, n: int, seed: int) -> np.ndarray:
    """Collect ``shares`` for the ``n`` rows with the lowest seeded hash. Tasks emit only about ``2n`` rows in total."""
    row_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    sample = df.filter(row_hash < (1 << 40) * 2 * n / max(df.count(), 1))
    return _as_matrix(
        sample.orderBy(row_hash, "shares")
        .limit(n)
        .select("shares")
        .toArrow()["shares"]
        .combine_chunks()
    )


def _as_matrix(features: pa.ListArray) -> np.ndarray:
    values = features.flatten().to_numpy()
    return values.reshape(len(features), len(values) // max(len(features), 1))


def _compute_block_statistics(block: pa.RecordBatch) -> dict:
    texts = TextBuffer(block["text"])
    words, data = TokenizedTexts(texts), texts.bytes
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    is_letter = ((data | 0x20) - ord("a") < 26) | (data >= 0xC0)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, texts.offsets[:-1], dtype=np.int32)

    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts))

    def count_words_with(mask: np.ndarray) -> np.ndarray:
        return count_per_text(words.text[np.logical_or.reduceat(mask, words.starts)])

    line_text_idx, line_keys = _hash_lines(texts, words)
    n_lines = count_per_text(line_text_idx)
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "word_chars": count_bytes(words.in_word & (data & 0xC0 != 0x80)),
        "n_symbols": count_bytes(is_symbol),
        "n_dup_lines": n_lines
        - count_per_text(line_text_idx[np.unique(line_keys, return_index=True)[1]]),
        "n_repeat_words": count_per_text(
            words.text[_compute_repeated_ngram_mask(words, 3)]
        ),
        "n_lines": n_lines,
        "n_letters": count_bytes(is_letter),
        "n_capitals": count_bytes(data - ord("A") < 26),
        "n_symbol_words": count_words_with(is_symbol),
        "n_letter_words": count_words_with(is_letter),
        "n_top_word": _top_word_counts(words),
    }


def _scope_keys_by_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Combine each hash with its text index so that keys only match within the same text."""
    return hashes + text_idx.astype(np.uint64) * GOLDEN


def _hash_lines(
    texts: TextBuffer, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash key of each non-blank line."""
    ends = np.flatnonzero(texts.bytes == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    text_idx = texts.text_at(starts[has_word])
    return text_idx, _scope_keys_by_text(
        texts.hashes(starts[has_word], ends[has_word]), text_idx
    )


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each element's key, in input order."""
    order = np.argsort(keys)
    group_sizes = np.diff(find_group_starts(keys[order]), append=len(keys))
    occurrences = np.empty(len(keys), np.int64)
    occurrences[order] = np.repeat(group_sizes, group_sizes)
    return occurrences


def _compute_repeated_ngram_mask(words: TokenizedTexts, n: int) -> np.ndarray:
    starts, hashes = words.ngrams(n)
    repeated_starts = starts[
        _count_occurrences(_scope_keys_by_text(hashes, words.text[starts])) > 1
    ]
    mask = np.zeros(len(words.text), bool)
    for offset in range(n):
        mask[repeated_starts + offset] = True
    return mask


def _top_word_counts(words: TokenizedTexts) -> np.ndarray:
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_counts,
        words.text,
        _count_occurrences(_scope_keys_by_text(words.hashes, words.text)),
    )
    return max_counts
