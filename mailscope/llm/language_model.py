"""Language-model scoring with a gated recurrent unit (GRU) network.

Spark counts all words in the training texts, and that vocabulary stays distributed. The most frequent words each get a
dedicated network symbol. Every other word, known or out-of-vocabulary, is hashed to one of a few thousand *shared*
symbols (hash buckets), which the network reads and predicts like any other. A shared symbol's probability is split
among its words by their discounted counts, so the model is a distribution over the whole vocabulary plus one unknown
word per shared symbol.

Training runs for one epoch. Texts are hash-partitioned by id into rounds and shards. In each round, every shard trains
a replica of the network and Spark averages their weights (McDonald, Hall and Mann, "Distributed Training Strategies",
2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.blocks import (
    TextBuffer,
    TokenizedTexts,
    blocks,
    sizes_to_offsets,
    to_list_array,
)
from mailscope.llm.documents import select_id_and_text, map_batches, deduplicate_by_key
from mailscope.llm.gru import EOS_SYMBOL, GRUNetwork, GRUTrainer
from mailscope.sources.scratch import materialize

MAX_COMMON_WORDS = 1 << 19

_FIRST_SHARED_SYMBOL = 1
_DISCOUNT = 0.5
_PART_BYTES, _PART_ROWS = 32 << 20, 1 << 16
_WEIGHTS_PER_ROW = 512
# Keep shards small until there are enough to use many cores, then grow them, since larger shards train better.
_MIN_SHARD_TOKENS = 1 << 19
_MAX_SHARD_TOKENS = 1 << 22
_ENOUGH_SHARDS = 64


@dataclass(frozen=True)
class Vocabulary:
    """The training words as 64-bit hashes, with their counts.

    ``common`` holds a bounded number of the most frequent words in descending frequency, and ``common_counts`` their
    counts. The ``rare`` DataFrame holds ``word`` and ``n`` for all others. Totals include each text's end-of-sequence
    (EOS) token.
    """

    common: np.ndarray
    common_counts: np.ndarray
    rare: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class SymbolTable:
    """The symbol layout: EOS, then the shared symbols, then ``n_own`` dedicated word symbols.

    ``tokens`` and ``distinct`` hold the token count and distinct word count of each shared symbol.
    """

    tokens: np.ndarray
    distinct: np.ndarray
    n_own: int

    @classmethod
    def of(cls, vocabulary: Vocabulary, n_dedicated: int, n_shared: int) -> SymbolTable:
        """Build a table with dedicated symbols for up to ``n_dedicated`` words that occur at least twice.

        All other words are hashed into at most ``n_shared`` buckets.
        """
        n_dedicated = int(np.count_nonzero(vocabulary.common_counts[:n_dedicated] > 1))
        n_shared = max(min(n_shared, vocabulary.n_distinct - 1 - n_dedicated), 1)
        buckets = vocabulary.common[n_dedicated:] % n_shared
        bucket_totals = np.array(
            [
                np.bincount(buckets, n, n_shared)
                for n in (vocabulary.common_counts[n_dedicated:], None)
            ],
            float,
        )
        rare_totals = vocabulary.rare.groupBy(F.pmod("word", F.lit(n_shared))).agg(
            F.sum("n"), F.count("*")
        )
        for bucket, *counts in rare_totals.collect():
            bucket_totals[:, bucket] += counts
        return cls(*bucket_totals, n_dedicated)

    def shared(self, words: TokenizedTexts, rank: np.ndarray) -> np.ndarray:
        """Return each word's hash bucket, or -1 if it has a dedicated symbol. Rare and unknown words have rank -1."""
        return np.where(
            (rank >= 0) & (rank < self.n_own),
            -1,
            words.hashes.view(np.int64) % len(self.tokens),
        )

    def encode(self, words: TokenizedTexts, rank: np.ndarray) -> np.ndarray:
        """Encode words as symbol ids using their frequency ranks, appending EOS to each text."""
        buckets = self.shared(words, rank)
        symbols = _FIRST_SHARED_SYMBOL + np.where(
            buckets < 0, len(self.tokens) + rank, buckets
        )
        return np.insert(symbols.astype(np.int32), words.offsets[1:], EOS_SYMBOL)


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary, its symbol table and the constructor arguments of its :class:`GRUNetwork`."""

    vocabulary: Vocabulary
    symbols: SymbolTable
    class_starts: np.ndarray
    n_units: int
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    n_words: int = 4096,
    n_shared: int = 2048,
    n_classes: int = 48,
    n_units: int = 24,
    n_rounds: int = 4,
    learning_rate: float = 0.02,
    seed: int = 0,
    max_common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Train on the full ``text`` of every row, with ``n_words`` dedicated and ``n_shared`` shared symbols.

    Symbols are grouped into about ``n_classes`` classes by frequency. Texts are split on ASCII whitespace,
    ASCII-lowercased and terminated with EOS. Null texts are treated as empty, rows are not deduplicated, and columns
    other than ``doc_id`` and ``text`` are ignored. With empty input, EOS and an unknown word are equally likely. Up to
    rounding error, the weights are independent of storage layout and partitioning.
    """
    texts = select_id_and_text(docs)
    vocabulary = count_words(texts, max_common_words)
    symbols = SymbolTable.of(vocabulary, n_words, n_shared)
    counts = np.append(symbols.tokens + 1, vocabulary.common_counts[: symbols.n_own])
    # Balance the classes by sum of sqrt(count) to keep the softmax small for frequent words.
    cumulative_mass = np.cumsum(np.sqrt(counts)) / np.sqrt(counts).sum()
    starts = _FIRST_SHARED_SYMBOL + np.append(
        np.searchsorted(cumulative_mass, np.arange(n_classes) / n_classes), len(counts)
    )
    class_starts = np.unique([EOS_SYMBOL, *starts])

    weights = GRUNetwork.from_counts(
        np.append(vocabulary.n_texts + 1, counts), class_starts, n_units, seed
    ).flat
    tokens_per_round = vocabulary.n_tokens // n_rounds
    n_shards = max(
        min(tokens_per_round // _MIN_SHARD_TOKENS, _ENOUGH_SHARDS),
        tokens_per_round // _MAX_SHARD_TOKENS,
        1,
    )
    sharded = texts.withColumn(
        "draw",
        F.xxhash64(
            F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
        ),
    )
    sharded = sharded.withColumn("shard", F.pmod("draw", F.lit(n_rounds * n_shards)))
    for round_idx in range(n_rounds):
        model = LanguageModel(vocabulary, symbols, class_starts, n_units, weights)
        weights = _train_round(
            sharded.where(F.col("shard") % n_rounds == round_idx),
            model,
            learning_rate * (1 - round_idx / n_rounds),
        )
    return LanguageModel(vocabulary, symbols, class_starts, n_units, weights)


def count_words(
    texts: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> Vocabulary:
    """Count the words in all texts, and collect up to ``max_common_words`` of the most frequent to ship with tasks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in blocks(batches, _PART_BYTES, _PART_ROWS):
            hashes = np.concatenate([_words(block).hashes for block in blocks([chunk])])
            word, n = np.unique(hashes.view(np.int64), return_counts=True)
            yield {"word": word, "n": n}

    counts = (
        map_batches(texts, count_partition, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "vocabulary")
    # With 16 bins per doubling of the count, at most about a thousand rows are collected to the driver.
    histogram = (
        counts.groupBy(F.floor(16 * F.log2("n")))
        .agg(F.max("n"), F.count("*"), F.sum("n"))
        .collect()
    )
    _, max_counts, n_words, n_tokens = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 4).T
    )
    is_common = F.col("n") > int(
        max_counts[np.cumsum(n_words) > max_common_words].max(initial=0)
    )
    common = (
        counts.where(is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    n_texts = texts.count()
    totals = n_texts, int(n_tokens.sum()) + n_texts, int(n_words.sum()) + (n_texts > 0)
    return Vocabulary(
        common["word"].to_numpy(),
        common["n"].to_numpy(),
        counts.where(~is_common),
        *totals,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's full text as ``score``.

    Also returns ``n_tokens`` (including EOS), ``n_known`` (tokens seen in training), ``train_tokens`` (the training
    token count) and ``base_score`` (a unigram baseline with add-one smoothing). A null text is treated as empty, so
    only its EOS is scored. Null and duplicate ids are handled by :func:`deduplicate_by_key`, other columns are ignored,
    and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    network_args = (model.class_starts, model.n_units)
    weights = model.weights
    common = vocabulary.common
    common_counts = vocabulary.common_counts
    symbols, n_eos = model.symbols, vocabulary.n_texts

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        network = GRUNetwork(*network_args, weights)
        index = pd.Index(common)
        baseline_log_counts = np.append(np.log10(common_counts + 1), 0)
        word_log_counts, bucket_log_counts = (
            np.append(np.log10(n), 0)
            for n in (common_counts - _DISCOUNT, symbols.tokens + 1)
        )
        word_log_counts[: symbols.n_own] = 0
        for chunk in blocks(batches, _PART_BYTES, _PART_ROWS):
            results, encoded = [], []
            for block in blocks([chunk]):
                words = _words(block)
                rank = index.get_indexer(words.hashes.view(np.int64))
                encoded.append(symbols.encode(words, rank))
                buckets = symbols.shared(words, rank)
                rare_idx = np.flatnonzero(rank < 0)
                unseen_mass = 1 + _DISCOUNT * symbols.distinct[buckets[rare_idx]]
                rare_words = pa.StructArray.from_arrays(
                    [words.hashes[rare_idx].view(np.int64), unseen_mass],
                    ["word", "unseen"],
                )
                results.append(
                    {
                        "doc_id": block["doc_id"],
                        "n_tokens": words.counts + 1,
                        "base": np.bincount(
                            words.text, baseline_log_counts[rank], len(block)
                        ),
                        "score": np.bincount(
                            words.text,
                            word_log_counts[rank] - bucket_log_counts[buckets],
                            len(block),
                        ),
                        "rare": to_list_array(
                            rare_words, np.searchsorted(rare_idx, words.offsets)
                        ),
                    }
                )
            offsets = sizes_to_offsets(
                np.concatenate([result["n_tokens"] for result in results])
            )
            scores = network.log_likelihoods(np.concatenate(encoded), offsets) / np.log(
                10
            )
            for result in results:
                block_scores, scores = np.split(scores, [len(result["doc_id"])])
                yield result | {"score": result["score"] + block_scores}

    schema = "doc_id long, n_tokens long, base double, score double, rare array<struct<word: long, unseen: double>>"
    scored = materialize(
        map_batches(
            select_id_and_text(deduplicate_by_key(docs)), score_partition, schema
        ),
        "network-scores",
    )

    # Common words were looked up map-side. Adaptive execution handles skew from words that are hot only in these texts.
    n = F.col("n")
    rare_stats = scored.select("doc_id", F.inline("rare")).join(
        vocabulary.rare, "word", "left"
    )
    rare_stats = rare_stats.groupBy("doc_id").agg(
        F.count_if(n.isNull()).alias("n_unknown"),
        F.sum(F.log10(n + 1)).alias("rare_base"),
        F.sum(F.log10(F.coalesce(n - _DISCOUNT, "unseen"))).alias("rare_score"),
    )
    log_normalizer = np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1).item()
    base_score = (
        F.col("base")
        + F.col("rare_base")
        + np.log10(n_eos + 1).item()
        - F.col("n_tokens") * log_normalizer
    )
    return (
        scored.join(rare_stats, "doc_id", "left")
        .fillna(0)
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_unknown") - int(not n_eos)).alias("n_known"),
            F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (F.col("score") + F.col("rare_score")).alias("score"),
        )
    )


def _train_round(
    texts: DataFrame, model: LanguageModel, learning_rate: float
) -> np.ndarray:
    """Train one replica of ``model`` per shard and return their parameter average, weighted by token count."""
    network_args = (model.class_starts, model.n_units)
    weights = model.weights
    symbols = model.symbols
    dedicated_words = model.vocabulary.common[: symbols.n_own]
    starts = np.arange(0, len(weights), _WEIGHTS_PER_ROW)

    def train_shard(shard: pa.Table) -> pa.Table:
        trainer = GRUTrainer(GRUNetwork(*network_args, weights.copy()), learning_rate)
        index = pd.Index(dedicated_words)
        tokenized = map(
            _words,
            blocks(
                shard.sort_by(
                    [("draw", "ascending"), ("text", "ascending")]
                ).to_batches()
            ),
        )
        ranked = (
            (words, index.get_indexer(words.hashes.view(np.int64)))
            for words in tokenized
        )
        trainer.learn(
            encoded := np.concatenate(
                [symbols.encode(words, rank) for words, rank in ranked]
            )
        )
        weight_chunks = to_list_array(
            trainer.network.flat, np.append(starts, len(weights))
        )
        return pa.table(
            {
                "start": starts,
                "weights": weight_chunks,
                "n_tokens": np.full(len(starts), float(len(encoded))),
            }
        )

    replicas = texts.groupBy("shard").applyInArrow(
        train_shard, "start long, weights array<float>, n_tokens double"
    )
    weighted_mean = Summarizer.mean(
        array_to_vector(F.col("weights")), F.col("n_tokens")
    )
    averaged_chunks = (
        replicas.groupBy("start")
        .agg(vector_to_array(weighted_mean, "float32").alias("weights"))
        .toArrow()
        .sort_by("start")
    )
    return (
        pc.list_flatten(averaged_chunks["weights"]).to_numpy()
        if len(averaged_chunks)
        else weights
    )


def _words(block: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(TextBuffer(pc.ascii_lower(block["text"])))
