"""Benchmark decontamination by rare n-gram seeds and Smith-Waterman alignment.

A word n-gram that occurs in few test items is a seed by itself. A frequent one, such as "one of the", would pair every
document with every item, so it is only a seed when combined with a nearby *discriminative* word of the item. Every leak
contains such a word, because the item's more common words alone score below the threshold. As a result, no leak that
preserves an n-gram is missed.

The passage around the seeds is then aligned with the item word by word, which finds copies with substitutions,
insertions or deletions. The benchmark stays a DataFrame. Tasks only receive a bounded summary of it: its frequent
n-grams and words, and a Bloom filter that removes nearly all corpus n-grams before the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.alignment import MATCH, MAX_SPAN_FACTOR, Aligner, score_upper_bound
from mailscope.llm.blocks import (
    GOLDEN,
    TextBuffer,
    TokenizedTexts,
    blocks,
    expand_group_indices,
    find_group_starts,
    to_list_array,
    mix64,
)
from mailscope.llm.bloom import BloomFilter
from mailscope.llm.documents import (
    bloom_anti_join,
    select_id_and_text,
    bloom_join,
    map_batches,
    map_blocks,
    deduplicate_by_key,
)
from mailscope.operators.skew import skew_aware_lookup
from mailscope.sources.scratch import materialize

# Beyond these limits, n-grams count as rare and words as discriminative. This adds candidate pairs but never drops any.
MAX_FREQUENT_GRAMS = 1 << 18
MAX_FREQUENT_WORDS = 1 << 14

_NO_WORD = 0
_KEY_BATCH_SIZE = 1 << 20
_ITEMS_SCHEMA = (
    "item_id long, words array<long>, in_template array<boolean>, grams array<long>"
)
# Matches one character of a script that is written without spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)


@dataclass(frozen=True)
class LeakRule:
    """Seeding parameters and score thresholds for leak detection.

    Seeds are n-grams of ``seed_words`` words, or the whole item if it is shorter. An n-gram is rare if it occurs in at
    most ``rare_items`` items. A leak that preserves an n-gram is found either way, so this only affects the number of
    candidate pairs.

    A leak must reach both ``min_similarity`` of the item's perfect score and the score of ``min_words`` exact matches
    (or of the whole item if it is shorter). The score of ``long_words`` exact matches is a leak at any item length.

    ``templates`` are boilerplate instructions that are not test content, such as "Answer the following question". An
    alignment that includes one counts only if the item's other words add the score of a seed, or are a leak by
    themselves. Any other text can be a leak, no matter how many items and documents contain it.
    """

    seed_words: int = 3
    rare_items: int = 4
    min_words: int = 8
    long_words: int = 13
    min_similarity: float = 0.5
    templates: Sequence[str] = ()

    def needed_score(self, n_words: int) -> float:
        """Return the minimum score that counts as a leak for an item of ``n_words`` words."""
        return MATCH * min(
            max(self.min_similarity * n_words, min(n_words, self.min_words)),
            self.long_words,
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains a copy of the ``benchmark`` item.

    Words are lowercased runs of letters and digits, or single characters of a script without spaces. ``score`` is the
    best local alignment score, ``similarity`` is its ratio to the item's perfect score, and ``end_word`` is the number
    of document words up to the end of the alignment. Ties go to the first alignment. A copy that preserves no n-gram of
    ``seed_words`` words has no seed and is missed.

    Texts are never truncated, and texts that are null or have no words match nothing. Null and duplicate ids in both
    tables are handled by :func:`deduplicate_by_key`, other columns are ignored, and an empty input returns no rows.
    """
    texts = select_id_and_text(deduplicate_by_key(docs))
    items = select_id_and_text(
        deduplicate_by_key(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    )
    items = materialize(
        map_blocks(items, partial(_tokenize_items, rule), _ITEMS_SCHEMA), "benchmark"
    )
    seed_generator = _SeedGenerator.of(items, rule)
    seeds = materialize(
        map_batches(items, seed_generator.of_items, "item_id long, seed long"),
        "item-seeds",
    )

    find_seed_hits = partial(
        seed_generator.of_documents, BloomFilter.of(seeds, F.col("seed"))
    )
    hits = materialize(
        map_batches(texts, find_seed_hits, "doc_id long, seed long, at int"),
        "seed-hits",
    )
    pairs = materialize(_seeded_pairs(hits, seeds), "seeded-pairs")

    seeded_items = materialize(
        items.drop("grams").join(pairs.groupBy("item_id").count(), "item_id"),
        "seeded-items",
    )
    candidates = skew_aware_lookup(
        pairs, seeded_items, ["item_id"], "count", "doc_id"
    ).groupBy("doc_id")
    candidates = candidates.agg(
        F.collect_list(F.struct("item_id", "words", "in_template", "seeds")).alias(
            "items"
        )
    )
    schema = "doc_id long, item_id long, item_words int, score int, end_word long"
    leaks = map_blocks(
        bloom_join(texts, candidates), partial(_align_block, rule), schema
    )
    return leaks.withColumn(
        "similarity", F.col("score") / (MATCH * F.col("item_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_leaks` does not flag, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return bloom_anti_join(docs, find_leaks(docs, benchmark, rule))


@dataclass(frozen=True)
class _SeedGenerator:
    """Generates 64-bit seed keys for items and documents.

    ``sizes`` lists the distinct lengths of the items' n-grams. Each ``frequent`` n-gram has a ``group``, a hash of the
    set of items that contain it, and a ``reach``, the maximum alignment span for the longest of those items. ``common``
    holds the frequent words, most frequent first.
    """

    rule: LeakRule
    sizes: list[int]
    frequent: pd.Index
    group: np.ndarray
    reach: np.ndarray
    common: pd.Index

    @classmethod
    def of(cls, items: DataFrame, rule: LeakRule) -> _SeedGenerator:
        def collect_most_frequent(col_name: str, limit: int) -> list[np.ndarray]:
            exploded = items.select(
                "item_id",
                F.size("words").alias("size"),
                F.explode(F.array_distinct(col_name)),
            )
            aggs = (
                F.count("*").alias("n"),
                F.bit_xor(F.xxhash64("item_id")),
                F.max("size").cast("long") * MAX_SPAN_FACTOR,
            )
            stats = (
                exploded.groupBy("col").agg(*aggs).where(F.col("n") > rule.rare_items)
            )
            return [
                column.to_numpy()
                for column in stats.orderBy(F.desc("n"), "col")
                .limit(limit)
                .drop("n")
                .toArrow()
            ]

        sizes = (
            items.where(F.size("words") > 0)
            .select(F.least(F.size("words"), F.lit(rule.seed_words)))
            .distinct()
        )
        frequent_grams, group, max_span = collect_most_frequent(
            "grams", MAX_FREQUENT_GRAMS
        )
        common_words, *_ = collect_most_frequent("words", MAX_FREQUENT_WORDS)
        return cls(
            rule,
            [size for (size,) in sizes.collect()],
            pd.Index(frequent_grams),
            group,
            max_span,
            pd.Index(common_words),
        )

    def of_items(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for item in (item for batch in batches for item in batch.to_struct_array()):
            grams, words, in_template = _to_numpy_arrays(
                item, "grams", "words", "in_template"
            )
            frequent_idx = self.frequent.get_indexer(grams)
            seeds = grams[frequent_idx < 0]
            groups = np.unique(self.group[frequent_idx[frequent_idx >= 0]])
            if len(groups):
                seeds = np.append(
                    seeds,
                    _hash_group_word_pairs(
                        groups[:, None], self._telling(words, in_template)
                    ),
                )
            seeds = np.unique(seeds)
            yield {"item_id": pa.repeat(item["item_id"], len(seeds)), "seed": seeds}

    def of_documents(
        self, seed_filter: BloomFilter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        for block in blocks(batches):
            words = _words(block["text"])
            for positions, seeds in self._seeds_in(words):
                hits = seed_filter.passing(seeds)
                doc_idx = words.text[positions[hits]]
                yield {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "seed": seeds[hits],
                    "at": positions[hits] - words.offsets[doc_idx],
                }

    def _telling(self, item_words: np.ndarray, in_template: np.ndarray) -> np.ndarray:
        """Return the item's discriminative words.

        If the item contains a template, only the template is excluded. Otherwise the most common words are excluded
        greedily, as long as the excluded words alone cannot reach the leak threshold.
        """
        if in_template.any():
            return np.unique(item_words[~in_template])
        ranks = self.common.get_indexer(item_words)
        min_score = self.rule.needed_score(len(item_words))
        is_excluded = np.zeros(len(item_words), bool)
        for rank in np.unique(ranks[ranks >= 0]):
            if (
                score_upper_bound(candidate_mask := is_excluded | (ranks == rank))
                < min_score
            ):
                is_excluded = candidate_mask
        return np.unique(item_words[~is_excluded])

    def _seeds_in(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and seed keys for every n-gram and every word in the window around a frequent n-gram."""
        for size in self.sizes:
            gram_starts, grams = words.ngrams(size)
            yield gram_starts, (grams := grams.view(np.int64))
            frequent_idx = self.frequent.get_indexer(grams)
            group, start, end = self._surroundings(
                words, gram_starts[frequent_idx >= 0], frequent_idx[frequent_idx >= 0]
            )
            for chunk in np.split(
                np.arange(len(group)),
                find_group_starts(np.cumsum(end - start) // _KEY_BATCH_SIZE),
            )[1:]:
                window_idx, offset = expand_group_indices(end[chunk] - start[chunk])
                positions = start[chunk][window_idx] + offset
                yield positions, _hash_group_word_pairs(
                    group[chunk][window_idx], words.hashes[positions]
                )

    def _surroundings(
        self, words: TokenizedTexts, first: np.ndarray, frequent_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the group, start and end of each frequent n-gram's window. Windows within a group do not overlap."""
        order = np.lexsort((first, self.group[frequent_idx]))
        first = first[order]
        group = self.group[frequent_idx[order]]
        max_span = self.reach[frequent_idx[order]]
        start = np.maximum(first - max_span, words.offsets[words.text[first]])
        end = np.minimum(first + max_span, words.offsets[words.text[first] + 1])
        start[1:] = np.where(
            group[1:] == group[:-1], np.maximum(start[1:], end[:-1]), start[1:]
        )
        return group, start, end


def _hash_group_word_pairs(groups: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(groups.view(np.uint64) * GOLDEN + words.view(np.uint64)).view(np.int64)


def _to_numpy_arrays(item: pa.StructScalar, *field_names: str) -> list[np.ndarray]:
    return [item[name].values.to_numpy(zero_copy_only=False) for name in field_names]


def _words(texts: pa.Array) -> TokenizedTexts:
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    cleaned = TextBuffer(
        pc.replace_substring_regex(spaced, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    )
    return TokenizedTexts(
        cleaned,
        (cleaned.bytes - ord("a") < 26)
        | (cleaned.bytes - ord("0") < 10)
        | (cleaned.bytes >= 0x80),
    )


def _compute_template_mask(
    words: TokenizedTexts, templates: Sequence[str]
) -> np.ndarray:
    mask = np.zeros(len(words.hashes), bool)
    for template in (_words(pa.array([text])) for text in templates):
        gram_starts, grams = words.ngrams(size := len(template.hashes))
        mask[
            gram_starts[np.isin(grams, template.ngrams(size)[1]), None]
            + np.arange(size)
        ] = True
    return mask


def _tokenize_items(rule: LeakRule, block: pa.RecordBatch) -> dict:
    words = _words(block["text"])
    grams = np.zeros_like(words.hashes)
    has_gram = np.zeros(len(words.hashes), bool)
    for size in range(1, rule.seed_words + 1):
        gram_starts, hashes = words.ngrams(size)
        is_seed_size = (
            np.minimum(words.counts, rule.seed_words)[words.text[gram_starts]] == size
        )
        grams[gram_starts[is_seed_size]], has_gram[gram_starts[is_seed_size]] = (
            hashes[is_seed_size],
            True,
        )
    return {
        "item_id": block["doc_id"],
        "words": to_list_array(words.hashes.view(np.int64), words.offsets),
        "in_template": to_list_array(
            _compute_template_mask(words, rule.templates), words.offsets
        ),
        "grams": to_list_array(
            grams[has_gram].view(np.int64),
            np.searchsorted(np.flatnonzero(has_gram), words.offsets),
        ),
    }


def _seeded_pairs(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair that shares a seed, with the document positions in ``seeds``.

    To limit join fan-out, each hit joins to a single group regardless of how many items share its seed. Hits are
    aggregated per document and group before they are joined to the group's members.
    """
    counts = seeds.groupBy("seed").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("item_id")).alias("group")
    )
    counts = materialize(
        counts.join(
            hits.groupBy("seed").agg(F.count("*").alias("n_hits")), "seed", "left"
        ),
        "counts",
    )
    group_hits = skew_aware_lookup(hits, counts.dropna(), ["seed"], "n_hits", "doc_id")
    group_hits = group_hits.groupBy("doc_id", "group").agg(
        F.collect_list("at").alias("seeds")
    )
    members = (
        skew_aware_lookup(seeds, counts, ["seed"], "n", "item_id")
        .dropna()
        .groupBy("group", "item_id")
    )
    members = materialize(members.agg(F.sum("n_hits").alias("n_hits")), "group-members")
    pairs = skew_aware_lookup(
        group_hits, members, ["group"], "n_hits", "doc_id"
    ).groupBy("doc_id", "item_id")
    return pairs.agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("seeds")))).alias(
            "seeds"
        )
    )


def _find_best_leak(
    rule: LeakRule,
    align: Aligner,
    item_words: np.ndarray,
    in_template: np.ndarray,
    passage: np.ndarray,
) -> tuple[int, int]:
    """Return the score and end of the best leak in ``passage`` that the template alone does not explain, or zeros."""
    min_score = rule.needed_score(len(item_words))
    score, end = align(item_words, passage, min_score)
    if not score or not in_template.any():
        return score, end
    template_score, _ = align(
        np.where(in_template, item_words, _NO_WORD), passage, MATCH
    )
    if score - template_score >= MATCH * np.clip(
        np.count_nonzero(~in_template), 1, rule.seed_words
    ):
        return score, end
    return align(np.where(in_template, _NO_WORD, item_words), passage, min_score)


def _align_block(rule: LeakRule, block: pa.RecordBatch) -> dict:
    """Align each candidate item with the passages within alignment range of its seeds, and return the leaks."""
    words, align = _words(block["text"]), Aligner()
    doc_indices = pc.list_parent_indices(block["items"]).to_numpy()
    items = block["items"].flatten()
    scores, ends = np.zeros((2, len(items)), np.int64)
    for pair_idx, (doc_idx, candidate) in enumerate(zip(doc_indices, items)):
        doc_words = words.hashes[
            words.offsets[doc_idx] : words.offsets[doc_idx + 1]
        ].view(np.int64)
        item_words, in_template, seeds = _to_numpy_arrays(
            candidate, "words", "in_template", "seeds"
        )
        max_span = MAX_SPAN_FACTOR * len(item_words)
        for cluster in np.split(
            seeds, np.flatnonzero(np.diff(seeds) > 2 * max_span) + 1
        ):
            start = max(cluster[0] - max_span, 0)
            score, end = _find_best_leak(
                rule,
                align,
                item_words,
                in_template,
                doc_words[start : cluster[-1] + max_span],
            )
            if score > scores[pair_idx]:
                scores[pair_idx], ends[pair_idx] = score, start + end
    leak_indices = np.flatnonzero(scores)
    return {
        "doc_id": block["doc_id"].take(doc_indices[leak_indices]),
        "item_id": items.field("item_id").take(leak_indices),
        "item_words": pc.list_value_length(items.field("words")).take(leak_indices),
        "score": scores[leak_indices],
        "end_word": ends[leak_indices],
    }
