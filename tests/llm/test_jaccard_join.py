"""All duplicates and templated documents in this module are synthetic test data."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailscope.llm import jaccard_join, queries
from mailscope.llm.jaccard_join import jaccard_classes, similar_pairs
from mailscope.llm.segments import SizeBands
from mailscope.llm.sql import SIMILARITY_CLASSES_SQL
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    make_documents_df_from_rows,
    make_documents_df,
    lower_ascii,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
    words_of,
)


def get_shingles(text, n):
    words = words_of(lower_ascii(text))
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def reference_jaccard_join(texts, n, min_percent):
    shingle_sets = [get_shingles(text, n) for text in texts]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    candidates = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return shingle_sets, [
        edge for edge in candidates if 100 * edge[2] >= min_percent * edge[3]
    ]


def reference_clusters(texts, n=5, min_percent=80):
    shingle_sets, edges = reference_jaccard_join(texts, n, min_percent)
    labels = list(range(len(texts)))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_similar_sets(seed):
    """Generate near-duplicate texts of varied sizes by removing or adding up to about a third of a base word set."""
    rng, texts = random.Random(seed), []
    for size in [*range(1, 40), 64, 100, 150, 400]:
        vocabulary = [f"s{size}w{i}" for i in range(size + size // 3 + 1)]
        for _ in range(8):
            base_words = rng.sample(vocabulary[:size], size - rng.randint(0, size // 6))
            texts.append(
                " ".join(
                    base_words
                    + rng.sample(vocabulary[size:], rng.randint(0, size // 3 + 1))
                )
            )
    return texts


@pytest.fixture
def compared(monkeypatch):
    """Record every candidate pair verified during a test."""
    pairs = []
    original_verify = jaccard_join._JaccardJoin.verify

    def verify_and_record(join, candidates):
        pairs.extend(frozenset((row.node, row.other)) for row in candidates.collect())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", verify_and_record)
    return pairs


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(1, 3000), st.integers(1, 100))
def test_compatible_sizes_share_a_band_with_enough_segments(
    size, other_size, min_percent
):
    bands = SizeBands(min_percent)
    min_overlap = -(-min_percent * (size + other_size) // (100 + min_percent))
    if min_overlap <= min(size, other_size):
        _, band, required_segments = bands.places(np.array([size, other_size]))
        assert (
            np.bincount(
                band[required_segments > size + other_size - 2 * min_overlap]
            ).max()
            == 2
        )
        assert all(required_segments <= bands.n_segments[band])


def test_deletion_signature_matches_smaller_segment():
    tokens = np.random.default_rng(1).integers(2**64, size=50, dtype=np.uint64)
    flat_tokens = np.concatenate([tokens, tokens[1:]])
    offsets = np.array([0, 50, 99])
    segment_signatures, deletion_signatures = SizeBands(80).signatures(
        flat_tokens, offsets, np.arange(2), np.array([7, 7])
    )
    larger, smaller = np.split(segment_signatures.values, 2)
    assert np.flatnonzero(larger != smaller).tolist() == [
        deletion_signatures.segment[0]
    ]
    assert smaller[deletion_signatures.segment[0]] == deletion_signatures.values[0]


def test_similarity_classes_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.similarity_classes(spark, data_dir), SIMILARITY_CLASSES_SQL, data_dir
    )


@pytest.mark.parametrize("min_percent", [50, 80, 93])
def test_finds_all_similar_pairs_near_threshold(spark, min_percent):
    texts = generate_similar_sets(min_percent)
    shingle_sets, edges = reference_jaccard_join(texts, 1, min_percent)
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    result = similar_pairs(make_documents_df(spark, texts), 1, min_percent)
    assert_same_rows(
        result.links.collect(),
        [
            edge
            for edge in edges
            if (canonical_ids[edge[0]], canonical_ids[edge[1]]) == edge[:2]
        ],
    )
    assert_same_rows(
        result.members.collect(),
        zip(range(len(texts)), map(len, shingle_sets), canonical_ids),
    )


def test_clusters_long_transitive_chain_and_edge_case_texts(spark):
    words = generate_text(700, "chain").split()
    texts = [" ".join(words[start : start + 94]) for start in range(0, 600, 10)]
    random.Random(2).shuffle(texts)
    texts += [
        *make_edge_case_texts(),
        make_edge_case_texts()[-1].upper() + " more",
        "TWO\twords",
        "É",
        "é",
        *generate_similar_sets(0),
    ]
    assert_same_rows(
        jaccard_classes(make_documents_df(spark, texts)).collect(),
        reference_clusters(texts),
    )


def test_large_cluster_needs_few_comparisons_and_keeps_borderline_members(
    spark, compared
):
    rng = random.Random(3)
    words = generate_text(200, "template").split()
    texts = []
    for i in range(1200):
        edited_positions = set(
            rng.sample(range(200), 1 if i % 20 else rng.randint(3, 7))
        )
        texts.append(
            " ".join(
                f"own{i}" if pos in edited_positions else word
                for pos, word in enumerate(words)
            )
        )
    texts += [texts[1]] * 600
    expected = reference_clusters(texts[:1200])
    expected += [(doc_id, *expected[1][1:]) for doc_id in range(1200, 1800)]
    assert_same_rows(
        jaccard_classes(make_documents_df(spark, texts)).collect(), expected
    )
    assert len({label for *_, label in expected}) > 10
    assert len(compared) == len(set(compared)) < 1200 * 1199 / 2 / 20


def test_shared_passage_generates_few_candidates_and_no_matches(spark, compared):
    texts = [
        f"{generate_text(150, 'passage')} {generate_text(100, seed)}"
        for seed in range(400)
    ]
    assert (
        jaccard_classes(make_documents_df(spark, texts))
        .filter("doc_id <> component_id")
        .isEmpty()
    )
    assert len(compared) < len(texts)


def test_handles_duplicate_ids_null_ids_and_empty_table(spark):
    rows, texts = make_duplicate_and_null_id_rows()
    docs_df = make_documents_df_from_rows(spark, [*rows, (-7, texts[2])]).selectExpr(
        "*", "0 AS node", "0 AS band", "0 AS places"
    )
    assert sorted(
        jaccard_classes(docs_df).select("doc_id", "component_id").collect()
    ) == [(-7, -7), (1, 1), (2, -7)]
    assert jaccard_classes(make_documents_df(spark, [])).isEmpty()
