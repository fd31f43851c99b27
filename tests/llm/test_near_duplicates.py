import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mailscope.llm import near_duplicates, queries
from mailscope.llm.minhash import ShingleSets
from mailscope.llm.near_duplicates import near_duplicate_classes
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    make_documents_df_from_rows,
    make_documents_df,
    lower_ascii,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
    words_of,
)


def brute_force_clusters(texts, shingle_size):
    """Return the expected rows by computing all-pairs Jaccard similarity over ``texts``, a dict keyed by doc ID."""
    words_by_id = {
        doc_id: words_of(lower_ascii(text)) for doc_id, text in texts.items()
    }
    shingles = {
        d: {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for d, w in words_by_id.items()
    }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (n_common := len(shingles[a] & shingles[b])) and 100 * n_common >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_common
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in cluster_ids.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    )


def apply_random_edits(text, n_edits, seed):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert sorted(
        queries.near_duplicates(spark, small_dir).collect()
    ) == brute_force_clusters(texts, 4)


def test_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 104]) for start in range(0, 80, 8)]
    at_threshold = [" ".join(words[200 : 200 + size]) for size in (104, 84, 67)]
    texts = [*make_edge_case_texts(), "TWO \n WORDS", "É", "é", *chain, *at_threshold]
    result = sorted(near_duplicate_classes(make_documents_df(spark, texts)).collect())
    assert result == brute_force_clusters(dict(enumerate(texts)), 5)
    assert [row.kept for row in result[-3:]] == [True, False, True]


def test_finds_all_matches_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TYPICAL_STARS", 2)
    original = generate_text(150, "original")
    passage = generate_text(100, "passage")
    texts = [apply_random_edits(original, 5 - seed % 5, seed) for seed in range(120)]
    texts += [
        f"{passage} {generate_text(5 + seed, seed)}" for seed in range(60, 0, -1)
    ] + [texts[4]] * 200
    expected = brute_force_clusters(dict(enumerate(texts)), 5)
    assert (
        sorted(near_duplicate_classes(make_documents_df(spark, texts)).collect())
        == expected
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    comparison_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_comparisons(stars_df, *args):
        comparison_counts.append(
            stars_df.selectExpr("doc_id", "explode(rays)").distinct().count()
        )
        return original_confirmed(stars_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_comparisons)
    original = generate_text(300, "original")
    texts = [apply_random_edits(original, 1, seed) for seed in range(1000)]
    assert (
        near_duplicate_classes(make_documents_df(spark, texts)).filter("kept").count()
        == 1
    )
    assert sum(comparison_counts) < 5 * len(texts)


def test_form_letter_candidate_pairs_are_pruned_and_deduplicated(spark, monkeypatch):
    compared_pairs = []
    original_confirmed = near_duplicates._confirmed

    def record_comparisons(stars_df, *args):
        compared_pairs.extend(
            map(
                frozenset,
                stars_df.selectExpr("doc_id", "explode(rays)").distinct().collect(),
            )
        )
        return original_confirmed(stars_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_comparisons)
    # Synthetic form letters. Their shingle counts fall on both sides of 256, so their bitmaps differ in width.
    rng = random.Random(8)
    forms = (
        [
            f"{generate_text(11, n)} {rng.choice(['yes', 'no', 'not sure'])}"
            for n in range(21)
        ]
        for _ in range(600)
    )
    texts = list(map(" ".join, forms))
    expected = brute_force_clusters(dict(enumerate(texts)), 5)
    assert (
        sorted(near_duplicate_classes(make_documents_df(spark, texts)).collect())
        == expected
    )
    assert len(compared_pairs) == len(
        set(compared_pairs)
    ) < 600 * 599 / 2 / 10 and not all(is_kept for *_, is_kept in expected)


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_minhash_signatures_approximate_jaccard_similarity(size):
    texts = [
        " ".join(f"{pair}-{n + shift}" for n in range(size))
        for pair in range(60)
        for shift in (0, size // 4)
    ]
    signatures = ShingleSets(pa.array(texts), 1).signatures(160)
    assert signatures.all() and np.mean(
        signatures[::2] == signatures[1::2]
    ) == pytest.approx(0.6, abs=0.03)


@pytest.mark.parametrize(
    "rows, expected", [([], {}), make_duplicate_and_null_id_rows()]
)
def test_empty_table_and_duplicate_or_null_ids(spark, rows, expected):
    assert sorted(
        near_duplicate_classes(make_documents_df_from_rows(spark, rows)).collect()
    ) == brute_force_clusters(expected, 5)
