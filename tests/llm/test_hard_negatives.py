import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailscope.llm import anchor_trees, queries
from mailscope.llm.anchor_trees import TreeSearch, build_spanning_tree
from mailscope.llm.hard_negatives import mine_hard_negatives
from mailscope.llm.sql import HARD_NEGATIVES_SQL
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import get_executed_plan


def reference_triplets(rows, anchor_stride):
    valid_by_id = {
        vec_id: (label, [math.floor(256 * component) for component in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor_id in (vec_id for vec_id in valid_by_id if vec_id % anchor_stride == 0):
        label, anchor = valid_by_id[anchor_id]
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor, vector))
            for vec_id, (_, vector) in valid_by_id.items()
        }
        ranked_ids = sorted(
            set(valid_by_id) - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [vec_id for vec_id in ranked_ids if valid_by_id[vec_id][0] != label]
        for positive in [
            vec_id for vec_id in ranked_ids if valid_by_id[vec_id][0] == label
        ][:5]:
            hard_negatives = [
                i
                for i in negatives
                if 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]
            ]
            for rank, negative in enumerate(hard_negatives[:5], start=1):
                yield anchor_id, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def run_hard_negative_mining(spark, rows, anchor_stride, **options):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    conflicting_cols = {
        name: F.lit("extra")
        for name in ("vector", "score", "rank", "tree", "shard", "is_anchor", "row")
    }
    return mine_hard_negatives(
        embeddings_df.withColumns(conflicting_cols),
        F.col("vec_id") % anchor_stride == 0,
        **options
    )


def generate_clustered_vectors(n, spread, seed):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, 16))
    return centroids[rng.integers(6, size=n)] + spread * rng.normal(
        size=(n, 16)
    ), rng.integers(3, size=n)


def test_hard_negatives_match_sql(spark, data_dir):
    sql = HARD_NEGATIVES_SQL.format(embeddings="embeddings")
    assert_matches_sql(queries.hard_negatives(spark, data_dir), sql, data_dir)


def test_builds_minimum_spanning_tree_in_topological_order():
    vectors = np.random.default_rng(1).integers(-9, 9, size=(60, 3))
    order, parent = build_spanning_tree(vectors)
    assert (
        sorted(order) == list(range(60))
        and all(parent < np.arange(60))
        and all(parent[1:] >= 0)
    )
    sq_distances = np.square(vectors[:, None] - vectors).sum(axis=2)
    labels, mst_weight = np.arange(60), 0
    for a, b in zip(
        *np.unravel_index(np.argsort(sq_distances, axis=None), sq_distances.shape)
    ):
        mst_weight += sq_distances[a, b] * (labels[a] != labels[b])
        labels[labels == labels[b]] = labels[a]
    assert sq_distances[order[1:], order[parent[1:]]].sum() == mst_weight


def test_nearby_anchors_prune_most_scoring_without_losing_recall(monkeypatch):
    monkeypatch.setattr(anchor_trees, "_CHUNK_VALUES", 16 * 500)
    anchors, vectors = (
        np.floor(256 * generate_clustered_vectors(*args)[0]).astype(np.int64)
        for args in [(200, 0.01, 1), (3000, 1, 2)]
    )
    order, parent = build_spanning_tree(anchors)
    scores = anchors[order] @ vectors.T
    windows = [[(8 * high // 10, high)] for high in np.sort(scores)[:, -20]]
    search = TreeSearch(anchors[order], np.zeros(200), parent, windows)
    hits_by_anchor = [[] for _ in anchors]
    for anchor, _, rows, hit_scores in search.best(vectors, np.ones(3000), False, 5):
        hits_by_anchor[anchor] += zip(-hit_scores, rows)
    for hits, exact_scores, ((low, high),) in zip(hits_by_anchor, scores, windows):
        assert (
            sorted(hits)[:5]
            == sorted(
                (-score, row)
                for row, score in enumerate(exact_scores)
                if low <= score <= high
            )[:5]
        )
    assert search.n_scored < scores.size / 10


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_multiple_trees_match_brute_force_scoring(spark, spread):
    vectors, labels = generate_clustered_vectors(600, spread, 3)
    rows = list(zip(range(-300, 300), vectors.tolist(), labels.tolist()))
    triplets_df = run_hard_negative_mining(spark, rows, 5, anchors_per_tree=25)
    assert_same_rows(triplets_df.collect(), reference_triplets(rows, 5))
    assert (
        "NestedLoopJoin" not in get_executed_plan(triplets_df)
        and not triplets_df.isEmpty()
    )


@pytest.mark.parametrize("unit", [1 / 256, 1e6 + 1 / 256])
def test_handles_ties_window_boundaries_and_scores_beyond_float_precision(spark, unit):
    rng = random.Random(4)
    vectors = [
        [5 * unit, 0.0] if n % 3 == 1 else [unit * rng.randint(-5, 5) for _ in "xy"]
        for n in range(240)
    ]
    rows = [
        (vec_id, vector, rng.randrange(30)) for vec_id, vector in enumerate(vectors)
    ]
    assert_same_rows(
        run_hard_negative_mining(spark, rows, 2).collect(), reference_triplets(rows, 2)
    )


def test_handles_edge_case_rows(spark):
    vectors = [
        [1.0, 1.0],
        [0.9, 1.0],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [],
        [1.8],
        [1.0] * 5000,
    ]
    rows = [
        (3 * i + label, vector, label)
        for i, vector in enumerate(vectors)
        for label in range(3)
    ]
    rows += [(None, [1.0, 1.0], 0), (40, [1.0, 1.0], None), (42, [1.0, 1.0], 7)]
    excluded_rows = [rows[0], (1, [9.0, 9.0], 0), (44, [1e30, 1.0], 1)]
    assert_same_rows(
        run_hard_negative_mining(spark, rows + excluded_rows, 2).collect(),
        reference_triplets(rows, 2),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0)], [(0, [], 0), (1, [], 0), (3, [], 1)]]
)
def test_handles_empty_table_no_anchors_and_empty_vectors(spark, rows):
    assert_same_rows(
        run_hard_negative_mining(spark, rows, 2).collect(), reference_triplets(rows, 2)
    )
