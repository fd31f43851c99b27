import math

import numpy as np
import pytest

from mailscope.llm import queries
from mailscope.llm.quality import IsolationForest, calibrate_threshold, score_quality
from mailscope.llm.sql import RULE_STATISTICS_SQL
from mailscope.session import create_small_dataframe
from tests.helpers import assert_matches_sql, read_table_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df_from_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
    write_data_dir,
)

LABELS_SCHEMA = "doc_id long, quality int, kept string"


def test_verdicts_match_sql_and_labels(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(result.select(result.columns[:7]), RULE_STATISTICS_SQL, data_dir)
    verdicts = collect_by_doc_id(result)
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labelled_verdicts = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_table_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                verdict.kept == quality
                for verdict, quality in labelled_verdicts
                if not verdict.base_failed
            ]
        )
        > 0.99
    )


def average_path_length(n):
    return 2 * (math.log(n - 1) + np.euler_gamma - (n - 1) / n) if n > 2 else n - 1


def expected_path_length(forest, tree, node, features):
    """Return the expected number of splits needed to isolate a row, starting from ``node``."""
    dimensions = list(
        zip(forest.low[tree, node].tolist(), forest.high[tree, node].tolist(), features)
    )
    node_extent = sum(high - low for low, high, _ in dimensions)
    expanded_extent = sum(max(dim) - min(dim) for dim in dimensions)
    if (feature_index := forest.feature[tree, node]) < 0:
        remaining_length = average_path_length(forest.size[tree, node])
    else:
        remaining_length = expected_path_length(
            forest,
            tree,
            2 * node + 1 + (features[feature_index] > forest.split[tree, node]),
            features,
        )
    return 1 + (node_extent + 1e-9) / (expanded_extent + 1e-9) * remaining_length


def test_scores_and_verdicts_match_reference_tree_traversal(
    spark, small_dir, monkeypatch
):
    forests, original_grow = [], IsolationForest.grow

    def capture_forest(*args):
        monkeypatch.undo()
        forests.append(original_grow(*args))
        return forests[0]

    monkeypatch.setattr(IsolationForest, "grow", capture_forest)
    for row in queries.quality_verdicts(spark, small_dir).collect():
        char_numerators = [row.n_words, row.n_symbols, row.n_letters, row.n_capitals]
        word_numerators = [
            row.n_repeat_words,
            row.n_symbol_words,
            row.n_letter_words,
            row.n_top_word,
            row.n_lines,
        ]
        ratio_groups = [
            (row.word_chars, char_numerators),
            (row.n_words, word_numerators),
            (row.n_lines, [row.n_dup_lines]),
        ]
        features = np.float32(
            [
                count / max(total, 1)
                for total, counts in ratio_groups
                for count in counts
            ]
        ).tolist()
        mean_path_length = np.mean(
            [
                expected_path_length(forests[0], tree, 0, features)
                for tree in range(len(forests[0].size))
            ]
        )
        assert row.anomaly_score == pytest.approx(
            2 ** -(mean_path_length / average_path_length(forests[0].size[0, 0])),
            abs=1e-5,
        )
        assert row.kept == (not row.base_failed and row.anomaly_score <= row.threshold)


def test_edge_case_text_statistics_match_sql(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        [*make_edge_case_texts(), "# <a> 100% | b*c&d$"],
        labels={"doc_id": [3], "quality": [1]},
    )
    result = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(result.select(result.columns[:7]), RULE_STATISTICS_SQL, data_dir)


def test_quality_filter_generalizes_to_unlabelled_documents(spark):
    # Deliberately corrupted text. The last corruption type has no labelled examples.
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
        str.upper,
    ]
    clean_texts = [generate_text(80 + i, i) for i in range(200)] + [
        generate_text(200, "priced") + " It costs $5."
    ]
    corrupted_texts = [
        corruptions[i // 10](generate_text(100, f"junk {i}")) for i in range(30)
    ]
    labels = [
        (doc_id, int(doc_id < len(clean_texts)), None)
        for doc_id in range(1, len(clean_texts) + 20, 2)
    ]
    verdicts = collect_by_doc_id(
        score_quality(
            make_documents_df(spark, clean_texts + corrupted_texts),
            create_small_dataframe(spark, labels, LABELS_SCHEMA),
        )
    )
    assert {doc_id for doc_id, row in verdicts.items() if row.kept} == set(
        range(len(clean_texts))
    )


def test_anomaly_score_increases_with_distance_from_training_data():
    train_rows = np.column_stack(
        [np.random.default_rng(0).normal(0.5, 0.02, 500), np.zeros(500)]
    ).astype(np.float32)
    test_rows = np.array([[0.5, 0], [0.55, 0], [0.5, 0.2], [0.5, 1]], np.float32)
    scores = IsolationForest.grow(
        train_rows, n_trees=50, rows_per_tree=128, seed=0
    ).scores(test_rows)
    assert scores[0] < 0.5 < scores[1] < scores[2] < scores[3] < 1


@pytest.mark.parametrize(
    "rows, threshold",
    [
        ([(0.4, True), (0.8, False)], 0.6),
        ([(0.4, True)], 1),
        ([(0.5, True), (0.5, False)], 1),
        ([], 1),
    ],
)
def test_threshold_uses_midpoint_and_keeps_rows_on_ties(spark, rows, threshold):
    assert (
        calibrate_threshold(
            create_small_dataframe(spark, rows, "score double, good boolean")
        )
        == threshold
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0, None), (None, 1, None), (2, None, None), (7, 1, None)]]
)
def test_falls_back_to_base_rules_when_a_label_class_is_missing(spark, labels):
    rows = [*make_duplicate_and_null_id_rows()[0], (3, None)]
    result = score_quality(
        make_documents_df_from_rows(spark, rows),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    ).collect()
    assert sorted((row.doc_id or 0, row.kept) for row in result) == [
        (n, n < 3) for n in (0, 1, 1, 2, 2, 3)
    ]


def test_empty_table(spark):
    assert (
        score_quality(
            make_documents_df(spark, []),
            create_small_dataframe(spark, [(1, 1, None)], LABELS_SCHEMA),
        ).count()
        == 0
    )
