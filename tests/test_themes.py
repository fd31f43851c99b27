"""Tests for theme clustering and topic modeling. The messages built here are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailscope.models import topics
from mailscope.models.scorer import BROADCAST_TERMS_SETTING
from mailscope.queries import analysis
from tests import plain_models as plain
from tests.helpers import assert_same_rows, fetch_sql_rows, write_tables


def assert_good_clustering(assignments, data_dir):
    examples = plain.load_examples(data_dir)
    phishing_examples = [example for example in examples if example.label == 1]
    assert sorted(row.row_id for row in assignments) == sorted(
        example.row_id for example in phishing_examples
    )
    theme_by_row_id = {row.row_id: row.theme for row in assignments}
    vectors = plain.build_tfidf_matrix(phishing_examples, plain.compute_idf(examples))
    cluster_ids = np.array(
        [theme_by_row_id[example.row_id] for example in phishing_examples], dtype=float
    )
    assert (np.isnan(cluster_ids) == ~vectors.any(axis=1)).all()

    vectors, cluster_ids = vectors[~np.isnan(cluster_ids)], cluster_ids[
        ~np.isnan(cluster_ids)
    ].astype(int)
    assert set(cluster_ids) == set(range(8))
    vector_keys = [vector.round(9).tobytes() for vector in vectors]
    assert len(set(zip(vector_keys, cluster_ids))) == len(set(vector_keys))
    distances = np.column_stack(
        [
            ((vectors - vectors[cluster_ids == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(8)
        ]
    )
    assigned_distances = distances[np.arange(len(cluster_ids)), cluster_ids]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        assigned_distances.sum() <= 0.98 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("folder", ["data_dir", "small_dir", "awkward_dir"])
def test_theme_assignments_and_top_words(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = analysis.phishing_themes(spark, data_dir).collect()
    assert_good_clustering(rows, data_dir)
    theme_by_row_id = {row.row_id: row.theme for row in rows}
    word_counts = defaultdict(Counter)
    for row_id, _, word in sorted(
        fetch_sql_rows("-- uses: filter_tokens\nFROM filter_tokens", data_dir)
    ):
        word_counts[theme_by_row_id.get(row_id)][word] += 1
    top_words = {
        theme: ", ".join(word for word, _ in word_counts[theme].most_common(5)) or "N/A"
        for theme in range(8)
    }
    assert all(row.theme_words == top_words.get(row.theme) for row in rows)


def test_eight_distinct_messages_form_eight_clusters(spark, tmp_path):
    texts = (
        [f"word{letter}" for letter in "abcdefgh"] * 5
        + ["worda worda worda"] * 200
        + ["rare", None]
    )
    emails = [dict(row_id=i, text=text, label="1") for i, text in enumerate(texts)]
    rows = analysis.phishing_themes(
        spark, write_tables(tmp_path, emails=emails)
    ).collect()
    assert sorted(Counter(row.theme for row in rows).values()) == [2] + [5] * 7 + [205]


def test_themes_match_with_and_without_broadcast(spark, configure, awkward_dir):
    broadcast_rows = analysis.phishing_themes(spark, awkward_dir).collect()
    configure({BROADCAST_TERMS_SETTING: "5"})
    join_rows = analysis.phishing_themes(spark, awkward_dir).collect()
    assert_good_clustering(join_rows, awkward_dir)
    assert_same_rows(join_rows, broadcast_rows)


def test_topics_match_with_and_without_broadcast(spark, configure):
    texts = [(0, "lunch team lunch"), (1, "prize claim team")] * 5
    corpus_df = spark.createDataFrame(texts, "label long, text string")
    broadcast_rows = (
        topics.learn_topics(corpus_df, n_topics=2, passes=2).drop("topic").collect()
    )
    configure({BROADCAST_TERMS_SETTING: "1"})
    assert_same_rows(
        topics.learn_topics(corpus_df, n_topics=2, passes=2).drop("topic").collect(),
        broadcast_rows,
        1e-5,
    )


def test_recovers_rare_topic_with_long_words(spark):
    rng, rare_subject = random.Random(2), "rare" * 20
    subjects = ["lunch"] * 150 + ["invoice"] * 150 + [rare_subject] * 8
    rows = [
        (1, " ".join(subject + letter for letter in rng.choices("abcdefgh", k=30)))
        for subject in subjects
    ]
    topic_rows = topics.learn_topics(
        spark.createDataFrame(rows, "label long, text string"), 3, 8, passes=8
    ).collect()
    assert sorted(
        Counter((row.word[:-1], row.topic) for row in topic_rows).values()
    ) == [8, 8, 8]
    assert {row.word[:-1] for row in topic_rows} == set(subjects)


def test_empty_input_returns_no_themes_or_topics(spark, empty_dir):
    assert analysis.phishing_themes(spark, empty_dir).isEmpty()
    assert analysis.phishing_topics(spark, empty_dir).isEmpty()


def test_recovers_ground_truth_topics(spark):
    rng = random.Random(8)
    words_by_subject = {
        name: [f"{name}{letter}" for letter in "abcdefgh"]
        for name in ("lunch", "invoice", "prize")
    }
    rows = [
        (
            label,
            " ".join(
                rng.choices(
                    words_by_subject[
                        rng.choice(["invoice", "prize" if label else "lunch"])
                    ],
                    k=30,
                )
            ),
        )
        for label in (0, 1) * 200
    ]
    corpus_df = spark.createDataFrame(
        [*rows, (1, ""), (2, "other")], "label long, text string"
    )
    topic_rows = topics.learn_topics(corpus_df, n_topics=3, n_words=8).collect()
    assert len({(row.topic, row.word[:-1]) for row in topic_rows}) == 3
    shares_by_subject = {
        row.word[:-1]: (row.phishing_share, row.safe_share) for row in topic_rows
    }
    for subject, expected_shares in {
        "lunch": (0, 0.5),
        "invoice": (0.5, 0.5),
        "prize": (0.5, 0),
    }.items():
        assert shares_by_subject[subject] == pytest.approx(expected_shares, abs=0.1)


def test_topic_word_ranks_and_class_shares_on_shared_dataset(spark, data_dir):
    rows = analysis.phishing_topics(spark, data_dir).orderBy("topic", "rank").collect()
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(topics.TOPICS) for rank in range(1, 11)
    ]
    assert all(
        0 < b.weight <= a.weight for a, b in zip(rows, rows[1:]) if a.topic == b.topic
    )
    phishing_shares, safe_shares = np.array(
        [(row.phishing_share, row.safe_share) for row in rows if row.rank == 1]
    ).T
    assert (phishing_shares.sum(), safe_shares.sum()) == pytest.approx((1, 1))
    assert np.abs(phishing_shares - safe_shares).sum() / 2 > 0.2
