"""Check that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import pytest

from mailscope.operators import sketches
from mailscope.queries import analysis, scoring
from tests.helpers import fetch_sql_rows

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir", "empty_dir"]
)
KEPT_WORDS_SQL = """
-- uses: kept_words
SELECT label, date_trunc('week', loaded_at)::DATE, word FROM kept_words WHERE label IN (0, 1)
"""


def assert_near_percentile(estimate, values, pct, rank_error):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    assert min_rank <= max_rank, "the estimate is no value of the group"
    assert (
        min_rank - rank_error * len(values) - 1
        <= pct / 100 * len(values)
        <= max_rank + rank_error * len(values) + 1
    )


def assert_frequent_words(rows, exact_counts):
    total = exact_counts.total()
    assert {row.word for row in rows} >= {
        word for word, n in exact_counts.items() if n * 1000 >= total
    }
    for row in rows:
        assert row.class_words == total
        assert exact_counts[row.word] >= 0.0005 * total
        assert abs(row.n_estimate - exact_counts[row.word]) <= 0.0005 * total


@parametrize_data_dirs
def test_approx_vocabulary_size(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weekly_words = defaultdict(list)
    for label, week, word in fetch_sql_rows(KEPT_WORDS_SQL, data_dir):
        weekly_words[label, week].append(word)
    rows = (
        analysis.approx_vocabulary_size(spark, data_dir)
        .orderBy("label", "week_start")
        .collect()
    )
    assert [row[:3] for row in rows] == [
        (*key, len(weekly_words[key])) for key in sorted(weekly_words)
    ]
    cumulative_vocabulary = defaultdict(set)
    for row in rows:
        week_vocabulary = set(weekly_words[row.label, row.week_start])
        cumulative_vocabulary[row.label] |= week_vocabulary
        assert row.week_vocabulary == pytest.approx(
            len(week_vocabulary), rel=0.05, abs=2
        )
        assert row.vocabulary_to_date == pytest.approx(
            len(cumulative_vocabulary[row.label]), rel=0.05, abs=2
        )


@parametrize_data_dirs
def test_approx_frequent_words(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = analysis.approx_frequent_words(spark, data_dir).collect()
    token_rows = fetch_sql_rows(KEPT_WORDS_SQL, data_dir)
    for label in (0, 1):
        exact_counts = Counter(
            word for token_label, _, word in token_rows if token_label == label
        )
        assert_frequent_words([row for row in rows if row.label == label], exact_counts)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    rare_words = [
        "q" + "".join(letters) for letters in product(ascii_lowercase, repeat=4)
    ][:299_000]
    common_word_counts = {"borderline": 300, "below": 149, "between": 251, "other": 300}
    texts = [
        rare_words[i::300] + [word for word, n in common_word_counts.items() if i < n]
        for i in range(300)
    ]
    exact_counts = Counter(word for text in texts for word in text)
    assert exact_counts["borderline"] * 1000 == exact_counts.total()
    corpus_df = spark.createDataFrame(
        [(1, " ".join(text)) for text in texts], "label long, text string"
    )
    assert_frequent_words(sketches.frequent_words(corpus_df).collect(), exact_counts)


@parametrize_data_dirs
def test_approx_length_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = "-- uses: corpus\nSELECT label, list(text_length), list(word_count) FROM corpus GROUP BY 1"
    groups = {
        label: metrics
        for label, *metrics in fetch_sql_rows(reference_sql, data_dir)
        if label in (0, 1)
    }
    rows = analysis.approx_length_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(groups, (25, 50, 75, 90, 99))
    )
    for row in rows:
        lengths, word_counts = groups[row.label]
        assert row.n_emails == len(lengths)
        assert_near_percentile(row.text_length, lengths, row.pct, 0.005)
        assert_near_percentile(row.word_count, word_counts, row.pct, 0.005)


@parametrize_data_dirs
def test_approx_confidence_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = """
-- uses: request_scores
SELECT logged_at::DATE, verdict, list(confidence) FROM request_scores GROUP BY ALL
"""
    groups = {
        (day, verdict): values
        for day, verdict, values in fetch_sql_rows(reference_sql, data_dir)
        if verdict
    }
    rows = scoring.approx_confidence_quantiles(spark, data_dir).collect()
    assert sorted((row[:2], row.pct) for row in rows) == sorted(
        product(groups, (5, 25, 50))
    )
    for row in rows:
        assert row.n_requests == len(groups[row[:2]])
        assert_near_percentile(row.confidence, groups[row[:2]], row.pct, 0.01)
