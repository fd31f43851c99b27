"""Tests for reports on corpora small enough to verify by hand. The messages are synthetic."""

import math
from collections import Counter
from itertools import pairwise, product

import pytest

from mailscope.functions.labels import CLASSES
from mailscope.operators import classes, phrases, summaries, words
from mailscope.operators.corpus import clean_emails, filter_by_class
from mailscope.operators.ranking import with_row_number
from mailscope.queries import analysis
from tests.helpers import assert_same_rows, fetch_sql_rows

SIX_MESSAGES = [
    ("URGENT: verify your account at http://bad.example/login now!", "spam"),
    ("Lunch at 12? See you there.", "ham"),
    ("<p>Verify account, win prize</p>", "Phishing"),
    ("Send the report to bob@example.com today", "0"),
    ("Win win WIN $$$", "1.0"),
    ("12345", "unknown"),
]


def make_cleaned_corpus(spark, messages):
    rows = [(row_id, *message) for row_id, message in enumerate(messages)]
    return clean_emails(
        spark.createDataFrame(rows[::-1], "row_id long, text string, label string")
    )


@pytest.fixture
def corpus(spark):
    return make_cleaned_corpus(spark, SIX_MESSAGES)


def test_top_words_breaks_ties_by_first_occurrence(corpus):
    ranked = [
        (row.word, row.n) for row in words.top_words(corpus).orderBy("rank").collect()
    ]
    assert ranked == [
        ("win", 4),
        ("verify", 2),
        ("account", 2),
        ("urgent", 1),
        ("now", 1),
        ("prize", 1),
    ]


def test_dataset_summary(corpus):
    summary = summaries.dataset_summary(
        summaries.count_emails_and_words(corpus)
    ).first()
    assert summary == (
        6,
        3,
        3,
        0,
        50.0,
        50.0,
        "win, verify, account, urgent, now",
        23,
        15,
    )


def test_reports_handle_missing_class(corpus):
    safe_emails = filter_by_class(corpus, 0)
    assert summaries.dataset_summary(
        summaries.count_emails_and_words(safe_emails)
    ).first() == (3, 0, 3, 0, 0.0, 100.0, "N/A", None, 15)
    distribution = classes.class_distribution(safe_emails)
    assert_same_rows(distribution.collect(), [(0, 3, 100.0, 1), (1, 0, 0.0, 2)])


def test_word_cloud_requires_at_least_ten_characters(spark):
    corpus = make_cleaned_corpus(
        spark, [("abcd", "0"), ("", "0"), ("efgh", "0"), ("abcd", "1"), ("efghi", "1")]
    )
    weights = summaries.cloud_weights(
        summaries.count_emails_and_words(corpus, word_classes=CLASSES)
    )
    assert_same_rows(
        weights.collect(), [(1, 1, "abcd", 1, 1.0), (1, 2, "efghi", 1, 1.0)]
    )
    assert {row.label for row in phrases.cloud_phrases(corpus).collect()} == {1}


@pytest.mark.parametrize("max_in_one_task", [999, 1000])
def test_rows_are_numbered_across_partitions(spark, configure, max_in_one_task):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS value")
    numbered_df = with_row_number(df, ["value"], "place", max_in_one_task)
    assert numbered_df.dtypes == [("value", "bigint"), ("place", "bigint")]
    assert_same_rows(
        numbered_df.collect(), [(value, value + 1) for value in range(1000)]
    )


def test_first_occurrence_is_exact_for_extreme_row_ids_and_positions(spark):
    large_offset = 2**20 + 3
    messages = [
        (2**43 - 1, "edge shared"),
        (2**43, "beyond edge"),
        (7, "a " * large_offset + "deep shared"),
        (8, "deep"),
        (-5, "the negative"),
        (0, "negative"),
    ]
    corpus = spark.createDataFrame(
        [(*message, 1) for message in messages], "row_id long, text string, label long"
    )
    assert {row.word: row[2:] for row in words.word_frequencies(corpus).collect()} == {
        "edge": (2**43 - 1, 0),
        "beyond": (2**43, 0),
        "deep": (7, large_offset),
        "shared": (7, large_offset + 1),
        "negative": (-5, 1),
    }


def test_collocations_replace_their_unigrams_and_plurals_are_merged(spark):
    filler_texts = [f"the {a}{b}x and {b}{a}y" for a in "abcdefgh" for b in "ijklmnop"]
    phishing_texts = (
        ["a gift card"] * 9
        + ["a gift", "", "cards"] * 3
        + ["the prizes of boss and bos or prize"] * 2
    )
    phrases_df = phrases.cloud_phrases(
        make_cleaned_corpus(
            spark, [(text, "1") for text in phishing_texts + filler_texts]
        )
    )
    top_entries = phrases_df.orderBy("rank").select("entry", "n").take(5)
    assert top_entries == [
        ("gift card", 12),
        ("prize", 4),
        ("boss", 2),
        ("bos", 2),
        ("aix", 1),
    ]


def merge_plural_counts(counts):
    canonical_forms = {
        entry: (
            entry[:-1]
            if entry.endswith("s") and not entry.endswith("ss") and entry[:-1] in counts
            else entry
        )
        for entry in counts
    }
    return (
        Counter(canonical_forms[entry] for entry in counts.elements()),
        canonical_forms,
    )


def g_statistic(n_pair, n_left, n_right, total):
    contingency_table = [
        (n_pair, n_left, n_right),
        (n_left - n_pair, n_left, total - n_right),
        (n_right - n_pair, total - n_left, n_right),
        (total - n_left - n_right + n_pair, total - n_left, total - n_right),
    ]
    return 2 * sum(
        n * math.log(n * total / (row_total * col_total))
        for n, row_total, col_total in contingency_table
        if n > 0
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_phrases_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = analysis.wordcloud_phrases(spark, data_dir).orderBy("rank").collect()
    corpus = fetch_sql_rows(
        "-- uses: cleaning_steps\nSELECT source, label, source_id, cleaned FROM cleaning_steps",
        data_dir,
    )
    stop_words = {
        word
        for (word,) in fetch_sql_rows("SELECT word FROM cloud_stop_words", data_dir)
    }
    for group_key in product(["emails", "template_emails"], CLASSES):
        tokens = " ".join(
            row[3] for row in sorted(corpus) if row[:2] == group_key
        ).split()
        raw_unigrams = Counter(word for word in tokens if word not in stop_words)
        raw_bigrams = Counter(
            " ".join(bigram)
            for bigram in pairwise(tokens)
            if stop_words.isdisjoint(bigram)
        )
        (unigrams, canonical_forms), (bigrams, _) = merge_plural_counts(
            raw_unigrams
        ), merge_plural_counts(raw_bigrams)
        counts, total = unigrams.copy(), unigrams.total()
        for bigram, n in bigrams.items():
            left, right = map(canonical_forms.get, bigram.split())
            if g_statistic(n, unigrams[left], unigrams[right], total) > 30:
                counts.subtract([left, right] * n)
                counts[bigram] = n
        ranked = sorted(
            (entry for entry in (*raw_unigrams, *raw_bigrams) if counts[entry] > 0),
            key=lambda e: -counts[e],
        )
        expected = [
            (entry, counts[entry], counts[entry] / counts[ranked[0]])
            for entry in ranked[:100]
        ]
        assert [row[3:] for row in result if row[:2] == group_key] == expected
