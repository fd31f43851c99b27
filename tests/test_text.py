import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailscope.functions import text
from mailscope.functions.links import extract_links, link_host
from mailscope.queries import cleaning
from mailscope.queries.sql import duckdb_sql
from tests.awkward import TEXT_CASES
from tests.helpers import (
    SCHEMAS,
    assert_matches_sql,
    apply_column_function,
    write_tables,
)

TEXT_FRAGMENTS = [
    *"aZ<>@.-$1\\ \n\r\t\x1c\x85\xa0\u2028\u180eİé",
    "http",
    "HTTPS://",
    "www",
    "www.",
    "📦",
]


def hosts_in(raw):
    return F.transform(extract_links(raw), link_host)


def test_corpus_cleaner(spark):
    assert apply_column_function(
        spark, text.clean_corpus_text, [raw for raw, _, _ in TEXT_CASES]
    ) == [cleaned for _, cleaned, _ in TEXT_CASES]


def test_scoring_cleaner_is_correct_and_idempotent(spark):
    expected = [cleaned for _, _, cleaned in TEXT_CASES]
    assert (
        apply_column_function(
            spark, text.clean_scoring_text, [raw for raw, _, _ in TEXT_CASES]
        )
        == expected
    )
    assert apply_column_function(spark, text.clean_scoring_text, expected) == expected


def test_corpus_cleaner_fills_nulls_with_placeholder(spark):
    assert apply_column_function(
        spark, lambda raw: text.clean_corpus_text(raw, null_as="nan"), [None, "x"]
    ) == ["nan", "x"]


def test_text_length_and_word_count(spark):
    cleaned = ["", "a", "win win win"]
    assert apply_column_function(spark, text.text_length, cleaned) == [0, 1, 11]
    assert apply_column_function(spark, text.word_count, cleaned) == [0, 1, 3]


def test_filters_stop_words_and_short_tokens(spark):
    words = ["this", "that", "the", "without", "ab", "abc", ""]
    assert apply_column_function(spark, text.is_kept_word, words) == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_extracts_link_hosts(spark):
    # The links are synthetic.
    message = "<a href='HTTP://Bank.example@Evil.test:80/x@y'>www.www.a.test..</a> http:// xwww.b-c.test?q"
    hosts = apply_column_function(spark, hosts_in, [message, None])
    assert hosts == [["evil.test", "www.a.test", "", "b-c.test"], []]


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_cleaners_match_sql_on_random_text(spark, tmp_path_factory, rng):
    emails = [
        dict(row_id=i, text="".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for i in range(1500)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("random"),
        **{**dict.fromkeys(SCHEMAS, []), "emails": emails},
    )
    for query in (
        cleaning.clean_corpus_text,
        cleaning.clean_scoring_text,
        cleaning.cleaning_losses,
    ):
        assert_matches_sql(query(spark, data_dir), duckdb_sql(query.__name__), data_dir)


def test_scoring_cleaner_matches_reference_on_tag_heavy_text(spark):
    def clean_in_python(raw):
        normalized = re.sub(
            r"(?:https?://|www\.)\S+",
            " url token ",
            re.sub("<[^>]+>", " ", raw.lower()),
        )
        return re.sub("[^a-z]+", " ", normalized).strip()

    rng = random.Random(1)
    fragments = [*TEXT_FRAGMENTS, "<>", "<>", "<b>", "</b>", "http://"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(50_000)
    ]
    assert apply_column_function(spark, text.clean_scoring_text, texts) == list(
        map(clean_in_python, texts)
    )


def test_adversarial_text_is_processed_in_linear_time(spark):
    # Synthetic, highly repetitive inputs. A regex that rescans them would take hours.
    adversarial_texts = [
        fragment * 1_000_000 for fragment in ("<", "a", " ", "w", "<a")
    ]
    adversarial_texts += ["a" * 1_000_000 + " @", "www." + "." * 10**6]
    start_time = time.monotonic()
    for column_fn in (text.clean_corpus_text, text.clean_scoring_text, hosts_in):
        apply_column_function(
            spark, lambda raw: F.hash(column_fn(raw)), adversarial_texts
        )
    assert time.monotonic() - start_time < 60
