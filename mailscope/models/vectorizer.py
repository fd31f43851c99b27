"""Fit a vocabulary. It remains a DataFrame, so it needs no size limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.labels import PHISHING, SAFE
from mailscope.functions.text import split_words
from mailscope.operators.words import explode_with_first_flag

MIN_TERM_LETTERS = 2
MIN_TERM_EMAILS = 5

# Maximum total size of a vocabulary's terms for it to be collected and broadcast.
MAX_VOCABULARY_BYTES = 64 << 20
_TYPICAL_TERM_BYTES = 64


def count_words(examples: DataFrame, *by: str) -> DataFrame:
    """Compute document frequency and per-class occurrence counts for each group and candidate ``term``.

    Also supports streaming DataFrames.
    """
    return (
        explode_with_first_flag(examples, split_words(F.col("text")), "term")
        .filter(F.octet_length("term") >= MIN_TERM_LETTERS)
        .groupBy(*by, "term")
        .agg(
            F.count_if("is_first").alias("n_emails"),
            F.count_if(F.col("label") == SAFE).alias("n_safe"),
            F.count_if(F.col("label") == PHISHING).alias("n_phishing"),
        )
    )


def frequent_enough(counts: DataFrame) -> DataFrame:
    """Keep the words that meet the minimum document frequency."""
    return counts.filter(F.col("n_emails") >= MIN_TERM_EMAILS)


def fit_vectorizer(examples: DataFrame, n_examples: int | None = None) -> DataFrame:
    """Return the terms of ``examples`` with their counts and smoothed inverse document frequency."""
    idf = F.log(((n_examples or examples.count()) + 1) / (F.col("n_emails") + 1))
    return frequent_enough(count_words(examples)).select(
        "term",
        "n_emails",
        (F.col("n_safe") + F.col("n_phishing")).alias("n_occurrences"),
        idf.alias("idf"),
    )


def collect_if_small(terms: DataFrame, max_terms: int) -> pa.Table | None:
    """Collect a DataFrame with a ``term`` column to Arrow, or return None if it exceeds the term or byte limit.

    Words can be arbitrarily long, so the first collect fetches only the size of unusually long terms.
    """
    size = F.octet_length("term")
    with_sizes = terms.withColumns(
        {"size": size, "term": F.when(size <= _TYPICAL_TERM_BYTES, F.col("term"))}
    )
    collected = with_sizes.limit(max_terms + 1).toArrow()
    if (
        len(collected) > max_terms
        or collected["size"].to_numpy().sum() > MAX_VOCABULARY_BYTES
    ):
        return None
    return (
        terms.toArrow()
        if collected["term"].null_count
        else collected.drop_columns("size")
    )
