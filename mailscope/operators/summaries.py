"""Reports that combine email counts with word rankings.

Reports are built from the output of :func:`count_emails_and_words`, so each message is cleaned only once.
It has one row per class and filtered word, plus a sentinel row per class (null ``word``) with email totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES, PHISHING, SAFE
from mailscope.functions.numeric import percentage, rounded_quotient, sum_if
from mailscope.functions.text import is_kept_word, lower_ascii, split_words, text_length
from mailscope.operators import words
from mailscope.operators.classes import MIN_CLOUD_CHARACTERS, joined_length
from mailscope.operators.corpus import filter_by_class

CLOUD_WORDS = 100


def count_emails_and_words(
    corpus: DataFrame, *by: str, word_classes: Sequence[int] = (PHISHING,)
) -> DataFrame:
    """Count emails for every class and filtered words for ``word_classes``, per group, in a single pass."""
    tokens = F.when(
        F.col("label").isin(*word_classes), split_words(F.col("text"))
    ).otherwise(F.array())
    exploded = corpus.select(
        *by,
        "label",
        "row_id",
        text_length(F.col("text")).alias("length"),
        F.posexplode(words.add_message_sentinel(tokens)).alias("pos", "word"),
    )
    return (
        exploded.filter(F.col("word").isNull() | is_kept_word(F.col("word")))
        .groupBy(*by, "label", "word")
        .agg(
            *words.occurrence_aggs(),
            F.sum("length").alias("total_length"),
            F.count_if(F.col("length") > 0).alias("n_filled"),
        )
    )


def phishing_word_counts(counts: DataFrame) -> DataFrame:
    """Return the word counts of the phishing class."""
    return filter_by_class(counts, PHISHING).filter(F.col("word").isNotNull())


def summarize(counts: DataFrame, *by: str) -> DataFrame:
    """Aggregate class counts, total text lengths and the top five phishing words per group."""
    is_email = F.col("word").isNull()
    is_phishing = F.col("label") == PHISHING
    is_safe = F.col("label") == SAFE
    filtered_counts = counts.filter(is_email | is_phishing)
    top_counts = words.most_frequent(
        filtered_counts, words.SUMMARY_WORDS, *by, "label", is_email
    )
    return top_counts.groupBy(*by).agg(
        sum_if(is_email, "n").alias("total"),
        sum_if(is_email & is_phishing, "n").alias("phishing_count"),
        sum_if(is_email & is_safe, "n").alias("safe_count"),
        sum_if(is_email & is_phishing, "total_length").alias("phishing_length"),
        sum_if(is_email & is_safe, "total_length").alias("safe_length"),
        words.word_list_agg().alias("top_words"),
    )


def dataset_summary(counts: DataFrame, *by: str) -> DataFrame:
    """Return one summary row for the dataset, or one per group, with metrics rounded for display."""
    total = F.col("total")
    phishing = F.col("phishing_count")
    safe = F.col("safe_count")
    return summarize(counts, *by).select(
        *by,
        total,
        phishing,
        safe,
        (total - phishing - safe).alias("other_count"),
        percentage(phishing, total).alias("phishing_pct"),
        percentage(safe, total).alias("safe_pct"),
        "top_words",
        rounded_quotient(F.col("phishing_length"), phishing).alias(
            "avg_phishing_length"
        ),
        rounded_quotient(F.col("safe_length"), safe).alias("avg_safe_length"),
    )


def summary_by(corpus: DataFrame, group_col: str) -> DataFrame:
    """Return an unrounded summary for each value of ``group_col``, including null."""
    return summarize(count_emails_and_words(corpus, group_col), group_col).select(
        group_col,
        "total",
        "phishing_count",
        "safe_count",
        (F.col("phishing_count") / F.col("total")).alias("phishing_share"),
        "top_words",
        F.try_divide("phishing_length", "phishing_count").alias("avg_phishing_length"),
        F.try_divide("safe_length", "safe_count").alias("avg_safe_length"),
    )


def cloud_weights(counts: DataFrame, *by: str, n: int = CLOUD_WORDS) -> DataFrame:
    """Weight each class's top ``n`` words relative to its top word. ``counts`` must include both classes' words."""
    is_email = F.col("word").isNull()
    class_window = Window.partitionBy(*by, "label")
    class_length = F.max(
        F.when(is_email, joined_length(F.col("total_length"), F.col("n_filled")))
    )
    max_count = F.max(F.when(~is_email, F.col("n")))
    return (
        words.most_frequent(
            filter_by_class(counts, *CLASSES), n, *by, "label", is_email
        )
        .withColumns(
            {
                "class_length": class_length.over(class_window),
                "weight": F.col("n") / max_count.over(class_window),
            }
        )
        .filter(~is_email & (F.col("class_length") >= MIN_CLOUD_CHARACTERS))
        .select(*by, "label", "rank", "word", "n", "weight")
    )


def with_sender_domain(emails: DataFrame) -> DataFrame:
    """Drop emails with a null sender domain and lowercase the remaining domains."""
    domain = F.col("sender_domain")
    return emails.filter(domain.isNotNull()).withColumn(
        "sender_domain", lower_ascii(domain)
    )


def sender_domain_profile(corpus: DataFrame) -> DataFrame:
    """Return the email volume, phishing share, active period and top phishing words per sender domain."""
    emails = with_sender_domain(corpus)
    total = F.count("*")
    phishing = F.count_if(F.col("label") == PHISHING)
    domain_stats = emails.groupBy("sender_domain").agg(
        total.alias("total"),
        phishing.alias("phishing_count"),
        (phishing / total).alias("phishing_share"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    word_lists = words.top_word_lists(emails, "sender_domain")
    return domain_stats.join(word_lists, "sender_domain", "left").fillna(
        {"top_words": words.NO_WORDS}
    )
