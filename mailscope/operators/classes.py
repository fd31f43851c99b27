"""Class balance and message length statistics for a cleaned corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES, PHISHING
from mailscope.functions.numeric import percentage, sum_if
from mailscope.functions.text import text_length
from mailscope.functions.times import day_of
from mailscope.operators.corpus import filter_by_class, with_text_metrics
from mailscope.operators.ranking import with_row_number

# Minimum total text length a class needs for a word cloud.
MIN_CLOUD_CHARACTERS = 10


def binary_labels(spark: SparkSession) -> DataFrame:
    """Return one ``label`` row each for safe and phishing, so that reports can include a class with no emails."""
    return spark.range(len(CLASSES), numPartitions=1).toDF("label")


def joined_length(total_length: Column, n_non_empty: Column) -> Column:
    """Compute the length of ``n_non_empty`` texts joined by spaces, without concatenating them."""
    return F.greatest(total_length + n_non_empty - 1, F.lit(0))


def label_counts(corpus: DataFrame) -> DataFrame:
    """Return the email count ``n`` for each class present in the corpus."""
    return corpus.groupBy("label").agg(F.count("*").alias("n"))


def class_distribution(corpus: DataFrame) -> DataFrame:
    """Return each class's count, percentage and size rank. Safe and phishing are always included.

    Ranking is distributed because an id column wrongly inferred as the label yields one class per row.
    """
    ranked = with_row_number(
        _fill_missing_classes(label_counts(corpus)), [F.desc("n"), "label"], "size_rank"
    )
    pct = percentage(F.col("n"), ranked.agg(F.sum("n")).scalar())
    return ranked.select("label", "n", pct.alias("pct"), F.col("size_rank").cast("int"))


def class_totals(corpus: DataFrame) -> DataFrame:
    """Count emails (``n``) and characters (``total_length``) per class. Also supports streaming DataFrames."""
    return corpus.groupBy("label").agg(
        F.count("*").alias("n"), F.sum(text_length(F.col("text"))).alias("total_length")
    )


def class_shares(totals: DataFrame) -> DataFrame:
    """Compute shares and mean lengths from :func:`class_totals`. Safe and phishing are always included."""
    return _fill_missing_classes(totals).select(
        "label",
        "n",
        F.try_divide("n", totals.agg(F.sum("n")).scalar()).alias("share"),
        F.try_divide("total_length", "n").alias("avg_length"),
    )


def class_corpus(corpus: DataFrame) -> DataFrame:
    """Return text statistics for the safe and phishing classes, and whether each has enough text for a word cloud."""
    length = F.col("text_length")
    corpus_length = joined_length(F.sum(length), F.count_if(length > 0))
    return (
        with_text_metrics(filter_by_class(corpus, *CLASSES))
        .select("label", "text_length", "word_count")
        .unionByName(binary_labels(corpus.sparkSession), allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.count(length).alias("n_emails"),
            F.count_if(length == 0).alias("n_empty"),
            corpus_length.alias("corpus_length"),
            (corpus_length >= MIN_CLOUD_CHARACTERS).alias("has_enough_text"),
            F.avg(length).alias("avg_length"),
            F.avg("word_count").alias("avg_words"),
        )
    )


def length_histogram(corpus: DataFrame, bucket_width: int = 100) -> DataFrame:
    """Return a histogram of cleaned text lengths for the safe and phishing classes."""
    length = F.col("text_length")
    buckets = (
        with_text_metrics(filter_by_class(corpus, *CLASSES))
        .groupBy("label", (length - length % bucket_width).alias("bucket_start"))
        .agg(F.count("*").alias("n"))
    )
    class_window = Window.partitionBy("label")
    class_size = F.sum("n").over(class_window)
    return buckets.withColumns(
        {
            "share": F.col("n") / class_size,
            "cumulative_share": F.sum("n").over(class_window.orderBy("bucket_start"))
            / class_size,
        }
    )


def daily_class_trend(corpus: DataFrame) -> DataFrame:
    """Return the phishing share per sent date and over a rolling window of seven calendar days ending on it."""
    daily_counts = (
        corpus.filter(F.col("sent_at").isNotNull())
        .groupBy(day_of(F.col("sent_at")).alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("label") == PHISHING).alias("n_phishing"),
        )
    )
    is_same_day = F.col("days_later") == 0
    total = sum_if(is_same_day, "n")
    phishing_count = sum_if(is_same_day, "n_phishing")
    return (
        daily_counts.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("day", "days_later").alias("sent_date"))
        .agg(
            total.alias("total"),
            phishing_count.alias("phishing_count"),
            F.try_divide(phishing_count, total).alias("phishing_share"),
            (F.sum("n_phishing") / F.sum("n")).alias("share_7d"),
        )
        .filter(F.col("total") > 0)
    )


def _fill_missing_classes(totals: DataFrame) -> DataFrame:
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in totals.columns
        if name != "label"
    ]
    padded = totals.unionByName(
        binary_labels(totals.sparkSession), allowMissingColumns=True
    )
    return padded.groupBy("label").agg(*sums)
