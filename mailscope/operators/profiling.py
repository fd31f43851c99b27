"""Data profiling for raw sources: table shape, raw label values and content removed by cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES, label_kind, normalize_label
from mailscope.functions.text import corpus_stages, deleted_spans, letter_count
from mailscope.operators.classes import binary_labels
from mailscope.operators.corpus import filter_by_class, with_class_label
from mailscope.operators.ranking import with_row_number


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its position, its null count and the table's shape."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def distinct_labels(emails: DataFrame) -> DataFrame:
    """Return the distinct raw labels, numbered by first occurrence, with their counts and normalized labels."""
    numbered = with_row_number(
        _count_raw_labels(emails), ["first_row_id"], "seen_order"
    )
    label = normalize_label(F.col("raw_label")).alias("label")
    return numbered.select("seen_order", "raw_label", "first_row_id", "n", label)


def label_fallback_audit(emails: DataFrame) -> DataFrame:
    """Count, per feed, the labels that were recognized and those that silently defaulted to safe."""
    frequency_order = F.when(
        F.col("raw_label").isNotNull(), F.struct(-F.col("n"), "first_row_id")
    )
    kind_counts = (
        _count_raw_labels(emails, "feed")
        .groupBy("feed", label_kind(F.col("raw_label")).alias("label_kind"))
        .agg(
            F.sum("n").alias("n"),
            F.min_by("raw_label", frequency_order).alias("commonest_label"),
        )
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("feed"))
    return kind_counts.select(
        "feed", "label_kind", "n", share.alias("share"), "commonest_label"
    )


def cleaning_losses(emails: DataFrame) -> DataFrame:
    """Count deleted spans, affected emails, deleted letters and emails left without words, per class and step."""
    stages = F.col("stages")
    deletions = deleted_spans(stages)
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            spans.alias("spans"),
            stages[index].rlike("[a-z]").alias("letters_left"),
        )
        for index, (step, spans) in enumerate(deletions.items(), start=1)
    ]
    per_email = (
        filter_by_class(with_class_label(emails), *CLASSES)
        .select("label", corpus_stages(F.col("text")).alias("stages"))
        .select("label", F.array(*steps).alias("steps"))
        .select("label", F.inline_outer("steps"))
        .select(
            "label",
            "step",
            F.size("spans").alias("n_spans"),
            letter_count(F.concat_ws("", "spans")).alias("n_letters"),
            "letters_left",
        )
    )
    placeholders = binary_labels(emails.sparkSession).select(
        "label", F.explode(F.lit(list(deletions))), F.lit(0), F.lit(0), F.lit(True)
    )
    return (
        per_email.union(placeholders)
        .groupBy("label", "step")
        .agg(
            F.sum("n_spans").alias("n_deleted"),
            F.count_if(F.col("n_spans") > 0).alias("n_emails"),
            F.sum("n_letters").alias("letters_lost"),
            F.count_if((F.col("n_letters") > 0) & ~F.col("letters_left")).alias(
                "n_emptied"
            ),
        )
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_names = df.columns
    # Rename columns by position, since the original names may contain dots or duplicates.
    positional_df = df.toDF(*(f"c{position}" for position in range(len(column_names))))
    non_null_counts = F.array(*map(F.count, positional_df.columns))
    counts = positional_df.agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("filled")
    )
    return counts.select(
        "n_rows", F.posexplode("filled").alias("position", "n_filled")
    ).select(
        F.lit(table_name).alias("table_name"),
        (F.col("position") + 1).alias("column_no"),
        F.lit(column_names)[F.col("position")].alias("column_name"),
        "n_rows",
        F.lit(len(column_names)).alias("n_columns"),
        (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
    )


def _count_raw_labels(emails: DataFrame, *by: str) -> DataFrame:
    return emails.groupBy(*by, F.col("label").alias("raw_label")).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("n")
    )
