"""Queries for profiling raw labelled sources and running individual cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions import labels, text
from mailscope.operators import corpus, profiling, roles, words
from mailscope.queries import _inputs


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column names and null counts of each labelled source."""
    sources = {
        name: _inputs.load_source(spark, data_dir, name, spread=False)
        for name in _inputs.LABELLED_SOURCES
    }
    return profiling.profile_tables(sources)


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two raw emails and a preview of the first email's cleaned text."""
    return corpus.preview(_inputs.emails(spark, data_dir, spread=False))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two raw emails with all columns."""
    return corpus.first_rows(_inputs.emails(spark, data_dir, spread=False))


def cleaned_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the first email's cleaned text."""
    return corpus.preview(
        _inputs.emails(spark, data_dir, spread=False), n_rows=1
    ).select("row_id", "cleaned_preview")


def roles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the short messages with their text and label columns detected by name and standardized."""
    source_df = _inputs.load_source(spark, data_dir, "short_messages", spread=False)
    return roles.canonical_columns(source_df, roles.find_roles(source_df.schema))


def roles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each desk report's text and class, inferring the source columns from their data types."""
    source_df = _inputs.load_source(spark, data_dir, "desk_reports", spread=False)
    column_roles = roles.find_roles(source_df.schema, key="report_id")
    return corpus.with_class_label(
        roles.canonical_columns(source_df, column_roles)
    ).select(
        "report_id",
        F.lit(column_roles.text).alias("text_column"),
        F.lit(column_roles.label).alias("label_column"),
        "text",
        "label",
    )


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the short messages to the raw ``row_id, text, label`` schema that all other operators expect."""
    return roles.as_emails(
        _inputs.load_source(spark, data_dir, "short_messages", spread=False),
        key="msg_id",
    )


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email's raw and normalized label."""
    raw_label = F.col("label")
    emails = _inputs.emails(spark, data_dir, spread=False)
    return emails.select(
        "row_id",
        raw_label.alias("raw_label"),
        labels.normalize_label(raw_label).alias("label"),
    )


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw labels in order of first occurrence, with their counts and classes."""
    return profiling.distinct_labels(_inputs.emails(spark, data_dir, spread=False))


def label_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed, the recognized labels and those that silently defaulted to safe."""
    return profiling.label_fallback_audit(_inputs.emails(spark, data_dir, spread=False))


def filter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned phishing emails."""
    return corpus.filter_by_class(
        _inputs.load_corpus(spark, data_dir), labels.PHISHING
    ).select("row_id", "text", "label")


def clean_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each email for analysis and training, and add its length and word count."""
    metrics_df = corpus.with_text_metrics(_inputs.load_corpus(spark, data_dir))
    return metrics_df.select(
        "row_id", F.col("text").alias("cleaned_text"), "text_length", "word_count"
    )


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters in each cleaned email."""
    return clean_corpus_text(spark, data_dir).select("row_id", "text_length")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each cleaned email."""
    return clean_corpus_text(spark, data_dir).select("row_id", "word_count")


def clean_scoring_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each email with the rules used for scoring requests."""
    cleaned_text = text.clean_scoring_text(F.col("text"))
    return _inputs.emails(spark, data_dir).select(
        "row_id", cleaned_text.alias("scoring_text")
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the links, tags, addresses and associated text removed by cleaning, per class."""
    return profiling.cleaning_losses(_inputs.emails(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the cleaned emails and return each word with its position."""
    return words.tokenize(_inputs.load_corpus(spark, data_dir).select("row_id", "text"))


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the cleaned emails, dropping stop words and words shorter than three letters."""
    return words.tokenize_and_filter(
        _inputs.load_corpus(spark, data_dir).select("row_id", "text")
    )
