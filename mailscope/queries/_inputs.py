"""Input loaders shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators.corpus import clean_emails
from mailscope.operators.phrases import CLOUD_STOP_WORDS
from mailscope.sources import paths
from mailscope.sources.scratch import scratch_path
from mailscope.sources.tables import read_parquet, read_table, table_path

LABELLED_SOURCES = ("emails", "short_messages", "desk_reports")
CLOUD_SOURCES = ("emails", "template_emails")
MAX_STOP_WORDS = 10_000


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional table exists in the data folder."""
    return paths.exists(spark, table_path(data_dir, name))


def emails(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Load the raw labelled emails."""
    return read_table(spark, data_dir, "emails", spread)


def load_corpus(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Load the emails and clean their text and labels."""
    return clean_emails(emails(spark, data_dir, spread))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring request log."""
    return read_table(spark, data_dir, "predict_requests")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of uploaded dataset files."""
    return read_table(spark, data_dir, "dataset_files", spread=False)


def load_source(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Load a labelled source using the schema stored in its Parquet files."""
    return read_parquet(spark, table_path(data_dir, name), spread=spread)


def cloud_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the data folder's word cloud stop words (at most ``MAX_STOP_WORDS``), falling back to the defaults."""
    if not has_table(spark, data_dir, "cloud_stop_words"):
        return CLOUD_STOP_WORDS
    stop_words_df = (
        load_source(spark, data_dir, "cloud_stop_words", spread=False)
        .select("word")
        .dropna()
        .distinct()
    )
    stop_words = [word for (word,) in stop_words_df.take(MAX_STOP_WORDS + 1)]
    if len(stop_words) > MAX_STOP_WORDS:
        raise ValueError(
            f"A stop list becomes part of the query, so it may have at most {MAX_STOP_WORDS} words."
        )
    return stop_words


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path."""
    return output or scratch_path(spark, "output")
