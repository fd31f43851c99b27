"""Queries for building, exporting and maintaining training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators.corpus import combine_sources
from mailscope.operators.roles import as_emails
from mailscope.plans import preparation
from mailscope.plans.incremental import DailyTrainingTable
from mailscope.plans.label_reviews import ReviewedTrainingTable
from mailscope.queries import _inputs
from mailscope.sources.exports import SAMPLE_FILE, write_table
from mailscope.sources.runs import new_run
from mailscope.sources.tables import read_table


def prepare_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full preparation job on the emails and return the exported training table."""
    output = _inputs.resolve_output_folder(spark, output)
    preparation.prepare(
        as_emails(_inputs.load_source(spark, data_dir, "emails"), key="row_id"), output
    )
    return preparation.read_current_export(spark, output)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text and class of each email."""
    return _inputs.load_corpus(spark, data_dir).select("text", "label")


def sink_clean_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export only the training table, replacing any previous version, and read it back."""
    output = _inputs.resolve_output_folder(spark, output)
    preparation.export_training_table(_inputs.load_corpus(spark, data_dir), output)
    return preparation.read_current_export(spark, output)


def sample_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a deterministic sample of 100 training rows if the table has more than 100."""
    emails = _inputs.emails(spark, data_dir, spread=False)
    return preparation.export_sample(
        emails, _inputs.resolve_output_folder(spark, output), are_raw=True
    )


def sink_sample_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the sample and read it back, or remove it from the export if there are too few rows."""
    output = _inputs.resolve_output_folder(spark, output)
    sample_df = sample_rows(spark, data_dir, output).select("text", "label")
    exported_df = preparation.read_current_export(spark, output, SAMPLE_FILE)
    return sample_df if exported_df is None else exported_df


def combine_labelled_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one training table from sources with different column names and label types."""
    sources = {
        name: _inputs.load_source(spark, data_dir, name)
        for name in _inputs.LABELLED_SOURCES
    }
    with new_run(
        spark,
        _inputs.resolve_output_folder(spark, output),
        "combine",
        ["training_table"],
    ) as run:
        return spark.read.parquet(
            run.write(write_table, combine_sources(sources), "training_table")
        )


def prepare_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load missing days into the training table and return totals for all stored days."""
    table = DailyTrainingTable(spark, _inputs.resolve_output_folder(spark, output))
    table.update(_inputs.emails(spark, data_dir, spread=False))
    return table.daily_totals()


def apply_label_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table, merge the label corrections into it and return the result."""
    table = ReviewedTrainingTable(spark, _inputs.resolve_output_folder(spark, output))
    table.store(_inputs.emails(spark, data_dir))
    table.merge(read_table(spark, data_dir, "label_reviews", spread=False))
    return table.read()
