"""Export formats for job results consumed by other teams. Each result is a folder of part files.

Writes fail if the path already exists. Jobs that can be rerun write through :mod:`mailscope.sources.runs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Export names for the training table and its test sample.
TRAINING_FILE = "clean_phishing_data.csv"
SAMPLE_FILE = "sample_data.csv"


def write_csv(rows: DataFrame, output: str, name: str) -> None:
    """Write CSV with a header, doubled quotes and untrimmed values, for compatibility with spreadsheets and pandas."""
    rows.write.csv(
        f"{output}/{name}",
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_training_csv(corpus: DataFrame, output: str, name: str) -> None:
    """Export cleaned rows with the header ``text,label``."""
    write_csv(corpus.select("text", "label"), output, name)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_training_csv`. Cleaned text has no line breaks, so the files are splittable."""
    return spark.read.csv(path, schema="text string, label long", header=True).fillna(
        {"text": ""}
    )


def write_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Write a report or table as Parquet and return a DataFrame backed by the written files."""
    rows.write.parquet(f"{output}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/{name}")


def write_by_outcome(
    rows: DataFrame, output: str, name: str, file_format: str = "parquet"
) -> None:
    """Write rows in one pass, partitioned by ``outcome``: ``rejected`` if ``error`` is set, otherwise ``accepted``."""
    outcome = F.when(F.col("error").isNull(), "accepted").otherwise("rejected")
    writer = rows.withColumn("outcome", outcome).write.partitionBy("outcome")
    writer.save(f"{output}/{name}", file_format, ignoreNullFields=True)
