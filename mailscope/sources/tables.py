"""Batch and streaming readers for the Parquet tables in a data directory.

Table ``name`` is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from mailscope.session import TEXT_SETTINGS, set_defaults
from mailscope.sources import paths

SCHEMAS = {
    "emails": (
        "row_id long, feed string, sender_domain string, sent_at timestamp_ntz, loaded_at timestamp_ntz, "
        "subject string, text string, label string"
    ),
    "label_reviews": "review_id long, row_id long, reviewed_at timestamp_ntz, label string",
    "dataset_files": "file_id long, folder string, file_name string, uploaded_at timestamp_ntz, content binary",
    "predict_requests": (
        "request_id long, caller_id long, sent_at timestamp_ntz, logged_at timestamp_ntz, payload string"
    ),
    "request_feedback": "feedback_id long, request_id long, given_at timestamp_ntz, label string",
}

_BATCH_BYTES_PER_PARTITION = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None, spread: bool = True
) -> DataFrame:
    """Read Parquet using ``schema``, or the embedded schema if none is given.

    Cleaning text costs far more than shuffling it, so with ``spread`` an input that would leave half the
    cores idle is repartitioned across all of them. Larger inputs are never shuffled here.
    """
    set_defaults(spark, TEXT_SETTINGS)
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return _repartition_to_cores(df) if spread and _has_low_parallelism(df) else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read a table from a data directory. Pass ``spread=False`` if per-row processing is cheap."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name), spread)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log of scoring requests, or a ``.jsonl`` file or directory with one payload per line.

    Lines have no id of their own, so their ``request_id`` is Spark's ``xxhash64`` of the line.
    """
    if not path.endswith(".jsonl"):
        return read_parquet(spark, path, SCHEMAS["predict_requests"])
    return _lines_as_requests(spark.read.text(path))


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of uploaded files."""
    return read_parquet(spark, path, SCHEMAS["dataset_files"], spread=False)


def stream_requests(spark: SparkSession, directory: str) -> DataFrame:
    """Stream requests from files arriving in a directory, in the same formats as :func:`read_requests`."""
    if directory.endswith(".jsonl"):
        return _lines_as_requests(_file_stream(spark).text(directory))
    return _file_stream(spark).schema(SCHEMAS["predict_requests"]).parquet(directory)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, with micro-batches limited by size or by ``files_per_batch``."""
    # A plain path must be a directory. The braces make it a glob, which can also match a single file.
    stream_df = (
        _file_stream(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
    static_df = read_table(spark, data_dir, name, spread=False)
    return (
        _repartition_to_cores(stream_df)
        if spread and _has_low_parallelism(static_df)
        else stream_df
    )


def _file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    batch_bytes = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _BATCH_BYTES_PER_PARTITION
    )
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    # By default Spark would ignore a file that is moved in more than a week after it was written.
    return spark.readStream.options(**rate_limit, maxFileAge="36500d")


def _lines_as_requests(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.xxhash64("value").alias("request_id"), F.col("value").alias("payload")
    )


def _has_low_parallelism(df: DataFrame) -> bool:
    half_cores = df.sparkSession.sparkContext.defaultParallelism // 2
    return paths.count_parquet_splits(df, enough=half_cores + 1) <= half_cores


def _repartition_to_cores(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
