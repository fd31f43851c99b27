"""A sink for batches that are computed inside ``foreachBatch``, where Spark's built-in file sink cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.session import create_small_dataframe
from mailscope.sources import paths


class ParquetFolderSink:
    """Writes each micro-batch to a plain Parquet directory exactly once.

    A batch is first fully staged under ``_batches``, which readers ignore, and its files are then moved to the output
    directory. Replaying a fully staged batch moves the remaining files without recomputing it. Readers may briefly see
    a partial batch, but never the same row twice, and the file system does not need atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, reusing the output of an earlier successful attempt."""
        staging_dir = f"{self.path}/_batches/{batch_id}"
        attempt_dirs = [
            f"{staging_dir}/{name}"
            for name in paths.list_names(self.spark, staging_dir)
        ]
        committed_dir = next(
            (
                path
                for path in attempt_dirs
                if paths.exists(self.spark, f"{path}/_SUCCESS")
            ),
            None,
        )
        if committed_dir is None:
            committed_dir = f"{staging_dir}/attempt-{len(attempt_dirs) + 1}"
            batch_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(committed_dir)
        for name in paths.list_names(self.spark, committed_dir):
            if name.endswith(".parquet"):
                paths.move(
                    self.spark,
                    f"{committed_dir}/{name}",
                    f"{self.path}/batch-{batch_id}-{name}",
                )

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        if not paths.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)
