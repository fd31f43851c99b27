"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives the executors that computed it, cuts the lineage of iterative jobs and gives
the optimizer true sizes. Results are read from these tables lazily, so nothing here deletes them: give
the folder a retention period.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from mailscope.session import is_local

# Small row groups let many tasks read a file in parallel, even if a single task wrote it.
_ROW_GROUP_BYTES = 8 << 20
# By default, Parquet buffers 100 rows before checking their size, and retains min/max statistics for each row group.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled": "false",
}


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint folder, which must be configured unless the session is local."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="mailscope-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``rows`` to shared storage once and read them back. Set ``large_rows`` if a row may be megabytes in size."""
    path = scratch_path(rows.sparkSession, name)
    options = _LARGE_ROW_OPTIONS if large_rows else {}
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(
        **options
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
