"""Path utilities for any Hadoop-compatible file system.

PySpark has no API for this, so this is the only module that accesses the JVM directly.
"""

from __future__ import annotations

import math
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_MIN_SPLIT_BYTES = 4 << 20


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, resolved = _resolve(spark, path)
    return file_system.exists(resolved)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, unless the path exists."""
    file_system, resolved = _resolve(spark, path)
    file_system.createNewFile(resolved)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raises if the path already exists."""
    file_system, temp_path = _resolve(spark, f"{path}.part")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not move(spark, f"{path}.part", path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, resolved = _resolve(spark, path)
    with closing(file_system.open(resolved)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file unless ``new_path`` already exists, and return whether it was renamed."""
    file_system, target = _resolve(spark, new_path)
    if file_system.exists(target):
        return False
    if not file_system.rename(_resolve(spark, path)[1], target):
        raise OSError(f"Cannot move {path} to {new_path}.")
    return True


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, resolved = _resolve(spark, path)
    return file_system.getContentSummary(resolved).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, resolved = _resolve(spark, folder)
    if not file_system.exists(resolved):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(resolved)
    )


def count_parquet_splits(df: DataFrame, enough: int) -> int:
    """Return the number of tasks that can scan a Parquet table in parallel, capped at ``enough``.

    A split is only useful if it contains a row group, so Spark's own partition count may be too high.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if len(files) >= enough:
        return enough
    splits = 0
    for uri in files:
        file_system, file = _resolve(spark, spark._jvm.java.net.URI(uri))
        reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        row_groups = reader.readFooter(file_system.getConf(), file).getBlocks().size()
        splits += min(
            row_groups,
            math.ceil(file_system.getFileStatus(file).getLen() / _MIN_SPLIT_BYTES),
        )
    return min(splits, enough)


def _resolve(spark: SparkSession, path):
    resolved = spark._jvm.org.apache.hadoop.fs.Path(path)
    return resolved.getFileSystem(spark._jsc.hadoopConfiguration()), resolved
