"""Decode a table of files, each with its own format and header, into a single table of records.

Each file is one row, so a single task has to split it into blocks. The blocks of large files are then repartitioned
so they can be parsed in parallel. Small files skip this shuffle.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.sources import (
    paths,
    unpacking,
    uploaded_parquet,
    uploaded_text,
    uploaded_workbooks,
)
from mailscope.sources.cells import (
    BOOLEAN,
    NO_CONTENT,
    NO_HEADER,
    NUMBER,
    TEXT,
    ColumnSelector,
    all_columns,
)
from mailscope.sources.scratch import scratch_path

# Serialize the helpers with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unpacking)

LARGE_FILE_BYTES = 1 << 20

_DECODERS_BY_SUFFIX = {".xlsx": uploaded_workbooks, ".parquet": uploaded_parquet}
# By default a Parquet row group has at least 100 rows, which would put 100 large files in one task's memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}
_STAGED_SCHEMA = "file_id long, folder string, file_name string, is_lost boolean, content binary, turn int, size string"
_RECORDS_SCHEMA = (
    "file_id long, record_no long, kinds string, cells array<string>, error string, "
    "head struct<header: array<string>, declared_kinds: string, separator: string>"
)
_FILES_SCHEMA = (
    "file_id long, folder string, file_name string, header array<string>, declared_kinds string, separator string, "
    "n_rows long, error string"
)


@dataclass(frozen=True)
class DecodedFiles:
    """File metadata and records decoded from a table of files.

    ``files`` has a row per decoded file: ``file_id, folder, file_name, header, declared_kinds, separator, n_rows`` and
    ``error``, the reason a file is unreadable. ``records`` has ``file_id, record_no, kinds, cells`` for each data
    record, including those decoded before the error in an unreadable file.
    """

    files: DataFrame
    records: DataFrame

    def readable(self) -> DataFrame:
        """Return the files that were decoded without errors."""
        return self.files.filter(F.col("error").isNull()).drop("error")

    def unreadable(self) -> DataFrame:
        """Return the files that failed to decode, with their errors."""
        return self.files.filter(F.col("error").isNotNull()).select(
            "file_id", "folder", "file_name", "error"
        )

    def cells(self) -> DataFrame:
        """Return one row per readable file, record and header column, with the raw ``field`` and its typed value."""
        field = F.get("cells", "position")
        kind = F.substring("kinds", F.col("position") + 1, 1)
        records = self.records.join(self.readable(), "file_id")
        return records.select(
            "*", F.posexplode("header").alias("position", "column_name")
        ).select(
            "file_id",
            "record_no",
            (F.col("position") + 1).alias("column_no"),
            "separator",
            "column_name",
            field.alias("field"),
            F.when(kind == TEXT, field).alias("text_value"),
            F.when(kind == NUMBER, field.try_cast("double")).alias("number_value"),
            F.when(kind == BOOLEAN, field.try_cast("boolean")).alias("bool_value"),
        )


def decode_files(
    uploads: DataFrame,
    file_names: Sequence[str],
    selector: ColumnSelector = all_columns,
    first_readable: bool = False,
) -> DecodedFiles:
    """Decode the uploads (``file_id, folder, file_name, content``) in ``file_names`` according to their extension.

    Each name is decoded in its own pass, in order. With ``first_readable``, a pass skips folders that already have a
    readable file. Files are first staged, partitioned by name and size, so each pass scans only its own partitions.
    """
    spark = uploads.sparkSession
    path = scratch_path(uploads.sparkSession, "uploads")
    pass_id = F.array_position(F.lit(list(file_names)), F.col("file_name")) - 1
    size = F.when(F.octet_length("content") > LARGE_FILE_BYTES, "large").otherwise(
        "small"
    )
    files = uploads.selectExpr(
        "bigint(file_id)",
        "folder",
        "file_name",
        "isnull(content) AS is_lost",
        "content",
    )
    files = files.filter(F.col("file_name").isin(*file_names)).withColumns(
        {"turn": pass_id, "size": size}
    )
    files.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        f"{path}/content", partitionBy=["turn", "size"]
    )

    def read_output(table: str, schema: str, pass_ids: Iterable[int]) -> DataFrame:
        return spark.read.schema(schema).parquet(
            *(f"{path}/{table}/{pass_id}" for pass_id in pass_ids)
        )

    staged = spark.read.schema(_STAGED_SCHEMA).parquet(f"{path}/content")
    completed = []
    for pass_id, name in enumerate(file_names):
        if sizes := [
            subdir.removeprefix("size=")
            for subdir in paths.list_names(spark, f"{path}/content/turn={pass_id}")
        ]:
            files = staged.filter(f"turn = {pass_id}")
            if completed and first_readable:
                files = files.join(
                    read_output("files", _FILES_SCHEMA, completed).filter(
                        "error IS NULL"
                    ),
                    "folder",
                    "left_anti",
                )
            _decode_records(files, name, sizes, selector).write.options(
                **_SMALL_ROW_GROUP_OPTIONS
            ).parquet(f"{path}/records/{pass_id}")
            _summarize_files(
                files, read_output("records", _RECORDS_SCHEMA, [pass_id])
            ).write.parquet(f"{path}/files/{pass_id}")
            completed.append(pass_id)
    records = (
        read_output("records", _RECORDS_SCHEMA, completed)
        .filter("record_no > 0")
        .drop("head", "error")
    )
    return DecodedFiles(read_output("files", _FILES_SCHEMA, completed), records)


def _decode_records(
    files: DataFrame, file_name: str, sizes: list[str], selector: ColumnSelector
) -> DataFrame:
    """Decode files that share a name into records. Record 0 also holds the file's metadata in ``head``."""
    decoder = _DECODERS_BY_SUFFIX.get(posixpath.splitext(file_name)[1], uploaded_text)
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read_blocks(size: str) -> DataFrame:
        blocks = decoder.to_blocks(
            files.filter(f"size = '{size}' AND NOT is_lost"), selector
        )
        return blocks.repartition(n_partitions) if size == "large" else blocks

    records = decoder.to_records(reduce(DataFrame.unionByName, map(read_blocks, sizes)))
    missing_columns = {"kinds", "declared_kinds", "separator"}.difference(
        records.columns
    )
    head_expr = "struct(transform(cells, name -> coalesce(name, '')) AS header, declared_kinds, separator)"
    return records.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    ).selectExpr(
        "file_id",
        "record_no",
        "kinds",
        "cells",
        "error",
        f"if(record_no = 0, {head_expr}, NULL) AS head",
    )


def _summarize_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per file with the header metadata, row count and error aggregated from its ``records``."""
    file_info = files.selectExpr(
        "file_id", "struct(folder, file_name, is_lost) AS file"
    )
    summary = file_info.unionByName(
        records.drop("kinds", "cells"), allowMissingColumns=True
    ).groupBy("file_id")
    summary = summary.agg(
        *(
            F.max(column).alias(column)
            for column in ("file", "head", "record_no", "error")
        )
    )
    error = F.coalesce(
        "error",
        F.when(F.col("file.is_lost"), NO_CONTENT).when(
            F.col("head").isNull(), NO_HEADER
        ),
    )
    status_columns = F.when(error.isNull(), F.col("record_no")).alias(
        "n_rows"
    ), error.alias("error")
    return summary.select(
        "file_id", "file.folder", "file.file_name", "head.*", *status_columns
    )
