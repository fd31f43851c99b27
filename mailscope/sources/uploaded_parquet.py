"""Read Parquet files stored in a binary column, each with its own schema.

Spark reads Parquet only from paths, so tasks unpack each file into columnar blocks, which Spark converts to records.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.sources import unpacking
from mailscope.sources.cells import (
    BOOLEAN,
    NUMBER,
    OTHER,
    TEXT,
    ColumnSelector,
    unpack_files,
)


def to_blocks(files: DataFrame, needed: ColumnSelector) -> DataFrame:
    """Unpack each file into blocks with the ``columns`` selected by ``needed``. The first block holds the header."""
    string_list = pa.list_(pa.string())
    fields = {
        "header": string_list,
        "types": string_list,
        "first": pa.int64(),
        "columns": pa.list_(string_list),
    }
    blocks = unpack_files(files, unpacking.parquet_blocks, **fields).withColumn(
        "needed", needed(F.col("header"))
    )
    columns = F.zip_with(
        "columns", "needed", lambda column, is_needed: F.when(is_needed, column)
    )
    return blocks.select(
        "file_id",
        "error",
        "first",
        F.array_join(F.transform("types", _kind_from_arrow_type), "").alias("kinds"),
        F.coalesce(F.array_size(F.get("columns", 0)), F.lit(1)).alias("n_rows"),
        F.coalesce(columns, F.transform("header", lambda name: F.array(name))).alias(
            "columns"
        ),
    )


def to_records(blocks: DataFrame) -> DataFrame:
    """Transpose columnar blocks into records. The header is record 0, and ``kinds`` comes from the file's schema."""

    def get_row_cells(row_index: Column) -> Column:
        return F.transform("columns", lambda column: F.get(column, row_index))

    rows = F.transform(F.sequence(F.lit(0), F.col("n_rows") - 1), get_row_cells)
    records = blocks.select(
        "file_id", "error", "first", "kinds", F.posexplode(rows).alias("place", "cells")
    )
    return records.selectExpr(
        "*", "first + place AS record_no", "kinds AS declared_kinds"
    )


def _kind_from_arrow_type(arrow_type: Column) -> Column:
    return (
        F.when(arrow_type.isin("string", "large_string", "string_view"), TEXT)
        .when(arrow_type.rlike(r"\A(?:u?int\d+|halffloat|float|double)\z"), NUMBER)
        .when(arrow_type == "bool", BOOLEAN)
        .otherwise(OTHER)
    )
