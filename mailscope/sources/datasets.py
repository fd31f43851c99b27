"""Find and load the dataset at a location, under any of the supported file names and formats."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import parse_number
from mailscope.sources import delimited, paths
from mailscope.sources.cells import (
    BOOLEAN,
    TOO_MANY_FIELDS,
    NO_HEADER,
    NUMBER,
    UnreadableFileError,
    inferred_kind,
)
from mailscope.sources.scratch import materialize
from mailscope.sources.uploads import decode_files

log = logging.getLogger(__name__)

# Supported dataset names, in priority order.
CANDIDATES = (
    "dataset",
    "dataset.csv",
    "dataset.txt",
    "dataset.xlsx",
    "dataset.parquet",
)

POSITION = "_position"
# A row's source location: its file, the block within that file, and its record number within the block.
_LOCATION_COLUMNS = ("_file", "_block", "_record")
# Spark errors that indicate corrupt files. Others, such as a lost executor, must not trigger a dataset fallback.
_CORRUPT_PARQUET_ERRORS = (
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "CANNOT_MERGE_SCHEMAS",
    "ParquetDecodingException",
    "TProtocolException",
    "FAILED_TO_UNCOMPRESS",
    "ZstdIOException",
    "ZipException",
)


@dataclass(frozen=True)
class Dataset:
    """A loaded dataset, with the reason each earlier candidate was skipped.

    ``header`` holds the original column names. :meth:`table` gives empty and duplicate ones unique names.
    """

    file_name: str
    failures: dict[str, str]
    header: list[str]
    located_rows: DataFrame

    def table(
        self, infer_types: bool = False, with_position: bool = False
    ) -> DataFrame:
        """Return the dataset's columns, optionally with each row's 1-based ``_position`` in file order.

        Only Parquet declares types. Other formats yield strings unless ``infer_types`` is set, which costs an extra scan.
        """
        df = self.located_rows
        if infer_types and not self.file_name.endswith(".parquet"):
            df = _with_inferred_types(df)
        return (_with_position(df) if with_position else df).drop(*_LOCATION_COLUMNS)


def load_dataset(spark: SparkSession, location: str) -> Dataset:
    """Load the first readable candidate in a folder. A candidate is a file or a folder of part files."""
    existing_names = paths.list_names(spark, location)
    failures = {}
    for name in (name for name in CANDIDATES if name in existing_names):
        try:
            header, df = _read_candidate(spark, f"{location}/{name}")
        except UnreadableFileError as exc:
            log.warning("Passing over %s in %s: %s", name, location, exc)
            failures[name] = str(exc)
        else:
            return Dataset(
                name,
                failures,
                header,
                df.toDF(*_deduplicate_column_names([*_LOCATION_COLUMNS, *header])),
            )
    raise FileNotFoundError(
        f"No readable dataset in {location}. It holds {existing_names}. Unreadable: {failures}."
    )


def _read_candidate(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header and a DataFrame of the source location columns followed by the data columns."""
    if paths.size(spark, path) == 0:
        raise UnreadableFileError("it is empty")
    if path.endswith(".parquet"):
        return _read_parquet(spark, path)
    read_records = (
        _read_workbook_records if path.endswith(".xlsx") else delimited.read_records
    )
    return _to_columns(read_records(spark, path))


def _read_parquet(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    try:
        df = spark.read.parquet(path, mergeSchema=True)
        # Force a full scan, since a valid footer does not guarantee that the data pages are intact.
        df.write.format("noop").mode("append").save()
    except (AnalysisException, Py4JJavaError) as exc:
        if not any(marker in str(exc) for marker in _CORRUPT_PARQUET_ERRORS):
            raise
        raise UnreadableFileError("it is no intact Parquet file") from exc
    return df.columns, df.select(
        "_metadata.file_path", F.lit(0), "_metadata.row_index", "*"
    )


def _read_workbook_records(spark: SparkSession, path: str) -> DataFrame:
    name = "dataset.xlsx"
    workbooks = spark.read.format("binaryFile").load(path)
    files = workbooks.withColumns(
        {"file_id": F.monotonically_increasing_id(), "file_name": F.lit(name)}
    )
    decoded = decode_files(files.withColumnRenamed("path", "folder"), [name])
    headers = decoded.files.select(
        "file_id", F.lit(0).alias("record_no"), F.col("header").alias("cells"), "error"
    )
    locations = decoded.files.select(
        "file_id", F.col("folder").alias("file"), F.lit(0).alias("block"), "header"
    )
    records = headers.unionByName(decoded.records, allowMissingColumns=True).join(
        locations, "file_id"
    )
    return records.withColumn(
        "cells", F.slice("cells", 1, F.array_size("header"))
    ).drop("header")


def _to_columns(records: DataFrame) -> tuple[list[str], DataFrame]:
    """Validate all records, then expand ``cells`` into one column per header field."""
    is_header = (F.col("block") == 0) & (F.col("record_no") == 0)
    record_stats = records.groupBy(
        "error", F.when(is_header, F.col("cells")).alias("header")
    ).agg(F.max(F.size("cells")).alias("widest"))
    error, header, other_header, max_fields = record_stats.agg(
        F.min("error"), F.min("header"), F.max("header"), F.max("widest")
    ).first()
    if error:
        raise UnreadableFileError(error)
    if header is None:
        raise UnreadableFileError(NO_HEADER)
    if header != other_header:
        raise UnreadableFileError("its files have different headers")
    if max_fields > len(header):
        raise UnreadableFileError(TOO_MANY_FIELDS)
    cells = [F.nullif(F.get("cells", index), F.lit("")) for index in range(len(header))]
    return [name or "" for name in header], records.filter(~is_header).select(
        "file", "block", "record_no", *cells
    )


def _with_position(located_rows: DataFrame) -> DataFrame:
    """Add a 1-based row number using block offsets, so the global window sorts only one row per block."""
    blocks = located_rows.groupBy("_file", "_block").agg(
        F.count("*").alias("n"), F.max("_record").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("_file", "_block")) - F.col("last")
    offsets = materialize(
        blocks.select("_file", "_block", offset.alias(POSITION)), "blocks"
    )
    return located_rows.join(offsets, ["_file", "_block"]).withColumn(
        POSITION, F.col(POSITION) + F.col("_record")
    )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Make column names non-empty and unique, comparing them case-insensitively as Spark does."""
    names: list[str] = []
    for name in header:
        name = name or "unnamed"
        while name.lower() in map(str.lower, names):
            name += "_again"
        names.append(name)
    return names


def _with_inferred_types(located_rows: DataFrame) -> DataFrame:
    def cast_cell(cell: Column, kind: str) -> Column:
        return {NUMBER: parse_number(cell), BOOLEAN: cell.ilike("%true%")}.get(
            kind, cell
        )

    positional_df = located_rows.toDF(
        *(f"c{index}" for index in range(len(located_rows.columns)))
    )
    file, block, record, *cells = map(F.col, positional_df.columns)
    kinds = positional_df.agg(*map(inferred_kind, cells)).first()
    return positional_df.select(
        file, block, record, *map(cast_cell, cells, kinds)
    ).toDF(*located_rows.columns)
