"""Shared helpers for the dataset file readers, which return each record as ``cells``, an array of strings.

The workbook and Parquet readers also return ``kinds``, a one-letter code per cell for its stored data type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mailscope.functions.labels import is_number, is_one_of

TEXT, NUMBER, BOOLEAN, OTHER = "t", "n", "b", "o"
SEPARATORS = {"comma": ",", "tab": "\t"}

# Error messages for unreadable files.
NO_CONTENT = "the content is missing"
NO_HEADER = "there is no header"
NOT_UTF8 = "it is not UTF-8"
UNCLOSED_QUOTE = "a quote is not closed"
TOO_MANY_FIELDS = "a record is longer than the header"

# Maps a header to a boolean mask of the required columns. Cells in other columns may be left null.
ColumnSelector = Callable[[Column], Column]

_ROWS_PER_BATCH = 4096
_BLOCKS_PER_BATCH = 32


class UnreadableFileError(ValueError):
    """Raised when a file's content is corrupt or malformed."""


def all_columns(header: Column) -> Column:
    """A :data:`ColumnSelector` that selects every column."""
    return F.array_repeat(F.lit(True), F.size(header))


def no_columns(header: Column) -> Column:
    """A :data:`ColumnSelector` that selects no columns, for when records are only counted and validated."""
    return F.array_repeat(F.lit(False), F.size(header))


def inferred_kind(cell: Column) -> Column:
    """Return an aggregate that infers a column's type code from its cells. Columns without values default to text."""
    return (
        F.when(F.bool_and(is_number(cell)), NUMBER)
        .when(F.bool_and(is_one_of(cell, ["true", "false"])), BOOLEAN)
        .otherwise(TEXT)
    )


def map_to_rows(
    df: DataFrame,
    generate_rows: Callable[[Iterable[pa.RecordBatch]], Iterator],
    row_type: pa.StructType,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Apply a row generator with ``mapInArrow``, emitting batches of at most ``rows_per_batch`` rows."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, rows_per_batch)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(generate_batches, from_arrow_schema(pa.schema(row_type)))


def unpack_files(
    files: DataFrame,
    read_blocks: Callable[[bytes], Iterator[dict]],
    **fields: pa.DataType,
) -> DataFrame:
    """Unpack each file's ``content`` into one row of ``fields`` per block, emitting an ``error`` row on failure."""

    def generate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for file in (
            file.as_py() for batch in batches for file in batch.to_struct_array()
        ):
            content = file.pop("content")
            try:
                yield from (file | block for block in read_blocks(content))
            except MemoryError:
                raise
            except Exception as exc:
                # Corrupt content can raise many exception types, from zip, zlib, XML, Arrow and the codecs.
                yield file | {"error": f"{type(exc).__name__}: {exc}"}

    row_type = pa.struct({"file_id": pa.int64(), "error": pa.string(), **fields})
    return map_to_rows(
        files.select("file_id", "content"), generate_rows, row_type, _BLOCKS_PER_BATCH
    )
