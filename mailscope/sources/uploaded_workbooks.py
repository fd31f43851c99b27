"""Read the first sheet of Excel workbooks stored in a binary column.

Tasks only unzip a workbook into XML blocks. Spark parses the blocks and joins the cells to the shared strings, so no
task has to hold all of a workbook's strings or rows in memory.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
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
from mailscope.sources.scratch import materialize

_RICH_TEXT_SCHEMA = "struct<t: string, r: array<struct<t: string>>>"
_CELL_SCHEMA = f"struct<_r: string, _t: string, v: string, is: {_RICH_TEXT_SCHEMA}>"
_BLOCK_SCHEMA = f"row array<struct<c: array<{_CELL_SCHEMA}>>>, si array<{_RICH_TEXT_SCHEMA}>, _corrupt_record string"
_ESCAPE_PATTERN = r"_x00\p{XDigit}{2}_"


def to_blocks(files: DataFrame, needed: ColumnSelector) -> DataFrame:
    """Unzip each workbook. All columns are read, because their names are known only after the shared string join."""
    return unpack_files(
        files, unpacking.workbook_blocks, first=pa.int64(), xml=pa.string()
    )


def to_records(blocks: DataFrame) -> DataFrame:
    """Convert non-empty rows to records. The first is the header (record 0). Missing and empty cells are null."""
    parsed = materialize(_parsed(blocks), "workbook-blocks")
    corrupt_files = parsed.select("file_id", "error").dropna()
    rows = materialize(_extract_non_empty_rows(parsed), "workbook-rows")
    block_sizes = (
        rows.groupBy("file_id", "first")
        .count()
        .join(corrupt_files, "file_id", "left_anti")
    )
    row_offset = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("first")
    ) - F.col("count")
    with_offsets = rows.join(
        block_sizes.select("file_id", "first", row_offset.alias("n_before")),
        ["file_id", "first"],
    )
    records = with_offsets.selectExpr(
        "file_id", "n_before + place - 1 AS record_no", "cells", "kinds", "error"
    )
    return records.unionByName(corrupt_files, allowMissingColumns=True)


def _parsed(blocks: DataFrame) -> DataFrame:
    """Parse each XML block into ``rows`` of cells and shared ``strings``."""

    elements = F.regexp_extract(
        F.regexp_replace("xml", r"<(/?+)\w++:", "<$1"), r"(?s)<(?:row|si)[\s/>].*", 0
    )
    xml = F.concat(F.lit("<block>"), elements, F.lit("</block>"))
    block = F.from_xml(xml, _BLOCK_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    is_corrupt = F.col("block._corrupt_record").isNotNull()
    return blocks.withColumn("block", block).select(
        "file_id",
        "first",
        F.col("block.row").alias("rows"),
        F.transform("block.si", _extract_rich_text).alias("strings"),
        F.coalesce("error", F.when(is_corrupt, "its XML is damaged")).alias("error"),
    )


def _extract_non_empty_rows(parsed: DataFrame) -> DataFrame:
    """Return the ``cells`` and ``kinds`` of non-empty rows, numbered within each block by ``place``."""
    strings = parsed.select(
        "file_id", "first", F.posexplode("strings").alias("place", "shared")
    )
    strings = strings.select(
        "file_id", (F.col("first") + F.col("place")).alias("index"), "shared"
    )
    cell_type = F.coalesce("cell._t", F.lit("n"))
    raw_value = F.nullif("cell.v", F.lit(""))
    is_shared = (cell_type == "s") & raw_value.isNotNull()
    # Salt the join key of all other cells to avoid skew. Negative indexes never match a shared string.
    index = F.coalesce(
        F.when(is_shared, raw_value.try_cast("long")),
        -1 - F.col("first") - F.col("row"),
    )
    text = (
        F.when(cell_type == "inlineStr", _extract_rich_text(F.col("cell.is")))
        .when(raw_value.isNull() | (cell_type == "e"), "")
        .when(cell_type == "s", F.col("shared"))
        .when(
            cell_type == "b",
            F.when(raw_value.isin("1", "true"), "True").otherwise("False"),
        )
        .otherwise(_unescape_control_chars(raw_value))
    )
    kind = (
        F.when(cell_type == "n", NUMBER).when(cell_type == "b", BOOLEAN).otherwise(TEXT)
    )
    value = F.struct("column", text.alias("text"), kind.alias("kind")).alias("value")
    values = (
        _explode_cells(parsed)
        .withColumn("index", index)
        .join(strings, ["file_id", "index"], "left")
    )
    values = values.select("file_id", "first", "row", value).filter(
        ~F.col("value.text").eqNullSafe("")
    )
    rows = values.repartition("file_id", "first").groupBy("file_id", "first", "row")
    rows = rows.agg(F.sort_array(F.collect_list("value")).alias("values"))

    def pad_missing_cells(cell: Column, position: Column) -> Column:
        n_missing = cell.column - F.zeroifnull(F.get("values", position - 1).column) - 1
        padded = F.concat(F.array_repeat(F.lit(None), n_missing), F.array(cell))
        return F.when(n_missing >= 0, padded).otherwise(F.array())

    return rows.withColumn(
        "spread", F.flatten(F.transform("values", pad_missing_cells))
    ).select(
        "file_id",
        "first",
        F.row_number()
        .over(Window.partitionBy("file_id", "first").orderBy("row"))
        .alias("place"),
        F.col("spread.text").alias("cells"),
        F.array_join("spread.kind", "", OTHER).alias("kinds"),
        F.when(F.exists("values.text", F.isnull), "a shared string is missing").alias(
            "error"
        ),
    )


def _explode_cells(parsed: DataFrame) -> DataFrame:
    """Return each ``cell`` with its ``row`` within the block and its 1-based ``column``.

    A cell without a cell reference is placed after the previous cell.
    """

    def get_offset(cell: Column, position: Column) -> Column:
        letters = F.lpad(
            F.nullif(F.regexp_extract(cell["_r"], r"\A[A-Z]{1,3}", 0), F.lit("")),
            3,
            "@",
        )
        return (
            F.aggregate(
                F.split(letters, ""),
                F.lit(0),
                lambda acc, char: 26 * acc + F.ascii(char) - 64,
            )
            - position
        )

    def assign_column(cell: Column, position: Column) -> Column:
        offset = F.coalesce(
            F.get("shifts", position),
            F.array_max(F.slice("shifts", 1, position)),
            F.lit(1),
        )
        return F.struct(cell.alias("cell"), (position + offset).alias("column"))

    rows = parsed.select(
        "file_id", "first", F.posexplode("rows.c").alias("row", "cells")
    )
    rows = rows.withColumn("shifts", F.transform("cells", get_offset))
    return rows.select(
        "file_id", "first", "row", F.inline(F.transform("cells", assign_column))
    )


def _extract_rich_text(item: Column) -> Column:
    return _unescape_control_chars(F.concat_ws("", item.t, item.r.t))


def _unescape_control_chars(text: Column) -> Column:
    """Decode escapes such as ``_x000D_``, which workbooks use for control characters that XML cannot represent."""

    def unescape_token(token: Column) -> Column:
        code_point = F.conv(F.substring(token, 5, 2), 16, 10).cast("int")
        return F.when(token.rlike(_ESCAPE_PATTERN), F.char(code_point)).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(f"(?s){_ESCAPE_PATTERN}|.[^_]*+"), 0)
    return F.when(
        text.contains("_x00"), F.array_join(F.transform(tokens, unescape_token), "")
    ).otherwise(text)
