"""Parse CSV and TSV files stored in a binary column, using only Spark's regex functions.

Spark's CSV reader requires the same header in all files and does not report unclosed quotes. Here a single regex splits
a file into blocks of complete records, and each block is split into fields independently.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.sources.cells import (
    TOO_MANY_FIELDS,
    NOT_UTF8,
    UNCLOSED_QUOTE,
    SEPARATORS,
    ColumnSelector,
)

RECORDS_PER_BLOCK = 1024

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_EMPTY_LINES = r"(?:\r?\n)*+"
_TSV_HEADER = rf"\A{_EMPTY_LINES}[^\n,\t]*+\t[^\n,]*+\n"


def to_blocks(files: DataFrame, needed: ColumnSelector) -> DataFrame:
    """Split each file into numbered blocks, each with the file's separator and ``needed`` column mask.

    The separator is a tab if the file name does not end in ``.csv`` and the header has a tab but no comma.
    """
    content = F.col("content")
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    without_bom = F.when(
        F.startswith(content, F.lit(BOM_UTF8)), F.substr(content, F.lit(4))
    ).otherwise(content)
    text = F.when(is_utf8, F.concat(without_bom.cast("string"), F.lit("\r\n")))
    is_tsv = ~F.col("file_name").endswith(".csv") & F.col("text").rlike(_TSV_HEADER)
    blocks = F.regexp_extract_all("text", _pattern_for_separator(_block), 0)
    header = _fields(
        F.call_function(
            "regexp_extract", F.get("blocks", 0), _pattern_for_separator(_record)
        )
    )
    return (
        files.select("file_id", "file_name", text.alias("text"))
        .withColumn("separator", F.when(is_tsv, "tab").otherwise("comma"))
        .select("file_id", "separator", blocks.alias("blocks"))
        .withColumns(
            {
                "needed": needed(F.transform(header, _unquote_field)),
                "is_utf8": F.col("blocks").isNotNull(),
            }
        )
        .select(
            "file_id",
            "separator",
            "needed",
            "is_utf8",
            F.posexplode_outer("blocks").alias("block", "text"),
        )
    )


def to_records(blocks: DataFrame) -> DataFrame:
    """Parse blocks into records. The header is record 0, and empty fields are null."""
    records = F.regexp_extract_all("text", _pattern_for_separator(_record), 1)
    record_no = F.col("block").cast("long") * RECORDS_PER_BLOCK + F.col("place")
    # Only an unclosed quoted field can consume the newline appended to the file.
    error = F.when(~F.col("is_utf8"), NOT_UTF8).when(
        F.col("record").endswith("\n"), UNCLOSED_QUOTE
    )

    def parse_cell(field: Column, position: Column) -> Column:
        should_parse = ((record_no == 0) | F.get("needed", position)) & ~field.isin(
            "", '""'
        )
        return F.when(should_parse, _unquote_field(field))

    return (
        blocks.select(
            *blocks.drop("text").columns,
            F.posexplode_outer(records).alias("place", "record"),
        )
        .withColumn("fields", _fields(F.col("record")))
        .select(
            "file_id",
            "separator",
            record_no.alias("record_no"),
            F.transform("fields", parse_cell).alias("cells"),
            error.when(F.size("fields") > F.size("needed"), TOO_MANY_FIELDS).alias(
                "error"
            ),
        )
    )


def _field_pattern(separator: str) -> str:
    """Build the regex for a field. Quoting opens only at its start, and a CR ends it only as part of a CRLF."""
    return rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'


def _record(separator: str) -> str:
    return rf"{_EMPTY_LINES}(?!\z)({_field_pattern(separator)}(?:{separator}{_field_pattern(separator)})*+)(?:\r?\n)?+"


def _block(separator: str) -> str:
    return rf"\G(?:{_record(separator)}){{1,{RECORDS_PER_BLOCK}}}+"


def _pattern_for_separator(pattern: Callable[[str], str]) -> Column:
    return F.when(F.col("separator") == "tab", pattern(SEPARATORS["tab"])).otherwise(
        pattern(SEPARATORS["comma"])
    )


def _fields(record: Column) -> Column:
    field_regex = _pattern_for_separator(
        lambda separator: rf"\G({_field_pattern(separator)}){separator}"
    )
    return F.regexp_extract_all(
        F.concat(record, _pattern_for_separator(str)), field_regex, 1
    )


def _unquote_field(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
