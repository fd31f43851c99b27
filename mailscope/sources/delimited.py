"""Read delimited files of any size in parallel, even with multiline quoted fields.

Spark's CSV reader processes such a file in a single task, since parsing a line depends on every quote
before it. It also ignores unclosed quotes. This module reads the file as blocks of plain lines, in two passes
without a shuffle. The first pass determines which blocks start inside a quoted field. The second parses
each block independently, and the few records that span a block boundary are merged afterwards.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.sources import line_blocks
from mailscope.sources.cells import (
    NOT_UTF8,
    UNCLOSED_QUOTE,
    SEPARATORS,
    UnreadableFileError,
    map_to_rows,
)
from mailscope.sources.scratch import materialize

# Serialize the helpers with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(line_blocks)

_LOCATION_FIELDS = {"file": pa.string(), "block": pa.int64()}
_BLOCK_QUOTE_STATE_TYPE = pa.struct(
    {**_LOCATION_FIELDS, "from_outside": pa.bool_(), "from_inside": pa.bool_()}
)
_FRAGMENT_TYPE = pa.struct(
    {
        **_LOCATION_FIELDS,
        "record_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "starts_inside": pa.bool_(),
        "ends_inside": pa.bool_(),
        "error": pa.string(),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder of part files, as ``file, block, record_no, cells, error``.

    ``record_no`` is consecutive within a block. The separator is inferred from the path's extension and the header.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )
    header = lines.filter(~F.col("line").isin(b"", b"\r")).first()
    is_tsv = (
        header
        and not path.endswith(".csv")
        and b"\t" in header.line
        and b"," not in header.line
    )
    separator = SEPARATORS["tab" if is_tsv else "comma"]
    transition_blocks = _find_quote_transition_blocks(lines, separator)
    parsed = materialize(_parse_blocks(lines, separator, transition_blocks), "records")
    is_fragment = F.col("starts_inside") | F.col("ends_inside")
    complete_records = parsed.filter(~is_fragment).drop("starts_inside", "ends_inside")
    if not any(transition_blocks.values()):
        return complete_records
    return complete_records.unionByName(
        _merge_fragments(parsed.filter(is_fragment)), allowMissingColumns=True
    )


def _find_quote_transition_blocks(
    lines: DataFrame, separator: str
) -> dict[str, list[int]]:
    """Find the blocks in each file that start outside a quoted field and end inside one, or vice versa.

    The result has at most one entry per input split, like the split list that Spark already keeps on the driver.
    """

    def scan_quote_states(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for location, chunks in line_blocks.lines_by_block(batches):
            yield *location, *line_blocks.quote_state_after(chunks, separator)

    quoted_lines = lines.filter(F.contains("line", F.lit(b'"')))
    transition_blocks = defaultdict(list)
    for file, block, *ends_inside in sorted(
        map_to_rows(quoted_lines, scan_quote_states, _BLOCK_QUOTE_STATE_TYPE).collect()
    ):
        starts_inside = len(transition_blocks[file]) % 2
        if ends_inside[starts_inside] != starts_inside:
            transition_blocks[file].append(block)
    if any(len(blocks) % 2 for blocks in transition_blocks.values()):
        raise UnreadableFileError(UNCLOSED_QUOTE)
    return dict(transition_blocks)


def _parse_blocks(
    lines: DataFrame, separator: str, transition_blocks: dict[str, list[int]]
) -> DataFrame:
    broadcast_transitions = lines.sparkSession.sparkContext.broadcast(transition_blocks)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (file, block), chunks in line_blocks.lines_by_block(batches):
            starts_inside = (
                bisect_left(broadcast_transitions.value.get(file, ()), block) % 2 == 1
            )
            texts = ((b"\n".join(chunk) + b"\n").decode() for chunk in chunks)
            try:
                for record_no, (cells, ends_inside) in enumerate(
                    line_blocks.split_records(texts, separator, starts_inside)
                ):
                    yield file, block, record_no, cells, starts_inside and record_no == 0, ends_inside, None
            except UnicodeDecodeError:
                yield file, block, -1, [], False, False, NOT_UTF8

    return map_to_rows(lines, parse_partition, _FRAGMENT_TYPE)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge the fragments of each record. A fragment's first cell continues the previous fragment's last cell."""

    def append_fragment(cells: Column, fragment: Column) -> Column:
        before = F.slice(cells, 1, F.size(cells) - 1)
        after = F.slice(fragment.cells, 2, F.size(fragment.cells))
        return F.concat(
            before, F.array(F.concat(F.element_at(cells, -1), fragment.cells[0])), after
        )

    record_id = F.count_if(~F.col("starts_inside")).over(
        Window.partitionBy("file").orderBy("block", "record_no")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "record_no", "cells"))
    )
    return (
        fragments.withColumn("record", record_id)
        .groupBy("file", "record")
        .agg(
            sorted_fragments[0].block.alias("block"),
            sorted_fragments[0].record_no.alias("record_no"),
            F.aggregate(
                sorted_fragments, F.lit([""]).cast("array<string>"), append_fragment
            ).alias("cells"),
        )
        .drop("record")
    )
