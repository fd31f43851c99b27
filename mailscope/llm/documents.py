"""Shared helpers for operators that read a DataFrame of documents.

Operators select the columns they need by name and ignore the rest, so extra columns cannot collide with their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailscope.llm.blocks import blocks
from mailscope.llm.bloom import build_bloom_predicate
from mailscope.sources.scratch import materialize

SPANS_TYPE = "array<struct<start: long, end: long>>"


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as valid UTF-8 (empty if null), and any ``extra_cols``."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``key``, for operators that need a unique id to relate rows to each other.

    Rows with a null ``key`` are dropped. Rows that share a key are treated as duplicates, and the one whose text sorts
    last is kept. If the keys are already unique, only the key column is shuffled to check this.
    """
    df = df.where(F.col(key).isNotNull())
    if not df.groupBy(key).count().where(F.col("count") > 1).count():
        return df
    max_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def bloom_join(docs: DataFrame, subset: DataFrame) -> DataFrame:
    """Join on ``doc_id`` to a small subset of the documents, using a Bloom filter to avoid shuffling most others."""
    subset = materialize(subset, "few")
    # A broadcast would put the filter and the next Python step in one task, which then needs two workers' memory.
    return docs.where(build_bloom_predicate(subset, "doc_id")).join(
        subset.hint("merge"), "doc_id"
    )


def bloom_anti_join(docs: DataFrame, subset: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``subset``, using a Bloom filter to avoid shuffling most others."""
    subset = materialize(subset.select("doc_id"), "few")
    might_match = build_bloom_predicate(subset, "doc_id")
    return docs.where(~might_match).unionByName(
        docs.where(might_match).join(subset, "doc_id", "left_anti")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Pass each partition's Arrow batches to ``func``, which yields the columns of ``schema`` keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to about a megabyte of ``text`` at a time, so memory use is independent of partition size."""
    return map_batches(df, lambda batches: map(func, blocks(batches)), schema)
