"""Top-N and row numbering operators that avoid shuffling a large table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.sources.scratch import materialize

MAX_ROWS_IN_ONE_TASK = 100_000


def top_rows(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``.

    Grouped or not, each partition is limited to ``n`` rows per group before the shuffle, so skewed groups are cheap.
    """
    if not by:
        df = df.orderBy(*order_by).limit(n)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    max_single_task_rows: int = MAX_ROWS_IN_ONE_TASK,
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``.

    Inputs larger than ``max_single_task_rows`` are range-partitioned, numbered within each partition, and then
    offset by the row count of the preceding partitions.
    """
    df = materialize(df, "unnumbered")
    if df.count() <= max_single_task_rows:
        return df.coalesce(1).withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_range", F.spark_partition_id()), "sorted"
    )
    n_preceding = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        sorted_df.groupBy("_range")
        .count()
        .select("_range", n_preceding.alias("_offset"))
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return sorted_df.join(offsets, "_range").select(
        *df.columns, row_number.alias(output_col)
    )
