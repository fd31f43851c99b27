"""Incremental updates of the training table from daily batches."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.labels import PHISHING, SAFE
from mailscope.functions.text import text_length
from mailscope.functions.times import day_of
from mailscope.operators.corpus import clean_emails
from mailscope.sources.stored import PartitionedTable

_SCHEMA = "row_id long, text string, label long, load_date date"
_ROWS_PER_TASK = 1_000_000
_SLICES_PER_TASK = 8


class DailyTrainingTable:
    """Cleaned emails, partitioned by load date.

    Each run commits its partitions atomically. An interrupted run commits none of them and the next run
    reprocesses them, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(
            spark, f"{path}/training_table", _SCHEMA, "load_date"
        )

    def stored_days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        return set(map(date.fromisoformat, self._table.partitions()))

    def update(self, emails: DataFrame, redo: Collection[date] = ()) -> set[date]:
        """Process the load dates in ``emails`` that are new or listed in ``redo``, and return those dates."""
        completed_days = self.stored_days() - set(redo)
        dated = emails.withColumn("load_date", day_of(F.col("loaded_at")))
        pending = dated.filter(
            ~F.array_contains(_date_array_literal(completed_days), F.col("load_date"))
        )
        layout = _inspect_layout(pending)
        pending_days = set(layout.day_sizes)
        if pending_days:
            # Unlike a list of dates, a range predicate is pushed down to the scan and skips old files.
            start, end = (
                F.lit(day).cast("timestamp_ntz")
                for day in (min(pending_days), max(pending_days) + timedelta(days=1))
            )
            batch = _repartition_by_day(
                pending.filter(F.col("loaded_at").between(start, end)), layout
            )
            self._table.replace(
                clean_emails(batch).select("row_id", "text", "label", "load_date")
            )
        return pending_days

    def read(self) -> DataFrame:
        """Return ``row_id, text, label, load_date`` from all partitions."""
        return self._table.read()

    def daily_totals(self) -> DataFrame:
        """Return the total, per-class and empty email counts and the total text length for each load date."""
        return (
            self.read()
            .groupBy("load_date")
            .agg(
                F.count("*").alias("total"),
                F.count_if(F.col("label") == PHISHING).alias("phishing_count"),
                F.count_if(F.col("label") == SAFE).alias("safe_count"),
                F.count_if(F.col("text") == "").alias("empty_count"),
                F.sum(text_length(F.col("text"))).alias("total_length"),
            )
        )


@dataclass(frozen=True)
class _SourceLayout:
    """Source partitioning statistics: rows per day, number of read tasks and number of (day, task) pairs."""

    day_sizes: dict[date, int]
    n_tasks: int
    n_pieces: int


def _inspect_layout(emails: DataFrame) -> _SourceLayout:
    day_task_counts = (
        emails.withColumn("task", F.spark_partition_id())
        .groupBy("load_date", "task")
        .count()
    )
    per_day = day_task_counts.rollup("load_date").agg(
        F.sum("count"), F.approx_count_distinct("task"), F.count("*")
    )
    stats_by_day = {day: stats for day, *stats in per_day.collect()}
    _, n_tasks, n_day_task_pairs = stats_by_day.pop(None, (0, 0, 0))
    return _SourceLayout(
        {day: size for day, (size, *_) in stats_by_day.items()},
        n_tasks,
        n_day_task_pairs,
    )


def _repartition_by_day(emails: DataFrame, layout: _SourceLayout) -> DataFrame:
    """Repartition the emails to use the available cores while each task writes only a few date partitions.

    The shuffle is skipped if the source is already clustered by load date across enough tasks. Otherwise a small
    day goes to one task, and a large day is salted into multiple buckets.
    """
    cores = emails.sparkSession.sparkContext.defaultParallelism
    day_sizes = layout.day_sizes
    if layout.n_tasks > cores // 2 and layout.n_pieces <= 2 * (
        layout.n_tasks + len(day_sizes)
    ):
        return emails
    total_rows = sum(day_sizes.values())
    n_tasks = max(cores, total_rows // _ROWS_PER_TASK)
    buckets_per_day = [
        math.ceil(_SLICES_PER_TASK * n_tasks * size / total_rows)
        for size in day_sizes.values()
    ]
    n_buckets = F.map_from_arrays(
        _date_array_literal(day_sizes), F.lit(buckets_per_day)
    )[F.col("load_date")]
    return emails.repartition(
        n_tasks, "load_date", F.pmod(F.xxhash64("row_id"), n_buckets)
    )


def _date_array_literal(days: Collection[date]) -> Column:
    return F.array_remove(F.split(F.lit(" ".join(map(str, days))), " "), "").cast(
        "array<date>"
    )
