"""Streaming jobs over live scoring requests. Each class starts one query and reads its stored output.

The caller loads the model once and passes it to ``start``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions.times import explode_date_range, hour_of
from mailscope.models.scorer import Scorer
from mailscope.serving.verdicts import (
    ANSWER_SCHEMA,
    is_phishing,
    score_requests,
    to_answers,
)
from mailscope.sources.scratch import materialize
from mailscope.sources.stored import AppendLog, DailyLog, KeyedTable
from mailscope.streaming import runner
from mailscope.streaming.sink import ParquetFolderSink

MAX_DELAY = timedelta(hours=24)
BURST_GAP = timedelta(minutes=10)
MIN_BURST_REQUESTS = 3

_RUN_SCHEMA = (
    "caller_id long, first_sent timestamp_ntz, last_sent timestamp_ntz, n_requests long"
)


class ScoringStream:
    """Stateless scoring service that emits a verdict or an error for every delivered request.

    A plain Parquet read of ``<output>/answers`` returns each response exactly once, whether the model is broadcast or
    joined, even if the model is replaced between restarts.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._answers = ParquetFolderSink(spark, f"{output}/answers", ANSWER_SCHEMA)

    def start(
        self, requests: DataFrame, scorer: Scorer, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of ``request_id, payload``."""

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._answers.add(to_answers(score_requests(batch_df, scorer)), batch_id)

        payloads = requests.select("request_id", "payload")
        return runner.start(
            payloads.writeStream.foreachBatch(score_batch), self.output, every
        )

    def read(self) -> DataFrame:
        """Return ``request_id, label, confidence, is_phishing, error`` for every delivery processed so far."""
        return self._answers.read()


class VerdictWindowsStream:
    """Counts verdicts and rejections in hourly event-time windows on ``sent_at``.

    Lateness is determined from a request's ``sent_at`` and ``logged_at`` rather than a watermark, so the
    counts do not depend on processing order.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_delay: timedelta = MAX_DELAY
    ) -> None:
        self.output = output
        self.max_delay = max_delay
        self._hours = KeyedTable(spark, f"{output}/hourly_counts", "window_start")
        self._set_aside = AppendLog(spark, f"{output}/set_aside_requests")

    def start(
        self, requests: DataFrame, scorer: Scorer, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of requests."""
        return runner.start_deduplicated_stream(
            requests,
            ["request_id"],
            self._assess,
            scorer,
            self._count,
            self.output,
            every,
        )

    def read(self) -> DataFrame:
        """Return ``window_start, n_requests, n_phishing, n_safe, n_rejected``, including open windows."""
        return self._hours.read()

    def set_aside(self) -> DataFrame:
        """Return the requests excluded from the counts, with the ``reason``."""
        return self._set_aside.read()

    def _assess(self, requests: DataFrame, scorer: Scorer) -> DataFrame:
        sent_at = F.col("sent_at")
        reason = F.when(sent_at.isNull(), "no sent_at").when(
            F.col("logged_at") > sent_at + self.max_delay, "late"
        )
        exclusion = F.when(reason.isNotNull(), F.struct("*", reason.alias("reason")))
        return score_requests(
            requests.select(
                "request_id", sent_at, "payload", exclusion.alias("set_aside")
            ),
            scorer,
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        is_included = F.col("set_aside").isNull()
        self._set_aside.append(
            batch_df.filter(~is_included).select("set_aside.*"), batch_id
        )
        hourly_counts = (
            batch_df.filter(is_included)
            .groupBy(hour_of(F.col("sent_at")).alias("window_start"))
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(is_phishing()).alias("n_phishing"),
                F.count_if(~is_phishing()).alias("n_safe"),
                F.count("error").alias("n_rejected"),
            )
        )
        self._hours.add(hourly_counts, batch_id)


class PhishingBurstsStream:
    """Detects bursts by sessionizing each caller's phishing requests into runs separated by an inactivity gap.

    Short runs are also stored, since a late request may extend one or merge two. A batch reads only the date
    partitions around its requests, writes only changed runs, and tombstones absorbed runs with ``n_requests = 0``.

    Requests are pre-aggregated into tumbling windows of length ``gap``, and only those aggregates are sorted:
    a caller has at most one row per window, regardless of its request volume.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap: timedelta = BURST_GAP
    ) -> None:
        self.output = output
        self.gap = gap
        self._runs = KeyedTable(spark, f"{output}/runs", "caller_id", "first_sent")
        self._versions = DailyLog(spark, f"{output}/runs_by_day", _RUN_SCHEMA)

    def start(
        self, requests: DataFrame, scorer: Scorer, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of requests."""
        valid_requests = requests.dropna(subset=["caller_id", "sent_at"]).drop(
            "logged_at"
        )
        return runner.start_deduplicated_stream(
            valid_requests,
            ["request_id"],
            _get_flagged_requests,
            scorer,
            self._extend,
            self.output,
            every,
        )

    def read(self, min_requests: int = MIN_BURST_REQUESTS) -> DataFrame:
        """Return ``caller_id, first_sent, last_sent, n_requests`` for every burst, including open ones."""
        return self._runs.read().filter(F.col("n_requests") >= min_requests)

    def _extend(self, flagged: DataFrame, batch_id: int) -> None:
        stored = self._stored_near(flagged, batch_id)
        runs = self._joined(self._slots(flagged).unionByName(stored))
        tombstones = stored.withColumn("n_requests", F.lit(0))
        changed = materialize(
            _merge_runs(F.col("first_sent"), runs.unionByName(tombstones)).subtract(
                stored
            ),
            "runs",
        )
        self._versions.append(
            changed,
            explode_date_range(F.col("first_sent"), F.col("last_sent")),
            batch_id,
        )
        self._runs.upsert(changed, batch_id)

    def _stored_near(self, flagged: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored runs of the batch's callers on dates within ``gap`` of its requests.

        Runs only grow, so a run's latest version is in every date partition that holds an earlier version.
        """
        days = flagged.select(
            explode_date_range(F.col("sent_at") - self.gap, F.col("sent_at") + self.gap)
        )
        versions = self._versions.read(
            days, flagged.select("caller_id"), batch_id
        ).groupBy("caller_id", "first_sent")
        runs = versions.agg(
            *(
                F.max_by(name, "batch_id").alias(name)
                for name in ("last_sent", "n_requests")
            )
        )
        return runs.filter(F.col("n_requests") > 0)

    def _slots(self, flagged: DataFrame) -> DataFrame:
        time_window = F.window(
            "sent_at", f"{self.gap // timedelta(microseconds=1)} microseconds"
        )
        run_columns = {
            "first_sent": F.col("sent_at"),
            "last_sent": F.col("sent_at"),
            "n_requests": F.lit(1),
        }
        return _merge_runs(time_window, flagged.withColumns(run_columns))

    def _joined(self, runs: DataFrame) -> DataFrame:
        caller_window = Window.partitionBy("caller_id").orderBy("first_sent")
        merge_cutoff = (
            F.max("last_sent").over(
                caller_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + self.gap
        )
        with_boundaries = runs.withColumn("is_new", F.col("first_sent") > merge_cutoff)
        return _merge_runs(F.count_if("is_new").over(caller_window), with_boundaries)


def _get_flagged_requests(requests: DataFrame, scorer: Scorer) -> DataFrame:
    return (
        score_requests(requests, scorer)
        .filter(is_phishing())
        .select("request_id", "caller_id", "sent_at")
    )


def _merge_runs(run_key: Column, partial_runs: DataFrame) -> DataFrame:
    return (
        partial_runs.withColumn("run", run_key)
        .groupBy("caller_id", "run")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("n_requests").alias("n_requests"),
        )
        .drop("run")
    )
