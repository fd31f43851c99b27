"""Track the scoring service's accuracy by joining its predictions with later feedback."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions.labels import CLASSES
from mailscope.functions.times import day_of, explode_date_range
from mailscope.models.evaluation import accuracy, confusion_counts
from mailscope.models.scorer import Scorer
from mailscope.operators.corpus import filter_by_class, with_class_label
from mailscope.operators.skew import salted_lookup
from mailscope.serving.verdicts import is_phishing, score_requests
from mailscope.sources.stored import DailyLog, KeyedTable
from mailscope.streaming import runner

FEEDBACK_PERIOD = timedelta(days=7)

_EVENT_SCHEMA = "request_id long, logged_at timestamp_ntz, flagged boolean, feedback_id long, given_at timestamp_ntz, label long"


class FeedbackAccuracyStream:
    """Joins predictions with feedback, regardless of arrival order, and maintains a daily confusion matrix.

    Both sides are appended to a compact event log, and a match is counted in the batch where its second event
    arrives. A batch reads only the date partitions that could contain a match for one of its rows. A
    stream-stream join would send all feedback for a request to one task; this batch join is salted to avoid that skew.
    """

    def __init__(
        self, spark: SparkSession, output: str, period: timedelta = FEEDBACK_PERIOD
    ) -> None:
        self.output = output
        self.period = period
        self._events = DailyLog(spark, f"{output}/events", _EVENT_SCHEMA)
        self._days = KeyedTable(spark, f"{output}/daily_counts", "log_date")

    def start(
        self,
        requests: DataFrame,
        feedback: DataFrame,
        scorer: Scorer,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of requests and a stream of feedback."""
        valid_df = filter_by_class(
            with_class_label(
                feedback.dropna(subset=["request_id", "given_at", "label"])
            ),
            *CLASSES,
        )
        combined = requests.select("request_id", "logged_at", "payload").unionByName(
            valid_df, allowMissingColumns=True
        )
        return runner.start_deduplicated_stream(
            combined,
            ["request_id", "feedback_id"],
            _to_events,
            scorer,
            self._count,
            self.output,
            every,
        )

    def read(self) -> DataFrame:
        """Return ``log_date, tp, fp, fn, tn, accuracy`` for each day whose requests received feedback."""
        return self._days.read().select("*", accuracy())

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        logged_at = F.col("logged_at")
        given_at = F.col("given_at")
        is_new = F.col("batch_id").isNull()
        bounds = F.coalesce(logged_at, given_at - self.period), F.coalesce(
            given_at, logged_at + self.period
        )
        history = self._events.read(
            batch_df.select(explode_date_range(*bounds)),
            batch_df.select("request_id"),
            batch_id,
        )
        events = history.unionByName(batch_df, allowMissingColumns=True)
        predictions = events.filter(logged_at.isNotNull()).select(
            "request_id", logged_at, "flagged", is_new.alias("new")
        )
        feedback = events.filter(given_at.isNotNull()).drop("logged_at", "flagged")
        new_matches = (
            salted_lookup(feedback, predictions, ["request_id"], salt_by="feedback_id")
            .filter(
                (F.col("new") | is_new)
                & given_at.between(logged_at, logged_at + self.period)
            )
            .groupBy(day_of(logged_at).alias("log_date"))
            .agg(*confusion_counts(F.col("flagged")))
        )
        self._events.append(batch_df, day_of(F.coalesce(logged_at, given_at)), batch_id)
        self._days.add(new_matches, batch_id)


def _to_events(arrivals: DataFrame, scorer: Scorer) -> DataFrame:
    """Replace each payload with its ``flagged`` prediction. Drop rejected requests and pass feedback through."""
    is_event = F.col("error").isNull() | F.col("feedback_id").isNotNull()
    return (
        score_requests(arrivals, scorer)
        .filter(is_event)
        .withColumn("flagged", is_phishing())
        .drop("score", "error")
    )
