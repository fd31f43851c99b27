"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output`` processes only the files that arrived since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.models.store import load_current
from mailscope.queries._inputs import resolve_output_folder
from mailscope.sources.tables import stream_table
from mailscope.streaming.emails import (
    ClassDistributionStream,
    ModelUpdateStream,
    TopWordsStream,
    TrainingTableStream,
)
from mailscope.streaming.feedback import FeedbackAccuracyStream
from mailscope.streaming.requests import (
    PhishingBurstsStream,
    ScoringStream,
    VerdictWindowsStream,
)
from mailscope.streaming.uploads import DatasetFoldersStream


def stream_prepare_emails(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean emails as they arrive and append them to the training table."""
    job = TrainingTableStream(spark, resolve_output_folder(spark, output))
    job.start(stream_table(spark, data_dir, "emails")).awaitTermination()
    return job.read()


def stream_class_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update class counts, shares and mean lengths as emails arrive."""
    job = ClassDistributionStream(spark, resolve_output_folder(spark, output))
    job.start(stream_table(spark, data_dir, "emails")).awaitTermination()
    return job.read()


def stream_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the 20 most frequent phishing words as emails arrive."""
    job = TopWordsStream(spark, resolve_output_folder(spark, output))
    job.start(stream_table(spark, data_dir, "emails")).awaitTermination()
    return job.read()


def stream_model_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally train the baseline classifier as emails arrive."""
    job = ModelUpdateStream(spark, resolve_output_folder(spark, output))
    job.start(stream_table(spark, data_dir, "emails")).awaitTermination()
    return job.read().select(
        "term", "n_emails", "n_safe", "n_phishing", "log_p_safe", "log_p_phishing"
    )


def stream_dataset_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each folder's training rows as its files are uploaded."""
    job = DatasetFoldersStream(spark, resolve_output_folder(spark, output))
    job.start(
        stream_table(spark, data_dir, "dataset_files", spread=False)
    ).awaitTermination()
    return job.read()


def score_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming requests, emitting a verdict or an error for each."""
    job = ScoringStream(spark, resolve_output_folder(spark, output))
    job.start(
        stream_table(spark, data_dir, "predict_requests"), load_current(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_verdict_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count verdicts and rejections in hourly event-time windows, handling late requests separately."""
    job = VerdictWindowsStream(spark, resolve_output_folder(spark, output))
    job.start(
        stream_table(spark, data_dir, "predict_requests"), load_current(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_phishing_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of phishing verdicts per caller."""
    job = PhishingBurstsStream(spark, resolve_output_folder(spark, output))
    job.start(
        stream_table(spark, data_dir, "predict_requests"), load_current(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_feedback_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join verdicts with subsequent feedback and track daily accuracy."""
    job = FeedbackAccuracyStream(spark, resolve_output_folder(spark, output))
    requests = stream_table(spark, data_dir, "predict_requests")
    feedback = stream_table(spark, data_dir, "request_feedback", spread=False)
    job.start(requests, feedback, load_current(spark, data_dir)).awaitTermination()
    return job.read()
