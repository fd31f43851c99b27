"""Queries for scoring requests with saved models and monitoring model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.numeric import (
    predicted_class,
    probability,
    reported_confidence,
)
from mailscope.models import calibration, evaluation
from mailscope.models.examples import as_examples, as_messages
from mailscope.models.store import load_all, load_current
from mailscope.plans import scoring
from mailscope.queries import _inputs
from mailscope.serving import monitoring, verdicts
from mailscope.serving.requests import validate
from mailscope.sources.tables import table_path


def scan_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each delivered request, or null if its payload is invalid."""
    return validate(_inputs.requests(spark, data_dir)).select(
        "request_id", "email_text"
    )


def validate_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid and empty requests, and return every request with its text and error."""
    requests_path = table_path(data_dir, "predict_requests")
    return scoring.quarantine_invalid_requests(
        spark, requests_path, _inputs.resolve_output_folder(spark, output)
    )


def vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse features for each accepted request using the current model."""
    return verdicts.request_features(
        _inputs.requests(spark, data_dir), load_current(spark, data_dir)
    )


def score_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the scoring job and return a verdict or an error for each delivered request."""
    requests_path = table_path(data_dir, "predict_requests")
    return scoring.run(
        spark,
        requests_path,
        model_dir=data_dir,
        output=_inputs.resolve_output_folder(spark, output),
    )


def predict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's predicted class and confidence for each email."""
    score = F.col("score")
    return _scored_emails(spark, data_dir).select(
        "row_id",
        "model_id",
        probability(score).alias("p_phishing"),
        predicted_class(score).alias("predicted"),
        reported_confidence(score).alias("confidence"),
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's predicted class for each email."""
    return predict_confidence(spark, data_dir).select("row_id", "predicted")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored email with the saved model and return its verdict and true class."""
    scored_emails = _scored_emails(spark, data_dir).withColumnRenamed(
        "label", "true_class"
    )
    return verdicts.with_verdict(scored_emails).select(
        "row_id", "true_class", "label", "confidence", "is_phishing"
    )


def explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three words that contribute most to each flagged request's phishing score."""
    return verdicts.explain_verdicts(
        _inputs.requests(spark, data_dir), load_current(spark, data_dir)
    )


def replay_served_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce each historical request's verdict using the model that was active when it arrived."""
    return verdicts.replay_served(
        _inputs.requests(spark, data_dir), load_all(spark, data_dir)
    )


def rescore_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the served verdicts, then rescore with the current model and upsert new or changed verdicts."""
    requests = _inputs.requests(spark, data_dir)
    table = scoring.VerdictTable(
        spark, f"{_inputs.resolve_output_folder(spark, output)}/verdicts"
    )
    table.store_served(requests, load_all(spark, data_dir))
    table.rescore(requests, load_current(spark, data_dir))
    return table.read()


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the verdicts that differ between each previous model and the current model."""
    return monitoring.compare_with_current(
        _inputs.requests(spark, data_dir), load_all(spark, data_dir)
    )


def caller_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, rejected requests and verdicts per caller."""
    return monitoring.caller_report(_scored_requests(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily confidence quantiles for phishing and safe verdicts, including the low-confidence tail."""
    return monitoring.confidence_quantiles(_scored_requests(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's daily out-of-vocabulary rate, which indicates when to retrain."""
    return monitoring.vocabulary_coverage(
        _inputs.requests(spark, data_dir), load_current(spark, data_dir).terms
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in request scores, using the labelled emails as the baseline."""
    scorer = load_current(spark, data_dir)
    scored_requests = verdicts.score_requests(_inputs.requests(spark, data_dir), scorer)
    return monitoring.score_drift(
        scored_requests, scorer.score(as_messages(_inputs.emails(spark, data_dir)))
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and AUC of each saved model on the labelled emails."""
    return evaluation.evaluate(
        as_examples(_inputs.emails(spark, data_dir)), load_all(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trade-off between true and false positives across decision thresholds."""
    return evaluation.threshold_sweep(_scored_examples(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported confidence with observed accuracy."""
    return evaluation.confidence_calibration(_scored_examples(spark, data_dir))


def recalibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a confidence calibration for each saved model on the labelled emails."""
    return calibration.recalibrate(
        as_examples(_inputs.emails(spark, data_dir)), load_all(spark, data_dir)
    )


def cleaner_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the training and scoring text cleaners differ, and how often that changes the verdict."""
    return evaluation.cleaner_mismatch(
        _inputs.emails(spark, data_dir), load_current(spark, data_dir)
    )


def _scored_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current(spark, data_dir).score(
        as_messages(_inputs.emails(spark, data_dir))
    )


def _scored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_current(spark, data_dir).score(
        as_examples(_inputs.emails(spark, data_dir))
    )


def _scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.score_requests(
        _inputs.requests(spark, data_dir), load_current(spark, data_dir)
    )
