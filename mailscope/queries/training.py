"""Queries for training and evaluating new classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.models import evaluation, vectorizer
from mailscope.models.examples import as_examples
from mailscope.plans import retraining, training
from mailscope.queries import _inputs
from mailscope.sources.exports import write_table
from mailscope.sources.tables import read_table, table_path


def fit_vectorizer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary with its inverse document frequencies."""
    terms = vectorizer.fit_vectorizer(as_examples(_inputs.emails(spark, data_dir)))
    return write_table(
        terms, _inputs.resolve_output_folder(spark, output), "vectorizer"
    )


def fit_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the baseline classifier, multinomial naive Bayes on word counts."""
    terms = training.train_baseline(
        _inputs.emails(spark, data_dir), _inputs.resolve_output_folder(spark, output)
    )
    return terms.select(
        "term",
        "n_safe",
        "n_phishing",
        "log_p_safe",
        "log_p_phishing",
        "log_prior_safe",
        "log_prior_phishing",
    )


def train_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: export training data, train, save and reload the model, then score requests."""
    emails_path = table_path(data_dir, "emails")
    requests_path = table_path(data_dir, "predict_requests")
    return training.train_and_score(
        spark, emails_path, requests_path, _inputs.resolve_output_folder(spark, output)
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline classifier with five-fold cross-validation."""
    return evaluation.cross_validate(as_examples(_inputs.emails(spark, data_dir)))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline classifier on each month, training on all previous months."""
    return evaluation.monthly_backtest(as_examples(_inputs.emails(spark, data_dir)))


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a regularized logistic regression model, then score the held-out emails."""
    predictions = training.train_logistic(
        _inputs.emails(spark, data_dir), _inputs.resolve_output_folder(spark, output)
    )
    return predictions.drop("predicted")


def retrain_and_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on reviewed emails and feedback, and release the model if it performs better on recent requests."""
    reviews = read_table(spark, data_dir, "label_reviews", spread=False)
    feedback = read_table(spark, data_dir, "request_feedback", spread=False)
    emails = retraining.reviewed_emails(_inputs.emails(spark, data_dir), reviews)
    requests = retraining.labelled_requests(_inputs.requests(spark, data_dir), feedback)
    return retraining.run(
        emails, requests, data_dir, _inputs.resolve_output_folder(spark, output)
    )


def hashed_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a classifier using feature hashing instead of a vocabulary, then score the held-out emails."""
    return training.train_hashed(
        _inputs.emails(spark, data_dir), _inputs.resolve_output_folder(spark, output)
    )


def select_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare classifier families, save the best model, then score the held-out emails."""
    predictions = training.train_best(
        _inputs.emails(spark, data_dir), _inputs.resolve_output_folder(spark, output)
    )
    return predictions.select("row_id", "label", "family", "p_phishing", "predicted")


def self_train_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Adapt the baseline classifier to the requests by self-training on soft pseudo-labels."""
    emails = _inputs.emails(spark, data_dir)
    requests = _inputs.requests(spark, data_dir)
    return training.adapt_to_requests(
        emails, requests, _inputs.resolve_output_folder(spark, output)
    )
