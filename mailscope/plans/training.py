"""Training jobs. Each saves a model under ``<output>/model`` for the scoring jobs to load.

Naive Bayes and logistic regression add a release to that model folder. Each MLlib pipeline needs a
new output folder. No job overwrites a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.numeric import confidence, probability
from mailscope.models import logistic, mllib, naive_bayes
from mailscope.models.examples import as_examples, as_messages, split_train_holdout
from mailscope.models.store import load_current
from mailscope.operators.corpus import clean_emails
from mailscope.plans.scoring import ANSWERS, read_current_answers, write_answers
from mailscope.serving import verdicts
from mailscope.serving.requests import distinct_messages
from mailscope.sources.exports import (
    TRAINING_FILE,
    read_training_csv,
    write_table,
    write_training_csv,
)
from mailscope.sources.runs import list_files, new_run
from mailscope.sources.scratch import materialize
from mailscope.sources.tables import SCHEMAS, read_parquet, read_requests


def model_dir(output: str) -> str:
    """Return the path where a training job saves its model."""
    return f"{output}/model"


def train_baseline(emails: DataFrame, output: str) -> DataFrame:
    """Fit naive Bayes on all raw emails, and return the saved model terms."""
    return naive_bayes.fit(as_messages(emails)).save(model_dir(output))


def train_and_score(
    spark: SparkSession, emails_path: str, requests_path: str, output: str
) -> DataFrame:
    """Export the training table, train on that export, then score each request with the reloaded model.

    The export and the responses are published together. A rerun on the same input files reuses completed outputs.
    """
    inputs = list_files(spark, emails_path, requests_path)
    with new_run(
        spark, output, "train and score", [TRAINING_FILE, ANSWERS], inputs
    ) as job_run:
        corpus = clean_emails(read_parquet(spark, emails_path, SCHEMAS["emails"]))
        export_path = job_run.write(write_training_csv, corpus, TRAINING_FILE)
        if not job_run.has(ANSWERS):
            naive_bayes.fit(read_training_csv(spark, export_path)).save(
                model_dir(output)
            )
            requests = read_requests(spark, requests_path)
            scorer = load_current(spark, model_dir(output))
            write_answers(
                verdicts.deduplicate_requests(
                    verdicts.score_requests(requests, scorer)
                ),
                job_run,
            )
    return read_current_answers(spark, output)


def train_logistic(emails: DataFrame, output: str) -> DataFrame:
    """Fit logistic regression, and return the saved model's predictions on the holdout set."""
    training, holdout = split_train_holdout(as_examples(emails))
    logistic.fit(training).save(model_dir(output))
    return _predictions(
        load_current(emails.sparkSession, model_dir(output)).score(holdout)
    )


def train_hashed(emails: DataFrame, output: str) -> DataFrame:
    """Fit the feature-hashing classifier, and return its predictions on the holdout set."""
    training, holdout = split_train_holdout(as_examples(emails))
    model = mllib.fit_hashed(training)
    model.save(model_dir(output))
    return _predictions(mllib.PipelineScorer(model).score(holdout))


def train_best(emails: DataFrame, output: str) -> DataFrame:
    """Select and save the best of several classifiers, and return its predictions on the holdout set.

    Each candidate's hyperparameters and validation accuracy are written to ``<output>/candidates``.
    """
    training, holdout = split_train_holdout(as_examples(emails))
    best_candidate, model, results = mllib.select_classifier(training)
    write_table(results, output, "candidates")
    model.save(model_dir(output))
    return _predictions(mllib.PipelineScorer(model).score(holdout)).withColumn(
        "family", F.lit(best_candidate.family)
    )


def adapt_to_requests(emails: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Self-train the baseline on the accepted requests, and return its final verdicts on them."""
    baseline = naive_bayes.fit(as_messages(emails))
    unlabelled = materialize(
        distinct_messages(requests).select("request_id", "text"), "messages"
    )
    adapted = naive_bayes.self_train(baseline, unlabelled)
    adapted.save(model_dir(output))
    baseline_verdicts = baseline.scorer.score(unlabelled).select(
        "request_id", "text", verdicts.is_phishing().alias("was_phishing")
    )
    return adapted.scorer.score(baseline_verdicts).select(
        "request_id",
        verdicts.is_phishing().alias("is_phishing"),
        confidence(F.col("score")).alias("confidence"),
        (verdicts.is_phishing() != F.col("was_phishing")).alias("changed"),
    )


def _predictions(scored: DataFrame) -> DataFrame:
    p_phishing = probability(F.col("score"))
    return scored.select(
        "row_id",
        "label",
        p_phishing.alias("p_phishing"),
        (p_phishing > 0.5).cast("int").alias("predicted"),
    )
