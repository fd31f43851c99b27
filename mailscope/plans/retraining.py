"""Retrain the served model on corrected labels, and release the candidate only if it performs better.

Requests logged since the current release form the holdout set, as neither model can have been trained on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES, normalize_label
from mailscope.functions.numeric import logistic_loss, probability
from mailscope.models import logistic
from mailscope.models.examples import as_messages
from mailscope.models.store import copy_release, active_model_id_at, load_current
from mailscope.operators.corpus import filter_by_class
from mailscope.plans.training import model_dir
from mailscope.serving.requests import distinct_messages
from mailscope.session import create_small_dataframe
from mailscope.sources.scratch import materialize
from mailscope.sources.stored import AppendLog

_DECISION = "n_held_out long, loss_current double, loss_candidate double, converged boolean, released boolean"


def reviewed_emails(emails: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``text, label`` for safe and phishing emails, with the latest review overriding the original label."""
    reviewed = as_messages(emails).join(
        _latest_label(reviews, "row_id", "reviewed_at", "review_id"), "row_id", "left"
    )
    return filter_by_class(
        reviewed.select("text", F.coalesce("latest", "label").alias("label")), *CLASSES
    )


def labelled_requests(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return ``request_id, logged_at, text, label`` for accepted requests whose latest feedback is safe or phishing."""
    labels = _latest_label(
        feedback, "request_id", "given_at", "feedback_id"
    ).withColumnRenamed("latest", "label")
    messages = distinct_messages(requests.select("request_id", "logged_at", "payload"))
    return messages.join(filter_by_class(labels, *CLASSES), "request_id")


def run(
    emails: DataFrame,
    requests: DataFrame,
    served_model_dir: str,
    output: str,
    max_passes: int = logistic.MAX_PASSES,
) -> DataFrame:
    """Train a candidate on :func:`reviewed_emails` and the earlier :func:`labelled_requests`, and evaluate it.

    The candidate is released if it converged and its mean logistic loss on the holdout set is below that of the
    current model in ``served_model_dir``. It is always saved to ``<output>/candidate``, and both losses are logged to
    ``<output>/decisions``. The model selected for serving is written to ``<output>/model``. Returns both models'
    probabilities for each holdout request.
    """
    spark = emails.sparkSession
    requests = materialize(requests, "judged-requests")
    current = load_current(spark, served_model_dir)
    (served_model,) = current.models.values()
    is_held_out = active_model_id_at(F.col("logged_at"), [served_model]).isNotNull()
    examples = emails.unionByName(requests.filter(~is_held_out).select("text", "label"))
    candidate = logistic.fit(examples, max_passes=max_passes)
    candidate.save(f"{output}/candidate", as_candidate=True)

    scored = (
        current.score(requests.filter(is_held_out))
        .drop("model_id")
        .withColumnRenamed("score", "current_score")
    )
    scored = materialize(
        load_current(spark, f"{output}/candidate").score(scored).drop("text"),
        "held-out",
    )
    scores = F.col("current_score"), F.col("score")
    losses = (F.avg(logistic_loss(score, F.col("label"))) for score in scores)
    n_held_out, loss_current, loss_candidate = scored.agg(F.count("*"), *losses).first()
    should_release = (
        candidate.converged and n_held_out > 0 and loss_candidate < loss_current
    )

    decision = (
        n_held_out,
        loss_current,
        loss_candidate,
        candidate.converged,
        should_release,
    )
    AppendLog(spark, f"{output}/decisions").append(
        create_small_dataframe(spark, [decision], _DECISION)
    )
    if should_release:
        candidate.save(model_dir(output))
    else:
        copy_release(current, model_dir(output))
    p_current, p_candidate = map(probability, scores)
    columns = {
        "p_current": p_current,
        "p_candidate": p_candidate,
        "released": F.lit(should_release),
    }
    return scored.withColumns(columns).select("request_id", "label", *columns)


def _latest_label(
    label_events: DataFrame, key: str, timestamp_col: str, tiebreaker_col: str
) -> DataFrame:
    """Return the ``latest`` non-null label for each key, normalized. Null timestamps sort as oldest."""
    latest = F.max(F.struct(timestamp_col, tiebreaker_col, "label")).label
    return (
        label_events.filter(F.col("label").isNotNull())
        .groupBy(key)
        .agg(normalize_label(latest).alias("latest"))
    )
