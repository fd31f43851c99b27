"""Score requests, build their responses and explain the verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.numeric import reported_confidence
from mailscope.functions.text import clean_scoring_text, is_blank
from mailscope.models.scorer import Scorer
from mailscope.models.store import active_model_id_at
from mailscope.serving.requests import (
    EMPTY_TEXT,
    filter_accepted,
    distinct_messages,
    to_messages,
)

ANSWER_SCHEMA = "request_id long, label string, confidence double, is_phishing boolean, error string"


def is_phishing() -> Column:
    """Return whether a scored row is classified as phishing, or null if it has no score."""
    return F.col("score") > 0


def with_verdict(scored: DataFrame) -> DataFrame:
    """Add ``label``, ``confidence`` and ``is_phishing`` to scored rows."""
    return scored.withColumns(
        {
            "label": F.when(is_phishing(), "phishing").when(~is_phishing(), "safe"),
            "confidence": reported_confidence(F.col("score")),
            "is_phishing": is_phishing(),
        }
    )


def score_requests(requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Replace each payload with either a ``score`` or an ``error``."""
    return _score_or_error(to_messages(requests), scorer)


def score_texts(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Replace each raw ``email_text`` with a ``score`` or an ``error``, as for a request. Null is treated as empty."""
    raw_text = F.coalesce("email_text", F.lit(""))
    validated = messages.withColumns(
        {
            "error": F.when(is_blank(raw_text), EMPTY_TEXT),
            "text": clean_scoring_text(raw_text),
        }
    )
    return _score_or_error(validated.drop("email_text"), scorer)


def deduplicate_requests(scored: DataFrame) -> DataFrame:
    """Deduplicate scored requests by ``request_id``.

    Deduplicating after scoring shuffles only a few numbers per request and no text. Partial aggregation
    removes duplicates within each task first, so even large numbers of them are cheap.
    """
    return scored.dropDuplicates(["request_id"])


def to_answers(scored: DataFrame) -> DataFrame:
    """Build the response for each scored request."""
    return with_verdict(scored).select(
        "request_id", "label", "confidence", "is_phishing", "error"
    )


def model_verdicts(
    requests: DataFrame, scorer: Scorer, model_id: Column | None = None
) -> DataFrame:
    """Return one verdict per accepted request, with the ID of the model that produced it."""
    scored = deduplicate_requests(
        scorer.score(filter_accepted(to_messages(requests)), model_id).drop("text")
    )
    return with_verdict(scored).select(
        "request_id", "model_id", "is_phishing", "confidence"
    )


def replay_served(requests: DataFrame, releases: Scorer) -> DataFrame:
    """Recompute each accepted request's verdict with the model that was active when it was logged."""
    return model_verdicts(
        requests,
        releases,
        active_model_id_at(F.col("logged_at"), releases.models.values()),
    )


def request_features(requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per accepted request and in-vocabulary term, with its count and feature value."""
    # inline_outer keeps Spark from computing the features a second time to filter out empty arrays.
    features = scorer.vectorize(distinct_messages(requests)).select(
        "request_id", F.inline_outer("features")
    )
    return features.filter(F.col("term").isNotNull()).drop("weight")


def explain_verdicts(requests: DataFrame, scorer: Scorer, n: int = 3) -> DataFrame:
    """Return the ``n`` terms with the largest positive contribution for each request flagged as phishing."""

    def to_sort_key(entry: Column) -> Column:
        return F.struct(
            (-entry.feature * entry.weight).alias("negated"), entry.term.alias("term")
        )

    positive_terms = F.filter(
        F.transform("features", to_sort_key), lambda reason: reason.negated < 0
    )
    reasons = F.when(is_phishing(), F.slice(F.sort_array(positive_terms), 1, n))
    return (
        scorer.vectorize(filter_accepted(to_messages(requests)))
        .select("request_id", F.posexplode(reasons).alias("index", "reason"))
        .select(
            "request_id",
            (F.col("index") + 1).alias("rank"),
            "reason.term",
            (-F.col("reason.negated")).alias("contribution"),
        )
        .dropDuplicates(["request_id", "rank", "term"])
    )


def _score_or_error(messages: DataFrame, scorer: Scorer) -> DataFrame:
    scored = scorer.score(messages).drop("text", "model_id")
    return scored.withColumn("score", F.when(F.col("error").isNull(), F.col("score")))
