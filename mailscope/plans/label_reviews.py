"""A training table that supports merging late-arriving label corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.labels import normalize_label
from mailscope.operators.corpus import clean_emails
from mailscope.operators.skew import salted_lookup
from mailscope.session import run_concurrently
from mailscope.sources.stored import KeyedTable


class ReviewedTrainingTable:
    """Cleaned emails whose label is determined by their latest review.

    Each row stores the review applied to it, so merges are idempotent and independent of review order
    and batching. A merge writes only the rows that change.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._emails = KeyedTable(spark, f"{path}/emails", "row_id")
        self._set_aside = KeyedTable(spark, f"{path}/set_aside_reviews", "review_id")

    def store(self, emails: DataFrame) -> None:
        """Clean raw emails and insert the new ones. Existing rows keep their reviews."""
        null_review = F.lit(None).cast(
            "struct<reviewed_at: timestamp_ntz, review_id: long, label: long>"
        )
        self._emails.insert_missing(
            clean_emails(emails).select(
                "row_id", "text", "label", null_review.alias("review")
            )
        )

    def merge(self, reviews: DataFrame) -> None:
        """Apply raw reviews, quarantining those with no label or no matching email."""
        existing = self._emails.read()
        run_concurrently(
            reviews.sparkSession,
            lambda: self._emails.upsert(_label_updates(existing, reviews)),
            lambda: self._set_aside.upsert(_rejected_reviews(existing, reviews)),
        )

    def read(self) -> DataFrame:
        """Return ``row_id, text, label``, the applied ``review_id`` and whether the label ``changed``."""
        label = F.coalesce("review.label", "label")
        return self._emails.read().select(
            "row_id",
            "text",
            label.alias("label"),
            "review.review_id",
            (label != F.col("label")).alias("changed"),
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined reviews with their rejection ``reason``."""
        return self._set_aside.read()


def _label_updates(existing: DataFrame, reviews: DataFrame) -> DataFrame:
    # Structs compare field by field with nulls first, so a review with a null timestamp sorts as oldest.
    review = F.struct(
        "reviewed_at", "review_id", normalize_label(F.col("label")).alias("label")
    )
    latest_reviews = (
        reviews.filter(F.col("label").isNotNull())
        .groupBy("row_id")
        .agg(F.max(review).alias("latest"))
    )
    return (
        existing.join(latest_reviews, "row_id")
        .filter(F.col("review").isNull() | (F.col("latest") > F.col("review")))
        .select("row_id", "text", "label", F.col("latest").alias("review"))
    )


def _rejected_reviews(existing: DataFrame, reviews: DataFrame) -> DataFrame:
    known_ids = existing.select("row_id", F.lit(True).alias("is_known"))
    reason = F.when(F.col("label").isNull(), "no label").when(
        F.col("is_known").isNull(), "unknown row_id"
    )
    joined = salted_lookup(
        reviews.distinct(), known_ids, ["row_id"], salt_by="review_id", how="left"
    )
    return joined.select(*reviews.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
