"""Score messages with linear text models.

A model assigns each term an ``idf`` and a ``weight``. A term's feature value is its count in the message
times its idf, and the feature vector is optionally L2-normalized. The score, which is the log-odds of
phishing, is the intercept plus the dot product of features and weights. Logistic regression on
TF-IDF and naive Bayes on counts both have this form.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.text import split_words
from mailscope.models import kernels
from mailscope.models.vectorizer import collect_if_small
from mailscope.operators.skew import salted_lookup
from mailscope.sources.scratch import materialize

BROADCAST_TERMS_SETTING = "spark.mailscope.maxBroadcastTerms"
_DEFAULT_MAX_BROADCAST_TERMS = 2_000_000

_FEATURES_TYPE = "array<struct<term: string, n: long, feature: double, weight: double>>"


@dataclass(frozen=True)
class Model:
    """A linear model's intercept and metadata. Its terms are stored separately."""

    model_id: int
    intercept: float
    unit_length: bool = True
    released_at: datetime | None = None


class Scorer:
    """Scores cleaned messages with one or more models.

    Vocabularies within the size limits are broadcast once, so scoring needs no shuffle. Larger ones
    remain a DataFrame and are joined to the messages' words. Both strategies produce the same scores.
    """

    def __init__(self, models: Sequence[Model], terms: DataFrame) -> None:
        """``terms`` has the columns ``model_id, term, idf, weight``."""
        self.models = {model.model_id: model for model in models}
        model_terms = terms.filter(F.col("model_id").isin(*self.models))
        self.terms = model_terms.select(
            F.col("model_id").cast("long"), "term", "idf", "weight"
        )
        self._vocabularies = self._broadcast_if_small()

    @property
    def is_broadcast(self) -> bool:
        """Whether the terms were broadcast. If not, a stream can only be scored per micro-batch."""
        return self._vocabularies is not None

    @property
    def model_id(self) -> int:
        """The id of the last model, which is the current release when loaded from a model directory."""
        return list(self.models)[-1]

    def score(self, messages: DataFrame, model_id: Column | None = None) -> DataFrame:
        """Add ``model_id`` and ``score`` to rows with a cleaned ``text``.

        Every model scores every message, unless the ``model_id`` column selects one per message. Where
        that column is null, the score is null.
        """
        model_ids = F.lit(list(self.models)) if model_id is None else F.array(model_id)
        with_model_ids = messages.withColumn("model_id", model_ids.cast("array<long>"))
        with_sums = (
            self._sums_in_memory(with_model_ids)
            if self.is_broadcast
            else self._sums_by_join(with_model_ids)
        )
        intercept = lookup_by_model_id(
            {model.model_id: model.intercept for model in self.models.values()}
        )
        return with_sums.select(
            *messages.columns, "model_id", (intercept + F.col("_sum")).alias("score")
        )

    def vectorize(self, messages: DataFrame) -> DataFrame:
        """Add ``features``, an array of ``(term, n, feature, weight)``, and ``score``. Requires exactly one model."""
        (model,) = self.models.values()
        if self.is_broadcast:
            vocabularies = self._vocabularies
            model_id = model.model_id

            @F.arrow_udf(_FEATURES_TYPE)
            def extract_features(texts: pa.Array) -> pa.Array:
                return kernels.feature_lists(texts, *vocabularies.value[model_id])

            vectorized = messages.withColumn("features", extract_features("text"))
        else:
            vectorized = self._features_by_join(
                messages.withColumn("model_id", F.lit(model.model_id).cast("long"))
            )
        return vectorized.select(
            *messages.columns,
            "features",
            (model.intercept + _weighted_sum()).alias("score"),
        )

    def _broadcast_if_small(self) -> Broadcast | None:
        spark = self.terms.sparkSession
        collected = collect_if_small(self.terms, get_broadcast_limit(spark))
        if collected is None:
            return None
        terms = kernels.as_batch(collected)
        return spark.sparkContext.broadcast(
            {
                model_id: (
                    terms.filter(pc.equal(terms["model_id"], model_id)),
                    model.unit_length,
                )
                for model_id, model in self.models.items()
            }
        )

    def _sums_in_memory(self, messages: DataFrame) -> DataFrame:
        vocabularies = self._vocabularies

        @F.arrow_udf("array<double>")
        def compute_weighted_sums(texts: pa.Array, model_ids: pa.Array) -> pa.Array:
            return kernels.weighted_sums(texts, model_ids, vocabularies.value)

        with_sums = messages.withColumn(
            "_sum", compute_weighted_sums("text", "model_id")
        )
        return with_sums.select(
            *messages.drop("model_id").columns,
            F.inline(F.arrays_zip("model_id", "_sum")),
        )

    def _sums_by_join(self, messages: DataFrame) -> DataFrame:
        vectorized = self._features_by_join(
            messages.withColumn("model_id", F.explode("model_id"))
        )
        return vectorized.withColumn("_sum", _weighted_sum())

    def _features_by_join(self, messages: DataFrame) -> DataFrame:
        keyed_messages = materialize(
            messages.withColumn("_message", F.monotonically_increasing_id()), "messages"
        )
        term_counts = (
            keyed_messages.select(
                "_message",
                "model_id",
                F.explode(split_words(F.col("text"))).alias("term"),
            )
            .groupBy("_message", "model_id", "term")
            .agg(F.count("*").alias("n"))
        )
        entry = F.struct(
            "term", "n", (F.col("n") * F.col("idf")).alias("feature"), "weight"
        )
        message_features = (
            salted_lookup(
                term_counts, self.terms, ["model_id", "term"], salt_by="_message"
            )
            .groupBy("_message")
            .agg(F.sort_array(F.collect_list(entry)).alias("features"))
        )
        l2_norm = F.sqrt(
            F.aggregate(
                "features",
                F.lit(0.0),
                lambda acc, term: acc + term.feature * term.feature,
            )
        )
        use_l2_norm = F.col("model_id").isin(
            [model.model_id for model in self.models.values() if model.unit_length]
        )
        divisor = F.when(
            use_l2_norm & (F.col("_length") > 0), F.col("_length")
        ).otherwise(1.0)
        normalized = F.transform(
            "features", lambda term: term.withField("feature", term.feature / divisor)
        )
        return (
            keyed_messages.join(message_features, "_message", "left")
            .withColumn("_length", l2_norm)
            .withColumn("features", F.coalesce(normalized, F.array()))
        )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of terms whose weights may be broadcast."""
    return int(
        spark.conf.get(BROADCAST_TERMS_SETTING, str(_DEFAULT_MAX_BROADCAST_TERMS))
    )


def lookup_by_model_id(values: dict[int, float]) -> Column:
    """Return a column that looks up each row's ``model_id`` in ``values``."""
    model_ids = F.lit(list(values)).cast("array<long>")
    return F.map_from_arrays(model_ids, F.lit(list(values.values())))[F.col("model_id")]


def _weighted_sum() -> Column:
    return F.aggregate(
        "features", F.lit(0.0), lambda acc, term: acc + term.feature * term.weight
    )
