"""The baseline classifier: multinomial naive Bayes on word counts, with add-one smoothing.

Fitting is a single aggregation and the counts are additive. That makes it cheap to fit many overlapping
training sets at once, to learn from soft labels and to update a model incrementally from a stream.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES
from mailscope.functions.numeric import probability
from mailscope.functions.text import split_words
from mailscope.models.examples import (
    ClassSizes,
    class_count_aggregates,
    compute_class_sizes,
)
from mailscope.models.scorer import Model, Scorer, lookup_by_model_id
from mailscope.models.store import add_release
from mailscope.models.vectorizer import MIN_TERM_EMAILS, count_words, frequent_enough
from mailscope.operators.corpus import filter_by_class
from mailscope.sources.scratch import materialize
from mailscope.sources.stored import KeyedTable

SELF_TRAINING_PASSES = 5

# Sentinel token that cannot occur in cleaned text. It is added once per message, so its counts are the class sizes.
MESSAGE_MARKER = "<message>"


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: a materialized ``term, n_safe, n_phishing`` DataFrame and the class sizes."""

    counts: DataFrame
    sizes: ClassSizes

    @cached_property
    def terms(self) -> DataFrame:
        """Term counts with log likelihoods, log priors, and the ``idf`` and ``weight`` columns used for scoring."""
        safe_total, phishing_total = self.counts.agg(*_smoothed_totals()).first()
        log_prior_safe, log_prior_phishing = _log_priors(self.sizes)
        return _with_weights(
            self.counts, F.lit(safe_total), F.lit(phishing_total)
        ).withColumns(
            {
                "log_prior_safe": F.lit(log_prior_safe),
                "log_prior_phishing": F.lit(log_prior_phishing),
            }
        )

    @cached_property
    def scorer(self) -> Scorer:
        """A scorer for this model."""
        return Scorer(
            [_build_model(0, self.sizes)], self.terms.withColumn("model_id", F.lit(0))
        )

    def save(self, model_dir: str) -> DataFrame:
        """Save the vocabulary and classifier as one release in ``model_dir`` and return the saved terms."""
        model = _build_model(0, self.sizes)
        return add_release(
            self.terms,
            model.intercept,
            model.unit_length,
            model_dir,
            **self.sizes._asdict(),
        )


def fit(messages: DataFrame) -> NaiveBayes:
    """Fit on cleaned ``text, label`` rows. Labels other than 0 and 1 are counted but excluded from training."""
    sizes = compute_class_sizes(messages).require_both()
    return NaiveBayes(
        materialize(
            frequent_enough(count_words(filter_by_class(messages, *CLASSES))),
            "term-counts",
        ),
        sizes,
    )


def with_message_marker(messages: DataFrame) -> DataFrame:
    """Append :data:`MESSAGE_MARKER` to each text, so that counting words also counts messages."""
    return messages.withColumn("text", F.concat("text", F.lit(f" {MESSAGE_MARKER}")))


def from_marked_counts(counts: DataFrame) -> NaiveBayes:
    """Build a model from word counts, reading the class sizes from the :data:`MESSAGE_MARKER` row."""
    is_marker = F.col("term") == MESSAGE_MARKER
    sizes = counts.filter(is_marker).select("n_safe", "n_phishing").first() or (0, 0)
    return NaiveBayes(counts.filter(~is_marker), ClassSizes(*sizes))


def get_running_counts_table(spark: SparkSession, model_dir: str) -> KeyedTable:
    """Return the table of term and message marker counts that a stream maintains in ``model_dir``."""
    return KeyedTable(spark, f"{model_dir}/term_counts", "term")


def self_train(
    base: NaiveBayes, unlabelled: DataFrame, n_passes: int = SELF_TRAINING_PASSES
) -> NaiveBayes:
    """Adapt a model to materialized, unlabelled messages by expectation-maximization, with a fixed vocabulary.

    Each pass weights every message by the current model's class probabilities and adds the resulting soft
    counts to the labelled counts. The labelled emails are never reread.
    """
    model, score = base, F.col("score")
    labelled_counts = base.counts.select(
        "term", "n_safe", "n_phishing", F.lit(True).alias("is_term")
    )
    is_marker = F.col("term") == MESSAGE_MARKER
    for _ in range(n_passes):
        soft_counts = (
            with_message_marker(model.scorer.score(unlabelled))
            .select(
                "text",
                probability(-score).alias("n_safe"),
                probability(score).alias("n_phishing"),
            )
            .select(
                F.explode(split_words(F.col("text"))).alias("term"),
                "n_safe",
                "n_phishing",
            )
        )
        counts = materialize(
            labelled_counts.unionByName(soft_counts, allowMissingColumns=True)
            .groupBy("term")
            .agg(
                *_sum_columns("n_safe", "n_phishing"),
                F.bool_or("is_term").alias("is_term"),
            )
            .filter(F.col("is_term") | is_marker)
            .drop("is_term"),
            "term-counts",
        )
        n_safe, n_phishing = counts.filter(is_marker).select(
            "n_safe", "n_phishing"
        ).first() or (0, 0)
        sizes = base.sizes._replace(
            safe=base.sizes.safe + n_safe, phishing=base.sizes.phishing + n_phishing
        )
        model = NaiveBayes(counts.filter(~is_marker), sizes)
    return model


@dataclass(frozen=True)
class SplitModels:
    """One model per split of the examples, using the split number as the model id."""

    scorer: Scorer
    n_train: dict[int, int]
    n_terms: dict[int, int]


def fit_per_split(examples: DataFrame, is_training_split: Callable) -> SplitModels:
    """Fit one model per value of the low-cardinality integer column ``split``, in a single pass.

    The model for split ``target`` trains on split ``source`` if ``is_training_split(source, target)``.
    The predicate must accept both numbers and Columns, as ``operator.lt`` does.
    """
    split_counts = examples.groupBy("split").agg(*class_count_aggregates()).collect()
    sizes_by_model = {}
    for target, *_ in split_counts:
        train_sizes = [
            ClassSizes(*counts)
            for source, *counts in split_counts
            if is_training_split(source, target)
        ]
        sizes_by_model[target] = ClassSizes(
            sum(s.safe for s in train_sizes), sum(s.phishing for s in train_sizes)
        )

    counts = materialize(
        _count_terms_per_model(examples, list(sizes_by_model), is_training_split),
        "term-counts",
    )
    safe_totals, phishing_totals, n_terms = (
        dict.fromkeys(sizes_by_model, 0) for _ in range(3)
    )
    for model_id, *totals in (
        counts.groupBy("model_id").agg(*_smoothed_totals(), F.count("*")).collect()
    ):
        safe_totals[model_id], phishing_totals[model_id], n_terms[model_id] = totals

    models = [
        _build_model(model_id, sizes) for model_id, sizes in sizes_by_model.items()
    ]
    return SplitModels(
        scorer=Scorer(
            models,
            _with_weights(
                counts,
                lookup_by_model_id(safe_totals),
                lookup_by_model_id(phishing_totals),
            ),
        ),
        n_train={model_id: sizes.total for model_id, sizes in sizes_by_model.items()},
        n_terms=n_terms,
    )


def _count_terms_per_model(
    examples: DataFrame, splits: list[int], is_training_split: Callable
) -> DataFrame:
    return (
        count_words(examples, "split")
        # Most words are too rare for any model, so filter them out before exploding the counts per model.
        .withColumn("overall", F.sum("n_emails").over(Window.partitionBy("term")))
        .filter(F.col("overall") >= MIN_TERM_EMAILS)
        .withColumn("model_id", F.explode(F.lit(splits).cast("array<long>")))
        .filter(is_training_split(F.col("split"), F.col("model_id")))
        .groupBy("term", "model_id")
        .agg(*_sum_columns("n_emails", "n_safe", "n_phishing"))
        .transform(frequent_enough)
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _smoothed_totals() -> list[Column]:
    return [F.sum(F.col("n_safe") + 1), F.sum(F.col("n_phishing") + 1)]


def _with_weights(
    counts: DataFrame, safe_total: Column, phishing_total: Column
) -> DataFrame:
    log_safe = F.log((F.col("n_safe") + 1) / safe_total)
    log_phishing = F.log((F.col("n_phishing") + 1) / phishing_total)
    return counts.withColumns(
        {
            "log_p_safe": log_safe,
            "log_p_phishing": log_phishing,
            "idf": F.lit(1.0),
            "weight": log_phishing - log_safe,
        }
    )


def _log_priors(sizes: ClassSizes) -> tuple[float, float]:
    return math.log((sizes.safe + 1) / (sizes.total + 2)), math.log(
        (sizes.phishing + 1) / (sizes.total + 2)
    )


def _build_model(model_id: int, sizes: ClassSizes) -> Model:
    log_prior_safe, log_prior_phishing = _log_priors(sizes)
    return Model(
        model_id, intercept=log_prior_phishing - log_prior_safe, unit_length=False
    )
