"""MLlib pipeline classifiers: a fixed-size feature-hashing model, and model selection across families."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.models.examples import compute_class_sizes
from mailscope.models.vectorizer import MIN_TERM_LETTERS
from mailscope.session import run_concurrently, create_small_dataframe

HASHED_FEATURES = 1 << 18
SELECTION_FEATURES = 1 << 16
VALIDATION_FRACTION = 0.2

# Most hash buckets are empty, so add-one smoothing would dominate the counts of a small corpus.
_HASHED_SMOOTHING = 0.05
# Trees store features densely, so their input words are hashed into only this many buckets.
_FOLDED_FEATURES = 64
_MIN_PROBABILITY = 1e-300


class Candidate(NamedTuple):
    """A classifier family and the MLlib hyperparameters to evaluate."""

    family: str
    settings: Mapping[str, object]

    def pipeline(self) -> Pipeline:
        """Build the pipeline from word ``counts`` to predictions, with family-specific feature stages.

        Hash collisions mask rare words in ``folded``, so trees also get naive Bayes predictions on the full counts.
        """
        if self.family == "naive_bayes":
            return Pipeline(stages=[NaiveBayes(featuresCol="counts", **self.settings)])
        if self.family == "linear":
            return Pipeline(
                stages=[*build_tfidf_stages(), LogisticRegression(**self.settings)]
            )
        output_cols = {
            "rawPredictionCol": "log_odds",
            "probabilityCol": "odds",
            "predictionCol": "likelier",
        }
        naive_bayes = NaiveBayes(
            featuresCol="counts", smoothing=_HASHED_SMOOTHING, **output_cols
        )
        assembler = VectorAssembler(
            inputCols=["folded", "odds", "likelier"], outputCol="features"
        )
        return Pipeline(
            stages=[
                naive_bayes,
                assembler,
                RandomForestClassifier(seed=0, **self.settings),
            ]
        )


CANDIDATES = (
    Candidate("naive_bayes", {"smoothing": 1.0}),
    Candidate("naive_bayes", {"smoothing": 0.2}),
    Candidate("linear", {"regParam": 0.3, "maxIter": 20}),
    Candidate("linear", {"regParam": 0.03, "elasticNetParam": 0.3, "maxIter": 20}),
    Candidate(
        "tree_ensemble",
        {
            "numTrees": 20,
            "maxDepth": 6,
            "maxBins": 8,
            "featureSubsetStrategy": "onethird",
        },
    ),
)


class PipelineScorer:
    """Scorer adapter for any fitted MLlib pipeline that maps cleaned ``text`` to ``probability``."""

    # The pipeline is serialized with its tasks, so it can score a stream directly.
    is_broadcast = True

    def __init__(self, model: PipelineModel) -> None:
        self.model, self.model_id = model, model.uid

    def score(self, messages: DataFrame) -> DataFrame:
        """Add a ``score`` column with the log-odds of phishing."""
        p_safe, p_phishing = (
            F.greatest(F.col("_p")[label], F.lit(_MIN_PROBABILITY)) for label in (0, 1)
        )
        predictions = self.model.transform(messages).withColumn(
            "_p", vector_to_array("probability")
        )
        return predictions.select(
            *messages.columns, F.log(p_phishing / p_safe).alias("score")
        )


def build_hashing_stages(n_features: int) -> list:
    """Build the stages that convert cleaned ``text`` to hashed word ``counts``. They need no fitting."""
    return [
        RegexTokenizer(
            inputCol="text",
            outputCol="words",
            pattern=" ",
            minTokenLength=MIN_TERM_LETTERS,
            toLowercase=False,
        ),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=n_features),
    ]


def build_tfidf_stages(min_doc_freq: int = 0) -> list:
    """Build the stages that convert word ``counts`` to L2-normalized TF-IDF ``features``."""
    return [
        IDF(inputCol="counts", outputCol="tfidf", minDocFreq=min_doc_freq),
        Normalizer(inputCol="tfidf", outputCol="features"),
    ]


def fit_hashed(examples: DataFrame, n_features: int = HASHED_FEATURES) -> PipelineModel:
    """Fit a fixed-size naive Bayes model on hashed words, in one pass and without a vocabulary."""
    compute_class_sizes(examples).require_both()
    classifier = NaiveBayes(featuresCol="counts", smoothing=_HASHED_SMOOTHING)
    return Pipeline(stages=[*build_hashing_stages(n_features), classifier]).fit(
        examples
    )


class ModelSelectionResult(NamedTuple):
    """The best candidate, its refitted pipeline, and one row of validation results per candidate."""

    winner: Candidate
    model: PipelineModel
    results: DataFrame


def select_classifier(
    examples: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    n_features: int = SELECTION_FEATURES,
) -> ModelSelectionResult:
    """Evaluate candidates on a holdout split of ``examples``, then refit the best on the full dataset.

    Ties go to the earlier candidate. Words are hashed, so the text is read once and all candidates share
    the cached counts. Accuracies are null if the corpus is too small to have validation rows.
    """
    spark = examples.sparkSession
    compute_class_sizes(examples).require_both()
    tree_hashing_tf = HashingTF(
        inputCol="words", outputCol="folded", numFeatures=_FOLDED_FEATURES
    )
    feature_stages = [*build_hashing_stages(n_features), tree_hashing_tf]
    counts = (
        PipelineModel(feature_stages)
        .transform(examples)
        .select("row_id", "label", "counts", "folded")
        .persist()
    )
    # Keep the first email of each class in the training split, so both classes are present even in a tiny corpus.
    min_ids = [
        row_id for _, row_id in examples.groupBy("label").agg(F.min("row_id")).collect()
    ]
    is_holdout = (
        F.pmod(F.xxhash64("row_id"), F.lit(100)) < 100 * VALIDATION_FRACTION
    ) & ~F.col("row_id").isin(min_ids)

    def evaluate_accuracy(pipeline: Pipeline) -> float | None:
        predictions = pipeline.fit(counts.filter(~is_holdout)).transform(
            counts.filter(is_holdout)
        )
        return predictions.agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))
        ).first()[0]

    try:
        pipelines = [candidate.pipeline() for candidate in candidates]
        accuracies = run_concurrently(
            spark, *(partial(evaluate_accuracy, pipeline) for pipeline in pipelines)
        )
        best_idx = accuracies.index(max(accuracies, key=lambda accuracy: accuracy or 0))
        model = PipelineModel(
            [*feature_stages, *pipelines[best_idx].fit(counts).stages]
        )
    finally:
        counts.unpersist()
    results = [
        (family, json.dumps(settings), accuracy)
        for (family, settings), accuracy in zip(candidates, accuracies)
    ]
    schema = "family string, settings string, validation_accuracy double"
    return ModelSelectionResult(
        candidates[best_idx], model, create_small_dataframe(spark, results, schema)
    )
