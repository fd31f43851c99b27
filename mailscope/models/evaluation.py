"""Evaluate classifiers on labelled emails. ``scored`` DataFrames have ``label`` and ``score`` columns."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import PHISHING, SAFE
from mailscope.functions.numeric import confidence, predicted_class, probability
from mailscope.functions.text import clean_corpus_text, clean_scoring_text, word_count
from mailscope.models import naive_bayes
from mailscope.models.examples import N_FOLDS, assign_fold
from mailscope.models.scorer import Scorer, lookup_by_model_id
from mailscope.operators.corpus import with_class_label

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_counts(flagged: Column) -> list[Column]:
    """Return aggregate expressions for ``tp, fp, fn, tn``, with phishing as the positive class."""
    is_phishing = F.col("label") == PHISHING
    is_safe = F.col("label") == SAFE
    conditions = (
        flagged & is_phishing,
        flagged & is_safe,
        ~flagged & is_phishing,
        ~flagged & is_safe,
    )
    return [
        F.count_if(condition).alias(name)
        for condition, name in zip(conditions, CONFUSION_COLUMNS)
    ]


def accuracy() -> Column:
    """Compute the ``accuracy`` column from the confusion matrix counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy")


def evaluate(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute confusion matrix counts, accuracy, F1 and AUC for each model.

    AUC uses probabilities rounded to six decimals, so each model's emails are aggregated to at most
    1,000,001 rows before sorting.
    """
    placeholder_rows = examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(scorer.models))).alias("model_id")
    )
    counts_by_probability = (
        scorer.score(examples.select("text", "label"))
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("model_id", F.bround(probability(F.col("score")), 6).alias("level"))
        .agg(*confusion_counts(F.col("score") > 0))
    )
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    n_phishing, n_safe = tp + fn, fp + tn
    n_safe_below = (
        F.sum(n_safe).over(Window.partitionBy("model_id").orderBy("level")) - n_safe / 2
    )
    return (
        counts_by_probability.withColumn("wins", n_phishing * n_safe_below)
        .groupBy("model_id")
        .agg(*(F.sum(name).alias(name) for name in (*CONFUSION_COLUMNS, "wins")))
        .select(
            "model_id",
            *CONFUSION_COLUMNS,
            accuracy(),
            F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
            F.try_divide("wins", n_phishing.cast("double") * n_safe).alias("auc"),
        )
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and rates when flagging emails above each threshold from 1% to 99%."""
    p = probability(F.col("score"))
    nearest_pct = F.rint(p * 100).cast("long")
    max_exceeded_pct = F.when(p > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    thresholds = scored.sparkSession.range(1, 100, numPartitions=1).toDF(
        "threshold_pct"
    )
    counts_by_threshold = (
        scored.select(max_exceeded_pct.alias("threshold_pct"), "label")
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            F.count_if(F.col("label") == PHISHING).alias("phishing"),
            F.count_if(F.col("label") == SAFE).alias("safe"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per threshold.
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    global_window = Window.partitionBy()
    tp = F.sum("phishing").over(cumulative_window)
    fp = F.sum("safe").over(cumulative_window)
    n_phishing = F.sum("phishing").over(global_window)
    n_safe = F.sum("safe").over(global_window)
    return counts_by_threshold.select(
        F.col("threshold_pct").cast("int"),
        tp.alias("tp"),
        fp.alias("fp"),
        (n_phishing - tp).alias("fn"),
        (n_safe - fp).alias("tn"),
        F.try_divide(tp, tp + fp).alias("flag_precision"),
        F.try_divide(tp, n_phishing).alias("flag_recall"),
        F.try_divide(fp, n_safe).alias("false_alarm_rate"),
    ).filter(F.col("threshold_pct").between(1, 99))


def confidence_calibration(scored: DataFrame, bin_width: int = 5) -> DataFrame:
    """Compute mean confidence and accuracy per predicted class and confidence bin."""
    confidence_col = confidence(F.col("score"))
    bin_start = F.least(
        F.floor(confidence_col * 100 / bin_width) * bin_width, F.lit(100 - bin_width)
    )
    n = F.count("*")
    n_correct = F.count_if(F.col("label") == F.col("predicted"))
    return (
        scored.withColumn("predicted", predicted_class(F.col("score")))
        .groupBy("predicted", bin_start.cast("int").alias("band_pct"))
        .agg(
            n.alias("n"),
            n_correct.alias("n_correct"),
            F.avg(confidence_col).alias("mean_confidence"),
            (n_correct / n).alias("accuracy"),
        )
    )


def cleaner_mismatch(emails: DataFrame, scorer: Scorer) -> DataFrame:
    """Count, per class, the raw emails whose text or prediction differs between the corpus and scoring cleaners."""
    variants = {
        "corpus": clean_corpus_text(F.col("text")),
        "scoring": clean_scoring_text(F.col("text")),
    }
    df = with_class_label(emails).select(
        "label", *(text.alias(variant) for variant, text in variants.items())
    )
    for variant in variants:
        scored = scorer.score(df.withColumn("text", F.col(variant)))
        df = scored.select(*df.columns, (F.col("score") > 0).alias(f"{variant}_flags"))
    corpus_flags = F.col("corpus_flags")
    scoring_flags = F.col("scoring_flags")
    return df.groupBy("label").agg(
        F.count("*").alias("n_emails"),
        F.count_if(F.col("corpus") != F.col("scoring")).alias("n_different"),
        F.sum(word_count(F.col("corpus"))).alias("corpus_words"),
        F.sum(word_count(F.col("scoring"))).alias("scoring_words"),
        F.count_if(corpus_flags & ~scoring_flags).alias("phishing_only_corpus"),
        F.count_if(scoring_flags & ~corpus_flags).alias("phishing_only_scoring"),
    )


def cross_validate(examples: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Run k-fold cross-validation of naive Bayes. All folds share the same two passes over the data."""
    results = _evaluate_per_split(examples, assign_fold(n_folds), trains=operator.ne)
    return results.withColumn("split", F.col("split").cast("int")).withColumnRenamed(
        "split", "fold"
    )


def monthly_backtest(examples: DataFrame) -> DataFrame:
    """Evaluate naive Bayes on each ``loaded_at`` month after training it on all earlier months."""
    month = F.year("loaded_at") * 12 + F.month("loaded_at") - 1
    results = _evaluate_per_split(examples, month, trains=operator.lt).filter(
        F.col("n_train") > 0
    )
    month_start = F.make_date(
        F.floor(F.col("split") / 12), F.pmod("split", F.lit(12)) + 1, F.lit(1)
    )
    return results.withColumn("split", month_start).withColumnRenamed(
        "split", "month_start"
    )


def _evaluate_per_split(
    examples: DataFrame, split: Column, trains: Callable
) -> DataFrame:
    examples = examples.select("text", "label", split.cast("long").alias("split"))
    models = naive_bayes.fit_per_split(examples, trains)
    return (
        models.scorer.score(examples, model_id=F.col("split"))
        .groupBy("model_id")
        .agg(*confusion_counts(F.col("score") > 0))
        .select(
            F.col("model_id").alias("split"),
            lookup_by_model_id(models.n_train).cast("long").alias("n_train"),
            lookup_by_model_id(models.n_terms).cast("long").alias("n_terms"),
            *CONFUSION_COLUMNS,
            accuracy(),
        )
    )
