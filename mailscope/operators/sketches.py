"""Approximate aggregations with mergeable sketches. Tasks shuffle fixed-size sketches instead of words."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES
from mailscope.functions.times import week_of
from mailscope.operators.corpus import filter_by_class, with_text_metrics
from mailscope.operators.words import tokenize_and_filter

LENGTH_PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch that tracks k items overcounts by at most (this constant / k) * total item count.
_FREQUENT_ITEMS_ERROR = 2.625


def vocabulary_size(corpus: DataFrame) -> DataFrame:
    """Estimate the number of distinct filtered words per class, for each load week and cumulatively."""
    weekly_sketches = (
        tokenize_and_filter(
            filter_by_class(corpus, *CLASSES).withColumn(
                "week_start", week_of(F.col("loaded_at"))
            )
        )
        .groupBy("label", "week_start")
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_agg("word", _REGISTER_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("label").orderBy("week_start")
    )
    return weekly_sketches.select(
        "label",
        "week_start",
        "n_words",
        F.hll_sketch_estimate("sketch").alias("week_vocabulary"),
        F.hll_sketch_estimate(cumulative_sketch).alias("vocabulary_to_date"),
    )


def frequent_words(corpus: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every word with at least ``min_share`` of its class's filtered words, and none below half of that.

    The sketch never undercounts, and is sized to overcount by less than a third of ``min_share``.
    """
    max_items_tracked = math.ceil(3 * _FREQUENT_ITEMS_ERROR / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(max_items_tracked),
    )
    return (
        tokenize_and_filter(filter_by_class(corpus, *CLASSES))
        .groupBy("label")
        .agg(F.count("*").alias("class_words"), top_k.alias("leaders"))
        .select("label", F.inline("leaders").alias("word", "n_estimate"), "class_words")
        .filter(F.col("n_estimate") / F.col("class_words") >= min_share)
    )


def quantiles(
    df: DataFrame,
    by: Sequence[str],
    metric_cols: Sequence[str],
    percentiles: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Estimate percentiles of each metric. Return one row per group and ``pct``, with the group's row count."""
    fractions = [pct / 100 for pct in percentiles]
    estimates = [
        F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias(name)
        for name in metric_cols
    ]
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias(count_as), *estimates)
        .select(
            *by,
            count_as,
            F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), *metric_cols)),
        )
        .select(*by, "pct", count_as, *metric_cols)
    )


def length_quantiles(
    corpus: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of cleaned text length and word count per class."""
    metrics_df = with_text_metrics(filter_by_class(corpus, *CLASSES))
    return quantiles(
        metrics_df,
        ["label"],
        ["text_length", "word_count"],
        percentiles,
        count_as="n_emails",
    )
