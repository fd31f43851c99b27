"""Monitoring reports for the scoring service. Metrics count distinct requests unless a column indicates otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.numeric import confidence, probability, sum_if
from mailscope.functions.text import split_words
from mailscope.functions.times import day_of, week_of
from mailscope.models.scorer import Scorer
from mailscope.models.vectorizer import MIN_TERM_LETTERS
from mailscope.operators.sketches import quantiles
from mailscope.operators.words import add_message_sentinel
from mailscope.serving.requests import (
    EMPTY_TEXT,
    INVALID_PAYLOAD,
    filter_accepted,
    distinct_messages,
    to_messages,
)
from mailscope.serving.verdicts import is_phishing, deduplicate_requests, with_verdict

CONFIDENCE_PERCENTILES = (5, 25, 50)
DRIFT_BINS = 10


def compare_with_current(requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Compare each previous model's verdicts with the current model's across all accepted requests."""
    *previous_ids, current_id = scorer.models
    scores = [
        F.max(F.when(F.col("model_id") == model_id, F.col("score")))
        for model_id in (*previous_ids, current_id)
    ]
    per_request = (
        scorer.score(filter_accepted(to_messages(requests)))
        .groupBy("request_id")
        .agg(
            F.array(*scores[:-1]).cast("array<double>").alias("then"),
            scores[-1].alias("now"),
        )
    )
    # Add a placeholder with null scores so each previous model has an output row even if no request is accepted.
    placeholder_df = requests.sparkSession.range(1, numPartitions=1).select()
    model_ids = F.lit(previous_ids).cast("array<long>").alias("model_id")
    score_pairs = per_request.unionByName(
        placeholder_df, allowMissingColumns=True
    ).select(
        "now",
        F.inline(F.arrays_zip(model_ids, F.coalesce("then", F.array()).alias("then"))),
    )
    flagged_by_previous = F.col("then") > 0
    flagged_by_current = F.col("now") > 0
    return score_pairs.groupBy("model_id").agg(
        F.count_if(flagged_by_previous & flagged_by_current).alias("both_phishing"),
        F.count_if(~flagged_by_previous & ~flagged_by_current).alias("both_safe"),
        F.count_if(~flagged_by_previous & flagged_by_current).alias("newly_phishing"),
        F.count_if(flagged_by_previous & ~flagged_by_current).alias("newly_safe"),
        F.avg(F.abs(probability(F.col("now")) - probability(F.col("then")))).alias(
            "mean_shift"
        ),
    )


def caller_report(scored_requests: DataFrame) -> DataFrame:
    """Summarize deliveries, distinct requests, rejections and verdicts per caller."""
    per_request = scored_requests.groupBy("request_id", "caller_id", "error").agg(
        F.count("*").alias("n_deliveries"), F.max("score").alias("score")
    )
    return per_request.groupBy("caller_id").agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_requests"),
        F.count_if(F.col("error") == INVALID_PAYLOAD).alias("n_invalid"),
        F.count_if(F.col("error") == EMPTY_TEXT).alias("n_empty"),
        F.count_if(is_phishing()).alias("n_phishing"),
        F.count_if(~is_phishing()).alias("n_safe"),
        F.avg(confidence(F.col("score"))).alias("mean_confidence"),
    )


def confidence_quantiles(scored_requests: DataFrame) -> DataFrame:
    """Estimate the lower percentiles of confidence per day and verdict."""
    verdicts = with_verdict(
        deduplicate_requests(filter_accepted(scored_requests))
    ).withColumn("log_date", day_of(F.col("logged_at")))
    return quantiles(
        verdicts,
        ["log_date", "label"],
        ["confidence"],
        CONFIDENCE_PERCENTILES,
        count_as="n_requests",
    )


def vocabulary_coverage(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the daily count and share of out-of-vocabulary words, along with the most frequent one."""
    is_sentinel = F.col("word").isNull()
    is_unknown = F.col("word").isNotNull() & F.col("term").isNull()
    word_counts = (
        distinct_messages(requests)
        .withColumn("log_date", day_of(F.col("logged_at")))
        .select(
            "log_date",
            F.explode(add_message_sentinel(split_words(F.col("text")))).alias("word"),
        )
        .filter(is_sentinel | (F.octet_length("word") >= MIN_TERM_LETTERS))
        .groupBy("log_date", "word")
        .agg(F.count("*").alias("n"))
    )
    n_words = sum_if(~is_sentinel, "n")
    n_unknown = sum_if(is_unknown, "n")
    return (
        word_counts.join(
            vocabulary.select("term"), F.col("word") == F.col("term"), "left"
        )
        .groupBy("log_date")
        .agg(
            sum_if(is_sentinel, "n").alias("n_requests"),
            n_words.alias("n_words"),
            n_unknown.alias("n_unknown"),
            F.try_divide(n_unknown, n_words).alias("unknown_share"),
            F.min_by("word", F.when(is_unknown, F.struct(-F.col("n"), "word"))).alias(
                "top_unknown"
            ),
        )
    )


def score_drift(scored_requests: DataFrame, scored_corpus: DataFrame) -> DataFrame:
    """Compute the weekly population stability index (PSI) of request probabilities against the corpus baseline."""
    p_phishing = probability(F.col("score"))
    request_probs = deduplicate_requests(filter_accepted(scored_requests)).select(
        week_of(F.col("logged_at")).alias("week_start"), p_phishing.alias("p")
    )
    bin_index = F.least(F.floor(F.col("p") * DRIFT_BINS), F.lit(DRIFT_BINS - 1))
    shares = [
        (F.count_if(bin_index == i) + 1) / (F.count("*") + DRIFT_BINS)
        for i in range(DRIFT_BINS)
    ]
    # Union the corpus in with a null week_start so both inputs are scored in the same stage.
    histograms = (
        request_probs.unionByName(
            scored_corpus.select(p_phishing.alias("p")), allowMissingColumns=True
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_requests"),
            F.avg("p").alias("mean_p"),
            F.array(*shares).alias("shares"),
        )
    )
    is_corpus = F.col("week_start").isNull()
    # An unpartitioned window is safe here because there is only one row per week.
    corpus_shares = F.max(F.when(is_corpus, F.col("shares"))).over(Window.partitionBy())
    baseline = F.coalesce(
        corpus_shares, F.array_repeat(F.lit(1 / DRIFT_BINS), DRIFT_BINS)
    )
    psi_terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        histograms.withColumn("baseline", baseline)
        .filter(~is_corpus)
        .select(
            "week_start",
            "n_requests",
            "mean_p",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias("drift"),
        )
    )
