"""Cluster phishing emails into themes using k-means on their TF-IDF vectors."""

from __future__ import annotations

from contextlib import closing
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.labels import PHISHING
from mailscope.functions.text import clean_corpus_text
from mailscope.models import kernels
from mailscope.models.examples import as_examples
from mailscope.models.term_matrix import TermMatrix, fits_in_memory, with_features
from mailscope.models.vectorizer import fit_vectorizer
from mailscope.operators.corpus import filter_by_class
from mailscope.operators.skew import skew_aware_lookup
from mailscope.operators.words import NO_WORDS, top_word_lists
from mailscope.sources.scratch import materialize

THEMES = 8

_MAX_PASSES = 50
# Convergence tolerance: stop once a pass reduces the sum of squared distances by less than this fraction.
_MIN_GAIN = 1e-4


def assign_themes(emails: DataFrame, n_themes: int = THEMES) -> DataFrame:
    """Return the phishing emails as a cleaned corpus with a ``theme``, which is null for emails with no terms.

    Vectors have one dimension per term, with no limit on vocabulary size. Identical vectors are deduplicated into
    one weighted point, so a mass mailing takes one row and is never split across clusters.
    """
    examples = as_examples(
        emails.select("row_id", "label", "text", F.col("text").alias("raw"))
    )
    terms = materialize(
        fit_vectorizer(examples).select("term", "idf").filter(F.col("idf") > 0), "terms"
    )
    vectorized = with_features(
        filter_by_class(examples, PHISHING), terms, unit_length=True
    )
    text = clean_corpus_text(F.col("raw")).alias("text")
    vectors = materialize(
        vectorized.select("row_id", "label", text, "features", _point_id()), "vectors"
    )
    points = vectors.groupBy("point").agg(
        F.first("features").alias("features"), F.count("*").alias("n")
    )
    points = materialize(points, "points")

    has_terms = F.size("features") > 0
    themes = points.filter(~has_terms).select(
        "point", "n", F.lit(None).cast("int").alias("theme")
    )
    # Seed in hash order: distance-based seeding favours outliers in sparse text, which become singleton clusters.
    if seeds := [
        point
        for (point,) in points.filter(has_terms)
        .select("point")
        .orderBy("point")
        .take(n_themes)
    ]:
        with closing(
            TermMatrix(
                points.filter(has_terms), len(seeds), fits_in_memory(terms, n_themes)
            )
        ) as matrix:
            clustered = _run_kmeans(matrix, seeds)
        themes = themes.union(
            clustered.select("point", "n", _fill_empty_clusters(clustered, n_themes))
        )
    return skew_aware_lookup(vectors, themes, ["point"], "n", "row_id").select(
        "row_id", "label", "text", "theme"
    )


def label_themes(themed_emails: DataFrame) -> DataFrame:
    """Return ``row_id, theme`` and the theme's top five words as ``theme_words``."""
    # The word lists have one row per theme, so they are safe to broadcast.
    with_top_words = themed_emails.join(
        F.broadcast(top_word_lists(themed_emails, "theme")), "theme", "left"
    )
    theme_words = F.when(
        F.col("theme").isNotNull(), F.coalesce("top_words", F.lit(NO_WORDS))
    )
    return with_top_words.select("row_id", "theme", theme_words.alias("theme_words"))


def _point_id() -> Column:
    """Hash the feature vector for deduplication. Casting to single precision absorbs rounding errors."""
    return F.xxhash64(
        "features.term", F.col("features.feature").cast("array<float>")
    ).alias("point")


def _run_kmeans(points: TermMatrix, seeds: list[int]) -> DataFrame:
    """Return each point's weight ``n`` and cluster ``prediction``. A centroid is stored as the sum of its points."""
    kernel = partial(kernels.seed_centres, seeds)
    cluster_sums = None
    previous_cost = np.inf
    for _ in range(_MAX_PASSES):
        cluster_sums, (_, cost, *cluster_sizes) = points.sweep(kernel, cluster_sums)
        kernel = partial(
            kernels.nearest_centres,
            np.array(cluster_sizes),
            points.squared_lengths(cluster_sums),
        )
        if cost >= (1 - _MIN_GAIN) * previous_cost:
            break
        previous_cost = cost
    prediction = F.col("figures")[0].cast("int").alias("prediction")
    return materialize(
        points.figures(kernel, cluster_sums).select("point", "n", prediction),
        "clusters",
    )


def _fill_empty_clusters(clustered: DataFrame, n_themes: int) -> Column:
    """Return each point's theme after reassigning one point from the largest cluster to each empty cluster."""
    theme = F.col("prediction")
    while True:
        sizes = clustered.groupBy(theme.alias("theme")).agg(
            F.count("*").alias("n"), F.max("point").alias("spare")
        )
        clusters = sizes.collect()
        empty = set(range(n_themes)) - {row.theme for row in clusters}
        largest = max(clusters, key=lambda row: row.n)
        if not empty or largest.n == 1:
            return theme
        theme = F.when(F.col("point") == largest.spare, min(empty)).otherwise(theme)
