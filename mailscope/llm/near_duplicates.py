"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-shaped candidate edges.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by signature band, and every member
of a bucket is compared with that bucket's centre using the full sets. This resolves nearly all buckets with one edge
per member.

A single star misses a match between two members that are both too dissimilar to its centre. A bucket that still spans
several components therefore gets more stars, until every pair in it is connected, compared or ruled out. These edges
are prefiltered with bitmaps that are a few percent of the size of the sets, and no pair's sets are compared twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.llm.blocks import to_list_array
from mailscope.llm.bloom import build_bloom_predicate
from mailscope.llm.documents import (
    bloom_anti_join,
    select_id_and_text,
    bloom_join,
    map_blocks,
    deduplicate_by_key,
)
from mailscope.llm.minhash import ShingleSets
from mailscope.llm.parities import meets_jaccard_threshold, may_link
from mailscope.operators.components import connected_components
from mailscope.operators.ranking import top_rows
from mailscope.operators.skew import skew_aware_lookup
from mailscope.sources.scratch import materialize

# Number of stars per unresolved bucket in the second pass, and the maximum in each later pass.
_TYPICAL_STARS, _STRAY_STARS = 32, 1000
_MAX_RARE_DOC_FREQUENCY = 16
_HUB_DEGREE = 128


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    n_bands: int = 32,
    bins_per_band: int = 5,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, its set size ``n_shingles``, the smallest id in its connected component as ``component_id``,
    and ``kept``, which is true for the document with that id. There are no false positive links. With the default
    bands, a pair at 80% similarity shares no bucket, and is therefore missed, about three times in a million.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is one
    shingle. Null and blank texts match nothing, and texts are never truncated. Null and duplicate ids are handled by
    :func:`deduplicate_by_key`, other columns are ignored, and empty input produces no rows.
    """
    texts = select_id_and_text(deduplicate_by_key(docs))
    sketches = materialize(
        _compute_sketches(texts, shingle_words, n_bands, bins_per_band), "sketches"
    )
    groups = sketches.groupBy("fingerprint", "n_shingles", "buckets")
    groups = materialize(
        groups.agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies")),
        "equal-sets",
    )

    representatives = groups.filter(F.col("n_shingles") > 0).withColumnRenamed(
        "node", "doc_id"
    )
    members = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("centre")
    )
    buckets = materialize(buckets.filter(F.col("size") > 1), "buckets")
    members = members.filter(build_bloom_predicate(buckets, "bucket"))
    members = materialize(
        skew_aware_lookup(members, buckets, ["bucket"], "size", "doc_id"), "members"
    )
    candidates = bloom_join(texts, members.select("doc_id").distinct())
    roots = _find_connected_components(
        members,
        materialize(_compute_shingle_sets(candidates, shingle_words), "shingle-sets"),
        min_percent,
    )

    clusters = materialize(
        groups.drop("n_shingles", "buckets").join(roots, "node", "left"), "classes"
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).otherwise(
        F.col("doc_id")
    )
    return skew_aware_lookup(
        sketches, clusters, ["fingerprint"], "n_copies", "doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_classes` cluster, with all its columns."""
    docs = deduplicate_by_key(docs)
    return bloom_anti_join(
        docs, near_duplicate_classes(docs, **options).filter(~F.col("kept"))
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, n_bands: int, bins_per_band: int
) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> dict:
        sets = ShingleSets(block["text"], shingle_words)
        buckets = sets.buckets(n_bands, bins_per_band).ravel().view(np.int64)
        return {
            "doc_id": block["doc_id"],
            "n_shingles": np.diff(sets.offsets),
            "fingerprint": sets.fingerprints(),
            "buckets": to_list_array(buckets, np.arange(len(block) + 1) * n_bands),
        }

    return map_blocks(
        texts,
        sketch_block,
        "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_block(block: pa.RecordBatch) -> dict:
        sets = ShingleSets(block["text"], shingle_words)
        shingles = to_list_array(sets.hashes.view(np.int64), sets.offsets)
        return {
            "doc_id": block["doc_id"],
            "shingles": shingles,
            "parities": to_list_array(*sets.parities()),
        }

    return map_blocks(
        texts, shingle_block, "doc_id long, shingles array<long>, parities array<long>"
    )


def _find_connected_components(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Generate and verify star edges until all buckets are resolved. Returns the ``root`` of each linked ``node``."""
    members = members.filter(F.col("doc_id") != F.col("centre"))
    compared_pairs = members.select(_pair_key())
    roots = connected_components(
        _confirmed(members.withColumn("rays", F.array("centre")), sets, min_percent),
        _HUB_DEGREE,
    )
    members = _filter_unresolved_members(
        members.withColumn("n_shared", F.col("n_shingles")), roots, min_percent
    )
    if not members.isEmpty():
        sets = materialize(
            bloom_join(
                sets, members.select("doc_id", "component", "n_shingles").distinct()
            ),
            "open-sets",
        )
        members = _filter_unresolved_members(
            _tighten_overlap_bounds(members, sets, min_percent), roots, min_percent
        )
    use_outlier_centres = False
    while not members.isEmpty():
        stars = materialize(
            _generate_star_edges(members, use_outlier_centres, min_percent), "stars"
        )
        edges = (
            _prefilter_edges_by_parity(stars, sets, min_percent)
            .groupBy(_pair_key())
            .agg(F.min(F.struct("*")).alias("edge"))
        )
        edges = materialize(
            edges.join(compared_pairs, "pair", "left_anti").select("pair", "edge.*"),
            "edges",
        )
        compared_pairs = compared_pairs.union(edges.select("pair"))
        matches = materialize(
            _confirmed(edges.withColumn("rays", F.array("centre")), sets, min_percent),
            "links",
        )
        if not matches.isEmpty():
            roots = connected_components(roots.union(matches), _HUB_DEGREE)
        members = _filter_unresolved_members(
            stars.filter(~F.col("is_centre")), roots, min_percent
        )
        use_outlier_centres = True
    return roots


def _pair_key() -> Column:
    return F.sort_array(F.array("doc_id", "centre")).alias("pair")


def _prefilter_edges_by_parity(
    stars: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the edges from each ``doc_id`` to the centres in ``rays`` that pass the parity bitmap filter."""
    sketches = sets.select("doc_id", F.struct("n_shingles", "parities").alias("own"))
    return _filter_edges(stars, sketches, partial(may_link, min_percent=min_percent))


def _confirmed(stars: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the edges from each ``doc_id`` to the centres in ``rays`` that pass the exact Jaccard check."""

    def is_similar(left: Column, right: Column) -> Column:
        return meets_jaccard_threshold(
            F.size(F.array_intersect(left, right)),
            F.size(left),
            F.size(right),
            min_percent,
        )

    return _filter_edges(
        stars, sets.select("doc_id", F.col("shingles").alias("own")), is_similar
    )


def _filter_edges(
    stars: DataFrame, values: DataFrame, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return ``doc_id`` and ``centre`` for the edges whose endpoints' ``own`` values satisfy ``predicate``."""
    adjacency = (
        stars.select("doc_id", "rays").filter(F.size("rays") > 0).groupBy("doc_id")
    )
    adjacency = adjacency.agg(
        F.array_distinct(F.flatten(F.collect_list("rays"))).alias("rays")
    )
    nodes = adjacency.unionByName(
        adjacency.select(F.explode("rays").alias("doc_id")), allowMissingColumns=True
    )
    nodes = nodes.groupBy("doc_id").agg(
        F.first("rays", True).alias("rays"), F.count_if(F.isnull("rays")).alias("count")
    )
    nodes = materialize(nodes, "rays").join(values, "doc_id")
    centres = (
        nodes.filter(F.col("count") > 0)
        .select("doc_id", "own", "count")
        .toDF("centre", "of_centre", "count")
    )
    edges = nodes.select("doc_id", "own", F.explode("rays").alias("centre"))
    edges = skew_aware_lookup(edges, centres, ["centre"], "count", "doc_id")
    return edges.filter(predicate(F.col("own"), F.col("of_centre"))).select(
        "doc_id", "centre"
    )


def _filter_unresolved_members(
    members: DataFrame, roots: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the members that could still match within a bucket that spans several components.

    Adds each member's ``component``, along with its bucket's ``size``, largest component (``main``) and number of
    members outside that component (``n_strays``).
    """
    members = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "bucket",
        "doc_id",
        "n_shingles",
        "n_shared",
        F.coalesce("root", "doc_id").alias("component"),
    )
    components = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("smallest")
    )
    buckets = components.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        F.max_by("component", "n").alias("main"),
        (F.sum("n") - F.max("n")).alias("n_strays"),
        F.min("smallest").alias("smallest"),
    )
    buckets = materialize(buckets.filter(F.col("n_strays") > 0), "open-buckets")
    may_match = meets_jaccard_threshold(
        F.col("n_shared"), F.col("n_shingles"), F.col("smallest"), min_percent
    )
    return materialize(
        skew_aware_lookup(members, buckets, ["bucket"], "size", "doc_id").filter(
            may_match
        ),
        "members",
    )


def _tighten_overlap_bounds(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Tighten ``n_shared``, the upper bound on the number of shingles a member shares with another component.

    Members that share a rare shingle are grouped into a small bucket of their own, so only the remaining shingles
    count in the LSH buckets. This prunes, without comparing them, the many documents that quote the same passage
    or derive from the same template but fall just below the threshold.
    """
    shingles = sets.select(
        "doc_id", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.when(
            F.count("*") <= _MAX_RARE_DOC_FREQUENCY, F.bit_xor(F.xxhash64("doc_id"))
        ).alias("holders"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    shingles = skew_aware_lookup(
        shingles,
        materialize(stats.filter("crosses"), "shared"),
        ["shingle"],
        "n",
        "doc_id",
    )
    bounds = shingles.groupBy("doc_id", "n_shingles").agg(
        F.count("*").alias("n_shared"),
        F.count("holders").alias("n_rare"),
        F.collect_set("holders").alias("buckets"),
    )
    bounds = materialize(
        bounds.filter(100 * F.col("n_shared") >= min_percent * F.col("n_shingles")),
        "bounds",
    )
    lsh_members = members.select("bucket", "doc_id").join(bounds, "doc_id")
    lsh_members = lsh_members.withColumn(
        "n_shared", F.col("n_shared") - F.col("n_rare")
    )
    return lsh_members.unionByName(bounds.withColumn("bucket", F.explode("buckets")))


def _generate_star_edges(
    members: DataFrame, use_outlier_centres: bool, min_percent: int
) -> DataFrame:
    """Select centres in each bucket and list, in each member's ``rays``, those in other components it could match.

    Outliers are members outside the bucket's largest component. Using that component's most representative members
    as centres connects most outliers cheaply. Using the remaining outliers as centres then resolves the bucket.
    A bucket without a centre has no outlier that could match, and is dropped.
    """
    is_outlier = F.col("component") != F.col("main")
    eligible, n_stars = (
        (members.filter(is_outlier), _STRAY_STARS)
        if use_outlier_centres
        else (members, _TYPICAL_STARS)
    )
    sort_keys = [
        is_outlier,
        (F.col("n_shared") / F.col("n_shingles")).desc(),
        F.xxhash64("bucket", "doc_id"),
    ]
    centre = F.struct("doc_id", "component", "n_shingles", "n_shared")
    centres = top_rows(eligible, n_stars, sort_keys, by=["bucket"]).groupBy(
        "bucket", "size"
    )
    centres = materialize(
        centres.agg(F.collect_list(centre).alias("centres")), "centres"
    )

    def is_candidate(other: Column) -> Column:
        may_match = meets_jaccard_threshold(
            F.least("n_shared", other.n_shared),
            F.col("n_shingles"),
            other.n_shingles,
            min_percent,
        )
        return (other.component != F.col("component")) & may_match

    return skew_aware_lookup(
        members.drop("size"), centres, ["bucket"], "size", "doc_id"
    ).select(
        "bucket",
        "doc_id",
        "n_shingles",
        "n_shared",
        F.filter("centres", is_candidate).doc_id.alias("rays"),
        F.array_contains(F.col("centres").doc_id, F.col("doc_id")).alias("is_centre"),
    )
