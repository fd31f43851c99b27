"""Exact Jaccard self-join of word n-gram sets, based on partitioning the token universe.

The method is from Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Tokens are hashed into segments. If two sets are unequal in a segment, they differ there by at least one token, and by
at least two if no single deletion makes them equal. A set therefore finds all its matches by probing enough *units*.
Each segment has two: the posting list of identical segments, then the posting lists one deletion away. The units with
the shortest posting lists are chosen.

Most sets have enough unique segments for a zero-cost allocation that yields no candidates, so they are pruned first.
Sets that only quote a common passage are pruned next, because too many of their tokens are unique. Deletion
neighbourhoods are indexed only for the remaining sets, with identical sets deduplicated. Two sets that share a posting
list become a candidate pair unless a bitmap filter on their tokens rules them out.
"""

from __future__ import annotations

import math
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.llm.blocks import blocks, to_list_array
from mailscope.llm.documents import (
    select_id_and_text,
    bloom_join,
    map_blocks,
    deduplicate_by_key,
)
from mailscope.llm.minhash import ShingleSets
from mailscope.llm.parities import meets_jaccard_threshold, may_link
from mailscope.llm.segments import Signatures, SizeBands
from mailscope.operators.components import connected_components
from mailscope.operators.ranking import top_rows
from mailscope.operators.skew import MIN_ROWS_PER_SALT, skew_aware_lookup
from mailscope.sources.scratch import materialize

_FIRST_SEGMENTS = 24
_FIRST_PARTNERS = 8
_SAMPLE_GROWTH = 32
# A pass samples its posting lists only if that reduces the work by this factor.
_MIN_SAVING = 8
_TOKENS_PER_TASK = 2_000_000
_HUB_DEGREE = 128
_SIGNATURES = "array<struct<signature: long, segment: int>>"
_LINK_COLUMNS = ["node", "other", "doc_id", "other_id", "n_common", "n_union"]


class SimilarPairs(NamedTuple):
    """``links`` holds ``doc_id < other_id``, ``n_common`` and ``n_union`` for each matching pair of distinct sets.

    Documents with identical sets are represented by their smallest id. ``members`` maps each ``doc_id`` to that
    ``first_id``.
    """

    links: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> SimilarPairs:
    """Return all pairs linked under :func:`jaccard_classes`. Output is quadratic in near-duplicate cluster size."""
    join = _JaccardJoin(docs, shingle_words, min_percent)
    index = _materialize_shared_entries(
        _build_inverted_index(join.signatures().withColumn("component", F.col("node"))),
        min_percent,
    )
    links = join.verify(
        materialize(
            _generate_candidate_pairs(
                join, _allocate_probes(index, min_percent), index, math.inf
            ),
            "pairs",
        )
    )
    id_cols = F.least("doc_id", "other_id").alias("doc_id"), F.greatest(
        "doc_id", "other_id"
    ).alias("other_id")
    return SimilarPairs(
        links.select(*id_cols, "n_common", "n_union"),
        join.per_document(join.distinct_sets, "first_id"),
    )


def jaccard_classes(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster documents by linking all shingle sets with a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, its set size ``n_shingles``, and the smallest id in its connected component as ``component_id``.

    Each set is compared with a small sample of its posting lists, then with progressively larger samples, and finally
    with all entries outside its component, so there are no false negatives. A large cluster of near-duplicates costs
    only a few comparisons per member, although a set just below the threshold may need a bitmap check against each
    member. No pair is verified twice. Shingles are compared as 64-bit hashes.

    Texts are split on ASCII whitespace, ASCII-lowercased and never truncated. A text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank texts match nothing. Null and duplicate ids are handled by
    :func:`deduplicate_by_key`, other columns are ignored, and empty input returns no rows.
    """
    join = _JaccardJoin(docs, shingle_words, min_percent)
    sets = join.distinct_sets.join(
        _find_connected_components(join), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    sets = materialize(sets.drop("places"), "rooted-sets")
    components = sets.groupBy("root").agg(
        F.min("first_id").alias("least_id"), F.count("*").alias("n")
    )
    sets = skew_aware_lookup(
        sets,
        materialize(components.filter("n > 1"), "classes"),
        ["root"],
        "n",
        "node",
        "left",
    )
    sets = sets.select(
        "fingerprint",
        "n_copies",
        F.coalesce("least_id", "first_id").alias("component_id"),
    )
    return join.per_document(materialize(sets, "classed-sets"), "component_id")


class _JaccardJoin:
    """Shared join state: the shingle sets of a table, and in ``open`` the texts of those that remain after pruning.

    A set's ``node`` is a one-to-one hash of its first id, so the lowest nodes of any posting list are a random sample.
    """

    def __init__(self, docs: DataFrame, shingle_words: int, min_percent: int) -> None:
        self.shingle_words = shingle_words
        self.bands = SizeBands(min_percent)
        texts = select_id_and_text(deduplicate_by_key(docs))
        schema = "doc_id long, n_shingles long, fingerprint binary, places array<struct<band: int, needed: long>>"
        self.sizes = materialize(
            map_blocks(
                texts, partial(_compute_set_stats, shingle_words, self.bands), schema
            ),
            "set-sizes",
        )
        sets = self.sizes.filter(F.col("n_shingles") > 0).groupBy(
            "fingerprint", "n_shingles", "places"
        )
        sets = sets.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
        )
        self.distinct_sets = materialize(
            sets.withColumn("node", F.xxhash64("first_id")), "distinct-sets"
        )
        candidate_texts = materialize(
            bloom_join(texts, self._open_places(texts)), "undecided-sets"
        )
        self.open = materialize(self._mostly_shared(candidate_texts), "open-sets")

    def signatures(self) -> DataFrame:
        """Return full (``whole``) and one-deletion (``shortened``) segment signatures per candidate set and band."""
        set_band_schema = "node long, n_shingles long, n_shared long, band int, n_units long, needed long"
        schema = f"{set_band_schema}, whole {_SIGNATURES}, shortened {_SIGNATURES}"
        # Index entries are many times larger than their text, so use smaller partitions than a scan would produce.
        texts = self.open.repartition(_estimate_num_partitions(self.open), "node")
        return map_blocks(
            texts,
            partial(_compute_deletion_neighbourhoods, self.shingle_words, self.bands),
            schema,
        )

    @cached_property
    def sketches(self) -> DataFrame:
        """The ``sketch`` of each candidate ``node``, used by :func:`may_link`."""
        schema = "node long, n_shingles long, parities array<long>"
        sketches = map_blocks(
            self.open.select("node", "text"),
            partial(_compute_parities, self.shingle_words),
            schema,
        )
        return materialize(
            sketches.select("node", F.struct("n_shingles", "parities").alias("sketch")),
            "sketches",
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs that meet the threshold, with both ids and exact overlap counts.

        ``pairs`` should be materialized. Pairs are bucketed into tiles, and each text is shuffled to a tile only once,
        however many pairs use it there. A pair is bucketed by its lower-degree endpoint, which spreads the pairs of a
        high-degree node across all tiles.
        """
        n_tiles = 4 * _estimate_num_partitions(pairs)
        endpoints = F.explode(F.array("node", "other")).alias("node")
        degrees = materialize(
            pairs.select(endpoints).groupBy("node").count(), "degrees"
        )
        pairs = skew_aware_lookup(pairs, degrees, ["node"], "count", "other")
        pairs = skew_aware_lookup(
            pairs, degrees.toDF("other", "of_other"), ["other"], "of_other", "node"
        )
        lower_degree_node = F.when(
            F.col("count") <= F.col("of_other"), F.col("node")
        ).otherwise(F.col("other"))
        pairs = materialize(
            pairs.select(
                "node", "other", F.pmod(lower_degree_node, F.lit(n_tiles)).alias("tile")
            ),
            "tiles",
        )
        texts = (
            pairs.select("tile", endpoints)
            .distinct()
            .join(self.open.select("node", "doc_id", "text"), "node")
        )
        texts = texts.withColumnRenamed("tile", "needed_in")
        verify_tile = partial(_verify_pairs, self.shingle_words, self.bands.min_percent)
        return (
            pairs.groupBy("tile")
            .cogroup(texts.groupBy("needed_in"))
            .applyInArrow(
                lambda tile_pairs, tile_texts: verify_tile(tile_pairs, tile_texts),
                ", ".join(f"{name} long" for name in _LINK_COLUMNS),
            )
        )

    def per_document(self, sets: DataFrame, id_col: str) -> DataFrame:
        """Look up each document's ``id_col`` in the materialized ``sets``, using its own id if it has no words."""
        sets = sets.select("fingerprint", "n_copies", id_col)
        joined = skew_aware_lookup(
            self.sizes.drop("places"),
            sets,
            ["fingerprint"],
            "n_copies",
            "doc_id",
            "left",
        )
        return joined.select(
            "doc_id", "n_shingles", F.coalesce(id_col, "doc_id").alias(id_col)
        )

    def _open_places(self, texts: DataFrame) -> DataFrame:
        """For each set, return the bands in which it has too few unique segments to rule out a match."""
        compute_keys = partial(_compute_segment_keys, self.shingle_words, self.bands)
        unshared_counts = _count_unshared_keys(
            map_blocks(texts, compute_keys, "doc_id long, band int, keys array<long>"),
            "band",
        )
        set_bands = self.distinct_sets.select(
            F.col("first_id").alias("doc_id"), "node", "n_shingles", F.inline("places")
        )
        set_bands = set_bands.join(unshared_counts, ["doc_id", "band"], "left")
        set_bands = set_bands.filter(F.zeroifnull("count") < F.col("needed")).groupBy(
            "doc_id", "node", "n_shingles"
        )
        return set_bands.agg(F.collect_list(F.struct("band", "needed")).alias("places"))

    def _mostly_shared(self, texts: DataFrame) -> DataFrame:
        """Keep the materialized ``texts`` that share enough tokens (``n_shared``) with others to meet the threshold."""
        texts = texts.repartition(_estimate_num_partitions(texts), "doc_id")
        unshared_counts = _count_unshared_keys(
            map_blocks(
                texts,
                partial(_compute_shingle_keys, self.shingle_words),
                "doc_id long, keys array<long>",
            )
        )
        n_shared = F.col("n_shingles") - F.zeroifnull("count")
        texts = texts.join(unshared_counts, "doc_id", "left").select(
            *texts.columns, n_shared.alias("n_shared")
        )
        return texts.filter(
            100 * F.col("n_shared") >= self.bands.min_percent * F.col("n_shingles")
        )


def _count_unshared_keys(sets: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``keys`` unique to each ``doc_id``. Partial aggregation combines duplicates before the shuffle."""
    by_key = sets.select("doc_id", *group_cols, F.explode("keys").alias("key")).groupBy(
        *group_cols, "key"
    )
    unshared_keys = by_key.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    ).filter(F.col("n") == 1)
    return unshared_keys.groupBy("doc_id", *group_cols).count()


def _estimate_num_partitions(sets: DataFrame) -> int:
    n_tokens = sets.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    return max(
        int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_tokens // _TOKENS_PER_TASK,
    )


def _find_connected_components(join: _JaccardJoin) -> DataFrame:
    """Return the ``root`` of each linked ``node``. The last pass is exhaustive; earlier passes only reduce its cost."""
    signatures = join.signatures()
    compared_pairs = materialize(_generate_initial_pairs(signatures), "pairs")
    roots = connected_components(
        join.verify(compared_pairs).select("node", "other"), _HUB_DEGREE
    )
    sample_size = 1
    entries = _build_inverted_index(_with_component(signatures, roots))
    while True:
        index = _materialize_shared_entries(entries, join.bands.min_percent)
        probes = materialize(_allocate_probes(index, join.bands.min_percent), "probes")
        sample_size = sample_size * _SAMPLE_GROWTH
        n_postings, n_sampled_postings = probes.agg(
            F.sum("length"), F.sum(F.least("length", F.lit(sample_size)))
        ).first()
        if not n_postings:
            return roots
        if n_postings <= _MIN_SAVING * n_sampled_postings:
            sample_size = math.inf
        symmetric_pairs = compared_pairs.select("node", "other").union(
            compared_pairs.select("other", "node")
        )
        pairs = _generate_candidate_pairs(join, probes, index, sample_size).join(
            symmetric_pairs, ["node", "other"], "left_anti"
        )
        pairs = materialize(pairs, "pairs")
        roots = connected_components(
            roots.union(join.verify(pairs).select("node", "other")), _HUB_DEGREE
        )
        if sample_size == math.inf:
            return roots
        compared_pairs = compared_pairs.unionByName(pairs)
        entries = _with_component(index.select(entries.columns), roots)


def _generate_initial_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each ``node`` with the few ``other`` nodes that most often represent its first segments' posting lists.

    A list's representative is the set with the highest fraction of shared tokens, which tends to match the most sets.
    """
    rank = F.struct(
        (-F.col("n_shared") / F.col("n_shingles")).alias("oddness"), "node"
    ).alias("own_rank")
    first_segments = signatures.select(
        "node", "n_shingles", rank, F.inline(F.slice("whole", 1, _FIRST_SEGMENTS))
    )
    first_segments = materialize(first_segments.drop("segment"), "first-segments")
    representatives = first_segments.groupBy("signature").agg(
        F.min("own_rank").alias("head"), F.count("*").alias("n")
    )
    candidates = skew_aware_lookup(
        first_segments,
        materialize(representatives.filter("n > 1"), "heads"),
        ["signature"],
        "n",
        "node",
    )
    candidates = (
        candidates.filter("head < own_rank")
        .groupBy("node", F.col("head.node").alias("other"), "n_shingles")
        .count()
    )
    return top_rows(
        candidates, _FIRST_PARTNERS, [F.desc("count"), "other"], by=["node"]
    ).drop("count", "rank")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _build_inverted_index(signatures: DataFrame) -> DataFrame:
    """Explode to one row per segment ``signature``, with ``is_whole`` false for one-deletion signatures."""
    passthrough_cols = signatures.drop("whole", "shortened").columns
    unpivoted = signatures.selectExpr(
        *passthrough_cols,
        "stack(2, true, whole, false, shortened) AS (is_whole, signatures)",
    )
    return unpivoted.select(*passthrough_cols, "is_whole", F.inline("signatures"))


def _materialize_shared_entries(entries: DataFrame, min_percent: int) -> DataFrame:
    """Materialize the entries that could match another ``component``, with posting list statistics.

    ``whole`` and ``shortened`` hold the ``length`` and ``lowest`` component of the signature's two posting lists.
    ``largest`` is the size of the largest set in either list.
    """
    is_whole = F.col("is_whole")
    component = F.col("component")
    signature_stats = entries.groupBy("signature").agg(
        F.count("*").alias("n"),
        F.count_if(is_whole).alias("n_whole"),
        F.min(F.when(is_whole, component)).alias("lowest_whole"),
        F.min(F.when(~is_whole, component)).alias("lowest_shortened"),
        F.max(component).alias("highest"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
    )
    is_shared = (F.col("n_whole") > 0) & (
        F.least("lowest_whole", "lowest_shortened") < F.col("highest")
    )
    # Always keep hot signatures, so that the skew-aware join knows to salt them.
    signature_stats = materialize(
        signature_stats.filter(is_shared | (F.col("n") > MIN_ROWS_PER_SALT)), "lists"
    )
    lengths = {"whole": F.col("n_whole"), "shortened": F.col("n") - F.col("n_whole")}
    list_stats_cols = (
        F.struct(length.alias("length"), F.col(f"lowest_{kind}").alias("lowest")).alias(
            kind
        )
        for kind, length in lengths.items()
    )
    shared = skew_aware_lookup(
        entries, signature_stats, ["signature"], "n", "node"
    ).filter(is_shared)
    shared = shared.filter(
        meets_jaccard_threshold(
            F.col("n_shared"), F.col("n_shingles"), F.col("smallest"), min_percent
        )
    )
    return materialize(
        shared.select(*entries.columns, *list_stats_cols, "largest"), "index"
    )


def _allocate_probes(index: DataFrame, min_percent: int) -> DataFrame:
    """Select the posting lists each set must probe, skipping the most expensive surplus units in each band.

    Either side of a matching pair would find the other, so a set probes only for lower component ids. A posting list
    that contains none has zero cost.
    """

    def build_probe(unit: Column, kind: str) -> Column:
        fields = (F.col(kind)[name].alias(name) for name in ("length", "lowest"))
        return F.struct(
            unit.alias("unit"),
            "signature",
            F.lit(kind == "whole").alias("is_whole"),
            *fields,
        )

    def unit_cost(unit: int) -> Column:
        return F.sum(
            F.when(F.col("list.unit") == unit, F.col("list.length")).otherwise(0)
        )

    set_band_cols = ["node", "component", "n_shingles", "band", "n_units", "needed"]
    is_whole = F.col("is_whole")
    whole_probe = build_probe(F.when(is_whole, 1).otherwise(2), "whole")
    probe_options = F.explode(
        F.array(whole_probe, F.when(is_whole, build_probe(F.lit(2), "shortened")))
    ).alias("list")
    probe_options = index.select(
        *set_band_cols, "segment", "largest", probe_options
    ).filter(F.col("list.lowest") < F.col("component"))
    segments = probe_options.repartition("node").groupBy(*set_band_cols, "segment")
    # The second unit requires the first, so if the second is cheaper, assign both their mean cost.
    mean_cost = (unit_cost(1) + unit_cost(2)) / 2
    costs = F.array(
        F.least(unit_cost(1), mean_cost), F.greatest(unit_cost(2), mean_cost)
    )
    segments = segments.agg(
        costs.alias("costs"),
        F.collect_list("list").alias("lists"),
        F.max("largest").alias("size"),
    )
    units = segments.select(
        *set_band_cols,
        "segment",
        "lists",
        "size",
        F.posexplode("costs").alias("index", "cost"),
    )
    band_window = Window.partitionBy("node", "band")
    rank = F.row_number().over(
        band_window.orderBy(F.desc("cost"), "segment", F.desc("index"))
    )
    units = units.withColumns({"rank": rank, "size": F.max("size").over(band_window)})
    n_required = F.least(
        "needed",
        F.expr(
            f"(n_shingles + size) * {100 - min_percent} div {100 + min_percent} + 1"
        ),
    )
    selected_units = units.filter(F.col("rank") > F.col("n_units") - n_required)
    probes = selected_units.select(
        "node", "component", "n_shingles", "index", F.inline("lists")
    )
    return probes.filter(F.col("unit") == F.col("index") + 1).drop("unit", "index")


def _generate_candidate_pairs(
    join: _JaccardJoin, probes: DataFrame, index: DataFrame, sample_size: float
) -> DataFrame:
    """Pair each probing ``node`` with about ``sample_size`` ``other`` nodes per posting list, or all if fewer."""
    length = F.when(F.col("is_whole"), F.col("whole.length")).otherwise(
        F.col("shortened.length")
    )
    postings = index.filter((F.col("node") / 2.0**64 + 0.5) * length <= sample_size)
    join_keys = ["signature", "is_whole"]
    postings = postings.select(*join_keys, "node", "component")
    # Salt each posting list across a grid of tasks: probes are split by row and postings by column.
    side_sizes = {
        "n_rows": F.count("*"),
        "n_columns": F.least(F.max("length"), F.lit(sample_size)),
    }
    grids = probes.groupBy(*join_keys).agg(
        *(F.ceil(n / MIN_ROWS_PER_SALT).alias(name) for name, n in side_sizes.items())
    )
    grids = materialize(
        grids.withColumn("n", F.greatest(*side_sizes) * MIN_ROWS_PER_SALT), "grids"
    )

    def salt_and_replicate(
        df: DataFrame, alias: str, salt_axis: str, replicate_axis: str
    ) -> DataFrame:
        enriched = skew_aware_lookup(df, grids, join_keys, "n", "node").join(
            join.sketches, "node"
        )
        replica_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)
        ).alias(replicate_axis)
        endpoint = F.struct("node", "component", "sketch").alias(alias)
        return enriched.select(
            *join_keys,
            endpoint,
            F.pmod("node", f"n_{salt_axis}s").alias(salt_axis),
            replica_salts,
        )

    candidates = salt_and_replicate(probes, "one", "row", "column").join(
        salt_and_replicate(postings, "other", "column", "row"),
        [*join_keys, "row", "column"],
    )
    left, right = F.col("one"), F.col("other")
    candidates = candidates.filter(
        (right.component < left.component)
        & may_link(left.sketch, right.sketch, join.bands.min_percent)
    )
    return candidates.select(
        "one.node", right.node.alias("other"), "one.sketch.n_shingles"
    ).distinct()


def _compute_set_stats(
    shingle_words: int, bands: SizeBands, block: pa.RecordBatch
) -> dict:
    sets = ShingleSets(block["text"], shingle_words)
    set_idx, band, n_required = bands.places(sizes := np.diff(sets.offsets))
    set_bands = pa.StructArray.from_arrays(
        [band.astype(np.int32), n_required], ["band", "needed"]
    )
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sizes,
        "fingerprint": sets.fingerprints(),
        "places": to_list_array(
            set_bands, set_idx.searchsorted(np.arange(len(block) + 1))
        ),
    }


def _compute_segment_keys(
    shingle_words: int, bands: SizeBands, block: pa.RecordBatch
) -> dict:
    sets = ShingleSets(block["text"], shingle_words)
    set_idx, band, _ = bands.places(np.diff(sets.offsets))
    whole_signatures, _ = bands.signatures(sets.hashes, sets.offsets, set_idx, band)
    return {
        "doc_id": block["doc_id"].take(set_idx),
        "band": band,
        "keys": to_list_array(whole_signatures.values, whole_signatures.offsets),
    }


def _compute_shingle_keys(shingle_words: int, block: pa.RecordBatch) -> dict:
    sets = ShingleSets(block["text"], shingle_words)
    return {
        "doc_id": block["doc_id"],
        "keys": to_list_array(sets.hashes.view(np.int64), sets.offsets),
    }


def _compute_parities(shingle_words: int, block: pa.RecordBatch) -> dict:
    sets = ShingleSets(block["text"], shingle_words)
    return {
        "node": block["node"],
        "n_shingles": np.diff(sets.offsets),
        "parities": to_list_array(*sets.parities()),
    }


def _compute_deletion_neighbourhoods(
    shingle_words: int, bands: SizeBands, block: pa.RecordBatch
) -> dict:
    def to_arrow(signatures: Signatures) -> pa.ListArray:
        fields = [signatures.values, signatures.segment.astype(np.int32)]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["signature", "segment"]),
            signatures.offsets,
        )

    sets = ShingleSets(block["text"], shingle_words)
    set_idx = pc.list_parent_indices(block["places"]).to_numpy()
    band, n_required = (
        field.to_numpy() for field in block["places"].flatten().flatten()
    )
    whole_signatures, deletion_signatures = bands.signatures(
        sets.hashes, sets.offsets, set_idx, band
    )
    return {
        "node": block["node"].take(set_idx),
        "n_shingles": block["n_shingles"].take(set_idx),
        "n_shared": block["n_shared"].take(set_idx),
        "band": band,
        "n_units": 2 * bands.n_segments[band],
        "needed": n_required,
        "whole": to_arrow(whole_signatures),
        "shortened": to_arrow(deletion_signatures),
    }


def _verify_pairs(
    shingle_words: int, min_percent: int, pairs: pa.Table, texts: pa.Table
) -> pa.Table:
    sets = []
    for block in blocks(texts.to_batches()):
        block_sets = ShingleSets(block["text"], shingle_words)
        sets += np.split(block_sets.hashes, block_sets.offsets[1:-1])
    left_idx, right_idx = (
        pc.index_in(pairs[endpoint], texts["node"]).to_numpy()
        for endpoint in ("node", "other")
    )
    n_common = np.array(
        [
            _count_common_tokens(sets[a], sets[b])
            for a, b in zip(left_idx.tolist(), right_idx.tolist())
        ],
        np.int64,
    )
    sizes = np.array(list(map(len, sets)), np.int64)
    n_union = sizes[left_idx] + sizes[right_idx] - n_common
    ids = texts["doc_id"].take(left_idx), texts["doc_id"].take(right_idx)
    overlaps = pa.table(
        [pairs["node"], pairs["other"], *ids, n_common, n_union], _LINK_COLUMNS
    )
    return overlaps.filter(100 * n_common >= min_percent * n_union)


def _count_common_tokens(tokens: np.ndarray, other_tokens: np.ndarray) -> int:
    return np.count_nonzero(
        other_tokens.take(other_tokens.searchsorted(tokens), mode="clip") == tokens
    )
