"""Hard negative mining for contrastive training: rows of another label that score just below an anchor's positives.

Similar anchors are partitioned into blocks, and a minimum spanning tree is built for each block. Each task processes
one tree and one shard of the rows. It scores the rows against the root; at every other anchor it only scores rows whose
bounds, propagated from the parent, overlap a score window. The result is exact, and how much is pruned depends on how
close together the anchors are. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.llm.anchor_trees import TreeSearch, build_spanning_tree
from mailscope.llm.blocks import expand_group_indices
from mailscope.operators.ranking import with_row_number, top_rows
from mailscope.sources.scratch import materialize

ANCHORS_PER_TREE = 4096
VALUES_PER_SHARD = 1 << 22

_MAX_SCORE = 2**63 - 1
_MAX_SQUARED_NORM = 0.99 * _MAX_SCORE
_SIGN_BITS = 32
_RESULT_COLUMNS = ["anchor_id", "window", "vec_id", "score"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
    anchors_per_tree: int = ANCHORS_PER_TREE,
) -> DataFrame:
    """Mine training triplets from a DataFrame of ``vec_id``, ``embedding`` and an integer ``label``.

    Each component is multiplied by ``scale`` and rounded down, and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, with ties going to the smaller id. For each row matching ``is_anchor``,
    the positives are the top ``n_positives`` other rows with the same label. Each positive is paired with the top
    ``n_negatives`` rows of other labels that score within ``percent_range`` (inclusive) of its score, so a positive
    that scores below zero gets none. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if its squared
    norm would overflow 64 bits. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id,
    keeping the one with the greatest label and vector. Other columns are ignored, and an empty input returns no rows.
    """
    rows = materialize(_quantise_embeddings(embeddings, is_anchor, scale), "vectors")
    n_rows, n_anchors, n_dims = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
    ).first()
    rows_per_shard = max(VALUES_PER_SHARD // (n_dims or 1), 1)
    anchors_per_tree = min(anchors_per_tree, rows_per_shard)
    anchors = materialize(
        _build_anchor_trees(rows.filter("is_anchor"), anchors_per_tree), "anchor-trees"
    )
    n_trees = max(math.ceil(n_anchors / anchors_per_tree), 1)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = partial(
        _search_top_n,
        rows,
        n_trees,
        math.ceil(max(n_rows / rows_per_shard, n_partitions / n_trees)),
    )

    unbounded_window = F.array(F.lit([-_MAX_SCORE, _MAX_SCORE]))
    positives = search(
        anchors.withColumn("windows", unbounded_window), True, n_positives
    )
    positives = positives.selectExpr(
        "anchor_id", "rank - 1 AS window", "vec_id AS positive_id", "score AS positive"
    )
    positives = materialize(positives, "positives")

    lower, upper = (
        F.col("positive").cast("decimal(20, 0)") * percent / 100
        for percent in percent_range
    )
    bounds = F.array(
        *(
            F.greatest(F.least(bound, F.lit(_MAX_SCORE)), F.lit(-_MAX_SCORE))
            for bound in (lower, upper)
        )
    )
    window = F.struct(
        "window",
        F.array(F.ceil(bounds[0]), F.floor(bounds[1]))
        .cast("array<long>")
        .alias("ends"),
    )
    windows = positives.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(window)).ends.alias("windows")
    )
    negatives = search(anchors.join(windows, "anchor_id", "left"), False, n_negatives)
    return negatives.join(positives, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("positive").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return ``vec_id``, ``label``, the integer ``vector`` and ``is_anchor`` for valid rows, deduplicated by id."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        scaled.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    # A null component makes this sum null, and Spark orders NaN above any number, so the norm filter drops both.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_rows = rows.dropna(subset=["vec_id", "label"]).filter(
        squared_norm < _MAX_SQUARED_NORM
    )
    row = F.struct(
        "label",
        F.transform("vector", lambda x: F.floor(x)).alias("vector"),
        "is_anchor",
    )
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.max(row).alias("row"))
        .select("vec_id", "row.*")
    )


def _build_anchor_trees(anchors: DataFrame, anchors_per_tree: int) -> DataFrame:
    """Assign each anchor a ``tree``, its index in that tree (``place``) and the index of its ``parent``.

    Anchors are sorted by label and by the signs of their leading components before being partitioned into trees, which
    keeps similar anchors together.
    """

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("anchor_id")
        order, parent = build_spanning_tree(*_to_padded_matrices(block["vector"]))
        indexed = block.take(order).append_column(
            "place", pa.array(np.arange(len(block)))
        )
        return indexed.append_column("parent", pa.array(parent))

    signs = F.transform(F.slice("vector", 1, _SIGN_BITS), lambda x: x >= 0)
    anchors = anchors.select(
        F.col("vec_id").alias("anchor_id"), "label", "vector", signs.alias("signs")
    )
    numbered = with_row_number(anchors, ["label", "signs", "anchor_id"], "number")
    blocks = numbered.selectExpr(
        "anchor_id",
        "label",
        "vector",
        f"int((number - 1) div {anchors_per_tree}) AS tree",
    )
    schema = "anchor_id long, label long, vector array<long>, tree int, place long, parent long"
    return blocks.groupBy("tree").applyInArrow(build_tree, schema)


def _search_top_n(
    rows: DataFrame,
    n_trees: int,
    n_shards: int,
    anchors: DataFrame,
    same_label: bool,
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per anchor and ``window`` with ``score`` and ``rank``, excluding the anchor itself."""
    n_with_anchor = n + same_label

    def search_tile(tree: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.zeros((len(_RESULT_COLUMNS), 0), np.int64)]
        if len(tree) and len(shard):
            tree, shard = tree.sort_by("place"), shard.sort_by("vec_id")
            anchor_vectors, row_vectors = _to_padded_matrices(
                tree["vector"], shard["vector"]
            )
            windows = [
                anchor_windows or [] for anchor_windows in tree["windows"].to_pylist()
            ]
            search = TreeSearch(
                anchor_vectors,
                tree["label"].to_numpy(),
                tree["parent"].to_numpy(),
                windows,
            )
            anchor_ids, vec_ids, labels = map(
                np.asarray, (tree["anchor_id"], shard["vec_id"], shard["label"])
            )
            for anchor_idx, window, top_indices, scores in search.best(
                row_vectors, labels, same_label, n_with_anchor
            ):
                results.append(
                    np.stack(
                        np.broadcast_arrays(
                            anchor_ids[anchor_idx], window, vec_ids[top_indices], scores
                        )
                    )
                )
        return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    shards = rows.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    )
    shards = shards.withColumn("tree", explode_range(n_trees)).groupBy("tree", "shard")
    tiles = (
        anchors.withColumn("shard", explode_range(n_shards))
        .groupBy("tree", "shard")
        .cogroup(shards)
    )
    candidates = tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    return top_rows(
        candidates.filter("vec_id <> anchor_id"),
        n,
        [F.desc("score"), "vec_id"],
        by=["anchor_id", "window"],
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    column_lengths = [pc.list_value_length(vectors).to_numpy() for vectors in columns]
    matrices = [
        np.zeros((len(lengths), max(map(np.max, column_lengths))), np.int64)
        for lengths in column_lengths
    ]
    for matrix, vectors, lengths in zip(matrices, columns, column_lengths):
        matrix[expand_group_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrices
