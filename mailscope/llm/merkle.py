"""Build a Merkle manifest of a dataset and generate inclusion proofs for its rows.

Each source has one tree whose leaves are its rows, sorted by id. The roots of these trees, the *subroots*, are in turn
the leaves of a tree over the sources. A node is the SHA-256 of its children's concatenated hex digests.

Only every ``stride``-th level is stored. To generate proofs, the stored nodes of each aligned subtree are collected
into one row, the levels above them are recomputed, and sibling digests are added to the proofs top-down. The upper part
of a proof is therefore shuffled once per subtree, and a full proof exists only in the task that uses it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.session import create_small_dataframe
from mailscope.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<place: int, siblings: array<string>>>"

_NODES_SCHEMA = "tree struct<source: string>, position long, height int, digest string, source string, doc_id long"
_SUMMARY_SCHEMA = "root string, fields array<string>, fan_out int, stride int, rows_top int, sources_top int"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's SHA-256 digest. Each field is encoded as ``<byte length>:<value>``, or as ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof, without a manifest. Returns null for a null leaf."""

    def hash_with_siblings(digest: Column, step: Column) -> Column:
        return _combine_digests(F.array_insert(step.siblings, step.place + 1, digest))

    return F.when(leaf.isNotNull(), F.aggregate(proof, leaf, hash_with_siblings))


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered bottom-up and left to right."""
    return _combine_digests(F.flatten(proof.siblings))


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = FIELDS,
    fan_out: int = 16,
    stride: int = 2,
) -> Manifest:
    """Hash the ``fields`` of every row and write every ``stride``-th tree level to the new directory ``path``.

    Each group of ``fan_out`` consecutive nodes is hashed into a parent until one node remains. A level's last group may
    be as small as one node. A single leaf is its own root. Each row in a task holds ``fan_out ** stride`` digests.

    Every row is a leaf, including duplicates. Null sources and ids sort first, and ties on id are broken by digest.
    Null and empty texts hash differently, texts are never truncated, and columns outside ``fields`` are ignored.
    Empty input produces a null root and no proofs.
    """
    if fan_out < 2 or stride < 1:
        raise ValueError(
            "A manifest needs a fan-out of at least 2 and a stride of at least 1."
        )
    spark = docs.sparkSession
    rows, sources = (
        _MerkleForest(spark, f"{path}/{name}", fan_out, stride)
        for name in ("rows", "sources")
    )
    source = F.col("source").cast("string").alias("source")
    leaves = docs.select(
        source, F.col("doc_id").cast("long"), leaf_digest(fields).alias("digest")
    )
    rows_root_level = rows.write(leaves.withColumn("tree", F.struct("source")))
    global_tree_key = F.struct(F.lit(None).cast("string").alias("source"))
    subroots = rows.level(rows_root_level).select(
        "tree.source", "doc_id", "digest", global_tree_key.alias("tree")
    )
    sources_root_level = sources.write(subroots)
    root = sources.level(sources_root_level).agg(F.max("digest")).first()[0]
    summary = [
        (root, list(fields), fan_out, stride, rows_root_level, sources_root_level)
    ]
    create_small_dataframe(spark, summary, _SUMMARY_SCHEMA).write.parquet(
        f"{path}/summary"
    )
    return Manifest(spark, path)


class Manifest:
    """Reader for :func:`write_manifest` output. The summary is written last, so a partial write cannot be opened."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        self.root, self.fields, fan_out, stride, self._rows_top, self._sources_top = (
            summary
        )
        self._rows, self._sources = (
            _MerkleForest(spark, f"{path}/{name}", fan_out, stride)
            for name in ("rows", "sources")
        )

    def proofs(self, predicate: Column | None = None) -> DataFrame:
        """Return ``doc_id, source, leaf, subroot, root, proof`` for each row, optionally filtered by id or source.

        A proof lists, from the leaf up, each node's index under its parent (``place``) and its ``siblings``.
        Only the subtrees that contain a row matching ``predicate`` are recomputed.
        """
        leaves = self._rows.level(0)
        if predicate is None:
            return self._prove(leaves)
        return self._prove(self._rows.whole_subtrees(leaves, predicate)).filter(
            predicate
        )

    def verify(self, replica: DataFrame) -> DataFrame:
        """Verify ``replica``, returning :meth:`proofs` with each row's ``folded_root`` and a ``verified`` flag.

        ``folded_root`` is the root recomputed from the replica's row, or null if that row is missing. An id found only
        in the replica gets a row without a proof. If changed rows share an id, the minimum digest is used. Duplicate
        counts are not compared.
        """
        leaves = self._rows.level(0)
        join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("id")
        digests = materialize(
            replica.select(
                join_key, leaf_digest(self.fields).alias("digest")
            ).distinct(),
            "digests",
        )
        changed = digests.join(
            leaves.select("digest").distinct(), "digest", "left_anti"
        )
        changed = materialize(
            changed.groupBy("id").agg(F.min("digest").alias("changed")), "changed"
        )
        joined = leaves.select("*", join_key).join(changed, "id", "left")
        joined = joined.join(
            digests.select("digest", F.col("digest").alias("intact")), "digest", "left"
        )
        proofs = self._prove(
            joined.select(
                *leaves.columns, F.coalesce("intact", "changed").alias("claim")
            ),
            "claim",
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("claim"), F.col("proof"))
        ).drop("claim")
        added = changed.join(
            leaves.select(join_key).distinct(), "id", "left_anti"
        ).select("id.doc_id")
        result = recomputed.unionByName(added, allowMissingColumns=True)
        return result.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def _prove(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        root_node = self._sources.level(self._sources_top).select(
            "tree", "position", F.array().cast(PROOF_TYPE).alias("proof")
        )
        source_proofs = self._sources.descend(
            root_node, self._sources_top, self._sources.level(0)
        )
        subroots = source_proofs.select(
            F.struct("source").alias("tree"),
            F.lit(0).alias("position"),
            "proof",
            F.col("digest").alias("subroot"),
        )
        leaf = F.col("digest").alias("leaf")
        root = F.lit(self.root).cast("string").alias("root")
        row_proofs = self._rows.descend(subroots, self._rows_top, leaves)
        return row_proofs.select(
            "doc_id", "source", leaf, "subroot", root, "proof", *extra_cols
        )


@dataclass(frozen=True)
class _MerkleForest:
    """Merkle trees with every ``stride``-th level stored as a table. Levels above a tree's ``height`` copy its root."""

    spark: SparkSession
    path: str
    fan_out: int
    stride: int

    def level(self, number: int) -> DataFrame:
        return self.spark.read.schema(_NODES_SCHEMA).parquet(
            f"{self.path}/level={number}"
        )

    def write(self, leaves: DataFrame) -> int:
        """Write the levels and return the number of the root level, which has one node per tree."""
        self._numbered(leaves).write.parquet(f"{self.path}/level=0")
        level = 0
        height = self.level(0).agg(F.zeroifnull(F.max("height"))).first()[0]
        while level < height:
            nodes = self._subtrees(self.level(level), level).select(
                "tree", "position", "height", "node.digest"
            )
            level += self.stride
            nodes.write.parquet(f"{self.path}/level={level}")
        return level

    def whole_subtrees(self, leaves: DataFrame, predicate: Column) -> DataFrame:
        """Return all leaves of the aligned subtrees that contain a leaf matching ``predicate``."""
        keyed_leaves = leaves.withColumn("subtree", self._subtree())
        subtree_keys = (
            keyed_leaves.filter(predicate).select("tree", "subtree").distinct()
        )
        return keyed_leaves.join(subtree_keys, subtree_keys.columns, "left_semi").drop(
            "subtree"
        )

    def descend(
        self, roots: DataFrame, root_level: int, leaves: DataFrame
    ) -> DataFrame:
        """Extend the ``proof`` of each tree's root down to its ``leaves``, preserving both inputs' other columns."""
        inherited_cols = roots.drop("tree", "position").columns
        if not root_level:
            return leaves.join(roots, ["tree", "position"])
        proofs = roots
        for base_level in reversed(range(0, root_level, self.stride)):
            subtrees = self._subtrees(
                self.level(base_level) if base_level else leaves, base_level
            )
            proofs = subtrees.join(
                proofs.select("tree", "position", *inherited_cols), ["tree", "position"]
            )
            for level in reversed(range(base_level, base_level + self.stride)):
                proofs = self._to_children(proofs, level)
            proofs = proofs.select("tree", *inherited_cols, "node.*")
        return proofs

    def _numbered(self, leaves: DataFrame) -> DataFrame:
        """Add each leaf's ``position`` and its tree's ``height``. Large trees are numbered across range partitions."""
        row_id = F.monotonically_increasing_id()
        # Materialize because sorting scans its input twice. The row id lets it split duplicates across partitions.
        leaves = materialize(leaves.withColumn("serial", row_id), "leaves")
        ordered = leaves.orderBy("source", "doc_id", "digest", "serial")
        ordered = materialize(
            ordered.withColumns({"range": F.spark_partition_id(), "serial": row_id}),
            "sorted-leaves",
        )
        partitions = ordered.groupBy("tree", "range").agg(
            F.count("*").alias("n"), F.max("serial").alias("last")
        )
        by_tree = Window.partitionBy("tree")
        offset = F.sum("n").over(by_tree.orderBy("range")) - 1 - F.col("last")
        partitions = partitions.select(
            "tree",
            "range",
            offset.alias("shift"),
            F.sum("n").over(by_tree).alias("n_leaves"),
        )
        spans = F.lit(
            [
                self.fan_out**level
                for level in range(math.ceil(62 / math.log2(self.fan_out)))
            ]
        )
        partitions = partitions.withColumn(
            "height", F.size(F.filter(spans, lambda span: span < F.col("n_leaves")))
        )
        numbered = ordered.join(materialize(partitions, "ranges"), ["tree", "range"])
        position = (F.col("serial") + F.col("shift")).alias("position")
        return numbered.select("tree", position, "height", "digest", "source", "doc_id")

    def _subtree(self) -> Column:
        return F.expr(f"position div {self.fan_out**self.stride}")

    def _subtrees(self, nodes: DataFrame, base_level: int) -> DataFrame:
        """Build each aligned subtree above the ``nodes`` at ``base_level`` as a ``node`` with nested ``children``."""
        node = F.struct("position", *nodes.drop("tree", "position", "height").columns)
        subtrees = nodes.groupBy("tree", self._subtree().alias("subtree"))
        subtrees = subtrees.agg(
            F.max("height").alias("height"),
            F.sort_array(F.collect_list(node)).alias("nodes"),
        )
        for level in range(base_level, base_level + self.stride):
            subtrees = subtrees.withColumn(
                "nodes", self._parents(F.col("nodes"), level)
            )
        return subtrees.select(
            "tree",
            F.col("subtree").alias("position"),
            "height",
            F.col("nodes")[0].alias("node"),
        )

    def _parents(self, nodes: Column, level: int) -> Column:
        def build_parent(children: Column) -> Column:
            digest = F.when(
                F.col("height") > level, _combine_digests(children.digest)
            ).otherwise(children[0].digest)
            return F.struct(digest.alias("digest"), children.alias("children"))

        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(self.fan_out))
        return F.transform(
            F.transform(starts, lambda start: F.slice(nodes, start, self.fan_out)),
            build_parent,
        )

    def _to_children(self, parents: DataFrame, level: int) -> DataFrame:
        """Explode each ``node`` into its children at ``level`` and prepend each child's siblings to its ``proof``."""
        other_cols = parents.drop("node").columns
        digests = F.col("run")
        index = F.col("place")
        children = parents.select(
            *other_cols, "node.children", F.col("node.children.digest").alias("run")
        )
        children = children.select(
            *other_cols, digests, F.posexplode_outer("children").alias("place", "node")
        )
        siblings = F.concat(
            F.slice(digests, 1, index), F.slice(digests, index + 2, self.fan_out)
        )
        extended_proof = F.concat(
            F.array(F.struct(index, siblings.alias("siblings"))), "proof"
        )
        proof = F.when(F.col("height") > level, extended_proof).otherwise(
            F.col("proof")
        )
        return children.withColumn("proof", proof).drop("run", "place")


def _combine_digests(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)
