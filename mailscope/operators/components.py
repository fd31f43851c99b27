"""Find connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of
any length converges in a roughly logarithmic number of steps, and the number of edges never grows.

Edges are directed from ``node`` to a smaller ``other``. Both steps need each node's minimum neighbour. For
hubs (high-degree nodes) it is aggregated and broadcast, so that their edges can be salted across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from mailscope.operators.skew import salt
from mailscope.session import create_small_dataframe
from mailscope.sources.scratch import materialize

MIN_HUB_DEGREE = 10_000
_MAX_HUBS = 100_000


def connected_components(
    edges: DataFrame, min_hub_degree: int = MIN_HUB_DEGREE
) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    current_edges = _materialize_edges(
        edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
    )
    hub_threshold = max(min_hub_degree, 2 * current_edges.count() // _MAX_HUBS)
    while True:
        needs_iteration, hubs = _check_convergence_and_hubs(
            current_edges, hub_threshold
        )
        if not needs_iteration:
            return current_edges.withColumnRenamed("other", "root")
        current_edges = _materialize_edges(
            _small_star(_large_star(current_edges, hubs), hubs)
        )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.toDF("node", "other").filter(F.col("node") != F.col("other")).distinct(),
        "edges",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _check_convergence_and_hubs(edges: DataFrame, hub_threshold: int) -> Row:
    """Return whether to iterate again (a node with a smaller neighbour has degree > 1) and the small list of hubs."""
    node = F.col("node")
    min_neighbour = F.col("lowest")
    degree = F.col("degree")
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy(node)
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    hubs = F.collect_list(F.when(degree > hub_threshold, F.struct(node)))
    return node_stats.agg(
        F.bool_or((min_neighbour < node) & (degree > 1)), hubs
    ).first()


def _with_min_neighbour(edges: DataFrame, hubs: list[Row]) -> DataFrame:
    """Add ``lowest``, the minimum ``other`` over all edges with the same ``node``."""
    if not hubs:
        return edges.withColumn(
            "lowest", F.min("other").over(Window.partitionBy("node"))
        )
    hub_edges = edges.join(
        F.broadcast(create_small_dataframe(edges.sparkSession, hubs, "node long")),
        "node",
    )
    hub_min_neighbours = hub_edges.groupBy("node").agg(F.min("other").alias("lowest"))
    salted_window = Window.partitionBy(
        "node", F.when(F.col("lowest").isNotNull(), salt("other"))
    )
    min_neighbour = F.coalesce("lowest", F.min("other").over(salted_window))
    return edges.join(F.broadcast(hub_min_neighbours), "node", "left").withColumn(
        "lowest", min_neighbour
    )


def _large_star(edges: DataFrame, hubs: list[Row]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges), hubs).filter(
        F.col("other") > F.col("node")
    )
    return edges_to_larger.select("other", F.least("node", "lowest")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame, hubs: list[Row]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them.

    A large-star step never increases a node's out-degree, so the hubs detected before it are still valid.
    """
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges, hubs).select(source_node, "lowest")
