"""Mix sources to target weights with hierarchical token budgets, using only DataFrame functions.

A token budget is allocated top-down through a hierarchy such as domain, language, source. Each node's budget is split
among its children by weight, capped at each subtree's capacity, and any excess is redistributed to siblings. A
shortfall propagates to the next ancestor only when all siblings are at capacity. Each leaf then samples documents up to
its budget, in a different seeded order per epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.llm.documents import deduplicate_by_key
from mailscope.operators.skew import skew_aware_lookup
from mailscope.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 40


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy. Its nodes are the values of ``column``, which defaults to the column called ``name``.

    ``weights`` are relative to a node's siblings. Each key is either a node value or a tuple with the full path, which
    scopes the weight to one parent. Unlisted nodes, including the null node, use ``default_weight``.
    """

    name: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    column: Column | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default_weight, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.name} must be finite and not negative."
            )

    def value(self) -> Column:
        """Return a document's node value at this level."""
        return (F.col(self.name) if self.column is None else self.column).cast("string")

    def weight(self, path: Column) -> Column:
        """Return the weight of the last node in ``path``."""
        by_path, by_value = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                by_path.append(F.when(path == F.lit(list(key)), float(weight)))
            else:
                by_value.append(F.when(F.element_at(path, -1) == key, float(weight)))
        return F.coalesce(*by_path, *by_value, F.lit(float(self.default_weight)))


@dataclass(frozen=True)
class Mixture:
    """The leaf budgets and document selection returned by :func:`mix_sources`.

    ``leaves`` has each leaf's ``path``, ``n_docs``, ``leaf_tokens`` and ``budget``.

    ``selection`` has one row per selected document and epoch: ``doc_id``, a column per level, a zero-based ``epoch``,
    ``n_tokens``, the ``token_offset`` in the leaf's token stream, and ``tokens_used``, which is less than ``n_tokens``
    only when the budget runs out mid-document. A leaf's ``tokens_used`` therefore sum exactly to its budget.
    """

    leaves: DataFrame
    selection: DataFrame


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    n_tokens: Column | None = None,
) -> Mixture:
    """Sample ``total_tokens`` tokens (default: the corpus size), using each document at most ``max_epochs`` times.

    Tokens are words split on ASCII whitespace, unless ``n_tokens`` provides actual counts. If the nodes with positive
    weight cannot supply the total, their full capacity is used. Documents without tokens, including null texts, are
    never selected. A null at any level forms its own node. Ties in the seeded order go to the smaller ``doc_id``, and
    null and duplicate ids are handled by :func:`deduplicate_by_key`. Texts are never truncated, columns that no level
    uses are ignored, and empty input produces no rows.
    """
    token_count = (
        F.regexp_count("text", F.lit(_WORD_PATTERN)) if n_tokens is None else n_tokens
    )
    path = F.array(*(level.value() for level in levels)).alias("path")
    doc_sizes = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long"), path, token_count.cast("long").alias("n_tokens")
    )
    doc_sizes = materialize(doc_sizes, "document-sizes").filter(F.col("n_tokens") > 0)
    leaves = doc_sizes.groupBy("path").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("leaf_tokens")
    )
    leaves = materialize(
        _allocate_budgets(
            materialize(leaves, "leaves"), levels, total_tokens, max_epochs
        ),
        "budgets",
    )

    level_cols = [
        F.col("path")[depth].alias(level.name) for depth, level in enumerate(levels)
    ]
    selection = _select_within_budget(doc_sizes, leaves, seed)
    return Mixture(
        leaves,
        selection.select(
            "doc_id", *level_cols, "epoch", "n_tokens", "token_offset", "tokens_used"
        ),
    )


def select_mixed_documents(
    docs: DataFrame, levels: Sequence[Level], **options
) -> DataFrame:
    """Return each row of ``docs`` once per selection by :func:`mix_sources`, adding ``epoch`` and ``tokens_used``.

    Existing columns with those names are overwritten. Texts are not truncated.
    """
    docs = deduplicate_by_key(docs)
    selection = mix_sources(docs, levels, **options).selection.select(
        "doc_id", "epoch", "tokens_used"
    )
    return docs.drop("epoch", "tokens_used").join(selection, "doc_id")


def _allocate_budgets(
    leaves: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None,
    max_epochs: int,
) -> DataFrame:
    """Allocate the total budget top-down, one level at a time. Leaves under a zero-weight node contribute nothing."""
    weights = [
        level.weight(F.slice("path", 1, depth + 1))
        for depth, level in enumerate(levels)
    ]
    eligible_leaves = leaves.filter(F.array_min(F.array(*weights)) > 0)

    def compute_capacities(depth: int) -> DataFrame:
        capacity = (max_epochs * F.sum("leaf_tokens")).alias("capacity")
        return eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            capacity
        )

    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("leaf_tokens")).first()[0] or 0
    budgets = compute_capacities(0).select(
        "path", F.least("capacity", F.lit(total_tokens))
    )
    for depth, weight in enumerate(weights):
        children = compute_capacities(depth + 1).withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, ["budget"])


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``available`` tokens by weight, capping each child at its ``capacity`` (water-filling).

    With children sorted in the order they reach capacity, each one gives a candidate rate of tokens per unit weight
    for itself and those after it. The maximum rate allocates the full budget. Shares are rounded down, and leftover
    tokens are assigned by the largest remainder method.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    available = F.col("available")
    by_parent = Window.partitionBy("parent")
    by_saturation = by_parent.orderBy(capacity / weight, "path")
    by_saturation_desc = by_parent.orderBy((capacity / weight).desc(), F.desc("path"))
    remaining = available - (F.sum(capacity).over(by_saturation) - capacity)
    rates = children.withColumn(
        "rate", remaining / F.sum(weight).over(by_saturation_desc)
    )
    shares = rates.withColumn(
        "share", F.least(capacity, weight * F.max("rate").over(by_parent))
    )

    floor_share = F.floor("share")
    by_remainder = by_parent.orderBy(
        floor_share == capacity, (F.col("share") - floor_share).desc(), "path"
    )
    gets_extra_token = F.row_number().over(by_remainder) <= available - F.sum(
        floor_share
    ).over(by_parent)
    return shares.select(
        "path", (floor_share + gets_extra_token.cast("long")).alias("budget")
    )


def _select_within_budget(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Concatenate each leaf's epochs and keep the documents whose token offset is within its budget.

    Each epoch is split into ``sqrt(n_docs)`` ranges of the random sort key. Cumulative sums are computed across ranges
    and then within each range, so window partitions hold only about ``sqrt(n_docs)`` rows, even for a hot leaf.
    """
    budget = F.col("budget")
    leaf_tokens = F.col("leaf_tokens")
    n_tokens = F.col("n_tokens")
    samples = skew_aware_lookup(doc_sizes, leaves, ["path"], "n_docs", "doc_id").filter(
        budget > 0
    )
    samples = samples.withColumn(
        "epoch",
        F.explode(F.sequence(F.lit(0), F.expr("int((budget - 1) div leaf_tokens)"))),
    )
    samples = samples.withColumn(
        "draw",
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "epoch", "doc_id"), 64 - _DRAW_BITS
        ),
    )
    samples = samples.withColumn(
        "range", F.shiftright(F.col("draw") * F.ceil(F.sqrt("n_docs")), _DRAW_BITS)
    )
    samples = materialize(samples, "uses")

    keys = ["path", "epoch", "range"]
    range_offset = (
        F.sum(n_tokens).over(Window.partitionBy("path", "epoch").orderBy("range"))
        - n_tokens
    )
    ranges = (
        samples.groupBy(keys)
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .select(*keys, range_offset.alias("before"))
    )
    offset_in_range = (
        F.sum(n_tokens).over(Window.partitionBy(keys).orderBy("draw", "doc_id"))
        - n_tokens
    )
    offset = F.col("epoch") * leaf_tokens + F.col("before") + offset_in_range
    selected = (
        samples.join(ranges, keys)
        .withColumn("token_offset", offset)
        .filter(F.col("token_offset") < budget)
    )
    return selected.withColumn(
        "tokens_used", F.least(n_tokens, budget - F.col("token_offset"))
    )
