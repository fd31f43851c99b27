import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mailscope.llm import mixing, queries
from mailscope.llm.mixing import Level, mix_sources
from mailscope.session import create_small_dataframe
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    make_documents_df_from_rows,
    make_documents_df,
    get_executed_plan,
    make_edge_case_texts,
    make_duplicate_and_null_id_rows,
    words_of,
)

SIZED_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, domain string, lang string, source string, size long"
)


def run_mixing(spark, sizes_by_path, levels, **options):
    """Run ``mix_sources`` on documents with the token counts given per leaf in ``sizes_by_path``."""
    rows = [
        (None, *path, size) for path, sizes in sizes_by_path.items() for size in sizes
    ]
    docs_df = create_small_dataframe(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        SIZED_DOCUMENTS_SCHEMA,
    )
    return mix_sources(docs_df, levels, n_tokens=F.col("size"), **options)


def reference_leaf_budgets(budget, capacities, weights, depth=0):
    """Allocate leaf budgets by weight, redistributing the excess until no child exceeds its capacity."""
    if depth == len(weights):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    allocations, unsaturated = {
        child: sum(subtree.values()) for child, subtree in children.items()
    }, set(children)
    while unsaturated:
        remaining = budget - sum(
            allocations[child] for child in children.keys() - unsaturated
        )
        proposed = {
            child: remaining
            * weights[depth][child]
            / sum(map(weights[depth].get, unsaturated))
            for child in unsaturated
        }
        if not (
            saturated := {
                child for child in unsaturated if proposed[child] > allocations[child]
            }
        ):
            allocations |= proposed
            break
        unsaturated -= saturated
    return {
        p: b
        for c, subtree in children.items()
        for p, b in reference_leaf_budgets(
            allocations[c], subtree, weights, depth + 1
        ).items()
    }


def test_redistributes_unused_budget_to_siblings_before_ancestors(spark):
    sizes_by_path = {
        ("web", "en", "small"): [5],
        ("web", "en", "large"): [900],
        ("web", "de", "large"): [900],
        ("books", "en", "small"): [10],
        ("books", "de", "small"): [15],
        ("code", "en", "large"): [900],
        ("code", "de", "large"): [900],
        ("spam", "en", "large"): [900],
    }
    levels = [
        Level("domain", {"spam": 0}),
        Level("lang", {("code", "de"): 0}),
        Level("source"),
    ]
    budgets = run_mixing(
        spark, sizes_by_path, levels, total_tokens=450, max_epochs=2
    ).leaves.collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(sizes_by_path, [10, 90, 100, 20, 30, 200, 0, 0])
    )


def test_random_tree_with_skewed_leaf_matches_reference(spark):
    rng = random.Random(0)
    weights = [{name: rng.uniform(0.1, 3) for name in "abc"} for _ in range(3)]
    sizes_by_path = {
        tuple(rng.choices("abc", k=3)): rng.choices(range(1, 50), k=rng.randint(1, 30))
        for _ in range(20)
    }
    sizes_by_path["a", "a", "a"] = [7] * 400
    levels = [
        Level(name, level_weights)
        for name, level_weights in zip(("domain", "lang", "source"), weights)
    ]
    result = run_mixing(
        spark, sizes_by_path, levels, total_tokens=15_001, max_epochs=3, seed=5
    )

    budgets = {tuple(row.path): row.budget for row in result.leaves.collect()}
    assert sum(budgets.values()) == 15_001
    capacities = {path: 3 * sum(sizes) for path, sizes in sizes_by_path.items()}
    assert budgets == pytest.approx(
        reference_leaf_budgets(15_001, capacities, weights), abs=1
    )

    docs = [(path, size) for path, sizes in sizes_by_path.items() for size in sizes]
    doc_epochs_df = spark.range(len(docs)).select(
        F.explode(F.lit([0, 1, 2])).alias("epoch"), "id"
    )
    expected, offsets = [], Counter()
    for epoch, doc_id in doc_epochs_df.orderBy(
        "epoch", F.shiftrightunsigned(F.xxhash64(F.lit(5), "epoch", "id"), 1)
    ).collect():
        path, size = docs[doc_id]
        if offsets[path] < budgets[path]:
            expected.append(
                (
                    doc_id,
                    *path,
                    epoch,
                    size,
                    offsets[path],
                    min(size, budgets[path] - offsets[path]),
                )
            )
            offsets[path] += size
    assert sorted(result.selection.collect()) == sorted(expected)


def test_training_mix_matches_domain_weights_without_python_udfs(
    spark, data_dir, written_plans
):
    result_df = queries.training_mix(spark, data_dir)
    tokens_by_domain = Counter()
    assert not any(
        name in plan
        for plan in [*written_plans, get_executed_plan(result_df)]
        for name in ("Python", "Arrow")
    )
    for row in result_df.collect():
        tokens_by_domain[row.domain] += row.tokens_used
    assert tokens_by_domain.total() == sum(
        len(words_of(row["text"])) for row in read_table_rows(data_dir, "documents")
    )
    assert {
        domain: n / tokens_by_domain.total() for domain, n in tokens_by_domain.items()
    } == pytest.approx(queries.DOMAIN_WEIGHTS, abs=1e-4)


@pytest.mark.parametrize(
    "rows, texts",
    [
        ([], {}),
        make_duplicate_and_null_id_rows(),
        (
            list(enumerate(make_edge_case_texts())),
            dict(enumerate(make_edge_case_texts())),
        ),
    ],
)
def test_budget_above_capacity_selects_all_non_empty_documents(spark, rows, texts):
    selection_df = mix_sources(
        make_documents_df_from_rows(spark, rows),
        queries.mixing_levels(),
        10**12,
        max_epochs=2,
    ).selection
    expected = [
        (doc_id, epoch, len(words_of(text)))
        for doc_id, text in texts.items()
        if words_of(text)
        for epoch in (0, 1)
    ]
    assert (
        sorted(selection_df.select("doc_id", "epoch", "tokens_used").collect())
        == expected
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_documents_df(spark, []), [Level("lang", {"en": -1})])


def test_sampling_order_breaks_ties_by_ascending_doc_id(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_DRAW_BITS", 1)
    selection_df = run_mixing(
        spark, {("web", "en", "a"): [3] * 40}, [Level("source")]
    ).selection
    doc_ids = [row.doc_id for row in selection_df.orderBy("token_offset").collect()]
    assert (
        sorted(doc_ids) == list(range(40))
        and sum(a > b for a, b in zip(doc_ids, doc_ids[1:])) == 1
    )
