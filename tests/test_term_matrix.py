"""Tests for passes over the sparse term matrix, using synthetic rows."""

from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from mailscope.models import kernels, term_matrix
from mailscope.models.term_matrix import TermMatrix
from tests.helpers import assert_same_rows, moved_bytes

FEATURES_SCHEMA = "email long, features array<struct<term: string, feature: double>>"


def make_sparse_features_df(spark, dense):
    features = [
        [{"term": f"t{term}", "feature": row[term]} for term in np.flatnonzero(row)]
        for row in dense
    ]
    return spark.createDataFrame(
        pa.table({"email": range(len(dense)), "features": features}), FEATURES_SCHEMA
    ).coalesce(2)


def products(entries):
    entry_products = entries.value[:, None] * entries.vectors
    return entry_products, entries.per_row(entry_products)


@pytest.mark.parametrize("in_memory", [True, False])
def test_passes_cover_all_rows_across_blocks_and_tiles(
    spark, configure, monkeypatch, in_memory
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(term_matrix, "_BLOCK_BYTES", 400_000)
    dense = np.random.default_rng(0).poisson(0.3, (2000, 200)).astype(float)
    with closing(
        TermMatrix(make_sparse_features_df(spark, dense), 1, in_memory)
    ) as matrix:
        tiles_per_block = [
            len(list(pa.ipc.open_stream(block.tiles)))
            for block in matrix.blocks.collect()
        ]
        assert len(tiles_per_block) > 2 and max(tiles_per_block) > 1

        term_sums, _ = matrix.sweep(kernels.plain_features)
        negated_squares, (total,) = matrix.sweep(products, term_sums, np.negative)
        expected = dense.sum(axis=0)
        assert dict(matrix.as_table(negated_squares).collect()) == {
            f"t{term}": [-n * n] for term, n in enumerate(expected)
        }
        assert total == -expected @ expected
        row_dot_products = (
            matrix.figures(products, term_sums)
            .selectExpr("email", "figures[0]")
            .collect()
        )
        assert_same_rows(row_dot_products, enumerate((dense @ expected).tolist()))
    assert not matrix.blocks.is_cached


def test_shuffle_size_does_not_scale_with_row_count_for_fixed_vocabulary(spark):
    shuffle_bytes = []
    for n_rows in (200, 2000):
        features_df = make_sparse_features_df(
            spark, np.random.default_rng(0).random((n_rows, 50))
        )
        matrix = TermMatrix(features_df, 2, in_memory=False)
        term_sums, _ = matrix.sweep(partial(kernels.seed_topics, [0, 1], n_rows))
        with moved_bytes(spark) as io_metrics:
            matrix.sweep(products, term_sums)
        shuffle_bytes.append(io_metrics["shuffled"])
    spark.catalog.clearCache()
    assert 0 < shuffle_bytes[1] < 1.5 * shuffle_bytes[0]
