"""A sparse document-term matrix for iterative models with one parameter vector per term.

A *kernel* takes a :class:`kernels.SparseTile` of rows in which each entry carries its term's vector. It returns a
vector per entry and metrics per row. Each pass sums the vectors by term and the metrics over all rows.

Rows are packed once into blocks that each store their distinct terms. A pass therefore looks up, shuffles and sums
one vector per block and term, regardless of how many rows in the block contain that term.

Vectors within the size limits are broadcast. Otherwise they remain a DataFrame and are joined to the blocks' terms.
Both strategies use the same kernel, so the vocabulary is never truncated or hashed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.models import kernels, vectorizer
from mailscope.models.scorer import Model, Scorer, get_broadcast_limit
from mailscope.sources.scratch import materialize

Kernel = Callable[[kernels.SparseTile], tuple[np.ndarray, np.ndarray]]
# A row-wise transform applied to term vectors before they are passed to a kernel.
VectorTransform = Callable[[np.ndarray], np.ndarray]
# A table with ``term`` and ``vector`` columns.
TermVectors = pa.Table | DataFrame

# ``part`` is the id of the partition that produced the block, and ``block`` is its index within that partition.
_BLOCK_SCHEMA = "terms array<string>, tiles binary, part int, block int"
# A block is flushed once its rows reach this size, measured before packing.
_BLOCK_BYTES = 96 << 20


def with_features(
    messages: DataFrame, terms: DataFrame, unit_length: bool
) -> DataFrame:
    """Add ``features``, an array of ``(term, feature)``, to cleaned messages using a ``term, idf`` vocabulary."""
    zero_weight_terms = terms.withColumns({"model_id": F.lit(0), "weight": F.lit(0.0)})
    vectorized = (
        Scorer([Model(0, 0.0, unit_length)], zero_weight_terms)
        .vectorize(messages)
        .drop("score")
    )
    return vectorized.withColumn(
        "features", F.arrays_zip("features.term", "features.feature")
    )


def fits_in_memory(terms: DataFrame, width: int) -> bool:
    """Return whether a vector of ``width`` values per term is small enough to collect and broadcast."""
    n_terms, n_bytes = terms.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("term")))
    ).first()
    return (
        n_terms * width <= get_broadcast_limit(terms.sparkSession)
        and n_bytes <= vectorizer.MAX_VOCABULARY_BYTES
    )


class TermMatrix:
    """Sparse rows stored in blocks. Each row must have non-empty ``features``, and other columns should be small."""

    def __init__(self, df: DataFrame, width: int, in_memory: bool) -> None:
        self.width = width
        self.in_memory = in_memory
        self.others = df.drop("features").schema.toDDL()
        self.blocks = materialize(
            df.mapInArrow(partial(_pack_blocks, _BLOCK_BYTES), _BLOCK_SCHEMA),
            "blocks",
            large_rows=True,
        )
        term_positions = self.blocks.select("part", "block", F.posexplode("terms"))
        self.places = term_positions.toDF("to_part", "to_block", "place", "term")
        if not in_memory:
            # Partition the blocks once; each pass shuffles the vectors to them. There are too few to hash evenly.
            self.n_parts = self.blocks.agg(F.max("part")).first()[0] + 1
            partitioned = self.blocks.repartitionById(self.n_parts, "part")
            self.blocks = partitioned.sortWithinPartitions("part", "block").persist()

    def sweep(
        self,
        kernel: Kernel,
        vectors: TermVectors | None = None,
        transform: VectorTransform = np.asarray,
    ) -> tuple[TermVectors, np.ndarray]:
        """Run one pass and return the kernel's vectors summed by term and its metrics summed over all rows."""
        sum_block = partial(_block_sums, kernel, self.width)
        sums = self._per_block(
            sum_block,
            "term string, figure int, vector array<double>",
            vectors,
            transform,
        )
        vector_sum = F.expr(
            f"array({', '.join(f'sum(vector[{dim}])' for dim in range(self.width))})"
        )
        sums = sums.groupBy("term", "figure").agg(vector_sum.alias("vector"))
        if self.in_memory:
            sums = sums.toArrow()
            term_sums = sums.filter(sums["term"].is_valid())
            metrics = sums.filter(sums["term"].is_null())
        else:
            sums = materialize(sums, "term-vectors")
            term_sums = sums.filter("term IS NOT NULL")
            metrics = sums.filter("term IS NULL").toArrow()
        return (
            term_sums,
            pc.list_flatten(metrics.sort_by("figure")["vector"]).to_numpy()[
                :: self.width
            ],
        )

    def figures(
        self,
        kernel: Kernel,
        vectors: TermVectors,
        transform: VectorTransform = np.asarray,
    ) -> DataFrame:
        """Return each row's non-feature columns, with the kernel's metrics for that row as ``figures``."""
        schema = f"{self.others}, figures array<double>"
        return self._per_block(
            partial(_block_metrics, kernel), schema, vectors, transform
        )

    def squared_lengths(self, vectors: TermVectors) -> np.ndarray:
        """Return the sum of squares over all terms for each vector dimension."""
        if self.in_memory:
            return np.square(kernels.as_matrix(vectors["vector"])).sum(axis=0)
        return np.array(
            vectors.selectExpr(
                [f"sum(pow(vector[{dim}], 2))" for dim in range(self.width)]
            ).first()
        )

    def as_table(self, vectors: TermVectors) -> DataFrame:
        """Return ``term`` and ``vector`` as a DataFrame, converting from Arrow if needed."""
        df = (
            self.blocks.sparkSession.createDataFrame(vectors)
            if self.in_memory
            else vectors
        )
        return df.select("term", "vector")

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self.blocks.unpersist()

    def _per_block(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        vectors: TermVectors | None,
        transform: VectorTransform,
    ) -> DataFrame:
        """Apply ``func`` to each block and the transformed vectors of its terms."""

        def apply_with_lookup(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                term_vectors = None
                if vectors is not None:
                    matched = vectors["vector"].take(
                        pc.index_in(block["terms"].values, vectors["term"])
                    )
                    term_vectors = transform(kernels.as_matrix(matched))
                yield from func(block, term_vectors).to_batches()

        def apply_to_cogroup(block: pa.Table, matched: pa.Table) -> pa.Table:
            return func(
                block.to_struct_array()[0],
                transform(kernels.as_matrix(matched.sort_by("place")["vector"])),
            )

        if vectors is None or self.in_memory:
            return self.blocks.mapInArrow(apply_with_lookup, schema)
        # Force a sort-merge join: Spark cannot estimate the size of the exploded term lists and might broadcast them.
        block_vectors = self.places.join(vectors.hint("merge"), "term").select(
            "to_part", "to_block", "place", "vector"
        )
        block_vectors = block_vectors.repartitionById(self.n_parts, "to_part").groupBy(
            "to_part", "to_block"
        )
        return (
            self.blocks.groupBy("part", "block")
            .cogroup(block_vectors)
            .applyInArrow(apply_to_cogroup, schema)
        )


def _pack_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    for block_index, packed in enumerate(
        map(kernels.pack_rows, _coalesce_batches(batches, block_bytes))
    ):
        yield packed.append_column("part", partition_id).append_column(
            "block", pa.array([block_index], pa.int32())
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= min_bytes:
            merged = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)


def _block_sums(
    kernel: Kernel, width: int, block: pa.StructScalar, of_terms: np.ndarray | None
) -> pa.Table:
    """Return one row per term with its summed entry vectors, and one per metric with its sum in every dimension."""
    terms = block["terms"].values
    term_sums = np.zeros((len(terms), width))
    metrics = 0
    for tile in kernels.unpack_rows(block, of_terms):
        entry_vectors, row_metrics = kernel(tile)
        metrics = metrics + row_metrics.sum(axis=0)
        term_sums[tile.places] += tile.per_term(entry_vectors)
    return pa.table(
        {
            "term": pa.concat_arrays([terms, pa.nulls(len(metrics), terms.type)]),
            "figure": np.arange(-len(terms), len(metrics), dtype=np.int32).clip(-1),
            "vector": kernels.as_lists(
                np.vstack([term_sums, np.repeat(metrics[:, None], width, axis=1)])
            ),
        }
    )


def _block_metrics(
    kernel: Kernel, block: pa.StructScalar, of_terms: np.ndarray
) -> pa.Table:
    return pa.Table.from_batches(
        tile.rows.append_column("figures", kernels.as_lists(kernel(tile)[1]))
        for tile in kernels.unpack_rows(block, of_terms)
    )
