"""Logistic regression on TF-IDF features, trained to convergence and saved in the format used for scoring.

Features are computed once, Spark tasks aggregate the gradient, and L-BFGS updates the weights. MLlib's solver
standardizes features internally; with the penalty on unscaled weights it is still far from the optimum after
400 passes, whereas this solver needs about 30.

The same optimizer is used at every scale. Weights that fit in memory are held in an array. Otherwise they stay in
a DataFrame of bounded width, and the optimizer works on coordinates in a basis that spans its current state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.models import kernels, lbfgs
from mailscope.models.examples import compute_class_sizes
from mailscope.models.store import add_release
from mailscope.models.term_matrix import TermMatrix, fits_in_memory, with_features
from mailscope.models.vectorizer import fit_vectorizer
from mailscope.sources.scratch import materialize

PENALTY = 0.00005
MAX_PASSES = 1000

# Per-task partial sums are aggregated in slices of this many elements.
_SLICE_LENGTH = 16_384
# A vector extends the basis only if more than this fraction of its squared norm lies outside the current span.
_MIN_RESIDUAL_RATIO = 1e-8
# The basis must span the L-BFGS history, point, gradient and feature mean. The rest is headroom for new directions.
MAX_DIRECTIONS = 2 * lbfgs.HISTORY + 3 + 9


class NotConvergedError(RuntimeError):
    """Raised when releasing a model whose fit did not converge."""


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model: a ``term, idf, weight`` DataFrame, the intercept and convergence details."""

    terms: DataFrame
    intercept: float
    n_passes: int
    converged: bool

    def save(self, model_dir: str, as_candidate: bool = False) -> None:
        """Save as the next release in ``model_dir``. Only non-serving candidates may be saved unconverged."""
        if not (self.converged or as_candidate):
            raise NotConvergedError(
                f"The fit had not converged after {self.n_passes} passes, so it is not released."
            )
        add_release(
            self.terms,
            self.intercept,
            True,
            model_dir,
            converged=self.converged,
            n_passes=self.n_passes,
        )


def fit(
    examples: DataFrame,
    l2_penalty: float = PENALTY,
    tolerance: float = 1e-9,
    max_passes: int = MAX_PASSES,
) -> LogisticFit:
    """Minimize the mean logistic loss plus ``l2_penalty`` times the sum of squared weights.

    The parameter vector holds the weights followed by the intercept. Optimizing on centred features takes a
    quarter of the passes. Centring only shifts the intercept, so the stored features stay sparse.
    """
    n_examples = compute_class_sizes(examples).require_both().total
    examples = materialize(examples.select("text", "label"), "examples")
    terms = materialize(
        fit_vectorizer(examples, n_examples).select("term", "idf"), "terms"
    )
    backend_cls = _WeightsInMemory if fits_in_memory(terms, 1) else _WeightsInTable
    with closing(backend_cls(examples, n_examples, terms)) as backend:
        mean = backend.mean_features()

        def shift_intercept(point: np.ndarray, sign: int) -> np.ndarray:
            return np.append(point[:-1], point[-1] + sign * (mean @ point[:-1]))

        def objective(centred_point: np.ndarray) -> tuple[float, np.ndarray]:
            weight_grad, intercept_grad, loss = backend.gradient(
                shift_intercept(centred_point, -1), l2_penalty
            )
            gradient = np.append(weight_grad - mean * intercept_grad, intercept_grad)
            return (
                loss + l2_penalty * (centred_point[:-1] @ centred_point[:-1]),
                gradient,
            )

        def change_basis(points: list[np.ndarray]) -> list[np.ndarray]:
            nonlocal mean
            if not backend.is_full:
                return points
            mean, *projected = backend.narrowed_to(
                [mean, *(point[:-1] for point in points)]
            )
            return [
                np.append(vector, point[-1]) for vector, point in zip(projected, points)
            ]

        hessian_diag = np.append(
            np.full(len(mean), 2 * l2_penalty + 1 / (terms.count() + 1)), 0.1
        )
        result = lbfgs.minimize(
            objective,
            np.zeros(len(mean) + 1),
            hessian_diag,
            tolerance,
            max_passes,
            change_basis,
        )
        point = shift_intercept(result.point, -1)
        return LogisticFit(
            backend.as_table(point[:-1]),
            float(point[-1]),
            result.n_evaluations,
            result.converged,
        )


class _WeightsInMemory:
    """In-memory backend with one weight per term. Features are cached as one packed row per batch of examples."""

    is_full = False

    def __init__(self, examples: DataFrame, n_examples: int, terms: DataFrame) -> None:
        self.spark = examples.sparkSession
        self.n_examples = n_examples
        self.context = self.spark.sparkContext
        self.terms = terms_bc = self.context.broadcast(
            kernels.as_batch(terms.toArrow())
        )

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (kernels.pack_examples(batch, terms_bc.value) for batch in batches)

        self.packed = examples.mapInArrow(
            pack, ", ".join(f"{name} binary" for name in kernels.PACKED_TYPES)
        ).persist()

    def mean_features(self) -> np.ndarray:
        return self._mean(kernels.feature_sums, np.zeros(len(self.terms.value) + 1))[
            :-2
        ]

    def gradient(
        self, point: np.ndarray, l2_penalty: float
    ) -> tuple[np.ndarray, float, float]:
        """Return the objective's gradients with respect to the weights and the intercept, and the mean loss."""
        means = self._mean(kernels.logistic_sums, point)
        return means[:-2] + 2 * l2_penalty * point[:-1], means[-2], means[-1]

    def as_table(self, weights: np.ndarray) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table(self.terms.value).append_column("weight", pa.array(weights))
        )

    def close(self) -> None:
        self.packed.unpersist()
        self.terms.unpersist()

    def _mean(self, sums: Callable[..., np.ndarray], point: np.ndarray) -> np.ndarray:
        """Aggregate ``sums(packed row, idf, point)`` in one pass and divide by the number of examples.

        Partitions are coalesced so that each core produces one vector of partial sums. Executors merge these
        slice by slice, so the driver collects one value per term regardless of the number of cores.
        """
        terms_bc = self.terms
        point_bc = self.context.broadcast(point)
        n_tasks = self.context.defaultParallelism

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_struct_array())
            if np.any(
                total := sum(
                    sums(row, terms_bc.value["idf"].to_numpy(), point_bc.value)
                    for row in rows
                )
            ):
                starts = range(0, len(total), _SLICE_LENGTH)
                slices = [
                    total[start : start + _SLICE_LENGTH].tobytes() for start in starts
                ]
                yield pa.record_batch({"start": starts, "sums": slices})

        def merge_slices(slices: pa.Table) -> pa.Table:
            total = sum(
                np.frombuffer(partial_sum.as_buffer()) for partial_sum in slices["sums"]
            )
            return pa.table({"start": slices["start"][:1], "sums": [total.tobytes()]})

        partial_sums = self.packed.coalesce(n_tasks).mapInArrow(
            sum_partition, "start long, sums binary"
        )
        totals = np.zeros(len(point) + 1)
        for start, buffer in (
            partial_sums.groupBy("start")
            .applyInArrow(merge_slices, partial_sums.schema)
            .collect()
        ):
            values = np.frombuffer(buffer)
            totals[start : start + len(values)] = values
        point_bc.destroy()
        return totals / self.n_examples


class _WeightsInTable:
    """Distributed backend. Vectors are coordinates in an orthonormal basis, stored per term in ``directions``.

    The optimizer starts at zero and only adds multiples of gradients, so each gradient adds at most one basis
    vector, and the coordinates preserve norms and angles. At ``MAX_DIRECTIONS`` the basis is reduced to the span
    of the optimizer state, which does not affect the steps taken.
    """

    def __init__(self, examples: DataFrame, n_examples: int, terms: DataFrame) -> None:
        self.n_examples, self.n_directions = n_examples, 0
        # TermMatrix has no empty rows, but examples without terms still affect the intercept, so use a placeholder.
        placeholder = F.array(
            F.struct(F.lit("").alias("term"), F.lit(0.0).alias("feature"))
        )
        features = (
            F.when(F.size("features") > 0, F.col("features"))
            .otherwise(placeholder)
            .alias("features")
        )
        features_df = with_features(examples, terms, unit_length=True).select(
            "label", features
        )
        self.terms = terms
        self.matrix = TermMatrix(features_df, width=1, in_memory=False)
        self.table = terms.select(
            "term", F.array().cast("array<double>").alias("directions")
        )

    @property
    def is_full(self) -> bool:
        return self.n_directions == MAX_DIRECTIONS

    def narrowed_to(self, vectors: list[np.ndarray]) -> list[np.ndarray]:
        """Reduce the basis to one that spans ``vectors`` and return their coordinates in it."""
        basis, coordinates = np.linalg.qr(np.column_stack(vectors))

        @F.arrow_udf("array<double>")
        def project(directions: pa.Array) -> pa.Array:
            return kernels.as_lists(kernels.as_matrix(directions) @ basis)

        # The placeholder term for examples without terms has null directions.
        directions = F.coalesce(
            "directions", F.array_repeat(F.lit(0.0), MAX_DIRECTIONS)
        )
        self.table = materialize(
            self.table.withColumn("directions", project(directions)), "directions"
        )
        self.n_directions = len(vectors)
        return list(np.pad(coordinates.T, [(0, 0), (0, MAX_DIRECTIONS - len(vectors))]))

    def mean_features(self) -> np.ndarray:
        sums, _ = self.matrix.sweep(kernels.plain_features)
        return self._coordinates(sums, np.zeros(0))

    def gradient(
        self, point: np.ndarray, l2_penalty: float
    ) -> tuple[np.ndarray, float, float]:
        weights = self.table.select(
            "term", F.array(self._vector(point[:-1])).alias("vector")
        )
        sums, residual_and_loss = self.matrix.sweep(
            partial(kernels.logistic_residuals, point[-1]), weights
        )
        return (
            self._coordinates(sums, 2 * l2_penalty * point[:-1]),
            *residual_and_loss / self.n_examples,
        )

    def as_table(self, weights: np.ndarray) -> DataFrame:
        return self.terms.join(
            self.table.select("term", self._vector(weights).alias("weight")), "term"
        )

    def close(self) -> None:
        self.matrix.close()

    def _vector(self, coordinates: np.ndarray) -> Column:
        literals = ", ".join(
            f"{coordinate!r}D"
            for coordinate in coordinates[: self.n_directions].tolist()
        )
        products_sql = f"zip_with(directions, cast(array({literals}) AS array<double>), (a, b) -> a * b)"
        return F.expr(
            f"coalesce(aggregate({products_sql}, 0D, (total, product) -> total + product), 0D)"
        )

    def _coordinates(self, sums: DataFrame, offset: np.ndarray) -> np.ndarray:
        """Return the coordinates of ``sums / n_examples`` plus ``offset``, extending the basis if needed."""
        value = F.col("vector")[0] / self.n_examples + self._vector(offset)
        joined_df = sums.join(self.table.select("term", "directions"), "term", "left")
        self.table = materialize(
            joined_df.select("term", "directions", value.alias("value")), "directions"
        )
        exploded_df = self.table.select(
            "value", F.posexplode(F.array_append("directions", F.col("value")))
        )
        dot_products = dict(
            exploded_df.groupBy("pos")
            .agg(F.sum(F.col("value") * F.col("col")))
            .collect()
        )
        sq_norm = dot_products.pop(self.n_directions, 0)
        coordinates = np.zeros(MAX_DIRECTIONS)
        coordinates[list(dot_products)] = list(dot_products.values())
        if (
            residual_sq_norm := sq_norm - coordinates @ coordinates
        ) > _MIN_RESIDUAL_RATIO * sq_norm:
            direction = (F.col("value") - self._vector(coordinates)) / float(
                residual_sq_norm**0.5
            )
            self.table = self.table.withColumn(
                "directions", F.array_append("directions", direction)
            )
            coordinates[self.n_directions] = residual_sq_norm**0.5
            self.n_directions += 1
        return coordinates
