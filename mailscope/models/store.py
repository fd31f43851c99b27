"""Save and load released linear models, stored as two Parquet tables in a model directory.

``saved_models`` has one row per release. ``model_terms`` has one row per model and term.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.models.scorer import Model, Scorer
from mailscope.sources import paths
from mailscope.sources.tables import table_path

MODELS_TABLE = "saved_models"
TERMS_TABLE = "model_terms"

_MODELS_SCHEMA = (
    "model_id long, intercept double, unit_length boolean, released_at timestamp_ntz"
)
_TERMS_SCHEMA = "model_id long, term string, idf double, weight double"


def load_current(spark: SparkSession, model_dir: str) -> Scorer:
    """Load the latest release, breaking ties by highest model id."""
    return Scorer(_read_releases(spark, model_dir)[-1:], _read_terms(spark, model_dir))


def load_all(spark: SparkSession, model_dir: str) -> Scorer:
    """Load all releases, ordered from oldest to latest."""
    return Scorer(_read_releases(spark, model_dir), _read_terms(spark, model_dir))


def active_model_id_at(time: Column, releases: Iterable[Model]) -> Column:
    """Return the id of the model that was active at ``time``, or null before the first release."""
    newest_first = sorted(releases, key=_release_sort_key, reverse=True)
    return F.coalesce(
        *(
            F.when(time >= _timestamp_literal(model.released_at), model.model_id)
            for model in newest_first
        )
    )


def add_release(
    terms: DataFrame,
    intercept: float,
    unit_length: bool,
    model_dir: str,
    released_at: datetime | None = None,
    **metadata: float | bool,
) -> DataFrame:
    """Save a model as the current release in a new or existing model directory and return its stored terms.

    ``terms`` must have ``term, idf, weight``. Other columns and the training ``metadata`` are stored for reference
    only. The release row is written last, so scoring never sees a partially written model.
    """
    spark = terms.sparkSession
    model_id = F.lit(_next_model_id(spark, model_dir)).cast("long")
    terms = terms.withColumn("model_id", model_id)
    terms.write.parquet(table_path(model_dir, TERMS_TABLE), mode="append")
    release = spark.range(1, numPartitions=1).select(
        model_id.alias("model_id"),
        _timestamp_literal(
            released_at or datetime.now(timezone.utc).replace(tzinfo=None)
        ).alias("released_at"),
        F.lit(intercept).alias("intercept"),
        F.lit(unit_length).alias("unit_length"),
        F.lit(json.dumps(metadata)).alias("facts"),
    )
    release.write.parquet(table_path(model_dir, MODELS_TABLE), mode="append")
    stored_terms = spark.read.schema(terms.schema).parquet(
        table_path(model_dir, TERMS_TABLE)
    )
    return stored_terms.filter(F.col("model_id") == model_id)


def copy_release(scorer: Scorer, model_dir: str) -> None:
    """Copy a release to ``model_dir`` and make it current. Its timestamp is kept unless a later one exists there."""
    (model,), spark = scorer.models.values(), scorer.terms.sparkSession
    existing = (
        _read_releases(spark, model_dir)
        if paths.exists(spark, table_path(model_dir, MODELS_TABLE))
        else []
    )
    released_at = max(release.released_at for release in (model, *existing))
    add_release(
        scorer.terms,
        model.intercept,
        model.unit_length,
        model_dir,
        released_at,
        copy_of=model.model_id,
    )


def _next_model_id(spark: SparkSession, model_dir: str) -> int:
    """Return the next id unused in both tables, since an interrupted save can leave orphaned terms."""
    tables = [table_path(model_dir, name) for name in (MODELS_TABLE, TERMS_TABLE)]
    existing = [path for path in tables if paths.exists(spark, path)]
    max_ids = [
        spark.read.schema("model_id long")
        .parquet(path)
        .agg(F.max("model_id"))
        .first()[0]
        for path in existing
    ]
    return max([0, *filter(None, max_ids)]) + 1


def _read_releases(spark: SparkSession, model_dir: str) -> list[Model]:
    tables = [table_path(model_dir, name) for name in (MODELS_TABLE, TERMS_TABLE)]
    if all(paths.exists(spark, path) for path in tables):
        rows = (
            spark.read.schema(_MODELS_SCHEMA)
            .parquet(tables[0])
            .fillna({"unit_length": True})
            .collect()
        )
        if rows:
            return sorted((Model(*row) for row in rows), key=_release_sort_key)
    raise FileNotFoundError(f"No saved model in {model_dir}.")


def _read_terms(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema(_TERMS_SCHEMA).parquet(table_path(model_dir, TERMS_TABLE))


def _release_sort_key(model: Model) -> tuple[datetime, int]:
    return model.released_at, model.model_id


def _timestamp_literal(time: datetime) -> Column:
    return F.lit(time.isoformat()).cast("timestamp_ntz")
