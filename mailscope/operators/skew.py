"""Salted joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 1024
MIN_ROWS_PER_SALT = 128
MAX_HOT_KEYS = 100_000


def salt(by: Column | str) -> Column:
    """Hash ``by`` to a uniformly distributed salt. The result is deterministic, so task retries are safe."""
    return F.pmod(F.xxhash64(by), F.lit(SALTS))


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, salting the join keys by ``salt_by``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    ``how`` must be ``inner`` or ``left``. ``df`` is scanned twice, once for its keys only.
    """
    salted_df = df.withColumn("_salt", salt(salt_by))
    replicated_lookup = (
        salted_df.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def skew_aware_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`salted_lookup`, given a materialized ``lookup`` with each key's row count in ``count_col``.

    Only hot keys, those with more than ``1 / MAX_HOT_KEYS`` of the rows, are salted. There are at most
    ``MAX_HOT_KEYS`` of them, so their hashes are broadcast and ``df`` is scanned and shuffled only once.
    """
    total_count, max_count = lookup.agg(
        F.zeroifnull(F.sum(count_col)), F.zeroifnull(F.max(count_col))
    ).first()
    rows_per_salt = max(MIN_ROWS_PER_SALT, total_count / MAX_HOT_KEYS)
    if max_count <= rows_per_salt:
        return df.join(lookup, list(join_keys), how)
    hot_keys = lookup.filter(F.col(count_col) > rows_per_salt).select(
        F.xxhash64(*join_keys), F.ceil(F.col(count_col) / rows_per_salt)
    )
    hot_keys = F.broadcast(
        hot_keys.toDF("_hot", "_salts")
        .repartition(1)
        .groupBy("_hot")
        .agg(F.max("_salts").alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = input_df.withColumn("_hot", F.xxhash64(*join_keys)).join(
            hot_keys, "_hot", "left"
        )
        return with_salt_counts.withColumn("_salt", salt_expr).drop("_hot", "_salts")

    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts))
        .join(replicated_lookup, [*join_keys, "_salt"], how)
        .drop("_salt")
    )
