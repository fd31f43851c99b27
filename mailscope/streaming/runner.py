"""Helpers for starting streaming queries. With ``every=None`` a query processes the available data and stops; with
a trigger interval such as ``"1 minute"`` it keeps running. Restarting on the same output resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailscope.models.scorer import Scorer
from mailscope.session import is_local, set_defaults
from mailscope.sources.scratch import materialize

# Arbitrarily late rows are accepted, so no watermark bounds the state. RocksDB keeps it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The number of state partitions is fixed at the first start, when a cluster may still be scaling up.
_MIN_CLUSTER_PARTITIONS = 200


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query with its checkpoint inside the output directory, so the two stay consistent."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch(batch_df, batch_id)``, which must be idempotent under batch replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only when the batch is fully evaluated, which a replay might otherwise skip.
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            on_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    spark = stream.sparkSession
    cores = spark.sparkContext.defaultParallelism
    state_partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    # A query copies the session config when it starts, so these settings can be unset afterwards.
    applied_keys = set_defaults(
        spark,
        {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(state_partitions)},
    )
    try:
        return start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
            output,
            every,
        )
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def start_deduplicated_stream(
    stream: DataFrame,
    key: Sequence[str],
    score_fn: Callable[[DataFrame, Scorer], DataFrame],
    scorer: Scorer,
    on_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with rows deduplicated by ``key`` and scored by ``score_fn(df, scorer)``.

    With a broadcast model, rows are scored map-side, so no message text is shuffled or cached.
    A larger model is joined to the messages' words, which is only possible inside ``foreachBatch``.
    """
    if scorer.is_broadcast:
        return start_foreach_batch(
            _deduplicate_stream(score_fn(stream, scorer), key), on_batch, output, every
        )

    def score_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(materialize(score_fn(batch_df, scorer), "verdicts"), batch_id)

    return start_foreach_batch(
        _deduplicate_stream(stream, key), score_and_process_batch, output, every
    )


def _deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how far apart its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all rows with the same key to one task. To limit skew, rows are
    first deduplicated map-side, to one per key in each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                keys.group_by(key, use_threads=False)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )
