"""Streaming ingestion of uploaded dataset files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.operators import folders
from mailscope.sources.scratch import materialize
from mailscope.sources.stored import AppendLog, KeyedTable
from mailscope.streaming import runner


class DatasetFoldersStream:
    """Maintains each folder's training rows from its highest-priority readable file so far.

    Each folder also gets a marker row with ``record_no = 0``, so a higher-priority file replaces earlier rows even if
    it has no records. Selected file names are stored in a separate small table, so a batch never reads training rows.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._rows = KeyedTable(spark, f"{output}/training_rows", "folder")
        self._choices = KeyedTable(spark, f"{output}/chosen_files", "folder")
        self._unreadable = AppendLog(spark, f"{output}/unreadable_files")

    def start(self, uploads: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of ``file_id, folder, file_name, content``."""
        return runner.start(
            uploads.writeStream.foreachBatch(self._take_in), self.output, every
        )

    def read(self) -> DataFrame:
        """Return ``folder, record_no, file_name, text, label`` from each folder's selected file."""
        return self._rows.read().filter(F.col("record_no") > 0)

    def unreadable(self) -> DataFrame:
        """Return the candidate files that could not be read, with the reason."""
        return self._unreadable.read()

    def _take_in(self, uploads: DataFrame, batch_id: int) -> None:
        decoded = folders.decode_datasets(uploads)
        self._unreadable.append(decoded.unreadable(), batch_id)
        preferred_files = self._better_than_stored(folders.choose_files(decoded))
        resolved_files = materialize(
            folders.resolve_roles(preferred_files, decoded.records), "bound-files"
        )
        records = folders.folder_corpus(
            resolved_files, decoded.records
        ).withColumnRenamed("row_id", "record_no")
        markers = resolved_files.select(
            "folder", F.lit(0).alias("record_no"), "file_name"
        )
        self._rows.upsert(
            markers.unionByName(records.drop("n_rows"), allowMissingColumns=True),
            batch_id,
        )
        # Upsert the selections last, so retrying a partially completed batch selects the same files.
        self._choices.upsert(resolved_files.select("folder", "file_name"), batch_id)

    def _better_than_stored(self, candidates: DataFrame) -> DataFrame:
        if not self._choices.exists():
            return candidates
        priority = folders.candidate_priority(F.col("file_name"))
        stored_priorities = self._choices.read().select(
            "folder", priority.alias("stored_place")
        )
        is_preferred = F.col("stored_place").isNull() | (
            priority < F.col("stored_place")
        )
        return (
            candidates.join(stored_priorities, "folder", "left")
            .filter(is_preferred)
            .drop("stored_place")
        )
