"""Mutable Parquet tables stored as numbered, immutable commit directories.

Every change is a regular Spark write to a new directory ``<path>/commit=N/attempt=K``, and is committed once
Spark writes the ``_SUCCESS`` marker. A job that fails midway therefore leaves the table unchanged, and no
file is ever overwritten. Streams pass their batch id as the commit number, which makes a replayed batch
a no-op. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailscope.session import create_small_dataframe
from mailscope.sources import paths
from mailscope.sources.scratch import materialize

_COMPACTION_FACTOR = 16


class _CommitFolders:
    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema: StructType | str | None = schema
        self._last_seen = -1

    def last_commit(self) -> int:
        """Return the latest successful commit number, or -1 if the table has no commits."""
        latest = self._last_seen
        if latest < 0:
            started_commits = sorted(
                map(int, self._values(self.path, "commit")), reverse=True
            )
            latest = next(filter(self._folder, started_commits), -1)
        # Probe forward from the last known commit so a long-running stream avoids listing all commits.
        while self._folder(latest + 1):
            latest += 1
        self._last_seen = latest
        return latest

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.last_commit() >= 0

    def _values(self, directory: str, column: str) -> dict[str, str]:
        """Map each partition value to its ``<column>=<value>`` subdirectory."""
        names = (
            name
            for name in paths.list_names(self.spark, directory)
            if name.startswith(f"{column}=")
        )
        return {name.partition("=")[2]: f"{directory}/{name}" for name in names}

    def _attempts(self, commit: int) -> list[str]:
        return list(self._values(f"{self.path}/commit={commit}", "attempt").values())

    def _folder(self, commit: int) -> str | None:
        """Return the directory of the commit's successful attempt, or None if there is none."""
        return next(
            (
                path
                for path in self._attempts(commit)
                if paths.exists(self.spark, f"{path}/_SUCCESS")
            ),
            None,
        )

    def _claim(self, commit: int | None) -> int | None:
        """Return the next commit number, or None if ``commit`` has already been written."""
        next_commit = self.last_commit() + 1
        if commit is not None and commit > next_commit:
            raise ValueError(
                f"Cannot write commit {commit}: {self.path} lacks commit {next_commit}."
            )
        return next_commit if commit in (None, next_commit) else None

    def _write(
        self, df: DataFrame, commit: int | None, partition_by: str | None = None
    ) -> None:
        if commit is not None:
            attempt_dir = (
                f"{self.path}/commit={commit}/attempt={len(self._attempts(commit))}"
            )
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(attempt_dir, partitionBy=partition_by)
            self._schema = df.schema

    def _scan(self, directories: Iterable[str | None]) -> DataFrame:
        """Read ``directories``, including the ``commit`` partition column."""
        existing_dirs = list(filter(None, directories))
        if not existing_dirs:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return self.spark.read.load(
            existing_dirs, "parquet", self._schema, basePath=self.path
        ).drop("attempt")


class SnapshotTable(_CommitFolders):
    """A table in which every commit is a full snapshot."""

    def publish(self, df: DataFrame, commit: int | None = None) -> None:
        """Write ``df`` as the current snapshot."""
        self._write(df, self._claim(commit))

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._scan([self._folder(self.last_commit())]).drop("commit")


class PartitionedTable(_CommitFolders):
    """A table updated by dynamic partition overwrite. Readers see the old rows until the write commits."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.column = column

    def replace(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` with its rows."""
        self._write(df, self._claim(None), partition_by=self.column)

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its current directory."""
        per_commit = (
            self._values(self._folder(commit), self.column)
            for commit in range(self.last_commit() + 1)
        )
        return {
            value: directory
            for partitions in per_commit
            for value, directory in partitions.items()
        }

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        directories = self.partitions().values()
        return (
            self._scan(directories).drop("commit")
            if directories
            else self.spark.createDataFrame([], self._schema)
        )


class AppendLog(_CommitFolders):
    """An append-only table with one directory per commit. Rows are never rewritten."""

    def append(self, df: DataFrame, commit: int | None = None) -> None:
        """Append ``df`` to the log."""
        self._write(df, self._claim(commit))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(map(self._folder, range(self.last_commit() + 1))).drop(
            "commit"
        )


class DailyLog:
    """Streaming state stored as a Parquet table partitioned by ``day``, so a batch reads only the days it needs.

    A replayed batch appends its rows again, and they are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, batch_id long"

    def append(self, df: DataFrame, day: Column, batch_id: int) -> None:
        """Append each row of ``df`` to the one or more date partitions given by the ``day`` expression."""
        dated_df = df.select(
            "*", F.lit(batch_id).cast("long").alias("batch_id"), day.alias("day")
        )
        # Range partitioning limits the number of days per task and splits a skewed day across many tasks.
        dated_df.repartitionByRange("day", *df.columns).write.parquet(
            self.path, mode="append", partitionBy="day"
        )

    def read(self, days: DataFrame, keys: DataFrame, before_batch: int) -> DataFrame:
        """Read earlier batches' rows for ``keys``, with ``batch_id``, from the dates in the single-column ``days``.

        Rows are filtered by key before deduplication, so a small batch shuffles only the rows for its own keys.
        """
        partitions = (
            set(paths.list_names(self.spark, self.path)) if before_batch else set()
        )
        requested_days = (
            days.toDF("day").distinct().select(F.col("day").cast("string")).collect()
            if partitions
            else []
        )
        directories = [
            f"{self.path}/day={day}"
            for (day,) in requested_days
            if f"day={day}" in partitions
        ]
        if not directories:
            return create_small_dataframe(self.spark, [], self.schema)
        history = (
            self.spark.read.schema(self.schema)
            .parquet(*directories)
            .filter(F.col("batch_id") < before_batch)
        )
        return history.join(
            materialize(keys.distinct(), "keys"), keys.columns, "left_semi"
        ).distinct()


class KeyedTable(_CommitFolders):
    """A merge-on-read table with upserts by key. An upsert writes only the changed rows, regardless of table size.

    A key may have several rows, which are replaced together. See :func:`_compacted_commits` for compaction.
    """

    def __init__(self, spark: SparkSession, path: str, *key: str) -> None:
        super().__init__(spark, path)
        self.key = list(key)

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Insert ``df``, replacing all existing rows with a matching key. Keys must not be null."""
        commit = self._claim(commit)
        if commits_to_compact := _compacted_commits(commit):
            df = df.unionByName(
                self._rows_of(commits_to_compact).join(df, self.key, "left_anti")
            )
        self._write(df, commit)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` with new keys, leaving existing rows unchanged."""
        self.upsert(
            df.join(self.read(), self.key, "left_anti") if self.exists() else df
        )

    def add(self, counts: DataFrame, commit: int | None = None) -> None:
        """Increment the stored counts by ``counts``, which has one row per key."""
        if self.exists():
            measures = counts.drop(*self.key).columns
            stored = self.read().select(*self.key, F.struct(*measures).alias("stored"))
            totals = [
                (F.col(name) + F.zeroifnull(F.col("stored")[name])).alias(name)
                for name in measures
            ]
            counts = counts.join(stored, self.key, "left").select(*self.key, *totals)
        self.upsert(counts, commit)

    def read(self) -> DataFrame:
        """Read the latest rows for each key."""
        return self._rows_of(_live_commits(self.last_commit()))

    def _rows_of(self, commits: Sequence[int]) -> DataFrame:
        directories = list(map(self._folder, commits))
        df = self._scan(directories)
        if len(directories) > 1:
            # Scan the updates separately so Spark can tell when they are small enough to
            # broadcast, which avoids shuffling the bulk of the table.
            updates = (
                self._scan(directories[1:])
                .groupBy(*self.key)
                .agg(F.max("commit").alias("latest"))
            )
            is_superseded = [
                df["commit"] < updates["latest"],
                *(df[name] == updates[name] for name in self.key),
            ]
            df = df.join(updates, is_superseded, "left_anti")
        return df.drop("commit")


def _compacted_commits(commit: int | None) -> list[int]:
    """Return the earlier commits that are compacted into ``commit`` to limit the directories a reader opens.

    Every 16th commit compacts the previous 15, every 256th the previous 255, and so on. Commit 0, which
    is usually the initial load, is never rewritten.
    """
    return (
        [
            earlier
            for earlier in _live_commits(commit - 1)
            if earlier not in _live_commits(commit)
        ]
        if commit
        else []
    )


def _live_commits(commit: int) -> list[int]:
    """Return the commits needed to read the table as of ``commit``, oldest first."""
    if commit < 0:
        return []
    span = 1
    while commit and commit % (span * _COMPACTION_FACTOR) == 0:
        span *= _COMPACTION_FACTOR
    return [*_live_commits(commit - span), commit]
