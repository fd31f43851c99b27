import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mailscope.sources.scratch import materialize, scratch_path
from mailscope.sources.stored import AppendLog, DailyLog, KeyedTable, SnapshotTable
from tests.helpers import assert_same_rows


def make_key_count_df(spark, rows):
    return spark.createDataFrame(rows, "key long, n long").coalesce(1)


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    rng = random.Random(2)
    table = KeyedTable(spark, str(tmp_path), "key")
    expected = {}
    for commit in range(35):
        updates = {
            key: [(key, commit)] * rng.randint(1, 3)
            for key in rng.sample(range(40), rng.randrange(4))
        }
        expected.update(updates)
        table.upsert(make_key_count_df(spark, sum(updates.values(), [])))
        if commit in (0, 15, 16, 17, 32, 34):
            assert_same_rows(table.read().collect(), sum(expected.values(), []))
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        f"commit={n}" for n in (0, 16, 32, 33, 34)
    }


def test_append_log_writes_each_row_once(spark, tmp_path):
    for commit in range(18):
        AppendLog(spark, str(tmp_path)).append(make_key_count_df(spark, [(1, commit)]))
    assert_same_rows(
        AppendLog(spark, str(tmp_path)).read().collect(),
        [(1, commit) for commit in range(18)],
    )
    assert spark.read.parquet(str(tmp_path)).count() == 18


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert(make_key_count_df(spark, [(1, 1)]))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.upsert(
            make_key_count_df(spark, [(1, 2)]).withColumn(
                "n", F.raise_error("stopped on purpose").cast("long")
            )
        )
    # Simulate a killed writer, which cannot clean up its uncommitted files.
    make_key_count_df(spark, [(1, 3), (9, 9)]).write.parquet(
        f"{tmp_path}/commit=1/attempt=1"
    )
    (tmp_path / "commit=1" / "attempt=1" / "_SUCCESS").unlink()
    existing_paths = set(tmp_path.rglob("*"))
    assert table.read().collect() == [(1, 1)]
    table.upsert(make_key_count_df(spark, [(2, 2)]))
    assert_same_rows(table.read().collect(), [(1, 1), (2, 2)])
    assert existing_paths < set(tmp_path.rglob("*"))


def test_commit_replay_is_idempotent(spark, tmp_path):
    counts = KeyedTable(spark, f"{tmp_path}/counts", "key")
    log = AppendLog(spark, f"{tmp_path}/log")
    snapshots = SnapshotTable(spark, f"{tmp_path}/snapshots")
    for commit in (0, 0, 1, 1):
        for write in (counts.add, log.append, snapshots.publish):
            write(make_key_count_df(spark, [(7, 5), (commit, 1)]), commit)
    assert_same_rows(counts.read().collect(), [(7, 10), (0, 1), (1, 1)])
    assert_same_rows(log.read().collect(), [(7, 5), (0, 1), (7, 5), (1, 1)])
    assert_same_rows(snapshots.read().collect(), [(7, 5), (1, 1)])


def test_missing_table_and_commit_gap_raise_errors(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.read()
    with pytest.raises(ValueError, match="lacks commit 0"):
        log.append(make_key_count_df(spark, []), commit=3)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    (file,) = materialize(make_key_count_df(spark, [(1, 1)]), "pairs").inputFiles()
    assert (checkpoint_dir or spark.sparkContext.getCheckpointDir()).removeprefix(
        "file:"
    ) in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(configured_session, "rows").startswith("hdfs:///shared/rows-")


def test_daily_log_filters_keys_before_shuffle(spark, tmp_path, capsys):
    log = DailyLog(spark, str(tmp_path), "id long")
    day = F.expr("date'2025-01-01'")
    for batch_id in (0, 0, 1):
        log.append(spark.range(100), day, batch_id)
    history_df = log.read(
        spark.range(1).select(day), spark.range(98, 102), before_batch=1
    )
    history_df.explain()
    assert (
        "LeftSemi" in capsys.readouterr().out.partition("Exchange hashpartitioning")[2]
    )
    assert sorted(history_df.collect()) == [(98, 0), (99, 0)]
