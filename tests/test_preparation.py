import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailscope.plans import preparation as job
from mailscope.plans.incremental import DailyTrainingTable
from mailscope.plans.label_reviews import ReviewedTrainingTable
from mailscope.queries import preparation
from mailscope.queries.sql import duckdb_sql
from mailscope.sources.runs import PublishedOutputs
from mailscope.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, fetch_sql_rows


def make_emails_df(spark, n_rows):
    return spark.range(n_rows).select(
        F.col("id").alias("row_id"),
        F.lit("Hi!").alias("text"),
        F.lit("ham").alias("label"),
    )


def test_job_writes_reports_and_exports_and_rerun_supersedes_them(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path)
    preparation.prepare_dataset(spark, data_dir, output_dir)
    for report in (
        "class_distribution",
        "top_words",
        "wordcloud_weights",
        "dataset_summary",
    ):
        assert_matches_sql(
            PublishedOutputs(spark, output_dir).table(report),
            duckdb_sql(report),
            data_dir,
        )
    assert {
        part.read_text().splitlines()[0] for part in tmp_path.glob("run-1/*.csv/part-*")
    } == {"text,label"}
    sample = job.read_current_export(spark, output_dir, "sample_data.csv")
    assert_same_rows(
        sample.collect(), preparation.sink_sample_csv(spark, data_dir).collect()
    )

    first_run_paths = set(tmp_path.rglob("*"))
    job.prepare(make_emails_df(spark, 2), output_dir)
    assert (
        job.read_current_export(spark, output_dir, "clean_phishing_data.csv").collect()
        == [("hi", 0)] * 2
    )
    assert job.read_current_export(spark, output_dir, "sample_data.csv") is None
    assert (
        PublishedOutputs(spark, output_dir).table("dataset_summary").first().total == 2
    )
    assert first_run_paths < set(tmp_path.rglob("*")) and not list(
        tmp_path.glob("*.csv")
    )


@pytest.mark.parametrize("n_rows, n_sampled", [(0, 0), (100, 0), (101, 100)])
def test_sample_is_exported_only_when_table_exceeds_sample_size(
    spark, tmp_path, n_rows, n_sampled
):
    assert (
        job.export_sample(
            make_emails_df(spark, n_rows), str(tmp_path), are_raw=True
        ).count()
        == n_sampled
    )
    assert (tmp_path / "run-1/sample_data.csv").exists() == bool(n_sampled)


def test_later_jobs_preserve_previous_export(spark, small_dir, tmp_path):
    previous_export = preparation.sink_clean_csv(spark, small_dir, str(tmp_path))
    job.export_training_table(make_emails_df(spark, 2), str(tmp_path))
    assert_matches_sql(previous_export, duckdb_sql("training_table"), small_dir)


def test_sample_is_uniform_and_independent_of_data_layout(spark, data_dir, tmp_path):
    sample = preparation.sample_rows(spark, data_dir).collect()
    corpus = sorted(
        fetch_sql_rows(
            "-- uses: corpus\nSELECT row_id, text, label FROM corpus", data_dir
        )
    )
    assert len(set(sample)) == 100 and set(sample) <= set(corpus)
    quartile_counts = Counter(
        4 * bisect_left(corpus, tuple(row)) // len(corpus) for row in sample
    )
    assert all(8 <= quartile_counts[quartile] <= 45 for quartile in range(4))
    reordered_df = (
        read_table(spark, data_dir, "emails")
        .repartition(7, "text")
        .sortWithinPartitions("subject")
    )
    assert_same_rows(
        job.export_sample(reordered_df, str(tmp_path), are_raw=True).collect(), sample
    )


class TestDailyTrainingTable:
    @pytest.fixture
    def emails(self, spark, awkward_dir):
        return read_table(spark, awkward_dir, "emails")

    @staticmethod
    def files(table):
        return set(table.read().inputFiles())

    def test_incremental_runs_process_only_new_days(
        self, spark, emails, awkward_dir, tmp_path
    ):
        table = DailyTrainingTable(spark, str(tmp_path))
        initial_days = table.update(emails.filter("loaded_at < '2025-03-10'"))
        initial_files = self.files(table)
        new_days = table.update(emails)
        assert initial_days and new_days and not initial_days & new_days
        assert initial_files < self.files(table)
        assert table.update(emails) == set()
        assert_matches_sql(
            table.daily_totals(), duckdb_sql("daily_totals"), awkward_dir
        )

    def test_reprocessing_day_replaces_only_its_partition(
        self, spark, emails, awkward_dir, tmp_path
    ):
        table = DailyTrainingTable(spark, str(tmp_path))
        day = min(table.update(emails))
        files_before = self.files(table)
        assert table.update(emails, redo=[day]) == {day}
        assert {file.split("/")[-2] for file in files_before ^ self.files(table)} == {
            f"load_date={day}"
        }
        assert_matches_sql(
            table.daily_totals(), duckdb_sql("daily_totals"), awkward_dir
        )

    def test_interrupted_run_does_not_lose_or_duplicate_rows(
        self, spark, emails, awkward_dir, tmp_path
    ):
        table = DailyTrainingTable(spark, str(tmp_path))
        table.update(emails.filter("loaded_at < '2025-03-10'"))
        n_before = table.read().count()
        # Simulate a run that reprocesses one day and adds new ones, but is killed just before it commits.
        table.update(emails, redo=[min(table.stored_days())])
        (tmp_path / "training_table/commit=1/attempt=0/_SUCCESS").unlink()
        table = DailyTrainingTable(spark, str(tmp_path))
        assert table.read().count() == n_before
        table.update(emails)
        assert_matches_sql(
            table.daily_totals(), duckdb_sql("daily_totals"), awkward_dir
        )

    @pytest.mark.parametrize(
        "day, most_files",
        [("id div 100", 24), ("id % 24", 48), ("least(id % 36, 23)", 48)],
    )
    def test_file_count_is_bounded_for_any_input_order(
        self, spark, tmp_path, day, most_files
    ):
        loaded_at = F.expr(
            f"timestamp_ntz'2025-01-01' + make_dt_interval({day})"
        ).alias("loaded_at")
        emails = spark.range(2400).select(F.col("id").alias("row_id"), loaded_at)
        table = DailyTrainingTable(spark, str(tmp_path))
        table.update(emails.withColumns({"text": F.lit("Hi!"), "label": F.lit("ham")}))
        assert table.read().distinct().count() == table.read().count() == 2400
        assert len(self.files(table)) <= most_files


def test_review_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    table = ReviewedTrainingTable(spark, str(tmp_path))
    table.store(read_table(spark, awkward_dir, "emails"))
    reviews = read_table(spark, awkward_dir, "label_reviews")
    rows = reviews.collect()
    random.Random(4).shuffle(rows)
    for batch in (rows[:25], rows[25:50], [], rows[50:], rows[:25]):
        table.merge(spark.createDataFrame(batch, reviews.schema))
    assert_matches_sql(table.read(), duckdb_sql("apply_label_reviews"), awkward_dir)
    assert spark.read.parquet(f"{tmp_path}/emails/commit=5").isEmpty()
    invalid_reviews = {row for row in rows if row.label is None or row.row_id == 5000}
    expected = [
        (*row, "no label" if row.label is None else "unknown row_id")
        for row in invalid_reviews
    ]
    assert_same_rows(table.set_aside().collect(), expected)

    table.store(read_table(spark, awkward_dir, "emails"))
    assert_matches_sql(table.read(), duckdb_sql("apply_label_reviews"), awkward_dir)
