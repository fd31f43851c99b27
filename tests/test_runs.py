"""Tests for rerunning jobs against the same output location. All messages and requests are synthetic."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest

from mailscope.plans import preparation as preparation_job
from mailscope.plans import scoring as scoring_job
from mailscope.queries import preparation, scoring, training
from mailscope.queries.sql import duckdb_sql
from mailscope.sources import paths
from mailscope.sources.exports import SAMPLE_FILE, TRAINING_FILE, write_table
from mailscope.sources.runs import PublishedOutputs, list_files, new_run
from tests import awkward
from tests.helpers import assert_matches_sql, assert_same_rows, write_tables


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def emails(n_rows, text="Hello"):
    return [dict(row_id=row_id, text=text, label="ham") for row_id in range(n_rows)]


class TestRuns:
    @pytest.fixture
    def publish(self, spark, tmp_path):
        """Provide a job runner that writes ``value`` to each output in ``names`` and returns the published values."""
        (tmp_path / "input").write_text("first")

        def run_job(value, names="ab", job="job", is_stopped=False, **settings):
            inputs = list_files(spark, f"{tmp_path}/input")
            with new_run(
                spark,
                f"{tmp_path}/out",
                job,
                "ab" if job == "job" else names,
                inputs,
                **settings,
            ) as run:
                for name in names:
                    run.write(
                        write_table,
                        spark.range(value, value + 1, numPartitions=1),
                        name,
                    )
                if is_stopped:
                    raise InterruptedError
            published = PublishedOutputs(spark, f"{tmp_path}/out")
            return {
                name: published.path(name) and published.table(name).first().id
                for name in published.names()
            }

        return run_job

    def test_interrupted_run_publishes_nothing_and_retry_writes_only_missing_outputs(
        self, spark, publish, tmp_path
    ):
        with pytest.raises(InterruptedError):
            publish(1, "a", is_stopped=True)
        with pytest.raises(FileNotFoundError, match="No complete run"):
            PublishedOutputs(spark, f"{tmp_path}/out").path("a")
        (tmp_path / "out/run-1/b").mkdir()
        assert publish(2, "c", job="other") == {"c": 2}
        assert publish(3) == publish(4) == {"a": 1, "b": 3, "c": 2}

    def test_changed_inputs_or_settings_recompute_outputs(self, publish, tmp_path):
        assert publish(1) == {"a": 1, "b": 1}
        assert publish(2, model_id=7) == {"a": 2, "b": 2}
        (tmp_path / "input").write_text("other")
        os.utime(tmp_path / "input", (1, 1))
        assert publish(3, model_id=7) == {"a": 3, "b": 3}

    def test_omitted_output_is_unpublished_without_modifying_existing_files(
        self, spark, publish, tmp_path
    ):
        publish(1)
        (tmp_path / "out/a").write_text("someone's notes")
        before = snapshot_files(tmp_path)
        reader = PublishedOutputs(spark, f"{tmp_path}/out")
        assert publish(2, "a", model_id=7) == {"a": 2, "b": None}
        assert (
            before.items() < snapshot_files(tmp_path).items()
            and reader.table("b").first().id == 1
        )

    def test_write_text_does_not_overwrite_existing_file(self, spark, tmp_path):
        paths.write_text(spark, f"{tmp_path}/plan.json", "é")
        with pytest.raises(FileExistsError):
            paths.write_text(spark, f"{tmp_path}/plan.json", "other")
        assert paths.read_text(spark, f"{tmp_path}/plan.json") == "é"


def test_each_scoring_run_uses_current_requests_and_model(spark, tmp_path):
    tables = awkward.generate_tables()
    output = f"{tmp_path}/out"
    requests = tables.pop("predict_requests")
    new_model = dict(
        model_id=77, released_at=awkward.START_TIME + timedelta(days=9), intercept=1.5
    )
    for dir_name, new_tables, model_id in [
        ("first", {**tables, "predict_requests": requests[:3]}, 5),
        ("second", {**tables, "predict_requests": requests[70:75]}, 5),
        ("second", {"predict_requests": requests[75:]}, 5),
        ("second", {"saved_models": [new_model]}, 77),
    ]:
        data_dir = write_tables(tmp_path / dir_name, **new_tables)
        predictions_df = scoring.score_messages(spark, data_dir, output)
        assert_matches_sql(predictions_df, duckdb_sql("score_messages"), data_dir)
        assert_same_rows(
            scoring_job.read_current_answers(spark, output).collect(),
            predictions_df.collect(),
        )
        assert PublishedOutputs(spark, output).manifest("answers")["settings"] == {
            "model_dir": data_dir,
            "model_id": model_id,
        }
    input_tables = [
        Path(row.path).parent.stem
        for row in spark.read.parquet(f"{output}/run-4/input_files").collect()
    ]
    assert sorted(input_tables) == [
        "model_terms",
        *["predict_requests"] * 2,
        *["saved_models"] * 2,
    ]


@pytest.mark.parametrize(
    "query, name",
    [(scoring.score_messages, "answers"), (scoring.validate_messages, "requests")],
)
def test_retry_recomputes_incomplete_output_and_reuses_complete_output(
    spark, awkward_dir, tmp_path, query, name
):
    query(spark, awkward_dir, str(tmp_path))
    # Simulate the first run failing mid-write and the second failing just before publishing.
    (tmp_path / "run-1" / name / "_SUCCESS").unlink()
    for interrupted_run in ("run-1", "run-2"):
        (tmp_path / interrupted_run / "manifest.json").unlink()
        assert_matches_sql(
            query(spark, awkward_dir, str(tmp_path)),
            duckdb_sql(query.__name__),
            awkward_dir,
        )
    assert json.loads((tmp_path / "run-3/manifest.json").read_text())["outputs"] == {
        name: f"run-2/{name}"
    }
    assert not (tmp_path / "run-3" / name).exists()


def test_retraining_scores_with_new_model(spark, tmp_path):
    request = dict(request_id=1, payload='{"email_text": "prize"}')
    for label_offset, expected_label in [(0, "safe"), (1, "phishing"), (1, "phishing")]:
        labelled_emails = [
            dict(
                row_id=i,
                text=("prize", "lunch")[i % 2],
                label=str((i + label_offset) % 2),
            )
            for i in range(12)
        ]
        if not (data_dir := tmp_path / str(label_offset)).exists():
            write_tables(data_dir, emails=labelled_emails, predict_requests=[request])
        assert (
            training.train_and_score(spark, str(data_dir), f"{tmp_path}/out")
            .first()
            .label
            == expected_label
        )
        assert ("prize", label_offset) in preparation_job.read_current_export(
            spark, f"{tmp_path}/out"
        ).collect()
    assert spark.read.parquet(f"{tmp_path}/out/model/saved_models.parquet").count() == 2


def test_exports_can_be_republished_and_sample_unpublished(spark, tmp_path):
    output = f"{tmp_path}/out"
    for n_rows, text, n_sampled in [
        (150, "first", 100),
        (50, "second", 0),
        (101, "third", 100),
    ]:
        data_dir = write_tables(tmp_path / text, emails=emails(n_rows, text))
        assert (
            preparation.sink_clean_csv(spark, data_dir, output).collect()
            == [(text, 0)] * n_rows
        )
        assert (
            preparation.sink_sample_csv(spark, data_dir, output).collect()
            == [(text, 0)] * n_sampled
        )
        assert (PublishedOutputs(spark, output).path(SAMPLE_FILE) is None) == (
            not n_sampled
        )
        assert (
            preparation_job.read_current_export(spark, output, TRAINING_FILE).count()
            == n_rows
        )
    assert all(path.name.startswith("run-") for path in Path(output).iterdir())


def test_replaced_dataset_refreshes_all_outputs_and_failed_run_preserves_them(
    spark, tmp_path
):
    (input_dir := tmp_path / "in").mkdir()
    output = f"{tmp_path}/out"

    def run_preparation(filename, content):
        (input_dir / filename).write_text(content)
        preparation_job.run(spark, str(input_dir), output)
        return preparation_job.describe_current(spark, output).first()

    initial_summary = run_preparation(
        "dataset.txt", "text,label\n" + "Free prize,1\nLunch,0\n" * 75
    )
    assert initial_summary == (1, "dataset.txt", 150, 75, 1125, 100, "free, prize")
    with pytest.raises(FileNotFoundError):
        run_preparation("dataset.txt", '"never closed')
    with pytest.raises(ValueError, match="size"):
        run_preparation("dataset.csv", "size,score\n1,2\n")
    assert preparation_job.describe_current(spark, output).first() == initial_summary
    assert run_preparation("dataset", "text,label\n") == (
        2,
        "dataset",
        0,
        0,
        0,
        None,
        "N/A",
    )
