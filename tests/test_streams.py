"""Check that streaming results match batch results regardless of row order, micro-batch boundaries and restarts."""

import random
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mailscope.models import naive_bayes
from mailscope.models.examples import as_messages
from mailscope.models.scorer import BROADCAST_TERMS_SETTING
from mailscope.models.store import load_current
from mailscope.plans.scoring import load_scorer
from mailscope.queries import streams
from mailscope.queries.sql import duckdb_sql
from mailscope.sources import paths
from mailscope.sources.stored import KeyedTable
from mailscope.sources.tables import read_table, stream_table
from mailscope.streaming.emails import ModelUpdateStream, TopWordsStream
from mailscope.streaming.requests import (
    PhishingBurstsStream,
    ScoringStream,
    VerdictWindowsStream,
)
from mailscope.streaming.uploads import DatasetFoldersStream
from tests import awkward
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    write_tables,
)

STREAMED_TABLES = ("emails", "predict_requests", "request_feedback")
CASES = [
    (streams.stream_prepare_emails, "measured_training_table"),
    (streams.stream_class_distribution, "class_shares"),
    (streams.stream_top_words, "word_ranking"),
    (streams.stream_model_update, "naive_bayes_terms"),
    (streams.score_stream, "score_messages"),
    (streams.stream_verdict_windows, "hourly_verdicts"),
    (streams.stream_phishing_bursts, "phishing_bursts"),
    (streams.stream_feedback_accuracy, "feedback_accuracy"),
]


def write_incremental_batches(data_dir, n_batches):
    """Write the edge-case tables in ``n_batches`` randomly ordered batches, yielding the directory after each."""
    tables = awkward.generate_tables()
    write_tables(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in STREAMED_TABLES},
    )
    for name in STREAMED_TABLES:
        random.Random(9).shuffle(tables[name])
    for batch_index in range(n_batches):
        yield write_tables(
            data_dir,
            **{name: tables[name][batch_index::n_batches] for name in STREAMED_TABLES},
        )


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Return a function that injects one failure after a table write, before Spark commits the micro-batch."""
    table_base_class = KeyedTable.__base__
    original_write = table_base_class._write

    def inject_failure(nth=0):
        call_counter = count()

        def write_then_fail(*args):
            original_write(*args)
            if next(call_counter) == nth:
                raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(table_base_class, "_write", write_then_fail)

    return inject_failure


@pytest.mark.parametrize(
    "query, sql_name", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_recovers_from_restarts_and_mid_batch_failure(
    spark, tmp_path, stop_after_next_write, query, sql_name
):
    output_dir = f"{tmp_path}/out"
    for batch_index, data_dir in enumerate(
        write_incremental_batches(tmp_path / "in", 3)
    ):
        if batch_index == 1 and query in (
            streams.stream_prepare_emails,
            streams.score_stream,
        ):
            query(spark, data_dir, output_dir)
            # Simulate a crash after the sink write but before the checkpoint commit.
            for commit_file in (tmp_path / "out/checkpoint/commits").glob("*1*"):
                commit_file.unlink()
        elif batch_index == 1:
            stop_after_next_write()
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                query(spark, data_dir, output_dir)
        else:
            assert_matches_sql(
                query(spark, data_dir, output_dir), duckdb_sql(sql_name), data_dir
            )
    result_df = query(spark, data_dir, output_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, duckdb_sql(sql_name), data_dir)


def test_word_can_enter_top_n_in_later_batch(spark, tmp_path):
    for row_id, text in [(5, "early early late"), (6, "early late"), (1, "late")]:
        write_tables(tmp_path, emails=[dict(row_id=row_id, text=text, label="1")])
    job = TopWordsStream(spark, f"{tmp_path}/out", n=1)
    query = job.start(stream_table(spark, str(tmp_path), "emails", files_per_batch=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert job.read().collect() == [(1, "late", 3)]


def test_late_requests_extend_and_merge_stored_sessions(spark, awkward_dir, tmp_path):
    # Synthetic phishing message.
    phishing_request = dict(
        caller_id=1,
        logged_at=awkward.START_TIME,
        payload='{"email_text": "Claim your urgent prize"}',
    )
    job = PhishingBurstsStream(spark, f"{tmp_path}/out")
    scorer = load_current(spark, awkward_dir)

    def to_timestamp(minute):
        return awkward.START_TIME + timedelta(minutes=minute)

    for minutes, expected_bursts in [
        ([10, 11, 12, 32, 33, 34, 500, 501], [(10, 12, 3), (32, 34, 3)]),
        ([22], [(10, 34, 7)]),
        ([0, 22, 511], [(0, 34, 8), (500, 511, 3)]),
    ]:
        data_dir = write_tables(
            tmp_path,
            predict_requests=[
                dict(phishing_request, request_id=m, sent_at=to_timestamp(m))
                for m in minutes
            ],
        )
        job.start(
            stream_table(spark, data_dir, "predict_requests"), scorer
        ).awaitTermination()
        assert_same_rows(
            job.read().collect(),
            [
                (1, to_timestamp(start), to_timestamp(end), n)
                for start, end, n in expected_bursts
            ],
        )


def test_published_model_includes_class_priors(spark, awkward_dir, tmp_path):
    job = ModelUpdateStream(spark, str(tmp_path))
    job.start(stream_table(spark, awkward_dir, "emails")).awaitTermination()
    assert_matches_sql(
        job.read().drop("n_emails", "idf", "weight"),
        duckdb_sql("fit_classifier"),
        awkward_dir,
    )


def test_streaming_model_matches_batch_scores_and_writes_only_changed_rows(
    spark, tmp_path
):
    for emails in (
        awkward.generate_tables()["emails"],
        [dict(row_id=10**6, text="prize", label="1")],
    ):
        data_dir = write_tables(tmp_path / "in", emails=emails)
        streams.stream_model_update(spark, data_dir, f"{tmp_path}/out")
    messages_df = as_messages(read_table(spark, data_dir, "emails")).select(
        "row_id", "text", "label"
    )
    scored_df = load_scorer(spark, f"{tmp_path}/out/model").score(messages_df)
    assert_same_rows(
        scored_df.collect(),
        naive_bayes.fit(messages_df).scorer.score(messages_df).collect(),
    )
    assert spark.read.parquet(f"{tmp_path}/out/model/*/commit=1/*").count() == 2


def test_responses_are_written_exactly_once_across_batches_and_restart(
    spark, awkward_dir, tmp_path
):
    scorer = load_current(spark, awkward_dir)
    for request_ids in (range(20), range(20, 40)):
        for request_id in request_ids:
            write_tables(
                tmp_path,
                predict_requests=[
                    dict(request_id=request_id, payload='{"email_text": "hello"}')
                ],
            )
        requests_df = stream_table(
            spark, str(tmp_path), "predict_requests", spread=False, files_per_batch=1
        )
        (
            query := ScoringStream(spark, f"{tmp_path}/out").start(requests_df, scorer)
        ).awaitTermination()
    assert query.lastProgress.batchId == 39
    assert sorted(
        pq.read_table(tmp_path / "out/answers")["request_id"].to_pylist()
    ) == list(range(40))


def test_model_can_exceed_broadcast_limit_between_restarts(spark, configure, tmp_path):
    for data_dir, limit in zip(
        write_incremental_batches(tmp_path / "in", 3), ("1000", "5", "1000")
    ):
        configure({BROADCAST_TERMS_SETTING: limit})
        responses_df = streams.score_stream(spark, data_dir, f"{tmp_path}/out")
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/out/answers"),
            duckdb_sql("score_messages"),
            data_dir,
        )
    assert_matches_sql(responses_df, duckdb_sql("score_messages"), data_dir)


@pytest.mark.parametrize("n_moved", [0, 2])
def test_sink_failure_causes_no_data_loss_or_duplicates(
    spark, configure, awkward_dir, tmp_path, monkeypatch, n_moved
):
    original_move, call_counter = paths.move, count()

    def move_or_fail(*args):
        if next(call_counter) == n_moved:
            raise RuntimeError("stopped on purpose")
        return original_move(*args)

    monkeypatch.setattr(paths, "move", move_or_fail)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        streams.score_stream(spark, awkward_dir, str(tmp_path))
    assert len(ScoringStream(spark, str(tmp_path)).read().inputFiles()) == n_moved
    if not n_moved:
        (tmp_path / "answers/_batches/0/attempt-1/_SUCCESS").unlink()
    configure({BROADCAST_TERMS_SETTING: "5"})
    streams.score_stream(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/answers"),
        duckdb_sql("score_messages"),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "query, sql_name, log",
    [
        (streams.stream_phishing_bursts, "phishing_bursts", "runs_by_day"),
        (streams.stream_feedback_accuracy, "feedback_accuracy", "events"),
    ],
)
def test_batch_reads_only_affected_day_partitions(
    spark, tmp_path, query, sql_name, log
):
    def ingest_batch(days, first_id):
        # Send a synthetic phishing message three times per day, with feedback on the first batch's requests.
        base_record = dict(
            caller_id=1,
            payload='{"email_text": "Claim your urgent prize"}',
            label="spam",
        )
        timestamps = {
            10 * day + n: awkward.START_TIME + timedelta(days=day)
            for day in days
            for n in range(3)
        }
        requests = [
            dict(base_record, request_id=first_id + n, sent_at=ts, logged_at=ts)
            for n, ts in timestamps.items()
        ]
        feedback = [
            dict(base_record, feedback_id=first_id + n, request_id=n, given_at=ts)
            for n, ts in timestamps.items()
        ]
        return query(
            spark,
            write_tables(
                data_dir, predict_requests=requests, request_feedback=feedback
            ),
            output_dir,
        )

    tables = {
        name: rows if "model" in name else []
        for name, rows in awkward.generate_tables().items()
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    output_dir = f"{tmp_path}/out"
    ingest_batch([0, 30, 60], first_id=0)
    for file in (
        tmp_path / "out" / log / f"day={awkward.START_TIME.date() + timedelta(days=30)}"
    ).iterdir():
        file.write_bytes(b"made unreadable for this test")
    assert_matches_sql(
        ingest_batch([0, 60], first_id=1000), duckdb_sql(sql_name), data_dir
    )


def test_folder_stream_resumes_mid_batch_without_reading_training_rows(
    spark, tmp_path, stop_after_next_write
):
    job = DatasetFoldersStream(spark, f"{tmp_path}/out")

    def upload(*file_names):
        files = [
            dict(
                file_id=len(n),
                folder="a",
                file_name=n,
                content=f"text,label\n{n},1".encode(),
            )
            for n in file_names
        ]
        job.start(
            stream_table(
                spark, write_tables(tmp_path, dataset_files=files), "dataset_files"
            )
        ).awaitTermination()

    upload("dataset.txt")
    original_contents = {
        file: file.read_bytes()
        for file in tmp_path.glob("out/training_rows/*/*/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"made unreadable for this test")
    stop_after_next_write(nth=1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        upload("dataset")
    upload("dataset.csv")
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert original_contents and job.read().collect() == [
        ("a", 1, "dataset", "dataset", 1)
    ]


def test_late_and_undated_requests_are_quarantined(spark, awkward_dir, tmp_path):
    streams.stream_verdict_windows(spark, awkward_dir, str(tmp_path))
    expected = fetch_sql_rows(
        "SELECT DISTINCT request_id, if(sent_at IS NULL, 'no sent_at', 'late') FROM predict_requests "
        "WHERE sent_at IS NULL OR logged_at > sent_at + INTERVAL 1 DAY",
        awkward_dir,
    )
    quarantined_df = VerdictWindowsStream(spark, str(tmp_path)).set_aside()
    assert_same_rows(quarantined_df.select("request_id", "reason").collect(), expected)


def test_running_stream_scores_new_requests(spark, tmp_path):
    batches = write_incremental_batches(tmp_path / "in", 2)
    data_dir = next(batches)
    job = ScoringStream(spark, f"{tmp_path}/out")
    requests_df = stream_table(spark, data_dir, "predict_requests")
    query = job.start(requests_df, load_current(spark, data_dir), every="0.2 seconds")
    try:
        query.processAllAvailable()
        next(batches)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), duckdb_sql("score_messages"), data_dir)
