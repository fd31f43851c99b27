"""Helpers for writing test tables and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from mailscope.queries.sql import with_dependency_ctes

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_NUMBER = pa.float64()
SCHEMAS = {
    "emails": dict(
        row_id=_ID,
        feed=_TEXT,
        sender_domain=_TEXT,
        sent_at=_TIME,
        loaded_at=_TIME,
        subject=_TEXT,
        text=_TEXT,
        label=_TEXT,
    ),
    "label_reviews": dict(review_id=_ID, row_id=_ID, reviewed_at=_TIME, label=_TEXT),
    "short_messages": dict(msg_id=_ID, category=_TEXT, text=_TEXT, v1=_TEXT, v2=_TEXT),
    "desk_reports": dict(
        report_id=_ID,
        reported_at=_TIME,
        urgent=pa.bool_(),
        note=_TEXT,
        desk=_TEXT,
        flag=_NUMBER,
        recipients=pa.int32(),
        attachments=pa.list_(pa.struct({"name": _TEXT, "bytes": _ID})),
    ),
    "template_emails": dict(row_id=_ID, text=_TEXT, label=_TEXT),
    "cloud_stop_words": dict(word=_TEXT),
    "dataset_files": dict(
        file_id=_ID,
        folder=_TEXT,
        file_name=_TEXT,
        uploaded_at=_TIME,
        content=pa.binary(),
    ),
    "predict_requests": dict(
        request_id=_ID, caller_id=_ID, sent_at=_TIME, logged_at=_TIME, payload=_TEXT
    ),
    "request_feedback": dict(
        feedback_id=_ID, request_id=_ID, given_at=_TIME, label=_TEXT
    ),
    "saved_models": dict(model_id=_ID, released_at=_TIME, intercept=_NUMBER),
    "model_terms": dict(model_id=_ID, term=_TEXT, idf=_NUMBER, weight=_NUMBER),
}


def write_tables(folder, **tables):
    """Append one Parquet file to each named table in ``folder``. Rows are dicts; missing columns are null."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), part_file)
    return str(folder)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def apply_column_function(spark, function, values, value_type="string"):
    """Apply a column function to each value."""
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(function(df.value)).collect()]


def run_sql(sql, data_dir):
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(query, data_dir):
    """Return the rows of a SELECT query that may reference the library's SQL files as CTEs."""
    return run_sql(with_dependency_ctes(query), data_dir)[1]


def assert_matches_sql(result_df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == list(columns)
    assert_same_rows(result_df.collect(), expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row!r:.600} instead of {expected_row!r:.600}"


def _row_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


@contextmanager
def moved_bytes(spark):
    """Measure the bytes ``shuffled`` and ``collected`` by the Spark jobs run inside the context."""
    sc, metrics = spark.sparkContext, Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Stage info may be missing in a long session, where Spark evicts skipped stages first.
        if tracker.getStageInfo(stage):
            stage_data = jvm_sc.statusStore().lastStageAttempt(stage)
            metrics.update(
                shuffled=stage_data.shuffleWriteBytes(),
                collected=stage_data.resultSize(),
            )
