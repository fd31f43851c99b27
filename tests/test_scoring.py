import json
import random

import pytest

from mailscope.models import vectorizer
from mailscope.models.examples import as_messages
from mailscope.models.scorer import BROADCAST_TERMS_SETTING, Model, Scorer
from mailscope.models.store import load_all, load_current
from mailscope.plans.scoring import VerdictTable
from mailscope.plans.scoring import run as run_scoring
from mailscope.queries import scoring, streams
from mailscope.queries.sql import duckdb_sql
from mailscope.serving.requests import validate
from mailscope.serving.strict_json import extract_string_member
from mailscope.sources.tables import read_table
from tests import awkward
from tests.awkward import PAYLOAD_CASES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    apply_column_function,
    write_tables,
)

JSON_FRAGMENTS = [
    "[",
    "]",
    "0]",
    "0}",
    "}",
    "{}",
    ",",
    '{"email_text":',
    ',"email_text":',
    '"b"',
]


def validate_payloads(spark, payloads):
    return validate(
        spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    ).collect()


def test_payload_validation(spark):
    assert_same_rows(
        validate_payloads(spark, [payload for payload, _, _ in PAYLOAD_CASES]),
        PAYLOAD_CASES,
    )


def test_fuzzed_payload_validation_matches_strict_json_parser(spark):
    # Synthetic payloads with random character mutations.
    rng, payloads = random.Random(6), []
    seed_payloads = [
        '{"email_text": "a b"}',
        '{"k":[1.5,{"j":null}],"email_text":"\\n\\u0041","seal":true}',
    ]
    for _ in range(6000):
        characters = list(rng.choice(seed_payloads))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randrange(2)] = rng.choice(
                [*"{}[]\",:\\' \n\t\x00\x0c/0-+.e\xa0", ""]
            )
        payloads.append("".join(characters))

    def parse_email_text(payload):
        try:
            text = json.loads(payload)["email_text"]
        except (ValueError, KeyError, TypeError):
            return None
        return text if isinstance(text, str) else None

    assert [row[:2] for row in validate_payloads(spark, payloads)] == [
        (payload, parse_email_text(payload)) for payload in payloads
    ]
    payloads += [
        payload for payload, _, _ in PAYLOAD_CASES if payload and "NaN" not in payload
    ]
    payloads += [
        f'{{"email_text":"a","k":{"".join(rng.choices(JSON_FRAGMENTS, k=rng.randint(2, 7)))}}}'
        for _ in range(6000)
    ]
    expected = [
        text and text.encode(errors="replace").decode()
        for text in map(parse_email_text, payloads)
    ]
    assert (
        apply_column_function(
            spark,
            lambda payload: extract_string_member(payload, "email_text"),
            payloads,
        )
        == expected
    )


def test_parses_long_strings_and_deep_nesting_across_chunks(spark):
    texts = ["x" * n + '📦"\\\n' * 20_000 for n in range(4)]
    nested_values = [
        '[{"k":' * 3000 + "[0,0]" + closing
        for closing in ("}]" * 3000, "}]" * 2999 + "]}")
    ]
    payloads = [json.dumps({"email_text": text}) for text in texts] + [
        f'{{"k":{k},"email_text":"a"}}' for k in nested_values
    ]
    assert apply_column_function(
        spark, lambda payload: extract_string_member(payload, "email_text"), payloads
    ) == [*texts, "a", None]


def test_batch_and_stream_handle_large_and_deeply_nested_payloads(spark, tmp_path):
    # Synthetic payloads, each with a deliberately malformed variant.
    members = [
        "1" * 1200,
        "[" * 1100 + "]" * 1100,
        '{"a":' * 30_000 + "0" + "}" * 30_000,
        f'{{"{"k" * 60_000}":0}}',
    ]
    valid = [
        f'{{"email_text": "urgent prize", "other": {member}}}' for member in members
    ]
    valid.append(f'{{"email_text": "urgent {"x" * 20_100_000} prize"}}')
    payloads = [
        '{"email_text": "urgent prize"}',
        *valid,
        *(payload[:-1] + ",}" for payload in valid),
    ]
    requests = [
        dict(request_id=i, payload=payload) for i, payload in enumerate(payloads)
    ]
    model_tables = {
        name: rows
        for name, rows in awkward.generate_tables().items()
        if "model" in name
    }
    data_dir = write_tables(tmp_path, predict_requests=requests, **model_tables)
    for query in (scoring.score_messages, streams.score_stream):
        baseline, *responses = (
            row[1:] for row in sorted(query(spark, data_dir).collect())
        )
        assert (
            baseline[0] == "phishing"
            and responses
            == [baseline] * 5 + [(None, None, None, "Invalid payload")] * 5
        )


@pytest.mark.parametrize(
    "query, sql_name",
    [
        (scoring.vectorize, "vectorize"),
        (scoring.explain_verdicts, "explain_verdicts"),
        (scoring.replay_served_verdicts, "replay_served_verdicts"),
        (scoring.evaluate_saved_models, "evaluate_saved_models"),
        (scoring.cleaner_mismatch, "cleaner_mismatch"),
        (streams.score_stream, "score_messages"),
        (streams.stream_verdict_windows, "hourly_verdicts"),
        (streams.stream_phishing_bursts, "phishing_bursts"),
        (streams.stream_feedback_accuracy, "feedback_accuracy"),
    ],
)
def test_queries_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, configure, awkward_dir, query, sql_name
):
    configure(
        {BROADCAST_TERMS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert_matches_sql(query(spark, awkward_dir), duckdb_sql(sql_name), awkward_dir)


def test_duplicate_texts_score_identically_with_and_without_broadcast(
    spark, configure, small_dir
):
    messages_df = as_messages(read_table(spark, small_dir, "emails")).select("text")
    duplicated_df = messages_df.union(messages_df.repartition(7))
    broadcast_scores = set(
        load_current(spark, small_dir).score(duplicated_df).collect()
    )
    assert len(broadcast_scores) == messages_df.distinct().count()
    configure({BROADCAST_TERMS_SETTING: "0"})
    assert (
        set(load_current(spark, small_dir).score(duplicated_df).collect())
        == broadcast_scores
    )


def test_vocabulary_broadcast_respects_byte_limit(spark, monkeypatch):
    long_term = "x" * 500
    columns = ["model_id", "term", "idf", "weight"]
    terms_df = spark.createDataFrame(
        [(1, long_term, 1.0, 2.0), (1, "ok", 1.0, -1.0)], columns
    )
    messages_df = spark.createDataFrame(
        [(f"ok {long_term} {long_term}",)], "text string"
    )
    for max_bytes, is_broadcast in [(502, True), (501, False)]:
        monkeypatch.setattr(vectorizer, "MAX_VOCABULARY_BYTES", max_bytes)
        scorer = Scorer([Model(1, intercept=0.5, unit_length=False)], terms_df)
        assert (scorer.is_broadcast, scorer.score(messages_df).first().score) == (
            is_broadcast,
            3.5,
        )


def test_responses_are_partitioned_by_outcome(spark, awkward_dir, tmp_path):
    scoring.score_messages(spark, awkward_dir, str(tmp_path))

    def read_field_names(outcome):
        part_files = tmp_path.glob(f"run-1/answers/outcome={outcome}/part-*")
        return {
            tuple(json.loads(line))
            for file in part_files
            for line in file.read_text().splitlines()
        }

    assert read_field_names("accepted") == {
        ("request_id", "label", "confidence", "is_phishing")
    }
    assert read_field_names("rejected") == {("request_id", "error")}


def test_rejected_payloads_are_quarantined(spark, awkward_dir, tmp_path):
    scoring.validate_messages(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/run-1/requests/outcome=rejected"
    ).select("payload", "error")
    assert set(quarantined_df.collect()) >= {
        (payload, error) for payload, _, error in PAYLOAD_CASES if error
    }
    assert (
        spark.read.parquet(f"{tmp_path}/run-1/requests/outcome=accepted")
        .filter("error IS NOT NULL")
        .isEmpty()
    )


def test_missing_model_fails_job_before_writing_output(spark, awkward_dir, tmp_path):
    for model_dir in (
        f"{tmp_path}/absent",
        write_tables(tmp_path / "empty", saved_models=[], model_terms=[]),
    ):
        with pytest.raises(FileNotFoundError, match="No saved model"):
            run_scoring(
                spark,
                f"{awkward_dir}/predict_requests.parquet",
                model_dir,
                f"{tmp_path}/out",
            )
    assert not (tmp_path / "out").exists()


def test_rescoring_is_idempotent(spark, awkward_dir, tmp_path):
    requests_df = read_table(spark, awkward_dir, "predict_requests")
    table = VerdictTable(spark, str(tmp_path))
    table.store_served(requests_df, load_all(spark, awkward_dir))
    for _ in range(2):
        table.rescore(requests_df, load_current(spark, awkward_dir))
    assert {row.outcome for row in table.read().collect()} == {
        "kept",
        "inserted",
        "updated",
    }
    assert_matches_sql(table.read(), duckdb_sql("rescore_upsert"), awkward_dir)
    assert spark.read.parquet(f"{tmp_path}/commit=2").isEmpty()


def test_rerunning_rescore_upsert_writes_no_rows(spark, awkward_dir, tmp_path):
    for _ in range(2):
        verdicts_df = scoring.rescore_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(verdicts_df, duckdb_sql("rescore_upsert"), awkward_dir)
    assert spark.read.parquet(f"{tmp_path}/verdicts").filter("commit > 1").isEmpty()


def test_scores_requests_from_jsonl(spark, awkward_dir, tmp_path):
    # Synthetic input: one phishing message and one malformed line.
    (tmp_path / "requests.jsonl").write_text(
        '{"email_text": "Claim your urgent prize"}\nnot json\n'
    )
    responses_df = run_scoring(
        spark, f"{tmp_path}/requests.jsonl", awkward_dir, f"{tmp_path}/out"
    )
    assert_same_rows(
        responses_df.select("label", "error").collect(),
        [("phishing", None), (None, "Invalid payload")],
    )
