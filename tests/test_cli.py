import json

from mailscope.cli import main
from mailscope.streaming.requests import ScoringStream
from tests.helpers import write_tables


def test_csv_to_predictions_end_to_end(spark, tmp_path, capsys):
    # Synthetic messages.
    (tmp_path / "dataset.csv").write_text(
        "v1,v2\n" + 'spam,"Claim your\nprize"\nham,Team lunch\n' * 6
    )
    payloads = [
        json.dumps({"email_text": text}) for text in ("A PRIZE!", "lunch?", " ")
    ]
    write_tables(
        tmp_path,
        predict_requests=[
            dict(request_id=i, payload=p) for i, p in enumerate(payloads)
        ],
    )

    main(["prepare", str(tmp_path), f"{tmp_path}/out"], spark)
    assert "claim, prize" in capsys.readouterr().out
    main(["train", str(tmp_path), f"{tmp_path}/out"], spark)
    main(
        [
            "score",
            f"{tmp_path}/predict_requests.parquet",
            f"{tmp_path}/out/model",
            f"{tmp_path}/out",
        ],
        spark,
    )
    capsys.readouterr()
    main(["outputs", f"{tmp_path}/out"], spark)
    output_paths = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert (
        output_paths["sample_data.csv"] == "none"
        and output_paths["top_words"] == f"{tmp_path}/out/run-1/top_words"
    )
    responses_df = spark.read.json(output_paths["answers"]).orderBy("request_id")
    assert [row.label or row.error for row in responses_df.collect()] == [
        "phishing",
        "safe",
        "Empty email text",
    ]

    write_tables(
        tmp_path,
        dataset_files=[
            dict(file_id=1, folder="a", file_name="dataset", content=b"body\nprize")
        ],
    )
    main(
        [
            "score-uploads",
            f"{tmp_path}/dataset_files.parquet",
            f"{tmp_path}/out/model",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert "|phishing|" in capsys.readouterr().out


def test_watch_processes_each_request_exactly_once(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox.jsonl"
    input_dir.mkdir()
    # Synthetic inputs: a phishing message and a malformed JSON line.
    for name, line in [
        ("first", '{"email_text": "Claim your urgent prize"}'),
        ("second", "not json"),
    ]:
        (input_dir / name).write_text(line)
        main(["watch", str(input_dir), awkward_dir, f"{tmp_path}/out"], spark)
    responses = ScoringStream(spark, f"{tmp_path}/out").read().collect()
    assert sorted(row.label or row.error for row in responses) == [
        "Invalid payload",
        "phishing",
    ]


def test_listing_and_running_queries(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "top_words" in capsys.readouterr().out
    main(["query", "top_words", small_dir, "--output", str(tmp_path)], spark)
    assert spark.read.parquet(f"{tmp_path}/top_words").count() == 20
    main(["query", "sample_rows", small_dir, "--output", str(tmp_path)], spark)
    assert (tmp_path / "run-1/sample_data.csv").exists()
