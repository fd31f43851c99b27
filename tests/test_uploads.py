"""Tests for uploaded dataset folders. All test files, including the corrupt ones, are synthetic."""

import io
import json
import random
import zipfile
from collections import defaultdict
from datetime import date
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailscope.operators import folders
from mailscope.queries import streams, uploads
from mailscope.queries.sql import duckdb_sql
from mailscope.sources.runs import PublishedOutputs
from tests import awkward
from tests.files import (
    make_parquet_bytes,
    generate_delimited_text,
    read_delimited,
    make_workbook_bytes,
)
from tests.helpers import (
    SCHEMAS,
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

SHEET_ROWS = [
    [],
    [" Body ", "flag", "seen"],
    ["Win <b>cash</b>\r\n now ", 1, True],
    [""],
    [None, 0.5],
    ["", None, False, "beyond the header"],
]
FOLDERS = {
    "fallback": {
        "dataset": b"",
        "dataset.csv": b'text,label\n"open,1\n',
        "dataset.txt": b"\xef\xbb\xbf\nv1\tv2\r\nspam\tFree prize, free!\r\nham\r\n",
        "dataset.xlsx": b"PK cut short",
        "dataset.parquet": make_parquet_bytes(text=["never used"] * 3, label=[1] * 3),
    },
    "workbook": {"dataset.xlsx": make_workbook_bytes(SHEET_ROWS), "dataset.csv": None},
    "typed": {
        "dataset.parquet": make_parquet_bytes(
            day=[date.min] * 2, ok=[True, None], n=[7, 1], digits=["1", ""]
        )
    },
    "guessed": {"dataset.csv": b"ok,id,blank,note\nTRUE,1,,a\nfalse,2e0\n"},
    "header only": {
        "dataset.csv": b"Message, Class ",
        "dataset.parquet": make_parquet_bytes(text=["gone"], label=[1]),
    },
    "no label": {
        "dataset": b"note,flag\nhello,true\n",
        "dataset.txt": b"text,label\ngone,1\n",
    },
    "no text": {"dataset.csv": b"size,score\n1,2\n"},
    "damaged": {
        "dataset.csv": b"a,b\n1,2,3\n",
        "dataset.txt": b"text,label\n\xff,1\n",
        "notes.log": b"x",
    },
    "unrelated": {"Dataset.CSV": b"text,label\na,1\n"},
    "hundred": {"dataset.csv": b"text,label\n" + b"lunch,0\n" * 100},
    "larger": {"dataset.csv": b"text,label\n" + b"beta alpha,1\n" * 101},
}


def make_upload_rows(files_by_folder):
    files = [
        (folder, name, content)
        for folder, files in files_by_folder.items()
        for name, content in files.items()
    ]
    return [
        dict(zip(("folder", "file_name", "content"), file), file_id=i)
        for i, file in enumerate(files)
    ]


@pytest.fixture(scope="module")
def uploaded(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("uploads"), dataset_files=make_upload_rows(FOLDERS)
    )


def reference_delimited_cells(files, file_names):
    for file in (
        file for file in files if file["file_name"] in file_names and file["content"]
    ):
        try:
            text = file["content"].decode("utf-8-sig")
        except UnicodeDecodeError:
            continue
        header_line = next(
            line for line in [*text.split("\n"), "end"] if line not in ("", "\r")
        )
        is_tsv = (
            file["file_name"] != "dataset.csv"
            and "\t" in header_line
            and "," not in header_line
        )
        header, *records = read_delimited(text, "\t" if is_tsv else ",") or [[]]
        if all(len(record) <= len(header) for record in records):
            for record_no, record in enumerate(records, start=1):
                for column_no, (name, field) in enumerate(
                    zip(header, record + [None] * len(header)), start=1
                ):
                    yield file["file_id"], record_no, column_no, (
                        "tab" if is_tsv else "comma"
                    ), name or "", field


def assert_text_scans_match(spark, data_dir):
    files = read_table_rows(data_dir, "dataset_files")
    csv_cells = [
        cell[:3] + cell[4:]
        for cell in reference_delimited_cells(files, ["dataset.csv"])
    ]
    assert csv_cells
    assert_same_rows(uploads.scan_csv(spark, data_dir).collect(), csv_cells)
    delimited_cells = reference_delimited_cells(files, ["dataset", "dataset.txt"])
    assert_same_rows(uploads.scan_delimited(spark, data_dir).collect(), delimited_cells)


def test_text_scans_on_shared_files(spark, data_dir):
    assert_text_scans_match(spark, data_dir)


def test_text_scans_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(3)
    headers = ["a,b,c,d\n", "a\tb\tc\r\n", "\n\ra\tb,c\n", ""]
    contents = (
        (rng.choice(headers) + generate_delimited_text(rng, 12)).encode()
        for _ in range(3000)
    )
    files_by_folder = {
        str(i): {"dataset": next(contents), "dataset.csv": next(contents)}
        for i in range(1500)
    }
    assert_text_scans_match(
        spark, write_tables(tmp_path, dataset_files=make_upload_rows(files_by_folder))
    )


def test_parquet_scan_on_shared_files(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "dataset_files"):
        if file["file_name"] == "dataset.parquet" and (file["content"] or b"").endswith(
            b"PAR1"
        ):
            for record_no, record in enumerate(
                pq.read_table(io.BytesIO(file["content"])).to_pylist(), start=1
            ):
                for column_no, (name, value) in enumerate(record.items(), start=1):
                    value = float(value) if type(value) is int else value
                    typed_values = (
                        value if type(value) is value_type else None
                        for value_type in (str, float, bool)
                    )
                    expected.append(
                        (file["file_id"], record_no, column_no, name, *typed_values)
                    )
    assert_same_rows(uploads.scan_parquet(spark, data_dir).collect(), expected)


def test_parquet_scan_preserves_value_types(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, dataset_files=make_upload_rows({"typed": FOLDERS["typed"]})
    )
    cells = (
        uploads.scan_parquet(spark, data_dir)
        .orderBy("record_no", "column_no")
        .collect()
    )
    nulls = (None, None, None)
    assert [cell[4:] for cell in cells] == [
        nulls,
        (None, None, True),
        (None, 7.0, None),
        ("1", None, None),
        nulls,
        nulls,
        (None, 1.0, None),
        ("", None, None),
    ]


def test_parquet_scan_tolerates_values_unrepresentable_in_python(spark, tmp_path):
    year_10000 = pa.array([253_402_300_800_000], pa.timestamp("ms"))
    content = make_parquet_bytes(
        text=["hello"],
        at=year_10000,
        parts=[[1]],
        raw=[b"\xff"],
        share=pa.array([0.1], "float32"),
    )
    data_dir = write_tables(
        tmp_path, dataset_files=make_upload_rows({"far": {"dataset.parquet": content}})
    )
    cells = [
        cell[4:6] for cell in sorted(uploads.scan_parquet(spark, data_dir).collect())
    ]
    assert cells == [("hello", None), *[(None, None)] * 3, (None, 0.10000000149011612)]


def read_first_sheet_cells(content):
    """Return the first sheet's values by row number and column letter, using an independent XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    values = defaultdict(dict)
    for cell in find_elements(
        "xl/"
        + targets[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")],
        "c",
    ):
        converters = {
            "s": lambda index: strings[int(index)],
            "b": "1".__eq__,
            "": float,
            "n": float,
        }
        raw_value = get_text(cell, "t") + get_text(cell, "v")
        cell_ref = cell.getAttribute("r")
        if (
            raw_value
            and (value := converters.get(cell.getAttribute("t"), str)(raw_value)) != ""
        ):
            values[int(cell_ref[1:])][cell_ref[0]] = value
    return values


def test_workbook_scan_on_shared_files(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "dataset_files"):
        if file["file_name"] == "dataset.xlsx" and zipfile.is_zipfile(
            io.BytesIO(file["content"] or b"")
        ):
            header, *records = read_first_sheet_cells(file["content"]).values()
            for record_no, record in enumerate(records, start=1):
                for column_no, (column_letter, name) in enumerate(
                    header.items(), start=1
                ):
                    value = record.get(column_letter)
                    typed_values = (
                        value if type(value) is value_type else None
                        for value_type in (str, float, bool)
                    )
                    expected.append(
                        (file["file_id"], record_no, column_no, name, *typed_values)
                    )
    assert expected
    assert_same_rows(uploads.scan_excel(spark, data_dir).collect(), expected)


def test_role_binding_retains_and_inspects_only_required_cells(
    spark, uploaded, monkeypatch
):
    inspected_dfs = []
    infer_kinds = folders._infer_kinds
    monkeypatch.setattr(
        folders, "_infer_kinds", lambda df: inspected_dfs.append(df) or infer_kinds(df)
    )
    uploads.bind_file_roles(spark, uploaded)
    files = [
        make_upload_rows(FOLDERS)[file_id]
        for (file_id,) in inspected_dfs[0].select("file_id").distinct().collect()
    ]
    assert sorted((file["folder"], file["file_name"]) for file in files) == [
        ("guessed", "dataset.csv"),
        ("no label", "dataset"),
        ("no text", "dataset.csv"),
        ("workbook", "dataset.xlsx"),
    ]
    files_df = spark.createDataFrame(
        make_upload_rows(
            {"named": {"dataset.csv": b"id,Body,note,spam\n1,hello,unused,0\n"}}
        )
    )
    assert folders.decode_datasets(files_df).records.first().cells == [
        None,
        "hello",
        None,
        "0",
    ]


def test_resumed_folder_preparation_rewrites_only_incomplete_outputs(
    spark, uploaded, tmp_path
):
    first_run_rows = uploads.prepare_dataset_folders(
        spark, uploaded, str(tmp_path)
    ).collect()
    for commit_marker in ("manifest.json", "sample_data.csv/_SUCCESS"):
        (tmp_path / "run-1" / commit_marker).unlink()
    assert_same_rows(
        uploads.prepare_dataset_folders(spark, uploaded, str(tmp_path)).collect(),
        first_run_rows,
    )
    assert {file.parent.name for file in tmp_path.glob("run-2/*/*")} == {
        "input_files",
        "sample_data.csv",
    }


def test_export_is_refreshed_when_uploads_change(spark, tmp_path):
    for name, n_rows in [("larger", 101), ("hundred", 100)]:
        data_dir = write_tables(
            tmp_path / name, dataset_files=make_upload_rows({name: FOLDERS[name]})
        )
        assert (
            uploads.prepare_dataset_folders(spark, data_dir, f"{tmp_path}/out")
            .first()
            .total
            == n_rows
        )
        exported_df = spark.read.csv(
            PublishedOutputs(spark, f"{tmp_path}/out").path("clean_phishing_data.csv"),
            header=True,
        )
        assert exported_df.groupBy("folder").count().collect() == [(name, n_rows)]


def assert_scored_like_requests(scored_df, records, requests_dir, **tables):
    """Assert that ``scored_df`` matches request scoring of ``(folder, record_no, file_name, given_label, raw_text)`` records."""
    requests = [
        dict(request_id=n, payload=json.dumps({"email_text": row[-1]}))
        for n, row in enumerate(records)
    ]
    data_dir = write_tables(
        requests_dir,
        **{**awkward.generate_tables(), **tables, "predict_requests": requests},
    )
    responses = sorted(run_sql(duckdb_sql("score_messages"), data_dir)[1])
    assert_same_rows(
        scored_df.collect(),
        [(*record[:-1], *response[1:]) for record, response in zip(records, responses)],
    )


def test_upload_scores_match_request_scores_with_or_without_labels(spark, tmp_path):
    blank_text_files = {"dataset.csv": 'body\n" \u2003"\n123\n""\n'.encode()}
    tables = {
        **awkward.generate_tables(),
        "dataset_files": make_upload_rows({**FOLDERS, "blanks": blank_text_files}),
    }
    scored_df = uploads.score_dataset_folders(
        spark, write_tables(tmp_path / "in", **tables), f"{tmp_path}/out"
    )
    rows_by_file = {
        ("fallback", "dataset.txt"): [(1, "Free prize, free!"), (0, "")],
        ("workbook", "dataset.xlsx"): [(1, SHEET_ROWS[2][0]), (0, ""), (0, "")],
        ("typed", "dataset.parquet"): [(7, "1"), (1, "")],
        ("guessed", "dataset.csv"): [(1, ""), (2, "")],
        ("no label", "dataset"): [(None, "hello")],
        ("hundred", "dataset.csv"): [(0, "lunch")] * 100,
        ("larger", "dataset.csv"): [(1, "beta alpha")] * 101,
        ("blanks", "dataset.csv"): [(None, " \u2003"), (None, "123"), (None, "")],
    }
    records = [
        (f, n, name, *row)
        for (f, name), rows in rows_by_file.items()
        for n, row in enumerate(rows, start=1)
    ]
    assert_scored_like_requests(scored_df, records, tmp_path / "requests")
    unscored_df = (
        PublishedOutputs(spark, f"{tmp_path}/out")
        .table("unscored_folders")
        .select("folder", "status")
    )
    assert dict(unscored_df.collect()) == {
        "no text": "no_text_column",
        "damaged": "no_file",
        "unrelated": "no_file",
    }
    assert (
        spark.read.parquet(f"{tmp_path}/out/run-1/verdicts/outcome=rejected").count()
        == 8
    )


def test_upload_scoring_requires_model_and_reruns_on_new_files_or_models(
    spark, tmp_path
):
    files = make_upload_rows(
        {name: {"dataset": f"text\n{name}".encode()} for name in ("prize", "lunch")}
    )
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "in",
        dataset_files=files[:1],
        model_terms=awkward.generate_tables()["model_terms"],
    )
    with pytest.raises(FileNotFoundError, match="No saved model"):
        uploads.score_dataset_folders(spark, data_dir, str(output_dir))
    assert not output_dir.exists()
    models = awkward.generate_tables()["saved_models"]
    batches = [
        {"saved_models": models[:1]},
        {"saved_models": models[1:]},
        {"dataset_files": files[1:]},
        {},
    ]
    for batch_id, tables in enumerate(batches):
        scored_df = uploads.score_dataset_folders(
            spark, write_tables(data_dir, **tables), str(output_dir)
        )
        names = [file["folder"] for file in read_table_rows(data_dir, "dataset_files")]
        records = [(name, 1, "dataset", None, name) for name in names]
        saved_models = read_table_rows(data_dir, "saved_models")
        assert_scored_like_requests(
            scored_df, records, tmp_path / str(batch_id), saved_models=saved_models
        )
    assert (
        PublishedOutputs(spark, str(output_dir)).path("verdicts")
        == f"{output_dir}/run-3/verdicts"
    )


def test_no_uploads(spark, empty_dir):
    for query in (
        uploads.scan_excel,
        uploads.prepare_dataset_folders,
        uploads.score_dataset_folders,
    ):
        assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("inline", [False, True])
def test_workbook_cells(spark, tmp_path, inline):
    files_by_folder = {
        "a": {"dataset.xlsx": make_workbook_bytes(SHEET_ROWS, inline)},
        "b": {"dataset.xlsx": make_workbook_bytes([[]])},
    }
    cells_df = uploads.scan_excel(
        spark,
        write_tables(tmp_path, dataset_files=make_upload_rows(files_by_folder)),
        f"{tmp_path}/out",
    )
    assert_same_rows(
        cells_df.drop("file_id", "column_no").collect(),
        [
            (1, " Body ", "Win <b>cash</b>\r\n now ", None, None),
            (1, "flag", None, 1.0, None),
            (1, "seen", None, None, True),
            (2, " Body ", None, None, None),
            (2, "flag", None, 0.5, None),
            (2, "seen", None, None, None),
            (3, " Body ", None, None, None),
            (3, "flag", None, None, None),
            (3, "seen", None, None, False),
        ],
    )
    (unreadable_file,) = spark.read.parquet(
        f"{tmp_path}/out/run-1/unreadable_files"
    ).collect()
    assert unreadable_file.folder == "b" and "no header" in unreadable_file.error


def test_load_dataset_falls_back_and_reports_unreadable_files(
    spark, uploaded, tmp_path
):
    assert_same_rows(
        uploads.load_dataset(spark, uploaded, str(tmp_path)).collect(),
        [
            ("fallback", "dataset.txt", 2, 2, 2),
            ("workbook", "dataset.xlsx", 3, 3, 1),
            ("typed", "dataset.parquet", 2, 4, 0),
            ("guessed", "dataset.csv", 2, 4, 0),
            ("header only", "dataset.csv", 0, 2, 0),
            ("no label", "dataset", 1, 2, 0),
            ("no text", "dataset.csv", 1, 2, 0),
            ("damaged", None, None, None, 2),
            ("unrelated", None, None, None, 0),
            ("hundred", "dataset.csv", 100, 2, 0),
            ("larger", "dataset.csv", 101, 2, 0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/run-1/unreadable_files")
        .drop("file_id")
        .collect(),
        [
            ("fallback", "dataset", "there is no header"),
            ("fallback", "dataset.csv", "a quote is not closed"),
            ("workbook", "dataset.csv", "the content is missing"),
            ("damaged", "dataset.csv", "a record is longer than the header"),
            ("damaged", "dataset.txt", "it is not UTF-8"),
        ],
    )
    unloaded_files = [
        (folder, name)
        for folder in ("damaged", "unrelated")
        for name in FOLDERS[folder]
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/run-1/unloaded_folders").collect(),
        unloaded_files,
    )


def test_large_file_is_fully_parsed_or_rejected(spark, tmp_path):
    large_csv = b"text,label\n" + b'"caf\xc3\xa9\nprize",1\n' * 120_000
    files_by_folder = {
        "whole": {"dataset.csv": large_csv + b"last,1"},
        "damaged at its end": {"dataset.csv": large_csv + b'"open'},
    }
    data_dir = write_tables(tmp_path, dataset_files=make_upload_rows(files_by_folder))
    field_stats_df = (
        uploads.scan_csv(spark, data_dir)
        .groupBy("file_id", "field")
        .agg(F.count("*"), F.max("record_no"))
    )
    expected = [
        (0, "café\nprize", 120_000, 120_000),
        (0, "last", 1, 120_001),
        (0, "1", 120_001, 120_001),
    ]
    assert_same_rows(field_stats_df.collect(), expected)


def test_binds_column_roles_by_name_or_type(spark, uploaded):
    roles = {
        row.folder: row[1:]
        for row in uploads.bind_file_roles(spark, uploaded).collect()
    }
    assert roles == {
        "fallback": ("v2", "name", "v1", "name"),
        "workbook": (" Body ", "name", "flag", "type"),
        "typed": ("digits", "type", "n", "type"),
        "guessed": ("blank", "type", "id", "type"),
        "header only": ("Message", "name", " Class ", "name"),
        "no label": ("note", "type", None, None),
        "no text": (None, None, "size", "type"),
        "hundred": ("text", "name", "label", "name"),
        "larger": ("text", "name", "label", "name"),
    }


def test_prepares_all_dataset_folders(spark, uploaded, tmp_path):
    nulls = (None,) * 5
    assert_same_rows(
        uploads.prepare_dataset_folders(spark, uploaded, str(tmp_path)).collect(),
        [
            ("fallback", "ok", "dataset.txt", 2, 1, 1, "free, prize", False),
            ("workbook", "ok", "dataset.xlsx", 3, 1, 2, "win, cash, now", False),
            ("typed", "ok", "dataset.parquet", 2, 1, 0, "N/A", False),
            ("guessed", "ok", "dataset.csv", 2, 1, 0, "N/A", False),
            ("header only", "ok", "dataset.csv", 0, 0, 0, "N/A", False),
            ("no label", "no_label_column", "dataset", *nulls),
            ("no text", "no_text_column", "dataset.csv", *nulls),
            ("damaged", "no_file", None, *nulls),
            ("unrelated", "no_file", None, *nulls),
            ("hundred", "ok", "dataset.csv", 100, 0, 100, "N/A", False),
            ("larger", "ok", "dataset.csv", 101, 101, 0, "beta, alpha", True),
        ],
    )

    def count_rows_by_folder(name):
        return dict(
            spark.read.csv(f"{tmp_path}/run-1/{name}", header=True)
            .groupBy("folder")
            .count()
            .collect()
        )

    expected_counts = {
        "fallback": 2,
        "workbook": 3,
        "typed": 2,
        "guessed": 2,
        "hundred": 100,
        "larger": 101,
    }
    assert count_rows_by_folder("clean_phishing_data.csv") == expected_counts
    assert count_rows_by_folder("sample_data.csv") == {"larger": 100}
    failed = dict(
        spark.read.parquet(f"{tmp_path}/run-1/failed_folders")
        .select("folder", "columns")
        .collect()
    )
    assert failed == {
        "no label": ["note", "flag"],
        "no text": ["size", "score"],
        "damaged": None,
        "unrelated": None,
    }


@pytest.mark.parametrize("order", [1, -1])
def test_higher_priority_upload_overwrites_folder_records(
    spark, uploaded, tmp_path, order
):
    batches = [
        ("dataset.parquet", "dataset.xlsx"),
        ("notes.log",),
        ("dataset.txt",),
        ("dataset", "dataset.csv"),
    ]
    for names in batches[::order]:
        data_dir = write_tables(
            tmp_path / "in",
            dataset_files=[
                f for f in make_upload_rows(FOLDERS) if f["file_name"] in names
            ],
        )
        stored_rows = streams.stream_dataset_folders(
            spark, data_dir, f"{tmp_path}/out"
        ).collect()
    assert_same_rows(
        stored_rows, streams.stream_dataset_folders(spark, uploaded).collect()
    )
    assert_same_rows(
        [
            row
            for row in stored_rows
            if row.folder in ("fallback", "header only", "no label")
        ],
        [
            ("fallback", 1, "dataset.txt", "free prize free", 1),
            ("fallback", 2, "dataset.txt", "", 0),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/out/unreadable_files").count() == 6


def test_streaming_output_matches_batch_export(spark, data_dir, tmp_path):
    uploads.prepare_dataset_folders(spark, data_dir, str(tmp_path))
    schema = "folder string, text string, label long"
    exported_rows = (
        spark.read.csv(f"{tmp_path}/run-1/clean_phishing_data.csv", schema, header=True)
        .fillna("")
        .collect()
    )
    streamed_df = streams.stream_dataset_folders(spark, data_dir)
    assert_same_rows(
        streamed_df.select("folder", "text", "label").collect(), exported_rows
    )


@pytest.mark.parametrize(
    "query, sql_name",
    [
        (uploads.folder_summaries, "dataset_summary"),
        (uploads.folder_top_words, "top_words"),
        (uploads.folder_wordcloud_weights, "wordcloud_weights"),
    ],
)
def test_folder_reports_match_standalone_dataset_reports(
    spark, tmp_path, query, sql_name
):
    emails = sorted(
        awkward.generate_tables()["emails"], key=lambda email: email["row_id"]
    )
    datasets = {
        "most": emails[20:],
        "few": emails[:20],
        "short": [dict(row_id=1, text="Hello", label="ham")],
    }
    files_by_folder = {
        name: {
            "dataset.parquet": make_parquet_bytes(
                text=[e["text"] for e in rows], label=[e["label"] for e in rows]
            )
        }
        for name, rows in datasets.items()
    }
    data_dir = write_tables(
        tmp_path / "uploads",
        dataset_files=make_upload_rows(
            {**files_by_folder, "no text": FOLDERS["no text"]}
        ),
    )
    expected = []
    for name, rows in datasets.items():
        standalone_dir = write_tables(
            tmp_path / name, **{**dict.fromkeys(SCHEMAS, []), "emails": rows}
        )
        expected += [
            (name, *row) for row in run_sql(duckdb_sql(sql_name), standalone_dir)[1]
        ]
    assert_same_rows(query(spark, data_dir).collect(), expected)
