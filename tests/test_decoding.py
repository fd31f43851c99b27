"""Tests for decoding uploaded files. All files, including the corrupt ones, are synthetic."""

import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from mailscope.operators import folders
from mailscope.sources import uploaded_parquet, uploaded_text, uploaded_workbooks
from mailscope.sources.cells import SEPARATORS
from mailscope.sources.datasets import CANDIDATES
from mailscope.sources.uploads import decode_files
from tests.files import make_parquet_bytes, make_workbook_bytes
from tests.helpers import assert_same_rows

DECODERS_BY_FILE_NAME = {
    "dataset.csv": uploaded_text,
    "dataset.xlsx": uploaded_workbooks,
    "dataset.parquet": uploaded_parquet,
}


def table(spark, files):
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    return spark.createDataFrame(
        rows, "file_id long, folder string, file_name string, content binary"
    )


def make_file_content(file_name, texts):
    if file_name.endswith(".xlsx"):
        return make_workbook_bytes([["text"], *([text] for text in texts)])
    return (
        make_parquet_bytes(text=texts)
        if file_name.endswith(".parquet")
        else "\n".join(["text", *texts]).encode()
    )


def make_workbook_from_parts(
    rows_xml, strings_xml="", prefix="", encoding="utf-8", cut=None
):
    """Build a workbook whose first sheet and shared strings are replaced with the given XML."""
    parts = {
        "xl/worksheets/sheet2.xml": f"<worksheet><sheetData>{rows_xml}</sheetData><rowBreaks/></worksheet>"[
            :cut
        ],
        "xl/sharedStrings.xml": f"<sst>{strings_xml}</sst>",
    }
    template = zipfile.ZipFile(io.BytesIO(make_workbook_bytes([])))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in template.namelist():
            xml = (
                parts.get(name, "")
                .replace("<", f"<{prefix}")
                .replace(f"<{prefix}/", f"</{prefix}")
            )
            archive.writestr(name, xml.encode(encoding) if xml else template.read(name))
    return buffer.getvalue()


def test_decoding_stops_at_first_readable_candidate(spark, monkeypatch):
    opened_files = []
    for decoder in DECODERS_BY_FILE_NAME.values():

        def spy_to_blocks(files, needed, to_blocks=decoder.to_blocks):
            opened_files.extend(files.select("folder", "file_name").collect())
            return to_blocks(files, needed)

        monkeypatch.setattr(decoder, "to_blocks", spy_to_blocks)
    files = [
        (
            str(n_corrupt),
            name,
            b'"damaged' if index < n_corrupt else make_file_content(name, ["hello"]),
        )
        for n_corrupt in range(6)
        for index, name in enumerate(CANDIDATES)
    ]
    selected_df = folders.choose_files(
        folders.decode_datasets(table(spark, files[::-1]))
    )
    assert_same_rows(
        selected_df.select("folder", "file_name").collect(), zip("01234", CANDIDATES)
    )
    assert_same_rows(
        opened_files, [(str(n), name) for n in range(6) for name in CANDIDATES[: n + 1]]
    )


@pytest.mark.parametrize("name", DECODERS_BY_FILE_NAME)
def test_large_file_is_split_across_partitions_and_preserves_order(
    spark, monkeypatch, name
):
    rng = random.Random(1)
    partition_ids = []
    to_records = DECODERS_BY_FILE_NAME[name].to_records

    def spy_to_records(blocks):
        partition_ids.extend(blocks.select(F.spark_partition_id()).distinct().collect())
        return to_records(blocks)

    monkeypatch.setattr(DECODERS_BY_FILE_NAME[name], "to_records", spy_to_records)
    texts = [rng.randbytes(60).hex() for _ in range(30_000)]
    cells = decode_files(
        table(spark, [("large", name, make_file_content(name, texts))]), [name]
    ).cells()
    assert sorted(cells.select("record_no", "field").collect()) == list(
        enumerate(texts, start=1)
    )
    assert len(partition_ids) == 4


def test_small_text_files_are_parsed_without_python_or_shuffle(spark, capsys):
    blocks = uploaded_text.to_blocks(
        table(spark, [("a", "dataset", b"text\nhello")]), folders.role_columns
    )
    uploaded_text.to_records(blocks).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count(f"{{1,{uploaded_text.RECORDS_PER_BLOCK}}}") == len(
        SEPARATORS
    ), "files are cut more than once"


def test_arbitrary_text_round_trips_through_workbook(spark):
    rng = random.Random(2)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "<",
        "&",
        "</row>",
        "<x:c>",
        "_",
        "é",
        "😀",
        "1",
        "null",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(1500)]
    files = [
        ("a", "dataset.xlsx", make_workbook_bytes([["text"], *zip(texts)], inline))
        for inline in (False, True)
    ]
    cells = (
        decode_files(table(spark, files), ["dataset.xlsx"])
        .cells()
        .orderBy("file_id", "record_no")
    )
    assert [cell.text_value for cell in cells.collect()] == texts * 2


def test_decodes_edge_case_workbooks_and_reports_corrupt_ones(spark):
    strings_xml = '<si/><si><t xml:space="preserve"> </t></si>\n<si>\n  <t>_x005F_x000D_ _x00e9_</t>\n</si>'
    rows_xml = (
        '<row r="1"/><row><c t="s"><v>0</v></c><c t="e"><v>#N/A</v></c></row>'
        '<row><c t="s"><v>1</v></c><c r="Z3" s="1"/><c t="str"><f>A1</f><v>last</v></c></row>\n'
        '<row>\n <c r="AA4" t="s">\n  <v>2</v>\n </c>\n <c r="A4" t="b"><v>0</v></c></row>'
    )
    contents = {
        "plain": make_workbook_from_parts(rows_xml, strings_xml),
        "prefixed": make_workbook_from_parts(rows_xml, strings_xml, prefix="x:"),
        "wide": make_workbook_from_parts(rows_xml, strings_xml, encoding="utf-16"),
        "cut short": make_workbook_from_parts(rows_xml, strings_xml, cut=-5),
        "XML is damaged": make_workbook_from_parts(
            rows_xml.replace("</f>", ""), strings_xml
        ),
        "shared string is missing": make_workbook_from_parts(rows_xml),
        "no header": make_workbook_from_parts(""),
        "content is missing": None,
    }
    files = table(
        spark,
        [(folder, "dataset.xlsx", content) for folder, content in contents.items()],
    )
    decoded = decode_files(files, ["dataset.xlsx"])
    cells = (
        decoded.cells()
        .filter("column_name <> ''")
        .select("record_no", "column_no", "column_name", "field")
    )
    assert_same_rows(
        cells.collect(), [(1, 1, " ", "False"), (1, 27, "last", "_x000D_ é")] * 3
    )
    unreadable = decoded.unreadable().collect()
    assert len(unreadable) == 5 and all(
        file.folder in file.error for file in unreadable
    )
