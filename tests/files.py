"""In-memory dataset file builders and a character-by-character reference parser for delimited text."""

import io
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_parquet_bytes(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_workbook_bytes(rows, inline=False):
    """Build an XLSX workbook whose first tab holds ``rows`` but is stored after a decoy. None omits a cell."""
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><f>1+1</f><v>{value}</v></c>'
        segments = (
            escape(segment).replace("\r", "_x000D_")
            for segment in (value[:2], value[2:])
        )
        runs = (
            "".join(f"<r><t>{segment}</t></r>" for segment in segments)
            + "<rPh><t>reading aid</t></rPh>"
        )
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(rows):
        cells = (
            "".join(
                render_cell(f"{col}{row_no}", value)
                for col, value in zip("ABCDEFGH", row)
                if value is not None
            )
            for row_no, row in enumerate(rows, start=1)
        )
        body = "".join(f"<row>{row}</row>" for row in cells)
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/worksheets/sheet1.xml", render_sheet([["decoy"], ["sheet"]])
        )
        archive.writestr("xl/worksheets/sheet2.xml", render_sheet(rows))
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets><sheet name="mail" sheetId="2" r:id="b"/>'
            '<sheet name="decoy" sheetId="1" r:id="a"/></sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships><Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        )
    return buffer.getvalue()


def read_delimited(text, separator):
    """Parse delimited text into records, with empty fields as None. Return None on an unterminated quote."""
    records = []
    record = []
    field = ""
    state = "start"
    position = 0
    text += "\r\n"
    while position < len(text):
        step = (
            2 if text.startswith('""' if state == "quoted" else "\r\n", position) else 1
        )
        token = text[position : position + step]
        position = position + step
        if state == "quoted":
            state, field = (
                ("plain", field) if token == '"' else (state, field + token[0])
            )
        elif token == separator or token.endswith("\n"):
            if token == separator or record or state != "start":
                record.append(field or None)
            if token != separator and record:
                records.append(record)
                record = []
            state, field = "start", ""
        else:
            state, field = (
                ("quoted", "")
                if (state, token) == ("start", '"')
                else ("plain", field + token)
            )
    return None if state == "quoted" else records


def generate_delimited_text(rng, n_tokens):
    """Generate parser fuzz input that is dense in quotes, delimiters, line endings and other edge cases."""
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\t",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        "\\",
    ]
    return "".join(rng.choices(tokens, k=n_tokens)) + "z"
