"""Unpack file formats that Spark cannot read from a binary column. These helpers run on executors."""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq

_BLOCK_CHARACTERS = 1 << 20
_BLOCK_ROWS = 1024


def workbook_blocks(content: bytes) -> Iterator[dict]:
    """Yield ``xml`` blocks of the first sheet and the shared strings, each with the index of its ``first`` element."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet, *_ = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        )
        (sheet_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            tag = (
                "row"
                if rel.get("Id") == sheet_id
                else "si" if rel.get("Type").endswith("/sharedStrings") else None
            )
            if tag:
                with archive.open(
                    posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
                ) as part:
                    yield from _iter_xml_blocks(part, tag)


def parquet_blocks(content: bytes) -> Iterator[dict]:
    """Yield a file's ``header`` and ``types``, first alone and then with each row batch's ``columns`` as strings."""
    file = pq.ParquetFile(pa.BufferReader(content))
    offset = 1
    types = [
        str(dtype.value_type if pa.types.is_dictionary(dtype) else dtype)
        for dtype in file.schema_arrow.types
    ]
    metadata = {"header": file.schema_arrow.names, "types": types}
    yield metadata | {"first": 0}
    for batch in file.iter_batches(_BLOCK_ROWS, use_threads=False):
        yield metadata | {
            "first": offset,
            "columns": list(map(_as_text, batch.columns)),
        }
        offset += len(batch)


def _iter_xml_blocks(part: zipfile.ZipExtFile, tag: str) -> Iterator[dict]:
    is_utf16 = part.peek(2).startswith((codecs.BOM_LE, codecs.BOM_BE))
    reader = io.TextIOWrapper(part, "utf-16" if is_utf16 else "utf-8", newline="")
    buffer = ""
    offset = 0
    for chunk in iter(partial(reader.read, _BLOCK_CHARACTERS), ""):
        buffer += chunk
        if match := re.match(rf"(?s).*</(?:\w+:)?{tag}\s*>", buffer):
            yield {"first": offset, "xml": match[0]}
            offset = offset + len(re.findall(rf"<(?:\w+:)?{tag}[\s/>]", match[0]))
            buffer = buffer[match.end() :]
    if not re.search(
        r"</(?:\w+:)?(?:\w+sheet|sst)\s*>\s*\Z|<(?:\w+:)?sst\b[^>]*/>\s*\Z", buffer
    ):
        raise EOFError(f"{part.name} is cut short")


def _as_text(column: pa.Array) -> list[str | None]:
    """Cast a column to strings. Return all nulls if it cannot be cast, as with lists or arbitrary bytes."""
    with suppress(pa.ArrowInvalid, pa.ArrowNotImplementedError):
        widened = (
            column.cast(pa.float64()) if pa.types.is_floating(column.type) else column
        )
        return widened.cast(pa.string()).to_pylist()
    return [None] * len(column)
