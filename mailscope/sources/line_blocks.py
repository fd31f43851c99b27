"""Parse one block of lines from a delimited file. These helpers run inside Spark tasks."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc

# Lone surrogates cannot occur in decoded UTF-8, so they are safe as placeholders.
_LONE_CARRIAGE_RETURN = "\ud800"
_END_OF_TEXT = "\ud801"
_MAX_FIELD_SIZE = 2**31 - 1


def split_records(
    texts: Iterable[str], separator: str, starts_inside: bool = False
) -> Iterator[tuple[list[str], bool]]:
    """Yield each record's fields and whether it ends inside a quoted field. Each text must end at a line boundary."""
    # The csv module would otherwise end a record at a lone carriage return and ignore an unclosed quote.
    escaped_texts = (re.sub(r"\r(?!\n)", _LONE_CARRIAGE_RETURN, text) for text in texts)
    lines = chain(chain.from_iterable(map(io.StringIO, escaped_texts)), [_END_OF_TEXT])
    csv.field_size_limit(_MAX_FIELD_SIZE)
    for record in csv.reader(
        chain(['"' * starts_inside + next(lines)], lines), delimiter=separator
    ):
        if record and record != [_END_OF_TEXT]:
            ends_inside = record[-1].endswith(_END_OF_TEXT)
            if ends_inside or _LONE_CARRIAGE_RETURN in "".join(record):
                record = [
                    field.replace(_LONE_CARRIAGE_RETURN, "\r").removesuffix(
                        _END_OF_TEXT
                    )
                    for field in record
                ]
            yield record, ends_inside


def quote_state_after(chunks: Iterable[list[bytes]], separator: str) -> list[bool]:
    """Return whether the lines end inside a quoted field, for each start state: ``[outside, inside]``."""
    end_states = [False, True]
    for lines in chunks:
        chunk_states = [False, True]
        # Scan backwards to exit early: there is usually a line whose end state does not depend on its start state.
        for line in reversed(lines):
            text = line.decode("latin-1") + "\n"
            line_states = (
                any(is_open for _, is_open in split_records([text], separator, start))
                for start in (False, True)
            )
            chunk_states = [chunk_states[state] for state in line_states]
            if chunk_states[0] == chunk_states[1]:
                break
        end_states = [chunk_states[state] for state in end_states]
    return end_states


def lines_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[list[bytes]]]]:
    """Regroup a task's ``file, block, line`` batches into chunks of lines per file and block."""

    def split_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[str, int], list[bytes]]]:
        file_ends, block_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("file", "block")
        )
        ends = sorted({*file_ends, *block_ends})
        for start, end in zip([0, *ends], ends):
            yield (batch["file"][start].as_py(), batch["block"][start].as_py()), batch[
                "line"
            ][start:end].to_pylist()

    for location, chunks in groupby(
        chain.from_iterable(map(split_batch, batches)), key=lambda chunk: chunk[0]
    ):
        yield location, (lines for _, lines in chunks)
