"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mailscope.session import create_small_dataframe

SYLLABLES = "ka lo mi ne su ta ri po ve du sha gen tor lin é ü".split()
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    kept score count n n_words n_tokens n_bytes epoch path weight budget row old key _salt _hot component_id removed
    spans shares lang_pred held_out item_id domain base_failed tokens_used
""".split()


def generate_text(n_words, seed):
    """Generate sentences of about ten words, a few per line. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [36, 3, 1])[0] for word in words
        ).rstrip(" .\n")
        + "."
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_edge_case_texts():
    """Return null, blank, tiny, unusual, repetitive and very long texts, plus a pair of exact duplicates."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "12345 !!!",
        "\x00a\x00 b\x00\x00",
        "no\u00a0break space",
        "İstanbul ΟΔΟΣ straße 日本語のテキスト 😀😀",
        "a\r\na\n\na\n \na\r\n",
        "x" * 3000,
        "la " * 400,
        generate_text(120, "twin"),
        generate_text(120, "twin"),
        generate_text(170_000, "very long"),
    ]


def make_documents_df(spark, texts):
    """Build a documents DataFrame with IDs starting at 0 and a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return make_documents_df_from_rows(spark, list(enumerate(texts)))


def make_documents_df_from_rows(spark, rows):
    """Like ``make_documents_df``, but from ``(doc_id, text)`` pairs. Every third row has null metadata columns."""
    rows_with_metadata = [
        (
            doc_id,
            text,
            *(
                (None,) * 3
                if index % 3 == 2
                else ("en", f"src{index % 2}", len(text or ""))
            ),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]
    df = create_small_dataframe(
        spark,
        rows_with_metadata,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_duplicate_and_null_id_rows():
    """Return rows with an exact duplicate, an ID with two texts and a null ID, plus the expected text per ID."""
    duplicate = generate_text(90, "first")
    min_text = "a " + generate_text(90, "lesser")
    max_text = "b " + generate_text(90, "greater")
    return [
        (1, duplicate),
        (1, duplicate),
        (2, min_text),
        (2, max_text),
        (None, generate_text(90, "nameless")),
    ], {1: duplicate, 2: max_text}


def write_data_dir(data_dir, texts, **other_tables):
    """Write a data directory with a documents table of ``texts`` and any other tables given as column dicts."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(texts), pa.string()),
        "source": pa.array(["src0"] * len(texts), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    for name, table in {"documents": columns, **other_tables}.items():
        pq.write_table(pa.table(table), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
