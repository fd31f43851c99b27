"""Transform raw labelled emails into the cleaned corpus used by reports and exports.

Emails have a unique ``row_id``, which defines their order, and a raw ``text`` and ``label``. A corpus
has the same columns with both values cleaned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import normalize_label
from mailscope.functions.text import clean_corpus_text, text_length, word_count
from mailscope.operators.roles import as_emails

SAMPLE_SIZE = 100
SAMPLE_SEED = 42
PREVIEW_ROWS = 2
PREVIEW_CHARACTERS = 200


def with_class_label(emails: DataFrame) -> DataFrame:
    """Normalize the raw label to its integer class, leaving the text unchanged."""
    return emails.withColumn("label", normalize_label(F.col("label")))


def clean_emails(emails: DataFrame) -> DataFrame:
    """Clean text and label. All rows are kept, including empty texts, duplicates and unexpected classes."""
    return with_class_label(emails).withColumn("text", clean_corpus_text(F.col("text")))


def with_text_metrics(corpus: DataFrame) -> DataFrame:
    """Add ``text_length`` and ``word_count``."""
    return corpus.withColumns(
        {
            "text_length": text_length(F.col("text")),
            "word_count": word_count(F.col("text")),
        }
    )


def filter_by_class(corpus: DataFrame, *labels: int) -> DataFrame:
    """Keep rows whose class exactly matches one of ``labels``. Text cleaning is skipped for all other rows."""
    return corpus.filter(F.col("label").isin(*labels))


def combine_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union named tables with arbitrary schemas into one corpus, using each table's first column as its key."""
    raw_dfs = (
        as_emails(df, key=df.columns[0]).select(
            F.lit(name).alias("source"),
            F.col("row_id").alias("source_id"),
            F.col("text").cast("string"),
            F.col("label").cast("string"),
        )
        for name, df in sources.items()
    )
    return clean_emails(reduce(DataFrame.unionByName, raw_dfs))


def random_order(seed: int = SAMPLE_SEED) -> list[Column]:
    """Return pseudo-random sort keys from a seeded hash of ``row_id``, independent of the physical data layout."""
    return [F.xxhash64(F.lit(seed), "row_id"), F.col("row_id")]


def first_row_ids(
    df: DataFrame, n: int, order_by: Sequence[Column | str] = ("row_id",)
) -> list[int]:
    """Return the first ``n`` values of ``row_id`` in the given order.

    This does not read the text column, and filtering on the ids lets the scan skip data through predicate pushdown.
    """
    return [row_id for (row_id,) in df.select("row_id").orderBy(*order_by).take(n)]


def first_rows(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``n`` rows with the lowest ``row_id``, in ascending order."""
    return (
        df.filter(F.col("row_id").isin(first_row_ids(df, n))).orderBy("row_id").limit(n)
    )


def preview(
    emails: DataFrame,
    n_rows: int = PREVIEW_ROWS,
    n_characters: int = PREVIEW_CHARACTERS,
) -> DataFrame:
    """Return the first ``n_rows`` raw rows, with a prefix of the cleaned text on the first row only."""
    row_no = F.row_number().over(Window.orderBy("row_id"))
    numbered = first_rows(emails, n_rows).select(
        row_no.alias("row_no"), "row_id", "text", "label"
    )
    cleaned_prefix = F.substring(clean_corpus_text(F.col("text")), 1, n_characters)
    return numbered.withColumn(
        "cleaned_preview", F.when(F.col("row_no") == 1, cleaned_prefix)
    )
