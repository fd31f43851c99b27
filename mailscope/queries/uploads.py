"""Queries for reading, preparing and scoring uploaded dataset folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.functions.labels import CLASSES
from mailscope.operators import folders, summaries, words
from mailscope.plans import uploads
from mailscope.queries import _inputs
from mailscope.sources.tables import table_path

_CELL_KEY = ("file_id", "record_no", "column_no")
_TYPED_CELL_COLUMNS = ("column_name", "text_value", "number_value", "bool_value")


def scan_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all fields from each uploaded CSV dataset, preserving quoted multiline messages."""
    return _scan(spark, data_dir, output, "dataset.csv").select(
        *_CELL_KEY, "column_name", "field"
    )


def scan_delimited(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all fields from each uploaded text dataset, inferring the delimiter (comma or tab) from its header."""
    cells = _scan(spark, data_dir, output, "dataset", "dataset.txt")
    return cells.select(*_CELL_KEY, "separator", "column_name", "field")


def scan_excel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all cells from the first sheet of each uploaded workbook."""
    return _scan(spark, data_dir, output, "dataset.xlsx").select(
        *_CELL_KEY, *_TYPED_CELL_COLUMNS
    )


def scan_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all values from each uploaded Parquet dataset using that file's schema."""
    return _scan(spark, data_dir, output, "dataset.parquet").select(
        *_CELL_KEY, *_TYPED_CELL_COLUMNS
    )


def load_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the file loaded for each folder, its shape, and the number of earlier candidates that failed."""
    return uploads.load_folders(
        _inputs.uploads(spark, data_dir), _inputs.resolve_output_folder(spark, output)
    )


def bind_file_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and label columns of each folder's dataset, and whether they were matched by name or type."""
    decoded = folders.decode_datasets(_inputs.uploads(spark, data_dir))
    column_roles = folders.resolve_roles(folders.choose_files(decoded), decoded.records)
    return column_roles.select(
        "folder", "text_column", "text_by", "label_column", "label_by"
    )


def prepare_dataset_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the preparation job on each uploaded folder and return the outcome per folder."""
    return uploads.prepare_folders(
        spark,
        table_path(data_dir, "dataset_files"),
        _inputs.resolve_output_folder(spark, output),
    )


def score_dataset_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all messages in each uploaded dataset, labelled or not, with the current model."""
    uploads_path = table_path(data_dir, "dataset_files")
    return uploads.score_folders(
        spark,
        uploads_path,
        model_dir=data_dir,
        output=_inputs.resolve_output_folder(spark, output),
    )


def folder_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset summary for each uploaded folder that has training rows."""
    corpus = folders.uploaded_corpus(_inputs.uploads(spark, data_dir))
    return summaries.dataset_summary(
        summaries.count_emails_and_words(corpus, "folder"), "folder"
    )


def folder_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent phishing words per uploaded folder, flagging the top ten as indicators."""
    return words.top_words(
        folders.uploaded_corpus(_inputs.uploads(spark, data_dir)), "folder"
    )


def folder_wordcloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words and their word cloud weights per uploaded folder and class."""
    corpus = folders.uploaded_corpus(_inputs.uploads(spark, data_dir))
    return summaries.cloud_weights(
        summaries.count_emails_and_words(corpus, "folder", word_classes=CLASSES),
        "folder",
    )


def _scan(
    spark: SparkSession, data_dir: str, output: str | None, *names: str
) -> DataFrame:
    return uploads.scan_files(
        _inputs.uploads(spark, data_dir),
        names,
        _inputs.resolve_output_folder(spark, output),
    )
