"""Dataset file selection and column role resolution for many uploaded folders at once.

Applies the same rules as for a single dataset, implemented as joins and array expressions because each
file has its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.labels import is_one_of, normalize_label
from mailscope.operators.corpus import clean_emails
from mailscope.operators.ranking import top_rows
from mailscope.operators.roles import LABEL_NAMES, TEXT_NAMES
from mailscope.sources.cells import (
    NUMBER,
    TEXT,
    ColumnSelector,
    all_columns,
    inferred_kind,
)
from mailscope.sources.datasets import CANDIDATES
from mailscope.sources.scratch import materialize
from mailscope.sources.uploads import DecodedFiles, decode_files


def candidate_priority(file_name: Column) -> Column:
    """Return the file name's 1-based position in ``CANDIDATES``. Lower positions take precedence."""
    return F.array_position(F.lit(list(CANDIDATES)), file_name)


def role_columns(header: Column) -> Column:
    """Flag possible text and label columns: only the name matches if both roles have one, otherwise all columns."""
    has_name_match = [
        F.exists(header, lambda name: is_one_of(name, names))
        for names in (TEXT_NAMES, LABEL_NAMES)
    ]
    name_mask = F.transform(
        header, lambda name: is_one_of(name, [*TEXT_NAMES, *LABEL_NAMES])
    )
    return F.when(has_name_match[0] & has_name_match[1], name_mask).otherwise(
        all_columns(header)
    )


def decode_datasets(
    uploads: DataFrame, needed: ColumnSelector = role_columns
) -> DecodedFiles:
    """Decode each folder's candidate files in priority order, stopping at the first readable one."""
    return decode_files(uploads, CANDIDATES, needed, first_readable=True)


def choose_files(decoded: DecodedFiles) -> DataFrame:
    """Select the highest-priority readable file per folder, breaking ties by lowest ``file_id``."""
    return top_rows(
        decoded.readable(),
        1,
        [candidate_priority(F.col("file_name")), "file_id"],
        by=["folder"],
    ).drop("rank")


def load_outcomes(uploads: DataFrame, decoded: DecodedFiles) -> DataFrame:
    """Report each folder's loaded file, its shape, and the number of candidates that failed before it."""
    priority = candidate_priority(F.col("file_name"))
    is_readable = F.col("n_rows").isNotNull()
    file_info = F.struct(
        priority.alias("place"),
        "file_id",
        "file_name",
        "n_rows",
        F.size("header").alias("n_columns"),
    )
    failure_counts = [
        F.count_if(~is_readable & (F.col("file_name") == name)) for name in CANDIDATES
    ]
    n_skipped = F.coalesce(F.col("loaded.place") - 1, F.lit(len(CANDIDATES)))
    n_failed = F.aggregate(
        F.slice("failures", 1, n_skipped), F.lit(0), lambda acc, n: acc + n.cast("int")
    )
    return (
        decoded.files.unionByName(uploads.select("folder"), allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.min(F.when(is_readable, file_info)).alias("loaded"),
            F.array(*failure_counts).alias("failures"),
        )
        .select(
            "folder",
            "loaded.file_name",
            "loaded.n_rows",
            "loaded.n_columns",
            n_failed.alias("n_failed"),
        )
    )


def resolve_roles(selected_files: DataFrame, records: DataFrame) -> DataFrame:
    """Add each role's column index (``_at``), column name (``_column``) and match rule (``_by``) to each file.

    Types are inferred from cells only for files that have no declared types and a role with no name match.
    """
    name_matches = selected_files.withColumns(
        {
            "text_named": _find_last_by_name(TEXT_NAMES),
            "label_named": _find_last_by_name(LABEL_NAMES),
        }
    )
    is_missing_role = F.col("text_named").isNull() | F.col("label_named").isNull()
    records_to_infer = records.join(
        name_matches.filter(is_missing_role & F.col("declared_kinds").isNull()),
        "file_id",
        "left_semi",
    )
    declared_types = F.regexp_extract_all("declared_kinds", F.lit("."), 0)
    inferred_types = F.transform(
        "header",
        lambda _, position: F.coalesce(F.get("inferred_kinds", position), F.lit(TEXT)),
    )
    resolved_files = (
        name_matches.join(_infer_kinds(records_to_infer), "file_id", "left")
        .withColumn("column_kinds", F.coalesce(declared_types, inferred_types))
        .withColumn(
            "text_at",
            F.coalesce("text_named", _find_first_by_kind(TEXT, taken="label_named")),
        )
        .withColumn(
            "label_at",
            F.coalesce("label_named", _find_first_by_kind(NUMBER, taken="text_at")),
        )
    )
    return resolved_files.select(
        *selected_files.columns, *_role_columns("text"), *_role_columns("label")
    )


def folder_corpus(resolved_files: DataFrame, records: DataFrame) -> DataFrame:
    """Return cleaned records from files with both roles resolved. ``row_id`` is the record number within the file.

    ``resolved_files`` should be materialized so that Spark can broadcast it when it is small, and otherwise
    split the records of a very large file across tasks.
    """
    return clean_emails(
        _extract_raw_rows(
            resolved_files.filter(F.col("label_at").isNotNull()), records
        ).drop("label_at")
    )


def folder_messages(resolved_files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the raw ``email_text`` of each record from files that have a text column.

    ``given_label`` is the record's normalized label, or null if its file has no label column.
    """
    given_label = F.when(
        F.col("label_at").isNotNull(), normalize_label(F.col("label"))
    ).alias("given_label")
    record_no = F.col("row_id").alias("record_no")
    text = F.col("text").alias("email_text")
    return _extract_raw_rows(resolved_files, records).select(
        "folder", record_no, "file_name", given_label, text
    )


def bound_files(decoded: DecodedFiles) -> DataFrame:
    """Select one file per folder, resolve its column roles and materialize the result."""
    return materialize(
        resolve_roles(choose_files(decoded), decoded.records), "bound-files"
    )


def uploaded_corpus(uploads: DataFrame) -> DataFrame:
    """Decode the uploaded files, resolve their roles and build their :func:`folder_corpus`."""
    decoded = decode_datasets(uploads)
    return folder_corpus(bound_files(decoded), decoded.records)


def _extract_raw_rows(resolved_files: DataFrame, records: DataFrame) -> DataFrame:
    return (
        records.select("file_id", "record_no", "cells")
        .join(resolved_files.dropna(subset="text_at"), "file_id")
        .select(
            "folder",
            "file_name",
            "n_rows",
            "label_at",
            F.col("record_no").alias("row_id"),
            F.get("cells", "text_at").alias("text"),
            F.get("cells", "label_at").alias("label"),
        )
    )


def _infer_kinds(records: DataFrame) -> DataFrame:
    return (
        records.select("file_id", F.posexplode("cells").alias("position", "cell"))
        .groupBy("file_id", "position")
        .agg(inferred_kind(F.col("cell")).alias("kind"))
        .groupBy("file_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "kind")))["kind"].alias(
                "inferred_kinds"
            )
        )
    )


def _find_last_by_name(known_names: Sequence[str]) -> Column:
    return F.array_max(
        F.transform(
            "header",
            lambda name, position: F.when(is_one_of(name, known_names), position),
        )
    )


def _find_first_by_kind(target_kind: str, taken: str) -> Column:
    def position_if_eligible(kind: Column, position: Column) -> Column:
        return F.when(
            (kind == target_kind) & ~position.eqNullSafe(F.col(taken)), position
        )

    return F.array_min(F.transform("column_kinds", position_if_eligible))


def _role_columns(role: str) -> list[Column]:
    position = F.col(f"{role}_at")
    match_rule = F.when(F.col(f"{role}_named").isNotNull(), "name").when(
        position.isNotNull(), "type"
    )
    return [
        position,
        F.get("header", position).alias(f"{role}_column"),
        match_rule.alias(f"{role}_by"),
    ]
