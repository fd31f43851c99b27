"""Load a dataset as emails and build its load report."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.labels import PHISHING
from mailscope.operators.corpus import preview
from mailscope.operators.profiling import distinct_labels
from mailscope.operators.roles import (
    LABEL_NAMES,
    TEXT_NAMES,
    RoleBinding,
    as_emails,
    resolve_roles,
    find_binding_by_name,
)
from mailscope.session import create_small_dataframe
from mailscope.sources.datasets import POSITION, Dataset, load_dataset

REPORT_SCHEMA = (
    "section string, pos long, value string, detail string, n long, label long"
)


@dataclass(frozen=True)
class LoadedEmails:
    """A dataset, its role-to-column bindings, and its rows as raw ``row_id, text, label``."""

    dataset: Dataset
    bindings: dict[str, RoleBinding]
    emails: DataFrame

    def failures(self) -> DataFrame:
        """Return each candidate file that failed to load, with the reason."""
        failures = list(self.dataset.failures.items())
        return create_small_dataframe(
            self.emails.sparkSession, failures, "file_name string, reason string"
        )

    def report(self, word_clouds: DataFrame | None = None) -> DataFrame:
        """Build a report for manually validating the export, with rows numbered by ``pos`` within each ``section``.

        The sections are ``failed`` (candidate files), ``loaded`` (file and row count), ``column`` (names and roles),
        ``row`` (raw text and label of the first rows), ``cleaned`` (preview of the first cleaned text) and
        ``raw_label`` (counts and classes). Passing ``word_clouds`` adds ``safe_cloud`` and ``phishing_cloud``.
        """
        dataset = self.dataset
        roles = {
            index: f"{role} by {method}"
            for role, (index, method) in self.bindings.items()
        }
        metadata_rows = [
            *(
                ("failed", pos, name, None, None, None)
                for pos, name in enumerate(dataset.failures, start=1)
            ),
            ("loaded", 1, dataset.file_name, None, self.emails.count(), None),
            *(
                ("column", index + 1, name, roles.get(index), None, None)
                for index, name in enumerate(dataset.header)
            ),
        ]
        emails = self.emails.select(
            "row_id", F.col("text").cast("string"), F.col("label").cast("string")
        )
        first_rows = preview(emails)
        labels = distinct_labels(emails)
        sections = [
            create_small_dataframe(emails.sparkSession, metadata_rows, REPORT_SCHEMA),
            _build_report_section(
                first_rows, "row", pos="row_no", value="text", detail="label"
            ),
            _build_report_section(
                first_rows.filter(F.col("row_no") == 1),
                "cleaned",
                pos="row_no",
                value="cleaned_preview",
            ),
            _build_report_section(
                labels,
                "raw_label",
                pos="seen_order",
                value="raw_label",
                n="n",
                label="label",
            ),
        ]
        if word_clouds is not None:
            cloud_section = F.when(
                F.col("label") == PHISHING, "phishing_cloud"
            ).otherwise("safe_cloud")
            sections.append(
                _build_report_section(
                    word_clouds, cloud_section, pos="rank", value="entry", n="n"
                )
            )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), sections
        )


def load(
    spark: SparkSession,
    location: str,
    key: str | None = None,
    text_col: str | None = None,
    label_col: str | None = None,
) -> LoadedEmails:
    """Load the first readable candidate file in a folder. Without a ``key``, rows are ordered by file position."""
    dataset = load_dataset(spark, location)
    matched_by_name = find_binding_by_name(
        dataset.header, TEXT_NAMES, text_col
    ) and find_binding_by_name(dataset.header, LABEL_NAMES, label_col)
    df = dataset.table(infer_types=not matched_by_name, with_position=key is None)
    df = df.toDF(*dataset.header, *df.columns[len(dataset.header) :])
    key = key or POSITION
    return LoadedEmails(
        dataset,
        resolve_roles(df.schema, key, text_col, label_col),
        as_emails(df, key, text_col, label_col),
    )


def _build_report_section(
    df: DataFrame, section: Column | str, **column_mapping: str
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        *(F.col(source).alias(target) for target, source in column_mapping.items()),
    )
