"""The preparation job: build reports, a training table and a test sample from a raw labelled dataset.

Every function that takes an ``output`` publishes a new run there, superseding previous versions of what it writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES, PHISHING
from mailscope.operators import classes, phrases, summaries, words
from mailscope.operators.corpus import (
    SAMPLE_SIZE,
    clean_emails,
    random_order,
    first_row_ids,
)
from mailscope.plans.loading import load
from mailscope.session import run_concurrently
from mailscope.sources.exports import (
    SAMPLE_FILE,
    TRAINING_FILE,
    read_training_csv,
    write_table,
    write_training_csv,
)
from mailscope.sources.runs import PublishedOutputs, Run, new_run
from mailscope.sources.scratch import materialize

OUTPUTS = (
    TRAINING_FILE,
    SAMPLE_FILE,
    "class_distribution",
    "top_words",
    "wordcloud_weights",
    "dataset_summary",
    "failed_candidates",
    "load_report",
)


def run(
    spark: SparkSession,
    location: str,
    output: str,
    key: str | None = None,
    text: str | None = None,
    label: str | None = None,
    cloud_stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Find the dataset in the folder ``location``, :func:`prepare` it, and return the written ``load_report``.

    ``failed_candidates`` records why each earlier candidate file was skipped. The report includes the two word
    clouds only if ``cloud_stop_words`` is given, because counting bigrams costs more than the rest of the job.
    If no file loads or a column role cannot be resolved, the job raises and the previous outputs stay current.
    """
    loaded = load(spark, location, key, text, label)
    with new_run(
        spark,
        output,
        "prepare",
        OUTPUTS,
        location=location,
        file_name=loaded.dataset.file_name,
    ) as job_run:
        corpus = _write_outputs(loaded.emails, job_run)
        word_clouds = (
            None
            if cloud_stop_words is None
            else phrases.cloud_phrases(corpus, stop_words=cloud_stop_words)
        )
        job_run.write(write_table, loaded.failures(), "failed_candidates")
        return spark.read.parquet(
            job_run.write(write_table, loaded.report(word_clouds), "load_report")
        )


def export_from_location(
    spark: SparkSession, location: str, output: str, key: str | None = None
) -> DataFrame:
    """Like :func:`run`, but export only the training table, directly from the loaded records.

    Returns the cleaned rows with each message's ``raw_length``, for checking that it was not truncated.
    """
    emails = load_emails(spark, location, key).withColumn(
        "raw_length", F.zeroifnull(F.length("text")).cast("long")
    )
    export_training_table(clean_emails(emails), output)
    return clean_emails(emails)


def load_emails(
    spark: SparkSession,
    location: str,
    key: str | None = None,
    text: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Load a folder's dataset as raw ``row_id, text, label``. Without a ``key``, rows are ordered by file position."""
    return load(spark, location, key, text, label).emails


def prepare(emails: DataFrame, output: str) -> DataFrame:
    """Publish all exports and reports for the raw emails, and return the cleaned emails."""
    with new_run(emails.sparkSession, output, "prepare", OUTPUTS) as job_run:
        return _write_outputs(emails, job_run)


def export_training_table(corpus: DataFrame, output: str) -> None:
    """Publish cleaned rows as the training table, leaving the other outputs unchanged."""
    with new_run(corpus.sparkSession, output, "export", [TRAINING_FILE]) as job_run:
        job_run.write(write_training_csv, corpus, TRAINING_FILE)


def export_sample(emails: DataFrame, output: str, are_raw: bool = False) -> DataFrame:
    """Publish and return the test sample. With ``SAMPLE_SIZE`` rows or fewer, unpublish the previous sample instead.

    Raw input is cleaned after sampling, so only the sampled rows need cleaning.
    """
    with new_run(emails.sparkSession, output, "sample", [SAMPLE_FILE]) as job_run:
        return _write_sample(emails, job_run, are_raw)


def read_current_export(
    spark: SparkSession, output: str, name: str = TRAINING_FILE
) -> DataFrame | None:
    """Read ``text, label`` from the current training table or sample. Return None if there is no sample."""
    path = PublishedOutputs(spark, output).path(name)
    return None if path is None else read_training_csv(spark, path)


def describe_current(spark: SparkSession, output: str) -> DataFrame:
    """Return a one-row summary of the published outputs, with counts computed from the exported files.

    It contains the training table's ``run_no``, source ``file_name``, ``total`` row count, ``phishing_count`` and
    ``total_length``, the sample row count ``n_sample`` (null if there is no sample), and the summary's ``top_words``.
    """
    published = PublishedOutputs(spark, output)
    manifest = published.manifest(TRAINING_FILE)
    sample_path = published.path(SAMPLE_FILE)
    metric_dfs = [
        read_training_csv(spark, published.path(TRAINING_FILE)).agg(
            F.count("*").alias("total"),
            F.count_if(F.col("label") == PHISHING).alias("phishing_count"),
            F.zeroifnull(F.sum(F.length("text"))).alias("total_length"),
            F.lit(None).cast("long").alias("n_sample"),
        ),
        published.table("dataset_summary").select("top_words"),
        *(
            [read_training_csv(spark, sample_path).agg(F.count("*").alias("n_sample"))]
            if sample_path
            else []
        ),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return metrics.agg(
        F.lit(manifest["run"]).alias("run_no"),
        F.lit(manifest["settings"].get("file_name")).cast("string").alias("file_name"),
        *(F.max(name).alias(name) for name in metrics.columns),
    )


def _write_outputs(emails: DataFrame, job_run: Run) -> DataFrame:
    corpus = materialize(
        clean_emails(emails.select("row_id", "text", "label")), "corpus"
    )
    run_concurrently(
        emails.sparkSession,
        lambda: job_run.write(write_training_csv, corpus, TRAINING_FILE),
        lambda: _write_sample(corpus, job_run),
        lambda: job_run.write(
            write_table, classes.class_distribution(corpus), "class_distribution"
        ),
        lambda: _write_word_reports(corpus, job_run),
    )
    return corpus


def _write_sample(emails: DataFrame, job_run: Run, are_raw: bool = False) -> DataFrame:
    row_ids = first_row_ids(emails, SAMPLE_SIZE + 1, random_order())
    has_enough_rows = len(row_ids) > SAMPLE_SIZE
    is_sampled = F.col("row_id").isin(row_ids[:SAMPLE_SIZE] if has_enough_rows else [])
    sampled_rows = (
        emails.select("row_id", "text", "label").filter(is_sampled).repartition(1)
    )
    sample = materialize(
        clean_emails(sampled_rows) if are_raw else sampled_rows, "sample"
    )
    if has_enough_rows:
        job_run.write(write_training_csv, sample, SAMPLE_FILE)
    return sample


def _write_word_reports(corpus: DataFrame, job_run: Run) -> None:
    """Write the top words, word cloud weights and dataset summary from a single word count aggregation."""
    counts = materialize(
        summaries.count_emails_and_words(corpus, word_classes=CLASSES), "tally"
    )
    reports = {
        "top_words": words.rank_words(summaries.phishing_word_counts(counts)),
        "wordcloud_weights": summaries.cloud_weights(counts),
        "dataset_summary": summaries.dataset_summary(counts),
    }
    writes = (
        partial(job_run.write, write_table, report, name)
        for name, report in reports.items()
    )
    run_concurrently(corpus.sparkSession, *writes)
