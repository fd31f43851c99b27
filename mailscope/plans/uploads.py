"""Load, prepare and score uploaded dataset folders. Corrupt files are reported without failing the job.

Each job publishes a run to its ``output``. ``unreadable_files`` lists the files it failed to read, with the reasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators import folders, summaries
from mailscope.operators.corpus import SAMPLE_SIZE, random_order
from mailscope.operators.ranking import top_rows
from mailscope.operators.skew import salted_lookup
from mailscope.operators.words import NO_WORDS
from mailscope.plans.scoring import load_scorer, model_locations
from mailscope.serving import verdicts
from mailscope.session import run_concurrently
from mailscope.sources.cells import no_columns
from mailscope.sources.exports import (
    SAMPLE_FILE,
    TRAINING_FILE,
    write_by_outcome,
    write_csv,
    write_table,
)
from mailscope.sources.runs import Run, list_files, new_run
from mailscope.sources.scratch import materialize
from mailscope.sources.tables import read_uploads
from mailscope.sources.uploads import DecodedFiles, decode_files

UNREADABLE_FILES = "unreadable_files"
UNLOADED_FOLDERS = "unloaded_folders"
FAILED_FOLDERS = "failed_folders"
FOLDER_OUTCOMES = "folder_outcomes"
UNSCORED_FOLDERS = "unscored_folders"
VERDICTS = "verdicts"

_VERDICT_SCHEMA = (
    "folder string, record_no long, file_name string, given_label long, "
    "label string, confidence double, is_phishing boolean, error string"
)


def scan_files(uploads: DataFrame, file_names: Sequence[str], output: str) -> DataFrame:
    """Return the cells of all readable uploaded files whose name is in ``file_names``."""
    with new_run(
        uploads.sparkSession, output, "scan uploads", [UNREADABLE_FILES]
    ) as job_run:
        decoded = decode_files(uploads, file_names)
        job_run.write(write_table, decoded.unreadable(), UNREADABLE_FILES)
        return decoded.cells()


def load_folders(uploads: DataFrame, output: str) -> DataFrame:
    """Resolve each folder's dataset file. ``unloaded_folders`` lists the files in folders with no readable dataset."""
    with new_run(
        uploads.sparkSession,
        output,
        "load uploads",
        [UNREADABLE_FILES, UNLOADED_FOLDERS],
    ) as job_run:
        decoded = folders.decode_datasets(uploads, no_columns)
        readable_counts = decoded.readable().groupBy("folder").count()
        joined = salted_lookup(
            uploads.select("folder", "file_name"),
            readable_counts,
            ["folder"],
            "file_name",
            "left",
        )
        run_concurrently(
            uploads.sparkSession,
            lambda: job_run.write(write_table, decoded.unreadable(), UNREADABLE_FILES),
            lambda: job_run.write(
                write_table,
                joined.filter(F.col("count").isNull()).drop("count"),
                UNLOADED_FOLDERS,
            ),
        )
        return folders.load_outcomes(uploads, decoded)


def prepare_folders(spark: SparkSession, uploads_path: str, output: str) -> DataFrame:
    """Prepare every folder in the uploads table, and return each folder's outcome.

    The training rows and the samples are each written as one CSV export with a ``folder`` column, because partitioning
    by upload would create millions of small files. ``failed_folders`` records why the remaining folders failed.

    A rerun on the same input files reuses completed outputs.
    """
    output_names = (
        TRAINING_FILE,
        SAMPLE_FILE,
        FOLDER_OUTCOMES,
        FAILED_FOLDERS,
        UNREADABLE_FILES,
    )
    with new_run(
        spark, output, "prepare uploads", output_names, list_files(spark, uploads_path)
    ) as job_run:
        if not job_run.has(*output_names):
            decoded, resolved_files, statuses = _resolve_folder_datasets(
                read_uploads(spark, uploads_path)
            )
            corpus = folders.folder_corpus(resolved_files, decoded.records)
            run_concurrently(
                spark,
                lambda: _export_rows(materialize(corpus, "corpus"), statuses, job_run),
                lambda: job_run.write(
                    write_table,
                    _select_status_details(statuses.filter(F.col("status") != "ok")),
                    FAILED_FOLDERS,
                ),
                lambda: job_run.write(
                    write_table, decoded.unreadable(), UNREADABLE_FILES
                ),
            )
        return spark.read.parquet(job_run.path(FOLDER_OUTCOMES))


def score_folders(
    spark: SparkSession, uploads_path: str, model_dir: str, output: str
) -> DataFrame:
    """Score every record in each folder's dataset, and return the written verdicts and errors.

    The label column is optional. If present, its class is reported as ``given_label`` and does not affect the
    verdict. ``unscored_folders`` lists the folders with no readable file or no text column.

    If the input files or the model change, new verdicts are published. Otherwise a rerun reuses completed outputs.
    """
    inputs = list_files(spark, uploads_path, *model_locations(spark, model_dir))
    scorer = load_scorer(spark, model_dir)
    output_names = (VERDICTS, UNSCORED_FOLDERS, UNREADABLE_FILES)
    with new_run(
        spark,
        output,
        "score uploads",
        output_names,
        inputs,
        model_dir=model_dir,
        model_id=scorer.model_id,
    ) as job_run:
        if not job_run.has(*output_names):
            decoded, resolved_files, statuses = _resolve_folder_datasets(
                read_uploads(spark, uploads_path)
            )
            scored = verdicts.score_texts(
                folders.folder_messages(resolved_files, decoded.records), scorer
            )
            run_concurrently(
                spark,
                lambda: job_run.write(
                    write_by_outcome,
                    verdicts.with_verdict(scored).drop("score"),
                    VERDICTS,
                ),
                lambda: job_run.write(
                    write_table,
                    _select_status_details(statuses.filter(F.col("text_at").isNull())),
                    UNSCORED_FOLDERS,
                ),
                lambda: job_run.write(
                    write_table, decoded.unreadable(), UNREADABLE_FILES
                ),
            )
        return (
            spark.read.schema(_VERDICT_SCHEMA)
            .parquet(job_run.path(VERDICTS))
            .drop("outcome")
        )


def _resolve_folder_datasets(
    uploads: DataFrame,
) -> tuple[DecodedFiles, DataFrame, DataFrame]:
    """Return the decoded candidates, the selected files with role bindings, and each folder's file and ``status``."""
    decoded = folders.decode_datasets(uploads)
    resolved_files = folders.bound_files(decoded)
    status = (
        F.when(F.col("file_name").isNull(), "no_file")
        .when(F.col("text_at").isNull(), "no_text_column")
        .when(F.col("label_at").isNull(), "no_label_column")
        .otherwise("ok")
    )
    all_folders = (
        uploads.select("folder").distinct().join(resolved_files, "folder", "left")
    )
    return decoded, resolved_files, all_folders.withColumn("status", status)


def _select_status_details(statuses: DataFrame) -> DataFrame:
    return statuses.select(
        "folder", "status", "file_name", F.col("header").alias("columns")
    )


def _export_rows(corpus: DataFrame, statuses: DataFrame, job_run: Run) -> None:
    """Write the training rows, the samples and each folder's outcome."""
    samples = top_rows(
        corpus.filter(F.col("n_rows") > SAMPLE_SIZE),
        SAMPLE_SIZE,
        random_order(),
        by=["folder"],
    )
    run_concurrently(
        corpus.sparkSession,
        lambda: job_run.write(
            write_table, _outcomes(corpus, statuses), FOLDER_OUTCOMES
        ),
        lambda: job_run.write(
            write_csv, corpus.select("folder", "text", "label"), TRAINING_FILE
        ),
        lambda: job_run.write(
            write_csv, samples.select("folder", "text", "label"), SAMPLE_FILE
        ),
    )


def _outcomes(corpus: DataFrame, statuses: DataFrame) -> DataFrame:
    metrics = {
        "total": F.col("n_rows"),
        "phishing_count": F.zeroifnull("phishing_count"),
        "safe_count": F.zeroifnull("safe_count"),
        "top_words": F.coalesce("top_words", F.lit(NO_WORDS)),
        "sample_written": F.col("n_rows") > SAMPLE_SIZE,
    }
    summary = summaries.summarize(
        summaries.count_emails_and_words(corpus, "folder"), "folder"
    )
    is_ok = F.col("status") == "ok"
    return statuses.join(summary, "folder", "left").select(
        "folder",
        "status",
        "file_name",
        *(F.when(is_ok, metric).alias(name) for name, metric in metrics.items()),
    )
