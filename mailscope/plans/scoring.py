"""Batch jobs that score logged requests."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.models import naive_bayes
from mailscope.models.mllib import PipelineScorer
from mailscope.models.scorer import Scorer
from mailscope.models.store import MODELS_TABLE, TERMS_TABLE, load_current
from mailscope.serving import verdicts
from mailscope.serving.requests import validate
from mailscope.sources import paths
from mailscope.sources.exports import write_by_outcome
from mailscope.sources.runs import PublishedOutputs, Run, list_files, new_run
from mailscope.sources.stored import KeyedTable
from mailscope.sources.tables import read_requests, table_path

ANSWERS = "answers"
REQUESTS = "requests"


def run(
    spark: SparkSession, requests_path: str, model_dir: str, output: str
) -> DataFrame:
    """Score every logged request with the saved model, publish the responses and return them as written.

    The run manifest records the model, and all request and model files are listed alongside it. If the input files or
    the model change, new responses are published. Otherwise a rerun reuses the completed output.
    """
    inputs = list_files(spark, requests_path, *model_locations(spark, model_dir))
    scorer = load_scorer(spark, model_dir)
    with new_run(
        spark,
        output,
        "score",
        [ANSWERS],
        inputs,
        model_dir=model_dir,
        model_id=scorer.model_id,
    ) as job_run:
        return write_answers(
            verdicts.score_requests(read_requests(spark, requests_path), scorer),
            job_run,
        )


def read_current_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses published to ``output`` by the latest completed run."""
    return _read_answers(spark, PublishedOutputs(spark, output).path(ANSWERS))


def load_scorer(spark: SparkSession, model_dir: str) -> Scorer | PipelineScorer:
    """Load a saved MLlib pipeline, a streaming job's model, or the current release. Raises if there is none."""
    if paths.exists(spark, f"{model_dir}/stages"):
        return PipelineScorer(PipelineModel.load(model_dir))
    if (counts := naive_bayes.get_running_counts_table(spark, model_dir)).exists():
        return naive_bayes.from_marked_counts(counts.read()).scorer
    return load_current(spark, model_dir)


def model_locations(spark: SparkSession, model_dir: str) -> list[str]:
    """Return the existing paths that :func:`load_scorer` may read. ``model_dir`` can also contain other tables."""
    release_paths = (
        table_path(model_dir, name) for name in (MODELS_TABLE, TERMS_TABLE)
    )
    model_paths = (
        f"{model_dir}/stages",
        naive_bayes.get_running_counts_table(spark, model_dir).path,
        *release_paths,
    )
    return [path for path in model_paths if paths.exists(spark, path)]


def write_answers(scored: DataFrame, job_run: Run) -> DataFrame:
    """Write verdicts and errors as JSON partitioned by outcome, then read both back and return them."""
    path = job_run.write(
        partial(write_by_outcome, file_format="json"),
        verdicts.to_answers(scored),
        ANSWERS,
    )
    return _read_answers(scored.sparkSession, path)


def quarantine_invalid_requests(
    spark: SparkSession, requests_path: str, output: str
) -> DataFrame:
    """Validate and deduplicate requests, quarantining the invalid ones with their payload.

    Like :func:`run`, the job is safe to rerun with the same ``output``.
    """
    with new_run(
        spark, output, "validate", [REQUESTS], list_files(spark, requests_path)
    ) as job_run:
        invalid_payload = F.when(F.col("error").isNotNull(), F.col("payload")).alias(
            "payload"
        )
        validated = validate(read_requests(spark, requests_path)).select(
            "request_id", "email_text", "error", invalid_payload
        )
        path = job_run.write(
            write_by_outcome, validated.dropDuplicates(["request_id"]), REQUESTS
        )
    return (
        spark.read.schema(validated.schema)
        .parquet(path)
        .select("request_id", "email_text", "error")
    )


class VerdictTable:
    """One verdict per accepted request. ``outcome`` records whether the row was kept, inserted or updated."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, "request_id")

    def store_served(self, requests: DataFrame, releases: Scorer) -> None:
        """Insert the verdicts originally served for the requests, leaving existing rows unchanged."""
        served = verdicts.replay_served(requests, releases).filter(
            F.col("model_id").isNotNull()
        )
        self._table.insert_missing(served.withColumn("outcome", F.lit("kept")))

    def rescore(self, requests: DataFrame, scorer: Scorer) -> None:
        """Rescore the requests, and upsert only the verdicts that are new or whose predicted class changed."""
        existing = self.read().select(
            "request_id", F.col("is_phishing").alias("was_phishing")
        )
        was_phishing = F.col("was_phishing")
        outcome = F.when(was_phishing.isNull(), "inserted").when(
            was_phishing != F.col("is_phishing"), "updated"
        )
        joined = verdicts.model_verdicts(requests, scorer).join(
            existing, "request_id", "left"
        )
        self._table.upsert(
            joined.filter(outcome.isNotNull())
            .withColumn("outcome", outcome)
            .drop("was_phishing")
        )

    def read(self) -> DataFrame:
        """Return ``request_id, model_id, is_phishing, confidence, outcome`` for all stored verdicts."""
        return self._table.read()


def _read_answers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, verdicts.ANSWER_SCHEMA).drop("outcome")
