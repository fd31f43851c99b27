"""The command line: prepare a dataset, train a model, score requests, or run any ready-made query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators.phrases import CLOUD_STOP_WORDS
from mailscope.plans import preparation as preparation_job
from mailscope.plans import scoring as scoring_job
from mailscope.plans import training as training_job
from mailscope.plans import uploads as uploads_job
from mailscope.queries import (
    analysis,
    cleaning,
    preparation,
    scoring,
    streams,
    training,
    uploads,
)
from mailscope.session import get_session
from mailscope.sources.exports import write_table
from mailscope.sources.runs import PublishedOutputs
from mailscope.sources.tables import stream_requests
from mailscope.streaming.requests import ScoringStream

TRAINERS = {
    "naive_bayes": training_job.train_baseline,
    "logistic": training_job.train_logistic,
    "hashed": training_job.train_hashed,
    "best": training_job.train_best,
}

_MAX_ROWS_PER_SECTION = 20


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`mailscope.queries`, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            uploads,
            cleaning,
            analysis,
            scoring,
            training,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_available_queries().items():
            print(f"{name:28} {inspect.getdoc(query)}")
    else:
        args.run(spark or get_session(args.master), args)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    column_names = (args.key, args.text_column, args.label_column)
    stop_words = CLOUD_STOP_WORDS if args.clouds else None
    report_df = preparation_job.run(
        spark, args.location, args.output, *column_names, stop_words
    )
    report_df.filter(report_df.pos <= _MAX_ROWS_PER_SECTION).orderBy(
        "section", "pos"
    ).show(200, truncate=60)
    PublishedOutputs(spark, args.output).table("dataset_summary").show(
        vertical=True, truncate=False
    )
    _outputs(spark, args)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    emails_df = preparation_job.load_emails(
        spark, args.location, args.key, args.text_column, args.label_column
    )
    TRAINERS[args.classifier](emails_df, args.output)
    print(f"Saved {training_job.model_dir(args.output)}")


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    responses_df = scoring_job.run(spark, args.requests, args.model, args.output)
    responses_df.groupBy("label", "error").count().show(truncate=False)
    _outputs(spark, args)


def _score_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    predictions_df = uploads_job.score_folders(
        spark, args.uploads, args.model, args.output
    )
    predictions_df.groupBy("given_label", "label", "error").count().show(truncate=False)
    _outputs(spark, args)


def _outputs(spark: SparkSession, args: argparse.Namespace) -> None:
    published = PublishedOutputs(spark, args.output)
    for name in published.names():
        print(f"{name:28} {published.path(name) or 'none'}")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    scorer = scoring_job.load_scorer(spark, args.model)
    job = ScoringStream(spark, args.output)
    job.start(
        stream_requests(spark, args.requests), scorer, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_available_queries()[args.name]
    if "output" in inspect.signature(query).parameters:
        result_df = query(spark, args.data_dir, args.output)
    elif args.output:
        result_df = write_table(query(spark, args.data_dir), args.output, args.name)
    else:
        result_df = query(spark, args.data_dir)
    result_df.show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailscope", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    dataset = argparse.ArgumentParser(add_help=False)
    dataset.add_argument(
        "location",
        help="folder that holds dataset, dataset.csv, .txt, .xlsx or .parquet",
    )
    dataset.add_argument("output")
    dataset.add_argument(
        "--key",
        help="unique integer column that orders the rows; by default file order",
    )
    dataset.add_argument("--text-column", help="found by name or type if not given")
    dataset.add_argument("--label-column", help="found by name or type if not given")

    prepare = commands.add_parser(
        "prepare", parents=[dataset], help="write reports, training table and sample"
    )
    prepare.add_argument(
        "--clouds",
        action="store_true",
        help="also report the word clouds' words and phrases",
    )
    prepare.set_defaults(run=_prepare)

    train = commands.add_parser(
        "train", parents=[dataset], help="fit a classifier and save it"
    )
    train.add_argument("--classifier", choices=TRAINERS, default="naive_bayes")
    train.set_defaults(run=_train)

    score = commands.add_parser(
        "score", help="answer logged requests with a saved model"
    )
    score.add_argument(
        "requests",
        help="Parquet with request_id and payload, or .jsonl with one payload per line",
    )
    score.add_argument("model")
    score.add_argument("output")
    score.set_defaults(run=_score)

    score_uploads = commands.add_parser(
        "score-uploads", help="score the datasets of uploaded folders"
    )
    score_uploads.add_argument(
        "uploads", help="Parquet with file_id, folder, file_name and content"
    )
    score_uploads.add_argument("model")
    score_uploads.add_argument("output")
    score_uploads.set_defaults(run=_score_uploads)

    outputs = commands.add_parser(
        "outputs", help="show where the current outputs of a location lie"
    )
    outputs.add_argument("output")
    outputs.set_defaults(run=_outputs)

    watch = commands.add_parser(
        "watch", help="answer requests as their files arrive, also across restarts"
    )
    watch.add_argument(
        "requests",
        help="folder of Parquet files, or of JSON lines if its name ends in .jsonl",
    )
    watch.add_argument("model")
    watch.add_argument("output")
    watch.add_argument(
        "--every",
        help='an interval such as "10 seconds"; without it, stop once all are answered',
    )
    watch.set_defaults(run=_watch)

    query = commands.add_parser("query", help="run a ready-made query on a data folder")
    query.add_argument("name", choices=get_available_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="folder for what the query writes, or else for its whole result",
    )
    query.set_defaults(run=_query)

    commands.add_parser("list", help="describe the ready-made queries")
    return parser
