"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``.
All stages except the last preserve the input columns, including extra ones. Every stage drops rows with a null
``doc_id``, treats rows with the same ``doc_id`` as one document, processes texts of any length without truncation,
and returns an empty table for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from mailscope.llm.decontamination import drop_contaminated
from mailscope.llm.mixing import select_mixed_documents
from mailscope.llm.near_duplicates import drop_near_duplicates
from mailscope.llm.quality import MIN_WORDS, drop_low_quality
from mailscope.llm.queries import mixing_levels
from mailscope.llm.repeated_bytes import strip_repeated_passages
from mailscope.session import get_session
from mailscope.sources import paths
from mailscope.sources.scratch import scratch_path
from mailscope.sources.tables import read_parquet, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or anomalous. Null and empty texts count as short."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels", spread=False))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte passage, and drop documents that become too short as a result.

    The minimum length is the same as in the quality rules. Null and empty texts pass through unchanged.
    """
    return strip_repeated_passages(docs, MIN_WORDS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an exact or edited copy of a benchmark item. Texts without words stay."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", spread=False))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet the target weights, adding ``epoch`` and ``tokens_used``.

    Texts without words are dropped. A null language or source is treated as a separate group.
    """
    return select_mixed_documents(docs, mixing_levels())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_parquet(spark, path)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the training mix."""
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args, spark = parser.parse_args(), get_session()
    if paths.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
