"""Predefined queries over the corpus tables in a data directory, with production settings.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``, ``label``) and
``messages`` (``message_id``, ``thread``, ``sent``, ``role``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.decontamination import find_leaks
from mailscope.llm.hard_negatives import mine_hard_negatives
from mailscope.llm.jaccard_join import jaccard_classes
from mailscope.llm.language import fit_prototypes, predict_language
from mailscope.llm.language_model import score_documents, train_language_model
from mailscope.llm.merkle import write_manifest
from mailscope.llm.mixing import Level, mix_sources
from mailscope.llm.near_duplicates import near_duplicate_classes
from mailscope.llm.quality import score_quality
from mailscope.llm.quotations import format_conversations, link_replies
from mailscope.llm.repeated_bytes import remove_repeated_bytes
from mailscope.llm.sentence_spans import remove_repeated_sentences
from mailscope.llm.tokens import count_tokens
from mailscope.sources.scratch import scratch_path
from mailscope.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
ANCHOR_SPACING = 100

# Training mix configuration. Documents have no domain column, so curated sources are mapped to one; the rest are web.
CURATED_SOURCES = {
    "reference": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "reference": 0.25, "books": 0.2, "news": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.02


def mixing_levels() -> list[Level]:
    """Return the training mix hierarchy: domain, then language, then equally weighted sources."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return [
        Level("domain", DOMAIN_WEIGHTS, column=F.coalesce(*domain_cases, F.lit("web"))),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]


def quoted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversations by matching quoted text, in reply order and with the quotes removed."""
    return format_conversations(link_replies(read_table(spark, data_dir, "messages")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and whether it passes the quality filter."""
    return score_quality(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels", spread=False),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path, drops_white_space=True
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widened"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using prototypes fitted with one third of the documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = predict_language(docs, fit_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return near_duplicate_classes(_read_documents(spark, data_dir), shingle_words=4)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix with the configured weights, returning one row per document occurrence."""
    return mix_sources(_read_documents(spark, data_dir), mixing_levels()).selection


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from each document and report what was removed."""
    return remove_repeated_sentences(_read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, using a model trained with one seventh of the documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it holds an exact or edited copy of."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark", spread=False),
    )


def manifest_proofs(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest and return each document's leaf, subroot, root and proof."""
    return write_manifest(
        _read_documents(spark, data_dir),
        manifest_dir or scratch_path(spark, "manifest"),
    ).proofs()


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster using an exact Jaccard join on five-word shingles."""
    return jaccard_classes(_read_documents(spark, data_dir))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the five hardest negatives for every hundredth embedding and its top five positives."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings", spread=False), is_anchor()
    )


def is_anchor() -> Column:
    """Return a predicate that selects the anchor embeddings for hard negative mining."""
    return F.col("vec_id") % ANCHOR_SPACING == 0


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
