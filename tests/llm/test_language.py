import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from mailscope.llm import language, queries
from mailscope.llm.language import (
    fit_prototypes,
    predict_language,
    build_profiles,
    encode_trigrams,
)
from mailscope.session import create_small_dataframe
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df_from_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
)

EXAMPLES_SCHEMA = "doc_id long, text string, lang string"


@cache
def vector(trigram, dimensions=512):
    packed = ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])
    return encode_trigrams(np.array([packed], np.uint64), dimensions, 0)[0]


def reference_trigram_profile(text, dimensions):
    normalized = "".join(
        char if char.isalpha() else "\0" for char in f" {text.lower()} "
    )
    counts = Counter(
        trigram
        for trigram in zip(normalized, normalized[1:], normalized[2:])
        if trigram[1] != "\0"
    )
    return sum(
        (n.bit_length() * vector(trigram, dimensions) for trigram, n in counts.items()),
        np.zeros(dimensions),
    )


def test_predictions_match_reference_cosine_similarity(spark, small_dir):
    rows = read_table_rows(small_dir, "documents")
    prototypes = {}
    vectors = {
        row["doc_id"]: reference_trigram_profile(row["text"], language.DIMENSIONS)
        for row in rows
    }
    for row in (
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 != 1
    ):
        prototypes[row["lang"]] = (
            prototypes.get(row["lang"], 0) + vectors[row["doc_id"]]
        )
    for doc_id, row in collect_by_doc_id(
        queries.predicted_languages(spark, small_dir)
    ).items():
        unit_vector = vectors[doc_id] / (np.linalg.norm(vectors[doc_id]) or 1)
        cosine, lang = max(
            (unit_vector @ prototype / np.linalg.norm(prototype), lang)
            for lang, prototype in prototypes.items()
        )
        assert (row.lang_pred, row.score) == (
            lang if unit_vector.any() else "und",
            pytest.approx(max(cosine, 0)),
        )


def test_training_examples_are_not_deduplicated(spark):
    single, doubled = (
        fit_prototypes(
            create_small_dataframe(spark, [(1, "abc", "aa")] * n, EXAMPLES_SCHEMA)
        )
        for n in (1, 2)
    )
    assert (doubled.vectors == 2 * single.vectors).all()


def test_held_out_accuracy(spark, data_dir):
    predictions = collect_by_doc_id(queries.predicted_languages(spark, data_dir))
    rows = read_table_rows(data_dir, "documents")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    pairs = [(predictions[row["doc_id"]], row["lang"]) for row in rows]
    assert (
        np.mean(
            [
                prediction.lang_pred == lang
                for prediction, lang in pairs
                if prediction.held_out
            ]
        )
        > 0.98
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = ["Abab abab, ÄB!", "", "7 日本", generate_text(600, 0)]
    for text, profile in zip(
        texts, build_profiles(pa.array(texts), np.arange(4), 512, 0)
    ):
        assert (profile == reference_trigram_profile(text, 512)).all()


def test_trigram_encoding_is_order_sensitive():
    vectors = np.array(
        [vector(trigram, 4096) for trigram in ("abc", "cba", "bac", "abd", "aaa")]
    )
    assert np.abs(vectors @ vectors.T / 4096 - np.eye(5)).max() < 0.08


def test_prototypes_do_not_depend_on_partitioning(spark):
    docs_df = make_documents_df(spark, [generate_text(50, seed) for seed in range(20)])
    assert (
        fit_prototypes(docs_df.coalesce(1)).vectors
        == fit_prototypes(docs_df.repartition(3)).vectors
    ).all()


def test_handles_ties_invalid_examples_and_edge_case_texts(spark):
    text = generate_text(300, 0)
    examples = [
        (1, text, "zz"),
        (None, text, "aa"),
        (3, None, "none"),
        (4, "123", "digits"),
        (5, "ΟΔΟΣ", None),
    ]
    prototypes = fit_prototypes(
        create_small_dataframe(spark, examples, EXAMPLES_SCHEMA)
    )
    assert prototypes.languages == ("aa", "zz")
    rows = sorted(
        predict_language(
            make_documents_df(spark, make_edge_case_texts()), prototypes
        ).collect()
    )
    assert [row.lang_pred for row in rows] == [
        "aa" if any(map(str.isalpha, t or "")) else "und"
        for t in make_edge_case_texts()
    ]
    assert {row.score for row in rows if row.lang_pred == "und"} == {0}


def test_predicts_undetermined_without_training_examples(spark):
    prototypes = fit_prototypes(make_documents_df(spark, []))
    rows = make_duplicate_and_null_id_rows()[0]
    assert [
        row.lang_pred
        for row in predict_language(
            make_documents_df_from_rows(spark, rows), prototypes
        ).collect()
    ] == ["und"] * 5
    assert predict_language(make_documents_df(spark, []), prototypes).count() == 0


def test_rejects_prototypes_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROTOTYPE_BYTES", 8 * language.DIMENSIONS)
    with pytest.raises(ValueError, match="too many"):
        fit_prototypes(
            create_small_dataframe(
                spark, [(1, "a", "aa"), (2, "b", "bb")], EXAMPLES_SCHEMA
            )
        )
