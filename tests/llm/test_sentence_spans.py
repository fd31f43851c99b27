import random
import re

import pytest

from mailscope.llm import queries
from mailscope.llm.sentence_spans import SpanRule, remove_repeated_sentences
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df_from_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
    words_of,
)


def tokenize_sentences(text):
    sentences = re.split(
        r"""\n|(?:(?<=[.!?])|(?<=[.!?]["')\]]))[\x20\x09-\x0D]""", text or ""
    )
    return [tuple(words) for words in map(words_of, sentences) if words]


def assert_matches_sequential_scan(result, texts, rule=SpanRule()):
    """Assert that ``result`` matches an in-order scan of ``texts`` (keyed by doc ID) that tracks every span seen."""
    rows = collect_by_doc_id(result)
    seen_spans = set()
    assert rows.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        sentences, duplicate_indices, row = (
            tokenize_sentences(text),
            set(),
            rows[doc_id],
        )
        for first in range(len(sentences)):
            for end in range(
                first + 1, min(first + rule.sentences, len(sentences)) + 1
            ):
                span = tuple(sentences[first:end])
                required_bytes = (
                    rule.min_bytes if len(span) == rule.sentences else rule.long_bytes
                )
                if len("".join(sum(span, ())).encode()) >= required_bytes:
                    duplicate_indices.update(
                        range(first, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        assert (row.n_sentences, row.n_removed) == (
            len(sentences),
            len(duplicate_indices),
        )
        assert tokenize_sentences(row.text) == [
            words
            for index, words in enumerate(sentences)
            if index not in duplicate_indices
        ]
        retained_bytes = bytearray((text or "").encode())
        for start, end in reversed(row.removed):
            del retained_bytes[start:end]
        assert retained_bytes.decode() == row.text and bool(row.removed) == bool(
            duplicate_indices
        )


def test_query_matches_sequential_scan(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert_matches_sequential_scan(queries.repeated_sentences(spark, data_dir), texts)


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(sentences=2, min_bytes=0)])
def test_edge_case_texts_and_frequently_repeated_passage(spark, rule):
    rng = random.Random(0)
    fragments = ["a", "b.", "c!", '."', ")", " ", " ", "\n", "\r\n", "é?"]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(fragments, k=30)) for _ in range(200)
    ]
    texts += [
        f"{generate_text(20, seed)} {generate_text(60, 'passage')}\n{generate_text(20, -seed - 0.5)}"
        for seed in range(100)
    ]
    assert_matches_sequential_scan(
        remove_repeated_sentences(make_documents_df(spark, texts), rule),
        dict(enumerate(texts)),
        rule,
    )


def test_deduplicates_single_long_sentence_and_preserves_line_breaks(spark):
    long_sentence = " ".join(f"word{i}" for i in range(51)) + "."
    texts = [
        long_sentence,
        f"One. {long_sentence}\nTwo.",
        f"Three.\n{long_sentence} Four.",
        f"{long_sentence}\nFive.",
        f"Six.\n{long_sentence}\n",
    ]
    result = sorted(
        remove_repeated_sentences(make_documents_df(spark, texts)).collect()
    )
    assert [row.text for row in result] == [
        long_sentence,
        "One.\nTwo.",
        "Three.\nFour.",
        "Five.",
        "Six.\n",
    ]


@pytest.mark.parametrize(
    "rows, texts",
    [([], {}), ([(1, None)], {1: None}), make_duplicate_and_null_id_rows()],
)
def test_empty_table_and_duplicate_or_null_ids(spark, rows, texts):
    assert_matches_sequential_scan(
        remove_repeated_sentences(make_documents_df_from_rows(spark, rows)), texts
    )
