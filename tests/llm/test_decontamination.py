import random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from mailscope.llm import decontamination, queries
from mailscope.llm.alignment import GAP, MATCH, MISMATCH, Aligner, smith_waterman
from mailscope.llm.decontamination import LeakRule, find_leaks
from mailscope.session import create_small_dataframe
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    make_documents_df_from_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
)

ITEMS_SCHEMA = "item_id long, text string, doc_id string"
SEQUENCE_STRATEGY = st.lists(st.integers(0, 3), max_size=25)


def reference_tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def reference_local_alignment(item, passage):
    """Return the best score and its earliest end position using plain Smith-Waterman."""
    prev_row, best = [0] * (len(passage) + 1), (0, 0)
    for item_word in item:
        row = [0]
        for end, passage_word in enumerate(passage, start=1):
            row.append(
                max(
                    0,
                    prev_row[end - 1]
                    + (MATCH if item_word == passage_word else MISMATCH),
                    prev_row[end] + GAP,
                    row[-1] + GAP,
                )
            )
            best = max(best, (row[-1], -end))
        prev_row = row
    return best[0], -best[1]


def collect_leaks(spark, texts, items, **rule_options):
    benchmark_df = create_small_dataframe(
        spark,
        [(item_id, text, "extra") for item_id, text in enumerate(items)],
        ITEMS_SCHEMA,
    )
    leaks_df = find_leaks(
        make_documents_df(spark, texts), benchmark_df, LeakRule(**rule_options)
    )
    return {(row.doc_id, row.item_id): row for row in leaks_df.collect()}


@settings(deadline=None)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_smith_waterman(item, passage):
    assert smith_waterman(
        np.array(item), np.array(passage)
    ) == reference_local_alignment(item, passage)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.integers(0, 7), max_size=25),
    st.lists(st.integers(3, 12), max_size=60),
    st.integers(1, 12),
)
def test_pruning_keeps_alignments_that_reach_min_score(item, passage, min_score):
    best = reference_local_alignment(item, passage)
    actual = Aligner()(np.array(item, np.int64), np.array(passage, np.int64), min_score)
    assert actual == (best if best[0] >= min_score else (0, 0))


def test_benchmark_leaks_match_brute_force_alignment(spark, small_dir):
    items, docs = (
        {
            row[id_col]: np.array(
                [hash(word) for word in reference_tokenize(row["text"])]
            )
            for row in read_table_rows(small_dir, table_name)
        }
        for table_name, id_col in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    scores = {
        (doc_id, item_id): smith_waterman(item, doc)[0]
        for doc_id, doc in docs.items()
        for item_id, item in items.items()
    }
    expected = {
        pair: score
        for pair, score in scores.items()
        if score >= min(max(len(items[pair[1]]), 16), 26)
    }
    actual = {
        (row.doc_id, row.item_id): row.score
        for row in queries.benchmark_leaks(spark, small_dir).collect()
    }
    assert actual == expected and actual


def test_detects_edited_copies_and_ignores_incidental_overlaps(spark):
    item = [f"term{i}" for i in range(30)]
    copies = [
        item,
        [f"“{word.upper()}”," for word in item],
        [word if pos % 4 else "changed" for pos, word in enumerate(item)],
        [word for pos, word in enumerate(item) if pos % 5],
        [word if pos % 4 else f"{word} added" for pos, word in enumerate(item)],
        item[15:] + item[:15],
    ]
    non_leaks = [
        item[:7],
        item[::-1],
        item[:4] + [generate_text(50, "apart")] + item[4:9],
    ]
    texts = [
        f"{generate_text(300, n)} {' '.join(words)} {generate_text(300, n + 0.5)}"
        for n, words in enumerate(copies + non_leaks)
    ]
    texts += [
        *make_edge_case_texts()[:-1],
        f"{make_edge_case_texts()[-1]} {' '.join(item)}",
    ]
    leaks = collect_leaks(spark, texts, [" ".join(item), None, "", "Two words"])
    assert leaks.pop((texts.index("Two words"), 3)).similarity == 1
    assert leaks.keys() == {
        (doc_id, 0) for doc_id in (*range(len(copies)), len(texts) - 1)
    }
    for doc_id in range(len(copies)):
        assert (
            leaks[doc_id, 0].score,
            leaks[doc_id, 0].end_word,
        ) == reference_local_alignment(item, reference_tokenize(texts[doc_id]))


def test_detects_frequently_leaked_item_and_ignores_template(spark):
    template = generate_text(20, "template")
    items = [generate_text(25, "item")] * 2 + [
        "short exact item",
        *(f"{template} {generate_text(9, n)}" for n in range(12)),
    ]
    texts = [
        f"{generate_text(40, n + 0.5)} {(items[0], template, '')[n % 3]}"
        for n in range(450)
    ] + [items[2], items[3]]
    expected = {
        (doc_id, item_id) for doc_id in range(0, 450, 3) for item_id in (0, 1)
    } | {(450, 2), (451, 3)}
    assert (
        collect_leaks(spark, texts, items, templates=[template.upper()]).keys()
        == expected
    )


@pytest.mark.parametrize("with_exact_copy", [False, True])
def test_detects_edited_copy_regardless_of_document_frequency(spark, with_exact_copy):
    # The items and their corrupted copies are synthetic test data.
    items, texts, expected = [], [], {}
    for item_id, n_copies in enumerate([11, 1000]):
        item = [f"item{item_id}term{i}" for i in range(30)]
        edited = [word if pos % 4 else "changed" for pos, word in enumerate(item)]
        items.append(" ".join(item))
        for n, words in enumerate([edited] * n_copies + [item] * with_exact_copy):
            texts.append(
                f"{generate_text(5 + n % 7, n)} {' '.join(words)} {generate_text(5, n + 0.5)}"
            )
            expected[len(texts) - 1, item_id] = reference_local_alignment(
                item, reference_tokenize(texts[-1])
            )
    assert {
        pair: (row.score, row.end_word)
        for pair, row in collect_leaks(spark, texts, items).items()
    } == expected


def test_shared_text_flags_all_matching_items_unless_it_is_a_template(spark):
    # The items and their corrupted copies are synthetic test data.
    def make_words(n_words, prefix):
        return [f"{prefix}x{i}" for i in range(n_words)]

    def replace_every_nth(words, step):
        return [word if pos % step else "changed" for pos, word in enumerate(words)]

    passage = make_words(200, "passage")
    sentence = make_words(20, "sentence")
    template = make_words(20, "template")
    questions = [make_words(15, f"question{n}") for n in range(33)]
    items = [
        (passage, sentence, template)[n // 11] + question
        for n, question in enumerate(questions)
    ]
    cases = [
        *[
            (passage, range(11)),
            (replace_every_nth(passage, 4), range(11)),
            (passage[50:70], range(11)),
            (template, []),
        ]
        * 11,
        (items[3], range(11)),
        (sentence, range(11, 22)),
        (items[22], [22]),
        (template + replace_every_nth(questions[23], 3), [23]),
    ]
    expected = {
        (d, i): reference_local_alignment(items[i], words)
        for d, (words, leaked_ids) in enumerate(cases)
        for i in leaked_ids
    }
    # The template scores higher than the preceding question but must not suppress that match.
    texts = [words for words, _ in cases] + [questions[24] + template]
    expected[len(cases), 24] = (30, 15)
    leaks = collect_leaks(
        spark,
        map(" ".join, texts),
        map(" ".join, items),
        templates=[" ".join(template)],
    )
    assert {pair: (row.score, row.end_word) for pair, row in leaks.items()} == expected


def test_detects_shared_passage_regardless_of_document_frequency(spark):
    sizes = (10, 11, 1000)
    items = [
        f"{generate_text(30, size)} {generate_text(6, f'question {size} {n}')}"
        for size in sizes
        for n in range(11)
    ]
    groups = [group for group, size in enumerate(sizes) for _ in range(size)]
    texts = [
        f"{generate_text(9, n + 0.5)} {generate_text(30, sizes[group])}"
        for n, group in enumerate(groups)
    ]
    assert collect_leaks(spark, texts, items).keys() == {
        (doc_id, 11 * group + n)
        for doc_id, group in enumerate(groups)
        for n in range(11)
    }


def test_detects_short_items_cjk_text_and_gapped_copies(spark):
    # The questions and the corrupted copy are synthetic test data.
    question = "一列火车每小时行驶八十公里，三小时后它离起点有多远？"
    item = [f"term{i}" for i in range(46)]
    gapped_copy = item[:3] + [
        word
        for n in range(3, 46)
        for word in ["added"] * (1 + (n % 2 and n < 42)) + [item[n]]
    ]
    texts = [
        f"练习题：{question}答案见下。",
        question.replace("八十", "六十"),
        "火车很快。",
    ]
    texts += [" ".join(gapped_copy), "Et tu, Brute?"]
    leaks = collect_leaks(spark, texts, [question, " ".join(item), "brute", "tu et"])
    assert leaks.keys() == {(0, 0), (1, 0), (3, 1), (4, 2)}
    assert (leaks[3, 1].score, leaks[3, 1].end_word) == reference_local_alignment(
        item, gapped_copy
    )


def test_common_phrase_generates_no_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    original_seeded_pairs = decontamination._seeded_pairs
    monkeypatch.setattr(
        decontamination,
        "_seeded_pairs",
        lambda *args: candidate_dfs.append(original_seeded_pairs(*args))
        or candidate_dfs[0],
    )

    def make_text(prefix):
        return " one of the ".join(
            " ".join(f"{prefix}{half}{n}" for n in range(15)) for half in "ab"
        )

    items = [make_text(f"item{i}") for i in range(500)]
    assert collect_leaks(
        spark, [*(make_text(f"doc{i}") for i in range(1000)), items[7]], items
    ).keys() == {(1000, 7)}
    assert candidate_dfs[0].count() == 1


def test_detects_leaks_with_only_frequent_seeds(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(6)]
    weights = [1 / (rank + 1) for rank in range(6)]
    items, texts = (
        [rng.choices(vocabulary, weights, k=rng.randint(3, 30)) for _ in range(n)]
        for n in (150, 100)
    )
    actual = collect_leaks(
        spark, map(" ".join, texts), map(" ".join, items), rare_items=0
    )
    expected = collect_leaks(
        spark, map(" ".join, texts), map(" ".join, items), rare_items=len(items)
    )
    assert len(expected) > 300 and actual.keys() <= expected.keys()
    assert {
        pair for pair in expected if 3 * len(items[pair[1]]) >= len(texts[pair[0]])
    } <= actual.keys()


@pytest.mark.parametrize(
    "texts, items", [([], ["an item of some words"]), (["a text of some words"], [])]
)
def test_empty_tables(spark, texts, items):
    assert not collect_leaks(spark, texts, items)


def test_handles_duplicate_and_null_ids(spark):
    rows, _ = make_duplicate_and_null_id_rows()
    leaks_df = find_leaks(
        make_documents_df_from_rows(spark, rows),
        create_small_dataframe(spark, [(*row, None) for row in rows], ITEMS_SCHEMA),
    )
    assert sorted(leaks_df.select("doc_id", "item_id", "similarity").collect()) == [
        (1, 1, 1),
        (2, 2, 1),
    ]
