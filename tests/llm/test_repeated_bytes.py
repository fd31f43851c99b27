import hashlib
import os.path
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailscope.llm import queries
from mailscope.llm.repeated_bytes import remove_repeated_bytes, strip_repeated_passages
from mailscope.llm.suffix_arrays import (
    build_lcp_array,
    flag_cross_shard_duplicates,
    build_suffix_array,
)
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df_from_rows,
    make_documents_df,
    get_executed_plan,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
)


def reference_repeated_bytes(texts, window_size=200):
    """Return the expected rows by counting every sliding byte window in ``texts``, a dict keyed by doc ID."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + window_size]
        for data in encoded.values()
        for start in range(len(data) - window_size + 1)
    )
    rows = []
    for doc_id, data in sorted(encoded.items()):
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        removed_spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        rows.append(
            (doc_id, len(data), bytes(compress(data, keep_mask)), removed_spans)
        )
    return rows


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 15))
def test_suffix_and_lcp_arrays_match_brute_force(piece, repeats):
    symbols = piece * repeats + [300]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert list(suffix_array := build_suffix_array(np.array(symbols))) == expected
    expected_lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(expected)
    ]
    assert list(build_lcp_array(np.array(symbols), suffix_array)) == [0, *expected_lcp]


@settings(deadline=None)
@given(
    st.lists(
        st.sets(
            st.lists(st.sampled_from(b"\0a\xff"), min_size=3, max_size=3).map(bytes)
        ),
        max_size=6,
    )
)
def test_flags_cross_shard_duplicates(shards):
    counts = Counter(entry for shard in shards for entry in shard)
    duplicate_flags = flag_cross_shard_duplicates(
        [np.frombuffer(b"".join(sorted(shard)), "S3") for shard in shards]
    )
    assert list(duplicate_flags) == [
        counts[entry] > 1 for shard in shards for entry in sorted(shard)
    ]


def test_query_matches_reference_and_shuffles_text_once(spark, small_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, removed_spans in reference_repeated_bytes(
            texts
        )
    ]
    result = queries.repeated_bytes(spark, small_dir)
    assert sorted(result.collect()) == expected
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#\w+\], Exchange hashpartitioning",
        get_executed_plan(result),
    )


def test_edge_case_texts_and_min_match_length_boundary(spark):
    a, b, c = (
        generate_text(80, seed).encode("ascii", "ignore").decode() for seed in "abc"
    )
    texts = [
        *make_edge_case_texts(),
        f"1{a[:200]}2",
        f"3{a[:200]}4",
        f"5{b[:199]}6",
        f"7{b[:199]}8",
        c,
        c[:150],
        c[150:300],
    ]
    texts += ["y" * 200, "z" * 201, "\0" * 250, generate_text(700, "both halves") * 2]
    result = remove_repeated_bytes(make_documents_df(spark, texts))
    assert sorted(result.collect()) == reference_repeated_bytes(dict(enumerate(texts)))


@pytest.mark.parametrize("occurrences_per_home", [1, 4])
def test_removes_windows_repeated_only_across_shards(spark, occurrences_per_home):
    rng = random.Random(0)
    fragments = ["a passage shared by many", "ab", "é", "\0", *"cdefgh"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    result = remove_repeated_bytes(
        make_documents_df(spark, texts), 28, False, 2000, occurrences_per_home
    )
    assert sorted(result.collect()) == reference_repeated_bytes(
        dict(enumerate(texts)), 28
    )


def test_stripping_respects_utf8_boundaries_and_updates_lengths(spark):
    passage = generate_text(60, "passage")
    texts = [
        f"one ä{passage}é one",
        f"two Ĥ{passage}è two",
        f" {passage}\n",
        None,
        " ",
        "three",
    ]
    result = collect_by_doc_id(strip_repeated_passages(make_documents_df(spark, texts)))
    expected = {
        0: ("one  one", 8),
        1: ("two  two", 8),
        3: (None, 0),
        4: (" ", 1),
        5: ("three", None),
    }
    assert {
        doc_id: (row.text, row.n_chars) for doc_id, row in result.items()
    } == expected


@pytest.mark.parametrize("rows, texts", [([], {}), make_duplicate_and_null_id_rows()])
def test_empty_table_and_duplicate_or_null_ids(spark, rows, texts):
    assert sorted(
        remove_repeated_bytes(make_documents_df_from_rows(spark, rows)).collect()
    ) == reference_repeated_bytes(texts)
