import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mailscope.llm import queries
from mailscope.llm.tokens import ChunkedEncoder, count_tokens
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df_from_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
)

# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    "word",
    "s",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\u00a0",
    "'",
    "'ll",
    "'re",
    "42",
    "!?",
    "e\u0301",
    "\u0316" * 20,
    "\u0301",
    "İ",
    "Σ",
    "ß",
    "日本",
    "😀",
    "\u1100\u1161",
    "\u11a8",
    "<|endoftext|>",
    "<|",
    "|>",
    "x" * 90,
    " " * 70,
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_edge_case_texts(n):
    rng = random.Random(n)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 200))) for _ in range(n)
    ]


@pytest.mark.parametrize(
    "name, by_word",
    [
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
    ],
)
@pytest.mark.parametrize("chunk, overlap", [(64, 40), (40, 1)])
def test_chunked_encoding_matches_full_text_encoding(name, by_word, chunk, overlap):
    encoder = ChunkedEncoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), chunk, overlap, by_word
    )
    texts = generate_edge_case_texts(150)
    ids_per_text, n_chunks, n_widened = zip(*map(encoder.encode, texts))
    assert [list(ids) for ids in ids_per_text] == reference_token_ids(texts, name)
    assert sum(n_chunks) > 3 * len(texts) and sum(n_widened) > 0


def test_batch_encoding_matches_per_word_encoding_under_unicode_normalization():
    normalizable_chars = [
        char
        for char in map(chr, range(0x1E000))
        if unicodedata.decomposition(char) or char != char.lower()
    ]
    combining_marks = [
        char for char in map(chr, range(0x1E000)) if unicodedata.combining(char)
    ]
    other_chars = [
        *"a'\0\x1c\x85\u2000\u3000\u0344\u0f73\u1100\u1161\u11a8",
        *map(chr, range(0x300, 0x30D)),
    ]
    rng = random.Random(0)
    char_groups = [normalizable_chars, combining_marks, other_chars]
    words = [
        "".join(rng.choice(rng.choice(char_groups)) for _ in range(rng.randint(0, 5)))
        for _ in range(30_000)
    ]
    encoder = ChunkedEncoder(
        Path(get_tokenizer_path()).read_text("utf-8"), 64, 8, drops_white_space=True
    )
    assert [
        list(ids) for ids, *_ in encoder.encode_all(pa.array(words))
    ] == reference_token_ids(words)


def test_overlap_expands_past_oversized_word():
    encoder = ChunkedEncoder(Path(get_tokenizer_path()).read_text("utf-8"), 256, 128)
    text = f"{'ab' * 2000} {generate_text(1000, 0)}"
    ids, n_chunks, n_widened = encoder.encode(text)
    assert (
        [list(ids)] == reference_token_ids([text])
        and n_chunks > 10
        and 4 <= n_widened <= 6
    )


@pytest.mark.parametrize("drops_white_space", [False, True])
def test_edge_case_token_ids_match_reference(spark, drops_white_space):
    texts = make_edge_case_texts() + generate_edge_case_texts(50)
    docs_df = make_documents_df(spark, texts)
    rows = sorted(
        count_tokens(
            docs_df,
            get_tokenizer_path(),
            drops_white_space=drops_white_space,
            with_ids=True,
        ).collect()
    )
    assert [row.token_ids for row in rows] == reference_token_ids(texts)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert max(row.n_chunks for row in rows) > 50


def test_token_counts_match_reference(spark, small_dir):
    rows = read_table_rows(small_dir, "documents")
    counts = collect_by_doc_id(queries.token_counts(spark, small_dir))
    expected = [
        (len(ids), len(ids) > 2048)
        for ids in reference_token_ids([row["text"] for row in rows])
    ]
    assert [
        (counts[row["doc_id"]].n_tokens, counts[row["doc_id"]].over_limit)
        for row in rows
    ] == expected


@pytest.mark.parametrize("rows", [[], make_duplicate_and_null_id_rows()[0]])
def test_preserves_row_count(spark, rows):
    assert count_tokens(
        make_documents_df_from_rows(spark, rows), get_tokenizer_path()
    ).count() == len(rows)
