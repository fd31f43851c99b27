import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mailscope.llm import language_model, queries
from mailscope.llm.blocks import TextBuffer, TokenizedTexts
from mailscope.llm.gru import EOS_SYMBOL, GRUNetwork
from mailscope.llm.language_model import score_documents, train_language_model
from mailscope.llm.sql import UNIGRAM_SCORES_SQL
from tests.helpers import assert_matches_sql, assert_same_rows, read_table_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df_from_rows,
    make_documents_df,
    lower_ascii,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
    words_of,
    write_data_dir,
)


def make_random_network():
    class_starts = np.array([0, 1, 2, 5, 9])
    return GRUNetwork(
        class_starts,
        3,
        np.random.default_rng(0).normal(0, 0.7, len(GRUNetwork(class_starts, 3).flat)),
    )


def reference_log_probability(network, symbols):
    """Compute the log probability of one sequence using the standard GRU equations."""

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    state, log_prob = np.zeros(network.n_units), 0
    for prev_symbol, symbol in zip([EOS_SYMBOL, *symbols], symbols):
        input_proj = (
            network.embedding[prev_symbol] @ network.from_input + network.bias[:, 0]
        )
        hidden_proj = state @ network.from_state
        update_gate, reset_gate = 1 / (1 + np.exp(-(input_proj + hidden_proj)[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        features = np.append(state, 1)
        class_id = network.class_of[symbol]
        start, end = network.class_starts[class_id : class_id + 2]
        within_class_prob = softmax(network.to_symbol[start:end] @ features)[
            symbol - start
        ]
        log_prob += math.log(
            softmax(network.to_class @ features)[class_id] * within_class_prob
        )
    return log_prob


def assert_base_matches_sql(result_df, data_dir):
    doc_ids = [row["doc_id"] for row in read_table_rows(data_dir, "documents")]
    held_out_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    sql = UNIGRAM_SCORES_SQL.format(
        held_out=f"list_contains({held_out_ids}::BIGINT[], doc_id)"
    )
    assert_matches_sql(result_df.drop("score"), sql, data_dir)


def test_hidden_state_propagates_through_sequences_of_any_length():
    network = make_random_network()
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 9, size), EOS_SYMBOL]
        for size in [0, 9000, 31, 32, 33, *rng.integers(0, 70, 300)]
    ]
    result = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert result == pytest.approx(
        [reference_log_probability(network, seq) for seq in sequences]
    )


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    sequences = [[3, 8, 1, EOS_SYMBOL], [5, EOS_SYMBOL], [2, 4, 6, 7, 3, EOS_SYMBOL]]
    targets = np.concatenate(sequences).reshape(2, -1).T.copy()
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.ones((2, 3))
    )

    def compute_loss(delta):
        return -sum(
            reference_log_probability(
                GRUNetwork(network.class_starts, 3, network.flat + delta), seq
            )
            for seq in sequences
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    result_df = queries.language_model_scores(spark, data_dir)
    assert_base_matches_sql(result_df, data_dir)
    held_out_rows = result_df.filter("held_out").collect()
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


@pytest.mark.parametrize("texts", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_handles_edge_case_texts_and_empty_table(spark, tmp_path, texts):
    result_df = queries.language_model_scores(spark, write_data_dir(tmp_path, texts))
    assert_base_matches_sql(result_df, tmp_path)
    assert all(-math.inf < row.score < 0 for row in result_df.collect())


def test_scores_match_reference_implementation(spark, tmp_path, monkeypatch):
    texts = [generate_text(i, i) for i in range(60)] + [None, "Twice twice"] * 2
    models = []

    def train_and_record(docs_df):
        models.append(
            train_language_model(docs_df, n_words=20, n_shared=50, max_common_words=100)
        )
        return models[0]

    monkeypatch.setattr(queries, "train_language_model", train_and_record)
    rows, (model,) = (
        collect_by_doc_id(
            queries.language_model_scores(spark, write_data_dir(tmp_path, texts))
        ),
        models,
    )
    normalized_texts = (" ".join(words_of(lower_ascii(text))) for text in texts)
    hashed_docs = [
        TokenizedTexts(TextBuffer(pa.array([text]))).hashes.view(np.int64).tolist()
        for text in normalized_texts
    ]
    counts = Counter(
        word
        for doc_id, words in enumerate(hashed_docs)
        for word in words
        if not rows[doc_id].held_out
    )
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:20]

    def get_prob_given_symbol(word):
        bucket_counts = [
            n
            for other, n in counts.items()
            if other % 50 == word % 50 and other not in top_words
        ]
        return (
            1
            if word in top_words
            else (counts[word] - 0.5 if word in counts else 1 + len(bucket_counts) / 2)
            / (sum(bucket_counts) + 1)
        )

    network = GRUNetwork(model.class_starts, model.n_units, model.weights)
    for doc_id, words in enumerate(hashed_docs):
        symbols = [
            51 + top_words.index(word) if word in top_words else 1 + word % 50
            for word in words
        ]
        expected = reference_log_probability(
            network, [*symbols, EOS_SYMBOL]
        ) / math.log(10) + sum(map(math.log10, map(get_prob_given_symbol, words)))
        assert rows[doc_id].score == pytest.approx(expected, rel=1e-4)


def test_training_counts_duplicate_rows_and_does_not_depend_on_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_MIN_SHARD_TOKENS", 1000)
    docs_df = make_documents_df(spark, [generate_text(100, seed) for seed in range(80)])
    input_dfs = docs_df.coalesce(1), docs_df.repartition(12), docs_df.union(docs_df)
    coalesced_model, repartitioned_model, doubled_model = (
        train_language_model(df, n_rounds=2) for df in input_dfs
    )
    assert coalesced_model.weights == pytest.approx(
        repartitioned_model.weights, abs=1e-4
    )
    assert doubled_model.vocabulary.n_tokens == 2 * coalesced_model.vocabulary.n_tokens


@pytest.mark.parametrize(
    "n_words", [4096, 3], ids=["with own symbols", "with shared symbols"]
)
def test_learns_long_range_dependencies(spark, n_words):
    rng = random.Random(0)
    texts = [
        " ".join(f"open{n} then some filler close{n}" for n in rng.choices("abc", k=20))
        for _ in range(600)
    ]
    model = train_language_model(
        make_documents_df(spark, [*texts, generate_text(300, "rare words")]),
        n_words,
        n_rounds=3,
    )
    eval_texts = [
        "opena then some filler closea",
        "opena then some filler closeb",
        "filler closea some opena then",
    ]
    scored_rows = sorted(
        score_documents(make_documents_df(spark, eval_texts), model).collect()
    )
    matching, mismatched, shuffled = (row.score for row in scored_rows)
    assert matching > mismatched + 1 and mismatched > shuffled + 1


def test_rare_word_probabilities_are_normalized_and_match_between_join_and_lookup(
    spark,
):
    train_df = make_documents_df(spark, ["a a a a a a a a a b b b b c c d e"])
    eval_df = make_documents_df(
        spark, ["b", "c", "d", "e", "unknown", "a c unknown d A"]
    )
    models = [
        train_language_model(
            train_df, n_words=1, n_shared=1, n_rounds=1, max_common_words=n
        )
        for n in (2, 100)
    ]
    join_rows, lookup_rows = (
        sorted(score_documents(eval_df, model).collect()) for model in models
    )
    assert_same_rows(join_rows, lookup_rows, 1e-6)
    network = GRUNetwork(models[0].class_starts, models[0].n_units, models[0].weights)
    assert sum(10**row.score for row in join_rows[:5]) == pytest.approx(
        math.exp(reference_log_probability(network, [1, EOS_SYMBOL])), 1e-4
    )


def test_untrained_model_handles_duplicate_and_null_ids(spark):
    rows, texts = make_duplicate_and_null_id_rows()
    scores = collect_by_doc_id(
        score_documents(
            make_documents_df_from_rows(spark, rows),
            train_language_model(make_documents_df(spark, []), n_rounds=1),
        )
    )
    token_counts = {doc_id: len(text.split()) + 1 for doc_id, text in texts.items()}
    assert_same_rows(
        scores.values(),
        [
            (doc_id, n, 0, 0, 0.0, n * math.log10(0.5))
            for doc_id, n in token_counts.items()
        ],
        1e-5,
    )
