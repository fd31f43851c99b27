"""Unoptimized reference implementations for validating the Spark models on small datasets."""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np

from tests.helpers import fetch_sql_rows


class Example(NamedTuple):
    row_id: int
    month: object
    label: int
    words: list


def load_examples(data_dir):
    query = """
-- uses: scoring_texts, corpus
SELECT row_id, date_trunc('month', loaded_at)::DATE, label, words
FROM corpus JOIN scoring_texts ON kind = 'email' AND id = row_id WHERE label IN (0, 1)
"""
    return [Example(*row) for row in fetch_sql_rows(query, data_dir)]


def load_train_test_split(data_dir):
    examples = load_examples(data_dir)
    return [e for e in examples if e.row_id % 5], [
        e for e in examples if e.row_id % 5 == 0
    ]


def load_request_words(data_dir):
    query = "-- uses: scoring_texts\nSELECT id, words FROM scoring_texts WHERE kind = 'request'"
    return dict(fetch_sql_rows(query, data_dir))


def compute_idf(train_examples):
    doc_freq = Counter(
        word
        for example in train_examples
        for word in set(example.words)
        if len(word) > 1
    )
    return {
        word: math.log((len(train_examples) + 1) / (n + 1))
        for word, n in doc_freq.items()
        if n >= 5
    }


def build_tfidf_matrix(examples, idf):
    term_counts = [Counter(example.words) for example in examples]
    matrix = np.array(
        [
            [counts.get(term, 0) * weight for term, weight in idf.items()]
            for counts in term_counts
        ]
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def sigmoid(score):
    return np.exp(-np.logaddexp(0, -score))


def naive_bayes(train_examples, soft_labelled=()):
    """Fit naive Bayes and return a function from words to log-odds. ``soft_labelled`` holds (words, probability) pairs."""
    vocabulary = compute_idf(train_examples)
    class_counts = [1, 1]
    term_counts = [dict.fromkeys(vocabulary, 1), dict.fromkeys(vocabulary, 1)]
    for words, p in [
        *((example.words, example.label) for example in train_examples),
        *soft_labelled,
    ]:
        for label, class_prob in enumerate((1 - p, p)):
            class_counts[label] += class_prob
            for word in filter(vocabulary.__contains__, words):
                term_counts[label][word] += class_prob
    totals = [sum(counts.values()) for counts in term_counts]
    weights = {
        term: math.log(term_counts[1][term] / totals[1])
        - math.log(term_counts[0][term] / totals[0])
        for term in vocabulary
    }
    return lambda words: math.log(class_counts[1] / class_counts[0]) + sum(
        weights.get(word, 0) for word in words
    )


def fit_logistic_regression(features, labels, l2_penalty=0.0):
    """Fit logistic regression using Newton's method on dense matrices and return the weights and intercept."""
    x = np.column_stack([features, np.ones(len(labels))])
    ridge = np.append(np.full(x.shape[1] - 1, 2 * l2_penalty), 0)
    coefficients = np.zeros(x.shape[1])
    for _ in range(15):
        p = sigmoid(x @ coefficients)
        hessian = (x.T * (p * (1 - p))) @ x / len(x) + np.diag(ridge)
        coefficients -= np.linalg.solve(
            hessian, x.T @ (p - labels) / len(x) + ridge * coefficients
        )
    return coefficients[:-1], coefficients[-1]
