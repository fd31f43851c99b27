import json
import operator
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from mailscope.models import calibration, logistic, mllib
from mailscope.models.examples import as_examples, as_messages
from mailscope.models.scorer import BROADCAST_TERMS_SETTING, Model, Scorer
from mailscope.models.store import load_all
from mailscope.plans.scoring import load_scorer
from mailscope.queries import scoring, training
from mailscope.sources.runs import list_files, new_run
from mailscope.sources.tables import read_table
from tests import plain_models as plain
from tests.helpers import (
    assert_same_rows,
    moved_bytes,
    fetch_sql_rows,
    read_table_rows,
    write_tables,
)

parametrize_data_dirs = pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])


def evaluate_splits(examples, split_key, is_train_split):
    for split in {split_key(example) for example in examples}:
        train = [
            example for example in examples if is_train_split(split_key(example), split)
        ]
        score = plain.naive_bayes(train)
        confusion = Counter(
            (score(e.words) > 0, e.label) for e in examples if split_key(e) == split
        )
        tp, fp, fn, tn = (
            confusion[outcome]
            for outcome in ((True, 1), (True, 0), (False, 1), (False, 0))
        )
        yield split, len(train), len(plain.compute_idf(train)), tp, fp, fn, tn, (
            tp + tn
        ) / confusion.total()


def read_release_metadata(output_dir):
    (release,) = read_table_rows(f"{output_dir}/model", "saved_models")
    return json.loads(release["facts"])


def score_with_saved_model(spark, data_dir, output_dir):
    scored_df = load_scorer(spark, f"{output_dir}/model").score(
        as_messages(read_table(spark, data_dir, "emails"))
    )
    return dict(scored_df.select("row_id", "score").collect())


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_cross_validation_and_backtest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    examples = plain.load_examples(data_dir)
    by_fold = evaluate_splits(examples, lambda example: example.row_id % 5, operator.ne)
    assert_same_rows(
        training.cross_validate_classifier(spark, data_dir).collect(), by_fold
    )
    by_month = sorted(
        evaluate_splits(examples, lambda example: example.month, operator.lt)
    )[1:]
    assert_same_rows(training.monthly_backtest(spark, data_dir).collect(), by_month)


def test_single_fold_is_evaluated_with_empty_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        emails=[dict(row_id=5 * i + 2, text="win", label="1") for i in range(6)],
    )
    assert training.cross_validate_classifier(spark, data_dir).collect() == [
        (2, 0, 0, 0, 0, 6, 0, 0.0)
    ]


def test_saved_baseline_scores_match_reference(spark, awkward_dir, tmp_path):
    training.fit_classifier(spark, awkward_dir, str(tmp_path))
    examples = plain.load_examples(awkward_dir)
    scores = score_with_saved_model(spark, awkward_dir, tmp_path)
    reference_score = plain.naive_bayes(examples)
    assert [scores[e.row_id] for e in examples] == pytest.approx(
        [reference_score(e.words) for e in examples]
    )
    assert (
        read_release_metadata(tmp_path)["set_aside"] == len(scores) - len(examples) > 0
    )


def test_saving_again_adds_a_release(spark, awkward_dir, small_dir, tmp_path):
    first_term_count = training.fit_classifier(
        spark, awkward_dir, str(tmp_path)
    ).count()
    second_term_count = training.fit_classifier(spark, small_dir, str(tmp_path)).count()
    releases = load_all(spark, f"{tmp_path}/model")
    assert dict(releases.terms.groupBy("model_id").count().collect()) == {
        1: first_term_count,
        2: second_term_count,
    }
    assert list(load_scorer(spark, f"{tmp_path}/model").models) == [2]


@pytest.mark.parametrize(
    "query",
    [
        training.fit_classifier,
        training.train_and_score,
        training.fit_logistic_regression,
        training.hashed_classifier,
        training.select_classifier,
    ],
)
def test_training_requires_both_classes(spark, tmp_path, query):
    emails = [dict(row_id=i, text="hello", label="ham" if i else "2") for i in range(9)]
    with pytest.raises(ValueError, match="both classes"):
        query(spark, write_tables(tmp_path, emails=emails, predict_requests=[]))


@pytest.mark.parametrize(
    "query",
    [
        training.fit_logistic_regression,
        training.hashed_classifier,
        training.select_classifier,
    ],
)
def test_training_without_tokens_learns_class_prior(spark, tmp_path, query):
    emails = [dict(row_id=i, text="123", label=str(int(i % 5 == 1))) for i in range(50)]
    predictions = query(spark, write_tables(tmp_path, emails=emails)).collect()
    assert [row.p_phishing for row in predictions] == pytest.approx(
        [0.25] * 10, abs=0.02
    )


@parametrize_data_dirs
def test_self_training(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    examples = plain.load_examples(data_dir)
    requests = plain.load_request_words(data_dir)
    baseline = score = plain.naive_bayes(examples)
    for _ in range(5):
        score = plain.naive_bayes(
            examples,
            [(words, plain.sigmoid(score(words))) for words in requests.values()],
        )
    score_pairs = [
        (request_id, baseline(words), score(words))
        for request_id, words in requests.items()
    ]
    expected = [
        (key, new > 0, float(plain.sigmoid(abs(new))), (new > 0) != (old > 0))
        for key, old, new in score_pairs
    ]
    assert_same_rows(
        training.self_train_classifier(spark, data_dir, str(tmp_path)).collect(),
        expected,
    )
    scores = score_with_saved_model(spark, data_dir, tmp_path)
    assert [scores[e.row_id] for e in examples] == pytest.approx(
        [score(e.words) for e in examples]
    )


@parametrize_data_dirs
def test_logistic_regression_converges_to_optimum(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    train, test = plain.load_train_test_split(data_dir)
    idf = plain.compute_idf(train)
    weights, intercept = plain.fit_logistic_regression(
        plain.build_tfidf_matrix(train, idf), [e.label for e in train], 0.00005
    )
    probabilities = plain.sigmoid(
        plain.build_tfidf_matrix(test, idf) @ weights + intercept
    ).tolist()
    expected = [(e.row_id, e.label, p) for e, p in zip(test, probabilities)]
    assert_same_rows(
        training.fit_logistic_regression(spark, data_dir, str(tmp_path)).collect(),
        expected,
        1e-6,
    )
    assert read_release_metadata(tmp_path)["converged"]


def test_distributed_weights_converge_in_similar_number_of_passes(
    spark, configure, awkward_dir
):
    train = plain.load_examples(awkward_dir)
    idf = plain.compute_idf(train)
    weights, intercept = plain.fit_logistic_regression(
        plain.build_tfidf_matrix(train, idf), [e.label for e in train], 0.00005
    )
    examples_df = as_examples(read_table(spark, awkward_dir, "emails", spread=False))
    in_memory_fit = logistic.fit(examples_df)
    n_rows_read = spark.sparkContext.accumulator(0)

    configure({BROADCAST_TERMS_SETTING: "5"})
    fit = logistic.fit(
        examples_df.withColumn(
            "text", F.udf(lambda text: n_rows_read.add(1) or text)("text")
        )
    )
    assert (
        fit.converged
        and fit.n_passes <= in_memory_fit.n_passes + 3
        and n_rows_read.value == len(train)
    )
    assert fit.intercept == pytest.approx(intercept, abs=1e-5)
    assert_same_rows(
        fit.terms.select("term", "weight").collect(), zip(idf, weights.tolist()), 1e-5
    )


def test_directions_table_width_is_bounded_without_changing_fit(
    spark, configure, awkward_dir, monkeypatch
):
    monkeypatch.setattr(logistic.lbfgs, "HISTORY", 2)
    monkeypatch.setattr(logistic, "MAX_DIRECTIONS", 9)
    examples_df = as_examples(read_table(spark, awkward_dir, "emails"))
    widths = []
    materialize = logistic.materialize
    in_memory_fit = logistic.fit(examples_df, max_passes=14)

    def materialize_spy(df, name):
        materialized_df = materialize(df, name)
        if name == "directions":
            widths.append(len(materialized_df.first().directions))
        return materialized_df

    monkeypatch.setattr(logistic, "materialize", materialize_spy)
    configure({BROADCAST_TERMS_SETTING: "5"})
    fit = logistic.fit(examples_df, max_passes=14)
    assert max(widths) == 8 and widths.count(8) > 2
    assert fit.intercept == pytest.approx(in_memory_fit.intercept, abs=1e-7)
    assert_same_rows(fit.terms.collect(), in_memory_fit.terms.collect(), 1e-7)


def test_driver_collects_one_value_per_term_per_pass_regardless_of_task_count(spark):
    # Synthetic emails, each containing half of a 20,736-word vocabulary.
    rng = random.Random(0)
    vocab = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    rows = [
        (" ".join(rng.sample(vocab, len(vocab) // 2)), label) for label in (0, 1) * 20
    ]
    examples_df = spark.createDataFrame(rows, "text string, label long")
    collected_bytes = []
    for n_passes in (1, 5):
        with moved_bytes(spark) as metrics:
            assert logistic.fit(examples_df, max_passes=n_passes).n_passes == n_passes
        collected_bytes.append(metrics["collected"])
    assert 0 < (collected_bytes[1] - collected_bytes[0]) / 4 < 10 * len(vocab)


def test_sliced_aggregation_produces_same_weights(spark, awkward_dir, monkeypatch):
    examples_df = as_examples(read_table(spark, awkward_dir, "emails"))
    default_fit = logistic.fit(examples_df, max_passes=4)
    monkeypatch.setattr(logistic, "_SLICE_LENGTH", 7)
    sliced_fit = logistic.fit(examples_df, max_passes=4)
    assert sliced_fit.terms.count() > 14 and sliced_fit.intercept == pytest.approx(
        default_fit.intercept, abs=1e-9
    )
    assert_same_rows(sliced_fit.terms.collect(), default_fit.terms.collect(), 1e-9)


def test_unconverged_fit_is_not_saved(spark, awkward_dir, tmp_path):
    fit = logistic.fit(
        as_examples(read_table(spark, awkward_dir, "emails", spread=False)),
        max_passes=3,
    )
    with pytest.raises(logistic.NotConvergedError):
        fit.save(str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_tree_ensemble_learns_class_from_rare_terms_only(spark):
    rng = random.Random(0)
    vocab = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    rows = [
        (i, i % 2, " ".join([*rng.sample(vocab[:700], 100), vocab[700 + i % 100]]))
        for i in range(800)
    ]
    candidates = [
        candidate
        for candidate in mllib.CANDIDATES
        if candidate.family == "tree_ensemble"
    ]
    selection = mllib.select_classifier(
        spark.createDataFrame(rows, "row_id long, label long, text string"), candidates
    )
    assert selection.results.first().validation_accuracy > 0.9


def test_validation_rows_do_not_leak_into_candidate_training(spark):
    validation_ids = [
        i for (i,) in spark.range(60).filter("pmod(xxhash64(id), 100) < 20").collect()
    ]
    rows = [(i, int(i in validation_ids), f"word{i} " * 20) for i in range(60)]
    examples_df = spark.createDataFrame(rows, "row_id long, label long, text string")
    assert (
        mllib.select_classifier(examples_df, mllib.CANDIDATES[:1])
        .results.first()
        .validation_accuracy
        == 0
    )


@pytest.mark.parametrize(
    "query, slack",
    [(training.hashed_classifier, 0.05), (training.select_classifier, 0.04)],
)
def test_classifier_accuracy_meets_baseline_within_tolerance(
    spark, data_dir, tmp_path, query, slack
):
    train, test = plain.load_train_test_split(data_dir)
    baseline = plain.naive_bayes(train)
    rows = query(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == sorted((e.row_id, e.label) for e in test)
    assert all(row.predicted == (row.p_phishing > 0.5) for row in rows)
    accuracy = np.mean([row.predicted == row.label for row in rows])
    assert (
        accuracy >= np.mean([(baseline(e.words) > 0) == e.label for e in test]) - slack
    )

    scores = score_with_saved_model(spark, data_dir, tmp_path)
    assert [row.p_phishing for row in rows] == pytest.approx(
        [plain.sigmoid(scores[row.row_id]) for row in rows]
    )
    if query is training.select_classifier:
        accuracy_df = (
            spark.read.parquet(f"{tmp_path}/candidates")
            .groupBy("family")
            .max("validation_accuracy")
        )
        best_accuracy_by_family = dict(accuracy_df.collect())
        assert best_accuracy_by_family.keys() == {
            "naive_bayes",
            "linear",
            "tree_ensemble",
        }
        assert {best_accuracy_by_family[row.family] for row in rows} == {
            max(best_accuracy_by_family.values())
        }


def test_model_trained_on_export_agrees_with_baseline(spark, data_dir):
    responses = training.train_and_score(spark, data_dir).collect()
    errors = fetch_sql_rows(
        "-- uses: validate_messages\nSELECT request_id, error FROM validate_messages",
        data_dir,
    )
    assert_same_rows([(row.request_id, row.error) for row in responses], errors)
    assert {row[1:4] for row in responses if row.error} == {(None, None, None)}
    predictions = [row for row in responses if not row.error]
    assert all(
        0.5 <= row.confidence <= 1 and row.is_phishing == (row.label == "phishing")
        for row in predictions
    )
    baseline = plain.naive_bayes(plain.load_examples(data_dir))
    words = plain.load_request_words(data_dir)
    assert (
        np.mean(
            [
                row.is_phishing == (baseline(words[row.request_id]) > 0)
                for row in predictions
            ]
        )
        >= 0.85
    )


@parametrize_data_dirs
def test_recalibration(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores_by_model = fetch_sql_rows(
        "-- uses: model_scores, normalize_label\nSELECT model_id, list([score, label]) FROM model_scores "
        "JOIN normalize_label ON kind = 'email' AND id = row_id WHERE label IN (0, 1) GROUP BY 1",
        data_dir,
    )
    expected = []
    for model_id, score_label_pairs in scores_by_model:
        scores, labels = np.array(score_label_pairs).T
        (slope,), shift = plain.fit_logistic_regression(scores, labels)
        losses = [
            np.mean(np.logaddexp(0, z) - labels * z)
            for z in (scores, slope * scores + shift)
        ]
        expected.append(
            (model_id, len(score_label_pairs), *map(float, (slope, shift, *losses)))
        )
    assert_same_rows(
        scoring.recalibrate_confidence(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "labelled, has_optimum",
    [
        ([], False),
        ([("a", 1), ("b", 1)], False),
        ([("a", 0), ("b", 1)], False),
        ([("a", 1), ("b", 0)], False),
        ([("a", 0), ("a", 1)], False),
        ([("a", 0), ("b", 0), ("b", 1)], False),
        ([("a", 0), ("a", 1), ("a", 1), ("b", 0), ("b", 1)], True),
    ],
)
def test_recalibration_requires_overlapping_classes(spark, labelled, has_optimum):
    terms_df = spark.createDataFrame(
        [(1, "a", 1.0, -800.0), (1, "b", 1.0, 800.0)],
        ["model_id", "term", "idf", "weight"],
    )
    examples_df = spark.createDataFrame(labelled, "text string, label long")
    (row,) = calibration.recalibrate(
        examples_df, Scorer([Model(1, 0.0)], terms_df)
    ).collect()
    assert (row.n_emails, row.loss_before is not None) == (
        len(labelled),
        bool(labelled),
    )
    if has_optimum:
        assert (row.slope, row.shift) == pytest.approx(
            (-np.log(2) / 1600, np.log(2) / 2)
        )
    else:
        assert (row.slope, row.shift, row.loss_after) == (None, None, None)


def test_mllib_model_predicts_after_run_records_inputs(spark, awkward_dir, tmp_path):
    with new_run(spark, str(tmp_path), "score", [], list_files(spark, awkward_dir)):
        pass
    df = spark.range(2).selectExpr(
        "double(id) AS label", "array(double(id)) AS features"
    )
    df = df.withColumn("features", array_to_vector(df.features))
    predictions_df = LogisticRegression(maxIter=3).fit(df).transform(df)
    assert sorted(predictions_df.select("label", "prediction").collect()) == [
        (0, 0),
        (1, 1),
    ]
