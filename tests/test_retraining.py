import numpy as np
import pytest

from mailscope.plans import retraining
from mailscope.plans.scoring import load_scorer
from mailscope.queries import training
from mailscope.serving.requests import distinct_messages
from mailscope.sources.tables import read_table
from tests import plain_models as plain
from tests.helpers import assert_same_rows, fetch_sql_rows

REVIEWED_EMAILS_SQL = """
-- uses: apply_label_reviews, scoring_texts
SELECT row_id, NULL, label, words
FROM apply_label_reviews JOIN scoring_texts ON kind = 'email' AND id = row_id WHERE label IN (0, 1)
"""
LABELLED_REQUESTS_SQL = """
-- uses: scoring_texts, model_scores, label_classes
WITH served AS (FROM saved_models ORDER BY released_at DESC, model_id DESC LIMIT 1),
latest AS (
    SELECT request_id, label AS raw_label FROM request_feedback WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY given_at DESC NULLS LAST, feedback_id DESC) = 1
)
SELECT DISTINCT request_id, label, words, logged_at >= released_at, score
FROM latest JOIN label_classes USING (raw_label) JOIN predict_requests USING (request_id)
JOIN scoring_texts ON kind = 'request' AND id = request_id
JOIN model_scores USING (kind, id) JOIN served USING (model_id)
WHERE label IN (0, 1)
"""


def get_served_probabilities(spark, data_dir, output_dir):
    messages = distinct_messages(read_table(spark, data_dir, "predict_requests"))
    scored_df = load_scorer(spark, f"{output_dir}/model").score(messages)
    return {row.request_id: plain.sigmoid(row.score) for row in scored_df.collect()}


def test_candidate_model_and_release_decision_match_reference(
    spark, data_dir, tmp_path
):
    train = [
        plain.Example(*row) for row in fetch_sql_rows(REVIEWED_EMAILS_SQL, data_dir)
    ]
    holdout = []
    current_scores = []
    for request_id, label, words, is_recent, score in fetch_sql_rows(
        LABELLED_REQUESTS_SQL, data_dir
    ):
        (holdout if is_recent else train).append(
            plain.Example(request_id, None, label, words)
        )
        current_scores += [score] * is_recent
    idf = plain.compute_idf(train)
    labels = np.array([example.label for example in holdout])
    weights, intercept = plain.fit_logistic_regression(
        plain.build_tfidf_matrix(train, idf), [e.label for e in train], 0.00005
    )
    scores = np.array(
        [current_scores, plain.build_tfidf_matrix(holdout, idf) @ weights + intercept]
    )
    losses = (np.logaddexp(0, scores) - labels * scores).mean(axis=1).tolist()
    released = losses[1] < losses[0]

    rows = training.retrain_and_release(spark, data_dir, str(tmp_path)).collect()
    expected = [
        (e.row_id, e.label, *probs, released)
        for e, probs in zip(holdout, plain.sigmoid(scores).T.tolist())
    ]
    assert_same_rows(rows, expected, 1e-6)
    decision = spark.read.parquet(f"{tmp_path}/decisions").drop("commit", "attempt")
    assert_same_rows(decision.collect(), [(len(rows), *losses, True, released)], 1e-6)
    served_probs = get_served_probabilities(spark, data_dir, tmp_path)
    assert [served_probs[row.request_id] for row in rows] == pytest.approx(
        [row[2 + released] for row in rows]
    )


@pytest.mark.parametrize(
    "max_passes, recent, released",
    [(1000, "true", True), (4, "true", False), (1000, "false", False)],
)
def test_release_requires_convergence_and_holdout_requests(
    spark, awkward_dir, tmp_path, max_passes, recent, released
):
    # The synthetic labels contradict the served model's predictions, so any fitted candidate outperforms it.
    emails = spark.createDataFrame(
        [("urgent prize", 0), ("team lunch", 1)] * 6, "text string, label long"
    )
    requests = emails.selectExpr(
        "*",
        "monotonically_increasing_id() AS request_id",
        "timestamp_ntz'2099' AS logged_at",
    )
    rows = retraining.run(
        emails, requests.filter(recent), awkward_dir, str(tmp_path), max_passes
    ).collect()
    assert all(
        row.released == released and round(row.p_candidate) == row.label for row in rows
    )
    scored_df = load_scorer(spark, f"{tmp_path}/model").score(
        emails.filter("label = 0")
    )
    assert (scored_df.first().score < 0) == released
    (current_model,), (previous_model,) = (
        load_scorer(spark, path).models.values()
        for path in (f"{tmp_path}/model", awkward_dir)
    )
    assert (current_model.released_at == previous_model.released_at) == (not released)
    assert (
        load_scorer(spark, f"{tmp_path}/candidate")
        .score(emails.filter("label = 0"))
        .first()
        .score
        < 0
    )


def test_retraining_requires_both_classes(spark, empty_dir):
    with pytest.raises(ValueError, match="both classes"):
        training.retrain_and_release(spark, empty_dir)
