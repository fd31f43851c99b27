"""Compare every query expressible in SQL against DuckDB on shared, edge-case and empty tables."""

import pytest

from mailscope.queries import (
    analysis,
    cleaning,
    preparation,
    scoring,
    streams,
    training,
)
from mailscope.queries.sql import duckdb_sql
from tests.helpers import assert_matches_sql

CASES = [
    (preparation.prepare_dataset, "training_table"),
    (preparation.training_table, "training_table"),
    (preparation.sink_clean_csv, "training_table"),
    (preparation.combine_labelled_sources, "combine_labelled_sources"),
    (preparation.prepare_incremental, "daily_totals"),
    (preparation.apply_label_reviews, "apply_label_reviews"),
    (cleaning.table_profile, "table_profile"),
    (cleaning.dataset_preview, "dataset_preview"),
    (cleaning.head_rows, "head_rows"),
    (cleaning.cleaned_preview, "cleaned_preview"),
    (cleaning.roles_by_name, "roles_by_name"),
    (cleaning.roles_by_type, "roles_by_type"),
    (cleaning.canonical_columns, "canonical_columns"),
    (cleaning.normalize_label, "normalize_label"),
    (cleaning.distinct_labels, "distinct_labels"),
    (cleaning.label_fallback_audit, "label_fallback_audit"),
    (cleaning.filter_class, "filter_class"),
    (cleaning.clean_corpus_text, "clean_corpus_text"),
    (cleaning.text_length, "text_length"),
    (cleaning.word_count, "word_count"),
    (cleaning.clean_scoring_text, "clean_scoring_text"),
    (cleaning.cleaning_losses, "cleaning_losses"),
    (cleaning.tokenize, "tokenize"),
    (cleaning.filter_tokens, "filter_tokens"),
    (analysis.label_counts, "label_counts"),
    (analysis.class_distribution, "class_distribution"),
    (analysis.class_corpus, "class_corpus"),
    (analysis.avg_length_by_class, "avg_length_by_class"),
    (analysis.length_histogram, "length_histogram"),
    (analysis.daily_class_trend, "daily_class_trend"),
    (analysis.dataset_summary, "dataset_summary"),
    (analysis.summary_by_feed, "summary_by_feed"),
    (analysis.sender_domain_profile, "sender_domain_profile"),
    (analysis.word_frequencies, "word_frequencies"),
    (analysis.top_words, "top_words"),
    (analysis.indicator_words, "indicator_words"),
    (analysis.weekly_top_words, "weekly_top_words"),
    (analysis.indicator_word_ratios, "indicator_word_ratios"),
    (analysis.top_word_pairs, "top_word_pairs"),
    (analysis.wordcloud_weights, "wordcloud_weights"),
    (analysis.wordcloud_phrases, "wordcloud_phrases"),
    (analysis.link_hosts, "link_hosts"),
    (scoring.scan_json_messages, "scan_json_messages"),
    (scoring.validate_messages, "validate_messages"),
    (scoring.vectorize, "vectorize"),
    (scoring.score_messages, "score_messages"),
    (scoring.predict_confidence, "predict_confidence"),
    (scoring.predict_class, "predict_class"),
    (scoring.score_with_saved_model, "score_with_saved_model"),
    (scoring.explain_verdicts, "explain_verdicts"),
    (scoring.replay_served_verdicts, "replay_served_verdicts"),
    (scoring.rescore_upsert, "rescore_upsert"),
    (scoring.compare_model_versions, "compare_model_versions"),
    (scoring.caller_report, "caller_report"),
    (scoring.vocabulary_coverage, "vocabulary_coverage"),
    (scoring.score_drift, "score_drift"),
    (scoring.evaluate_saved_models, "evaluate_saved_models"),
    (scoring.threshold_sweep, "threshold_sweep"),
    (scoring.confidence_calibration, "confidence_calibration"),
    (scoring.cleaner_mismatch, "cleaner_mismatch"),
    (training.fit_vectorizer, "fit_vectorizer"),
    (training.fit_classifier, "fit_classifier"),
    (streams.stream_prepare_emails, "measured_training_table"),
    (streams.stream_class_distribution, "class_shares"),
    (streams.stream_top_words, "word_ranking"),
    (streams.stream_model_update, "naive_bayes_terms"),
    (streams.score_stream, "score_messages"),
    (streams.stream_verdict_windows, "hourly_verdicts"),
    (streams.stream_phishing_bursts, "phishing_bursts"),
    (streams.stream_feedback_accuracy, "feedback_accuracy"),
]
parametrize_cases = pytest.mark.parametrize(
    "query, sql_name", CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_cases
def test_matches_sql_on_shared_tables(spark, data_dir, query, sql_name):
    assert_matches_sql(query(spark, data_dir), duckdb_sql(sql_name), data_dir)


@parametrize_cases
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query, sql_name):
    assert_matches_sql(query(spark, awkward_dir), duckdb_sql(sql_name), awkward_dir)


@parametrize_cases
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql_name):
    if query is training.fit_classifier:
        with pytest.raises(ValueError, match="both classes"):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), duckdb_sql(sql_name), empty_dir)
