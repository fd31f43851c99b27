"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from mailscope.models.store import load_current
from mailscope.operators import phrases
from mailscope.operators.folders import folder_corpus
from mailscope.operators.skew import skew_aware_lookup, salted_lookup
from mailscope.queries import analysis, cleaning, preparation, scoring
from mailscope.sources.stored import KeyedTable
from mailscope.sources.tables import read_table, stream_table
from mailscope.streaming.requests import PhishingBurstsStream
from tests import awkward
from tests.helpers import write_tables

ONE_PASS_REPORTS = [
    cleaning.clean_corpus_text,
    cleaning.filter_tokens,
    analysis.class_corpus,
    analysis.length_histogram,
    analysis.top_words,
    analysis.weekly_top_words,
    analysis.top_word_pairs,
    analysis.indicator_word_ratios,
    analysis.wordcloud_weights,
    analysis.dataset_summary,
    analysis.summary_by_feed,
    analysis.sender_domain_profile,
    analysis.approx_vocabulary_size,
    analysis.approx_frequent_words,
    analysis.approx_length_quantiles,
]
REQUEST_REPORTS = [
    scoring.vectorize,
    scoring.explain_verdicts,
    scoring.replay_served_verdicts,
    scoring.compare_model_versions,
    scoring.caller_report,
    scoring.approx_confidence_quantiles,
]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    """Write tables with one file per core so they get the same query plans as large tables."""
    folder = tmp_path_factory.mktemp("many-files")
    tables = awkward.generate_tables()
    for part in range(4):
        write_tables(folder, **{name: rows[part::4] for name, rows in tables.items()})
    return str(folder)


@pytest.fixture
def plan_of(spark, many_files, capsys):
    def explain(query):
        query(spark, many_files).explain()
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return plan

    return explain


@pytest.mark.parametrize("query", ONE_PASS_REPORTS)
def test_reports_clean_each_email_once_in_jvm(plan_of, query):
    baseline_plan = plan_of(preparation.training_table)
    plan = plan_of(query)
    assert plan.count("regexp_replace(") == baseline_plan.count("regexp_replace(")
    assert "Python" not in plan and "subject" not in plan and "RoundRobin" not in plan


@pytest.mark.parametrize("query", REQUEST_REPORTS)
def test_requests_are_decoded_and_scored_once(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("StructField(seal"), plan.count("ArrowEvalPython")) == (1, 1)


def test_payloads_are_decoded_in_one_scan_without_python(plan_of):
    plan = plan_of(scoring.scan_json_messages)
    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow|Exchange", plan)


def test_scoring_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(scoring.predict_confidence)


def test_word_rankings_use_hash_aggregation_and_limit_before_shuffle(plan_of):
    overall_plan = plan_of(analysis.top_words)
    per_class_plan = plan_of(analysis.wordcloud_weights)
    assert "TakeOrderedAndProject" in overall_plan and re.search(
        "WindowGroupLimit.*Partial", per_class_plan
    )
    assert "SortAggregate" not in overall_plan + per_class_plan


@pytest.mark.parametrize(
    "query",
    [analysis.label_counts, analysis.daily_class_trend, cleaning.label_fallback_audit],
)
def test_label_reports_prune_text_column(plan_of, query):
    assert "text#" not in plan_of(query)


@pytest.mark.parametrize("query", [cleaning.dataset_preview, cleaning.head_rows])
def test_previews_push_down_row_id_filter(plan_of, query):
    assert "PushedFilters: [In(row_id" in plan_of(query)


def test_request_streams_drop_payloads_before_shuffle(
    spark, many_files, tmp_path, capsys
):
    requests = stream_table(spark, many_files, "predict_requests")
    query = PhishingBurstsStream(spark, str(tmp_path)).start(
        requests, load_current(spark, many_files)
    )
    query.awaitTermination()
    query.explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "from_json(" in before_shuffle and "payload" not in after_shuffle


def test_keyed_table_with_few_updates_is_read_with_broadcast_join(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    table = KeyedTable(spark, str(tmp_path), "id")
    df = spark.range(50_000).selectExpr("id", "md5(id || '') AS text")
    table.upsert(df)
    table.upsert(df.filter("id < 3"))
    table.read().explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_single_small_file_is_repartitioned(spark, small_dir):
    assert (
        read_table(spark, small_dir, "emails").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_salted_lookup_distributes_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    lookup_df = spark.range(-1, 10_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup(skewed_df, lookup_df, ["key"], salt_by="id", how="left")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    partition_sizes = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.count("value"))
    )
    assert max(size for _, size, _ in partition_sizes.collect()) < 7000


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_skew_aware_lookup_distributes_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    lookup_df = skewed_df.filter("key < 10000").groupBy("key").count()
    joined_df = skew_aware_lookup(
        skewed_df, lookup_df, ["key"], "count", salt_by="id", how="left"
    )
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert get_max_partition_rows(joined_df) < 8000


@pytest.mark.parametrize("key, other", [("word", "next_word"), ("next_word", "word")])
def test_bigrams_of_frequent_word_are_split_across_partitions(
    spark, configure, key, other
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    bigrams = spark.range(20_000).selectExpr(
        "1 AS label", f"'common' AS {key}", f"id || '' AS {other}"
    )
    vocabulary = spark.range(1).selectExpr(
        "1 AS label", "'common' AS word", "'common' AS entry", "20000 AS n"
    )
    assert (
        get_max_partition_rows(
            phrases._join_word_counts(bigrams, vocabulary, key, "side")
        )
        < 8000
    )


def test_skewed_upload_uses_adaptive_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    records = spark.range(20_000).selectExpr(
        "if(id % 50 = 0, id div 50, 0) AS file_id",
        "id AS record_no",
        "array(md5(id || ''), '1') AS cells",
    )
    file_roles = spark.range(400).selectExpr(
        "id AS file_id",
        "id || '' AS folder",
        "'dataset' AS file_name",
        "1 AS n_rows",
        "0 AS text_at",
        "1 AS label_at",
    )
    corpus = folder_corpus(file_roles, records)
    assert len(corpus.collect()) == 20_000
    corpus.explain()
    assert "skew=true" in capsys.readouterr().out
