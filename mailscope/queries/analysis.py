"""Analysis queries on the labelled emails: classes, words, senders and links."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES
from mailscope.models import themes, topics
from mailscope.operators import classes, links, phrases, sketches, summaries, words
from mailscope.operators.corpus import clean_emails
from mailscope.queries import _inputs
from mailscope.session import run_concurrently
from mailscope.sources.scratch import materialize


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails in each observed class, sorted by count descending."""
    return classes.label_counts(
        _inputs.load_corpus(spark, data_dir, spread=False)
    ).orderBy(F.desc("n"), "label")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's count, percentage and size rank for a class distribution chart."""
    return classes.class_distribution(
        _inputs.load_corpus(spark, data_dir, spread=False)
    )


def class_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of cleaned text per class and whether it is enough for a word cloud."""
    return classes.class_corpus(_inputs.load_corpus(spark, data_dir))


def avg_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cleaned text length per class."""
    return class_corpus(spark, data_dir).select("label", "avg_length")


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of cleaned text lengths per class."""
    return classes.length_histogram(_inputs.load_corpus(spark, data_dir))


def daily_class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phishing share by send date, with a seven-day trend."""
    return classes.daily_class_trend(_inputs.load_corpus(spark, data_dir, spread=False))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary: class counts and shares, top five phishing words and mean lengths."""
    return summaries.dataset_summary(
        summaries.count_emails_and_words(_inputs.load_corpus(spark, data_dir))
    )


def summary_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset summary for each feed."""
    return summaries.summary_by(_inputs.load_corpus(spark, data_dir), "feed")


def sender_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, phishing share, active period and top phishing words per sender domain."""
    return summaries.sender_domain_profile(_inputs.load_corpus(spark, data_dir))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and first occurrence of each word in phishing emails, after token filtering."""
    return words.word_frequencies(_inputs.load_corpus(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in phishing emails, flagging the top ten as indicators."""
    return words.top_words(_inputs.load_corpus(spark, data_dir))


def indicator_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten phishing indicator words."""
    return words.top_words(
        _inputs.load_corpus(spark, data_dir), n=words.INDICATOR_WORDS
    ).drop("is_indicator")


def weekly_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten indicator words with their prior-week counts, to detect new phishing lures."""
    return words.weekly_top_words(_inputs.load_corpus(spark, data_dir))


def indicator_word_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each word discriminates between phishing and safe emails."""
    return words.indicator_word_ratios(_inputs.load_corpus(spark, data_dir))


def top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent bigrams per class."""
    return words.top_word_pairs(_inputs.load_corpus(spark, data_dir))


def wordcloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words and their weights for each class's word cloud."""
    return summaries.cloud_weights(
        summaries.count_emails_and_words(
            _inputs.load_corpus(spark, data_dir), word_classes=CLASSES
        )
    )


def wordcloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 word cloud entries per source and class, normalizing plurals and including collocations."""
    stop_words = _inputs.cloud_stop_words(spark, data_dir)

    def build_word_clouds(source: str) -> DataFrame:
        corpus = clean_emails(
            _inputs.load_source(spark, data_dir, source).select(
                "row_id", "text", "label"
            )
        )
        word_clouds = phrases.cloud_phrases(
            materialize(corpus, "corpus"), stop_words=stop_words
        )
        return word_clouds.select(F.lit(source).alias("source"), "*")

    sources = [
        name
        for name in _inputs.CLOUD_SOURCES
        if name == "emails" or _inputs.has_table(spark, data_dir, name)
    ]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(build_word_clouds, name) for name in sources)
        ),
    )


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phishing and safe emails that link to each host."""
    return links.link_hosts(_inputs.emails(spark, data_dir))


def link_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phishing sender domains into campaigns by the hosts they link to."""
    return links.link_campaigns(_inputs.emails(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct word counts per class, for sizing a vectorizer."""
    return sketches.vocabulary_size(_inputs.load_corpus(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's frequent words with approximate counts, without counting the whole vocabulary."""
    return sketches.frequent_words(_inputs.load_corpus(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of message length per class."""
    return sketches.length_quantiles(_inputs.load_corpus(spark, data_dir))


def phishing_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each phishing email to one of eight themes, each labelled with its most frequent words."""
    return themes.label_themes(themes.assign_themes(_inputs.emails(spark, data_dir)))


def phishing_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit overlapping topics and return their word weights and their share in each class."""
    return topics.learn_topics(_inputs.load_corpus(spark, data_dir))
