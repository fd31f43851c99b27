"""Streaming jobs over incoming labelled emails. Each class starts one query and reads its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions.labels import PHISHING
from mailscope.models import naive_bayes, vectorizer
from mailscope.models.examples import as_examples
from mailscope.operators import classes, words
from mailscope.operators.corpus import clean_emails, filter_by_class, with_text_metrics
from mailscope.sources.stored import SnapshotTable
from mailscope.streaming import runner


class TrainingTableStream:
    """Cleans emails and appends them to a Parquet table with exactly-once semantics."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self._path = f"{output}/training_table"

    def start(self, emails: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of raw emails."""
        corpus = with_text_metrics(
            clean_emails(emails.select("row_id", "text", "label"))
        )
        return runner.start(
            corpus.writeStream.format("parquet").option("path", self._path),
            self.output,
            every,
        )

    def read(self) -> DataFrame:
        """Return ``row_id, text, label, text_length, word_count`` for all emails processed so far."""
        return self.spark.read.parquet(self._path)


class ClassDistributionStream:
    """Publishes class counts, shares and mean lengths after every batch."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._figures = SnapshotTable(spark, f"{output}/class_distribution")

    def start(self, emails: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of raw emails."""
        totals = classes.class_totals(clean_emails(emails))
        return runner.start_foreach_batch(
            totals, self._publish, self.output, every, mode="complete"
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot of ``label, n, share, avg_length``."""
        return self._figures.read()

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        self._figures.publish(classes.class_shares(totals), batch_id)


class TopWordsStream:
    """Publishes the most frequent phishing words after every batch.

    Spark keeps every word's count in state and emits only the updated ones. Counts never decrease, so the new
    top N words are always among the updated words and the previous top N.
    """

    def __init__(
        self, spark: SparkSession, output: str, n: int = words.TOP_WORDS
    ) -> None:
        self.output = output
        self.n = n
        self._leaders = SnapshotTable(spark, f"{output}/top_words")

    def start(self, emails: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of raw emails."""
        counts = words.count_words(filter_by_class(clean_emails(emails), PHISHING))
        return runner.start_foreach_batch(
            counts, self._publish, self.output, every, mode="update"
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot of ``rank, word, n``."""
        return self._leaders.read().select("rank", "word", "n")

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        candidates = updates
        if self._leaders.exists():
            candidates = updates.unionByName(
                self._leaders.read().drop("rank").join(updates, "word", "left_anti")
            )
        self._leaders.publish(words.most_frequent(candidates, self.n), batch_id)


class ModelUpdateStream:
    """Incrementally updates and publishes a naive Bayes model after every batch, without rereading earlier emails.

    Spark also keeps rare words in state, so a word that enters the vocabulary has its full historical counts. A batch
    writes only the updated counts, including the class counts used for the priors. Log probabilities are computed
    when the model in ``<output>/model`` is read or loaded for scoring.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._counts = naive_bayes.get_running_counts_table(spark, f"{output}/model")

    def start(self, emails: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of raw emails."""
        counts = vectorizer.count_words(
            naive_bayes.with_message_marker(as_examples(emails))
        )
        return runner.start_foreach_batch(
            counts, self._publish, self.output, every, mode="update"
        )

    def read(self) -> DataFrame:
        """Return the latest model's terms, with counts, log likelihoods and log priors."""
        return self.model().terms

    def model(self) -> naive_bayes.NaiveBayes:
        """Return the latest model, ready for scoring or saving as a release."""
        return naive_bayes.from_marked_counts(self._counts.read())

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        is_needed = (F.col("n_emails") >= vectorizer.MIN_TERM_EMAILS) | (
            F.col("term") == naive_bayes.MESSAGE_MARKER
        )
        self._counts.upsert(updates.filter(is_needed), batch_id)
