"""Word cloud terms with plural normalization and bigram collocation detection.

Collocations are scored with Dunning's log-likelihood ratio ("Accurate Methods for the Statistics of
Surprise and Coincidence", 1993).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES
from mailscope.functions.numeric import sum_if
from mailscope.operators.classes import MIN_CLOUD_CHARACTERS, joined_length
from mailscope.operators.corpus import filter_by_class
from mailscope.operators.ranking import with_row_number, top_rows
from mailscope.operators.skew import skew_aware_lookup
from mailscope.operators.summaries import CLOUD_WORDS
from mailscope.operators.words import adjacent_words, occurrence_aggs
from mailscope.sources.scratch import materialize

# English stop words excluded from word clouds. Forms with apostrophes are omitted, since cleaned text has none.
CLOUD_STOP_WORDS = """
    a about above after again against all also am an and any are as at be because been before being
    below between both but by can cannot com could did do does doing down during each else ever few
    for from further get had has have having he hence her here hers herself him himself his how
    however http i if in into is it its itself just k like me more most my myself no nor not of off
    on once only or other otherwise ought our ours ourselves out over own r same shall she should
    since so some such than that the their theirs them themselves then there therefore these they
    this those through to too under until up very was we were what when where which while who whom
    why with would www you your yours yourself yourselves
""".split()
MIN_ASSOCIATION = 30.0


def cloud_phrases(
    corpus: DataFrame,
    n: int = CLOUD_WORDS,
    min_association: float = MIN_ASSOCIATION,
    stop_words: Sequence[str] = CLOUD_STOP_WORDS,
) -> DataFrame:
    """Return the top ``n`` words and phrases per class. A phrase's count is subtracted from both of its words.

    Each class's texts are treated as concatenated in ``row_id`` order, so a bigram may span two messages. Ties rank
    words before phrases, then by first occurrence. The corpus is scanned twice, so it should be materialized.
    """
    ngram_counts = materialize(
        _count_words_and_bigrams(filter_by_class(corpus, *CLASSES), list(stop_words)),
        "word-neighbours",
    )
    class_totals = _words_per_class(ngram_counts.filter("is_word"))
    filtered_counts = filter_by_class(ngram_counts, *class_totals).filter("is_shown")
    vocabulary = materialize(
        _normalize_plurals(filtered_counts.filter("is_word"), "word"),
        "cloud-vocabulary",
    )

    total = F.lit([float(class_totals.get(label, 0)) for label in CLASSES])[
        F.col("label").cast("int")
    ]
    bigrams = _normalize_plurals(
        filtered_counts.dropna(subset="next_word"), "next_word", "word"
    ).filter("next_word = entry")
    bigrams = _join_word_counts(
        _join_word_counts(bigrams.drop("entry"), vocabulary, "word", "left"),
        vocabulary,
        "next_word",
        "right",
    )
    phrases = bigrams.filter(
        _g_statistic(F.col("n"), F.col("n_left"), F.col("n_right"), total)
        > min_association
    )
    count_adjustments = F.arrays_zip(
        F.array(F.concat_ws(" ", "word", "next_word"), "left", "right").alias("entry"),
        F.array("n", -F.col("n"), -F.col("n")).alias("n"),
        F.array("first_seen").alias("first_seen"),
    )
    entries = (
        vocabulary.filter(F.col("word") == F.col("entry"))
        .drop("word")
        .unionByName(phrases.select("label", F.inline(count_adjustments)))
        .groupBy("label", "entry")
        .agg(*_merged_occurrences())
        .filter(F.col("n") > 0)
    )
    weight = F.col("n") / F.max("n").over(Window.partitionBy("label"))
    top_entries = top_rows(
        entries,
        n,
        [F.desc("n"), F.col("entry").contains(" "), "first_seen"],
        by=["label"],
    )
    return top_entries.select("label", "rank", "entry", "n", weight.alias("weight"))


def _singularize(word: Column) -> Column:
    """Strip a trailing "s" unless the word ends in "ss"."""
    return F.when(
        word.endswith("s") & ~word.endswith("ss"), F.left(word, F.length(word) - 1)
    ).otherwise(word)


def _merged_occurrences() -> list[Column]:
    return [F.sum("n").alias("n"), F.min("first_seen").alias("first_seen")]


def _count_words_and_bigrams(corpus: DataFrame, stop_words: list[str]) -> DataFrame:
    """Count words and bigrams per class. ``next_word`` is null if either word is a stop word.

    Each token is counted once with ``is_word`` true. A message's last word is counted again with ``is_word``
    false, paired with the first word of the next message.
    """
    next_word = F.col("next_word")
    return (
        adjacent_words(corpus.select("label", "row_id", "text"))
        .withColumn("is_word", F.lit(True))
        .unionByName(_cross_message_bigrams(corpus).withColumn("is_word", F.lit(False)))
        .withColumn("is_shown", ~F.col("word").isin(stop_words))
        .withColumn(
            "next_word",
            F.when(F.col("is_shown") & ~next_word.isin(stop_words), next_word),
        )
        .groupBy("label", "word", "next_word", "is_word", "is_shown")
        .agg(*occurrence_aggs())
    )


def _cross_message_bigrams(corpus: DataFrame) -> DataFrame:
    """Pair each message's last word with the next message's first, per class. Only boundary words are sorted."""
    boundaries = corpus.filter(F.col("text") != "").select(
        "label",
        "row_id",
        F.regexp_count("text", F.lit(" ")).alias("pos"),
        F.substring_index("text", " ", -1).alias("word"),
        F.substring_index("text", " ", 1).alias("next_word"),
    )
    boundaries = materialize(
        with_row_number(boundaries, ["label", "row_id"], "number"), "message-ends"
    )
    next_words = boundaries.select(
        "label", (F.col("number") - 1).alias("number"), "next_word"
    )
    return (
        boundaries.drop("next_word")
        .join(next_words, ["label", "number"])
        .drop("number")
    )


def _words_per_class(ngram_counts: DataFrame) -> dict[int, int]:
    """Return the word count, excluding stop words, of each class that has enough text for a word cloud."""
    class_length = joined_length(F.sum(F.col("n") * F.octet_length("word")), F.sum("n"))
    class_sizes = ngram_counts.groupBy("label").agg(
        sum_if(F.col("is_shown"), "n"), class_length
    )
    return {
        label: n_words
        for label, n_words, length in class_sizes.collect()
        if length >= MIN_CLOUD_CHARACTERS
    }


def _normalize_plurals(
    ngram_counts: DataFrame, word_col: str, *prefix_cols: str
) -> DataFrame:
    """Map each word to an ``entry``: its singular if that occurs with the same label and prefix, else itself.

    ``n`` is the combined count of both forms, while ``first_seen`` remains that of the original form.
    """
    stem_window = Window.partitionBy(
        "label", *prefix_cols, _singularize(F.col(word_col))
    )
    form_counts = ngram_counts.groupBy("label", *prefix_cols, word_col).agg(
        *_merged_occurrences()
    )
    return form_counts.withColumns(
        {"entry": F.min(word_col).over(stem_window), "n": F.sum("n").over(stem_window)}
    )


def _join_word_counts(
    bigrams: DataFrame, vocabulary: DataFrame, join_key: str, side: str
) -> DataFrame:
    """Join the vocabulary entry and count for one side of each bigram. Frequent words are salted to avoid skew."""
    entries = vocabulary.select("label", "word", "entry", "n").toDF(
        "label", join_key, side, f"n_{side}"
    )
    return skew_aware_lookup(
        bigrams,
        entries,
        ["label", join_key],
        f"n_{side}",
        F.struct("word", "next_word"),
    )


def _g_statistic(
    n_bigram: Column, n_left: Column, n_right: Column, total: Column
) -> Column:
    """Compute the G-statistic of a bigram's 2x2 contingency table. Non-positive cells contribute zero."""
    cells = [
        (n_bigram, n_left, n_right),
        (n_left - n_bigram, n_left, total - n_right),
        (n_right - n_bigram, total - n_left, n_right),
        (total - n_left - n_right + n_bigram, total - n_left, total - n_right),
    ]
    terms = (
        n * F.log(F.try_divide(n * total, row_sum.cast("double") * col_sum))
        for n, row_sum, col_sum in cells
    )
    return 2 * sum(map(F.zeroifnull, terms))
