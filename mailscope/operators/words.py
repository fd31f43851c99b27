"""Word counts and rankings for a cleaned corpus.

Counts use map-side partial aggregation, so a frequent word is shuffled only once per task. All rankings
break ties by first occurrence, ordered by ``row_id`` and then by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES, PHISHING, SAFE
from mailscope.functions.text import is_kept_word, split_words
from mailscope.functions.times import week_of
from mailscope.operators.corpus import filter_by_class
from mailscope.operators.ranking import top_rows

TOP_WORDS = 20
INDICATOR_WORDS = 10
SUMMARY_WORDS = 5
NO_WORDS = "N/A"


def tokenize(corpus: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word with its 0-based position ``pos``, dropping ``text``."""
    exploded = corpus.select(
        "*", F.posexplode(split_words(F.col("text"))).alias("pos", "word")
    )
    return exploded.drop("text").filter(F.col("word") != "")


def tokenize_and_filter(corpus: DataFrame) -> DataFrame:
    """Apply :func:`tokenize` and drop stop words and very short words. Positions are not renumbered."""
    return tokenize(corpus).filter(is_kept_word(F.col("word")))


def adjacent_words(corpus: DataFrame) -> DataFrame:
    """Split text like :func:`tokenize` and add ``next_word``, which is null for a message's last word."""
    next_words = F.slice("word", 2, F.size("word")).alias("next_word")
    return (
        corpus.withColumn("word", split_words(F.col("text")))
        .select(
            *corpus.columns,
            F.posexplode(F.arrays_zip("word", next_words)).alias("pos", "pair"),
        )
        .select(*corpus.columns, "pos", "pair.word", "pair.next_word")
        .drop("text")
        .filter(F.col("word") != "")
    )


def explode_with_first_flag(
    messages: DataFrame, values: Column, output_col: str
) -> DataFrame:
    """Explode ``values`` into ``output_col``; ``is_first`` flags one occurrence of each value per message.

    This lets a single aggregation count both occurrences and messages without shuffling by message.
    """
    is_first = ~F.col(output_col).eqNullSafe(F.get("_sorted", F.col("_index") - 1))
    return (
        messages.withColumn("_sorted", F.sort_array(values))
        # posexplode_outer keeps Spark from evaluating the array a second time to check whether it is empty.
        .select("*", F.posexplode_outer("_sorted").alias("_index", output_col))
        .filter(F.col(output_col).isNotNull())
        .select(*messages.columns, output_col, is_first.alias("is_first"))
    )


def add_message_sentinel(values: Column) -> Column:
    """Append a null sentinel, representing the message itself, to a string array.

    After exploding, a single pass can count both values and messages, including messages with no values.
    """
    return F.array_append(values, F.lit(None).cast("string"))


def occurrence_aggs() -> list[Column]:
    """Return the aggregate expressions ``n`` and ``first_seen`` for rows with ``row_id`` and ``pos``.

    ``first_seen`` is the ``(row_id, pos)`` struct of the first occurrence. Taking the minimum of a struct would
    force a sort of all words, so both are packed into one number: a long if they fit, else a much slower decimal.
    """
    row_id = F.col("row_id").cast("long")
    pos = F.col("pos")
    fits_long = row_id.between(0, 2**43 - 1) & (pos < 2**20)

    def first_seen_agg(packable_id: Column, n_positions: int) -> Column:
        packed = F.min(packable_id * n_positions + pos)
        first_pos = F.pmod(packed, F.lit(n_positions))
        first_id = F.call_function("div", packed - first_pos, F.lit(n_positions))
        return F.when(
            packed.isNotNull(),
            F.struct(first_id.alias("row_id"), first_pos.cast("int").alias("pos")),
        )

    candidates = first_seen_agg(F.when(fits_long, row_id), 2**20), first_seen_agg(
        F.when(~fits_long, row_id.cast("decimal(20,0)")), 2**32
    )
    return [F.count("*").alias("n"), F.least(*candidates).alias("first_seen")]


def most_frequent(counts: DataFrame, n: int, *by: Column | str) -> DataFrame:
    """Return the top ``n`` rows per group, with their ``rank``, from counts built with :func:`occurrence_aggs`."""
    return top_rows(counts, n, [F.desc("n"), "first_seen"], by)


def count_words(corpus: DataFrame, *by: str) -> DataFrame:
    """Compute :func:`occurrence_aggs` for each filtered word per group. Also supports streaming DataFrames."""
    return tokenize_and_filter(corpus).groupBy(*by, "word").agg(*occurrence_aggs())


def word_list_agg() -> Column:
    """Aggregate a group's few top words into a comma-separated string in rank order, or ``N/A`` if there are none."""
    ranked = F.sort_array(
        F.collect_list(F.when(F.col("word").isNotNull(), F.struct("rank", "word")))
    )
    return F.when(F.size(ranked) > 0, F.array_join(ranked["word"], ", ")).otherwise(
        NO_WORDS
    )


def word_frequencies(corpus: DataFrame) -> DataFrame:
    """Return the count and first occurrence of each filtered word in the phishing class."""
    counts = count_words(filter_by_class(corpus, PHISHING))
    return counts.select("word", "n", "first_seen.*").toDF(
        "word", "n", "first_row_id", "first_pos"
    )


def rank_words(
    counts: DataFrame, *by: str, n: int = TOP_WORDS, n_indicators: int = INDICATOR_WORDS
) -> DataFrame:
    """Return the top ``n`` words per group from ``counts``, flagging the first ``n_indicators`` as indicators."""
    is_indicator = F.col("rank") <= n_indicators
    return most_frequent(counts, n, *by).select(
        *by, "rank", "word", "n", is_indicator.alias("is_indicator")
    )


def top_words(corpus: DataFrame, *by: str, n: int = TOP_WORDS) -> DataFrame:
    """Return the ``n`` most frequent filtered words in the phishing class, per group."""
    return rank_words(count_words(filter_by_class(corpus, PHISHING), *by), *by, n=n)


def top_word_lists(corpus: DataFrame, by: str) -> DataFrame:
    """Return the top five phishing words as a single ``top_words`` string for each group that has any."""
    top_counts = most_frequent(
        count_words(filter_by_class(corpus, PHISHING), by), SUMMARY_WORDS, by
    )
    return top_counts.groupBy(by).agg(word_list_agg().alias("top_words"))


def weekly_top_words(corpus: DataFrame, n: int = INDICATOR_WORDS) -> DataFrame:
    """Return the top ``n`` phishing words per ``sent_at`` week, with their counts from the previous week."""
    dated_emails = filter_by_class(corpus, PHISHING).filter(
        F.col("sent_at").isNotNull()
    )
    counts = count_words(
        dated_emails.withColumn("week_start", week_of(F.col("sent_at"))), "week_start"
    )
    word_window = Window.partitionBy("word").orderBy("week_start")
    seen_last_week = F.lag("week_start").over(word_window) == F.date_sub(
        "week_start", 7
    )
    with_previous = counts.withColumn(
        "previous_n", F.when(seen_last_week, F.lag("n").over(word_window)).otherwise(0)
    )
    return most_frequent(with_previous, n, "week_start").select(
        "week_start", "rank", "word", "n", "previous_n"
    )


def top_word_pairs(corpus: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """Return the top ``n`` bigrams per class, excluding those with a stop word or a very short word."""
    counts = (
        adjacent_words(filter_by_class(corpus, *CLASSES))
        .filter(is_kept_word(F.col("word")) & is_kept_word(F.col("next_word")))
        .groupBy("label", F.concat_ws(" ", "word", "next_word").alias("phrase"))
        .agg(*occurrence_aggs())
    )
    return most_frequent(counts, n, "label").select("label", "rank", "phrase", "n")


def indicator_word_ratios(corpus: DataFrame, min_emails: int = 5) -> DataFrame:
    """Score how well each word separates the classes, using a smoothed document frequency ratio and chi-square."""
    binary_corpus = filter_by_class(corpus, *CLASSES)
    class_count_aggs = [
        F.count_if(F.col("label") == PHISHING).alias("phishing_emails"),
        F.count_if(F.col("label") == SAFE).alias("safe_emails"),
    ]
    n_phishing, n_safe = map(float, binary_corpus.agg(*class_count_aggs).first())
    n_emails = n_phishing + n_safe
    phishing_freq = F.col("phishing_emails")
    safe_freq = F.col("safe_emails")
    doc_freq = phishing_freq + safe_freq
    ratio = ((phishing_freq + 1) / (n_phishing + 2)) / ((safe_freq + 1) / (n_safe + 2))
    chi_square = F.try_divide(
        n_emails * (phishing_freq * n_safe - safe_freq * n_phishing) ** 2,
        n_phishing * n_safe * doc_freq * (n_emails - doc_freq),
    )
    return (
        binary_corpus.select(
            "label",
            F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"),
        )
        .filter(is_kept_word(F.col("word")))
        .groupBy("word")
        .agg(*class_count_aggs)
        .filter(doc_freq >= min_emails)
        .withColumns({"ratio": ratio, "chi_square": chi_square})
    )
