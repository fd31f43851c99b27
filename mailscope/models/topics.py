"""Topic modelling with latent Dirichlet allocation (LDA), to find which subjects phishing imitates.

Fitting uses the variational method of Blei, Ng and Jordan (2003). Every pass covers all emails and terms.
"""

from __future__ import annotations

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES, PHISHING, SAFE
from mailscope.functions.text import is_kept_word
from mailscope.models import kernels
from mailscope.models.term_matrix import TermMatrix, fits_in_memory, with_features
from mailscope.models.vectorizer import count_words, frequent_enough
from mailscope.operators.corpus import filter_by_class
from mailscope.operators.ranking import top_rows
from mailscope.session import create_small_dataframe
from mailscope.sources.scratch import materialize

TOPICS = 10
TOPIC_WORDS = 10
PASSES = 20

_SCHEMA = "topic int, rank int, word string, weight double, phishing_share double, safe_share double"
_SEED_CANDIDATES = 256
_COMPARED_TERMS = 256


def learn_topics(
    corpus: DataFrame,
    n_topics: int = TOPICS,
    n_words: int = TOPIC_WORDS,
    passes: int = PASSES,
    max_email_share: float | None = None,
) -> DataFrame:
    """Fit LDA and return each topic's top words, their weights and the topic's mean share in each class.

    A topic with a large share in both classes is a safe subject that phishing imitates. The vocabulary is the
    vectorizer's terms, filtered as in the word reports. If ``max_email_share`` is set, terms that occur in a larger
    fraction of the emails are excluded.
    """
    examples = materialize(
        filter_by_class(corpus, *CLASSES).select("label", "text"), "corpus"
    )
    terms = frequent_enough(count_words(examples)).filter(is_kept_word(F.col("term")))
    if max_email_share is not None:
        terms = terms.filter(F.col("n_emails") <= max_email_share * examples.count())
    terms = materialize(terms.select("term", F.lit(1.0).alias("idf")), "terms")
    vectorized = with_features(examples, terms, unit_length=False).withColumn(
        "email", F.monotonically_increasing_id()
    )
    emails = materialize(vectorized.drop("text"), "word-vectors").filter(
        F.size("features") > 0
    )
    if not (seeds := _select_seed_emails(emails, n_topics)):
        return create_small_dataframe(corpus.sparkSession, [], _SCHEMA)

    n_terms = terms.count()
    with closing(
        TermMatrix(emails, len(seeds), fits_in_memory(terms, n_topics))
    ) as matrix:
        counts, totals = matrix.sweep(
            partial(kernels.seed_topics, seeds, emails.count())
        )
        for _ in range(passes):
            counts, totals = matrix.sweep(
                kernels.expected_topics,
                counts,
                partial(kernels.topic_fits, totals, n_terms),
            )
        mixtures = matrix.figures(
            kernels.expected_topics,
            counts,
            partial(kernels.topic_fits, totals, n_terms),
        )
        shares = materialize(_class_shares(mixtures), "shares")
        words = matrix.as_table(counts).select(
            F.col("term").alias("word"), F.posexplode("vector").alias("topic", "n")
        )

    weight = F.try_divide("n", F.lit(totals.tolist())[F.col("topic")]).alias("weight")
    top_words = top_rows(words, n_words, [F.desc("n"), "word"], by=["topic"])
    return top_words.select("topic", "rank", "word", weight).join(shares, "topic")


def _class_shares(mixtures: DataFrame) -> DataFrame:
    """Return each topic's mean share across the emails of each class."""
    n_all = F.aggregate("figures", F.lit(0.0), lambda acc, n: acc + n).alias("n_all")
    phishing, safe = (
        F.avg(F.when(F.col("label") == label, F.col("n") / F.col("n_all")))
        for label in (PHISHING, SAFE)
    )
    by_topic = mixtures.select(
        "label", n_all, F.posexplode("figures").alias("topic", "n")
    ).groupBy("topic")
    return by_topic.agg(phishing.alias("phishing_share"), safe.alias("safe_share"))


def _select_seed_emails(emails: DataFrame, n: int) -> list[int]:
    """Greedily select topic seeds from a random sample of emails, minimizing term overlap with earlier seeds."""
    hashes = F.sort_array(F.transform("features", lambda entry: F.xxhash64(entry.term)))
    signature = F.slice(hashes, 1, _COMPARED_TERMS)
    sample_ids = [
        email
        for (email,) in emails.select("email")
        .orderBy(F.xxhash64("email"))
        .take(_SEED_CANDIDATES)
    ]
    signatures = dict(
        emails.filter(F.col("email").isin(sample_ids))
        .select("email", signature)
        .collect()
    )
    candidates, seeds, seen = (
        {email: set(signatures[email]) for email in sample_ids},
        [],
        set(),
    )
    while candidates and len(seeds) < n:
        seeds.append(
            max(
                candidates,
                key=lambda email: len(candidates[email] - seen)
                / (len(candidates[email]) + 1),
            )
        )
        seen |= candidates.pop(seeds[-1])
    return seeds
