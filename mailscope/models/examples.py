"""Training examples: safe and phishing emails, with the same text cleaning that is applied at scoring time."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.labels import CLASSES, PHISHING, SAFE
from mailscope.functions.text import clean_scoring_text
from mailscope.operators.corpus import filter_by_class, with_class_label

N_FOLDS = 5


class ClassSizes(NamedTuple):
    """Email counts per class. ``set_aside`` counts emails excluded for having any other label."""

    safe: float
    phishing: float
    set_aside: int = 0

    @property
    def total(self) -> float:
        """The number of training emails."""
        return self.safe + self.phishing

    def require_both(self) -> ClassSizes:
        """Raise ``ValueError`` if either class has no examples."""
        if not (self.safe and self.phishing):
            raise ValueError(
                f"Training needs both classes, but has {self.safe} safe and {self.phishing} phishing."
            )
        return self


def as_messages(emails: DataFrame) -> DataFrame:
    """Add the class label to raw emails and clean their text for scoring."""
    return with_class_label(emails).withColumn(
        "text", clean_scoring_text(F.col("text"))
    )


def as_examples(emails: DataFrame) -> DataFrame:
    """Apply :func:`as_messages` and keep only safe and phishing emails."""
    return filter_by_class(as_messages(emails), *CLASSES)


def class_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for the fields of :class:`ClassSizes`."""
    label = F.col("label")
    return [
        F.count_if(label == SAFE),
        F.count_if(label == PHISHING),
        F.count_if(~label.isin(*CLASSES)),
    ]


def compute_class_sizes(messages: DataFrame) -> ClassSizes:
    """Count emails per class. This reads only labels, so it is a cheap check before any text is cleaned."""
    return ClassSizes(*messages.agg(*class_count_aggregates()).first())


def assign_fold(n_folds: int = N_FOLDS) -> Column:
    """Assign each email to a fold deterministically, based on ``row_id``."""
    return F.pmod("row_id", F.lit(n_folds))


def split_train_holdout(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set and a holdout set (fold 0)."""
    return examples.filter(assign_fold() != 0), examples.filter(assign_fold() == 0)
