"""Exact rounding and arithmetic on log-odds scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFIDENCE_DECIMALS = 4


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two counts and round to an integer (half to even). Return null if the denominator is 0.

    Uses integer arithmetic because a double cannot distinguish an exact tie from a value very close to one.
    """
    divisor = F.nullif(denominator, F.lit(0))
    quotient = F.call_function("div", numerator, divisor)
    return quotient + (2 * (numerator % divisor) + quotient % 2 > divisor).cast("long")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place (half to even)."""
    return rounded_quotient(part * 1000, total) / 10.0


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value_col)), F.lit(0))


def probability(score: Column) -> Column:
    """Convert a log-odds score to a phishing probability using the sigmoid function."""
    return 1 / (1 + F.exp(-score))


def predicted_class(score: Column) -> Column:
    """Return 1 if the score is positive, otherwise 0."""
    return (score > 0).cast("int")


def confidence(score: Column) -> Column:
    """Return the probability of the predicted class. This is also close to 1 for a clearly safe message."""
    return probability(F.abs(score))


def reported_confidence(score: Column) -> Column:
    """Return the confidence reported with a prediction, rounded to four decimal places (half to even)."""
    return F.bround(confidence(score), CONFIDENCE_DECIMALS)


def logistic_loss(score: Column, label: Column) -> Column:
    """Compute the logistic loss of a score against a 0/1 label, avoiding overflow for large scores."""
    negated_margin = F.when(label == 1, -score).otherwise(score)
    return F.greatest(negated_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score)))
