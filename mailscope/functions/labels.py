"""Normalize raw label values to integer classes."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions.text import build_full_match_pattern

SAFE = 0
PHISHING = 1
CLASSES = (SAFE, PHISHING)

# Recognized raw label values for each class.
PHISHING_LABEL_VALUES = "spam phishing phish 1 yes true y positive 1.0".split()
SAFE_LABEL_VALUES = "ham safe legitimate 0 no false n negative 0.0".split()

# Matches a decimal number. Spark's built-in cast would also accept "1d" and "0x1p3", and would reject "1_0".
_DIGITS_PATTERN = "[0-9]++(?:_[0-9]++)*+"
_NUMBER_PATTERN = build_full_match_pattern(
    rf"[+-]?(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
)


def is_one_of(text: Column, values: Iterable[str]) -> Column:
    """Check whether the text matches one of ``values``, ignoring case and surrounding whitespace."""
    return text.rlike(build_full_match_pattern("|".join(map(re.escape, values))))


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse the text as a double, returning null if it is not a decimal number."""
    return F.when(
        is_number(text),
        F.replace(F.regexp_extract(text, _NUMBER_PATTERN, 1), F.lit("_")).try_cast(
            "double"
        ),
    )


def normalize_label(raw: Column) -> Column:
    """Map a raw label of any type to a non-null integer class.

    Recognized values map to 1 or 0. Other numbers are truncated toward zero and not clamped. Everything
    else defaults to safe.
    """
    text = raw.cast("string")
    return (
        F.when(is_one_of(text, PHISHING_LABEL_VALUES), PHISHING)
        .when(is_one_of(text, SAFE_LABEL_VALUES), SAFE)
        .otherwise(F.coalesce(_parse_integer(text), F.lit(SAFE)))
    )


def label_kind(raw: Column) -> Column:
    """Return which :func:`normalize_label` rule applies: ``listed``, ``number``, ``missing`` or ``unknown``."""
    text = raw.cast("string")
    return (
        F.when(is_one_of(text, PHISHING_LABEL_VALUES + SAFE_LABEL_VALUES), "listed")
        .when(_parse_integer(text).isNotNull(), "number")
        .when(text.isNull() | is_one_of(text, [""]), "missing")
        .otherwise("unknown")
    )


def _parse_integer(text: Column) -> Column:
    number = parse_number(text)
    return F.when(F.abs(number) < 2.0**63, number.try_cast("long"))
