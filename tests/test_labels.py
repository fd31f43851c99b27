from fractions import Fraction

from pyspark.sql import functions as F

from mailscope.functions.labels import label_kind, normalize_label
from mailscope.functions.numeric import percentage, rounded_quotient
from tests.awkward import LABELS
from tests.helpers import apply_column_function


def test_normalizes_label_aliases_and_numeric_strings(spark):
    expected = {
        raw_label: label for label, aliases in LABELS.items() for raw_label in aliases
    }
    assert (
        dict(
            zip(expected, apply_column_function(spark, normalize_label, list(expected)))
        )
        == expected
    )


def test_normalizes_non_string_labels(spark):
    doubles = [1.0, -2.9, 1e18, 2.0**63, float("nan"), float("-inf"), None]
    assert apply_column_function(spark, normalize_label, doubles, "double") == [
        1,
        -2,
        10**18,
        0,
        0,
        0,
        0,
    ]
    assert apply_column_function(
        spark, normalize_label, [True, False, None], "boolean"
    ) == [1, 0, 0]
    assert apply_column_function(spark, normalize_label, [1, 7], "int") == [1, 7]


def test_label_kind_classifies_raw_labels(spark):
    raw_labels = [" HAM", "1.0", "1.5", None, "\u3000", "junk", "1e30"]
    assert (
        apply_column_function(spark, label_kind, raw_labels)
        == "listed listed number missing missing unknown unknown".split()
    )


def test_quotients_round_half_to_even(spark):
    pairs = [(a, b) for a in range(30) for b in (1, 2, 4, 7, 16, 80, 2000)] + [
        (10**15 + 1, 2)
    ]
    a, b = F.col("a"), F.col("b")
    result_df = spark.createDataFrame([*pairs, (0, 0)], "a long, b long").select(
        rounded_quotient(a, b), percentage(a, b)
    )
    expected = [
        (round(Fraction(a, b)), round(Fraction(1000 * a, b)) / 10) for a, b in pairs
    ]
    assert [tuple(row) for row in result_df.collect()] == [*expected, (None, None)]
