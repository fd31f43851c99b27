"""Parsing and validation of scoring requests. Invalid requests produce error rows instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.text import clean_scoring_text, is_blank
from mailscope.serving.strict_json import extract_string_member

# Error messages returned for rejected requests.
INVALID_PAYLOAD = "Invalid payload"
EMPTY_TEXT = "Empty email text"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's JSON parser limits field names to 50,000 characters, numbers to 1,000 digits and nesting depth to 1,000.
_MAX_SAFE_PARSE_BYTES = 50_000
_LONG_NUMBER_OR_DEEP_NESTING = (
    r"(?<![-+.0-9eE])[-+.0-9eE]{990}|\A(?:[^\[{]*+[\[{]){990}+"
)


def validate(requests: DataFrame) -> DataFrame:
    """Add the decoded ``email_text`` and an ``error`` column, which is null for accepted requests.

    A valid ``payload`` is exactly one strict JSON object whose ``email_text`` field is a string.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array whose second element holds the payload's checksum. The parser reaches that element only if
    there is no trailing content, and a payload cannot forge its own checksum. ``email_text`` is parsed as a
    variant because parsing it as a string would also accept numbers and arrays.

    The parser also limits lengths and nesting depth. Rejected payloads that may have hit a limit are reparsed
    without those limits in the same scan. All parsing runs in the JVM.
    """
    payload = F.col("payload")
    checksum = F.xxhash64(payload).cast("string")
    wrapped_payload = F.concat(
        F.lit("["), payload, F.lit(',{"seal":'), checksum, F.lit("}]")
    )
    parsed = F.from_json(
        wrapped_payload,
        "array<struct<email_text: variant, seal: string>>",
        _STRICT_JSON_OPTIONS,
    )

    text_variant = F.get("_parsed", 0)["email_text"]
    is_valid = (F.get("_parsed", 1)["seal"] == checksum) & (
        F.schema_of_variant(text_variant) == "STRING"
    )
    decoded_text = F.when(is_valid, text_variant.try_cast("string"))
    text = F.col("email_text")
    may_exceed_limits = (
        F.octet_length(payload) >= _MAX_SAFE_PARSE_BYTES
    ) | payload.rlike(_LONG_NUMBER_OR_DEEP_NESTING)
    text_with_fallback = F.coalesce(
        text, F.when(may_exceed_limits, extract_string_member(payload, "email_text"))
    )
    return (
        requests.withColumn("_parsed", parsed)
        # explode() blocks predicate pushdown. Without it, each downstream filter would reparse the JSON.
        .select(*requests.columns, F.explode(F.array(decoded_text)).alias("email_text"))
        .select(
            *requests.columns,
            F.explode(F.array(text_with_fallback)).alias("email_text"),
        )
        .withColumn(
            "error",
            F.when(text.isNull(), INVALID_PAYLOAD).when(is_blank(text), EMPTY_TEXT),
        )
    )


def to_messages(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``error`` and the cleaned ``text`` to score, which is empty for rejected requests."""
    cleaned_df = validate(requests).withColumn(
        "text", clean_scoring_text(F.col("email_text"))
    )
    return cleaned_df.drop("payload", "email_text")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Keep rows that passed validation and drop the ``error`` column."""
    return df.filter(F.col("error").isNull()).drop("error")


def distinct_messages(requests: DataFrame) -> DataFrame:
    """Return the cleaned text of accepted requests, deduplicated by ``request_id``.

    Duplicates within a partition are dropped before the shuffle.
    """
    return filter_accepted(to_messages(requests)).dropDuplicates(["request_id"])
