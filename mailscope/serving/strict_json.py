"""Parse the few payloads that exceed the limits of Spark's JSON reader, using regexes and array functions.

A regex validates the token sequence, and bracket matching validates the nesting. Neither is recursive,
so there is no limit on depth or length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
_KEY = f"{_STRING}{_WHITESPACE}:{_WHITESPACE}"
# A leaf value, including the containers that open before it and close after it.
_INNERMOST = rf"(?:\[{_WHITESPACE}(?!\])|\{{{_WHITESPACE}{_KEY})*+(?:{_STRING}|{_SCALAR}|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}})[\]}} \t\n\r]*+"
_TOKEN_SEQUENCE = (
    rf"\A{_WHITESPACE}(?=\{{){_INNERMOST}(?:,{_WHITESPACE}(?:{_KEY})?+{_INNERMOST})*+\z"
)
_MEMBER_OR_BRACKETS = (
    rf"{_STRING}(?:{_WHITESPACE}:{_WHITESPACE}(?:{_STRING})?+)?+|[\[{{]++|[\]}}]++"
)
# A chunk of string content that does not split an escape sequence or a surrogate pair.
_STRING_PART = r"(?:[^\\]|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.){1,65536}+"


def extract_string_member(payload: Column, name: str) -> Column:
    """Return the last top-level member ``name`` of a strict JSON object if it is a string, otherwise null.

    ``name`` must contain only letters, digits and underscores.
    """
    is_object = payload.rlike(_TOKEN_SEQUENCE) & _is_balanced(
        _extract_brackets(payload)
    )
    return F.when(is_object, _decode_string_value(_find_last_member(payload, name)))


def _extract_brackets(payload: Column) -> Column:
    """Extract the brackets outside strings, rewriting each comma to close and reopen its expected container type."""
    punctuation = F.regexp_replace(payload, rf'{_STRING}|[^\[\]{{}},:"]++', "")
    return F.replace(
        F.replace(
            F.replace(punctuation, F.lit(",:"), F.lit("}{")), F.lit(","), F.lit("][")
        ),
        F.lit(":"),
    )


def _is_balanced(brackets: Column) -> Column:
    """Return whether the brackets are balanced.

    Each segment reduces to its unmatched closing brackets (``closing``) and those it still expects (``awaited``).
    Short chunks are reduced first to avoid copying a deeply nested payload's open brackets at every comma.
    """

    def make_state(closing: Column, awaited: Column) -> Column:
        return F.struct(
            closing.cast("binary").alias("closing"),
            awaited.cast("binary").alias("awaited"),
        )

    def merge_states(left: Column, right: Column) -> Column:
        is_match = F.startswith(left.awaited, right.closing) | F.startswith(
            right.closing, left.awaited
        )
        closing = F.concat(
            left.closing, F.substr(right.closing, F.length(left.awaited) + 1)
        )
        awaited = F.concat(
            right.awaited, F.substr(left.awaited, F.length(right.closing) + 1)
        )
        return F.when(is_match, make_state(closing, awaited))

    def merge_run(acc: Column, run: Column) -> Column:
        return merge_states(
            acc,
            make_state(
                F.translate(run, "[{", ""), F.reverse(F.translate(run, "[{]}", "]}"))
            ),
        )

    def merge_chunk(acc: Column, chunk: Column) -> Column:
        return merge_states(
            acc,
            F.aggregate(
                F.regexp_extract_all(chunk, F.lit(r"[\]}]*+[\[{]*+"), 0),
                empty,
                merge_run,
            ),
        )

    empty = make_state(F.lit(""), F.lit(""))
    return (
        F.aggregate(
            F.regexp_extract_all(brackets, F.lit(".{1,4096}+"), 0), empty, merge_chunk
        )
        == empty
    )


def _find_last_member(payload: Column, name: str) -> Column:
    """Return the raw text of the last top-level member ``name``: its key, its colon and, if a string, its value."""
    name_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)

    def make_state(depth: Column, member: Column) -> Column:
        return F.struct(depth.alias("depth"), member.alias("member"))

    def update_state(state: Column, token: Column) -> Column:
        depth_delta = F.when(token.startswith('"'), 0).when(
            token.rlike(r"\A[\[{]"), F.length(token)
        )
        is_target = (state.depth == 1) & token.rlike(
            rf'\A"{name_pattern}"{_WHITESPACE}:'
        )
        member = F.when(is_target, token).otherwise(state.member)
        return make_state(state.depth + depth_delta.otherwise(-F.length(token)), member)

    tokens = F.regexp_extract_all(payload, F.lit(_MEMBER_OR_BRACKETS), 0)
    return F.aggregate(tokens, make_state(F.lit(0), F.lit("")), update_state).member


def _decode_string_value(member: Column) -> Column:
    """Decode a member's string value in chunks that fit within the limits of Spark's JSON reader."""

    def decode_chunk(chunk: Column) -> Column:
        return F.get(
            F.from_json(F.concat(F.lit('["'), chunk, F.lit('"]')), "array<string>"), 0
        )

    def decode_member(raw_member: Column) -> Column:
        chunks = F.regexp_extract_all(
            F.regexp_extract(raw_member, rf'(?s)\A{_KEY}"(.*)"', 1),
            F.lit(_STRING_PART),
            0,
        )
        return F.when(
            raw_member.endswith('"'),
            F.array_join(F.transform(chunks, decode_chunk), ""),
        )

    # Wrap the member in a single-element array so it can be referenced twice but evaluated only once.
    return F.transform(F.array(member), decode_member)[0]
