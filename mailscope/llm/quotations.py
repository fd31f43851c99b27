"""Reconstruct and format conversations from quoted text, using only DataFrame functions.

Mail and forum archives often lack reply metadata, but replies quote their parent message. Quoted passages are
normalised, hashed and joined to the message in which they first appeared. The links form reply trees, which are split
into linear conversations and formatted with the quotes removed.

A message has ``message_id``, ``thread`` (the list, subject or forum within which quotes are looked up), ``sent`` (any
orderable type), ``role`` and ``text``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.llm.documents import deduplicate_by_key
from mailscope.operators.skew import salted_lookup
from mailscope.sources.scratch import materialize

TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
UNKNOWN_ROLE = "user"

_QUOTE_MARKER_PATTERN = r"(?md)(?:^|\G)[ \t]*+>[ \t]*+"
# A line-wrapped attribution starts with a date, and only its last line may end a sentence.
_DATE_PREFIX_PATTERN = "(?:On|Am|Le|El) "
# The colon lookahead skips the verb search on most lines.
_ATTRIBUTION_PATTERN = (
    rf"(?mdi)^(>*+)(?:{_DATE_PREFIX_PATTERN}(?=.*\d)(?:.++(?<![.!?:])\n\1(?!>|{_DATE_PREFIX_PATTERN}))++)?"
    r"(?=[^:\n]*+:).*\b(?:wrote|writes|schrieb|a écrit|escribió)[ \t]*+:[ \t]*+\n(?=(?:\1\n)*+\1>)"
)
_ORIGINAL_MESSAGE_PATTERN = r"(?mdi)^-{2,}+ ?Original Message ?-{2,}+[ \t]*+\n(?:(?:From|Sent|Date|To|Cc|Subject):.*+\n)*+"
_PASSAGE_PATTERN = r"(?md)^(>*+).++(?:\n\1(?!>).++)*+"
_QUOTED_LINES_PATTERN = r"(?md)^(?:>.*+\n*+)++"


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Split each ``text`` into ``passages`` of ``(level, text)``, and strip quoted content from ``text``.

    A passage is a paragraph whose lines have the same number of leading ``>`` markers; that number is its level.
    Everything after an "Original Message" separator is one level deeper. An attribution such as "Ann wrote:" before a
    quote is dropped from both columns regardless of length, including a line-wrapped one that starts with a date.
    """
    text = _replace_literals(F.coalesce("text", F.lit("")), ["\r\n", "\r"], "\n")
    text = F.regexp_replace(
        F.regexp_replace(text, _QUOTE_MARKER_PATTERN, ">"), _ATTRIBUTION_PATTERN, ""
    )
    columns = (
        F.col("message_id").cast("long"),
        "thread",
        "sent",
        F.col("role").cast("string"),
    )
    split_text = F.when(
        F.col("text").contains("--"), F.split(text, _ORIGINAL_MESSAGE_PATTERN)
    ).otherwise(F.array(text))
    sections = messages.select(*columns, split_text.alias("sections"))

    def extract_passages(section: Column, depth: Column) -> Column:
        def parse_passage(passage: Column) -> Column:
            level = depth + F.length(F.regexp_extract(passage, "^>*", 0))
            return F.struct(
                level.alias("level"),
                F.regexp_replace(passage, "(?md)^>+", "").alias("text"),
            )

        return F.transform(
            F.regexp_extract_all(section, F.lit(_PASSAGE_PATTERN), 0), parse_passage
        )

    unquoted_text = F.btrim(
        F.regexp_replace(F.col("sections")[0], _QUOTED_LINES_PATTERN, ""),
        F.lit(" \t\n"),
    )
    parsed_columns = {
        "text": unquoted_text,
        "passages": F.flatten(F.transform("sections", extract_passages)),
    }
    return sections.withColumns(parsed_columns).drop("sections")


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each message's ``parent_id``, ``conversation_id``, ``turn`` and unquoted ``text``.

    A passage is attributed to the earliest message in the thread that contains it unquoted, ordered by ``sent`` (nulls
    first) and then ``message_id``. The parent is the earlier message that best matches the shallowest matched quotes,
    so a reply whose parent is missing links to its nearest ancestor. A message with no matched quotes is a root, at
    turn 0.

    The first reply to a message continues its conversation, and each later reply starts a new one under its own id.
    ``root_id`` identifies the reply tree. Null threads are grouped together, null text is treated as empty, and null
    and duplicate ids are handled by :func:`deduplicate_by_key`. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    parsed = parse_quotes(deduplicate_by_key(messages, "message_id"))
    parsed = materialize(
        parsed.select(
            "message_id", "sent", "role", "text", _build_fragment_keys().alias("keys")
        ),
        "parsed-messages",
    )
    with_positions = parsed.join(
        _resolve_thread_positions(_parents(parsed)), "message_id", "left"
    )
    return with_positions.select(
        "message_id",
        "parent_id",
        F.coalesce("ancestor", "message_id").alias("root_id"),
        F.coalesce("branch", "ancestor", "message_id").alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        "role",
        "text",
    )


def format_conversations(
    linked: DataFrame, max_turns: int = 512, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Aggregate the output of :func:`link_replies` into one row per ``conversation_id`` and ``part``, in reply order.

    Conversations are split into parts of at most ``max_turns`` turns to bound row size. ``context_id`` is the parent of
    the part's first message. ``messages`` has each turn's id, role and text, and ``text`` concatenates the non-empty
    turns, each formatted with ``template`` from its role and text. Null roles default to ``UNKNOWN_ROLE``.
    """
    message = F.struct(
        "message_id", F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"), "text"
    )
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "parent_id", message.alias("message")))
    ).alias("turns")
    parts = linked.groupBy(
        "conversation_id", F.floor(F.col("turn") / max_turns).alias("part")
    ).agg(turns)
    messages = F.col("turns.message")
    lines = F.transform(
        messages,
        lambda turn: F.when(
            turn.text != "", F.format_string(template, turn.role, turn.text)
        ),
    )
    return parts.select(
        "conversation_id",
        "part",
        F.col("turns")[0].parent_id.alias("context_id"),
        F.size("turns").alias("n_turns"),
        messages.alias("messages"),
        F.array_join(lines, "").alias("text"),
    )


def _replace_literals(
    text: Column, literals: Iterable[str], replacement: str = ""
) -> Column:
    """Replace literal strings sequentially, which is much cheaper than a regex with many matches."""
    for literal in literals:
        text = F.replace(text, F.lit(literal), F.lit(replacement))
    return text


def _build_fragment_keys() -> Column:
    """Hash a message's fragments into ``(key, level, is_whole, weight)`` structs, using only letters and digits.

    Sentence keys match rewrapped quotes, and line keys match trimmed quotes. A full quote also matches the full message
    including its nested quotes, which disambiguates messages that only say "Thanks".
    """

    def build_key(text: Column, level: Column | int, is_whole: bool) -> Column:
        key = F.xxhash64("thread", text).alias("key")
        weight = F.octet_length(text).alias("weight")
        return F.struct(
            key, F.lit(level).alias("level"), F.lit(is_whole).alias("is_whole"), weight
        )

    def hash_full(passages: Column, level: int) -> Column:
        return build_key(
            _replace_literals(F.array_join(passages.text, ""), ".\n"), level, True
        )

    def hash_passage(passage: Column) -> Column:
        sentences = F.split(_replace_literals(passage.text, "\n"), r"\.")
        lines = F.split(_replace_literals(passage.text, "."), "\n")
        return F.transform(
            F.array_union(sentences, lines),
            lambda text: build_key(text, passage.level, False),
        )

    def hash_message(passages: Column) -> Column:
        quoted = F.filter(passages, lambda passage: passage.level > 0)
        return F.concat(
            F.flatten(F.transform(passages, hash_passage)),
            F.array(hash_full(passages, 0), hash_full(quoted, 1)),
        )

    def normalise_passage(passage: Column) -> Column:
        text = _replace_literals(_replace_literals(passage.text, " ,"), "!?", ".")
        return passage.withField(
            "text", F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}.\n]+", ""))
        )

    # Wrap the normalised passages in a single-element array so they are computed once despite being used three times.
    keys = F.transform(
        F.array(F.transform("passages", normalise_passage)), hash_message
    )[0]
    return F.filter(keys, lambda key: key.weight > 0)


def _parents(parsed: DataFrame) -> DataFrame:
    """Find the ``parent_id`` of each reply. ``message`` is a ``(sent, message_id)`` struct that is also the sort key.

    Replies often quote the full thread history, so nested quotes grow quadratically with thread length. They are
    therefore only looked up for messages whose first-level quotes have no match.
    """
    level = F.col("level")
    originals = (
        _explode_fragments(parsed)
        .filter(level == 0)
        .groupBy("key")
        .agg(F.min("message").alias("original"))
    )
    links = materialize(
        _find_best_parents(_explode_fragments(parsed).filter(level == 1), originals),
        "reply-links",
    )
    nested = parsed.select(
        "sent", "message_id", F.filter("keys", lambda key: key.level > 1).alias("keys")
    )
    unmatched = nested.filter(F.size("keys") > 0).join(
        links.select("message.message_id"), "message_id", "left_anti"
    )
    unmatched = materialize(unmatched, "unlinked-replies")
    if unmatched.isEmpty():
        return links
    return links.union(
        materialize(
            _find_best_parents(_explode_fragments(unmatched), originals), "reply-links"
        )
    )


def _explode_fragments(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        F.struct("sent", "message_id").alias("message"), F.inline("keys")
    )


def _find_best_parents(fragments: DataFrame, originals: DataFrame) -> DataFrame:
    """For each ``message``, return the earlier message that best matches its quoted ``fragments`` as ``parent_id``."""
    matches = salted_lookup(fragments, originals, ["key"], "message.message_id")
    candidates = matches.filter(F.col("original") < F.col("message")).groupBy(
        "message", "original", "level"
    )
    candidates = candidates.agg(
        F.max("is_whole").alias("is_whole"), F.sum("weight").alias("weight")
    )
    best_match = F.max(F.struct("is_whole", -F.col("level"), "weight", "original"))
    return candidates.groupBy("message").agg(
        best_match.original.message_id.alias("parent_id")
    )


def _resolve_thread_positions(links: DataFrame) -> DataFrame:
    """Resolve each reply's root (``ancestor``), depth (``turn``) and the message that starts its ``branch``.

    Uses pointer jumping: each iteration joins a reply to its current ancestor's state, doubling the distance covered.
    Only unresolved replies are materialized again.
    """
    first_replies = links.groupBy("parent_id").agg(
        F.min("message").message_id.alias("first_reply")
    )
    replies = salted_lookup(
        links.select("message.message_id", "parent_id"),
        first_replies,
        ["parent_id"],
        "message_id",
    )
    unresolved = replies.select(
        "message_id",
        "parent_id",
        F.col("parent_id").alias("ancestor"),
        F.lit(1).cast("long").alias("turn"),
        F.when(F.col("message_id") != F.col("first_reply"), F.col("message_id")).alias(
            "branch"
        ),
        F.lit(False).alias("at_root"),
    )
    unresolved = materialize(unresolved, "reply-places")
    resolved = unresolved.limit(0)
    while not unresolved.isEmpty():
        state = resolved.union(unresolved)
        ancestors = state.select(
            F.col("message_id").alias("ancestor"),
            F.struct(state.columns[2:]).alias("above"),
        )
        updated = salted_lookup(
            unresolved, ancestors, ["ancestor"], "message_id", "left"
        ).select(
            "message_id",
            "parent_id",
            F.coalesce("above.ancestor", "ancestor"),
            F.col("turn") + F.coalesce("above.turn", F.lit(0)),
            F.coalesce("branch", "above.branch"),
            F.coalesce("above.at_root", F.lit(True)),
        )
        updated = materialize(updated.toDF(*state.columns), "reply-places")
        resolved = resolved.union(updated.filter("at_root"))
        unresolved = updated.filter(~F.col("at_root"))
    return resolved
