"""Tests for quote parsing and reply linking. All messages are synthetic."""

import random
import re
import textwrap
from collections import defaultdict
from itertools import groupby

from mailscope.llm import queries
from mailscope.llm.quotations import format_conversations, link_replies, parse_quotes
from mailscope.session import create_small_dataframe
from tests.llm.corpus import get_executed_plan, make_edge_case_texts, generate_text

MESSAGES_SCHEMA = "message_id long, thread string, sent int, role string, text string"


def table(spark, rows):
    extra_columns = (
        f"'extra' AS {name}"
        for name in ("keys", "passages", "sections", "parent_id", "turn", "level")
    )
    return create_small_dataframe(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", *extra_columns
    )


def make_thread_df(spark, texts):
    return table(spark, [(i, "list", i, "user", text) for i, text in enumerate(texts)])


def quote(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_parses_nested_quote_levels_and_unquoted_text(spark):
    text = (
        "Top.\r\n\r\nOn Monday, Bo wrote:\r\n> Al wrote:\r\n>\r\n> > First\r\n >>line.\r\n> Second.\r\n\r\n"
        "Between, 1 > 0.\n> Third.\nShe wrote:\nthis.\n"
        "-----Original Message-----\nFrom: Cy\nSubject: x\n\nOlder.\n> Oldest."
    )
    (parsed,) = parse_quotes(make_thread_df(spark, [text])).collect()
    assert parsed.text == "Top.\n\nBetween, 1 > 0.\nShe wrote:\nthis."
    assert parsed.passages == [
        (0, "Top."),
        (2, "First\nline."),
        (1, "Second."),
        (0, "Between, 1 > 0."),
        (1, "Third."),
        (0, "She wrote:\nthis."),
        (1, "Older."),
        (2, "Oldest."),
    ]


def test_strips_long_and_wrapped_attributions_and_preserves_body(spark):
    attributions = [
        f"On Monday, {'Ann, ' * 100}and Bo wrote:",
        "On 3 March 2025 at 10:15, Ann Example\n<ann@example.test>\nwrote:",
        "Le 3 mars 2025, Ann Example <ann@example.test>\na écrit :",
    ]
    body = "On 2 points I agree"
    parsed_df = parse_quotes(
        make_thread_df(
            spark,
            [f"{body}\n{attribution}\n\n> Quoted." for attribution in attributions],
        )
    )
    assert [row.text for row in parsed_df.collect()] == [body] * 3


def reference_quotation_keys(text):
    """Return ``(words, level, is_whole)`` keys for each sentence and line, the full message and all quoted text."""
    lines = [
        (line.count(">"), re.sub("[^a-z0-9.]", "", line.lower()))
        for line in text.split("\n")
    ]
    keys = []
    for level, passage in groupby(lines, lambda line: line[0]):
        passage = [line for _, line in passage]
        fragments = {
            *"".join(passage).split("."),
            *(line.replace(".", "") for line in passage),
        }
        keys += [(fragment, level, False) for fragment in fragments]
    keys += [
        ("".join(line for n, line in lines if n >= level).replace(".", ""), level, True)
        for level in (0, 1)
    ]
    return [key for key in keys if key[0]]


def test_large_thread_with_repeated_sentences_matches_reference_linking(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = []
    first_message_by_key = {}
    expected = {}
    replied_to_ids = set()
    for message_id in range(200):
        body = "".join(
            f"Point {rng.randrange(300)}.{rng.choice([' ', chr(10)])}" for _ in range(3)
        ).strip()
        quoted_lines = rng.choice(texts or [""]).split("\n")[: rng.randrange(5)]
        texts.append("\n".join([body, *map(quote, filter(None, quoted_lines))]))
        match_scores = defaultdict(lambda: (False, 0))
        for words, level, is_whole in reference_quotation_keys(texts[-1]):
            if level and first_message_by_key.get(words, message_id) < message_id:
                has_whole_match, weight = match_scores[
                    first_message_by_key[words], level
                ]
                match_scores[first_message_by_key[words], level] = (
                    has_whole_match or is_whole,
                    weight + len(words),
                )
            elif not level:
                first_message_by_key.setdefault(words, message_id)
        candidates = [
            (is_whole, -level, weight, parent_id)
            for (parent_id, level), (is_whole, weight) in match_scores.items()
        ]
        parent_id = max(candidates)[-1] if candidates else None
        expected[message_id] = (
            (message_id, parent_id)
            if parent_id in {None, *replied_to_ids}
            else expected[parent_id]
        )
        replied_to_ids.add(parent_id)
    make_thread_df(spark, texts).write.parquet(f"{tmp_path}/messages.parquet")
    rows = queries.quoted_conversations(spark, str(tmp_path)).collect()
    actual = {
        turn.message_id: (row.conversation_id, row.context_id)
        for row in rows
        for turn in row.messages
    }
    assert actual == expected and 20 < len(rows) < 180


def test_reconstructs_random_reply_trees_without_python_udfs(spark, written_plans):
    rng = random.Random(0)
    rows = []
    expected = {}
    replied_to_ids = set()
    for sent, message_id in enumerate(rng.sample(range(10_000), 150)):
        body = text = generate_text(40, sent)
        tree_position = None, message_id, message_id, 0
        if sent % 50:
            parent_id, *_, parent_text = (
                rows[-1] if rng.random() < 0.8 else rng.choice(rows)
            )
            _, root_id, conversation_id, turn, parent_body = expected[parent_id]
            rewrapped = textwrap.fill(parent_body.upper(), 30)
            trimmed = max(parent_body.split("."), key=len)
            quoted = rng.choice([parent_text, rewrapped, trimmed])
            text = rng.choice(
                [
                    f"{body}\n\nSomeone wrote:\n{quote(quoted)}",
                    f"{quote(quoted)}\n{body}",
                ]
            )
            tree_position = (
                parent_id,
                root_id,
                message_id if parent_id in replied_to_ids else conversation_id,
                turn + 1,
            )
            replied_to_ids.add(parent_id)
        rows.append((message_id, None, sent, "user", text))
        expected[message_id] = (*tree_position, body)
    linked_df = link_replies(table(spark, rows))
    assert {
        row.message_id: row[1:] for row in linked_df.drop("role").collect()
    } == expected
    plans = [*written_plans, get_executed_plan(format_conversations(linked_df))]
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "Pandas")
    )


def test_resolves_quotes_to_parent_messages(spark):
    thanks_a = "Thanks!\n> Question one?"
    thanks_b = "Thanks!\n> Question two?"
    rows = [
        (1, "a", None, None, "Question one?"),
        (2, "a", 1, None, "Question two?"),
        (3, "a", 1, None, "Question two?"),
        (4, "a", 2, None, thanks_a),
        (5, "a", 3, None, thanks_b),
        (5, "a", 3, None, thanks_b),
        (6, "a", 4, None, f"Welcome.\n{quote(thanks_b)}"),
        (7, "a", 5, None, "Yes.\n> A lost message.\n>> Question one?"),
        (8, "b", 6, None, thanks_a),
        (9, "a", 0, None, "> Welcome."),
        (None, "a", 0, None, "Question two?"),
    ]
    parent_ids = {
        row.message_id: row.parent_id
        for row in link_replies(table(spark, rows)).collect()
    }
    assert parent_ids == {
        1: None,
        2: None,
        3: None,
        4: 1,
        5: 2,
        6: 5,
        7: 1,
        8: None,
        9: None,
    }


def test_conversations_are_formatted_in_reply_order_and_split_at_max_turns(spark):
    rows = [
        (9, "a", 1, None, "Why?"),
        (3, "a", 2, "assistant", "> Why?\nBecause."),
        (7, "a", 3, "user", "> Because.\nOK."),
        (5, "a", 4, "assistant", "> Why?"),
    ]
    result = sorted(
        format_conversations(link_replies(table(spark, rows)), max_turns=2)
        .drop("messages")
        .collect()
    )
    assert result == [
        (5, 0, 9, 1, ""),
        (9, 0, None, 2, "<|user|>\nWhy?<|end|>\n<|assistant|>\nBecause.<|end|>\n"),
        (9, 1, 3, 1, "<|user|>\nOK.<|end|>\n"),
    ]


def test_edge_case_texts_and_message_with_many_replies(spark):
    texts = make_edge_case_texts()
    replies = [
        f"{quote(texts[-1])}\nToo long.",
        ">" * 50_000 + " deep",
        *(f"> Two words\nNo. {n}" for n in range(300)),
    ]
    linked_rows = sorted(link_replies(make_thread_df(spark, texts + replies)).collect())
    assert [row.parent_id for row in linked_rows] == [None] * len(texts) + [
        len(texts) - 1,
        None,
    ] + [4] * 300
    assert [row.text for row in linked_rows[: len(texts)]] == [
        (text or "").replace("\r\n", "\n").strip(" \t\n") for text in texts
    ]


def test_empty_table(spark):
    assert format_conversations(link_replies(table(spark, []))).count() == 0
