"""Text cleaning and tokenization.

The two cleaners intentionally behave differently. The corpus cleaner deletes links, tags, email addresses
and punctuation (``e-mail`` becomes ``email``). The scoring cleaner substitutes a space or a placeholder
(``e mail``). Both produce lowercase ASCII words separated by single spaces.

Whitespace is defined as Unicode White_Space plus U+001C to U+001F.

Email text is untrusted input, so every regex runs in linear time. Cleaning also dominates job runtime,
so each regex is guarded by a much cheaper substring check for its literal part, and no regex rewrites
a single space between two words.
"""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Function words excluded from the word reports.
STOP_WORDS = """
    a an the and or but for on at to in is it of with without by from up down off over under etc
    i you we they them me him her our my your their his its am are was were be been being have has
    had do does did will would could should may might must shall can yes no so too
""".split()
MIN_WORD_LENGTH = 3

# Placeholder that the scoring cleaner substitutes for a link.
LINK_MARKER = " url token "

WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_WHITESPACE = r"(?:\P{IsWhite_Space}(?<![\x1c-\x1f]))"

# These character classes list each character, because Java matches that much faster than a class mixed with ranges.
_NON_LETTER_OR_SPACE_PATTERN = f"[^{string.ascii_lowercase} ]"
_PLAIN_TEXT_PATTERN = rf"\A(?>[{string.ascii_lowercase}{string.digits}{re.escape(string.punctuation)} \n]*)\z"

_MULTIPLE_SPACES_PATTERN = "   *"
_EMAIL_ADDRESS_PATTERN = r"(?<!\S)\S*?@\S*"
# The tag patterns capture the text after an unclosed "<", so it is scanned once and restored by the replacement.
_CORPUS_TAG_PATTERN = r"<(?:(?>[^>\n]*)>|(?<=(<))([^>\n]*))"
_SCORING_TAG_PATTERN = r"<(?!>)(?:(?>[^>]+)>|(?<=(<))([^>]*+\z))"

_Step = Callable[[Column], Column]


def _make_replace_step(literal: str, pattern: str, replacement: str) -> _Step:
    """Build a step that replaces matches of ``pattern``. Every match must contain ``literal``, used as a prefilter."""
    return lambda text: F.when(
        text.contains(literal), F.regexp_replace(text, pattern, replacement)
    ).otherwise(text)


def _normalize_whitespace(text: Column) -> Column:
    """Replace all whitespace except line feeds with spaces, so later patterns need not handle Unicode."""
    return F.when(text.rlike(_PLAIN_TEXT_PATTERN), text).otherwise(
        F.regexp_replace(text, rf"[^ -~](?<={WHITESPACE})(?<!\n)", " ")
    )


# The "#" placeholder lets a "www" directly before "http" still match. It is removed later with the other symbols.
_DELETE_LINKS = (
    _make_replace_step("http", r"http\S+", "#"),
    _make_replace_step("www", r"www\S+", ""),
)
_DELETE_TAGS = _make_replace_step("<", _CORPUS_TAG_PATTERN, "$1$2")
_DELETE_ADDRESSES = _make_replace_step("@", _EMAIL_ADDRESS_PATTERN, "")

_BLANK_TAGS = _make_replace_step("<", _SCORING_TAG_PATTERN, "$1$2 ")
# Rewrite http(s) links as www links first, so nested links produce a single marker.
_MARK_LINKS = (
    _make_replace_step("http", f"https?://{NON_WHITESPACE}++", "www.x"),
    _make_replace_step("www.", rf"www\.{NON_WHITESPACE}++", LINK_MARKER),
)


def clean_corpus_text(text: Column, null_as: str = "") -> Column:
    """Clean a message for analysis and training. A null message is treated as ``null_as``.

    Links are removed before tags, so removing the link in ``<a href="http://x">Click`` also removes ``Click``.
    """
    stripped_text = apply_steps(
        to_lower_text(text, null_as),
        _normalize_whitespace,
        *_DELETE_LINKS,
        _DELETE_TAGS,
        _DELETE_ADDRESSES,
    )
    single_line = F.replace(stripped_text, F.lit("\n"), F.lit(" "))
    return _collapse_spaces(
        F.regexp_replace(single_line, f"{_NON_LETTER_OR_SPACE_PATTERN}+", "")
    )


def clean_scoring_text(text: Column) -> Column:
    """Clean a message for scoring, replacing tags with a space and links with ``url token``."""
    marked_text = apply_steps(to_lower_text(text), _BLANK_TAGS, *_MARK_LINKS)
    return _collapse_spaces(
        F.regexp_replace(marked_text, f"{_NON_LETTER_OR_SPACE_PATTERN}[^a-z]*", " ")
    )


def corpus_stages(text: Column) -> Column:
    """Return an array of four strings: the message before and after each removal step of the corpus cleaner."""

    def make_append_step(*steps: _Step) -> _Step:
        return lambda stages: F.array_append(
            stages, apply_steps(F.element_at(stages, -1), *steps)
        )

    initial_stages = F.array(apply_steps(to_lower_text(text), _normalize_whitespace))
    return apply_steps(
        initial_stages,
        make_append_step(*_DELETE_LINKS),
        make_append_step(_DELETE_TAGS),
        make_append_step(_DELETE_ADDRESSES),
    )


def deleted_spans(stages: Column) -> dict[str, Column]:
    """Return the spans removed by each step, in step order, given the output of :func:`corpus_stages`."""
    return {
        "link": find_all(stages[0], r"(?:http|www)\S+", "http", "www"),
        "tag": F.filter(
            find_all(stages[1], _CORPUS_TAG_PATTERN, "<"),
            lambda span: span.endswith(">"),
        ),
        "address": find_all(stages[2], _EMAIL_ADDRESS_PATTERN, "@"),
    }


def find_all(text: Column, pattern: str, *literals: str) -> Column:
    """Return all matches of ``pattern``. Every match must contain one of ``literals``, used as a prefilter."""
    may_match = reduce(operator.or_, map(text.contains, literals))
    return F.when(may_match, F.regexp_extract_all(text, F.lit(pattern), 0)).otherwise(
        F.array()
    )


def to_lower_text(text: Column, null_as: str = "") -> Column:
    """Convert any value to a lowercase string, treating null as ``null_as``."""
    return F.lower(F.coalesce(text.cast("string"), F.lit(null_as)))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, so that homoglyphs in a domain name stay distinct."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def build_full_match_pattern(pattern: str) -> str:
    """Build a regex matching an entire value against ``pattern`` (group 1), ignoring case and outer whitespace."""
    return rf"\A{WHITESPACE}*+((?i:{pattern})){WHITESPACE}*+\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(NON_WHITESPACE)


def letter_count(text: Column) -> Column:
    """Count the ASCII letters in lowercase text."""
    return F.octet_length(F.regexp_replace(text, "[^a-z]+", ""))


def text_length(cleaned: Column) -> Column:
    """Count the characters in cleaned text. The text is ASCII, so this equals its byte length."""
    return F.octet_length(cleaned).cast("long")


def word_count(cleaned: Column) -> Column:
    """Count the words in cleaned text, including stop words."""
    n_spaces = text_length(cleaned) - text_length(F.replace(cleaned, F.lit(" ")))
    return F.when(cleaned == "", 0).otherwise(n_spaces + 1)


def split_words(cleaned: Column) -> Column:
    """Split cleaned text into words, in order. Empty text produces a single empty string."""
    return F.split(cleaned, " ")


def is_kept_word(word: Column) -> Column:
    """Check whether a word is included in the word reports: at least three letters and not a stop word."""
    return (F.octet_length(word) >= MIN_WORD_LENGTH) & ~word.isin(STOP_WORDS)


def apply_steps(value: Column, *steps: _Step) -> Column:
    """Apply steps in order. Each input is a lambda variable, so reusing it does not recompute earlier steps."""
    return reduce(F.transform, steps, F.array(value))[0]


def _collapse_spaces(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, _MULTIPLE_SPACES_PATTERN, " "))
