"""Extract links and their hosts from raw email text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions.text import (
    NON_WHITESPACE,
    find_all,
    apply_steps,
    to_lower_text,
)

_LINK_PATTERN = rf"""(?:https?://|www\.)(?:{NON_WHITESPACE}(?<!['"<>]))*+"""
_HOST_PATTERN = r"\A(?:https?://)?+(?:[^/?#]*@)?+(?:www\.)?+([a-z0-9.-]*[a-z0-9-])"


def extract_links(text: Column) -> Column:
    """Return all links in a raw message, lowercased, including those inside tags."""
    return apply_steps(
        to_lower_text(text),
        lambda lower_text: find_all(lower_text, _LINK_PATTERN, "http", "www."),
    )


def link_host(link: Column) -> Column:
    """Extract a link's host without userinfo, port, leading ``www.`` or trailing dots; empty if there is no host.

    Userinfo can disguise the host in phishing links: ``http://bank.example@evil.test`` points to ``evil.test``.
    """
    return F.regexp_extract(link, _HOST_PATTERN, 1)
