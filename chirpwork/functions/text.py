"""Text expressions: entity cleaning, whitespace, tokens and hashtags.

All of them are JVM regular expressions, so they run inside Spark's
generated code and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpwork.functions.common import as_column

# A named HTML entity such as `&amp;`; numeric ones such as `&#39;` are kept.
NAMED_ENTITY_PATTERN = r"&[\p{L}\p{N}_]+;"

# One run of Unicode whitespace: the same 29 characters that Python's
# str.isspace accepts (tab to carriage return, the four separators 1C-1F,
# NEL, and every space, line and paragraph separator).
WHITESPACE_RUN_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"

# A hashtag: `#` and the longest run of letters, digits or underscores, where
# the `#` does not follow a letter, digit, underscore or `&`.
HASHTAG_PATTERN = r"(?<![&\p{L}\p{N}_])#[\p{L}\p{N}_]+"

# A mention: `@` and the longest run of letters, digits or underscores, where
# the `@` does not follow a letter, digit or underscore (so e-mail addresses
# are not mentions).
MENTION_PATTERN = r"(?<![\p{L}\p{N}_])@[\p{L}\p{N}_]+"

# Characters stripped from both ends of a token before a lexicon lookup.
TOKEN_EDGE_PATTERN = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def clean_text(c="text") -> Column:
    """Delete named entities, collapse whitespace runs to one space, trim.

    NULL stays NULL and case is kept.  Deleting an entity can join the ends of
    another one, so deletion goes on until none is left (each takes a `;`), and
    cleaning twice equals cleaning once.
    """
    c = as_column(c)
    once = F.regexp_replace(c, NAMED_ENTITY_PATTERN, "")
    marks = F.length(once) - F.length(F.replace(once, F.lit(";"), F.lit("")))
    again = F.aggregate(
        F.sequence(F.lit(1), F.greatest(marks, F.lit(1))),
        once,
        lambda text, _: F.regexp_replace(text, NAMED_ENTITY_PATTERN, ""),
    )
    no_entities = F.when(once.rlike(NAMED_ENTITY_PATTERN), again).otherwise(once)
    collapsed = F.regexp_replace(no_entities, WHITESPACE_RUN_PATTERN, " ")
    return F.trim(collapsed)


def split_whitespace(c) -> Column:
    """Array of the pieces between runs of Unicode whitespace."""
    return F.split(as_column(c), WHITESPACE_RUN_PATTERN)


def lexicon_tokens(c="text") -> Column:
    """Tokens for a lexicon lookup: edge punctuation stripped, lower-cased."""
    pieces = split_whitespace(c)
    return F.transform(pieces, lambda t: F.lower(F.regexp_replace(t, TOKEN_EDGE_PATTERN, "")))


def hashtags_in_text(c="text") -> Column:
    """Every hashtag occurrence in the lower-cased text, with its `#`, in order."""
    return F.regexp_extract_all(F.lower(as_column(c)), F.lit(HASHTAG_PATTERN), 0)


def mentions_in_text(c="text") -> Column:
    """Every @mention in the lower-cased text, with its `@`, in order."""
    return F.regexp_extract_all(F.lower(as_column(c)), F.lit(MENTION_PATTERN), 0)


def contains_any(text: Column, needles: Column) -> Column:
    """True when `text` contains at least one element of the array `needles`."""
    return F.exists(needles, lambda n: F.contains(text, n))
