"""Whole-word mention tests, the core predicate of tagging.

A *mention* of a needle is an occurrence whose neighbouring characters are not
word characters, or are the ends of the text. Word characters are Unicode
letters, digits and the underscore; the class is written out because Java's
``\\b`` and ``\\w`` disagree with that definition on accents and digits like
``²``. A dot is therefore a boundary: ``T6001`` is mentioned in ``[T6001.002]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"[\p{L}\p{N}_]"
NOT_WORD_CLASS = r"[^\p{L}\p{N}_]"
# One maximal word run, or one single non-word character. Every needle's join
# key is one of these: its first word run, or its first character if it has none.
KEY_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]"
# Every "word, one separator, word" run that starts at a word start, overlapping
# (a zero-width lookahead captures it). A needle that starts with such a run is
# keyed by it, which narrows its candidates far more than its first word does.
PAIR_KEY_PATTERN = r"(?<![\p{L}\p{N}_])(?=([\p{L}\p{N}_]+[^\p{L}\p{N}_][\p{L}\p{N}_]+))"
NEEDLE_PAIR_PATTERN = r"^([\p{L}\p{N}_]+[^\p{L}\p{N}_][\p{L}\p{N}_]+)"
BEFORE = r"(?<![\p{L}\p{N}_])"
AFTER = r"(?![\p{L}\p{N}_])"
# A word boundary in the Unicode sense, for patterns given as regular expressions.
BOUNDARY = r"(?:(?<=[\p{L}\p{N}_])(?![\p{L}\p{N}_])|(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_]))"

MATRIX_WORDS = ("enterprise", "ics", "mobile")


def quote_literal(needle: Column) -> Column:
    """Java regex quoting of a column value, safe for needles that contain ``\\E``."""
    return F.concat(F.lit(r"\Q"), F.replace(needle, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def literal_pattern(needle: Column) -> Column:
    """Pattern matching the needle literally, between non-word characters or text ends."""
    return F.concat(F.lit(BEFORE), quote_literal(needle), F.lit(AFTER))


def regex_pattern(needle: Column) -> Column:
    """Pattern matching the needle as a regular expression with a word boundary at both ends."""
    return F.concat(F.lit(BOUNDARY + "(?:"), needle, F.lit(")" + BOUNDARY))


def python_literal(needle: str) -> str:
    """The same literal test for Python's ``re`` (whose ``\\w`` is letters, digits, underscore)."""
    import re

    return r"(?<!\w)" + re.escape(needle) + r"(?!\w)"


def python_regex(needle: str) -> str:
    """Needle as a pattern between Python word boundaries (Unicode ``\\b``)."""
    return r"\b(?:" + needle + r")\b"


def mentions(text: Column, needle: str, syntax: str = "literal") -> Column:
    """True where ``text`` mentions ``needle`` as a whole word.

    ``syntax='literal'`` matches the exact characters; ``syntax='regex'`` treats
    the needle as a Java regular expression placed between word boundaries.
    """
    if syntax == "literal":
        return F.regexp_like(text, literal_pattern(F.lit(needle)))
    if syntax == "regex":
        return F.regexp_like(text, regex_pattern(F.lit(needle)))
    raise ValueError(f"syntax must be 'literal' or 'regex', not {syntax!r}")


def needle_key(needle: Column) -> Column:
    """Join key of a needle: its leading word-separator-word run, else its first word run, else its first character."""
    pair = F.regexp_extract(needle, NEEDLE_PAIR_PATTERN, 1)
    first_word = F.regexp_extract(needle, r"[\p{L}\p{N}_]+", 0)
    return (F.when(pair != "", pair).when(first_word != "", first_word)
            .otherwise(F.substring(needle, 1, 1)))


def key_is_whole_needle(needle: Column) -> Column:
    """True when the join key alone proves a mention: one word run, or exactly one word-separator-word run."""
    return needle.rlike(r"\A[\p{L}\p{N}_]+\z") | (F.regexp_extract(needle, NEEDLE_PAIR_PATTERN, 1) == needle)


def text_keys(text: Column) -> Column:
    """Distinct join keys of a text: its word runs, its single non-word characters and its word-separator-word runs."""
    return F.array_distinct(F.concat(
        F.regexp_extract_all(text, F.lit(KEY_PATTERN), 0),
        F.regexp_extract_all(text, F.lit(PAIR_KEY_PATTERN), 1),
    ))


def keyword_pattern(word: str) -> str:
    """Case-insensitive whole-word pattern for a matrix keyword."""
    return r"(?iu)" + BEFORE + word + AFTER
