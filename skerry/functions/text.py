"""Text expressions: UTF-8 decoding, white-space handling, tokenising and
whole-word matching. All are built-in Spark expressions (JVM side)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it.
UNICODE_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Token separators of the corpus word count: space, tab, LF, CR, form feed.
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"

# Word characters for whole-word matching and TF-IDF tokens: Unicode letters,
# digits and the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")


def decode_utf8(b: Column) -> Column:
    """Bytes as UTF-8 text; null when null or not valid UTF-8."""
    text = b.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def utf8_flag(b: Column) -> Column:
    """True for valid UTF-8, false for invalid bytes, null for null."""
    return F.is_valid_utf8(b.cast("string"))


def split_tokens(c: Column) -> Column:
    """Array of non-empty pieces between white-space separators."""
    return F.filter(F.split(c, TOKEN_SEPARATORS), lambda t: t != F.lit(""))


def whole_word_pattern(term: str, ignore_case: bool = False) -> str:
    """Regex that finds ``term`` with no word character right before or after."""
    flags = "(?iu)" if ignore_case else ""
    return rf"{flags}(?<!{WORD_CHAR}){re.escape(term)}(?!{WORD_CHAR})"


def contains_whole_word(c: Column, term: str, ignore_case: bool = False) -> Column:
    return c.rlike(whole_word_pattern(term, ignore_case))
