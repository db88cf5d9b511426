"""Column expressions for text normalization, tokenization and stop word removal.

A token is a maximal run of a-z in the lowercased text, so digits, apostrophes and accented
letters act as delimiters. A word is a token that is not a stop word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordlean.functions.stop_words import STOP_WORDS

# Regex character classes, without the brackets. PADDING is trimmed from labels and records;
# UNICODE_SPACE is trimmed from lookup terms and count file keys.
PADDING = r"\x00-\x20"
UNICODE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
TOKEN = "[a-z]+"


def _trim(text: Column | str, char_class: str) -> Column:
    # One anchored match is linear; replacing "[...]+$" is quadratic on long inner runs.
    return F.regexp_extract(text, rf"(?s)^[{char_class}]*+(.*[^{char_class}])?", 1)


def trim_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return _trim(text, PADDING)


def normalize_key(text: Column | str) -> Column:
    """Trim and lowercase a lookup term or saved word for use as a join key."""
    return F.lower(_trim(text, UNICODE_SPACE))


def extract_or_drop(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 of the anchored ``pattern``, dropping rows that do not match.

    A projection followed by a filter would evaluate the pattern and the ``text`` expression twice.
    """
    return F.explode(F.regexp_extract_all(text, F.lit(pattern), 1))


def normalize(text: Column | str) -> Column:
    """Lowercase, then replace each character except ASCII letters and whitespace with a space."""
    return F.regexp_replace(F.lower(text), r"[^a-z\s]", " ")


def tokens(column: str) -> Column:
    """Tokenize a text column, preserving order and stop words. Null text yields an empty array."""
    return F.expr(_tokens_sql(column))


def words(column: str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Tokenize a text column and remove stop words, preserving order and duplicates."""
    return without_stop_words(_tokens_sql(column), stop_words)


def without_stop_words(
    tokens_expr: str, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Remove stop words from a token array, given as a column name or SQL expression."""
    return F.expr(f"filter({tokens_expr}, t -> NOT {_isin_sql('t', stop_words)})")


def filter_tokens(tokens_expr: str, allowed_tokens: Iterable[str]) -> Column:
    """Filter a token array to the elements in ``allowed_tokens``."""
    return F.expr(f"filter({tokens_expr}, t -> {_isin_sql('t', allowed_tokens)})")


def is_stop_word(column: str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return whether the token in ``column`` is one of ``stop_words``."""
    return F.expr(_isin_sql(column, stop_words))


def _tokens_sql(column: str) -> str:
    return f"regexp_extract_all(lower(coalesce(`{column}`, '')), '{TOKEN}', 0)"


def _isin_sql(column: str, values: Iterable[str]) -> str:
    # A SQL string sends the list to the JVM in one call, whereas Column.isin makes two per value.
    # Values that are not valid tokens can never match and are skipped, so no escaping is needed.
    in_list = ", ".join(f"'{value}'" for value in values if re.fullmatch(TOKEN, value))
    return f"(`{column}` IN ({in_list}))" if in_list else "false"
