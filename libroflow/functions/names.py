"""Publisher name shortening, matching fingerprints and display names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from libroflow.functions.text import collapse_whitespace, strip_brackets, title_case

# Whole words deleted when fingerprinting publisher names (after lower-casing).
DEFAULT_STOPWORDS = (
    "the", "a", "an", "and", "of", "by", "press", "pr", "publishing", "publishers",
    "publisher", "books", "book", "house", "inc", "co", "company", "ltd", "llc", "verlag",
    "editions", "edition", "media", "sons", "group", "university",
)

# Words skipped when falling back to the first word of a name.
ARTICLES = ("the", "a", "an")

_NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"
_NOT_WORD_AFTER = r"(?![\p{L}\p{N}_])"


def shorten_name(col: Column, max_len: int = 50) -> Column:
    """Drop a leading 'Published by', cut before the first whole word 'by', trim, and cut a
    result longer than ``max_len`` at the last space at or before that length."""
    no_prefix = F.regexp_replace(col, r"(?i)^\s*published by" + _NOT_WORD_AFTER, "")
    cut = F.trim(F.regexp_replace(no_prefix, r"(?is)" + _NOT_WORD_BEFORE + "by" + _NOT_WORD_AFTER + ".*$", ""))
    head = F.regexp_extract(cut, r"(?s)^(.{0," + str(max_len - 1) + r"}) ", 1)
    limited = F.when(head != "", F.rtrim(head)).otherwise(F.substr(cut, F.lit(1), F.lit(max_len)))
    return F.when(F.length(cut) > max_len, limited).otherwise(cut)


def _alnum_lower(col: Column) -> Column:
    return F.regexp_replace(F.lower(col), r"[^\p{L}\p{N}]", "")


def name_fingerprint(short_name: Column, stopwords: Sequence[str] = DEFAULT_STOPWORDS) -> Column:
    """Lower-case, delete whole stop words, then every character that is not a letter or
    digit. When nothing is left, the first non-article word, lower-cased, letters and
    digits only."""
    words = "|".join(sorted(set(stopwords), key=lambda w: (-len(w), w)))
    pattern = _NOT_WORD_BEFORE + "(?:" + words + ")" + _NOT_WORD_AFTER
    stripped = _alnum_lower(F.regexp_replace(F.lower(short_name), pattern, " "))
    tokens = F.transform(F.split(F.trim(short_name), r"\s+"), _alnum_lower)
    fallback = F.get(F.filter(tokens, lambda w: (w != "") & ~w.isin(*ARTICLES)), 0)
    return F.when(stripped != "", stripped).otherwise(F.coalesce(fallback, F.lit("")))


def display_name(short_name: Column, default: str = "Other") -> Column:
    """Brackets removed, whitespace collapsed, each run of letters capitalised; ``default``
    when empty."""
    shown = title_case(collapse_whitespace(strip_brackets(short_name)))
    return F.when(F.coalesce(shown, F.lit("")) == "", F.lit(default)).otherwise(shown)
