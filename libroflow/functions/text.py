"""Text cleaning for titles, names, publishers and subjects.

Every function is a Catalyst expression, but for HTML entities: Spark has no decoder for HTML 5, so
texts that hold ``&`` pass through Python's in Arrow batches.
"""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Deleted before decoding, as one alternation: the line-break entities &NewLine; &#13; &#10;
# (whole, with their semicolon), the double quote, the quote entity &quot; and the backslash.
_DELETE_RE = r'&NewLine;|&#13;|&#10;|"|&quot;|\\'

# Trimmed from both ends after decoding: ASCII whitespace and ASCII punctuation other than
# the six bracket characters ( ) [ ] { }.
_TRIM_CLASS = r"[\s!\"#$%&'*+,\-./:;<=>?@\\^_`|~]"
_TRIM_RE = f"^{_TRIM_CLASS}+|{_TRIM_CLASS}+$"


def _unescape(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else html.unescape(t) for t in texts.to_pylist()], pa.string())


def decode_entities(col: Column) -> Column:
    """Decode HTML entities (named, decimal and hex) as browsers do, with or without semicolon."""
    # Marked as non-deterministic, it runs once for each row however often the result is read.
    decode = F.arrow_udf(_unescape, "string").asNondeterministic()
    return F.coalesce(decode(F.when(col.contains("&"), col)), col)


def clean_text(col: Column) -> Column:
    """Delete line-break entities, quotes and backslashes, decode entities, then trim
    whitespace and non-bracket punctuation from both ends."""
    deleted = F.regexp_replace(col, _DELETE_RE, "")
    return F.regexp_replace(decode_entities(deleted), _TRIM_RE, "")


def collapse_whitespace(col: Column) -> Column:
    """Collapse runs of Unicode whitespace to one space and trim."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def _bracket_step(acc: Column, ch: Column) -> Column:
    st = acc["st"]
    out = acc["out"]
    depth = F.length(st)
    top = F.substr(st, depth, F.lit(1))
    opener = F.when(ch == ")", F.lit("(")).when(ch == "]", F.lit("[")).otherwise(F.lit("{"))
    is_open = ch.isin("(", "[", "{")
    closes_top = ch.isin(")", "]", "}") & (depth > 0) & (top == opener)
    popped = F.substr(st, F.lit(1), depth - 1)
    return (
        F.when(is_open, F.struct(F.concat(st, ch).alias("st"), out.alias("out")))
        .when(closes_top, F.struct(popped.alias("st"), out.alias("out")))
        .otherwise(F.struct(st.alias("st"), F.concat(out, ch).alias("out")))
    )


def _fold_brackets(col: Column) -> Column:
    return F.aggregate(
        F.split(col, ""),
        F.struct(F.lit("").alias("st"), F.lit("").alias("out")),
        _bracket_step,
        lambda acc: acc["out"],
    )


def strip_brackets(col: Column) -> Column:
    """Remove every opening bracket and each closer that matches the innermost open one,
    keeping the content; stray ``)`` and ``]`` stay and a stray ``}`` becomes a space. Then
    collapse whitespace. Strings without brackets skip the per-character fold."""
    folded = F.when(col.rlike(r"[\(\)\[\]\{\}]"), _fold_brackets(col)).otherwise(col)
    return collapse_whitespace(F.regexp_replace(folded, r"\}+", " "))


def capitalize_first(col: Column) -> Column:
    """Upper-case the first character, keep the rest."""
    return F.concat(F.upper(F.substr(col, F.lit(1), F.lit(1))), F.substr(col, F.lit(2)))


def capitalize_words(col: Column) -> Column:
    """Collapse whitespace, then give each space-separated word an upper-case first letter
    and a lower-case rest."""
    return F.initcap(collapse_whitespace(col))


def title_case(col: Column) -> Column:
    """Capitalise each run of letters and lower-case the rest of the run; other characters
    (digits, punctuation, spaces) stay as they are."""
    pieces = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substr(p, F.lit(1), F.lit(1))), F.lower(F.substr(p, F.lit(2)))),
        ).otherwise(p),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def empty_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def joined_title(prefix: Column, title: Column, subtitle: Column) -> Column:
    """``'{prefix}. {title}: {subtitle}'`` with absent parts empty."""
    return F.concat(
        F.coalesce(prefix, F.lit("")),
        F.lit(". "),
        F.coalesce(title, F.lit("")),
        F.lit(": "),
        F.coalesce(subtitle, F.lit("")),
    )


def finish_title(cleaned: Column) -> Column:
    """A :func:`clean_text` result with brackets removed, whitespace collapsed and the first
    character upper-cased; empty results are null.

    This reads its input several times, so jobs select ``clean_text`` into a column first
    and apply this to the column: cleaning and entity decoding then run once per row."""
    return empty_to_null(capitalize_first(strip_brackets(cleaned)))


def build_title(prefix: Column, title: Column, subtitle: Column) -> Column:
    """:func:`finish_title` of the cleaned :func:`joined_title`, as one expression."""
    return finish_title(clean_text(joined_title(prefix, title, subtitle)))


def normalize_phrase(col: Column) -> Column:
    """Lower-case and delete every character that is not a letter, digit, underscore or
    whitespace."""
    return F.regexp_replace(F.lower(col), r"[^\p{L}\p{N}_\s]", "")


def scrub_newlines(col: Column) -> Column:
    """Replace each CR or LF by one space."""
    return F.regexp_replace(col, r"[\r\n]", " ")
