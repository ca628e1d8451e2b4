"""ISBN cleaning, ISBN-10 to ISBN-13 conversion and check-digit validation.

All arithmetic is spelled out as fixed per-digit expressions so it stays inside whole-stage
code generation (no per-row Python, no higher-order function in the hot path).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cleaned candidate is kept when it is 13 digits, or 9 digits and a digit or X (any case).
KEEP_RE = r"^(\d{13}|\d{9}[\dXx])$"


def clean_isbn(col: Column) -> Column:
    """Remove hyphens and spaces."""
    return F.regexp_replace(col, r"[\- ]", "")


def _digit(s: Column, pos: int) -> Column:
    return F.substr(s, F.lit(pos), F.lit(1)).cast("int")


def isbn13_check_digit(first12: Column) -> Column:
    """Check digit for 12 digits with weights 1, 3, 1, 3, ...: (10 - sum mod 10) mod 10."""
    total = sum(_digit(first12, i + 1) * (1 if i % 2 == 0 else 3) for i in range(12))
    return ((F.lit(10) - total % 10) % 10).cast("string")


def to_isbn13(cleaned: Column) -> Column:
    """A kept candidate as ISBN-13: 13 digits pass; 10 characters become '978' + the
    first 9 digits + a new check digit."""
    body = F.concat(F.lit("978"), F.substr(cleaned, F.lit(1), F.lit(9)))
    return F.when(F.length(cleaned) == 13, cleaned).otherwise(
        F.concat(body, isbn13_check_digit(body))
    )


def checksum_valid(cleaned: Column) -> Column:
    """Whether the candidate's own check digit is right: mod 11 for ISBN-10 (X is 10 in
    the last place), mod 10 with weights 1, 3 for ISBN-13."""
    last10 = F.when(F.upper(F.substr(cleaned, F.lit(10), F.lit(1))) == "X", F.lit(10)).otherwise(
        _digit(cleaned, 10)
    )
    sum10 = sum(_digit(cleaned, i) * (11 - i) for i in range(1, 10)) + last10
    sum13 = sum(_digit(cleaned, i + 1) * (1 if i % 2 == 0 else 3) for i in range(13))
    return F.when(F.length(cleaned) == 13, sum13 % 10 == 0).otherwise(sum10 % 11 == 0)


def isbn_candidates(arr: Column) -> Column:
    """From an array of raw ISBN strings, the kept candidates in order, as
    ``array<struct<raw, cleaned>>``."""
    pairs = F.transform(arr, lambda x: F.struct(x.alias("raw"), clean_isbn(x).alias("cleaned")))
    return F.filter(pairs, lambda p: p["cleaned"].rlike(KEEP_RE))


def isbn_source_list(isbn_13: Column, isbn_10: Column) -> Column:
    """``isbn_13`` when present and non-empty, else ``isbn_10``."""
    return F.when(F.size(isbn_13) > 0, isbn_13).otherwise(isbn_10)


def split_isbn_list(col: Column) -> Column:
    """A comma-separated ISBN field as normalised ISBN-13 strings, in order: elements are
    trimmed of spaces and single quotes, cleaned, kept as in :func:`isbn_candidates` and
    converted."""
    parts = F.transform(F.split(col, ","), lambda x: clean_isbn(F.btrim(x, F.lit(" '"))))
    kept = F.filter(parts, lambda x: x.rlike(KEEP_RE))
    return F.transform(kept, to_isbn13)
