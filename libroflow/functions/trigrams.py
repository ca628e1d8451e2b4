"""Word-padded character trigrams, as used for fuzzy title search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words_of(col: Column) -> Column:
    """The runs of letters and digits in a text, lower-cased."""
    return F.regexp_extract_all(F.lower(col), F.lit(r"([\p{L}\p{N}]+)"), 1)


def trigram_set(col: Column) -> Column:
    """Distinct trigrams of a text: lower-case, words of letters and digits, each padded
    with two spaces before and one after, every 3-character substring."""
    padded = F.transform(words_of(col), lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(
            F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substr(p, i, F.lit(3))
        ),
    )
    return F.array_distinct(F.flatten(grams))
