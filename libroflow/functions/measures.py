"""Free-form dates, weights, page counts and record timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from libroflow.functions.hashing import uniform_int

# A run of exactly four digits not touching another letter or digit.
_YEAR_RE = r"(?<![\p{L}\p{N}])(\d{4})(?![\p{L}\p{N}])"

# Factors to kilograms, chosen by the first case-sensitive substring that matches, in order.
# An ounce is 1/35.274 kg and a pound 1/2.205 kg; anything else is taken as kilograms.
WEIGHT_FACTORS = [
    (["k"], 1.0),
    (["g"], 1.0 / 1000.0),
    (["z", "ounc"], 1.0 / 35.274),
    (["lb", "pound"], 1.0 / 2.205),
]


def extract_year(col: Column, max_year: int) -> Column:
    """First standalone four-digit number not after ``max_year``; null when there is none."""
    years = F.transform(F.regexp_extract_all(col, F.lit(_YEAR_RE), 1), lambda y: y.cast("int"))
    return F.get(F.filter(years, lambda y: y <= max_year), 0)


def parse_weight_kg(col: Column) -> Column:
    """First number times the unit factor, rounded half up to 2 decimals; null when there
    is no number or the result is zero."""
    number = F.regexp_extract(col, r"(\d+(\.\d+)?)", 1)
    value = F.when(number != "", number.cast("double"))
    factor = F.lit(1.0)
    for needles, f in reversed(WEIGHT_FACTORS):
        cond = None
        for n in needles:
            c = col.contains(n)
            cond = c if cond is None else (cond | c)
        factor = F.when(cond, F.lit(f)).otherwise(factor)
    kg = F.round(value * factor, 2)
    return F.when(kg != 0, kg)


def weight_from_pages(pages: Column, offset: float = 0.0) -> Column:
    """``round(pages * 0.0025, 2) + offset`` computed in decimal so ties round half up."""
    exact = pages.cast("decimal(12,0)") * F.lit(0.0025).cast("decimal(6,4)")
    return F.round(exact, 2).cast("double") + F.lit(float(offset))


def parse_pages(col: Column) -> Column:
    """Absolute value of an integer or signed digit string; null otherwise."""
    return F.when(col.rlike(r"^[+-]?\d+$"), F.abs(col.try_cast("decimal(38,0)")).try_cast("int"))


def impute_pages(pages: Column, seed: int, key: Column) -> Column:
    """An even page count from 128 to 512 when ``pages`` is null."""
    return F.coalesce(pages, (uniform_int(seed, "pages", 64, 256, key) * 2).cast("int"))


def impute_year(year: Column, seed: int, key: Column) -> Column:
    """A release year from 1900 to 2022 when ``year`` is null."""
    return F.coalesce(year, uniform_int(seed, "release_year", 1900, 2022, key).cast("int"))


def record_timestamp(created: Column, modified: Column, as_of: str) -> Column:
    """``created``, else ``modified``, else ``as_of``, as a timestamp without zone."""
    return F.coalesce(
        created.try_cast("timestamp_ntz"),
        modified.try_cast("timestamp_ntz"),
        F.lit(as_of).cast("timestamp_ntz"),
    )
