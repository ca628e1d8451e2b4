"""Ratings and reading-log dumps: ragged tab-separated lines.

A line is ``work ⇥ edition ⇥ value ⇥ date`` or ``work ⇥ value ⇥ date``; any other field
count is unusable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING = "rating"
READING_LOG = "reading_log"


def parse_activity_lines(lines: DataFrame, source: str) -> DataFrame:
    """``source, line_no, n_fields, work_key, edition_key, value, date_text, date``."""
    # A generated row is not taken apart again: filters on the fields read the parts, instead of each splitting the line.
    lines = lines.select("line_no", F.explode_outer(F.array(F.split(F.col("line"), "\t"))).alias("__parts"))
    parts = F.col("__parts")
    n = F.size(parts)
    four = n == 4
    three = n == 3

    def pick(four_pos: int | None, three_pos: int | None):
        c = F.lit(None).cast("string")
        if three_pos is not None:
            c = F.when(three, F.get(parts, three_pos)).otherwise(c)
        if four_pos is not None:
            c = F.when(four, F.get(parts, four_pos)).otherwise(c)
        return c

    edition = pick(1, None)
    date_text = pick(3, 2)
    real_date = F.when(
        date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date")
    )
    return lines.select(
        F.lit(source).alias("source"),
        "line_no",
        n.cast("int").alias("n_fields"),
        pick(0, 0).alias("work_key"),
        F.when(edition != "", edition).alias("edition_key"),
        pick(2, 1).alias("value"),
        date_text.alias("date_text"),
        real_date.alias("date"),
    )
