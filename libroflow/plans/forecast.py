"""Forecasts of checkouts from earlier months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 12
WINDOWS = (12, 24, 36, 60, 120, 1200)  # months to average over; the last one means all


def forecast_checkouts(rows: DataFrame) -> DataFrame:
    """``work_id, year, month, forecast`` for each work of ``rows`` (``work_id, year, month, checkouts``) and each of the twelve
    months after the latest: the work's mean monthly demand over a window that ends there.

    Of the possible windows, the one that would have forecast the latest twelve months best, over all works, is used: a long one
    while demand is steady, a short one when it moves. With less than two years of rows it is the last year."""
    at = (F.col("year").cast("long") * YEAR + F.col("month") - 1).alias("at")
    # One row for each work and month first, so that a popular work is spread over its months.
    demand = rows.where("work_id is not null and year is not null and month is not null").groupBy("work_id", at).agg(F.sum("checkouts").cast("double").alias("n"))
    demand = demand.checkpoint()
    first, last = demand.agg(F.min("at"), F.max("at")).first()
    if last is None:
        return rows.select("work_id", "year", "month", F.lit(0.0).alias("forecast"))

    def mean(window: int, end: int) -> Column:
        """Mean monthly demand over the months up to ``end``, which may begin with the first of all."""
        months = min(window, end - first + 1)
        return F.sum(F.when(F.col("at").between(end - months + 1, end), F.col("n")).otherwise(0.0)) / months

    best = YEAR
    if last - first + 1 >= 2 * YEAR:
        known, recent = last - YEAR, F.col("at") > last - YEAR
        year = demand.groupBy("work_id").agg(
            F.min("at").alias("since"), F.sum(F.when(recent, F.col("n")).otherwise(0.0)).alias("sum"),
            F.sum(F.when(recent, F.col("n") * F.col("n")).otherwise(0.0)).alias("squares"), *[mean(w, known).alias(f"w{w}") for w in WINDOWS])
        errors = year.where(F.col("since") <= known).agg(*[
            F.sum(F.col("squares") - 2 * F.col(f"w{w}") * F.col("sum") + YEAR * F.col(f"w{w}") * F.col(f"w{w}")) for w in WINDOWS]).first()
        best = min(zip(errors, WINDOWS))[1] if errors[0] is not None else YEAR
    ahead = F.explode(F.sequence(F.lit(last + 1), F.lit(last + YEAR))).alias("at")
    return demand.groupBy("work_id").agg(mean(best, last).alias("forecast")).select("work_id", "forecast", ahead).select(
        "work_id", F.floor(F.col("at") / YEAR).cast("int").alias("year"), (F.pmod("at", F.lit(YEAR)) + 1).cast("int").alias("month"), "forecast")
