"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters.

* Distinct counts use Spark's theta sketches, which are exact for small groups.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``), which return
  values that occur in the data.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch keeps 2**14 values: exact up to that many, within about 2% beyond.
THETA_LOG_SIZE = 14


def approx_distinct_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, distinct_count``: the estimated number of distinct values per group."""
    sketch = F.theta_sketch_agg(value, THETA_LOG_SIZE)
    return df.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("long").alias("distinct_count"))


def approx_quantiles_by(df: DataFrame, group: str, value: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``group, n_rows, q0, q1, ...``: values whose rank is within ``n / accuracy`` of each
    exact rank."""
    qs = F.percentile_approx(F.col(value), probs, accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("__q"))
    return out.select(group, "n_rows", *[F.get(F.col("__q"), i).alias(f"q{i}") for i in range(len(probs))])


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """``key, est_count`` for every key with at least ``share`` of the non-null keys, in one pass. The
    sketch tracks many times more keys than can hold such a share, so that counts are close."""
    tracked = max(20_000, math.ceil(200 / share))
    top = F.expr(f"approx_top_k({key}, {math.ceil(2 / share)}, {tracked})")
    found = df.where(F.col(key).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= F.lit(share) * F.col("total"))
        .select(F.col("item").alias(key), F.col("count").alias("est_count"))
    )
