"""Intermediate tables in the folder that the cluster shares, and joins with them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.llm.columns import free_name
from libroflow.session import ensure_checkpoint_root

MOST = 0.002  # of all rows, for one key in one task


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once and read back: its plan ends there, and no lost executor makes it run again."""
    path = f"{ensure_checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balanced_join(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, most: float = MOST) -> DataFrame:
    """``rows`` joined to ``groups`` on ``keys``. ``groups`` is a saved table with one row for each key, and its column ``size``
    says how many of ``rows`` have that key.

    The rows of a key with more than the share ``most`` of them all are dealt to several tasks. There are at most
    ``1 / most`` such keys, so their list is broadcast; ``groups`` itself, which grows with ``rows``, never is."""
    parts, part = free_name(rows), free_name(rows)
    limit = max(1.0, most * (groups.agg(F.sum(size)).first()[0] or 0))
    dealt = groups.withColumn(parts, F.ceil(F.col(size) / limit).cast("int"))
    large = F.broadcast(dealt.where(F.col(parts) > 1).select(*keys, parts))
    own = F.pmod(F.xxhash64(*rows.columns), F.coalesce(parts, F.lit(1))).cast("int")
    left = rows.join(large, keys, "left").withColumn(part, own).drop(parts)
    right = dealt.withColumn(part, F.explode(F.sequence(F.lit(0), F.col(parts) - 1))).drop(parts)
    return left.join(right.hint("merge"), [*keys, part]).drop(part)
