"""A lookup join that stays balanced when a few keys hold a large share of the rows.

In a shuffle join every row of one key goes to one task, so a key holding a third of all
rows makes one task do a third of the work. Here the hot keys are found first with Spark's
one-pass frequent-items sketch (``DataFrame.stat.freqItems``, Karp, Schenker and
Papadimitriou, TODS 2003), which returns at most about ``1 / share`` candidates and every
key holding at least ``share`` of the rows. Their lookup rows form a table of that proven
small size, which is broadcast to the hot rows wherever they are; only the other keys, none of
which holds ``share`` of the rows, are shuffled. Candidates that are not really hot are
harmless: they are joined on the broadcast side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """Candidate keys holding at least ``share`` of the rows (at most about ``1 / share``)."""
    row = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], share).first()
    return [k for k in (row[0] or []) if k is not None]


def hot_key_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner", share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``big`` joined to ``lookup`` on ``key`` (``inner`` or ``left``); ``lookup`` must hold at
    most one row per key. Rows of keys with at least ``share`` of ``big`` meet a broadcast of
    their lookup rows; the others take an ordinary join."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    hot_rows = big.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key, how)
    cold_rows = big.where(~is_hot | F.col(key).isNull()).join(lookup.where(~is_hot), key, how)
    return hot_rows.unionByName(cold_rows)
