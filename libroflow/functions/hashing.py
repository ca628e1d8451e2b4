"""Seeded, partition-independent pseudo-random draws.

``rand(seed)`` depends on how rows are split into partitions, so reruns after a repartition
or an executor loss would differ. Instead every draw is a hash of (seed, salt, key): the first
8 hex digits of an MD5 digest, read as an integer and divided by 2**32. The same value can be
computed in any SQL engine that has ``md5``, which keeps seeded columns testable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A draw in [0, 1) determined by ``seed``, ``salt`` and the key columns."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def uniform_int(seed: int, salt: str, lo: Column | int, hi: Column | int, *keys: Column) -> Column:
    """An integer in [lo, hi] (both inclusive) drawn by :func:`uniform`."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + 1).cast("double")
    return (lo_c + F.floor(uniform(seed, salt, *keys) * span)).cast("long")


def uniform_sql(seed: int, salt: str, key_sql: str) -> str:
    """DuckDB text of :func:`uniform` for one key expression, for reference queries."""
    return (
        f"(('0x' || substr(md5('{seed}:{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        f" / {_TWO_POW_32})"
    )
