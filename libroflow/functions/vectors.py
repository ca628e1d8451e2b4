"""Dense vector arithmetic on ``array<float|double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def unit(a: Column) -> Column:
    """``a / |a|`` in double precision; null for a zero vector."""
    n = norm(a)
    return F.when(n > 0, F.transform(a, lambda v: v.cast("double") / n))


def add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def mean_of(vectors: Column) -> Column:
    """Element-wise mean of an ``array<array<double>>`` with at least one element."""
    first = F.get(vectors, 0)
    zero = F.transform(first, lambda _: F.lit(0.0))
    total = F.aggregate(vectors, zero, add)
    n = F.size(vectors).cast("double")
    return F.transform(total, lambda v: v / n)


def cosine(a: Column, b: Column) -> Column:
    """Dot product over the product of norms; null when either norm is zero."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))
