"""Deleting rows together with all that depends on them, along the foreign keys.

Most foreign keys cascade: a work goes with its publisher, a rating with its work. Some block: a work with copies
stays, and so does whatever would take it along. What depends on a row is counted from the leaves up: each table
is grouped by the key of its parent and meets one row for each parent, so a publisher with a third of all works
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libroflow.plans.integrity import BLOCKING, FOREIGN_KEYS, PRIMARY_KEYS


def dependents(tables: dict[str, DataFrame], root: str, blocking: Collection[str] = BLOCKING) -> DataFrame:
    """For each row of ``root``, its columns and, as ``n_{table}``, how many rows of every table below it would go with it; for tables
    in ``blocking``, how many stand in the way."""
    rows = tables[root]
    for child, column, parent, key in FOREIGN_KEYS:
        if parent != root:
            continue
        below = tables[child] if child in blocking else dependents(tables, child, blocking)
        counts = [c for c in below.columns if c not in tables[child].columns]
        sums = below.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key)).agg(
            F.count("*").alias(f"n_{child}"), *[F.sum(c).alias(c) for c in counts])
        rows = rows.join(sums, key, "left").fillna(0, [f"n_{child}", *counts])
    return rows


def blockers(judged: DataFrame, blocking: Collection[str] = BLOCKING) -> Column:
    """The number of rows that stand in the way, for rows of :func:`dependents`."""
    return sum((F.col(c) for c in judged.columns if c[2:] in blocking), F.lit(0)).cast("long")


def delete(tables: dict[str, DataFrame], root: str, doomed: DataFrame, blocking: Collection[str] = BLOCKING) -> dict[str, DataFrame]:
    """The tables that change, without the rows of ``root`` in ``doomed`` (its key column) and all that depends on them.
    Nothing in ``doomed`` may be blocked."""
    left = {root: tables[root].join(doomed, doomed.columns, "left_anti").select(tables[root].columns)}

    def follow(table: str, gone: DataFrame) -> None:
        for child, column, parent, key in FOREIGN_KEYS:
            if parent == table and child not in blocking:
                rows, named = left.get(child, tables[child]), gone.select(F.col(key).alias(column))
                if any(p == child for _, _, p, _ in FOREIGN_KEYS):
                    follow(child, rows.join(named, column, "left_semi").select(*PRIMARY_KEYS[child]))
                left[child] = rows.join(named, column, "left_anti").select(rows.columns)

    follow(root, doomed)
    return left
