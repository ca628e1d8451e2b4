"""A warehouse copy of the library tables that is kept up to date by moving changed rows only.

The warehouse remembers what it last copied: a table that comes from the same files by the same steps is not even
read. Of the others, rows count as changed when their key or ``modified_at`` is new (or any column, in tables
without that date). Rows that the library no longer has are deleted. After a full rebuild of the library
everything is copied anew, since its ids may name other things.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libroflow.operators.keyed_tables import DELETED, KeyedTables
from libroflow.operators.stages import fingerprint
from libroflow.plans.integrity import PRIMARY_KEYS
from libroflow.session import ensure_checkpoint_root

STATE = "sync_state"


def open_warehouse(spark: SparkSession, folder: str) -> KeyedTables:
    """The warehouse in ``folder``, which may be empty."""
    return KeyedTables(spark, folder, {**PRIMARY_KEYS, STATE: ("table_name",)})


def _lacks(rows: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """The ``rows`` for which ``other`` has no row with the same ``columns``, nulls being equal."""
    theirs = other.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return rows.join(theirs, same, "left_anti")


def sync(spark: SparkSession, tables: dict[str, DataFrame], folder: str, build: str = "") -> DataFrame:
    """Bring the warehouse in ``folder`` up to date with ``tables``, all at once, and return per table
    ``table_name, n_inserted`` (their key is new), ``n_updated, n_deleted`` and ``n_rows`` (in the warehouse now).

    ``build`` names the library's build; when it differs from the last run's, nothing of the warehouse is kept. A run that
    stops changes nothing, and the next one finds the same changes again."""
    ensure_checkpoint_root(spark)
    house = open_warehouse(spark, folder)
    known = house.read(STATE)
    last = {r["table_name"]: r for r in known.collect()} if known is not None else {}  # a row for each table
    fresh = any(r["build"] != build for r in last.values())
    changes, counts = {}, []
    for name, source in tables.items():
        # Rows that come from no file have no lasting name.
        origin = fingerprint(spark, [source], {"plan": source.semanticHash()}) if source.inputFiles() else uuid.uuid4().hex
        before = None if fresh or name not in last else last[name]
        if before and before["origin"] == origin:
            counts.append((name, 0, 0, 0, before["n_rows"], build, origin))
            continue
        keys = list(PRIMARY_KEYS[name])
        current = house.read(name) if before else None
        if current is None:
            changes[name] = source
            inserted, updated, deleted, held = source.count(), 0, 0, 0
        else:
            told_by = [*keys, "modified_at"] if "modified_at" in source.columns else source.columns
            moved = _lacks(source, current, told_by).withColumn(DELETED, F.lit(False))
            gone = current.select(source.columns).join(source.select(keys), keys, "left_anti").withColumn(DELETED, F.lit(True))
            changes[name] = moved.unionByName(gone).checkpoint()
            kept, held = changes[name].where(~F.col(DELETED)), before["n_rows"]
            n, updated, deleted = kept.count(), kept.join(current.select(keys), keys, "left_semi").count(), changes[name].where(DELETED).count()
            inserted = n - updated
        counts.append((name, inserted, updated, deleted, held + inserted - deleted, build, origin))
    done = spark.createDataFrame(counts, "table_name string, n_inserted long, n_updated long, n_deleted long, n_rows long, build string, origin string")
    house.append({**changes, STATE: done.select("table_name", "n_rows", "build", "origin")}, whole=fresh)
    return done.drop("build", "origin")
