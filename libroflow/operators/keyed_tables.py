"""Tables with keys that are kept up to date by writing changed rows only.

Every run adds a folder with the rows that it changed; a row replaces an earlier one with the same key, and a
deleted row is a row that says so. As in a log-structured merge tree (O'Neil et al., 1996), a run is merged
with the runs before it while these are of about its size. So a table is read from few folders, however many
runs there were, and a small run mostly writes little. Nothing is overwritten or deleted: readers use
committed folders only, and a run that stopped leaves one that nobody reads. Folders that a merge
replaced stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libroflow.operators.stages import hadoop_path

DELETED = "_deleted"
SIZE_RATIO = 2  # a run is merged with an earlier one up to so many times its size


class Run(NamedTuple):
    """A folder that holds the changes of the runs ``first`` to ``last``."""

    first: int
    last: int
    path: str


class KeyedTables:
    """A set of tables under ``root`` that change together. ``keys`` has the key columns of each. Of the rows with one key,
    the newest counts: the greatest by the columns ``order``, if given, else the one of the last run."""

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, Sequence[str]], order: Sequence[str] = ()):
        self.spark, self.root, self.keys, self.order = spark, root.rstrip("/"), keys, order

    def _folders(self) -> list[Run]:
        fs, root = hadoop_path(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return [Run(*map(int, n.split("-")[1:3]), f"{self.root}/{n}") for n in names if n.startswith("runs-")]

    def _exists(self, path: str) -> bool:
        fs, p = hadoop_path(self.spark, path)
        return fs.exists(p)

    def runs(self) -> list[Run]:
        """The fewest committed folders that together hold every run, newest first."""
        left, out = sorted((r for r in self._folders() if self._exists(f"{r.path}/_SUCCESS")), key=lambda r: (-r.last, r.first)), []
        for run in left:
            if not out or run.last < out[-1].first:
                out.append(run)
        return out

    def _merged(self, name: str, runs: Sequence[Run]) -> DataFrame | None:
        """The newest row of each key in ``runs``, deleted ones included; None if no run has the table."""
        parts = [self.spark.read.parquet(f"{r.path}/{name}").withColumn("_run", F.lit(r.last)) for r in runs if self._exists(f"{r.path}/{name}")]
        if len(parts) < 2:
            return parts[0].drop("_run") if parts else None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        columns, keys = parts[0].drop("_run").columns, self.keys[name]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), F.struct(*self.order, "_run")).alias("_row"))
        return newest.select(*[c if c in keys else F.col("_row")[c].alias(c) for c in columns])

    def read(self, name: str) -> DataFrame | None:
        """The rows of a table as of the last committed run; None if it was never written."""
        rows = self._merged(name, self.runs())
        return None if rows is None else rows.where(~F.col(DELETED)).drop(DELETED)

    def _write(self, tables: Mapping[str, DataFrame], first: int, last: int) -> Run:
        run = Run(first, last, f"{self.root}/runs-{first}-{last}-{uuid.uuid4().hex}")
        for name, rows in tables.items():
            rows.write.parquet(f"{run.path}/{name}")
        fs, marker = hadoop_path(self.spark, f"{run.path}/_SUCCESS")
        fs.create(marker, False).close()
        return run

    def append(self, changes: Mapping[str, DataFrame], whole: bool = False) -> Run:
        """Add a run with the changed rows of some tables, at most one a key; where the column ``_deleted`` is true, the row goes.
        With ``whole``, nothing from before counts any more. All tables change at once, when the last is written."""
        number = max((r.last for r in self._folders()), default=0) + 1
        marked = {n: rows if DELETED in rows.columns else rows.withColumn(DELETED, F.lit(False)) for n, rows in changes.items()}
        run = self._write(marked, 1 if whole else number, number)
        self._merge()
        return run

    def _size(self, run: Run) -> int:
        fs, p = hadoop_path(self.spark, run.path)
        return fs.getContentSummary(p).getLength()

    def _merge(self) -> None:
        runs = self.runs()
        chosen, size = runs[:1], self._size(runs[0])
        for run in runs[1:]:
            if (more := self._size(run)) > SIZE_RATIO * size:
                break
            chosen.append(run)
            size += more
        if len(chosen) > 1:
            merged = {name: rows for name in self.keys if (rows := self._merged(name, chosen)) is not None}
            if chosen[-1] == runs[-1] and not self.order:  # no earlier row is left to hide
                merged = {name: rows.where(~F.col(DELETED)) for name, rows in merged.items()}
            self._write(merged, chosen[-1].first, chosen[0].last)
