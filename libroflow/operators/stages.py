"""Materialised stages: shared intermediates written once, reused while inputs are unchanged.

A stage is a Parquet folder ``{root}/{name}/data-{attempt}`` plus an empty marker
``{root}/{name}/_stage-{attempt}``, where ``root`` names the fingerprint of the inputs,
parameters and library version it was built from. The marker is created after the data is
committed, so a stage interrupted part way is rebuilt (in a new attempt folder) on the next
run, and a stage built from other inputs or parameters is never reused.
Writing a stage also cuts the lineage, which keeps plans small and lets lost executors
recompute from the stage instead of from raw dumps.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` for ``path`` under the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _statuses(spark: SparkSession, files: Iterable[str]) -> list[list]:
    """(path, size, modification time) of every file, listing each parent folder once: a
    table of many thousand files costs one listing per folder, not one call per file."""
    by_parent: dict[str, set[str]] = {}
    for f in files:
        by_parent.setdefault(f.rsplit("/", 1)[0], set()).add(f)
    out = []
    for parent, wanted in sorted(by_parent.items()):
        fs, p = hadoop_path(spark, parent)
        # Listed paths and input paths may spell the scheme differently (file:/ and
        # file:///), so files are matched by name within their folder.
        seen = {st.getPath().getName(): (int(st.getLen()), int(st.getModificationTime())) for st in fs.listStatus(p)}
        out += [[f, *seen[hadoop_path(spark, f)[1].getName()]] for f in sorted(wanted)]
    return out


def fingerprint(spark: SparkSession, inputs: Iterable[DataFrame | None], params: dict) -> str:
    """Hash of every input file (path, size, modification time), the parameters and the
    library version."""
    files = []
    for df in inputs:
        if df is not None:
            files.extend(df.inputFiles())
    # The library version is part of the fingerprint: stages written by other code are rebuilt.
    from libroflow import __version__

    blob = json.dumps(
        {"files": _statuses(spark, files), "params": params, "version": __version__}, sort_keys=True, default=str
    )
    return hashlib.sha256(blob.encode("utf-8")).hexdigest()[:32]


class StageStore:
    """Stages under ``root`` for one fingerprint."""

    def __init__(self, spark: SparkSession, root: str, fp: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fp = fp

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _done_attempt(self, name: str) -> str | None:
        """The attempt whose marker exists, if any: ``{path}/_stage-{attempt}``."""
        fs, p = hadoop_path(self.spark, f"{self.path(name)}/_stage-*")
        found = fs.globStatus(p)
        if not found:
            return None
        return sorted(st.getPath().getName() for st in found)[0][len("_stage-"):]

    def is_done(self, name: str) -> bool:
        return self._done_attempt(name) is not None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name)}/data-{self._done_attempt(name)}")

    def get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's data, building and writing it first unless a finished copy with the
        same fingerprint exists.

        Every attempt writes to a new folder and nothing is overwritten or deleted; the marker
        naming the attempt is created only after its data is committed, so an interrupted
        attempt is never read and the next run starts a fresh one."""
        if not self.is_done(name):
            attempt = uuid.uuid4().hex
            build().write.mode("errorifexists").parquet(f"{self.path(name)}/data-{attempt}")
            fs, marker = hadoop_path(self.spark, f"{self.path(name)}/_stage-{attempt}")
            fs.create(marker, False).close()
        return self.read(name)
