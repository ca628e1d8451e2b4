"""Moving the catalogue to a new dump while every work and author keeps its id.

Ids that a key once had are never given to another, so links, loans and lists that were saved under the earlier
dump stay valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.operators.keys import next_ids
from libroflow.plans.catalogue import CatalogueJob

# What does not depend on ids is taken from the job over the same dump.
SHARED = ("records", "editions", "title_language_detect", "judged_editions")


def carry_ids(earlier: DataFrame, current: DataFrame, redirects: DataFrame) -> DataFrame:
    """``kind, source_key, id, status, current_id, first_line_no`` for every key of ``earlier`` (``kind, source_key, id``) and of
    ``current`` (``kind, source_key, first_line_no``).

    Keys of both are 'kept'; the others of ``current`` are 'new' and numbered on in the order of their lines. Keys that are gone
    are 'merged' if ``redirects`` (``source_key, target_key``) leads to a current key of the same kind, whose id is then their
    ``current_id``."""
    both = ["kind", "source_key"]
    kept = current.select(*both, "first_line_no").join(earlier.select(*both, "id"), both)
    parts = [kept.withColumn("status", F.lit("kept"))]
    new = current.select(*both, "first_line_no").join(earlier, both, "left_anti")
    for kind in ("work", "author"):
        numbered = next_ids(earlier.where(F.col("kind") == kind), "id", new.where(F.col("kind") == kind), "first_line_no", "id")
        parts.append(numbered.withColumn("status", F.lit("new")))
    live = reduce(DataFrame.unionByName, parts).withColumn("current_id", F.col("id"))

    targets = live.select("kind", F.col("source_key").alias("target_key"), F.col("id").alias("current_id"))
    moved = redirects.where(F.col("target_key").isNotNull()).select("source_key", "target_key")
    gone = earlier.select(*both, "id").join(current, both, "left_anti").join(moved, "source_key", "left").join(targets, ["kind", "target_key"], "left")
    status = F.when(F.col("current_id").isNotNull(), "merged").otherwise("gone")
    return live.unionByName(gone.drop("target_key").withColumn("status", status).withColumn("first_line_no", F.lit(None).cast("long")))


def under_ids(cat: CatalogueJob, ids: DataFrame, root: str) -> CatalogueJob:
    """The job of ``cat`` with the work and author ids of :func:`carry_ids`; its stages are written under ``root``."""
    job = CatalogueJob(*cat.inputs(), as_of=cat.as_of, seed=cat.seed, dump_pattern=cat.dump_pattern).with_stages(root)
    for name in SHARED:
        job.use(name, getattr(cat, name))
    live = ids.where(F.col("first_line_no").isNotNull())
    job.use("key_ids", live.select("kind", "source_key", "id", "first_line_no"))
    return job
