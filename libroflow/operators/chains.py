"""Following chains of links to their ends, in logarithmically many rounds.

Each round replaces a row's target by that target's own target (pointer jumping), so a row has
gone one, two, four, eight links after as many rounds. Rows are joined by key, never collected,
and each round's rows are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.operators.joins import hot_key_join
from libroflow.session import ensure_checkpoint_root


def follow_chains(links: DataFrame) -> DataFrame:
    """``source, target, steps, loop`` for each row of ``links`` (``source``, unique, and ``target``):
    the first key on the way that is no source, and the links followed to it. A way that ends at
    a null target has a null target; one that runs into a circle has null ``target`` and ``steps``."""
    ensure_checkpoint_root(links.sparkSession)
    rows = links.select("source", "target", F.lit(1).cast("long").alias("steps")).checkpoint()
    total, reach = rows.count(), 1
    while True:
        onward = rows.select(F.col("source").alias("target"), F.col("target").alias("next"), F.col("steps").alias("more"))
        seen = hot_key_join(rows, onward, "target", "left").withColumn("open", F.col("more").isNotNull()).checkpoint()
        # Without a circle, no way is longer than the number of links.
        if reach >= total or seen.where("open").isEmpty():
            return seen.select(
                "source", F.when(~F.col("open"), F.col("target")).alias("target"),
                F.when(~F.col("open"), F.col("steps")).alias("steps"), F.col("open").alias("loop"))
        rows = seen.select(
            "source", F.when(F.col("open"), F.col("next")).otherwise(F.col("target")).alias("target"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
        reach *= 2
