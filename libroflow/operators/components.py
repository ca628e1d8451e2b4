"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). Each round is a grouped minimum and a join over the edge
list, so no node's neighbourhood is ever collected into one task; a hot node costs one
partial aggregate and a (skew-split) join. The joins are merge joins: tables that grow with the
graph are never broadcast, as Spark's driver would have to hold them. After convergence every component is a star around
its smallest node, which becomes the component label. Each round's edges are checkpointed
to the session's checkpoint folder, so the plan does not grow with the number of rounds and
a lost executor recomputes from the last round rather than from the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.session import ensure_checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node is linked to the smallest of the node's closed
    neighbourhood."""
    sym = _both_ways(edges)
    low = sym.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
    larger = sym.where(F.col("dst") > F.col("src"))
    return larger.join(low.hint("merge"), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    sym = _both_ways(edges)
    smaller = sym.where(F.col("dst") < F.col("src"))
    low = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    relinked = smaller.join(low.hint("merge"), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = low.select("src", F.col("m").alias("dst"))
    return relinked.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node that has an edge; ``component`` is the smallest
    node of its component. Node ids must be integral and non-null; self-loops and repeated
    edges are allowed."""
    ensure_checkpoint_root(edges.sparkSession)
    current = (
        edges.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )
    nodes = _both_ways(current).select(F.col("src").alias("node")).distinct()
    current = current.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        # The edge sets are distinct, so equal sizes and no new edge mean nothing changed.
        if nxt.count() == current.count() and nxt.exceptAll(current).isEmpty():
            break
        current = nxt
    star = _both_ways(current).groupBy("src").agg(F.min("dst").alias("m"))
    return (
        nodes.join(star.hint("merge"), nodes["node"] == star["src"], "left")
        .select("node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("component"))
    )
