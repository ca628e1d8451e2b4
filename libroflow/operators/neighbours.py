"""The rows most similar to each row, by an inverted-file index over their vectors.

Centres fitted to a sample cut the space into cells, and every row is compared exactly with those in the cells
nearest to it. (J. Sivic and A. Zisserman, "Video Google", ICCV 2003.) A neighbour just beyond them is missed,
so the result is approximate; the similarities are not. Rows with equal vectors share one entry of the index,
which lists as many of them as a result can hold: a vector that a third of all rows have costs no more
than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libroflow.operators.joins import hot_key_join
from libroflow.session import ensure_checkpoint_root

MAX_CELLS = 4096
PROBES = 12  # cells that are searched for each row, or more until they hold enough
SAMPLE_PER_CELL = 64  # entries that the centres are fitted to
LARGEST_BLOCK = 20_000  # entries compared at once; larger cells are searched in several tasks

ROUTES = "own array<struct<cell: int, asked: int, given: int>>, probed array<struct<cell: int, asked: int, given: int>>"
FOUND = "entry long, similarity double, members array<long>"


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def fitted_centres(entries: DataFrame, n: int, cells: int, seed: int) -> np.ndarray:
    """``cells`` centres at most, in a row each, for the ``n`` ``entries`` (``v``)."""
    sample = entries if n <= SAMPLE_PER_CELL * cells else entries.sample(SAMPLE_PER_CELL * cells / n, seed)
    means = KMeans(k=cells, seed=seed, maxIter=5, initMode="random", distanceMeasure="cosine")
    return np.array(means.fit(sample.select(array_to_vector("v").alias("features"))).clusterCenters())


def nearest_cells(v: np.ndarray, centres: np.ndarray, held: np.ndarray, probes: int, need: int) -> list[np.ndarray]:
    """For each vector, the ``probes`` nearest cells, and more if these hold fewer than ``need`` rows."""
    closeness = v @ centres.T
    probes = min(probes, len(centres))
    near = np.argpartition(-closeness, probes - 1, axis=1)[:, :probes]
    out = list(near)
    for row in np.flatnonzero(held[near].sum(axis=1) < need):
        order = np.argsort(-closeness[row])
        out[row] = order[:max(probes, np.searchsorted(np.cumsum(held[order]), need) + 1)]
    return out


def most_similar(vectors: DataFrame, k: int, probes: int = PROBES, seed: int = 42) -> DataFrame:
    """``id, rank, similar_id, similarity`` for every row of ``vectors`` (``id``, unique, and ``v``, of length 1): its ``k``
    nearest other rows by cosine, equal ones by the smaller id; all others if there are fewer."""
    ensure_checkpoint_root(vectors.sparkSession)
    text = F.array_join(F.transform("v", lambda x: x.cast("string")), ",")
    rows = vectors.where("id is not null and v is not null").select("id", "v", F.md5(text).alias("key")).checkpoint()
    first = rows.withColumn("row", F.row_number().over(Window.partitionBy("key").orderBy("id"))).where(F.col("row") <= k + 1)
    entries = first.groupBy("key").agg(F.first("v").alias("v"), F.array_sort(F.collect_list("id")).alias("members"))
    entries = entries.withColumn("entry", F.get("members", F.lit(0))).checkpoint()
    n = entries.count()
    if not n:
        return rows.select("id", F.lit(1).alias("rank"), F.col("id").alias("similar_id"), F.lit(0.0).alias("similarity"))
    centres = fitted_centres(entries, n, max(2, min(MAX_CELLS, math.ceil(math.sqrt(n)))), seed)

    def nearest_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((_matrix(batch) @ centres.T).argmax(axis=1), pa.int32())

    placed = entries.withColumn("cell", F.arrow_udf(nearest_one, "int")("v")).checkpoint()
    sizes, held = np.zeros(len(centres), np.int64), np.zeros(len(centres), np.int64)
    for r in placed.groupBy("cell").agg(F.count("*").alias("entries"), F.sum(F.size("members")).alias("rows")).collect():
        sizes[r["cell"]], held[r["cell"]] = r["entries"], r["rows"]
    # How many blocks of entries a cell has, and of those that ask for it.
    given, asked = -(-sizes // LARGEST_BLOCK), -(-sizes * probes // LARGEST_BLOCK)

    def route(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """Where each entry is sent to be found, and where to search."""
        for v, entry, cell in batches:
            own, probed = [], []
            near = nearest_cells(_matrix(v), centres, held, probes, k + 1)
            for e, c, cells in zip(entry.to_pylist(), cell.to_pylist(), near, strict=True):
                own.append([{"cell": c, "asked": i, "given": e % int(given[c])} for i in range(asked[c])])
                probed.append([{"cell": int(p), "asked": e % int(asked[p]), "given": i} for p in cells for i in range(given[p])])
            kind = pa.list_(pa.struct([("cell", pa.int32()), ("asked", pa.int32()), ("given", pa.int32())]))
            yield pa.StructArray.from_arrays([pa.array(own, kind), pa.array(probed, kind)], names=["own", "probed"])

    def solve(asking: pa.Table, near: pa.Table) -> pa.Table:
        if not near.num_rows or not asking.num_rows:
            return pa.table({"entry": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64()), "members": pa.array([], pa.list_(pa.int64()))})
        near = near.sort_by("other")
        candidates, ids, top = _matrix(near["at"]), asking["entry"].to_numpy(), min(k + 1, near.num_rows)
        entry, place, similarity = [], [], []
        for at in range(0, len(ids), 1000):
            closeness = _matrix(asking["v"].slice(at, 1000)) @ candidates.T
            best = np.argpartition(-closeness, top - 1, axis=1)[:, :top]
            entry.append(np.repeat(ids[at:at + 1000], top))
            place.append(best.ravel())
            similarity.append(np.take_along_axis(closeness, best, axis=1).ravel())
        members = near["members"].combine_chunks().take(pa.array(np.concatenate(place))).cast(pa.list_(pa.int64()))
        return pa.table({"entry": np.concatenate(entry), "similarity": np.clip(np.concatenate(similarity), -1, 1), "members": members})

    routed = placed.withColumn("to", F.arrow_udf(route, ROUTES)("v", "entry", "cell")).checkpoint()
    by = ["cell", "asked", "given"]
    asking = routed.select("entry", "v", F.inline("to.probed")).groupBy(*by)
    given_rows = routed.select(F.col("entry").alias("other"), F.col("v").alias("at"), F.col("members").alias("members"), F.inline("to.own"))
    found = asking.cogroup(given_rows.groupBy(*by)).applyInArrow(solve, FOUND)
    best = Window.partitionBy("entry").orderBy(F.desc("similarity"), F.get("members", F.lit(0)))
    found = found.withColumn("row", F.row_number().over(best)).where(F.col("row") <= k + 1)
    each = F.transform("members", lambda m: F.struct((-F.col("similarity")).alias("far"), m.alias("id")))
    lists = found.groupBy("entry").agg(F.slice(F.array_sort(F.flatten(F.collect_list(each))), 1, k + 1).alias("near"))
    lookup = entries.select("key", "entry").join(lists, "entry").select("key", "near")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return hot_key_join(rows.select("id", "key"), lookup, "key").select("id", F.posexplode(others)).select(
        "id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("similar_id"), (-F.col("col.far")).alias("similarity"))
