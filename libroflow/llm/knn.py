"""Exact search for the vectors with the largest inner products, as a Voronoi join.

With one more component that makes all candidates equally long, the largest inner product becomes the
smallest distance, so the triangle inequality holds. A sample of vectors serves as pivots, and every
vector belongs to the cell of its nearest pivot. A short summary of each cell (how many candidates it holds,
how far from the pivot they lie, and the distance within which it has enough of them) bounds how far from a query
its matches can be. A query is sent only to the cells that can hold a vector within that bound, and
of a cell only the candidates at a distance from the pivot that some query can need are sent, once each,
whatever the number of queries. Large cells are searched in parts. (After Lu et al., "Efficient Processing of
k Nearest Neighbor Joins using MapReduce", 2012.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result
from libroflow.session import ensure_checkpoint_root

PIVOTS = 128
PART = 100_000  # candidates of a cell held at once
SCORES = 1 << 22  # and scores
SLACK = 1e-6  # of the longest vector, for rounding in the bounds; results are exact
FOUND = "query_id long, id long, score long"


def scaled_integers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that is null or holds a null or
    non-finite component."""
    x = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(x, lambda c: F.floor(c * scale)))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)  # no sum is rounded
    return a @ b.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by the smaller id."""
    if len(scores) > k:
        at_least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= at_least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def placed(data: DataFrame, pivot_rows: list, longest: float, k: int) -> DataFrame:
    """``data`` (``id, v, is_query``) with the ``cell`` of each row as a candidate and its ``distance`` to the pivot. Queries
    also get their distance to each pivot (``to_pivot``), to the border between each cell and the one they are in
    (``to_border``), and to their ``k``-th nearest pivot (``within``)."""
    pivots = np.array([r["v"] for r in pivot_rows], np.int64).reshape(len(pivot_rows), -1)
    pivot_ids = np.array([r["id"] for r in pivot_rows], np.int64)

    def extra(square: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest - square, 0))

    lift = extra((pivots.astype(np.float64) ** 2).sum(axis=1))

    def distances(v: np.ndarray, square: np.ndarray, height: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((square + height**2)[:, None] + longest - 2 * (products(v, pivots) + height[:, None] * lift), 0))

    between = distances(pivots, longest - lift**2, lift)

    def measure(rows: list[dict]) -> list[list]:
        v = np.array([r["v"] for r in rows], np.int64).reshape(len(rows), -1)
        square = (v.astype(np.float64) ** 2).sum(axis=1)
        as_candidate = distances(v, square, extra(square))
        cell = as_candidate.argmin(axis=1)
        to_pivot, to_border, within = ([None] * len(rows) for _ in range(3))
        asked = np.flatnonzero([r["is_query"] for r in rows])
        from_query = distances(v[asked], square[asked], np.zeros(len(asked)))
        for i, d in zip(asked.tolist(), from_query, strict=True):
            own = d.argmin()
            apart = between[own]
            border = np.divide(d**2 - d[own] ** 2, 2 * apart, out=np.zeros(len(d)), where=apart > 0)
            others = np.sort(d[pivot_ids != rows[i]["id"]])
            to_pivot[i], to_border[i] = d.tolist(), border.tolist()
            within[i] = float(others[k - 1]) if len(others) >= k else float("inf")
        return [cell, as_candidate[np.arange(len(v)), cell], to_pivot, to_border, within]

    run = column_function(measure, "cell int, distance double, to_pivot array<double>, to_border array<double>, within double")
    named, name = with_result(data.withColumn("row", F.struct("id", "v", "is_query")), run, "row")
    return named.select("id", "v", "is_query", f"{name}.*")


def summaries(rows: DataFrame, k: int, part: int) -> DataFrame:
    """One row for each cell with candidates: the ``nearest`` and ``farthest`` distance to the pivot, the distance ``enough``
    within which it has ``k`` candidates besides any query, and its parts, numbered through all cells."""
    order = Window.partitionBy("cell").orderBy("distance")
    first = rows.select("cell", "distance").withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    enough = first.where(F.col("n") == k + 1).select("cell", F.col("distance").alias("enough"))
    size = rows.groupBy("cell").agg(F.count("*").alias("n"), F.min("distance").alias("nearest"), F.max("distance").alias("farthest"))
    cells = size.join(enough, "cell", "left").withColumn("parts", F.ceil(F.col("n") / part).cast("int"))
    # At most PIVOTS rows.
    before = F.sum("parts").over(Window.orderBy("cell")) - F.col("parts")
    return cells.select("cell", "nearest", "farthest", F.coalesce("enough", F.lit(float("inf"))).alias("enough"), "parts", before.cast("int").alias("first_part"))


def needed_cells(rows: DataFrame, cells: DataFrame, n_pivots: int, slack: float) -> DataFrame:
    """``id, v`` of each query with every cell that can hold one of its matches, and the distances to the
    pivot between which they lie (``low``, ``high``)."""
    enough = {r["cell"]: r["enough"] for r in cells.select("cell", "enough").collect()}
    limits = F.array(*[F.lit(enough.get(i, float("inf"))) for i in range(n_pivots)])
    bound = F.least("within", F.array_min(F.zip_with("to_pivot", limits, lambda d, e: d + e))) + slack
    at = F.posexplode(F.arrays_zip("to_pivot", "to_border")).alias("cell", "at")
    pairs = rows.where("is_query").select("id", "v", bound.alias("bound"), at).where("at.to_border <= bound")
    pairs = pairs.select("id", "v", "cell", (F.col("at.to_pivot") - F.col("bound")).alias("low"), (F.col("at.to_pivot") + F.col("bound")).alias("high"))
    return pairs.join(F.broadcast(cells), "cell").where("low <= farthest and high >= nearest")


def search(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best matches of each query within each part. A part's candidates come first, by distance."""
    part, given, held = None, [], None
    for batch in batches:
        parts, asked = batch["part"].to_numpy(), batch["low"].is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (asked[1:] != asked[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(parts)], strict=True):
            if a == b:
                continue
            rows = batch.slice(a, b - a)
            if parts[a] != part:
                part, given, held = parts[a], [], None
            own = rows["id"].to_numpy(), rows["v"].flatten().to_numpy().reshape(b - a, -1), rows["place"].to_numpy()
            if not asked[a]:
                given.append(own)
            elif given:
                held = held or tuple(map(np.concatenate, zip(*given, strict=True)))
                yield from matches(k, own, rows["low"].to_numpy(), rows["high"].to_numpy(), held)


def matches(k: int, asked: tuple, low: np.ndarray, high: np.ndarray, held: tuple) -> Iterator[pa.RecordBatch]:
    ids, vectors, distance = held
    step = max(1, SCORES // len(ids))
    for at in range(0, len(low), step):
        here = slice(at, at + step)
        a, b = np.searchsorted(distance, low[here].min()), np.searchsorted(distance, high[here].max(), "right")
        near, out = ids[a:b], []
        for query, scores in zip(asked[0][here].tolist(), products(asked[1][here], vectors[a:b]), strict=True):
            other = np.flatnonzero(near != query)
            top = other[best(scores[other], near[other], k)]
            out.append((np.full(len(top), query), near[top], scores[top]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)], ["query_id", "id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024, part: int = PART) -> DataFrame:
    """``query_id, rank, id_col, score``: for each row where ``is_query`` holds, the ``k`` other rows with
    the largest inner products of the vectors scaled to integers, equal scores by the smaller id.

    Rows without an id or usable vector take no part. Rows that share an id count as one, with the
    smallest vector. Vectors must have one length. Other columns are ignored."""
    spark = vectors.sparkSession
    ensure_checkpoint_root(spark)
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), scaled_integers(F.col(vector_col), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    data = usable.where("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query"))
    pivots = data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    if not pivots:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    longest = data.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c))).first()[0]
    rows = placed(data, pivots, longest, k).checkpoint()
    cells = summaries(rows, k, part).checkpoint()
    asked = needed_cells(rows, cells, len(pivots), SLACK * longest**0.5)

    reach = asked.groupBy("cell").agg(F.min("low").alias("least"), F.max("high").alias("most"))
    given = rows.join(F.broadcast(cells.join(reach, "cell")), "cell").where("distance between least and most")
    of_id = F.col("first_part") + F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    of_cell = F.explode(F.sequence("first_part", F.col("first_part") + F.col("parts") - 1))
    none = F.lit(None).cast("double")
    sent = given.select(of_id.alias("part"), "id", "v", F.col("distance").alias("place"), none.alias("low"), none.alias("high"))
    sent = sent.unionByName(asked.select(of_cell.alias("part"), "id", "v", F.col("low").alias("place"), "low", "high"))
    n_parts = cells.agg(F.sum("parts")).first()[0]
    dealt = sent.repartition(n_parts, "part").sortWithinPartitions("part", F.col("low").isNotNull(), "place")
    found = dealt.mapInArrow(lambda batches: search(k, batches), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
