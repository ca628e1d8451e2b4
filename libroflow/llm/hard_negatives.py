"""Hard negatives for contrastive training: vectors of another label that are nearly as similar to an anchor
as its positives are.

Candidates are written to Parquet in blocks along a Hilbert curve, so that a block holds similar vectors
of one label or few. Beside each block stands its zone map: the least and the largest value of each
dimension and of the label. Interval arithmetic turns a zone map into bounds on the inner products that an anchor can
have with the block, and a block goes only to those groups of anchors with a window that the bounds reach. First
the positives are found, then the windows below their scores are searched; both results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result
from libroflow.llm.hilbert import curve_keys
from libroflow.llm.knn import products, scaled_integers
from libroflow.llm.tables import saved

BLOCK = 1024  # candidates in a block
LEAST_PART, LARGEST_PART = 4_096, 262_144  # candidates that one task searches
ANCHOR_GROUP = 131_072  # anchors that it searches for
ANCHORS_AT_ONCE = 2_048
GRID_BITS = 4
NONE = np.iinfo(np.int64).min

BLOCKS = """part int, block int, ids binary, labels binary, vectors binary, is_anchor binary,
    low binary, high binary, low_label long, high_label long"""
ANCHORS = "part int, id long, label long, v binary, bar long"


def _matrix(rows: list[bytes], dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype).reshape(len(rows), -1)


def best_in_rows(scores: np.ndarray, valid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest valid scores in each row, equal ones by the smaller column."""
    n = scores.shape[1]
    keys = np.where(valid, scores * n + np.arange(n - 1, -1, -1), NONE)
    top = np.partition(keys, n - k, axis=1)[:, n - k:] if n > k else keys
    row, place = np.nonzero(top != NONE)
    return row, n - 1 - top[row, place] % n


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest inner product of each anchor with a vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


class Positives:
    """The search for an anchor's most similar vectors of its own label. ``bar`` is a score that enough of them reach."""

    schema = "anchor_id long, other_id long, score long"

    def __init__(self, k: int):
        self.k = k

    def read(self, anchors: pa.Table) -> dict[str, np.ndarray]:
        return {c: anchors[c].to_numpy() for c in ("id", "label", "bar")}

    def reached(self, a: dict[str, np.ndarray], least: np.ndarray, most: np.ndarray, low_label: np.ndarray, high_label: np.ndarray) -> np.ndarray:
        """Which blocks (columns) each anchor needs."""
        label = a["label"][:, None]
        return (low_label <= label) & (label <= high_label) & (most >= a["bar"][:, None])

    def found(self, a: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The best results in one block."""
        row, place = best_in_rows(scores, (labels == a["label"][:, None]) & (ids != a["id"][:, None]), self.k)
        return np.stack([a["id"][row], ids[place], scores[row, place]])


class Negatives:
    """The search for the most similar vectors of other labels with a score in the window below one of the anchor's positives."""

    schema = "anchor_id long, positive_id long, positive_score long, other_id long, score long"

    def __init__(self, k: int, window: tuple[int, int]):
        self.k, self.window = k, window

    def read(self, anchors: pa.Table) -> dict[str, np.ndarray]:
        lists = anchors["positives"].to_pylist()
        shape = (len(lists), max(map(len, lists), default=0))
        a = {"id": anchors["id"].to_numpy(), "label": anchors["label"].to_numpy(), "positive": np.zeros(shape, np.int64), "score": np.full(shape, -1)}
        for row, positives in enumerate(lists):
            for i, p in enumerate(positives):
                a["positive"][row, i], a["score"][row, i] = p["id"], p["score"]
        # Negative scores, also where there is no positive, have empty windows.
        return a | {"low": -(-self.window[0] * a["score"] // 100), "high": np.where(a["score"] < 0, NONE, self.window[1] * a["score"] // 100)}

    def reached(self, a: dict[str, np.ndarray], least: np.ndarray, most: np.ndarray, low_label: np.ndarray, high_label: np.ndarray) -> np.ndarray:
        """Which blocks (columns) each anchor needs."""
        label, wanted = a["label"][:, None], np.zeros(most.shape, bool)
        for low, high in zip(a["low"].T, a["high"].T, strict=True):
            wanted |= (most >= low[:, None]) & (least <= high[:, None])
        return wanted & ((low_label != label) | (high_label != label))

    def found(self, a: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The best results in one block."""
        n = len(ids)
        keys = np.where(labels != a["label"][:, None], scores * n + np.arange(n - 1, -1, -1), NONE)
        keys.sort(axis=1)
        out = [np.zeros((5, 0), np.int64)]
        for i in np.flatnonzero((a["high"] != NONE).any(axis=0)):
            usable = np.flatnonzero(a["high"][:, i] != NONE)
            low, high = a["low"][usable, i, None] * n, a["high"][usable, i, None] * n + n
            place = (keys[usable] < high).sum(axis=1)[:, None] - np.arange(1, self.k + 1)
            hit = keys[usable[:, None], np.maximum(place, 0)]
            at, nth = np.nonzero((place >= 0) & (hit >= low))
            row, hit = usable[at], hit[at, nth]
            out.append(np.stack([a["id"][row], a["positive"][row, i], a["score"][row, i], ids[n - 1 - hit % n], hit // n]))
        return np.concatenate(out, axis=1)


def first_of_each(results: np.ndarray, k: int) -> np.ndarray:
    """Of results (columns: keys, id, score) with the same keys, the ``k`` with the highest scores, equal ones by id."""
    *keys, ids, scores = results
    results = results[:, np.lexsort([ids, -scores, *keys[1:2], keys[0]])]
    new = np.append(True, (results[:len(keys), 1:] != results[:len(keys), :-1]).any(axis=0))[:results.shape[1]]
    start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return results[:, np.arange(len(new)) - start < k]


def candidate_blocks(rows: DataFrame, parts: int, dtype: np.dtype, least: int, largest: int) -> DataFrame:
    """``rows`` (``id, label, v, is_anchor``) in ``parts`` parts along the curve, packed into blocks with their zone maps."""
    width = max(largest - least, 1)

    def place(vectors: list[list[int]]) -> list[list]:
        cells = (np.array(vectors, np.int64).reshape(len(vectors), -1) - least) * ((1 << GRID_BITS) - 1) // width
        return [curve_keys(cells, GRID_BITS)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                piece = batch.slice(at, BLOCK).sort_by("id")  # equal scores go by id
                ids, labels = piece["id"].to_numpy(), piece["label"].to_numpy()
                flat = piece["v"].flatten().to_numpy().astype(dtype)
                v = flat.reshape(len(ids), -1)
                values = [
                    piece["part"][0].as_py(), number, ids.tobytes(), labels.tobytes(), v.tobytes(), piece["is_anchor"].to_numpy(zero_copy_only=False).tobytes(),
                    v.min(axis=0).tobytes(), v.max(axis=0).tobytes(), int(labels.min()), int(labels.max())]
                yield pa.RecordBatch.from_pylist([dict(zip(packed.names, values, strict=True))], schema=packed)
                number += 1

    packed = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in BLOCKS.split(","))])
    keyed, key = with_result(rows, column_function(place, "place binary"), "v")
    ordered = keyed.repartitionByRange(parts, "label", f"{key}.place", "id").sortWithinPartitions("label", f"{key}.place", "id")
    return saved(ordered.select("id", "label", "v", "is_anchor", F.spark_partition_id().alias("part")).mapInArrow(pack, BLOCKS))


def anchors_of(blocks: DataFrame, k: int, dtype: np.dtype) -> DataFrame:
    """The anchors in ``blocks``. ``bar`` is the ``k``-th best score with their label in their own block, if there are so many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, labels = (np.frombuffer(r[c], np.int64) for c in ("ids", "labels"))
                v, at = _matrix([r["vectors"]], dtype).reshape(len(ids), -1), np.flatnonzero(np.frombuffer(r["is_anchor"], bool))
                scores = np.where((labels == labels[at, None]) & (ids != ids[at, None]), products(v[at], v), NONE)
                bar = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) >= k else np.full(len(at), NONE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["part"]] * len(at), pa.int32()), pa.array(ids[at]), pa.array(labels[at]), pa.array([x.tobytes() for x in v[at]], pa.binary()), pa.array(bar)],
                    names=["part", "id", "label", "v", "bar"])

    return blocks.select("part", "ids", "labels", "vectors", "is_anchor").mapInArrow(run, ANCHORS)


def search(anchors: DataFrame, blocks: DataFrame, parts: int, groups: int, wanted: Positives | Negatives, dtype: np.dtype) -> DataFrame:
    """The results of ``wanted`` for ``anchors``, in ``groups`` groups, from each part that they need."""
    by = ["group", "part"]
    asked = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def slices(given: pa.Table) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
        for at in range(0, given.num_rows, ANCHORS_AT_ONCE):
            some = given.slice(at, ANCHORS_AT_ONCE)
            yield wanted.read(some), _matrix(some["v"].to_pylist(), dtype)

    def reached(some: dict[str, np.ndarray], v: np.ndarray, zones: pa.Table) -> np.ndarray:
        low, high = (_matrix(zones[c].to_pylist(), dtype) for c in ("low", "high"))
        return wanted.reached(some, *bounds(v, low, high), *[zones[c].to_numpy() for c in ("low_label", "high_label")])

    def choose(given: pa.Table, zones: pa.Table) -> pa.Table:
        needed = np.zeros(zones.num_rows, bool)
        for some, v in slices(given) if zones.num_rows else ():
            needed |= reached(some, v, zones).any(axis=0)
        return zones.select(["group", "part", "block"]).filter(pa.array(needed))

    def solve(given: pa.Table, near: pa.Table) -> pa.Table:
        names = [c.split()[0] for c in wanted.schema.split(",")]
        out = [np.zeros((len(names), 0), np.int64)]
        for some, v in slices(given) if near.num_rows else ():
            use, best = reached(some, v, near), out[0]
            for b, r in enumerate(near.select(["ids", "labels", "vectors"]).to_pylist()):
                rows = np.flatnonzero(use[:, b])
                if len(rows):
                    ids, labels = (np.frombuffer(r[c], np.int64) for c in ("ids", "labels"))
                    scores = products(v[rows], np.frombuffer(r["vectors"], dtype).reshape(len(ids), -1))
                    more = wanted.found({c: x[rows] for c, x in some.items()}, ids, labels, scores)
                    best = first_of_each(np.concatenate([best, more], axis=1), wanted.k)
            out.append(best)
        return pa.table(dict(zip(names, np.concatenate(out, axis=1), strict=True)))

    # Only zone maps go to every group of anchors; whole blocks follow where the bounds call for them.
    zones = blocks.select("part", "block", "low", "high", "low_label", "high_label")
    zones = zones.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    chosen = asked.groupBy(*by).cogroup(zones.groupBy(*by)).applyInArrow(choose, "group int, part int, block int")
    near = chosen.join(blocks, ["part", "block"])
    return asked.groupBy(*by).cogroup(near.groupBy(*by)).applyInArrow(solve, wanted.schema)


def best_of_all(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best results of all parts for each value of ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: for each row where ``is_anchor`` holds and
    each of its ``positives`` most similar rows of the same label, the ``negatives`` most similar rows of other labels whose
    score is within ``window``, in percent of the positive's score.

    Scores are inner products of the vectors scaled to integers; equal ones go by the smaller id. Rows without an id, a
    label or a usable vector take no part. Rows that share an id count as one, the least by label and
    vector. Vectors must have one length. Other columns are ignored. Without candidates the result is empty."""
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), scaled_integers(F.col(vector_col), scale).alias("v")).alias("r"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = usable.where("id is not null and r.label is not null and r.v is not null")
    rows = saved(usable.groupBy("id").agg(F.min("r").alias("r"), F.max("is_anchor").alias("is_anchor")).select("id", "r.*", "is_anchor"))
    size = rows.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.min(F.array_min("v")).alias("least"), F.max(F.array_max("v")).alias("largest")).first()
    if not size["anchors"] or size["least"] is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    # The number of parts follows the input; small inputs get enough for all cores.
    parts = max(-(-size["n"] // LARGEST_PART), min(spark.sparkContext.defaultParallelism, -(-size["n"] // LEAST_PART)))
    groups = -(-size["anchors"] // ANCHOR_GROUP)
    dtype = np.result_type(np.int8, np.min_scalar_type(size["least"]), np.min_scalar_type(size["largest"]))
    blocks = candidate_blocks(rows, parts, dtype, size["least"], size["largest"])
    # Neighbouring parts share a group, so that its anchors need much the same blocks.
    anchors = saved(anchors_of(blocks, positives, dtype).withColumn("group", F.least(F.floor(F.col("part") * groups / parts), F.lit(groups - 1)).cast("int")).drop("part"))
    similar = best_of_all(search(anchors, blocks, parts, groups, Positives(positives), dtype), ["anchor_id"], positives)
    listed = similar.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    anchors = saved(anchors.drop("bar").join(listed, "id"))
    found = best_of_all(search(anchors, blocks, parts, groups, Negatives(negatives, window), dtype), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
