"""Packing texts into training sequences of one length with hardly any padding.

Packing needs only the lengths, and there are few: pieces of the same length are interchangeable.
Shortest-pack-first takes the histogram of lengths from the longest down and puts each length on
the packs with the most room, all pieces of a length at once. (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021.) The plan that results says which ranks of a length go to
which sequences; its size depends on the sequence length, not on the corpus. Pieces, numbered
within their length, then look up their place.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libroflow.llm import bpe
from libroflow.llm.columns import column_function, with_result
from libroflow.session import ensure_checkpoint_root

SEQUENCE = 4096
END_OF_TEXT = 2
PIECES = "doc_tokens long, pieces array<struct<start: long, length: int, ids_crc32: long>>"


class Place(NamedTuple):
    """Pieces of one length with ranks ``first`` up to ``stop`` go to the sequences from
    ``sequence`` on, one each, at ``offset``."""

    length: int
    first: int
    stop: int
    sequence: int
    offset: int


def plan_packs(histogram: Mapping[int, int], capacity: int = SEQUENCE) -> list[Place]:
    """Places for ``histogram[length]`` pieces of each length from 1 to ``capacity``."""
    places: list[Place] = []
    packs: list[tuple[int, int, int]] = []  # minus the room, first sequence, number of sequences
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, sequence, n = heapq.heappop(packs)
            else:
                # As many new packs as the rest of this length fills.
                n = -(-left // (capacity // length))
                room, sequence = -capacity, sequences
                sequences += n
            used = min(n, left)
            places.append(Place(length, rank, rank + used, sequence, capacity + room))
            if room + length:
                heapq.heappush(packs, (room + length, sequence, used))
            if used < n:
                heapq.heappush(packs, (room, sequence + used, n - used))
            rank, left = rank + used, left - used
    return places


def cut(ids: bytes, size: int = SEQUENCE) -> list[dict]:
    """Pieces of at most ``size`` ids."""
    return [
        {"start": i // 4, "length": len(part := ids[i:i + 4 * size]) // 4, "ids_crc32": zlib.crc32(part)}
        for i in range(0, len(ids), 4 * size)]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """One row for each piece of each row of ``docs``: ``id_col``, ``start`` (the text's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (with the end-of-text id), ``sequence_id`` and ``offset``
    in that sequence. A null text counts as empty and has only the end-of-text id; repeated
    rows are packed each; other columns are ignored."""
    spark = docs.sparkSession
    ensure_checkpoint_root(spark)
    path, end = tokenizer or bpe.default_path(), END_OF_TEXT.to_bytes(4, "little")

    def pieces(texts: list[str | None]) -> list[list]:
        ids = [i + end for i in bpe.load(path).encode(texts)]
        return [[len(i) // 4 for i in ids], [cut(i, capacity) for i in ids]]

    found, name = with_result(docs.select(id_col, text_col), column_function(pieces, PIECES), text_col)
    # Checkpointed, so that counts and ranks come from the same rows and no text is encoded twice.
    rows = (
        found.select(F.col(id_col).alias("id"), F.col(name)["doc_tokens"].alias("doc_tokens"), F.inline(F.col(name)["pieces"]))
        .withColumn("part", F.spark_partition_id()).checkpoint())

    # Ranks within a length are counted by partition, so that a frequent length is no single group.
    counts = rows.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    own = Window.partitionBy("length", "part").orderBy("id", "start")
    ranked = rows.withColumn("own", F.row_number().over(own) - 1).join(counts, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("own"))

    schema = "length int, first long, stop long, sequence long, offset long"
    places = spark.createDataFrame(plan_packs(histogram, capacity), schema)
    inside = (ranked["length"] == places["length"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop"))
    return ranked.join(F.broadcast(places), inside).select(
        F.col("id").alias(id_col), "start", ranked["length"].cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
