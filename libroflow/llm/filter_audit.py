"""How filters interact: what each would remove in every order, from one pass over the documents.

Five filters have 32 subsets. A document becomes a 32-bit word: bit ``s`` is set if the document passes every
filter of the subset ``s``. Adding up each bit over all documents of a part tells how many survive each
subset, and those 32 numbers answer every question about orders. Bits are added up with carry-save
adders: three words become a word of sums and a word of carries, so no bit is looked at alone until
few words remain. (After Klarqvist, Muła and Lemire, "Efficient Computation of Positional Population Counts
Using SIMD Instructions", 2021.)
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result
from libroflow.llm.tables import saved

FILTERS = "ABCDE"  # short, repetitive, shouting, symbols, copy
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COPY = 1 << FILTERS.index("E")

# For each set of failed filters, the subsets of filters that the document survives.
SURVIVED = np.array([sum(1 << s for s in range(32) if not s & failed) for failed in range(32)], np.uint32)
LABELS = ("docs", "good", "toxic")


def failed_alone(texts: list[str | None]) -> list[list]:
    """For each text, the filters that it fails by itself, as bits, and a digest of the text."""
    failed, digests = [], []
    for text in texts:
        data = (text or "").encode()
        words = data.split()  # at the six ASCII white-space characters
        capitals = len(data) - len(data.translate(None, CAPITALS))
        failed.append(
            (len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * len(text or "")) << 2
            | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)
        digests.append(hashlib.blake2b(data, digest_size=16).digest())
    return [failed, digests]


def judged(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """``part, failed, good, toxic`` for each row of ``docs`` (``doc_id, text``): the filters that it fails, as bits, and
    whether ``labels`` (``doc_id, quality, toxic``) has a row that calls it good or toxic.

    A null text counts as empty. A copy is a text that a smaller ``doc_id`` has too; rows that repeat an id
    are no copies of each other. Rows without an id are judged, but are neither copies nor labelled."""
    found, name = with_result(docs.select("doc_id", "text", part.alias("part")), column_function(failed_alone, "alone int, digest binary"), "text")
    alone = saved(found.select("doc_id", "part", f"{name}.*"))
    # Firsts are joined by their own id, never by text: no group of copies meets in one task.
    firsts = alone.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(0).alias("copy"))
    called = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = alone.join(firsts, ["doc_id", "digest"], "left").join(called, "doc_id", "left")
    copy = F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("copy", F.lit(COPY)))
    no = F.lit(False)
    return marked.select("part", F.col("alone").bitwiseOR(copy).alias("failed"), F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))


def bit_totals(words: np.ndarray) -> np.ndarray:
    """How many of the unsigned 32-bit ``words`` have each bit set."""
    totals, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * n:]])
        for word in words:
            totals += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return totals


def survivors(rows: DataFrame) -> DataFrame:
    """``part`` and, for all its documents, the good and the toxic ones (``docs, good, toxic``), how many survive each subset
    of filters, from the rows of :func:`judged`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            code, words = parts.indices.to_numpy(), SURVIVED[batch.column("failed").to_numpy()]
            called = [np.ones(len(words), bool), *[batch.column(c).to_numpy(zero_copy_only=False) for c in LABELS[1:]]]
            out = [(p, [bit_totals(words[(code == i) & of]).tolist() for of in called]) for i, p in enumerate(parts.dictionary.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in out], pa.string()), *[pa.array([t[i] for _, t in out], pa.list_(pa.int64())) for i in range(3)]],
                names=["part", *LABELS])

    counted = rows.mapInArrow(run, "part string, " + ", ".join(f"{c} array<long>" for c in LABELS))
    sums = counted.select("part", F.posexplode(F.arrays_zip(*LABELS))).groupBy("part", "pos").agg(*[F.sum(f"col.{c}").alias(c) for c in LABELS])
    listed = sums.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("pos", *LABELS))).alias("all"))  # 32 a part
    return listed.select("part", *[F.col("all")[c].alias(c) for c in LABELS])


def steps() -> list[dict]:
    """Every step of every order of the filters, with the subsets that are applied before and after it."""
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            out.append({"order": "".join(FILTERS[i] for i in order), "step": step, "filter": 1 << f, "before": before, "after": before | 1 << f})
            before |= 1 << f
    return out


def order_report(counts: DataFrame) -> DataFrame:
    """What each step of each order does to each part, from :func:`survivors`: ``part, filter_order, step, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley``.

    ``redundant`` documents fail the step's filter and were gone before; ``unique_fails`` fail it alone.
    ``shapley`` adds up what the filter removes over all orders."""
    plan = F.from_json(F.lit(json.dumps(steps())), "array<struct<order: string, step: int, filter: int, before: int, after: int>>")
    rows = counts.withColumn("s", F.explode(plan))

    def lost(name: str, before: Column, after: Column) -> Column:
        return F.get(name, before) - F.get(name, after)

    before, after, own, every = F.col("s.before"), F.col("s.after"), F.col("s.filter"), F.lit(31)
    removed = lost("docs", before, after)
    rows = rows.select(
        "part", F.col("s.order").alias("filter_order"), "s.step", F.get("docs", after).alias("kept"), removed.alias("removed"),
        (lost("docs", F.lit(0), own) - removed).alias("redundant"), lost("docs", every - own, every).alias("unique_fails"),
        lost("good", before, after).alias("good_lost"), lost("toxic", before, after).alias("toxic_lost"), own.alias("own"))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
