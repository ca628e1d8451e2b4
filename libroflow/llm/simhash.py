"""Near-duplicate texts by SimHash fingerprints within a small bit distance.

Comparing fingerprints pair by pair costs the square of their number. Each fingerprint is
therefore mapped to the bit counts of its sixteen 4-bit segments. Flipping one bit moves one count by
one, so the Manhattan distance of two such vectors never exceeds the fingerprints' bit distance,
and fingerprints up to two bits apart have a vector within one step of both: they meet in a grid
cell when each visits its own cell and the neighbouring ones. Where several fingerprints meet, the match is
verified exactly and still without pairs: fingerprints are two or fewer bits apart when one
value is at most one bit from both, so those that share such a value are linked to the smallest
of them. Copies share a fingerprint and take part as one. What grows with the texts is joined by merging, never
broadcast, as a broadcast table has to fit into the memory of Spark's driver.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result
from libroflow.llm.tables import balanced_join, saved
from libroflow.operators.components import connected_components
from libroflow.session import ensure_checkpoint_root

SHINGLE = 3
SEED = 42
SEGMENT = 4


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) text's runs of ``shingle`` words, repeats
    included; of all its words, if fewer; 0 for a text without words or null."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, stops[:-1] + 1)
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), stops[width - 1:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[i:i + 8192].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """``id_col`` and ``fingerprint`` (long)."""
    run = column_function(lambda texts: [[fingerprint(t, shingle) for t in texts]], "fingerprint long")
    found, name = with_result(docs.select(id_col, text_col), run, text_col)
    return found.select(id_col, f"{name}.fingerprint")


def segment_counts(fp: Column) -> Column:
    """The number of one bits in each 4-bit segment, in the segment's own four bits."""
    bits = [F.shiftrightunsigned(fp, i).bitwiseAND(F.lit(0x1111111111111111)) for i in range(SEGMENT)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def links(distinct: DataFrame) -> DataFrame:
    """Edges ``src, dst`` that connect all fingerprints of the column ``fp`` (each once) that
    differ in one or two bits."""
    own = F.col("own")
    count = [F.shiftrightunsigned(own, SEGMENT * i).bitwiseAND(F.lit(15)) for i in range(64 // SEGMENT)]
    step = [F.lit(1 << SEGMENT * i) for i in range(64 // SEGMENT)]

    def visit(cell: Column, segment: int, bit: int) -> Column:
        # In a neighbouring cell, only values with one more (bit 1) or one fewer in ``segment`` lie.
        return F.struct(cell.alias("cell"), F.lit(segment).alias("segment"), F.lit(bit).alias("bit"))

    cells = [visit(own, -1, 0)]
    for i, (n, one) in enumerate(zip(count, step, strict=True)):
        cells += [F.when(n < SEGMENT, visit(own + one, i, 1)), F.when(n > 0, visit(own - one, i, 0))]
    visits = (
        distinct.withColumn("own", segment_counts(F.col("fp")))
        .select("fp", F.explode(F.array_compact(F.array(*cells))).alias("v"))
        .select("fp", "v.*"))
    shared = visits.groupBy("cell").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).where("a != b").select("cell")
    # What one flipped bit of the segment makes of the fingerprint, within the cell.
    flipped = F.expr(f"""filter(transform(sequence(0, {SEGMENT - 1}), i -> fp ^ shiftleft(1L, {SEGMENT} * segment + i)),
        m -> (bit_count(m) > bit_count(fp)) = (bit = 1))""")
    near = (
        visits.join(shared.hint("merge"), "cell")
        .select("fp", F.explode(F.when(F.col("segment") < 0, F.array("fp")).otherwise(flipped)).alias("middle")))
    smallest = near.groupBy("middle").agg(F.min("fp").alias("dst"), F.max("fp").alias("top")).where("dst != top")
    return near.join(smallest.hint("merge"), "middle").where("fp != dst").select(F.col("fp").alias("src"), "dst").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``id_col, fingerprint, component_id``: texts whose fingerprints differ in at most two bits
    are linked, and ``component_id`` is the smallest id that links lead to. One row for each row of
    ``docs``; texts without words all have fingerprint 0; other columns are ignored."""
    ensure_checkpoint_root(docs.sparkSession)
    # Both branches below read the same fingerprints, computed once.
    own = fingerprints(docs, id_col, text_col, shingle).select(F.col(id_col).alias("id"), F.col("fingerprint").alias("fp")).checkpoint()
    groups = own.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    parts = connected_components(links(groups.select("fp")).checkpoint()).withColumnRenamed("node", "fp")
    linked = groups.drop("n").join(parts.hint("merge"), "fp").checkpoint()
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    labels = groups.join(linked.join(smallest.hint("merge"), "component").select("fp", "smallest").hint("merge"), "fp", "left")
    labels = saved(labels.select("fp", "n", F.coalesce("smallest", "first").alias("component_id")))
    return balanced_join(own, labels, ["fp"], "n").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each linked group, the row with the smallest id
    stays, with all its columns; where that id repeats, all rows that hold it stay. Rows without
    an id stay."""
    found = near_duplicates(docs, id_col, text_col)
    kept = found.where(F.col(id_col).isNull() | (F.col(id_col) == F.col("component_id"))).select(F.col(id_col).alias("kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
