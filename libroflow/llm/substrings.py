"""Removal of passages that occur more than once in a corpus, by seed and extend.

Seeds are winnowed anchors: every window of ``length`` words has one, and equal windows have the same. One
aggregate finds the anchors that occur twice or more; only there can a repeat lie. Each of them is
extended both ways over all windows that it anchors. Extending pair by pair would cost the
square of a group of copies, so the whole group is compared at once: where all places of an anchor read
the same as far as its windows reach, all of them are repeats; elsewhere the windows are
compared one by one, by their keys. Windows that touch or overlap form the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result
from libroflow.llm.tables import balanced_join, saved
from libroflow.llm.windows import anchor_runs, lists, span_keys
from libroflow.llm.words import blocks, find_words, window_keys

LENGTH = 35
SEED = 8


def seeds_of(texts: list[str | None], length: int, seed: int) -> list[pa.Array]:
    """Per text and run of windows with one anchor: the anchor, a key of all that the windows cover, the first
    window and their number."""
    parts = []
    for block in list(blocks([(t or "").encode() for t in texts])) or [[]]:
        words = find_words(block)
        runs = anchor_runs(words.keys, words.bounds, length, seed)
        spans = span_keys(words.keys, runs.first, runs.first + runs.count + length - 1)
        start = words.bounds[np.searchsorted(words.bounds, runs.first, side="right") - 1]
        values = runs.anchor, spans, (runs.first - start).astype(np.int32), runs.count.astype(np.int32)
        parts.append([lists(v, runs.first, words.bounds) for v in values])
    return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]


def windows_at(rows: list[dict], length: int) -> list[list]:
    """The keys of the windows in the runs (``first`` and ``count``) of each text."""
    out = []
    for row in rows:
        keys = window_keys(find_words([row["text"].encode()]).keys, length).view(np.int64)
        out.append([keys[a:a + n].tolist() for a, n in zip(row["first"], row["count"], strict=True)])
    return [out]


def strip_words(rows: list[dict]) -> list[list]:
    """Per text: its words, those removed, and the others joined by single spaces."""
    totals, removed, kept = [], [], []
    for row in rows:
        words = (row["text"] or "").encode().split()
        gone = np.zeros(len(words), bool)
        if row["first"]:
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, np.array(row["first"]), 1)
            np.add.at(steps, np.array(row["stop"]), -1)
            gone = np.cumsum(steps[:-1]) > 0
            words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
        totals.append(len(gone))
        removed.append(int(gone.sum()))
        kept.append(b" ".join(words).decode())
    return [totals, removed, kept]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """``id_col, n_words, n_removed, kept``, one row for each row of ``docs``: its text without the words in any
    run of ``length`` words that occurs elsewhere in ``docs`` or in the same text, in its first place too.

    Repeats are judged on the whole input. A null text counts as empty. Repeated rows are copies of
    each other. Other columns are ignored."""
    # Two rows with the same id and text are treated alike, whichever of them a repeat was found in.
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = [F.coalesce(F.xxhash64("id"), F.lit(0)).alias("k1"), F.xxhash64("text", "id").alias("k2")]
    texts = own.select(*key, "id", "text")

    find = column_function(lambda t: seeds_of(t, length, seed), "anchor array<long>, span array<long>, first array<int>, count array<int>")
    found, name = with_result(texts, find, "text")
    runs = found.select("k1", "k2", F.inline(F.arrays_zip(*[F.col(name)[c].alias(c) for c in ("anchor", "span", "first", "count")])))

    anchors = runs.groupBy("anchor").agg(F.count("*").alias("places"), F.min("span").alias("low"), F.max("span").alias("high"))
    anchors = saved(anchors.where("places > 1").select("anchor", "places", (F.col("low") == F.col("high")).alias("alike")))
    candidates = saved(balanced_join(runs.drop("span"), anchors, ["anchor"], "places").drop("places"))
    whole = candidates.where("alike").select("k1", "k2", "first", (F.col("first") + F.col("count") + length - 1).alias("stop"))

    parts = candidates.where("not alike").groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "count", "anchor")).alias("runs"))
    extend = column_function(lambda rows: windows_at(rows, length), "keys array<array<long>>")
    opened = texts.join(parts.hint("shuffle_hash"), ["k1", "k2"]).withColumn("row", F.struct("text", F.col("runs.first").alias("first"), F.col("runs.count").alias("count")))
    opened, name = with_result(opened, extend, "row")
    windows = saved(
        opened.select("k1", "k2", F.inline(F.arrays_zip("runs", F.col(name)["keys"].alias("keys"))))
        .select("k1", "k2", "runs.anchor", "runs.first", F.posexplode("keys").alias("step", "window"))
        .select("k1", "k2", "anchor", "window", (F.col("first") + F.col("step")).alias("first")))
    twice = saved(windows.groupBy("anchor", "window").agg(F.count("*").alias("places")).where("places > 1"))
    single = balanced_join(windows, twice, ["anchor", "window"], "places").select("k1", "k2", "first", (F.col("first") + length).alias("stop"))

    repeats = whole.unionByName(single).groupBy("k1", "k2").agg(F.collect_set(F.struct("first", "stop")).alias("repeats"))
    joined = texts.join(repeats.hint("shuffle_hash"), ["k1", "k2"], "left")
    joined = joined.select("id", F.struct("text", F.col("repeats.first").alias("first"), F.col("repeats.stop").alias("stop")).alias("row"))
    stripped, name = with_result(joined, column_function(strip_words, "n_words long, n_removed long, kept string"), "row")
    return stripped.select(F.col("id").alias(id_col), f"{name}.*")
