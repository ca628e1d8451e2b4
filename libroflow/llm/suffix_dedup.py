"""Removal of byte strings that already occurred earlier in a corpus, with suffix arrays in shards.

A suffix array of a shard puts equal strings side by side: where neighbours share ``length`` bytes,
all but the earliest are repeats. A corpus does not fit one array, and strings that repeat must meet in
one shard. Every window of ``length`` bytes has an anchor, and equal windows have the same, so windows
are dealt to shards by their anchors, as stretches of text. Copies are counted before they are dealt: of equal texts
and of equal stretches, only the earliest takes part, and the others are repeats as a whole. A stretch whose
anchor has no other reading repeats nowhere else. A very frequent anchor is split over several shards,
each of which lists the strings that it saw first; merging these sorted lists by binary search
finds the earliest of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result
from libroflow.llm.suffixes import common_prefixes, repeat_groups, suffix_array
from libroflow.llm.tables import balanced_join, saved
from libroflow.llm.windows import anchor_runs, lists, span_keys
from libroflow.llm.words import blocks, byte_keys, window_keys

LENGTH = 100
SEED = 32
SHARD_BYTES = 1 << 20

REPEATS = "id long, version int, start int, stop int, key long, shard long"


def anchors_of(texts: list[str | None], length: int) -> list[pa.Array]:
    """The anchors of each text, once for each run of windows."""
    parts = []
    for block in list(blocks([(t or "").encode() for t in texts])) or [[]]:
        bounds = np.append(0, np.cumsum(np.fromiter(map(len, block), np.int64, len(block))))
        runs = anchor_runs(byte_keys(b"".join(block)), bounds, length, SEED)
        parts.append(lists(runs.anchor, runs.first, bounds))
    return [pa.concat_arrays(parts)]


def stretches_of(texts: list[str | None], length: int) -> list[pa.Array]:
    """Per text and run of windows with one anchor: the anchor, a key of all bytes that the windows cover, the
    first window and their number."""
    parts = []
    for block in list(blocks([(t or "").encode() for t in texts])) or [[]]:
        bounds = np.append(0, np.cumsum(np.fromiter(map(len, block), np.int64, len(block))))
        keys = byte_keys(b"".join(block))
        runs = anchor_runs(keys, bounds, length, SEED)
        spans = span_keys(keys, runs.first, runs.first + runs.count + length - 1)
        start = bounds[np.searchsorted(bounds, runs.first, side="right") - 1]
        values = runs.anchor, spans, (runs.first - start).astype(np.int32), runs.count.astype(np.int32)
        parts.append([lists(v, runs.first, bounds) for v in values])
    return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]


def cut_out(rows: list[dict]) -> list[list]:
    """The bytes from each ``start`` to its ``stop``."""
    data = [row["text"].encode() for row in rows]
    return [[[d[a:b] for a, b in zip(row["start"], row["stop"], strict=True)] for d, row in zip(data, rows, strict=True)]]


def ranks(*columns: np.ndarray) -> np.ndarray:
    """Each row's place in the order of ``columns``, the first of which counts most."""
    order = np.lexsort(columns[::-1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank


def runs_of(places: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of consecutive ``places`` (ascending) in one text."""
    new = np.append(True, (places[1:] != places[:-1] + 1) | (text[1:] != text[:-1])) if len(places) else np.zeros(0, bool)
    return np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)) if len(places) else np.zeros(0, np.int64)


def repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """The windows of a shard that also start earlier in it, as byte ranges of their texts; and for
    anchors shared with other shards, each remaining window with its key."""
    pieces = shard["bytes"].to_pylist()
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    first = np.cumsum(size) - size
    data = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
    n = len(data) - 8
    codes = np.zeros(n, np.uint64)  # eight bytes each
    for i in range(8):
        codes = codes << np.uint64(8) | data[i:n + i]
    order, rank = suffix_array(codes, length, 8)
    piece = np.repeat(np.arange(len(pieces)), size)
    room = first[piece] + size[piece] - np.arange(n)
    groups = repeat_groups(common_prefixes(codes, order, rank, length, 8), length)

    # Earliest first: by text, then by place in it.
    columns = {c: shard[c].to_numpy() for c in ("id", "version", "start", "split", "shard")}
    text = text_ranks(columns["id"], columns["version"])
    place = columns["start"][piece] + np.arange(n) - first[piece]
    when = (text[piece] << 32) + place
    window = room[order] >= length
    suffix, group = order[window], groups[window]
    earliest = np.full(int(groups[-1]) + 1 if n else 0, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, when[suffix])
    again = when[suffix] > earliest[group]

    later = np.sort(suffix[again])
    a, b = runs_of(later, piece[later])
    rows = {c: columns[c][piece[later[a]]] for c in ("id", "version", "shard")}
    rows |= {"start": place[later[a]], "stop": place[later[b]] + length, "key": np.full(len(a), -1)}

    open_ = suffix[~again & columns["split"][piece[suffix]]]
    keys = window_keys(byte_keys(data[:n].tobytes()), length) if len(open_) else np.zeros(0, np.uint64)
    more = {c: columns[c][piece[open_]] for c in ("id", "version", "shard")}
    more |= {"start": place[open_], "stop": place[open_] + length, "key": (keys[open_] >> np.uint64(1)).astype(np.int64)}
    names = ("id", "version", "start", "stop", "key", "shard")
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
    return pa.table({c: pa.array(np.append(rows[c], more[c]).astype(t.to_pandas_dtype())) for c, t in zip(names, types, strict=True)})


def text_ranks(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A number for each text, in order; rows of one text have the same."""
    order = np.lexsort((keys, ids))
    new = np.append(False, (ids[order][1:] != ids[order][:-1]) | (keys[order][1:] != keys[order][:-1]))
    out = np.empty(len(ids), np.int64)
    out[order] = np.cumsum(new)
    return out


def merge_shards(found: pa.Table) -> pa.Table:
    """Of windows that several shards saw, all but the earliest. Each shard's sorted list is
    looked up in the merged list of those before it."""
    columns = {c: found[c].to_numpy() for c in found.column_names}
    when = ranks(columns["id"], columns["version"], columns["start"])
    merged = np.zeros(0, np.int64)  # rows, by key
    repeated = []
    for shard in np.unique(columns["shard"]):
        rows = np.flatnonzero(columns["shard"] == shard)
        rows = rows[np.argsort(columns["key"][rows])]
        known, own = columns["key"][merged], columns["key"][rows]
        at = np.searchsorted(known, own)
        hit = np.append(known, -1)[at] == own
        old, new = merged[at[hit]], rows[hit]
        earlier = when[new] < when[old]
        repeated.append(np.where(earlier, old, new))
        merged[at[hit]] = np.where(earlier, new, old)
        merged = np.insert(merged, at[~hit], rows[~hit])
    return found.take(pa.array(np.concatenate(repeated))) if repeated else found.slice(0, 0)


def strip_bytes(rows: list[dict]) -> list[list]:
    """Per text: its bytes, those removed, the runs they form, and the other bytes."""
    out: list[list] = [[], [], [], []]
    for row in rows:
        data = (row["text"] or "").encode()
        ranges = [(0, len(data))] if row["copy"] else sorted(zip(row["start"] or [], row["stop"] or [], strict=True))
        kept, done, removed, spans = [], 0, 0, 0
        for start, stop in ranges:
            spans += start > done or done == 0
            if start > done:
                kept.append(data[done:start])
            removed += max(0, stop - max(done, start))
            done = max(done, stop)
        for column, value in zip(out, (len(data), removed, spans, b"".join([*kept, data[done:]])), strict=True):
            column.append(value)
    return out


def with_repeats(docs: DataFrame, id_col: str, text_col: str, length: int, shard_bytes: int) -> DataFrame:
    """The other columns of each row of ``docs`` as ``own``, and as ``row`` its ``text`` with the byte ranges (``start``, ``stop``) that occurred
    earlier, or ``copy`` for a text that is a copy of an earlier one."""
    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("own"), id_.alias("id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    keys = ["id", "version"]  # the second only matters where an id repeats

    whole = texts.where(F.octet_length("text") >= length).select(*keys, F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = saved(whole.groupBy("digest").agg(F.min(F.struct(*keys)).alias("first"), F.count("*").alias("n")).where("n > 1"))
    copies = balanced_join(whole, firsts, ["digest"], "n").where(F.struct(*keys) > F.col("first")).select(*keys).distinct()
    copies = saved(copies)

    find = column_function(lambda t: stretches_of(t, length), "anchor array<long>, span array<long>, start array<int>, count array<int>")
    found, name = with_result(texts.select(*keys, "text"), find, "text")
    runs = found.select(*keys, F.inline(F.arrays_zip(*[F.col(name)[c].alias(c) for c in ("anchor", "span", "start", "count")])))
    anchors, only = with_result(texts.select("text"), column_function(lambda t: anchors_of(t, length), "anchor array<long>"), "text")
    anchors = anchors.select(F.explode(F.col(only)["anchor"]).alias("anchor"))
    frequent = saved(anchors.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1"))
    likely = balanced_join(runs, frequent, ["anchor"], "places").drop("places")
    likely = saved(likely.withColumn("stop", F.expr(f"start + count + {length - 1}")).drop("count").join(copies, keys, "left_anti"))

    # Of equal stretches, the earliest is searched, and the others are repeats.
    place = F.struct(*keys, "start")
    readings = saved(likely.groupBy("anchor", "span").agg(F.min(F.struct(*keys, "start", "stop")).alias("lead"), F.count("*").alias("n")))
    again = balanced_join(likely, readings.where("n > 1"), ["anchor", "span"], "n").where(place > F.struct("lead.id", "lead.version", "lead.start")).select(*keys, "start", "stop")

    # Anchors with several readings; one whose readings fill more than a shard is split.
    stretch = 3 * length // 2
    several = saved(readings.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    shards = 1 + stretch * (several.agg(F.sum("n")).first()[0] or 0) // shard_bytes
    parts = F.ceil(F.col("n") * stretch / shard_bytes)
    shard = F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64(*keys, "start"), parts)), F.lit(shards)).cast("int")
    searched = (
        readings.select("anchor", "lead.*").join(several, "anchor")
        .select(*keys, F.struct("start", "stop", shard.alias("shard"), (parts > 1).alias("split")).alias("s"))
        .groupBy(*keys).agg(F.collect_list("s").alias("s")))
    chosen = texts.join(searched.hint("shuffle_hash"), keys)
    chosen = chosen.select(*keys, "s", F.struct("text", F.col("s.start").alias("start"), F.col("s.stop").alias("stop")).alias("row"))
    chosen, name = with_result(chosen, column_function(cut_out, "bytes array<binary>"), "row")
    dealt = chosen.select(*keys, F.inline(F.arrays_zip("s", F.col(name)["bytes"].alias("bytes")))).select(*keys, "s.*", "bytes").drop("stop")
    repeats = saved(dealt.groupBy("shard").applyInArrow(lambda t: repeats_in_shard(t, length), REPEATS))

    across = repeats.where("key >= 0").groupBy(F.pmod("key", F.lit(shards))).applyInArrow(merge_shards, REPEATS)
    removed = repeats.where("key < 0").unionByName(across).select(*keys, "start", "stop").unionByName(again)
    removed = removed.groupBy(*keys).agg(F.collect_set(F.struct("start", "stop")).alias("removed")).withColumn("copy", F.lit(False))
    removed = removed.unionByName(copies.withColumns({"removed": F.lit(None), "copy": F.lit(True)})).hint("shuffle_hash")
    return texts.join(removed, keys, "left").select(
        "own", F.struct("text", "copy", F.col("removed.start").alias("start"), F.col("removed.stop").alias("stop")).alias("row"))


def remove_earlier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept``, one row for each row of ``docs``: the UTF-8 bytes of its
    text without those in any string of ``length`` bytes that also starts earlier, in a text with a
    smaller id or further up in the same text.

    Repeats are judged on the whole input. A null text counts as empty. Rows equal in id and text count
    as one text, and rows without an id come first. Other columns are ignored."""
    found = with_repeats(docs.select(id_col, text_col), id_col, text_col, length, shard_bytes)
    stripped, name = with_result(found, column_function(strip_bytes, "n_bytes long, n_removed long, n_spans long, kept binary"), "row")
    return stripped.select(F.col("own")[id_col].alias(id_col), f"{name}.*")


def strip_earlier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the texts that :func:`remove_earlier` leaves, and all other columns. A character cut in
    two goes; a null text becomes an empty one."""
    found = with_repeats(docs, id_col, text_col, length, SHARD_BYTES)
    run = column_function(lambda rows: [[kept.decode(errors="ignore") for kept in strip_bytes(rows)[3]]], "text string")
    stripped, name = with_result(found, run, "row")
    return stripped.select(*[(F.col(name)["text"] if c == text_col else F.col("own")[c]).alias(c) for c in docs.columns])
