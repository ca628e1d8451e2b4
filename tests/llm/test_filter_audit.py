from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from libroflow.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, good boolean"
LABELS = "doc_id long, quality int, toxic int, failed int"


def prose(n, distinct):
    return " ".join(f"w{i % distinct}" for i in range(n))


# Texts that fail different filters, with copies, nulls and repeated rows among them.
TEXTS = [
    prose(250, 250), prose(250, 20), prose(20, 20), "A B C", "a # b", None, "", prose(250, 250), prose(250, 250) + " $ X" * 9,
    "\t\n", "É" * 50, prose(20_000, 15_000), prose(20, 20), None]
SOURCES = ["s", "t", None, ""]


def failures(text, is_copy):
    text = text or ""
    words = text.split()
    capitals = sum("A" <= c <= "Z" for c in text)
    return {f for f, failed in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text), any(c in "#$%&*|" for c in text), is_copy), strict=True) if failed}


def test_bit_totals():
    for n in (0, 1, 2, 3, 10, 1000):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
        assert filter_audit.bit_totals(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def test_every_order(spark):
    docs = [(i, TEXTS[i % len(TEXTS)], SOURCES[i % 4], "clash", None) for i in range(60)]
    labels = [(i, i % 2, i % 3 % 2, 7) for i in range(0, 60, 2)] + [(0, 1, None, 7), (None, 1, 1, 7), (999, 1, 1, 7)]
    frames = spark.createDataFrame([*docs, docs[0]], DOCS).repartition(3), spark.createDataFrame(labels, LABELS)
    rows = filter_audit.judged(*frames, F.coalesce("source", F.lit("")))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.order_report(filter_audit.survivors(rows)).collect()}

    good, toxic = ({i for i, *marks, _ in labels if marks[k] == 1} for k in (0, 1))
    first = {}
    for i, text, *_ in docs:
        first.setdefault(text or "", i)
    judged = [(i, source or "", failures(text, i > first[text or ""])) for i, text, source, *_ in [*docs, docs[0]]]
    want, removals = {}, {}
    for part in {"s", "t", ""}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = [f for _, p, f in judged if p == part and name in f]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), failing.count({name}), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    assert got == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert len(got) == 3 * 120 * 5


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.order_report(filter_audit.survivors(filter_audit.judged(*none, F.col("source")))).count() == 0
