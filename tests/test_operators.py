"""Operators against brute-force versions on small made-up inputs and on the test tables."""

import math
import random

from pyspark.sql import functions as F
from libroflow.llm import simhash
from libroflow.llm.tables import balanced_join, saved
from libroflow.operators import components
from libroflow.operators.components import connected_components
from libroflow.operators.keys import dense_ids, first_by, number_rows, number_rows_sorted
from libroflow.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from libroflow.plans import library


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # A long chain, a star with a hot centre, self-loops, repeats and scattered pairs.
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, j) for j in range(2, 80)]
    edges += [(7, 7), (2, 1), (2, 1)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(150)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_graph_tables_are_not_broadcast(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)], "src long, dst long")
    values = spark.createDataFrame([(i,) for i in range(50)], "fp long")
    for found in (components._large_star(edges), components._small_star(edges), connected_components(edges), simhash.links(values)):
        assert found.collect()
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    joined = balanced_join(values, saved(values.withColumn("n", F.lit(1))), ["fp"], "n")
    assert joined.count() == 50 and "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_number_rows_is_dense_and_partition_independent(spark):
    df = spark.range(0, 5000, 3).select((F.col("id") * 7).alias("o"))
    a = number_rows(df, "o", "n", bucket_width=64).collect()
    b = number_rows(df.repartition(7), "o", "n", bucket_width=64).collect()
    assert sorted(r.n for r in a) == list(range(1, len(a) + 1))
    assert {(r.o, r.n) for r in a} == {(r.o, r.n) for r in b}
    assert all(x.n < y.n for x, y in zip(sorted(a, key=lambda r: r.o), sorted(a, key=lambda r: r.o)[1:]))


def test_weighted_ranges_do_not_overlap(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (5, 2), (9, 4)], "o long, w long")
    got = {r.o: r.start for r in number_rows(df, "o", "start", weight=F.col("w")).collect()}
    assert got == {1: 1, 2: 4, 5: 4, 9: 6}


def test_number_rows_sorted(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("a", 1)], "t string, i long")
    got = number_rows_sorted(df, [F.col("t").desc_nulls_last(), F.col("i")], "seq").orderBy("seq").collect()
    assert [(r.t, r.i, r.seq) for r in got] == [("b", 1, 1), ("a", 1, 2), ("a", 2, 3), (None, 3, 4)]


def test_first_by_and_dense_ids(spark):
    df = spark.createDataFrame([("k", 5, "late"), ("k", 2, "early"), ("j", 3, "only")], "key string, o long, v string")
    assert {r.key: r.v for r in first_by(df, ["key"], "o").collect()} == {"k": "early", "j": "only"}
    assert {r.key: r.id for r in dense_ids(df, "key", "o").collect()} == {"k": 1, "j": 2}


def test_heavy_hitters_bounds(spark, sf001):
    keys = library.activity_lines_parse(spark, sf001).where("source = 'reading_log' AND work_key IS NOT NULL").select("work_key")
    exact = {r.work_key: r.c for r in keys.groupBy("work_key").agg(F.count("*").alias("c")).collect()}
    n = sum(exact.values())
    for share in (0.01, 0.002):
        got = {r.work_key: r.est_count for r in heavy_hitters(keys.repartition(6), "work_key", share).collect()}
        assert {k for k, c in exact.items() if c >= share * n} <= got.keys()
        assert all(exact[k] >= 0.9 * share * n for k in got)
        assert all(abs(exact[k] - c) <= 0.001 * n for k, c in got.items())


def test_approx_distinct_and_quantiles(spark, sf001):
    rows = library.activity_lines_parse(spark, sf001).where("date IS NOT NULL AND work_key IS NOT NULL").select(
        F.trunc("date", "month").alias("m"), "work_key"
    )
    exact = {r.m: r.c for r in rows.groupBy("m").agg(F.countDistinct("work_key").alias("c")).collect()}
    got = {r.m: r.distinct_count for r in approx_distinct_by(rows, "m", "work_key").collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - c) <= 0.05 * c and (c > 100 or got[m] == c) for m, c in exact.items())

    books = library.book_checkouts(spark, sf001)
    q = {r.medium: r for r in approx_quantiles_by(books, "medium", "checkouts", [0.5, 0.9]).collect()}
    for medium, vals in ((m, sorted(r.checkouts for r in books.where(F.col("medium") == m).collect())) for m in q):
        n = len(vals)
        for p, v in ((0.5, q[medium].q0), (0.9, q[medium].q1)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_order_checkouts(spark):
    from libroflow.sources.checkouts import order_checkouts

    df = spark.createDataFrame(
        [(1, "B", "1"), (2, None, "9"), (3, "B", "2"), (4, "A", None), (5, "B", "2")], "line_no long, title string, isbn string"
    )
    assert [r.line_no for r in order_checkouts(df).collect()] == [3, 5, 1, 4, 2]
    assert [r.line_no for r in order_checkouts(df, limit=2).collect()] == [3, 5]


def test_hot_key_join_equals_plain_join(spark):
    from libroflow.operators.joins import hot_key_join

    # Made-up facts: key "a" holds half of all rows, some keys have no lookup row, some are null.
    facts = spark.createDataFrame(
        [("a", i) for i in range(500)] + [(f"k{i % 50}", i) for i in range(450)] + [(None, 1), ("zz", 2)],
        "key string, v long",
    )
    lookup = spark.createDataFrame([("a", 1)] + [(f"k{i}", i + 2) for i in range(0, 50, 2)], "key string, id long")
    for how in ("inner", "left"):
        got = sorted(hot_key_join(facts, lookup, "key", how).collect(), key=str)
        want = sorted(facts.join(lookup, "key", how).collect(), key=str)
        assert got == want


def test_sample_blocks_keeps_last_of_every_n(spark):
    from libroflow.sources.catalogue import sample_blocks

    # Made-up line numbers with gaps: blocks count lines, not line numbers.
    nos = [i * 3 + (i % 7) for i in range(5200)]
    df = spark.createDataFrame([(n, "f", str(n)) for n in nos], "line_no long, dump_file string, line string")
    for n in (1, 2, 3):
        got = sorted(r.line_no for r in sample_blocks(df, n, block_size=1000).collect())
        want = [no for i, no in enumerate(sorted(nos)) if (i // 1000) % n == n - 1]
        assert got == want
