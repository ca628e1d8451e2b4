"""Tables that change by written changes: merging, the warehouse copy and the catalogue feed."""

import json
import os

import pytest

from libroflow.operators.keyed_tables import DELETED, KeyedTables
from libroflow.plans import jobs, warehouse
from libroflow.plans.publish import Library
from libroflow.streaming import feeds


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_many_runs_are_read_from_few_folders(spark, scratch):
    table, want = KeyedTables(spark, scratch, {"t": ["k"]}), {}
    assert table.read("t") is None
    for run in range(24):
        changed = {(run * 7 + i) % 90: run for i in range(5)}
        gone = (run * 3) % 90
        table.append({"t": spark.createDataFrame([(k, v, k == gone) for k, v in [*changed.items(), *([(gone, -1)] if gone not in changed else [])]], f"k long, v long, {DELETED} boolean").coalesce(1)})
        want = {k: v for k, v in {**want, **changed}.items() if k != gone}
        if run % 6 == 5:
            assert dict(rows(table.read("t"))) == want
    assert len(table.runs()) <= 6
    table.append({"t": spark.createDataFrame([(1, 1)], "k long, v long")}, whole=True)
    assert rows(table.read("t")) == [(1, 1)]


def test_tables_change_at_once(spark, scratch):
    table = KeyedTables(spark, scratch, {"a": ["k"], "b": ["k"]})
    one, two = (spark.createDataFrame([(1, v)], "k long, v string") for v in "xy")
    table.append({"a": one, "b": one})
    with pytest.raises(ZeroDivisionError):
        table.append({"a": two, "b": type("Broken", (), {"columns": [DELETED], "write": property(lambda _: 1 / 0)})()})
    assert rows(table.read("a")) == rows(table.read("b")) == [(1, "x")]
    table.append({"a": two})
    assert (rows(table.read("a")), rows(table.read("b"))) == ([(1, "y")], [(1, "x")])


def test_warehouse(spark, scratch):
    def sync(*values, build="one"):
        tables = {"subject": spark.createDataFrame(list(values), "subject_id long, subject_name string, modified_at string")}
        counts = tuple(warehouse.sync(spark, tables, scratch, build).drop("table_name").first())
        assert rows(warehouse.open_warehouse(spark, scratch).read("subject")) == sorted(values, key=str)
        return counts

    assert sync((1, "a", "d1"), (2, None, None)) == (2, 0, 0, 2)
    os.makedirs(scratch + "/runs-2-2-stopped/subject")  # made up: a run that stopped
    assert sync((1, "b", "d2"), (2, None, None), (3, "c", "d2")) == (1, 1, 0, 3)
    assert sync((1, "b", "d2"), (2, None, None), (3, "c", "d2")) == (0, 0, 0, 3)
    assert sync((1, "b", "d3"), (3, "c", "d2")) == (0, 1, 1, 2)
    assert sync((9, "z", "d1"), build="two") == (1, 0, 0, 1)


def test_warehouse_of_the_library(spark, sf001, scratch):
    first = {r.table_name: r for r in jobs.warehouse_update(spark, sf001, scratch).collect()}
    tables = Library(spark, sf001).published_tables()
    assert set(first) == set(tables) and all(r.n_inserted == r.n_rows == tables[n].count() for n, r in first.items())
    assert all(tuple(r)[1:4] == (0, 0, 0) and r.n_rows == first[r.table_name].n_rows for r in jobs.warehouse_update(spark, sf001, scratch).collect())
    house = warehouse.open_warehouse(spark, scratch)
    assert len(house.runs()) <= 2
    assert all(house.read(n).select(t.columns).exceptAll(t).isEmpty() for n, t in tables.items())


def test_edits_reach_the_warehouse(spark, sf001):
    upserts, works = Library(spark, sf001).inputs.work_upserts.select("isbn").distinct(), Library(spark, sf001).work
    got = {r.table_name: r for r in jobs.warehouse_sync(spark, sf001).collect()}
    assert all(r.n_rows == r.n_loaded + r.n_inserted for r in got.values())
    assert {n for n, r in got.items() if r.n_updated} == {"work"} and {n for n, r in got.items() if r.n_inserted} <= {"publisher", "author", "work", "work_author", "work_subject"}
    known = works.join(upserts, "isbn").count()
    assert (got["work"].n_updated, got["work"].n_inserted) == (known, upserts.count() - known)


def test_catalogue_feed_writes_changed_records(spark, scratch):
    def lines(dump, first, *records):
        out = []
        for i, (kind, key, revision) in enumerate(records, first):
            record = json.dumps({"type": {"key": f"/type/{kind}"}, "key": key})
            out.append((i, dump, f"/type/{kind}\t{key}\t{revision}\t2025-01-01\t{record}"))
        spark.createDataFrame(out, feeds.DUMP_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/in")

    def feed(checkpoint):
        return rows(feeds.catalogue_change_feed(spark, scratch + "/in", f"{scratch}/{checkpoint}", scratch + "/out").select("record_key", "line_no", "revision"))

    def written():
        return [spark.read.parquet(f"{scratch}/out/{n}/result").count() for n in sorted(os.listdir(scratch + "/out"), key=lambda n: int(n.split("-")[2]))]

    lines("d1", 1, *[("work", f"/works/{i}", 1) for i in range(200)])
    assert len(feed("a")) == 200
    lines("d2", 1000, ("work", "/works/5", 2), ("delete", "/works/6", "x"))
    after = feed("a")
    assert len(after) == 199 and ("/works/5", 1000, 2) in after
    assert written() == [200, 2]  # the second batch wrote what it changed
    assert feed("a") == after and written() == [200, 2]  # a restart with nothing new
    assert feed("b") == after  # every file once more, from a new checkpoint
