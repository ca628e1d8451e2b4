"""Deleting with dependants, merging by key, sign-ups and running peaks, against direct computations on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from libroflow.plans import jobs, library, maintenance
from libroflow.plans.lending import running_peaks
from libroflow.plans.publish import Library
from libroflow.sources.tables import read_table

COLUMNS = {
    "lang": "language_id string", "publisher": "publisher_id long", "author": "author_id long", "subject": "subject_id long",
    "library_user": "user_id long", "pfp": "user_id long", "work": "work_id long, publisher_id long, language_id string",
    "work_author": "work_id long, author_id long", "work_subject": "work_id long, subject_id long", "rating": "rating_id long, user_id long, work_id long",
    "listing": "listing_id long, user_id long, work_id long", "inventory_item": "item_id long, work_id long",
    "loan": "loan_id long, user_id long, item_id long", "loan_return": "loan_id long"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    works = [(i, rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["eng", "lat", None])) for i in range(30)]

    def facts(n):
        return [(i, rng.randrange(8), rng.randrange(30)) for i in range(n)]

    return {
        "lang": [("eng",), ("lat",), ("ukr",)], "publisher": [(i,) for i in range(1, 6)], "author": [(i,) for i in range(9)], "subject": [(0,), (1,)],
        "library_user": [(i,) for i in range(10)], "pfp": [(i,) for i in range(10)], "work": works,
        "work_author": sorted({(rng.randrange(30), rng.randrange(8)) for _ in range(40)}), "work_subject": [(i, i % 2) for i in range(30)],
        "rating": facts(50), "listing": facts(40), "inventory_item": [(i, w) for i, (w, p, _) in enumerate(works) if p in (1, 2) and w % 3 == 0],
        "loan": [(i, rng.randrange(5), 0) for i in range(12)], "loan_return": [(0,), (5,)]}


@pytest.fixture(scope="module")
def tables(spark, rows):
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in COLUMNS.items()}


def position(table, column):
    return [c.split()[0] for c in COLUMNS[table].split(", ")].index(column)


def test_catalogue_deletion_laws(spark, sf001, scratch):
    tables = Library(spark, sf001).published_tables()
    judged = jobs.cascade_delete_catalogue(spark, sf001)
    sums = {r.table_name: r for r in judged.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("n_works", "n_ratings", "n_author_links", "n_copies")], F.count("*").alias("n")).collect()}
    assert sums["publisher"].n_works == tables["work"].count() and sums["publisher"].n_ratings == tables["rating"].count()
    assert sums["author"].n_author_links == tables["work_author"].count() and sums["author"].n_works == 0
    assert all(sums[n].n == tables[n].count() for n in ("publisher", "lang", "author", "subject"))
    ids = [int(r.row_key) for r in judged.where("table_name = 'publisher'").orderBy("deletable", "row_key").collect()]
    chosen = jobs.cascade_delete_catalogue(spark, sf001, {"publisher": [ids[0], ids[-1], -1]}, scratch).collect()
    assert {int(r.row_key) for r in chosen} == {ids[0], ids[-1]}
    kept = {r.publisher_id for r in maintenance.read_current(spark, scratch, "publisher").collect()}
    assert set(ids) - kept == {int(r.row_key) for r in chosen if r.deletable}
    assert maintenance.read_current(spark, scratch, "work").join(maintenance.read_current(spark, scratch, "publisher"), "publisher_id", "left_anti").isEmpty()


def test_reader_closure_leaves_no_trace(spark, sf001, scratch):
    users = [r.user_id for r in library.reader_table(spark, sf001).orderBy("user_id").limit(40).collect()]
    blocked = jobs.reader_closure(spark, sf001, users, target=scratch + "/a").collect()
    assert sorted(r.user_id for r in blocked) == users and all(r.deleted == (r.n_blocking == 0) for r in blocked)
    assert all(r.n_ratings == r.n_listings == r.n_loans == 0 for r in blocked if not r.deleted)
    assert all(r.deleted for r in jobs.reader_closure(spark, sf001, users, True, scratch + "/b").collect())
    new = {n: maintenance.read_current(spark, scratch + "/b", n) for n in ("library_user", "pfp", "rating", "listing", "loan", "loan_return")}
    assert all(new[n].where(F.col("user_id").isin(users)).isEmpty() for n in ("library_user", "pfp", "rating", "listing", "loan"))
    assert new["loan_return"].join(new["loan"], "loan_id", "left_anti").isEmpty()


def test_name_tables(spark, sf001):
    got = jobs.name_tables_update(spark, sf001, edited_at="2030-01-01 00:00:00").collect()
    batch = read_table(spark, sf001, "work_upserts").collect()
    for table, name, before in (("publisher", "publisher_name", library.publisher_table(spark, sf001)), ("author", "author_name", library.author_table(spark, sf001))):
        wanted, old = {r[name] for r in batch} - {None}, {r[1] for r in before.collect()}
        want = {n: "updated" if n in wanted else "kept" for n in old} | dict.fromkeys(wanted - old, "inserted")
        assert {r.entry: r.status for r in got if r.table_name == table} == want
    assert all((r.modified_at.year == 2030) == (r.status != "kept") for r in got)
    assert {r.status for r in got if r.table_name == "subject"} == {"updated"}
    assert {r.entry for r in got if r.table_name == "lang"} == {r.lang_code for r in read_table(spark, sf001, "language_list").collect()}


def test_sign_ups(spark):
    people = "user_id long, first_name string, last_name string, gender string, email string, birthday string, role string, modified_at timestamp_ntz"
    readers = spark.createDataFrame([(7, "A", "A", "n", "Ann@example.org", None, "USER", None)], people)
    pictures = spark.createDataFrame([(7, "old")], "user_id long, pfp_url string")
    asked = [(5, "bo@example.org"), (2, "ann@EXAMPLE.org"), (9, "Bo@example.org"), (3, "cy@example.org"), (4, None)]
    asked = spark.createDataFrame([(*a, "X", "X", "n", None, "USER") for a in asked], "n long, email string, first_name string, last_name string, gender string, birthday string, role string")
    report, new = maintenance.sign_up(readers, pictures, asked, "n", "2026-01-01", "new")
    assert sorted((r.n, r.status, r.user_id) for r in report.collect()) == [(2, "known", 7), (3, "inserted", 8), (5, "inserted", 9), (9, "known", 9)]
    assert sorted(map(tuple, new["pfp"].collect())) == [(7, "old"), (8, "new"), (9, "new")]
    assert {r.user_id: r.email for r in new["library_user"].collect()} == {7: "Ann@example.org", 8: "cy@example.org", 9: "bo@example.org"}
    again, unchanged = maintenance.sign_up(new["library_user"], new["pfp"], asked, "n", "2026-02-01", "newer")
    assert sorted((r.n, r.status, r.user_id) for r in again.collect()) == [(2, "known", 7), (3, "known", 8), (5, "known", 9), (9, "known", 9)]
    assert unchanged["pfp"].count() == 3


@pytest.mark.parametrize("width", [2, 7, 4096])
def test_running_peaks(spark, width):
    """One work has a third of all rows."""
    rng = random.Random(width)
    rows = [(rng.choice([1, 1, rng.randrange(2, 12)]), seq, rng.choice(["BOOK"] * 9 + ["EBOOK"]), rng.randrange(1, 50)) for seq in rng.sample(range(1, 2000), 600)]
    want = {}
    for work, _, medium, count in sorted(rows, key=lambda r: r[1]):
        peak, _, n, total = want.get(work, (0, "", 0, 0))
        want[work] = (max(peak, count) if medium == "BOOK" else 1, medium, n + 1, total + count)
    frame = spark.createDataFrame(rows, "work_id long, seq long, medium string, checkouts int")
    assert {r[0]: tuple(r)[1:] for r in running_peaks(frame, width).collect()} == want
    assert running_peaks(frame.limit(0), width).count() == 0
