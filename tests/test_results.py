"""Results of single steps against what their rules say, recomputed from their inputs."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from libroflow.functions.measures import record_timestamp
from libroflow.operators.keys import next_ids
from libroflow.plans import jobs, library
from libroflow.sources.tables import read_table


@pytest.fixture(scope="module")
def lend(spark, sf001):
    return library.lending_job(spark, sf001)


def test_works_per_publisher(spark, sf001, lend):
    names = {r.publisher_id: r.publisher_name for r in lend.cat.publisher_table.collect()}
    isbns = defaultdict(list)
    for w in lend.cat.work_table.collect():
        isbns[names[w.publisher_id]].append(w.isbn)
    got = jobs.publisher_work_counts(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted((name, len(found), min(found)) for name, found in isbns.items())


def test_works_per_author(spark, sf001, lend):
    isbn, names = {w.work_id: w.isbn for w in lend.cat.work_table.collect()}, {a.author_id: a.full_name for a in lend.cat.author_table.collect()}
    isbns = defaultdict(list)
    for link in lend.cat.work_author_table.collect():
        isbns[names[link.author_id]].append(isbn[link.work_id])
    got = jobs.author_work_counts(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted((name, len(found), min(found)) for name, found in isbns.items())


def test_work_medium(lend):
    media = defaultdict(set)
    for item in lend.inventory_items.collect():
        media[item.work_id].add(item.medium)
    got = {r.work_id: r.medium for r in lend.work_medium.collect()}
    assert got == {w.work_id: min(media[w.work_id] - {"BOOK"}, default="BOOK") for w in lend.cat.work_table.collect()}
    assert len(set(got.values())) == 3


def test_next_ids_follow_the_greatest(spark):
    new = spark.createDataFrame([("c", 900_000), ("a", 5), ("b", 70)], "name string, place long")
    for old, want in (([(3,), (40,), (7,)], {"a": 41, "b": 42, "c": 43}), ([], {"a": 1, "b": 2, "c": 3})):
        got = next_ids(spark.createDataFrame(old, "id long"), "id", new, "place", "id")
        assert {r.name: r.id for r in got.collect()} == want


def test_record_timestamp_falls_back(spark):
    rows = [("2020-01-02T03:04:05", "2021-01-01", 2020), ("soon", "2021-01-01", 2021), (None, "2021-01-01", 2021), (None, "x", 2026), (None, None, 2026)]
    frame = spark.createDataFrame(rows, "created string, modified string, year int")
    got = frame.select("year", record_timestamp(F.col("created"), F.col("modified"), "2026-01-01 00:00:00").alias("t")).collect()
    assert [r.t.year for r in got] == [r.year for r in got]


def test_copies_follow_demand(lend):
    copies = defaultdict(list)
    for item in lend.inventory_items.orderBy("item_id").collect():
        copies[item.work_id].append(item.copy_no)
    offsets = Counter()
    for r in lend.peak_demand.collect():
        n, peak = len(copies.pop(r.work_id, [])), r.peak
        low, high = (1, 1) if r.medium != "BOOK" else (peak - 2, peak + 4) if peak > 5 else (peak - 1, peak + 2) if peak >= 3 else (peak, peak)
        assert low <= n <= high
        offsets[n - peak] += r.medium == "BOOK" and peak > 5
    assert not copies and len(+offsets) > 3  # drawn over the range


def test_ratings_and_listings_keep_their_day(lend):
    for table, base, key, at in ((lend.rating_table, lend.ratings_base, "rating_id", "rated_at"), (lend.listing_table, lend.listings_base, "listing_id", "listed_at")):
        days = {r[key]: r["date"] for r in base.collect()}
        times = {r[key]: r[at] for r in table.collect()}
        assert {k: t.date() for k, t in times.items()} == days
        hours = Counter(t.hour for t in times.values())
        assert len(hours) == 24 and max(hours.values()) < 3 * len(times) / 24


def test_readers_are_spread_over_the_pool(lend):
    readers = {r.user_id for r in lend.reader_table.collect()}
    used = Counter()
    for table in (lend.rating_table, lend.listing_table, lend.loan_table):
        used.update(r.user_id for r in table.select("user_id").collect())
    assert set(used) == readers and 1 <= min(used) and max(used) <= lend.pool_size
    assert len(readers) > 0.9 * lend.pool_size and max(used.values()) < 4 * sum(used.values()) / lend.pool_size


def test_readers(spark, sf001, lend):
    known = {tuple(r) for r in read_table(spark, sf001, "reader_names").select("gender", "first_name", "last_name").collect()}
    people = lend.reader_table.collect()
    assert all((p.gender, p.first_name, p.last_name) in known for p in people)
    shares = Counter(p.gender for p in people)
    assert all(abs(shares[g] / len(people) - share) < 0.05 for g, share in {"f": 4 / 9, "m": 4 / 9, "n": 1 / 9}.items())
    years = [p.birthday.year for p in people]
    assert 1960 <= min(years) and max(years) <= 2021
    assert abs(sum(1975 <= y <= 2010 for y in years) / len(years) - 0.8) < 0.1
    assert len({p.email.lower() for p in people}) == len(people)


def test_found_titles_come_from_the_index(spark, sf001):
    cat = library.catalogue_job(spark, sf001)
    found = jobs.search_titles(cat, spark.createDataFrame([("stone river",)], "query string"))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    titles = {r.work_id: r.title for r in cat.work_table.select("work_id", "title").collect()}
    got = found.collect()
    assert got and all(titles[r.work_id] == r.title for r in got)
