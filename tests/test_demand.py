"""Demand that is matched by title, and demand that is forecast."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from libroflow.plans import jobs, library
from libroflow.plans.forecast import forecast_checkouts


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_by_title_and_author(spark, data_root, name):
    lend = library.lending_job(spark, f"{data_root}/{name}")
    authors, fits = {r.author_id: r.full_name for r in lend.cat.author_table.collect()}, defaultdict(set)
    titles = {r.work_id: r.title for r in lend.cat.work_table.collect()}
    for r in lend.cat.work_author_table.collect():
        fits[tuple(words(titles[r.work_id])), frozenset(words(authors[r.author_id]))].add(r.work_id)
    matched, want = {r.line_no for r in lend.checkout_work_match.collect()}, {}
    for r in lend.checkout_checked.where("reason is null").collect():
        if r.line_no not in matched and (r.materialtype or "").upper() in ("BOOK", "EBOOK", "AUDIOBOOK", "BOOK, ER"):
            title, creator = words((r.title or "").split(" / ")[0]), words(r.creator)
            found = fits.get((tuple(title), frozenset(creator)), set()) if title and creator else set()
            want[r.line_no] = (len(found), min(found) if len(found) == 1 else None)
    got = library.checkout_title_match(spark, f"{data_root}/{name}").collect()
    assert {r.line_no: (r.n_works, r.work_id) for r in got} == want and len(got) == len(want)
    assert any(n == 1 for n, _ in want.values())


def test_forecast_beats_the_last_year(spark, data_root):
    rows = library.checkout_work_match(spark, data_root + "/sf0.1").withColumn("at", F.col("year") * 12 + F.col("month") - 1)
    last = rows.agg(F.max("at")).first()[0]
    demand = Counter()
    for r in rows.groupBy("work_id", "at").agg(F.sum("checkouts").alias("n")).collect():
        demand[r.work_id, r["at"]] = r.n
    got = forecast_checkouts(rows.where(F.col("at") <= last - 12).drop("at")).collect()
    assert len(got) >= 1000 and {r.year * 12 + r.month - 1 for r in got} == set(range(last - 11, last + 1))
    plain = {w: sum(demand[w, m] for m in range(last - 23, last - 11)) / 12 for w in {r.work_id for r in got}}
    error = sum((demand[r.work_id, r.year * 12 + r.month - 1] - r.forecast) ** 2 for r in got)
    assert error <= sum((demand[w, m] - guess) ** 2 for w, guess in plain.items() for m in range(last - 11, last + 1))


def test_forecast_follows_demand(spark):
    def forecast(rows):
        return {(r.work_id, r.year, r.month): r.forecast for r in forecast_checkouts(spark.createDataFrame(rows, "work_id long, year int, month int, checkouts int")).collect()}

    # Made up: a work that doubled two years ago keeps its new demand.
    rising = [(1, y, m, 2 if y < 2022 else 40) for y in range(2015, 2024) for m in range(1, 13)]
    assert forecast(rising) == {(1, 2024, m): 40.0 for m in range(1, 13)}
    assert forecast([(1, 2020, 11, 24), (1, 2020, 11, 12)]) == {(1, 2020 + (m > 12), (m - 1) % 12 + 1): 36.0 for m in range(12, 24)}
    assert forecast([]) == {}


def test_forecast_of_every_matched_work(spark, sf001):
    got = jobs.checkout_forecast(spark, sf001)
    assert got.where("forecast is null or forecast < 0").isEmpty()
    assert got.count() == 12 * library.checkout_work_match(spark, sf001).select("work_id").distinct().count()
