"""A new dump under the old ids, and works that are merged, recomputed from their inputs."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from libroflow.plans import jobs, library, maintenance, rollover
from libroflow.plans.publish import Library
from libroflow.sources.catalogue import latest_dump_file
from libroflow.sources.tables import read_table


def test_ids_are_carried(spark):
    keys = "kind string, source_key string, "
    earlier = spark.createDataFrame([("work", "a", 1), ("work", "b", 2), ("work", "c", 9), ("author", "x", 1), ("author", "y", 2)], keys + "id long")
    current = spark.createDataFrame([("work", "b", 50), ("work", "e", 40), ("work", "d", 70), ("author", "x", 1)], keys + "first_line_no long")
    redirects = spark.createDataFrame([("a", "e"), ("c", "x"), ("y", None)], "source_key string, target_key string")
    got = rollover.carry_ids(earlier, current, redirects).drop("first_line_no")
    want = [("author", "x", 1, "kept", 1), ("author", "y", 2, "gone", None), ("work", "a", 1, "merged", 10), ("work", "b", 2, "kept", 2),
            ("work", "c", 9, "gone", None), ("work", "d", 11, "new", 11), ("work", "e", 10, "new", 10)]
    assert sorted(map(tuple, got.select("kind", "source_key", "id", "status", "current_id").collect())) == want
    again = rollover.carry_ids(got.select("kind", "source_key", "id"), current, redirects)
    assert {(r.kind, r.source_key): r.id for r in again.collect()} == {(k, s): i for k, s, i, *_ in want}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_catalogue_under_the_old_ids(spark, folder, scratch):
    ids = jobs.catalogue_rollover(spark, folder, scratch).collect()
    now = {(r.kind, r.source_key): r.id for r in library.key_ids(spark, folder).collect()}
    assert {(r.kind, r.source_key) for r in ids if r.status in ("kept", "new")} == set(now)
    assert len({(r.kind, r.id) for r in ids}) == len({(r.kind, r.source_key) for r in ids}) == len(ids)
    statuses = Counter(r.status for r in ids)
    assert statuses["kept"] and statuses["new"]
    lines = read_table(spark, folder, "catalogue_lines")
    assert lines.where(F.col("dump_file") < latest_dump_file(lines)).count() >= statuses["kept"]
    # The same works as in a build of its own, each under its carried id.
    carried = {now[r.kind, r.source_key]: r.id for r in ids if r.kind == "work" and (r.kind, r.source_key) in now}
    works = {r.isbn: r.work_id for r in maintenance.read_current(spark, scratch, "work_table").collect()}
    assert works == {r.isbn: carried[r.work_id] for r in library.work_table(spark, folder).collect()}
    saved = maintenance.read_current(spark, scratch, "ids").select("kind", "source_key", "id")
    assert {tuple(r)[:3] for r in jobs.catalogue_rollover(spark, folder, scratch + "/b", saved).collect()} == {tuple(r)[:3] for r in ids}


def test_merged_works(spark, folder, scratch):
    lib = Library(spark, folder)
    cat, lend = lib.cat, lib.lend
    works, groups = {r.work_id for r in lib.work.collect()}, defaultdict(set)
    for r in cat.shared_isbn_work_groups.collect():
        groups[r.group_id].add(r.work_id)
    stays = {w: min(g & works) for g in groups.values() if g & works for w in g}
    ids = {r.source_key: r.id for r in cat.key_ids.where("kind = 'work'").collect()}

    want = {w: [sorted(k for k, v in stays.items() if v == w != k), 0, 0, 0, set()] for w in works if stays.get(w, w) == w}
    for i, table in ((1, lend.rating_table), (2, lend.listing_table)):
        for r in table.select("work_id").collect():
            want[stays.get(r.work_id, r.work_id)][i] += 1
    for r in lend.activity_checked.where("reason = 'unknown_work'").collect():
        if ids.get(r.work_key) in stays:
            want[stays[ids[r.work_key]]][1 if r.source == "rating" else 2] += 1
    for r in lend.checkout_work_match.collect():
        want[stays.get(r.work_id, r.work_id)][3] += r.checkouts
    for r in cat.work_author_table.collect():
        want[stays.get(r.work_id, r.work_id)][4].add(r.author_id)
    got = jobs.merge_duplicate_works(spark, folder, scratch).collect()
    assert {r.work_id: list(r)[1:] for r in got} == {w: [*v[:4], len(v[4])] for w, v in want.items()}

    new = {n: maintenance.read_current(spark, scratch, n) for n in ("work", "work_author", "work_subject", "rating", "listing", "inventory_item")}
    assert all(t.join(new["work"], "work_id", "left_anti").isEmpty() for t in new.values())
    assert new["rating"].count() == new["rating"].select("rating_id").distinct().count() == sum(r.n_ratings for r in got)
    assert new["listing"].columns == lend.listing_table.columns and new["inventory_item"].count() == lend.inventory_items.count()
