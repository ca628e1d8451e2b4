"""Laws the built tables must satisfy, on the test tables and the odd-rows copy."""

import pytest
from pyspark.sql import functions as F

from libroflow.plans import jobs, library, maintenance, reports
from libroflow.plans.publish import Library, ValidationError
from libroflow.sources.tables import TableFolder
from libroflow.streaming import feeds


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_catalogue_keys_are_unique_and_resolve(spark, folder):
    works = library.work_table(spark, folder)
    assert works.count() == works.select("work_id").distinct().count() == works.select("isbn").distinct().count()
    assert works.where(F.col("isbn").isNull() | F.col("title").isNull()).count() == 0
    pubs = library.publisher_table(spark, folder)
    assert works.join(pubs, "publisher_id", "left_anti").count() == 0
    assert pubs.select("publisher_name").distinct().count() == pubs.count()


def test_every_dump_line_is_a_record_or_a_reject(spark, folder):
    latest = library.latest_dump_lines(spark, folder).count()
    assert library.catalogue_records(spark, folder).count() + library.catalogue_rejects(spark, folder).count() == latest


def test_every_activity_line_lands_once(spark, folder):
    t = TableFolder(spark, folder)
    total = t.rating_lines.count() + t.reading_log_lines.count()
    placed = (
        library.rating_table(spark, folder).count()
        + library.listing_table(spark, folder).count()
        + library.activity_rejects(spark, folder).count()
    )
    assert placed == total


def test_loans_conserve_monthly_counts_and_fall_in_their_month(spark, folder):
    lend = library.lending_job(spark, folder)
    matched = lend.checkout_work_match.join(lend.copies_per_work.select("work_id"), "work_id", "left_semi")
    want = {(r.work_id, r.year, r.month): r.n for r in matched.groupBy("work_id", "year", "month").agg(F.sum("checkouts").alias("n")).collect()}
    loans = lend.loan_table.join(lend.inventory_items.select("item_id", "work_id"), "item_id")
    got = {
        (r.work_id, r.y, r.m): r.n
        for r in loans.groupBy("work_id", F.year("loaned_at").alias("y"), F.month("loaned_at").alias("m")).agg(F.count("*").alias("n")).collect()
    }
    assert got == want
    assert loans.count() == loans.select("loan_id").distinct().count()


def test_returns_follow_loans(spark, folder):
    lend = library.lending_job(spark, folder)
    j = lend.loan_table.join(lend.loan_return_table, "loan_id")
    gap = (F.unix_timestamp("returned_at") - F.unix_timestamp("loaned_at")) / 60
    bad = j.where((gap < 1440) | (gap > 14 * 1440 + 23 * 60 + 59) | (F.col("returned_at") != F.date_trunc("minute", "returned_at") + (F.col("loaned_at") - F.date_trunc("minute", "loaned_at"))))
    assert bad.count() == 0


def test_peak_demand_example(spark):
    from libroflow.plans.lending import LendingJob

    # Made-up matched rows for one work: BOOK 9, EBOOK 4, BOOK 3 in that order.
    rows = spark.createDataFrame(
        [(1, 1, 7, "x", "BOOK", 2020, 1, 9), (2, 2, 7, "x", "EBOOK", 2020, 2, 4), (3, 3, 7, "x", "BOOK", 2020, 3, 3)],
        "line_no long, seq long, work_id long, matched_isbn string, medium string, year int, month int, checkouts int",
    )
    job = LendingJob.__new__(LendingJob)
    job.stages = None
    job.__dict__["checkout_work_match"] = rows
    r = job.peak_demand.collect()[0]
    assert (r.peak, r.medium, r.n_rows, r.total_checkouts) == (3, "BOOK", 3, 16)


def test_published_tables_validate(spark, folder):
    lib = Library(spark, folder)
    assert lib.row_checks().count() == 0
    # Works may use codes that the language list lacks; publishing adds them.
    unlisted = {r.language_id for r in lib.unlisted_languages.collect()}
    assert {(r.table_name, r.column_name, r.key_value, r.problem) for r in lib.key_checks().collect()} == {
        ("work", "language_id", code, "orphan") for code in unlisted}


def test_loans_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    n = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(reports, "LOANS_PER_TASK", 3)
    # Made-up loans: copy 1 has two at its latest time, both returned; the last of copy 2 is open; those of copy 3 have
    # no time; copies 4 and None were never loaned; copy 5 has many loans, and its last was returned twice.
    times = {1: (1, "2025-01-01"), 2: (1, "2025-02-01"), 3: (1, "2025-02-01"), 4: (2, "2025-01-01"), 5: (2, "2025-03-01"), 6: (3, None)}
    times |= {i: (5, f"2025-{1 + i % 12:02d}-01") for i in range(7, 3 * n)} | {3 * n: (5, "2025-12-31")}
    loans = spark.createDataFrame([(k, *v) for k, v in times.items()], "loan_id long, item_id long, loaned_at string").withColumn(
        "loaned_at", F.col("loaned_at").cast("timestamp_ntz"))
    returns = spark.createDataFrame([(i,) for i in (2, 3, 4, 6, 3 * n, 3 * n)], "loan_id long")
    items = spark.createDataFrame([(i, 10 * (i or 6)) for i in (1, 2, 3, 4, 5, None)], "item_id long, work_id long")
    found = reports.available_copies(items, loans, returns)
    assert {r.work_id: r.available for r in found.collect()} == {10: 2, 40: 1, 50: 1, 60: 1}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(loan_id" in plan and f", {n}), REPARTITION_BY_NUM" in plan


def test_publish_refuses_broken_tables(spark, sf001, scratch):
    lib = Library(spark, sf001)
    broken = lib.tables()
    # A made-up duplicate work row.
    broken["work"] = broken["work"].unionByName(broken["work"].limit(1))
    lib.tables = lambda: broken
    with pytest.raises(ValidationError):
        lib.publish(scratch + "/out")
    import os
    assert not os.path.exists(scratch + "/out")


def test_upserts_are_idempotent(spark, sf001):
    lib = Library(spark, sf001)
    cat = lib.cat
    batch = lib.inputs.work_upserts
    first = maintenance.apply_work_upserts(lib.work, cat.publisher_table, cat.author_table, cat.work_author_table, cat.work_subject_table, batch, "2026-01-01 00:00:00")
    second = maintenance.apply_work_upserts(first["work"], first["publisher"], first["author"], first["work_author"], first["work_subject"], batch, "2026-02-01 00:00:00")
    for name in ("work", "publisher", "author", "work_author", "work_subject"):
        cols = [c for c in first[name].columns if c not in ("modified_at", "added_at")]
        assert sorted(first[name].select(cols).collect()) == sorted(second[name].select(cols).collect()), name
    works = first["work"]
    assert works.count() == works.select("isbn").distinct().count()
    last = batch.groupBy("isbn").agg(F.max_by("title", "batch_seq").alias("t"))
    assert works.join(last, "isbn").where(F.col("t") != F.col("title")).count() == 0


def test_cascade_delete_counts(spark, sf001):
    got = {r.table_name: r.n_rows for r in jobs.cascade_delete_works(spark, sf001, languages=["eng"]).collect()}
    assert set(got) == {"work", "work_author", "work_subject", "rating", "listing", "blocked"}
    lib = Library(spark, sf001)
    eng = lib.tables()["work"].where("language_id = 'eng'")
    blocked = eng.join(lib.lend.inventory_items, "work_id", "left_semi").count()
    assert got["blocked"] == blocked and got["work"] == eng.count() - blocked


def test_versioned_summary_switch(spark, sf001, scratch):
    root = scratch + "/avail"
    a = maintenance.write_new_version(jobs.available_copies(spark, sf001), root)
    b = maintenance.write_new_version(jobs.available_copies(spark, sf001).limit(3), root)
    assert maintenance.committed_versions(spark, root) == [1, 2]
    assert maintenance.read_current(spark, root).count() == b.count() == 3 and a.count() > 3


def test_streams_equal_batch(spark, sf001, scratch):
    t = TableFolder(spark, sf001)
    src = scratch + "/log"
    t.reading_log_lines.select("line_no", "line").repartitionByRange(5, "line_no").write.parquet(src)
    survivors = library.lending_job(spark, sf001).survivors
    ck, out = scratch + "/ck", scratch + "/out"
    got = feeds.reading_status_counts_stream(spark, src, survivors, ck, out, files_per_batch=2)
    want = jobs.reading_status_counts(spark, sf001)
    assert sorted(got.collect()) == sorted(want.select(got.columns).collect())
    # Restarting on the same checkpoint with no new files changes nothing.
    again = feeds.reading_status_counts_stream(spark, src, survivors, ck, out, files_per_batch=2)
    assert sorted(again.collect()) == sorted(got.collect())

    csrc = scratch + "/co"
    t.checkout_lines.select("line_no", "line").repartitionByRange(4, "line_no").write.parquet(csrc)
    monthly = feeds.monthly_checkouts_stream(spark, csrc, scratch + "/ck2", scratch + "/out2", scratch + "/q")
    assert sorted(monthly.collect()) == sorted(jobs.monthly_checkouts_by_medium(spark, sf001).select(monthly.columns).collect())
    assert spark.read.parquet(scratch + "/q").count() == library.checkout_rejects(spark, sf001).count()


def held_out_results(rows, key, text, label):
    """Train on four fifths of labelled rows (by a hash of the key) and predict the rest: the share of right
    answers, the share of rows without an answer, and the most frequent label's share."""
    from libroflow.operators.langdetect import detect_language, fit

    held = F.abs(F.xxhash64(key)) % 5 == 0
    test = rows.where(held)
    pred = detect_language(test, key, text, fit(rows.where(~held), text, label)).join(test.select(key, label), key)
    n, undecided, right = pred.agg(F.count("*"), F.count_if(F.col("language_id").isNull()), F.count_if(F.col("language_id") == F.col(label))).first()
    assert n >= 1000
    return right / (n - undecided), undecided / n, test.groupBy(label).count().agg(F.max("count")).first()[0] / n


def test_title_languages_held_out(spark, data_root):
    """Declared languages hardly follow the titles here, so the most frequent one is what can be known. Rare ones count too."""
    titles = library.catalogue_job(spark, data_root + "/sf0.1").language_training
    right, undecided, most_frequent = held_out_results(titles, "edition_key", "title", "label")
    assert right >= most_frequent - 0.02 and undecided <= 0.2


def test_document_languages_held_out(spark, data_root):
    docs = spark.read.parquet(data_root + "/sf0.1/documents.parquet").where("text is not null and lang is not null")
    right, undecided, _ = held_out_results(docs, "doc_id", "text", "lang")
    assert right >= 0.95 and undecided <= 0.2


def test_language_detection_of_odd_texts(spark):
    from libroflow.operators.langdetect import detect_language, fit

    # Made-up titles.
    words = {"eng": "the river of stone night garden", "fra": "la rivière été mémoire pierre île", "ukr": "річка і сад над старим містом"}
    titles = [(" ".join(w.split()[i % 6:] + w.split()[:i % 6]), label) for label, w in words.items() for i in range(50)]
    rows = spark.createDataFrame([*titles, (None, "eng"), ("no label", None), ("", "fra")], "title string, label string")
    model = fit(rows, "title", "label")
    asked = [(1, "  THE\n  Stone "), (2, "été"), (3, "старим"), (4, None), (5, ""), (6, "12 - 3"), (7, "river " * 100_000), (7, "la mémoire")]
    got = detect_language(spark.createDataFrame(asked, "id long, title string"), "id", "title", model).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "eng"), (2, "fra"), (3, "ukr"), (4, None), (5, None), (6, None), (7, "eng"), (7, "fra")]
    nothing = fit(rows.limit(0), "title", "label")
    assert {r.language_id for r in detect_language(rows, "label", "title", nothing).collect()} == {None}


def test_language_detection_recovers_clean_labels(spark):
    """On made-up titles whose label matches their language, held-out titles are classified
    correctly."""
    from libroflow.operators.langdetect import detect_language, fit

    words = {
        "eng": "the river of stone night garden silver house old road with and northern".split(),
        "fra": "la le des rivière château jardin été mémoire pierre île nuit maison".split(),
        "deu": "der die das straße brücke grüße stein wald fluss haus nacht über".split(),
    }
    rows = []
    for label, ws in words.items():
        for i in range(600):
            title = " ".join(ws[(i * k + k * k) % len(ws)] for k in range(1, 4))
            rows.append((f"{label}{i}", title, label))
    df = spark.createDataFrame(rows, "key string, title string, label string")
    held = F.abs(F.xxhash64("key")) % 5 == 0
    model = fit(df.where(~held), "title", "label")
    test = df.where(held)
    pred = detect_language(test, "key", "title", model).join(test, "key")
    n = pred.count()
    assert pred.where(F.col("language_id") == F.col("label")).count() >= 0.95 * n


def test_csv_roundtrip_equals_work_table(spark, sf001, scratch):
    from libroflow.sources.csv_io import read_table_csv, write_table_csv

    works = library.work_table(spark, sf001)
    # Made-up rows with quotes, commas, newlines, Cyrillic and a null title.
    extra = spark.createDataFrame(
        [(10**9, 1, "9780000000002", "ukr", 'Say "hi", friend\nnext line', 1, 0.5, 2000),
         (10**9 + 1, 1, "9780000000019", None, None, None, None, None)],
        "work_id long, publisher_id long, isbn string, language_id string, title string, pages int, weight double, release_year int",
    ).withColumn("modified_at", F.lit("2026-01-01 12:34:56.123456").cast("timestamp_ntz"))
    table = works.unionByName(extra)
    write_table_csv(table, scratch + "/csv")
    back = read_table_csv(spark, scratch + "/csv", table.schema)
    fill = {c: "" for c, t in table.dtypes if t == "string"}
    assert sorted(back.fillna(fill).collect()) == sorted(table.fillna(fill).collect())


def test_rebuild_replaces_outputs(spark, sf001, scratch):
    first = {r.table_name: r.row_count for r in jobs.catalogue_build(spark, sf001, target=scratch).collect()}
    again = {r.table_name: r.row_count for r in jobs.catalogue_build(spark, sf001, target=scratch).collect()}
    assert first == again and len(first) == 7
    assert maintenance.committed_versions(spark, scratch) == [1, 2]
    assert maintenance.read_current(spark, scratch, "work_table").count() == library.work_table(spark, sf001).count()


def test_uncommitted_version_is_skipped(spark, sf001, scratch):
    import os

    root = scratch + "/avail2"
    maintenance.write_new_version(jobs.available_copies(spark, sf001), root)
    # A made-up folder of a write that died before committing.
    os.makedirs(root + "/version-2")
    new = maintenance.write_new_version(jobs.available_copies(spark, sf001).limit(2), root)
    assert maintenance.committed_versions(spark, root) == [1, 3]
    assert maintenance.read_current(spark, root).count() == new.count() == 2


def test_checkout_sequence_is_dense(spark, folder):
    seqs = sorted(r.seq for r in library.book_checkouts(spark, folder).select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))
