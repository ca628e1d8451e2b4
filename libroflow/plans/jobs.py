"""Reports, checks, builds and maintenance jobs as functions of ``(spark, folder)``.

``folder`` holds the raw inputs as ``{name}.parquet``. Jobs that write take a ``target``
folder; when it is omitted they write under the session's checkpoint folder, which on a
cluster is shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libroflow.functions.trigrams import trigram_set
from libroflow.operators import sketches
from libroflow.operators.similarity import jaccard_join, search
from libroflow.plans import deletion, duplicates, maintenance, reports, rollover, warehouse
from libroflow.plans.catalogue import DEFAULT_AS_OF, DEFAULT_SEED, CatalogueJob
from libroflow.plans.forecast import forecast_checkouts
from libroflow.plans.integrity import BLOCKING, PRIMARY_KEYS
from libroflow.plans.lending import DEFAULT_OPEN_RATE
from libroflow.plans.library import catalogue_job, lending_job
from libroflow.plans.publish import Library, default_target, write_tables
from libroflow.sources.catalogue import latest_dump_file
from libroflow.sources.csv_io import read_table_csv, write_table_csv
from libroflow.sources.raw_files import newest_files, read_feed
from libroflow.sources.tables import TableFolder

DEFAULT_DELETE_LANGUAGES = ("lat",)
# Later than any row of a build with default parameters, so that the edits count as changes.
DEFAULT_EDITED_AT = "2026-01-02 00:00:00"


# -- reports ------------------------------------------------------------------------------------

def work_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count, mean and spread per rated work."""
    return reports.work_rating_summary(lending_job(spark, folder).rating_table)


def reading_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per work and reading status."""
    return reports.reading_status_counts(lending_job(spark, folder).listing_table)


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and listings per calendar month."""
    lend = lending_job(spark, folder)
    return reports.monthly_activity(lend.rating_table, lend.listing_table)


def monthly_checkouts_by_medium(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout totals per calendar month and medium."""
    return reports.monthly_checkouts_by_medium(lending_job(spark, folder).book_checkouts)


def top_checked_out_works(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` works with the most matched checkouts."""
    lend = lending_job(spark, folder)
    return reports.top_checked_out_works(lend.peak_demand, lend.cat.work_table, k)


def available_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies available for loan per work."""
    lend = lending_job(spark, folder)
    return reports.available_copies(lend.inventory_items, lend.loan_table, lend.loan_return_table)


def publisher_work_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Works per publisher with a representative ISBN."""
    cat = catalogue_job(spark, folder)
    return reports.publisher_work_counts(cat.work_table, cat.publisher_table)


def author_work_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Works per author with a representative ISBN."""
    cat = catalogue_job(spark, folder)
    return reports.author_work_counts(cat.author_table, cat.work_author_table, cat.work_table)


def reader_loan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, distinct works, open loans and average loan length per reader."""
    lend = lending_job(spark, folder)
    return reports.reader_loan_history(lend.loan_table, lend.loan_return_table, lend.inventory_items)


def overdue_loans(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, max_days: int = 14) -> DataFrame:
    """Loans out for more than ``max_days`` as of ``as_of``."""
    lend = lending_job(spark, folder)
    return reports.overdue_loans(lend.loan_table, lend.loan_return_table, as_of, max_days)


def checkout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected checkouts of each work in each of the coming twelve months."""
    return forecast_checkouts(lending_job(spark, folder).checkout_work_match)


def redirect_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The record that each merged record's redirects lead to."""
    return catalogue_job(spark, folder).redirect_targets


def subject_use(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's share of checkouts compared with its share of the collection."""
    lend = lending_job(spark, folder)
    return reports.subject_use(lend.cat.subject_table, lend.cat.classified_works, lend.checkout_work_match)


def work_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per work for the web catalogue's search and filters."""
    lib = Library(spark, folder)
    cat, lend = lib.cat, lib.lend
    return reports.work_documents(
        lib.work, lib.inputs.language_list, cat.publisher_table, cat.author_table, cat.work_author_table, cat.subject_table,
        cat.work_subject_table, lend.rating_table, lend.listing_table,
        reports.available_copies(lend.inventory_items, lend.loan_table, lend.loan_return_table))


def language_table_build(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """The language table, written as the next version of ``{target}/lang`` and returned."""
    t = TableFolder(spark, folder)
    lang = reports.language_table(t.language_list, t.language_speakers, as_of)
    return maintenance.write_new_version(lang, f"{(target or default_target(spark, 'languages'))}/lang")


# -- sketches ---------------------------------------------------------------------------------

def approx_monthly_distinct_works(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct works listed per month."""
    parsed = lending_job(spark, folder).activity_lines_parse
    rows = parsed.where(
        (F.col("source") == "reading_log") & F.col("date").isNotNull() & F.col("work_key").isNotNull()
    ).select(F.trunc("date", "month").alias("month"), "work_key")
    return sketches.approx_distinct_by(rows, "month", "work_key").select(
        "month", F.col("distinct_count").alias("distinct_works")
    )


def approx_checkout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of checkout counts per medium."""
    books = lending_job(spark, folder).book_checkouts
    q = sketches.approx_quantiles_by(books, "medium", "checkouts", [0.5, 0.9])
    return q.select("medium", "n_rows", F.col("q0").cast("int").alias("p50"), F.col("q1").cast("int").alias("p90"))


def heavy_hitter_works(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Works with at least ``share`` of all reading-log lines."""
    parsed = lending_job(spark, folder).activity_lines_parse
    keys = parsed.where((F.col("source") == "reading_log") & F.col("work_key").isNotNull()).select("work_key")
    return sketches.heavy_hitters(keys, "work_key", share)


# -- search and export ----------------------------------------------------------------------

def search_titles(cat: CatalogueJob, queries: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``query, work_id, title, similarity`` for every (query, work) pair whose title trigram
    sets have Jaccard similarity at least ``threshold``. The index of titles is stored by the first search."""
    asked = queries.select(F.col("query")).where(F.col("query").isNotNull()).distinct().select("query", trigram_set(F.col("query")).alias("tokens"))
    return search(cat.title_index(min(threshold, 0.3)), asked, "query", threshold)


def trigram_search(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Catalogue works whose titles resemble the titles of the pending catalogue edits: the
    fuzzy lookup an editor runs before creating a work that may already exist."""
    edits = TableFolder(spark, folder).work_upserts.select(F.col("title").alias("query"))
    return search_titles(catalogue_job(spark, folder), edits, threshold)


def search_names(entries: DataFrame, queries: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``query, kind, entity_id, name, similarity`` for every ``query`` and entry (``kind, entity_id, name``)
    whose trigram sets have Jaccard similarity at least ``threshold``."""
    asked = queries.where(F.col("query").isNotNull()).distinct().select("query", trigram_set(F.col("query")).alias("tokens"))
    named = entries.select(F.struct("kind", "entity_id", "name").alias("entry"), trigram_set(F.col("name")).alias("tokens"))
    return jaccard_join(asked, "query", named, "entry", threshold).select("query", "entry.*", "similarity")


def name_search(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Authors, publishers, languages and subjects with names like those in the pending catalogue
    edits: what an editor looks up before adding an entry."""
    cat, inputs = catalogue_job(spark, folder), TableFolder(spark, folder)
    kinds = [
        ("author", cat.author_table, "author_id", "full_name"), ("publisher", cat.publisher_table, "publisher_id", "publisher_name"),
        ("language", inputs.language_list, "lang_code", "lang_name"), ("subject", cat.subject_table, "subject_id", "subject_name"),
    ]
    parts = [t.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("entity_id"), F.col(name).alias("name")) for kind, t, key, name in kinds]
    names = F.explode(F.array("author_name", "publisher_name")).alias("query")
    return search_names(reduce(DataFrame.unionByName, parts), inputs.work_upserts.select(names), threshold)


def load_raw_dumps(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the newest rating, reading-log and checkout file of ``folder`` into the line tables that the other
    jobs read, written as the next version of ``target``; returns ``feed, line_no, line``.

    A gzip file is unpacked by one task, as the format demands; its lines are spread after that."""
    found = {feed: read_feed(spark, path) for feed, path in newest_files(spark, folder).items()}
    target = target or default_target(spark, "raw")
    write_tables(spark, [(f"{feed}_lines.parquet", lines) for feed, lines in found.items()], target)
    loaded = TableFolder(spark, maintenance.current_version(spark, target))
    none = spark.createDataFrame([], "feed string, line_no long, line string")
    return reduce(DataFrame.unionByName, [getattr(loaded, f"{feed}_lines").select(F.lit(feed).alias("feed"), "line_no", "line") for feed in found], none)


def work_csv_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The work table written as quoted CSV to a new folder and read back with its schema."""
    works = catalogue_job(spark, folder).work_table
    path = f"{target or default_target(spark, 'csv')}/work-{uuid.uuid4().hex}"
    write_table_csv(works, path)
    return read_table_csv(spark, path, works.schema)


# -- integrity, builds, publishing ------------------------------------------------------------

def row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the library tables that break value rules."""
    return Library(spark, folder).row_checks()


def key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys and orphaned foreign keys across the library tables."""
    return Library(spark, folder).key_checks()


def catalogue_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The six catalogue tables and the catalogue quarantine, written; row counts returned."""
    return Library(spark, folder).catalogue_build(target or default_target(spark, "catalogue"))


def activity_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The rating and listing tables and the activity quarantine, written."""
    return Library(spark, folder).activity_build(target or default_target(spark, "activity"))


def circulation_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copies, loans, returns, readers and the checkout quarantine, written."""
    return Library(spark, folder).circulation_build(target or default_target(spark, "circulation"))


def library_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The fourteen library tables, validated and replaced parents first."""
    return Library(spark, folder).publish(target or default_target(spark, "library"))


def library_refresh(
    spark: SparkSession, folder: str, target: str | None = None, *, as_of: str = DEFAULT_AS_OF, seed: int = DEFAULT_SEED,
    pool_size: int | None = None, open_rate: float = DEFAULT_OPEN_RATE,
) -> DataFrame:
    """Every table and summary of the library rebuilt from the raw dumps. ``pool_size`` is the number of readers that activity is
    spread over (by default it follows the activity), and ``open_rate`` the share of loans that are not returned."""
    return Library(spark, folder, as_of=as_of, seed=seed, pool_size=pool_size, open_rate=open_rate).refresh(target or default_target(spark, "refresh"))


# -- maintenance --------------------------------------------------------------------------

def publisher_get_or_create(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publishers the edit batch needs that do not exist yet."""
    pubs = catalogue_job(spark, folder).publisher_table
    batch = TableFolder(spark, folder).work_upserts
    return maintenance.get_or_create(pubs, "publisher_id", "publisher_name", batch, "publisher_name", "batch_seq", as_of)


def work_upsert_apply(spark: SparkSession, folder: str, target: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply the edit batch; the new versions of publishers, authors, works and links are
    written to new folders under ``target`` and the new work table is returned."""
    lib = Library(spark, folder)
    cat = lib.cat
    new = maintenance.apply_work_upserts(
        lib.work, cat.publisher_table, cat.author_table, cat.work_author_table, cat.work_subject_table,
        lib.inputs.work_upserts, as_of,
    )
    base = f"{target or default_target(spark, 'upserts')}/{uuid.uuid4().hex}"
    write_tables(spark, [(name, new[name]) for name in ("publisher", "author", "work", "work_author", "work_subject")], base)
    return maintenance.read_current(spark, base, "work")


def cascade_delete_works(
    spark: SparkSession, folder: str, languages: Iterable[str] = DEFAULT_DELETE_LANGUAGES, target: str | None = None
) -> DataFrame:
    """Delete the works in ``languages`` with their dependent rows, except works that copies
    block; new versions of the five tables are written and ``table_name, n_rows`` returned."""
    lib = Library(spark, folder)
    tables = lib.tables()
    chosen = maintenance.chosen_by_language(tables["work"], languages)
    kept, blocked = maintenance.cascade_delete_works(tables, chosen, tables["inventory_item"])
    doomed = chosen.join(blocked, "work_id", "left_anti")
    counts = maintenance.deletion_counts(tables, doomed, blocked)
    base = f"{target or default_target(spark, 'deletes')}/{uuid.uuid4().hex}"
    write_tables(spark, list(kept.items()), base)
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def cascade_delete_catalogue(
    spark: SparkSession, folder: str, keys: Mapping[str, Iterable] | None = None, target: str | None = None
) -> DataFrame:
    """What would go with each publisher, language, author and subject, and what copies block. With ``keys`` (table names to
    ids), these are judged and then deleted with all that depends on them, one table after the other; new versions of
    the changed tables are written, and blocked keys stay with everything."""
    tables = Library(spark, folder).published_tables()
    counts = {"n_works": "work", "n_author_links": "work_author", "n_subject_links": "work_subject", "n_ratings": "rating", "n_listings": "listing", "n_copies": "inventory_item"}
    judgements, changed = [], {}
    for name in keys or ("publisher", "lang", "author", "subject"):
        (key,) = PRIMARY_KEYS[name]
        judged = deletion.dependents(tables, name)
        if keys:
            judged = judged.where(F.col(key).isin(list(keys[name]))).checkpoint()
            changed |= deletion.delete(tables, name, judged.where(deletion.blockers(judged) == 0).select(key))
            tables = tables | changed
        found = {column: F.col(f"n_{table}") if f"n_{table}" in judged.columns else F.lit(0) for column, table in counts.items()}
        judgements.append(judged.select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), *[n.cast("long").alias(c) for c, n in found.items()],
            (deletion.blockers(judged) == 0).alias("deletable")))
    if changed:
        write_tables(spark, list(changed.items()), target or f"{default_target(spark, 'deletes')}/{uuid.uuid4().hex}")
    return reduce(DataFrame.unionByName, judgements)


def reader_closure(
    spark: SparkSession, folder: str, user_ids: Iterable[int] | None = None, with_returns: bool = False, target: str | None = None
) -> DataFrame:
    """Delete readers (all, if none are named) with their pictures, ratings, listings and loans; new versions of these tables are written.
    A reader with returned loans stays with everything, unless returns are to go too."""
    tables = Library(spark, folder).published_tables()
    blocking = [t for t in BLOCKING if not (with_returns and t == "loan_return")]
    judged = deletion.dependents(tables, "library_user", blocking)
    if user_ids is not None:
        judged = judged.where(F.col("user_id").isin(list(user_ids)))
    judged = judged.withColumn("n_blocking", deletion.blockers(judged, blocking)).checkpoint()
    free = F.col("n_blocking") == 0
    changed = deletion.delete(tables, "library_user", judged.where(free).select("user_id"), blocking)
    write_tables(spark, list(changed.items()), target or f"{default_target(spark, 'closures')}/{uuid.uuid4().hex}")
    gone = [F.when(free, F.col(f"n_{table}")).otherwise(0).cast("long").alias(f"n_{table}s") for table in ("rating", "listing", "loan")]
    return judged.select("user_id", free.alias("deleted"), *gone, "n_blocking")


def name_tables_update(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, edited_at: str = DEFAULT_EDITED_AT, target: str | None = None
) -> DataFrame:
    """Apply the edit batch and the delivered lists to languages, subjects, publishers and authors. Rows that they name are dated
    ``edited_at``; ``table_name, entry, status, modified_at`` tells what happened to each row of the new versions."""
    cat, t = catalogue_job(spark, folder, as_of=as_of), TableFolder(spark, folder)
    speakers = t.language_speakers.groupBy(F.col("lang_code").alias("language_id")).agg(F.max_by("speakers", "pos").cast("long").alias("speakers"))
    themes, batch = t.subject_themes.select(F.col("subject").alias("subject_name")).distinct(), t.work_upserts
    merged = {
        "lang": maintenance.merge_rows(reports.language_table(t.language_list, t.language_speakers, as_of), "language_id", speakers, edited_at),
        "subject": maintenance.merge_rows(cat.subject_table, "subject_name", themes, edited_at),
        "publisher": maintenance.merge_names(cat.publisher_table, "publisher_id", "publisher_name", batch, "publisher_name", "batch_seq", edited_at),
        "author": maintenance.merge_names(cat.author_table, "author_id", "full_name", batch, "author_name", "batch_seq", edited_at)}
    merged = {name: rows.checkpoint() for name, rows in merged.items()}
    write_tables(spark, [(name, rows.drop("status")) for name, rows in merged.items()], target or f"{default_target(spark, 'names')}/{uuid.uuid4().hex}")
    entry = {"lang": "language_id", "subject": "subject_name", "publisher": "publisher_name", "author": "full_name"}
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.col(entry[name]).alias("entry"), "status", "modified_at") for name, rows in merged.items()])


def sign_up_readers(spark: SparkSession, folder: str, sign_ups: DataFrame, order_col: str, edited_at: str = DEFAULT_EDITED_AT, target: str | None = None) -> DataFrame:
    """Add the ``sign_ups`` to the readers. The new readers and their pictures are written as one version, so that no reader is
    ever without a picture; ``order_col, email, status, user_id`` is returned."""
    lib = Library(spark, folder)
    tables = lib.tables()
    report, new = maintenance.sign_up(tables["library_user"], tables["pfp"], sign_ups, order_col, edited_at, lib.pfp_url)
    write_tables(spark, list(new.items()), target or f"{default_target(spark, 'sign-ups')}/{uuid.uuid4().hex}")
    return report


def catalogue_rollover(spark: SparkSession, folder: str, target: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Build the catalogue tables of the newest dump under the ids of the one before, and save the ids with them:
    ``kind, source_key, id, status, current_id``. ``earlier`` has the ids that the last rollover saved; without it, the
    ids follow from the dump before the newest."""
    cat, lines = catalogue_job(spark, folder), TableFolder(spark, folder).catalogue_lines
    root = f"{default_target(spark, 'rollover')}/{uuid.uuid4().hex}"
    if earlier is None:
        newest = latest_dump_file(lines, cat.dump_pattern)
        before = CatalogueJob(lines.where(F.col("dump_file") < newest), *cat.inputs()[1:], as_of=cat.as_of, seed=cat.seed).with_stages(f"{root}/before")
        earlier = before.key_ids
    ids = rollover.carry_ids(earlier, cat.key_ids, cat.redirect_targets).checkpoint()
    new = rollover.under_ids(cat, ids, f"{root}/after")
    names = ("publisher_table", "author_table", "subject_table", "work_table", "work_author_table", "work_subject_table")
    target = target or f"{root}/tables"
    write_tables(spark, [("ids", ids.drop("first_line_no")), *[(name, getattr(new, name)) for name in names]], target)
    return maintenance.read_current(spark, target, "ids")


def merge_duplicate_works(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge works that share ISBNs and move all that points at them; the new tables are written, and every work that stays is
    returned with ``merged_ids, n_ratings, n_listings, total_checkouts, n_authors``."""
    lib = Library(spark, folder)
    report, tables = duplicates.merge_duplicates(lib.lend, lib.work)
    write_tables(spark, list(tables.items()), target or f"{default_target(spark, 'merges')}/{uuid.uuid4().hex}")
    return report


def available_copies_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the available-copies summary as a new version beside the current one and
    switch readers (and the session view ``available_copies``) to it."""
    summary = available_copies(spark, folder)
    return maintenance.write_new_version(summary, root or default_target(spark, "available_copies"), view="available_copies")


def warehouse_update(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bring the warehouse in ``target`` up to date with the library by moving changed rows only; after a rebuild of the library
    it is filled anew. Returns ``table_name, n_inserted, n_updated, n_deleted, n_rows``."""
    lib = Library(spark, folder)
    return warehouse.sync(spark, lib.published_tables(), target or default_target(spark, "warehouse"), lib.build)


def warehouse_sync(spark: SparkSession, folder: str, target: str | None = None, edited_at: str = DEFAULT_EDITED_AT) -> DataFrame:
    """Copy the library tables to a new warehouse under ``target``, apply the edit batch to the library, and
    bring the warehouse up to date: ``table_name, n_loaded, n_inserted, n_updated, n_rows``."""
    lib = Library(spark, folder)
    cat, tables = lib.cat, lib.published_tables()
    base = f"{target or default_target(spark, 'warehouse')}/{uuid.uuid4().hex}"
    first = warehouse.sync(spark, tables, base, lib.build)
    edited = maintenance.apply_work_upserts(
        lib.work, cat.publisher_table, cat.author_table, cat.work_author_table, cat.work_subject_table,
        lib.inputs.work_upserts, edited_at,
    )
    second = warehouse.sync(spark, tables | edited, base, lib.build)
    return first.select("table_name", F.col("n_rows").alias("n_loaded")).join(second.drop("n_deleted"), "table_name")
