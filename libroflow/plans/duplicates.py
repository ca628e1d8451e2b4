"""Merging works that are the same book, with everything that points at them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.operators.joins import hot_key_join
from libroflow.operators.keys import next_ids
from libroflow.plans.lending import LendingJob
from libroflow.sources.activity import RATING, READING_LOG


def survivors(groups: DataFrame, works: DataFrame) -> DataFrame:
    """``work_id, stays``: for every work of a group (``work_id, group_id``), the smallest one that ``works`` has. Groups without any are absent."""
    firsts = groups.join(works.select("work_id"), "work_id", "left_semi").groupBy("group_id").agg(F.min("work_id").alias("stays"))
    return groups.select("work_id", "group_id").join(firsts, "group_id").select("work_id", "stays")


def moved(rows: DataFrame, stays: DataFrame) -> DataFrame:
    """``rows`` with the ``work_id`` of the work that stays; a popular work's rows need no shuffle."""
    found = hot_key_join(rows, stays, "work_id", "left")
    return found.withColumn("work_id", F.coalesce("stays", "work_id")).select(rows.columns)


def recovered_lines(lend: LendingJob, stays: DataFrame) -> DataFrame:
    """Rating and reading-log lines of works that had no row of their own, but are merged into one that has."""
    lost = lend.activity_checked.where(F.col("reason") == "unknown_work").select("source", "line_no", "work_key", "value", "date")
    keys = lend.cat.key_ids.where(F.col("kind") == "work").select(F.col("source_key").alias("work_key"), F.col("id").alias("work_id"))
    known = keys.join(stays, "work_id").select("work_key", F.col("stays").alias("work_id"))
    return hot_key_join(lost, known, "work_key").select("source", "line_no", "work_id", "value", "date")


def merge_duplicates(lend: LendingJob, works: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge each group of works that share ISBNs into its smallest work. Returns a report with a row for every work that stays,
    and the new versions of all tables that name works.

    The work that stays keeps its values. Ratings, listings and copies of the others move to it, and so do links, each pair
    once."""
    cat = lend.cat
    groups = cat.shared_isbn_work_groups
    stays = survivors(groups, works).checkpoint()
    more = recovered_lines(lend, stays).checkpoint()
    bases = {}
    for source, base, key in ((RATING, lend.ratings_base, "rating_id"), (READING_LOG, lend.listings_base, "listing_id")):
        added = next_ids(base, key, more.where(F.col("source") == source).drop("source"), "line_no", key)
        bases[source] = moved(base, stays).unionByName(added.select(base.columns))
    tables = {
        "work": works.join(stays.where(F.col("work_id") != F.col("stays")), "work_id", "left_anti"),
        "work_author": moved(cat.work_author_table, stays).dropDuplicates(["work_id", "author_id"]),
        "work_subject": moved(cat.work_subject_table, stays).distinct(),
        "rating": lend.as_ratings(bases[RATING]), "listing": lend.as_listings(bases[READING_LOG]),
        "inventory_item": moved(lend.inventory_items.select("item_id", "work_id"), stays)}

    def per_work(rows: DataFrame, **sums) -> DataFrame:
        return rows.groupBy("work_id").agg(*[c.cast("long").alias(n) for n, c in sums.items()])

    loans = moved(per_work(lend.checkout_work_match, total_checkouts=F.sum("checkouts")), stays)
    merged = stays.where(F.col("work_id") != F.col("stays")).groupBy(F.col("stays").alias("work_id")).agg(F.array_sort(F.collect_list("work_id")).alias("merged_ids"))
    counts = [
        per_work(bases[RATING], n_ratings=F.count("*")), per_work(bases[READING_LOG], n_listings=F.count("*")),
        per_work(loans, total_checkouts=F.sum("total_checkouts")), per_work(tables["work_author"], n_authors=F.count("*"))]
    report = reduce(lambda a, b: a.join(b, "work_id", "left"), [merged, *counts], tables["work"].select("work_id"))
    numbers = ["n_ratings", "n_listings", "total_checkouts", "n_authors"]
    return report.fillna(0, numbers).select("work_id", F.coalesce("merged_ids", F.array().cast("array<long>")).alias("merged_ids"), *numbers), tables
