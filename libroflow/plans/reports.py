"""Circulation and catalogue reports over the built tables.

Every report is a grouped aggregate (partial aggregation on the map side, one shuffle on the
group key) or a join followed by one; none needs a window over a whole table. The functions
take DataFrames, so they run equally on freshly built tables and on published ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libroflow.operators.joins import hot_key_join

# Loans that one task compares at a time.
LOANS_PER_TASK = 500_000


def work_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per rated work: ``n_ratings, avg_score, min_score, max_score, n_five``."""
    s = F.col("score")
    return ratings.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(s).cast("double").alias("avg_score"),
        F.min(s).cast("int").alias("min_score"),
        F.max(s).cast("int").alias("max_score"),
        F.count_if(s == 5).cast("long").alias("n_five"),
    )


def reading_status_counts(listings: DataFrame) -> DataFrame:
    """Listings per (work, reading status) that occurs."""
    return listings.groupBy("work_id", "reading_status").agg(F.count(F.lit(1)).alias("n_listings"))


def monthly_activity(ratings: DataFrame, listings: DataFrame) -> DataFrame:
    """Ratings and listings per calendar month: ``month, kind, n_rows, n_works``.

    Distinct works are counted from (month, kind, work) pairs deduplicated by a first
    aggregate, so a popular work adds one row per month rather than one per line."""
    facts = ratings.select(
        F.trunc(F.col("rated_at").cast("date"), "month").alias("month"), F.lit("rating").alias("kind"), "work_id"
    ).unionByName(
        listings.select(
            F.trunc(F.col("listed_at").cast("date"), "month").alias("month"), F.lit("listing").alias("kind"), "work_id"
        )
    )
    per_work = facts.groupBy("month", "kind", "work_id").agg(F.count(F.lit(1)).alias("n"))
    return per_work.groupBy("month", "kind").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_works")
    )


def monthly_checkouts_by_medium(book_checkouts: DataFrame) -> DataFrame:
    """Checkout rows and totals per (year, month, medium), matched or not."""
    return book_checkouts.groupBy("year", "month", "medium").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("checkouts").cast("long").alias("total_checkouts")
    )


def top_checked_out_works(peak: DataFrame, works: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` works with the most matched checkouts: ``rank, work_id, title,
    total_checkouts``; ties go to the smaller work id.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of k rows per
    partition, so nothing but k rows per task is ever sorted globally."""
    top = peak.select("work_id", "total_checkouts").orderBy(
        F.col("total_checkouts").desc(), F.col("work_id").asc()
    ).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_checkouts").desc(), F.col("work_id").asc())).cast("int")
    )
    return ranked.join(works.select("work_id", "title"), "work_id", "left").select(
        "rank", "work_id", "title", F.col("total_checkouts").cast("long").alias("total_checkouts")
    )


def available_copies(items: DataFrame, loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Copies available per work: never loaned, or a loan at the copy's latest loan time
    has a return (a copy counts once per such returned loan when loans tie).

    Loans are so small that Spark would put many millions into one task; they are dealt to as
    many tasks as their number needs. The loans of one copy are first reduced in several tasks, so
    a heavily loaned copy is no burden to any."""
    rows = max(loans.count(), items.count())
    n = max(loans.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / LOANS_PER_TASK))
    returned = returns.select("loan_id").repartition(n, "loan_id").distinct().withColumn("returned", F.lit(True))
    known = loans.select("loan_id", "item_id", "loaned_at").repartition(n, "loan_id").join(returned, "loan_id", "left")
    share = F.pmod(F.xxhash64("loaned_at"), F.lit(n)).alias("share")
    per_time = known.select("item_id", share, "loaned_at", "returned").repartition(n, "item_id", "share").groupBy(
        "item_id", "share", "loaned_at").agg(F.count("returned").alias("n_returned"))
    # All loans at one time are in the same share, so the latest time of the shares has all its loans.
    per_share = per_time.groupBy("item_id", "share").agg(
        F.max_by("n_returned", "loaned_at").alias("n_returned"), F.max("loaned_at").alias("latest"))
    per_copy = per_share.repartition(n, "item_id").groupBy("item_id").agg(
        F.coalesce(F.max_by("n_returned", "latest"), F.lit(0)).alias("n_returned"))
    copies = items.select("item_id", "work_id").repartition(n, "item_id").join(per_copy, "item_id", "left")
    return copies.groupBy("work_id").agg(F.sum(F.coalesce("n_returned", F.lit(1))).cast("long").alias("available")).where(
        F.col("available") > 0
    )


def publisher_work_counts(works: DataFrame, publishers: DataFrame) -> DataFrame:
    """Works per publisher with the smallest ISBN: ``publisher_name, work_count, isbn``.

    Counted per ``publisher_id`` before the join, so the join sees one row per publisher."""
    per = works.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("work_count"), F.min("isbn").alias("isbn")
    )
    return per.join(publishers.select("publisher_id", "publisher_name"), "publisher_id").select(
        "publisher_name", "work_count", "isbn"
    )


def author_work_counts(authors: DataFrame, work_authors: DataFrame, works: DataFrame) -> DataFrame:
    """Works per author with the smallest ISBN, through the bridge table."""
    links = work_authors.select("work_id", "author_id").distinct().join(works.select("work_id", "isbn"), "work_id")
    per = links.groupBy("author_id").agg(F.count(F.lit(1)).alias("work_count"), F.min("isbn").alias("isbn"))
    return per.join(authors.select("author_id", "full_name"), "author_id").select("full_name", "work_count", "isbn")


def language_table(languages: DataFrame, speakers: DataFrame, as_of: str) -> DataFrame:
    """Each listed language with its speaker count (latest ``pos`` wins, 0 when absent)."""
    latest = speakers.groupBy("lang_code").agg(F.max_by("speakers", "pos").alias("speakers"))
    return languages.join(latest, "lang_code", "left").select(
        F.col("lang_code").alias("language_id"),
        "lang_name",
        F.coalesce(F.col("speakers"), F.lit(0)).cast("long").alias("speakers"),
        F.lit(as_of).cast("timestamp_ntz").alias("modified_at"),
    )



def reader_loan_history(loans: DataFrame, returns: DataFrame, items: DataFrame) -> DataFrame:
    """Per reader with loans: ``user_id, n_loans, n_works`` (distinct works borrowed),
    ``n_open`` (loans without a return) and ``avg_loan_days`` over returned loans.

    Distinct works come from (reader, work) pairs reduced by a first aggregate, so a reader
    who borrows one popular work a thousand times adds one pair, not a thousand rows."""
    days = (F.unix_timestamp("returned_at") - F.unix_timestamp("loaned_at")) / F.lit(86400.0)
    j = loans.join(returns, "loan_id", "left").join(items.select("item_id", "work_id"), "item_id")
    per_work = j.groupBy("user_id", "work_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("returned_at").isNull()).alias("open"),
        F.sum(days).alias("days"),
        F.count("returned_at").alias("n_returned"),
    )
    return per_work.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_loans"),
        F.count(F.lit(1)).alias("n_works"),
        F.sum("open").cast("long").alias("n_open"),
        F.round(F.try_divide(F.sum("days"), F.sum("n_returned")), 4).alias("avg_loan_days"),
    )


def overdue_loans(loans: DataFrame, returns: DataFrame, as_of: str, max_days: int = 14) -> DataFrame:
    """Loans that were out longer than ``max_days``: returned later than that, or still open
    ``max_days`` after the loan as of ``as_of``: ``loan_id, user_id, item_id, loaned_at,
    returned_at, days_out`` (to ``as_of`` for open loans)."""
    end = F.coalesce(F.col("returned_at"), F.lit(as_of).cast("timestamp_ntz"))
    days = (F.unix_timestamp(end) - F.unix_timestamp("loaned_at")) / F.lit(86400.0)
    return (
        loans.join(returns, "loan_id", "left")
        .where(F.col("loaned_at") <= F.lit(as_of).cast("timestamp_ntz"))
        .select("loan_id", "user_id", "item_id", "loaned_at", "returned_at", F.round(days, 4).alias("days_out"))
        .where(F.col("days_out") > max_days)
    )


def subject_use(subjects: DataFrame, classified: DataFrame, matched_checkouts: DataFrame) -> DataFrame:
    """Per subject: ``subject_id, subject_name, n_works, total_checkouts`` and ``use_ratio``, its share of
    checkouts over its share of works. Above 1, a subject is borrowed more than its size suggests.

    ``classified`` (``work_id, subject_id``) may put a work under several subjects: it counts in full
    under each, but once in the totals."""
    loans = matched_checkouts.groupBy("work_id").agg(F.sum("checkouts").alias("n"))
    works = classified.select("work_id").distinct().join(loans, "work_id", "left")
    totals = works.agg(F.struct(F.count("*").alias("works"), F.coalesce(F.sum("n"), F.lit(0)).alias("checkouts"))).scalar()
    per_subject = classified.join(loans, "work_id", "left").groupBy("subject_id").agg(
        F.count("*").alias("n_works"), F.sum("n").alias("total_checkouts")
    )
    rows = subjects.join(per_subject, "subject_id", "left").select(
        "subject_id", "subject_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_works", "total_checkouts")], totals.alias("all"),
    )
    share = F.try_divide(F.col("total_checkouts"), F.col("all.checkouts"))
    return rows.withColumn("use_ratio", F.try_divide(share, F.col("n_works") / F.col("all.works"))).drop("all")


def work_documents(
    works: DataFrame,
    languages: DataFrame,
    publishers: DataFrame,
    authors: DataFrame,
    work_authors: DataFrame,
    subjects: DataFrame,
    work_subjects: DataFrame,
    ratings: DataFrame,
    listings: DataFrame,
    available: DataFrame,
) -> DataFrame:
    """One document per work for search and filters, with all that other tables say about it.

    Each of them is reduced to one row per work before it is joined; names are sorted and distinct,
    and lists are empty rather than null."""
    def names(links: DataFrame, named: DataFrame, key: str, name: str, out: str) -> DataFrame:
        return hot_key_join(links, named.select(key, name), key).groupBy("work_id").agg(F.array_sort(F.collect_set(name)).alias(out))

    parts = [
        names(work_authors.select("work_id", "author_id"), authors, "author_id", "full_name", "authors"),
        names(work_subjects.select("work_id", "subject_id"), subjects, "subject_id", "subject_name", "subjects"),
        ratings.groupBy("work_id").agg(F.count("*").alias("n_ratings"), F.avg("score").alias("avg_score")),
        listings.groupBy("work_id").agg(F.count("*").alias("n_listings")),
        available,
    ]
    rows = hot_key_join(works, publishers.select("publisher_id", "publisher_name"), "publisher_id", "left")
    rows = rows.join(languages.select(F.col("lang_code").alias("language_id"), "lang_name"), "language_id", "left")
    for part in parts:
        rows = rows.join(part, "work_id", "left")
    none = F.array().cast("array<string>")
    return rows.select(
        "work_id", "isbn", "title", F.coalesce("lang_name", "language_id").alias("language_name"), "publisher_name",
        F.coalesce("authors", none).alias("authors"), F.coalesce("subjects", none).alias("subjects"), "medium",
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "avg_score",
        F.coalesce("n_listings", F.lit(0)).alias("n_listings"), F.coalesce("available", F.lit(0)).alias("available"),
    )
