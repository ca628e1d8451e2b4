"""The activity and circulation jobs: ratings, listings, copies, loans, returns and readers.

Activity: ragged rating and reading-log lines are parsed, checked in a fixed order of rules
(a quarantine keeps the first failed reason), resolved to surviving works and numbered in
line order.

Circulation: monthly checkout counts are parsed splittably, filtered to book media, matched
to works by the first ISBN found in the catalogue's ISBN index, turned into a peak demand per
work, expanded into copies, and disaggregated into individual loans and returns.

Readers: every rating, listing and loan draws a reader id from one pool whose size grows
with the square root of the number of facts; the reader table invents one person per id.

All "random" choices are seeded hashes of (seed, salt, key), so results do not depend on
partitioning or on re-execution after a lost executor.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libroflow.functions.hashing import uniform, uniform_int
from libroflow.functions.isbn import split_isbn_list
from libroflow.functions.trigrams import words_of
from libroflow.operators.joins import hot_key_join
from libroflow.operators.keys import number_rows, number_rows_sorted
from libroflow.operators.stages import StageStore, fingerprint
from libroflow.plans.catalogue import CatalogueJob
from libroflow.sources.activity import RATING, READING_LOG, parse_activity_lines
from libroflow.sources.checkouts import book_rows, checkout_reasons, media_rows, parse_checkout_lines
from libroflow.sources.tables import spread

# Reading-log statuses and their enum names.
STATUS_NAMES = {
    "Want to Read": "WANT_TO_READ",
    "Currently Reading": "CURRENTLY_READING",
    "Already Read": "ALREADY_READ",
}
DEFAULT_OPEN_RATE = 1.0 / 100001.0
DEFAULT_EMAIL_DOMAIN = "example.org"
# Gender shares f : m : n = 4 : 4 : 1.
GENDER_SHARES = (("f", 4.0 / 9.0), ("m", 8.0 / 9.0), ("n", 1.0))
_US_PER_DAY = 86_400_000_000
LOANS_PER_BLOCK = 10_000
ROWS_PER_SUMMARY = 4096


def default_pool_size(n_facts: int) -> int:
    """The smaller of the fact count and ceil(sqrt(543 * facts))."""
    return int(min(n_facts, math.ceil(math.sqrt(543.0 * n_facts))))


def email_base(first: Column, last: Column) -> Column:
    """lower(first + '_' + last) with whitespace removed."""
    return F.lower(F.regexp_replace(F.concat(first, F.lit("_"), last), r"(?U)\s", ""))


def numbered_emails(df: DataFrame, base_col: str, order: list[Column], domain: str) -> Column:
    """Unique addresses per base: base@domain, then base0@, base1@ ... in ``order``."""
    rn = F.row_number().over(Window.partitionBy(base_col).orderBy(*order))
    suffix = F.when(rn > 1, (rn - 2).cast("string")).otherwise(F.lit(""))
    return F.concat(F.col(base_col), suffix, F.lit("@" + domain))


def reader_emails(names: DataFrame, domain: str = DEFAULT_EMAIL_DOMAIN) -> DataFrame:
    """One address per name row (repeats included), ordered within a base by first name,
    last name and gender."""
    based = names.select("gender", "first_name", "last_name", email_base(F.col("first_name"), F.col("last_name")).alias("__base"))
    email = numbered_emails(based, "__base", [F.col("first_name"), F.col("last_name"), F.col("gender")], domain)
    return based.select(email.alias("email"), "gender", "first_name", "last_name")


def running_peaks(rows: DataFrame, width: int = ROWS_PER_SUMMARY) -> DataFrame:
    """``work_id, peak, medium, n_rows, total_checkouts`` for ``rows`` (``work_id, seq, medium, checkouts``).

    A stretch of a work's rows is summed up by whether the peak was reset in it and the peak since then. Summaries of
    neighbouring stretches combine to one, ``width`` at a time, until each work has one: no task
    ever holds more of a work than that, however popular it is."""
    book, count = F.col("medium") == "BOOK", F.col("checkouts").cast("long")
    summary = F.struct(F.col("seq").alias("at"), (~book).alias("reset"), F.when(book, count).otherwise(1).alias("peak"), "medium", F.lit(1).cast("long").alias("n"), count.alias("total"))
    last = rows.agg(F.max("seq")).first()[0] or 0
    start = F.struct(
        F.lit(0).cast("long").alias("at"), F.lit(False).alias("reset"), F.lit(0).cast("long").alias("peak"), F.lit("").alias("medium"),
        F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("total"))

    def combine(a: Column, b: Column) -> Column:
        return F.struct(
            F.floor(b["at"] / width).alias("at"), (a["reset"] | b["reset"]).alias("reset"),
            F.when(b["reset"], b["peak"]).otherwise(F.greatest(a["peak"], b["peak"])).alias("peak"),
            b["medium"].alias("medium"), (a["n"] + b["n"]).alias("n"), (a["total"] + b["total"]).alias("total"))

    found = rows.select("work_id", summary.alias("s"))
    while True:
        stretches = found.groupBy("work_id", F.floor(F.col("s.at") / width).alias("stretch")).agg(F.array_sort(F.collect_list("s")).alias("all"))
        found, last = stretches.select("work_id", F.aggregate("all", start, combine).alias("s")), last // width
        if not last:
            return found.select(
                "work_id", F.col("s.peak").cast("int").alias("peak"), "s.medium", F.col("s.n").alias("n_rows"), F.col("s.total").alias("total_checkouts"))


class LendingJob:
    """Activity and circulation tables on top of a :class:`CatalogueJob`."""

    def __init__(
        self,
        catalogue: CatalogueJob,
        rating_lines: DataFrame | None = None,
        reading_log_lines: DataFrame | None = None,
        checkout_lines: DataFrame | None = None,
        reader_names: DataFrame | None = None,
        *,
        pool_size: int | None = None,
        open_rate: float = DEFAULT_OPEN_RATE,
        email_domain: str = DEFAULT_EMAIL_DOMAIN,
        stages: StageStore | None = None,
    ):
        self.cat = catalogue
        self.rating_lines = rating_lines
        self.reading_log_lines = reading_log_lines
        self.checkout_lines = checkout_lines
        self.reader_names = reader_names
        self.seed = catalogue.seed
        self.as_of = catalogue.as_of
        self.as_of_year = catalogue.as_of_year
        self.given_pool_size = pool_size
        self.open_rate = open_rate
        self.email_domain = email_domain
        self.stages = stages

    def with_stages(self, root: str) -> "LendingJob":
        spark = self.cat.lines.sparkSession
        params = {
            "job": "lending", **self.cat.params(), "pool_size": self.given_pool_size,
            "open_rate": self.open_rate, "email_domain": self.email_domain,
        }
        inputs = self.cat.inputs() + [self.rating_lines, self.reading_log_lines, self.checkout_lines, self.reader_names]
        fp = fingerprint(spark, inputs, params)
        self.stages = StageStore(spark, f"{root.rstrip('/')}/lending-{fp}", fp)
        if self.cat.stages is None:
            self.cat.with_stages(root)
        return self

    def _get(self, name: str, build) -> DataFrame:
        return self.stages.get(name, build) if self.stages is not None else build()

    # -- activity ------------------------------------------------------------------------------
    @cached_property
    def survivors(self) -> DataFrame:
        """Source work key to surviving work id."""
        ids = self.cat.key_ids.where(F.col("kind") == "work").select(
            F.col("source_key").alias("work_key"), F.col("id").alias("work_id")
        )
        return ids.join(self.cat.work_table.select("work_id"), "work_id", "left_semi")

    @cached_property
    def activity_lines_parse(self) -> DataFrame:
        parts = []
        if self.rating_lines is not None:
            parts.append(parse_activity_lines(spread(self.rating_lines, "line_no"), RATING))
        if self.reading_log_lines is not None:
            parts.append(parse_activity_lines(spread(self.reading_log_lines, "line_no"), READING_LOG))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def activity_checked(self) -> DataFrame:
        """Parsed lines with ``work_id`` and ``reason`` (null when usable)."""
        def build():
            v = F.col("value")
            good_value = F.when(F.col("source") == RATING, v.rlike(r"^[1-5]$")).otherwise(v.isin(*STATUS_NAMES))
            reason = (
                F.when(~F.col("n_fields").isin(3, 4), F.lit("bad_shape"))
                .when(~F.coalesce(good_value, F.lit(False)), F.lit("bad_value"))
                .when(F.col("date").isNull(), F.lit("bad_date"))
                .when(F.col("work_id").isNull(), F.lit("unknown_work"))
            )
            # One work may hold a large share of all lines: its rows meet a broadcast lookup.
            return hot_key_join(self.activity_lines_parse, self.survivors, "work_key", "left").withColumn("reason", reason)
        return self._get("activity_checked", build)

    @cached_property
    def activity_rejects(self) -> DataFrame:
        return self.activity_checked.where(F.col("reason").isNotNull()).select("source", "line_no", "reason")

    def _usable(self, source: str, id_col: str) -> DataFrame:
        rows = self.activity_checked.where((F.col("source") == source) & F.col("reason").isNull()).select(
            "line_no", "work_id", "value", "date"
        )
        return number_rows(rows, "line_no", id_col)

    @cached_property
    def ratings_base(self) -> DataFrame:
        return self._get("ratings_base", lambda: self._usable(RATING, "rating_id"))

    @cached_property
    def listings_base(self) -> DataFrame:
        return self._get("listings_base", lambda: self._usable(READING_LOG, "listing_id"))

    # -- checkouts ---------------------------------------------------------------------------------
    @cached_property
    def checkout_checked(self) -> DataFrame:
        return self._get("checkout_checked", lambda: checkout_reasons(parse_checkout_lines(spread(self.checkout_lines, "line_no"))))

    @cached_property
    def checkout_records(self) -> DataFrame:
        return self.checkout_checked.where(F.col("parsed")).select(
            "line_no", "materialtype", "checkoutyear", "checkoutmonth", "checkouts", "title", "isbn"
        )

    @cached_property
    def checkout_rejects(self) -> DataFrame:
        return self.checkout_checked.where(F.col("reason").isNotNull()).select("line_no", "reason")

    @cached_property
    def book_checkouts(self) -> DataFrame:
        def build():
            # ISBNs are taken apart after the rows are numbered: sorting reads the rows twice and would do it each time.
            rows = book_rows(self.checkout_checked).drop("isbns")
            order = [F.col("title").desc_nulls_last(), F.col("isbn").desc_nulls_last(), F.col("line_no").asc()]
            return number_rows_sorted(rows, order, "seq").select(
                "line_no", "seq", "medium", "year", "month", "checkouts", "title", split_isbn_list(F.col("isbn")).alias("isbns")
            )
        return self._get("book_checkouts", build)

    @cached_property
    def checkout_work_match(self) -> DataFrame:
        def build():
            exploded = self.book_checkouts.select(
                "line_no", "seq", "medium", "year", "month", "checkouts", F.posexplode("isbns").alias("pos", "isbn")
            )
            hits = hot_key_join(exploded, self.cat.isbn_index.select("isbn", "work_id"), "isbn")
            best = hits.groupBy("line_no").agg(
                F.min_by(F.struct("seq", "work_id", "isbn", "medium", "year", "month", "checkouts"), "pos").alias("m")
            )
            return best.select(
                "line_no",
                F.col("m.seq").alias("seq"),
                F.col("m.work_id").alias("work_id"),
                F.col("m.isbn").alias("matched_isbn"),
                F.col("m.medium").alias("medium"),
                F.col("m.year").alias("year"),
                F.col("m.month").alias("month"),
                F.col("m.checkouts").alias("checkouts"),
            )
        return self._get("checkout_work_match", build)

    @cached_property
    def checkout_title_match(self) -> DataFrame:
        """Rows that no ISBN leads to a work, with the work that has their title and an author of that name, if there is only one."""
        def build():
            def key(title: Column, name: Column) -> Column:
                title_words, name_words = words_of(title), F.array_sort(F.array_distinct(words_of(name)))
                return F.when((F.size(title_words) > 0) & (F.size(name_words) > 0), F.concat_ws("\t", F.array_join(title_words, " "), F.array_join(name_words, " ")))

            named = self.cat.work_author_table.join(self.cat.author_table, "author_id")
            known = hot_key_join(named.select("work_id", "full_name"), self.cat.work_table.select("work_id", "title"), "work_id")
            known = known.select(key(F.col("title"), F.col("full_name")).alias("key"), "work_id").where(F.col("key").isNotNull()).distinct()
            fits = known.groupBy("key").agg(F.count("*").alias("n_works"), F.min("work_id").alias("work_id"))
            left = media_rows(self.checkout_checked).join(self.checkout_work_match.select("line_no"), "line_no", "left_anti")
            left = left.withColumn("key", key(F.substring_index("title", " / ", 1), F.col("creator")))
            return hot_key_join(left, fits, "key", "left").select(
                "line_no", F.coalesce("n_works", F.lit(0)).cast("long").alias("n_works"), F.when(F.col("n_works") == 1, F.col("work_id")).alias("work_id"),
                "medium", "year", "month", "checkouts")
        return self._get("checkout_title_match", build)

    @cached_property
    def peak_demand(self) -> DataFrame:
        """Running peak per work in ``seq`` order: a BOOK row raises it to its count, any other resets it to 1."""
        return self._get("peak_demand", lambda: running_peaks(self.checkout_work_match))

    @cached_property
    def copies_per_work(self) -> DataFrame:
        """``work_id, medium, n_copies, first_item_id`` for works with at least one copy."""
        def build():
            q = F.col("peak")
            key = F.col("work_id")
            n = (
                F.when(F.col("medium").isin("EBOOK", "AUDIOBOOK"), F.lit(1))
                .when(q > 5, uniform_int(self.seed, "copies", q - 2, q + 4, key))
                .when(q >= 3, uniform_int(self.seed, "copies", q - 1, q + 2, key))
                .otherwise(q)
                .cast("int")
            )
            works = self.peak_demand.select("work_id", "medium", n.alias("n_copies")).where(F.col("n_copies") > 0)
            return number_rows(works, "work_id", "first_item_id", weight=F.col("n_copies"))
        return self._get("copies_per_work", build)

    @cached_property
    def inventory_items(self) -> DataFrame:
        c = self.copies_per_work
        return c.select(
            "work_id", "medium", "first_item_id", F.explode(F.sequence(F.lit(1), F.col("n_copies"))).alias("copy_no")
        ).select(
            (F.col("first_item_id") + F.col("copy_no") - 1).cast("long").alias("item_id"),
            "work_id",
            F.col("copy_no").cast("int").alias("copy_no"),
            "medium",
        )

    @cached_property
    def loans_base(self) -> DataFrame:
        """Loans without readers: ``loan_id, item_id, loaned_at, work_id, year, month``.

        Each matched row owns a contiguous range of loan ids (a prefix sum of counts in
        ``seq`` order); a row's count is expanded locally, so no group is ever collected."""
        def build():
            rows = hot_key_join(
                self.checkout_work_match, self.copies_per_work.select("work_id", "n_copies", "first_item_id"), "work_id"
            )
            ranged = number_rows(rows, "seq", "first_loan_id", weight=F.col("checkouts"))
            # A large count is spread over tasks in blocks before any row of it is made.
            blocks = ranged.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.floor((F.col("checkouts") - 1) / LOANS_PER_BLOCK).cast("int")))
            ).repartition("first_loan_id", "block")
            start_of = F.col("block") * LOANS_PER_BLOCK
            loans = blocks.select(
                "work_id", "year", "month", "n_copies", "first_item_id", "first_loan_id",
                F.explode(F.sequence(start_of, F.least(start_of + LOANS_PER_BLOCK, F.col("checkouts")) - 1)).alias("k"),
            ).withColumn("loan_id", F.col("first_loan_id") + F.col("k"))
            lid = F.col("loan_id")
            copy_no = uniform_int(self.seed, "loan_copy", 1, F.col("n_copies"), lid)
            # Years that a timestamp cannot hold give loans without a time.
            year = F.when(F.col("year").between(1, 9999), F.col("year"))
            start = F.try_make_timestamp_ntz(year, F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
            days = F.dayofmonth(F.last_day(start.cast("date")))
            offset = F.floor(uniform(self.seed, "loaned_at", lid) * days.cast("double") * F.lit(float(_US_PER_DAY)))
            return loans.select(
                F.col("loan_id").cast("long").alias("loan_id"),
                (F.col("first_item_id") + copy_no - 1).cast("long").alias("item_id"),
                F.timestamp_add("MICROSECOND", offset, start).alias("loaned_at"),
                "work_id", "year", "month",
            )
        return self._get("loans_base", build)

    @cached_property
    def loan_return_table(self) -> DataFrame:
        lid = F.col("loan_id")
        minutes = (
            uniform_int(self.seed, "return_days", 1, 14, lid) * 1440
            + uniform_int(self.seed, "return_hours", 0, 23, lid) * 60
            + uniform_int(self.seed, "return_minutes", 0, 59, lid)
        )
        return self.loans_base.where(uniform(self.seed, "open_loan", lid) >= F.lit(self.open_rate)).select(
            "loan_id", F.timestamp_add("MINUTE", minutes, F.col("loaned_at")).alias("returned_at")
        )

    # -- readers ----------------------------------------------------------------------------------
    @cached_property
    def pool_size(self) -> int:
        if self.given_pool_size is not None:
            return int(self.given_pool_size)
        n_facts = self.ratings_base.count() + self.listings_base.count() + self.loans_base.count()
        return max(1, default_pool_size(n_facts))

    def _reader(self, salt: str, key: Column) -> Column:
        return uniform_int(self.seed, salt, 1, self.pool_size, key)

    @cached_property
    def rating_table(self) -> DataFrame:
        return self.as_ratings(self.ratings_base)

    def as_ratings(self, base: DataFrame) -> DataFrame:
        """Rows of the rating table for ``base`` (``rating_id, work_id, value, date``), each with a reader and a time of day."""
        rid = F.col("rating_id")
        secs = uniform_int(self.seed, "rated_at", 0, 86399, rid)
        return base.select(
            "rating_id",
            self._reader("rating_user", rid).alias("user_id"),
            "work_id",
            F.col("value").cast("int").alias("score"),
            F.timestamp_add("SECOND", secs, F.col("date").cast("timestamp_ntz")).alias("rated_at"),
        )

    @cached_property
    def listing_table(self) -> DataFrame:
        return self.as_listings(self.listings_base)

    def as_listings(self, base: DataFrame) -> DataFrame:
        """Rows of the listing table for ``base`` (``listing_id, work_id, value, date``), each with a reader and a time of day."""
        lid = F.col("listing_id")
        secs = uniform_int(self.seed, "listed_at", 0, 86399, lid)
        status = F.create_map(*[x for k, v in STATUS_NAMES.items() for x in (F.lit(k), F.lit(v))])
        return base.select(
            "listing_id",
            self._reader("listing_user", lid).alias("user_id"),
            "work_id",
            F.try_element_at(status, F.col("value")).alias("reading_status"),
            F.timestamp_add("SECOND", secs, F.col("date").cast("timestamp_ntz")).alias("listed_at"),
        )

    @cached_property
    def loan_table(self) -> DataFrame:
        lid = F.col("loan_id")
        return self.loans_base.select("loan_id", self._reader("loan_user", lid).alias("user_id"), "item_id", "loaned_at")

    @cached_property
    def reader_table(self) -> DataFrame:
        def build():
            ids = (
                self.rating_table.select("user_id")
                .unionByName(self.listing_table.select("user_id"))
                .unionByName(self.loan_table.select("user_id"))
                .distinct()
            )
            uid = F.col("user_id")
            g = uniform(self.seed, "gender", uid)
            gender = F.when(g < GENDER_SHARES[0][1], "f").when(g < GENDER_SHARES[1][1], "m").otherwise("n")
            names = self.reader_names.select("gender", "first_name", "last_name")
            per_gender = Window.partitionBy("gender").orderBy("first_name", "last_name")
            indexed = names.select(
                "*",
                (F.row_number().over(per_gender) - 1).alias("name_idx"),
                F.count(F.lit(1)).over(Window.partitionBy("gender")).alias("n_names"),
            )
            sizes = indexed.select("gender", "n_names").distinct()
            readers = ids.select("user_id", gender.alias("gender")).join(sizes, "gender")
            readers = readers.withColumn(
                "name_idx", F.floor(uniform(self.seed, "name", uid) * F.col("n_names")).cast("int")
            ).join(indexed.drop("n_names"), ["gender", "name_idx"])
            y = self.as_of_year
            band = uniform(self.seed, "birth_band", uid)
            year = (
                F.when(band < 0.8, uniform_int(self.seed, "birth_year", 1975, y - 17, uid))
                .when(band < 0.9, uniform_int(self.seed, "birth_year", 1960, 1974, uid))
                .otherwise(uniform_int(self.seed, "birth_year", y - 16, y - 6, uid))
            )
            birthday = F.date_add(F.make_date(year.cast("int"), F.lit(1), F.lit(1)), uniform_int(self.seed, "birth_day", 1, 365, uid).cast("int"))
            based = readers.withColumn("__base", email_base(F.col("first_name"), F.col("last_name")))
            email = numbered_emails(based, "__base", [F.col("user_id")], self.email_domain)
            return based.select(
                F.col("user_id").cast("long").alias("user_id"),
                "first_name",
                "last_name",
                "gender",
                email.alias("email"),
                birthday.alias("birthday"),
                F.lit("USER").alias("role"),
                F.lit(self.as_of).cast("timestamp_ntz").alias("modified_at"),
            )
        return self._get("reader_table", build)

    # -- works and summaries ------------------------------------------------------------------------
    @cached_property
    def work_medium(self) -> DataFrame:
        other = self.inventory_items.where(F.col("medium") != "BOOK").groupBy("work_id").agg(F.min("medium").alias("m"))
        return self.cat.work_table.select("work_id").join(other, "work_id", "left").select(
            "work_id", F.coalesce(F.col("m"), F.lit("BOOK")).alias("medium")
        )
