"""Building, validating and publishing the lending library's tables.

``Library`` gathers the catalogue and lending jobs over one folder of raw inputs and names the
fourteen published tables. The build functions write table groups to a target folder and
report row counts; ``publish`` refuses to write anything when a row or key rule is broken,
and replaces tables parents first. Every write replaces a whole table, and every shared
intermediate is a fingerprinted stage, so a run stopped part way and started again with the
same inputs and parameters ends with the same tables and reuses the finished stages.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libroflow.plans import integrity, reports
from libroflow.plans.catalogue import DEFAULT_AS_OF, DEFAULT_SEED
from libroflow.plans.lending import DEFAULT_OPEN_RATE
from libroflow.plans.library import catalogue_job, lending_job
from libroflow.plans.maintenance import commit_version, next_version, read_current
from libroflow.session import ensure_checkpoint_root
from libroflow.sources.tables import TableFolder

# Published tables, parents before children.
TABLE_ORDER = (
    "lang", "publisher", "author", "subject", "library_user", "pfp", "work", "work_author",
    "work_subject", "rating", "listing", "inventory_item", "loan", "loan_return",
)
DEFAULT_PFP_URL = "https://example.org/pictures/default.png"


class ValidationError(RuntimeError):
    """Raised by :func:`publish` with the rows that break rules, by check; no table has been written."""

    def __init__(self, message: str, problems: dict[str, DataFrame]):
        super().__init__(message)
        self.problems = problems


def default_target(spark: SparkSession, name: str) -> str:
    """``{checkpoint folder}/{name}``: a folder on the cluster's shared storage."""
    return f"{ensure_checkpoint_root(spark)}/{name}"


def write_tables(
    spark: SparkSession, tables: list[tuple[str, DataFrame]], target: str, jdbc_properties: dict | None = None
) -> DataFrame:
    """Write each table whole, in the given order, into the next version of ``target`` (read one
    with :func:`libroflow.plans.maintenance.read_current`) and return ``table_name, row_count`` as
    read back from what was written. Readers switch to all new tables at once, when the last is
    written; after a stopped run they keep the old ones. Earlier versions stay until their owner
    removes them.

    A ``target`` starting with ``jdbc:`` is a database URL: each table replaces the database
    table of the same name (truncated, so its definition and grants stay), with
    ``jdbc_properties`` (user, password, driver) passed to the connection."""
    counts = []
    props = dict(jdbc_properties or {})
    database = target.startswith("jdbc:")
    version = "" if database else next_version(spark, target)
    for name, df in tables:
        if database:
            df.write.option("truncate", "true").jdbc(target, name, mode="overwrite", properties=props)
            counts.append((name, spark.read.jdbc(target, name, properties=props).count()))
            continue
        df.write.parquet(f"{version}/{name}")
        counts.append((name, spark.read.parquet(f"{version}/{name}").count()))
    if not database:
        commit_version(spark, version)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


class Library:
    """All library tables over one folder of raw inputs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        as_of: str = DEFAULT_AS_OF,
        seed: int = DEFAULT_SEED,
        pool_size: int | None = None,
        open_rate: float = DEFAULT_OPEN_RATE,
        pfp_url: str = DEFAULT_PFP_URL,
        add_languages: bool = True,
    ):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.as_of_year = int(as_of[:4])
        self.pfp_url = pfp_url
        self.add_languages = add_languages
        self.inputs = TableFolder(spark, folder)
        self.cat = catalogue_job(spark, folder, as_of=as_of, seed=seed)
        self.lend = lending_job(spark, folder, catalogue=self.cat, pool_size=pool_size, open_rate=open_rate)

    @property
    def build(self) -> str:
        """A name for this build, which follows from its inputs and parameters."""
        return self.lend.stages.fp

    @cached_property
    def lang(self) -> DataFrame:
        """The listed languages."""
        return reports.language_table(self.inputs.language_list, self.inputs.language_speakers, self.as_of)

    @cached_property
    def unlisted_languages(self) -> DataFrame:
        """A row (name = code, no speakers) for every code that works use and the language list lacks."""
        used = self.cat.work_table.where(F.col("language_id").isNotNull()).select("language_id").distinct()
        return used.join(self.lang.select("language_id"), "language_id", "left_anti").select(
            "language_id",
            F.col("language_id").alias("lang_name"),
            F.lit(0).cast("long").alias("speakers"),
            F.lit(self.as_of).cast("timestamp_ntz").alias("modified_at"),
        )

    @cached_property
    def work(self) -> DataFrame:
        """The work table with the medium moved from its copies."""
        works = self.cat.work_table
        build = works.join(self.lend.work_medium, "work_id").select(*works.columns[:-1], "medium", "modified_at")
        return self.lend.stages.get("work_with_medium", lambda: build)

    def tables(self) -> dict[str, DataFrame]:
        users = self.lend.reader_table
        return {
            "lang": self.lang,
            "publisher": self.cat.publisher_table,
            "author": self.cat.author_table,
            "subject": self.cat.subject_table,
            "library_user": users,
            "pfp": users.select("user_id", F.lit(self.pfp_url).alias("pfp_url")),
            "work": self.work,
            "work_author": self.cat.work_author_table,
            "work_subject": self.cat.work_subject_table,
            "rating": self.lend.rating_table,
            "listing": self.lend.listing_table,
            "inventory_item": self.lend.inventory_items.select("item_id", "work_id"),
            "loan": self.lend.loan_table,
            "loan_return": self.lend.loan_return_table,
        }

    def published_tables(self) -> dict[str, DataFrame]:
        """:meth:`tables`, with the unlisted languages among the others if they are to be added."""
        tables = self.tables()
        return tables | {"lang": tables["lang"].unionByName(self.unlisted_languages)} if self.add_languages else tables

    def row_checks(self) -> DataFrame:
        return integrity.row_checks(self.tables(), self.as_of_year)

    def key_checks(self) -> DataFrame:
        return integrity.key_checks(self.tables())

    # -- builds -------------------------------------------------------------------------------
    def catalogue_build(self, target: str) -> DataFrame:
        c = self.cat
        return write_tables(
            self.spark,
            [
                ("publisher_table", c.publisher_table),
                ("author_table", c.author_table),
                ("subject_table", c.subject_table),
                ("work_table", c.work_table),
                ("work_author_table", c.work_author_table),
                ("work_subject_table", c.work_subject_table),
                ("catalogue_rejects", c.rejects),
            ],
            target,
        )

    def activity_build(self, target: str) -> DataFrame:
        lend = self.lend
        return write_tables(
            self.spark,
            [("rating_table", lend.rating_table), ("listing_table", lend.listing_table), ("activity_rejects", lend.activity_rejects)],
            target,
        )

    def circulation_build(self, target: str) -> DataFrame:
        lend = self.lend
        return write_tables(
            self.spark,
            [
                ("checkout_rejects", lend.checkout_rejects),
                ("inventory_items", lend.inventory_items),
                ("loan_table", lend.loan_table),
                ("loan_return_table", lend.loan_return_table),
                ("reader_table", lend.reader_table),
            ],
            target,
        )

    def publish(self, target: str) -> DataFrame:
        """Validate, then replace the fourteen tables under ``target`` parents first. Rows that break a
        rule are all written beside the checkpoints, and the error names the folder. Languages that
        works use and the list lacks are no problem when they are to be added."""
        folder = f"{default_target(self.spark, 'problems')}/{uuid.uuid4().hex}"
        problems = {}
        for name, found in (("row_checks", self.row_checks()), ("key_checks", self.key_checks())):
            if name == "key_checks" and self.add_languages:
                found = found.where("not (table_name = 'work' and column_name = 'language_id' and problem = 'orphan')")
            found.write.parquet(f"{folder}/{name}")
            problems[name] = self.spark.read.parquet(f"{folder}/{name}")
        if n := sum(found.count() for found in problems.values()):
            raise ValidationError(f"{n} rows break rules, listed in {folder}; no table was written", problems)
        tables = self.published_tables()
        return write_tables(self.spark, [(name, tables[name]) for name in TABLE_ORDER], target)

    def refresh(self, target: str) -> DataFrame:
        """Quarantines, the published tables, then the three summaries over the published
        tables; one row per written table or summary."""
        base = target.rstrip("/")
        quarantine = write_tables(
            self.spark,
            [("catalogue_rejects", self.cat.rejects), ("activity_rejects", self.lend.activity_rejects),
             ("checkout_rejects", self.lend.checkout_rejects)],
            f"{base}/quarantine",
        )
        published = self.publish(f"{base}/tables")

        def read(name: str) -> DataFrame:
            return read_current(self.spark, f"{base}/tables", name)

        summaries = write_tables(
            self.spark,
            [
                ("available_copies", reports.available_copies(
                    read("inventory_item"), read("loan"), read("loan_return"))),
                ("publisher_work_counts", reports.publisher_work_counts(read("work"), read("publisher"))),
                ("author_work_counts", reports.author_work_counts(read("author"), read("work_author"), read("work"))),
            ],
            f"{base}/summaries",
        )
        return quarantine.unionByName(published).unionByName(summaries)
