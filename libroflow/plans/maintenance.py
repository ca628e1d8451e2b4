"""Set-based table maintenance: get-or-create, upserts, cascading deletes, summary refresh.

Tables are immutable versions: every job reads the current version and writes a new one to a
different folder, so no job ever overwrites a table it is reading. New keys are numbered
after the current maximum (one scalar read by the driver) with the partition-independent
numbering of :mod:`libroflow.operators.keys`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libroflow.operators.keys import next_ids
from libroflow.operators.stages import hadoop_path


def get_or_create(
    existing: DataFrame, id_col: str, name_col: str, wanted: DataFrame, wanted_col: str, order_col: str, as_of: str
) -> DataFrame:
    """Rows for names of ``wanted[wanted_col]`` absent from ``existing[name_col]`` (exact
    comparison), numbered after the largest ``id_col`` in order of each name's smallest
    ``order_col``: ``id_col, name_col, modified_at``."""
    names = (
        wanted.where(F.col(wanted_col).isNotNull())
        .groupBy(F.col(wanted_col).alias(name_col))
        .agg(F.min(order_col).alias("__first"))
    )
    missing = names.join(existing.select(name_col), name_col, "left_anti")
    return next_ids(existing, id_col, missing, "__first", id_col).select(
        id_col, name_col, F.lit(as_of).cast("timestamp_ntz").alias("modified_at")
    )


def merge_rows(existing: DataFrame, key: str, edits: DataFrame, edited_at: str, new_rows: DataFrame | None = None) -> DataFrame:
    """``existing`` after a merge, with the ``status`` of every row. A row whose ``key`` is in ``edits`` (one row a key) is
    'updated' and dated ``edited_at``, even if no value changes; columns that ``edits`` has take its values. ``new_rows`` are
    'inserted', and all others 'kept' as they are. What depends on new or changed rows follows from the status."""
    ts, values = F.lit(edited_at).cast("timestamp_ntz"), [c for c in edits.columns if c != key]
    named = edits.select(key, *[F.col(c).alias(f"__{c}") for c in values], F.lit(True).alias("__named"))
    found, hit = existing.join(named, key, "left"), F.col("__named").isNotNull()
    merged = {c: F.when(hit, F.col(f"__{c}")).otherwise(F.col(c)) for c in values} | {"modified_at": F.when(hit, ts).otherwise(F.col("modified_at"))}
    status = F.when(hit, "updated").otherwise("kept").alias("status")
    rows = found.select(*[merged[c].alias(c) if c in merged else F.col(c) for c in existing.columns], status)
    return rows if new_rows is None else rows.unionByName(new_rows.withColumn("modified_at", ts).withColumn("status", F.lit("inserted")))


def merge_names(existing: DataFrame, id_col: str, name_col: str, wanted: DataFrame, wanted_col: str, order_col: str, edited_at: str) -> DataFrame:
    """:func:`merge_rows` for the names in ``wanted``: those that ``existing`` has are updated, and the others inserted as by
    :func:`get_or_create`."""
    names = wanted.where(F.col(wanted_col).isNotNull()).select(F.col(wanted_col).alias(name_col)).distinct()
    return merge_rows(existing, name_col, names, edited_at, get_or_create(existing, id_col, name_col, wanted, wanted_col, order_col, edited_at))


def sign_up(readers: DataFrame, pictures: DataFrame, sign_ups: DataFrame, order_col: str, edited_at: str, picture_url: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add new readers, each with a picture. Returns ``order_col, email, status, user_id`` for every sign-up, and the new tables.

    ``sign_ups`` has a unique integer ``order_col`` and the columns of a reader but the id and date. An address that a reader or
    an earlier sign-up has, in whatever case, is 'known' and changes nothing; sign-ups without one are ignored."""
    asked = sign_ups.where(F.col("email").isNotNull()).withColumn("__address", F.lower("email"))
    firsts = asked.groupBy("__address").agg(F.min(order_col).alias(order_col))
    held = readers.where(F.col("email").isNotNull()).groupBy(F.lower("email").alias("__address")).agg(F.min("user_id").alias("user_id"))
    new = next_ids(readers, "user_id", firsts.join(held, "__address", "left_anti"), order_col, "user_id")
    ids = held.withColumn(order_col, F.lit(None).cast("long")).unionByName(new.select("__address", "user_id", F.col(order_col).cast("long").alias(order_col)))
    ids = ids.withColumnRenamed(order_col, "__first")
    status = F.when(F.col("__first") == F.col(order_col), "inserted").otherwise("known")
    report = asked.join(ids, "__address").select(order_col, "email", status.alias("status"), "user_id")
    people = asked.join(new.select(order_col, "user_id"), order_col).withColumn("modified_at", F.lit(edited_at).cast("timestamp_ntz"))
    tables = {
        "library_user": readers.unionByName(people.select(*readers.columns)),
        "pfp": pictures.unionByName(people.select("user_id", F.lit(picture_url).alias("pfp_url")))}
    return report, tables


def apply_work_upserts(
    works: DataFrame,
    publishers: DataFrame,
    authors: DataFrame,
    work_authors: DataFrame,
    work_subjects: DataFrame,
    batch: DataFrame,
    as_of: str,
    default_publisher: str = "Other",
) -> dict[str, DataFrame]:
    """Apply a batch of edits in ``batch_seq`` order and return the new ``publisher``,
    ``author``, ``work``, ``work_author`` and ``work_subject`` versions.

    The batch is reduced per ISBN first (the first row supplies a new work's fields, the last
    row its title), so the join with the work table sees one row per ISBN however often an
    ISBN repeats in the batch."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    new_pubs = get_or_create(publishers, "publisher_id", "publisher_name", batch, "publisher_name", "batch_seq", as_of)
    all_pubs = publishers.select("publisher_id", "publisher_name", "modified_at").unionByName(new_pubs)
    new_authors = get_or_create(authors, "author_id", "full_name", batch, "author_name", "batch_seq", as_of)
    all_authors = authors.select("author_id", "full_name", "modified_at").unionByName(new_authors)

    fields = ["publisher_name", "language_id", "pages", "weight", "release_year", "medium"]
    per_isbn = batch.groupBy("isbn").agg(
        F.min("batch_seq").alias("__first"),
        F.min_by(F.struct(*fields), "batch_seq").alias("__f"),
        F.max_by("title", "batch_seq").alias("__title"),
    )
    inserted = next_ids(works, "work_id", per_isbn.join(works.select("isbn"), "isbn", "left_anti"), "__first", "work_id")
    pub_ids = all_pubs.select(F.col("publisher_name").alias("__pname"), "publisher_id")
    # Rows without a publisher name point at the default publisher: one scalar.
    default_id = all_pubs.where(F.col("publisher_name") == default_publisher).agg(F.min("publisher_id")).first()[0]
    new_rows = (
        inserted.join(pub_ids, F.col("__f.publisher_name") == F.col("__pname"), "left")
        .select(
            "work_id",
            F.coalesce(F.col("publisher_id"), F.lit(default_id).cast("long")).alias("publisher_id"),
            "isbn",
            F.col("__f.language_id").alias("language_id"),
            F.col("__title").alias("title"),
            F.col("__f.pages").cast("int").alias("pages"),
            F.col("__f.weight").cast("double").alias("weight"),
            F.col("__f.release_year").cast("int").alias("release_year"),
            F.coalesce(F.col("__f.medium"), F.lit("BOOK")).alias("medium"),
            ts.alias("modified_at"),
        )
    )
    touched = per_isbn.select("isbn", "__title", F.lit(True).alias("__touched"))
    updated = works.join(touched, "isbn", "left").select(
        "work_id", "publisher_id", "isbn", "language_id",
        F.coalesce(F.col("__title"), F.col("title")).alias("title"),
        "pages", "weight", "release_year", "medium",
        F.when(F.col("__touched"), ts).otherwise(F.col("modified_at")).alias("modified_at"),
    )
    new_works = updated.unionByName(new_rows)

    isbn_ids = new_works.select("isbn", "work_id")
    author_links = (
        batch.where(F.col("author_name").isNotNull())
        .select("isbn", F.col("author_name").alias("full_name"))
        .distinct()
        .join(isbn_ids, "isbn")
        .join(all_authors.select("full_name", "author_id"), "full_name")
        .select("work_id", "author_id")
        .distinct()
        .join(work_authors.select("work_id", "author_id"), ["work_id", "author_id"], "left_anti")
        .withColumn("added_at", ts)
    )
    subject_links = (
        batch.where(F.col("subject_id").isNotNull())
        .select("isbn", F.col("subject_id").cast("long").alias("subject_id"))
        .distinct()
        .join(isbn_ids, "isbn")
        .select("work_id", "subject_id")
        .distinct()
        .join(work_subjects.select("work_id", "subject_id"), ["work_id", "subject_id"], "left_anti")
    )
    return {
        "publisher": all_pubs,
        "author": all_authors,
        "work": new_works,
        "work_author": work_authors.select("work_id", "author_id", "added_at").unionByName(author_links),
        "work_subject": work_subjects.select("work_id", "subject_id").unionByName(subject_links),
    }


def cascade_delete_works(
    tables: dict[str, DataFrame], chosen: DataFrame, blockers: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the ``chosen`` works (``work_id``) that no ``blockers`` row (``work_id``)
    references, with their rows in ``work_author``, ``work_subject``, ``rating`` and
    ``listing``. Returns the new versions of those five tables plus ``work``, and the blocked
    works."""
    chosen = chosen.select("work_id").distinct()
    blocked = chosen.join(blockers.select("work_id"), "work_id", "left_semi")
    doomed = chosen.join(blocked, "work_id", "left_anti")
    kept = {
        name: tables[name].join(doomed, "work_id", "left_anti")
        for name in ("work", "work_author", "work_subject", "rating", "listing")
    }
    return kept, blocked


def deletion_counts(before: dict[str, DataFrame], doomed: DataFrame, blocked: DataFrame) -> list[tuple[str, int]]:
    """Rows each table loses to ``doomed`` works, and the number of blocked works."""
    out = [
        (name, before[name].join(doomed, "work_id", "left_semi").count())
        for name in ("work", "work_author", "work_subject", "rating", "listing")
    ]
    return out + [("blocked", blocked.count())]


# -- versioned summaries ------------------------------------------------------------------

# Not of the form key=value, which Spark would read as a partition: all versions at once.
VERSION = "version-"


def _versions(spark: SparkSession, root: str, committed: bool) -> list[int]:
    fs, p = hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION) and name[len(VERSION):].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                out.append(int(name[len(VERSION):]))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write committed (``version-N/_SUCCESS`` exists)."""
    return _versions(spark, root, committed=True)


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the newest committed version under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return f"{root.rstrip('/')}/{VERSION}{versions[-1]}"


def read_current(spark: SparkSession, root: str, table: str = "") -> DataFrame:
    """The newest committed version of a table, or of one ``table`` of a set."""
    return spark.read.parquet(f"{current_version(spark, root)}/{table}")


def next_version(spark: SparkSession, root: str) -> str:
    """The folder for the next version. Numbered past every folder, committed or not: a write that died
    before its commit left a folder that must be neither reused nor read."""
    versions = _versions(spark, root, committed=False)
    return f"{root.rstrip('/')}/{VERSION}{versions[-1] + 1 if versions else 1}"


def commit_version(spark: SparkSession, path: str) -> None:
    """Switch readers to a version whose tables are all written."""
    fs, marker = hadoop_path(spark, f"{path}/_SUCCESS")
    fs.create(marker, False).close()


def write_new_version(df: DataFrame, root: str, view: str | None = None) -> DataFrame:
    """Write ``df`` as the next version beside the current ones and switch readers to it.

    Readers take the newest version whose commit marker exists, and Spark writes that marker
    only after every data file is in place, so a reader sees the old version in full until
    the commit and the new one in full after it; the old version is kept. With ``view``, the
    session's temporary view of that name is switched to the new version as well."""
    spark = df.sparkSession
    path = next_version(spark, root)
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.parquet(path)
    if view:
        out.createOrReplaceTempView(view)
    return out


def chosen_by_language(works: DataFrame, languages: Iterable[str]) -> DataFrame:
    """Works whose ``language_id`` is one of ``languages``."""
    return works.where(F.col("language_id").isin(*list(languages))).select("work_id")
