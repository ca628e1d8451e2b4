"""Raw dump files, plain or gzip, as tables of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libroflow.operators.keys import number_rows_sorted

# Each feed's files are named by it and a date.
FEEDS = ("rating", "reading_log", "checkout")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw dump files (plain or gzip) as ``line_no, dump_file, line``.

    ``line_no`` follows file name, then position within the file; it is dense across all
    files. Each split's lines keep their order through (file, block start, row id)."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("dump_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("line"),
    )
    numbered = number_rows_sorted(raw, [F.col("dump_file"), F.col("__block"), F.col("__row")], "line_no", start=0)
    return numbered.select("line_no", "dump_file", "line")


def newest_files(spark: SparkSession, folder: str, feeds: tuple[str, ...] = FEEDS) -> dict[str, str]:
    """The path of each feed's newest file, by name: ``{feed}_YYYY-MM-DD.txt`` or ``.txt.gz``."""
    # Only the paths are asked for, so no file is opened.
    name = F.substring_index("path", "/", -1)
    feed = F.regexp_extract(name, rf"^({'|'.join(feeds)})_\d{{4}}-\d{{2}}-\d{{2}}\.txt(\.gz)?$", 1)
    files = spark.read.format("binaryFile").load(folder).select("path", name.alias("name"), feed.alias("feed"))
    newest = files.where("feed != ''").groupBy("feed").agg(F.max_by("path", "name").alias("path"))
    return {r["feed"]: r["path"] for r in newest.collect()}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (from 0) and ``line`` of one file. LF, CR LF and a lone CR end a line; nothing else is
    changed or dropped."""
    return read_dump_files(spark, path).select("line_no", "line")
