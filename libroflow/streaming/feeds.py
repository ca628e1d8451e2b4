"""Incremental versions of the activity, circulation and catalogue jobs on Structured Streaming.

Each job reads a folder of Parquet files with the raw line schema as they arrive, keeps its
running result in Spark's state store under a checkpoint folder, and merges the keys that a
micro-batch changed, and no others, into a table (:mod:`libroflow.operators.keyed_tables`).
Progress and state live in the checkpoint, so a stopped stream restarted on the same checkpoint
neither repeats nor skips a file; a micro-batch that is replayed after a failure writes the same
rows again.

No watermark is set: late lines (earlier dates or months) are part of the result, never
dropped, and the state holds one row per output key, which grows with the number of keys,
not with the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libroflow.operators.keyed_tables import KeyedTables
from libroflow.plans.lending import STATUS_NAMES
from libroflow.sources.activity import READING_LOG, parse_activity_lines
from libroflow.sources.catalogue import parse_dump_lines
from libroflow.sources.checkouts import book_rows, checkout_reasons, parse_checkout_lines

RESULT = "result"
LINE_SCHEMA = "line_no long, line string"
DUMP_LINE_SCHEMA = "line_no long, dump_file string, line string"


def _lines(spark: SparkSession, source: str, schema: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _merge_changes(changes: DataFrame, keys: list[str], checkpoint: str, result_root: str, available_now: bool, order: Sequence[str] = ()) -> DataFrame:
    """Run the stream of changed rows, one for each key at most, into the table at ``result_root``, and return its rows."""
    table = KeyedTables(changes.sparkSession, result_root, {RESULT: keys}, order)
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: table.append({RESULT: batch}) and None)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    found = table.read(RESULT)
    return found if found is not None else changes.sparkSession.createDataFrame([], changes.schema)


def reading_status_counts_stream(
    spark: SparkSession,
    source: str,
    survivors: DataFrame,
    checkpoint: str,
    result_root: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> DataFrame:
    """Running listings per (work_id, reading_status) from reading-log line files.

    Lines are checked as the batch job checks them (shape, status, date, surviving work);
    ``survivors`` (``work_key, work_id``) is a static table joined to each micro-batch."""
    parsed = parse_activity_lines(_lines(spark, source, LINE_SCHEMA, files_per_batch), READING_LOG)
    status = F.create_map(*[x for k, v in STATUS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    usable = parsed.where(
        F.col("n_fields").isin(3, 4) & F.col("value").isin(*STATUS_NAMES) & F.col("date").isNotNull()
    ).join(survivors.select("work_key", "work_id"), "work_key")
    counts = usable.groupBy("work_id", F.try_element_at(status, F.col("value")).alias("reading_status")).agg(
        F.count(F.lit(1)).alias("n_listings")
    )
    return _merge_changes(counts, ["work_id", "reading_status"], checkpoint, result_root, available_now)


def monthly_checkouts_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result_root: str,
    quarantine: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> DataFrame:
    """Running checkout rows and totals per (year, month, medium) from checkout line files;
    rejected lines are appended to ``quarantine`` by a second query with its own progress."""
    checked = checkout_reasons(parse_checkout_lines(_lines(spark, source, LINE_SCHEMA, files_per_batch)))
    rejects = checked.where(F.col("reason").isNotNull()).select("line_no", "reason")
    rq = (
        rejects.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", checkpoint.rstrip("/") + "-quarantine")
        .outputMode("append")
    )
    rq = (rq.trigger(availableNow=True) if available_now else rq).start()
    totals = book_rows(checked).groupBy("year", "month", "medium").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("checkouts").cast("long").alias("total_checkouts")
    )
    result = _merge_changes(totals, ["year", "month", "medium"], checkpoint, result_root, available_now)
    if available_now:
        rq.awaitTermination()
    return result


def catalogue_change_feed(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result_root: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> DataFrame:
    """The newest version of every catalogue record as dump files arrive: per record key,
    the good line with the greatest (dump_file, line_no); keys whose newest line is a delete
    are absent. Taking a maximum is idempotent, so replaying a file changes nothing."""
    parsed = parse_dump_lines(_lines(spark, source, DUMP_LINE_SCHEMA, files_per_batch))
    good = parsed.where(F.col("reason").isNull()).select(
        F.col("rec.key").alias("record_key"),
        F.substring_index(F.col("type_key"), "/", -1).alias("record_type"),
        "dump_file",
        "line_no",
        F.when(F.get(F.split("line", "\t"), 2).rlike(r"^[+-]?\d+$"), F.get(F.split("line", "\t"), 2).try_cast("int")).alias("revision"),
    ).where(F.col("record_key").isNotNull())
    newest = good.groupBy("record_key").agg(
        F.max_by(F.struct("record_type", "dump_file", "line_no", "revision"), F.struct("dump_file", "line_no")).alias("r")
    )
    # Deletes stay in the table, so that an older line of the key that is read again changes nothing.
    records = _merge_changes(newest.select("record_key", "r.*"), ["record_key"], checkpoint, result_root, available_now, ("dump_file", "line_no"))
    return records.where(F.col("record_type") != "delete")
