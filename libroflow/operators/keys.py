"""Dense, partition-independent ids and first-row-per-key selection.

Numbering rows 1, 2, 3 in some order is a global prefix sum. A window without a partition
key would move every row into one task, so instead rows are bucketed, numbered inside their
bucket, and shifted by the total of all earlier buckets. The per-bucket totals form a table
with one row per bucket (a few hundred thousand rows even for 10^11 input rows at the default
bucket width), which is the only part that is ever handled in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libroflow.session import ensure_checkpoint_root

DEFAULT_BUCKET_WIDTH = 1 << 17


def number_rows(
    df: DataFrame,
    order_col: str,
    out_col: str,
    weight: Column | None = None,
    start: int = 1,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the start of each row's id range in ``order_col`` order.

    ``order_col`` must be an integral column with unique values. With ``weight`` (a
    non-negative integer column) each row owns ``weight`` consecutive ids and ``out_col`` is the
    first; without it every row owns one id, so ids are 1, 2, 3 (from ``start``).
    """
    w = (weight if weight is not None else F.lit(1)).cast("long")
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("long")
    rows = df.withColumn("__w", w).withColumn("__b", bucket)
    totals = rows.groupBy("__b").agg(F.sum("__w").alias("__tot"))
    # One row per bucket: the running total over buckets is a small single-task window.
    offsets = totals.select(
        "__b",
        F.coalesce(
            F.sum("__tot").over(
                Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__off"),
    )
    within = Window.partitionBy("__b").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = rows.withColumn("__cum", F.sum("__w").over(within))
    return (
        numbered.join(offsets, "__b")
        .withColumn(out_col, (F.lit(start) + F.col("__off") + F.col("__cum") - F.col("__w")).cast("long"))
        .drop("__w", "__b", "__cum", "__off")
    )


def number_rows_sorted(
    df: DataFrame, order: Sequence[Column], out_col: str, n_partitions: int | None = None, start: int = 1
) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 in the total order ``order`` (ties must be broken by the
    caller), for orders that are not a single integer column.

    Rows are range-partitioned on the sort key, sorted inside each partition, and each
    partition's ids are shifted by the row count of the partitions before it. Range bounds
    are sampled per shuffle, so the partition and position of every row are computed once and
    checkpointed to the checkpoint folder: the counts and the positions then come from the
    same partitions, and a lost executor re-reads them instead of re-sampling.
    """
    spark = df.sparkSession
    ensure_checkpoint_root(spark)
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition << 33) + position within the partition.
    ranged = ranged.withColumn(
        "__pos", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    ).checkpoint()
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    return (
        ranged.join(offsets, "__pid")
        .withColumn(out_col, (F.lit(start) + F.col("__off") + F.col("__pos")).cast("long"))
        .drop("__pid", "__mid", "__pos", "__off")
    )


def first_by(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """The row with the smallest ``order`` per key (``order`` must be unique per key).

    Expressed as a ``min_by`` aggregate, which combines partially on the map side, so a hot
    key costs no more than any other.
    """
    order_c = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, order_c).alias("__row"))
        .select(*keys, *[F.col("__row")[c].alias(c) for c in others])
    )


def dense_ids(
    keys_with_order: DataFrame, key_col: str, order_col: str, out_col: str = "id", start: int = 1
) -> DataFrame:
    """Ids 1, 2, 3 for distinct keys in order of their smallest ``order_col``.

    Input rows are (key, order) occurrences; the result has one row per key with its id and
    first order value.
    """
    first = keys_with_order.groupBy(key_col).agg(F.min(order_col).alias(order_col))
    return number_rows(first, order_col, out_col, start=start)


def next_ids(existing: DataFrame, id_col: str, new_rows: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Number ``new_rows`` after the current maximum of ``existing[id_col]``, in
    ``order_col`` order (unique integers). The maximum is one scalar read by the driver."""
    current = existing.agg(F.max(id_col)).first()[0] or 0
    return number_rows(new_rows, order_col, out_col, start=int(current) + 1)
