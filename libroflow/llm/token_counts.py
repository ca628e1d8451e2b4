"""Token totals of a corpus for any context limit, from an exact histogram of text lengths.

A corpus has far fewer different lengths than texts. One aggregate counts the texts of each encoded
length; running sums over the lengths then answer how many texts and tokens fit a limit, which
quantile it is, and how many tokens remain if longer texts are cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from libroflow.llm import bpe
from libroflow.llm.columns import column_function, with_result
from libroflow.llm.tables import saved

LENGTHS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``n_tokens`` and the number of texts of that length, ``n_docs``. A null text has length 0."""
    path = tokenizer or bpe.default_path()
    count = column_function(lambda texts: [[len(ids) // 4 for ids in bpe.load(path).encode(texts)]], "n_tokens long")
    counted, name = with_result(docs.select(text_col), count, text_col)
    return counted.groupBy(F.col(name)["n_tokens"].alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def limits_report(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit: ``n_docs`` of just that length,
    ``docs_within`` and ``tokens_within`` the limit, ``docs_longer``, ``truncated_tokens`` (the
    corpus total if longer texts are cut at the limit) and ``quantile`` (the share of texts within)."""
    # Lengths are summed in blocks, then within each block, so that no task gets all of them. Both
    # steps read the histogram, which is written first, so that texts are encoded once.
    rows = saved(histogram).withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    tokens = F.col("n_tokens") * F.col("n_docs")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
        .select("block", F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("docs_before"),
                F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
                F.sum("d").over(Window.partitionBy()).alias("docs")))
    upto = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({"d": F.sum("n_docs").over(upto), "t": F.sum(tokens).over(upto)}).join(blocks, "block")
    docs_within, tokens_within = F.col("docs_before") + F.col("d"), F.col("tokens_before") + F.col("t")
    longer = F.col("docs") - docs_within
    return within.select(
        "n_tokens", "n_docs", docs_within.alias("docs_within"), tokens_within.alias("tokens_within"),
        longer.alias("docs_longer"), (tokens_within + longer * F.col("n_tokens")).alias("truncated_tokens"),
        (docs_within / F.col("docs")).alias("quantile"))


def truncated_totals(report: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``context_limit, truncated_tokens`` for any limits, from :func:`limits_report`: between two
    lengths that occur, each longer text adds one token for each step of the limit."""
    asked = report.sparkSession.createDataFrame([(int(x),) for x in limits], "context_limit long")
    below = report.agg(*[
        F.struct(
            F.lit(int(x)).cast("long").alias("context_limit"),
            (F.coalesce(F.max(F.when(F.col("n_tokens") <= x, F.col("tokens_within"))), F.lit(0))
             + x * F.coalesce(F.min(F.when(F.col("n_tokens") <= x, F.col("docs_longer"))), F.sum("n_docs"), F.lit(0))).alias("truncated_tokens"),
        ).alias(f"l{i}") for i, x in enumerate(limits)])
    return asked.join(below.select(F.inline(F.array(*[f"l{i}" for i in range(len(limits))]))), "context_limit")
