"""Headerless, fully quoted UTF-8 CSV export and import with a given schema.

Quotes inside fields are doubled on both sides, spaces are never trimmed, and fields may
hold newlines, so the reader runs in multi-line mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless CSV with every field quoted, columns in table order."""
    df.write.mode(mode).options(**_COMMON).option("quoteAll", "true").csv(path)


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headerless CSV written by :func:`write_table_csv` with the given schema. An empty
    quoted field is read as an empty string for string columns."""
    return spark.read.schema(schema).options(**_COMMON).option("multiLine", "true").csv(path)
