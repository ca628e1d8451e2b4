"""Catalogue dump lines: choosing the latest dump, parsing records, quarantining bad lines.

A dump line has five tab-separated fields: record type, key, revision, last-modified time and
a JSON object. Only the JSON object is parsed, once, with one declared schema that covers
every record type; fields of other types are simply null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from libroflow.functions.text import scrub_newlines

# Dated dump file names: catalogue_dump_YYYY-MM-DD.txt, optionally gzip-compressed.
DEFAULT_DUMP_PATTERN = r"catalogue_dump_\d{4}-\d{2}-\d{2}\.txt(\.gz)?"

_KEY = T.StructType([T.StructField("key", T.StringType())])
_VALUE = T.StructType([T.StructField("value", T.StringType())])

RECORD_SCHEMA = T.StructType(
    [
        # Variants keep the difference between the text "5" and the number 5.
        T.StructField("type", T.VariantType()),
        T.StructField("key", T.StringType()),
        T.StructField("works", T.ArrayType(_KEY)),
        T.StructField("title", T.StringType()),
        T.StructField("title_prefix", T.StringType()),
        T.StructField("subtitle", T.StringType()),
        T.StructField("languages", T.ArrayType(_KEY)),
        T.StructField("isbn_13", T.ArrayType(T.StringType())),
        T.StructField("isbn_10", T.ArrayType(T.StringType())),
        T.StructField("publishers", T.ArrayType(T.StringType())),
        # Numbers and strings both arrive as text; the parser keeps the token's text.
        T.StructField("number_of_pages", T.StringType()),
        T.StructField("publish_date", T.StringType()),
        T.StructField("weight", T.StringType()),
        # Elements have several shapes and are kept as JSON text; see :func:`author_key`.
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("subjects", T.ArrayType(T.StringType())),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.VariantType()),
        T.StructField("created", _VALUE),
        T.StructField("last_modified", _VALUE),
    ]
)

# Top-level string fields whose CR and LF characters become spaces.
SCRUBBED_FIELDS = ("key", "title", "title_prefix", "subtitle", "number_of_pages", "publish_date", "weight", "name")


def latest_dump_file(lines: DataFrame, pattern: str = DEFAULT_DUMP_PATTERN) -> str | None:
    """The greatest ``dump_file`` that matches ``pattern`` in full, or None.

    Reads only the ``dump_file`` column; the answer is one string, so the later filter on it
    reaches the Parquet scan as a pushed predicate.
    """
    row = lines.where(F.col("dump_file").rlike(f"^(?:{pattern})$")).agg(F.max("dump_file")).first()
    return row[0] if row else None


def latest_dump_lines(lines: DataFrame, pattern: str = DEFAULT_DUMP_PATTERN) -> DataFrame:
    """Rows of the newest matching dump file, unchanged (``line_no, dump_file, line``)."""
    latest = latest_dump_file(lines, pattern)
    cols = lines.select("line_no", "dump_file", "line")
    if latest is None:
        return cols.where(F.lit(False))
    return cols.where(F.col("dump_file") == F.lit(latest))


def sample_blocks(lines: DataFrame, n: int = 1, block_size: int = 1000) -> DataFrame:
    """Keep the last of every ``n`` blocks of ``block_size`` lines, counting lines 0, 1, 2 in
    ``line_no`` order. ``n = 1`` keeps everything."""
    from libroflow.operators.keys import number_rows

    if n == 1:
        return lines
    numbered = number_rows(lines, "line_no", "__num", start=0)
    keep = F.pmod(F.floor(F.col("__num") / block_size), F.lit(n)) == n - 1
    return numbered.where(keep).drop("__num")


def _fields(line: Column) -> Column:
    return F.split(line, "\t")


def objects_in(text: Column, schema: T.StructType) -> Column:
    """``text`` read as the only element of an array, so that a second value shows; null when it is malformed."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))


def only_one(found: Column) -> Column:
    """The object in ``found``; null when there are none or several."""
    return F.when(F.size(found) == 1, F.get(found, 0))


def text_in(variant: Column, path: str = "$") -> Column:
    """The string at ``path`` of a JSON value; null where there is none or it is no string."""
    found = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(variant, path, "string"))


def author_key(element: Column) -> Column:
    """The key that an element of ``authors`` names: that of its ``author``, an object or a plain key,
    or else its own. Null for elements of any other shape."""
    author = F.get_json_object(element, "$.author")
    return (
        F.when(author.startswith("{"), F.get_json_object(author, "$.key"))
        .when(author.isNotNull(), author)
        .otherwise(F.get_json_object(element, "$.key"))
    )


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse every line: the input columns plus ``n_fields, rec, type_key`` and ``reason`` (null for
    good lines, else 'too_few_fields' or 'bad_json')."""
    parts = _fields(F.col("line"))
    # A generated row is not taken apart again: columns and filters above it read the parsed record, instead of each parsing the line.
    read = F.explode_outer(F.array(F.struct(F.size(parts).cast("int").alias("n_fields"), objects_in(F.get(parts, 4), RECORD_SCHEMA).alias("found"))))
    parsed = (
        lines.select("*", read.alias("__read"))
        .select(*lines.columns, "__read.n_fields", only_one(F.col("__read.found")).alias("rec"))
        .withColumn("type_key", text_in(F.col("rec.type"), "$.key"))
    )
    reason = (
        F.when(F.col("n_fields") < 5, F.lit("too_few_fields"))
        .when(F.col("type_key").isNull(), F.lit("bad_json"))
    )
    return parsed.withColumn("reason", reason)


def good_records(parsed: DataFrame) -> DataFrame:
    """Good lines flattened to one column per field, with ``record_type`` from ``type.key``
    and CR/LF scrubbed from top-level strings."""
    rec_cols = []
    for f in RECORD_SCHEMA.fields:
        if f.name == "type":
            continue
        c = F.col("rec")[f.name]
        if f.name in SCRUBBED_FIELDS:
            c = scrub_newlines(c)
        elif f.name in ("created", "last_modified"):
            c = c["value"]
        elif f.name == "location":
            c = text_in(c)
        rec_cols.append(c.alias(f.name))
    return parsed.where(F.col("reason").isNull()).select(
        "line_no",
        "n_fields",
        F.substring_index(F.col("type_key"), "/", -1).alias("record_type"),
        *rec_cols,
    )


def catalogue_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be parsed: ``line_no, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
