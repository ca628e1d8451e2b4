"""Monthly checkout counts stored as a JSON array written one element per line.

Each line is parsed on its own (strip one leading ``[`` or ``,`` and one trailing ``]``), so
the file stays splittable, unlike a multi-line JSON read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from libroflow.functions.isbn import split_isbn_list
from libroflow.sources.catalogue import objects_in, only_one

CHECKOUT_FIELDS = ("materialtype", "checkoutyear", "checkoutmonth", "checkouts", "title", "isbn", "creator")

_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CHECKOUT_FIELDS])

# Material types that count as books, compared upper-cased; 'BOOK, ER' is a book.
BOOK_MEDIA = ("BOOK", "BOOK, ER", "AUDIOBOOK", "EBOOK")


def _element_text(line: Column) -> Column:
    space = F.lit(" \t\n\r\f\v")
    no_lead = F.regexp_replace(F.btrim(line, space), r"^[\[,]", "")
    return F.btrim(F.regexp_replace(no_lead, r"\]$", ""), space)


def parse_checkout_lines(lines: DataFrame) -> DataFrame:
    """``line_no``, the string fields and ``parsed`` (whether the element is a JSON
    object)."""
    texts = lines.select("line_no", _element_text(F.col("line")).alias("text"))
    # A generated row is not taken apart again: columns and filters above it read the parsed record, instead of each parsing the
    # line. What goes into it is a column already, so that the text is trimmed once.
    read = F.explode_outer(F.array(objects_in(F.col("text"), _SCHEMA)))
    parsed = texts.select("line_no", "text", read.alias("__found")).select("line_no", "text", only_one(F.col("__found")).alias("__rec"))
    ok = F.col("text").startswith("{") & F.col("__rec").isNotNull()
    return parsed.select(
        "line_no", *[F.col("__rec")[f].alias(f) for f in CHECKOUT_FIELDS], ok.alias("parsed")
    )


def _int_text(col: Column) -> Column:
    return F.when(col.rlike(r"^[+-]?\d+$"), col.try_cast("int"))


def checkout_reasons(parsed: DataFrame) -> DataFrame:
    """Adds ``year, month, checkouts_n`` as integers and ``reason``: 'bad_json',
    'bad_month', 'bad_year' or 'bad_count' (first failing), null for usable lines."""
    month = _int_text(F.col("checkoutmonth"))
    year = _int_text(F.col("checkoutyear"))
    count = _int_text(F.col("checkouts"))
    reason = (
        F.when(~F.col("parsed"), F.lit("bad_json"))
        .when(month.isNull() | (month < 1) | (month > 12), F.lit("bad_month"))
        .when(year.isNull(), F.lit("bad_year"))
        .when(count.isNull() | (count <= 0), F.lit("bad_count"))
    )
    return parsed.select("*", year.alias("year"), month.alias("month"), count.alias("checkouts_n"), reason.alias("reason"))


def media_rows(checked: DataFrame) -> DataFrame:
    """Usable book, e-book and audiobook rows: ``line_no, medium, year, month, checkouts, title, isbn, creator``."""
    upper = F.upper(F.col("materialtype"))
    medium = F.when(upper == "BOOK, ER", F.lit("BOOK")).otherwise(upper)
    return checked.where(F.col("reason").isNull() & upper.isin(*BOOK_MEDIA)).select(
        "line_no", medium.alias("medium"), "year", "month", F.col("checkouts_n").alias("checkouts"), "title", "isbn", "creator")


def book_rows(checked: DataFrame) -> DataFrame:
    """The rows of :func:`media_rows` with an ISBN field: ``line_no, medium, year,
    month, checkouts, title, isbn, isbns``."""
    return media_rows(checked).where(F.col("isbn").isNotNull()).drop("creator").withColumn("isbns", split_isbn_list(F.col("isbn")))


def order_checkouts(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Checkout rows by title, then raw ISBN, both descending with nulls last: the order
    that defines peak demand. With ``limit``, only the first rows (a top-k, never a full
    sort in one task). Jobs that need the order as data number the rows instead (see
    ``LendingJob.book_checkouts``)."""
    ordered = rows.orderBy(F.col("title").desc_nulls_last(), F.col("isbn").desc_nulls_last(), F.col("line_no"))
    return ordered.limit(limit) if limit is not None else ordered
