"""Column functions on small hand-made rows, odd ones included."""

from pyspark.sql import functions as F

from libroflow.functions import isbn, measures, names, text
from libroflow.functions.trigrams import trigram_set


def one(spark, expr, *values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_isbn10_converts_with_new_check_digit(spark):
    got = one(spark, isbn.to_isbn13(isbn.clean_isbn(F.col("s"))), "0-306-40615-2", "9780306406157")
    assert got == ["9780306406157", "9780306406157"]


def test_isbn_checksum_reported_not_filtered(spark):
    df = spark.createDataFrame([(["0306406152", "0306406153", "978-0-306-40615-7", "12345", "", None],)], "a array<string>")
    rows = df.select(F.explode(isbn.isbn_candidates(F.col("a"))).alias("c")).select(
        F.col("c.raw"), isbn.checksum_valid(F.col("c.cleaned"))
    ).collect()
    assert [(r[0], r[1]) for r in rows] == [("0306406152", True), ("0306406153", False), ("978-0-306-40615-7", True)]


def test_isbn_x_check_digit(spark):
    assert one(spark, isbn.checksum_valid(F.col("s")), "080442957X") == [True]


def test_isbn_list_from_checkout_field(spark):
    got = one(spark, isbn.split_isbn_list(F.col("s")), "1000100006, '9781000100006',bad, 999-999-9999-999")
    assert got == [["9781000100006", "9781000100006", "9999999999999"]]


def test_isbn_source_prefers_non_empty_13(spark):
    df = spark.createDataFrame([([], ["0306406152"]), (None, ["0306406152"]), (["9780306406157"], ["x"])], "a array<string>, b array<string>")
    got = [r[0] for r in df.select(isbn.isbn_source_list(F.col("a"), F.col("b"))).collect()]
    assert got == [["0306406152"], ["0306406152"], ["9780306406157"]]


def test_build_title_examples(spark):
    df = spark.createDataFrame(
        [(None, "salt &amp; stone", "a guide (revised)"), ("The", "Road", None), (None, "a&#10;b", None),
         (None, "  ", None), (None, None, None), (None, 'say "hi" [x', None), (None, "&#100;ay", None)],
        "p string, t string, s string",
    )
    got = [r[0] for r in df.select(text.build_title(F.col("p"), F.col("t"), F.col("s"))).collect()]
    assert got == ["Salt & stone: a guide revised", "The. Road", "Ab", None, None, "Say hi x", "Day"]


def test_strip_brackets_stray_closers(spark):
    got = one(spark, text.strip_brackets(F.col("s")), "a) b] c} d", "((x)]", "{a [b} c]", None)
    assert got == ["a) b] c d", "x]", "a b c", None]


def test_year_extraction(spark):
    got = one(spark, measures.extract_year(F.col("s"), 2026), "9999, reprint 1987", "c1987", "May 1999", "2087", None)
    assert got == [1987, None, 1999, None, None]


def test_weights(spark):
    got = one(spark, measures.parse_weight_kg(F.col("s")), "500 grams", "8 ounces", "1 pound", "heavy", "0 kg", "2.5 kg")
    assert got == [0.5, 0.23, 0.45, None, None, 2.5]


def test_weight_from_pages_rounds_half_up(spark):
    got = one(spark, measures.weight_from_pages(F.col("s").cast("int")), "50", "2", "0", schema="s string")
    assert got == [0.13, 0.01, 0.0]


def test_pages(spark):
    got = one(spark, measures.parse_pages(F.col("s")), "-120", "+33", "12 pages", "", None)
    assert got == [120, 33, None, None, None]


def test_imputation_is_seeded_and_in_range(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    pages = df.select(measures.impute_pages(F.lit(None).cast("int"), 7, F.col("k")).alias("p")).collect()
    years = df.select(measures.impute_year(F.lit(None).cast("int"), 7, F.col("k")).alias("y")).collect()
    assert all(128 <= r.p <= 512 and r.p % 2 == 0 for r in pages)
    assert all(1900 <= r.y <= 2022 for r in years)
    again = df.repartition(5).select("k", measures.impute_pages(F.lit(None).cast("int"), 7, F.col("k")).alias("p"))
    assert sorted(again.collect()) == sorted(df.select("k", measures.impute_pages(F.lit(None).cast("int"), 7, F.col("k")).alias("p")).collect())


def test_publisher_names(spark):
    df = spark.createDataFrame(
        [("Published by Prentice Hall",), ("Derby Books by Someone",), ("The Press",), ("Acme, Inc.",), ("ACME  INC",)], "s string"
    )
    short = names.shorten_name(F.col("s"))
    got = df.select(short.alias("short"), names.name_fingerprint(short).alias("fp"), names.display_name(short).alias("d")).collect()
    assert [r.short for r in got] == ["Prentice Hall", "Derby Books", "The Press", "Acme, Inc.", "ACME  INC"]
    assert [r.fp for r in got] == ["prenticehall", "derby", "press", "acme", "acme"]
    assert got[0].d == "Prentice Hall"


def test_shorten_cuts_long_names_at_a_space(spark):
    long_name = "Word " * 20
    got = one(spark, names.shorten_name(F.col("s")), long_name)[0]
    assert len(got) <= 50 and long_name.startswith(got)


def test_title_case_and_phrase(spark):
    assert one(spark, text.title_case(F.col("s")), "o'NEIL  press-house 2nd") == ["O'Neil  Press-House 2Nd"]
    assert one(spark, text.normalize_phrase(F.col("s")), "Sci-Fi & Fantasy, Ёлка_1") == ["scifi  fantasy ёлка_1"]


def test_trigram_set(spark):
    got = sorted(one(spark, trigram_set(F.col("s")), "Cat")[0])
    assert got == sorted(["  c", " ca", "cat", "at "])


def test_entity_decoding(spark):
    got = one(spark, text.clean_text(F.col("s")), "rock &apos;n&#x27; roll", "caf&eacute; &lt;b&gt;", "plain", None)
    # The trailing ">" is punctuation and is trimmed like any other.
    assert got == ["rock 'n' roll", "café <b", "plain", None]
    got = one(spark, text.clean_text(F.col("s")), "a&comma; b", "salt &amp stone", "a&#150;b", "a&#9999999;b")
    assert got == ["a, b", "salt & stone", "a\u2013b", "a\ufffdb"]
