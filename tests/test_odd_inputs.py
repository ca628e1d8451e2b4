"""Inputs, made up for these tests, that once stopped a job or slipped past its checks."""

from pyspark.sql import functions as F

from libroflow.functions.measures import parse_pages
from libroflow.operators.components import connected_components
from libroflow.operators.langdetect import detect_language, fit
from libroflow.sources.catalogue import parse_dump_lines
from libroflow.sources.checkouts import checkout_reasons, parse_checkout_lines


def test_checkout_lines(spark):
    def line(count="3", start="", end=""):
        return f'{start}{{"checkoutyear": "2020", "checkoutmonth": "1", "checkouts": "{count}"}}{end}'

    lines = [line("1234567890"), line("0000000012"), line(start="\t,"), line(end=" junk"), line(end=line()), line("99999999999"), line(end="]\r")]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = [(r.reason, r.checkouts_n) for r in checkout_reasons(parse_checkout_lines(rows)).orderBy("line_no").collect()]
    assert got[:3] == [(None, 1234567890), (None, 12), (None, 3)]
    assert [r for r, _ in got[3:]] == ["bad_json", "bad_json", "bad_count", None]


def test_catalogue_lines_hold_one_object(spark):
    good = '{"type": {"key": "/type/work"}, "key": "/works/1", "title": "A"}'
    rows = [(i, "\t".join(["/type/work", "/works/1", "1", "2020-01-01", j])) for i, j in enumerate([good, good + " junk", good + good, good[:-9]])]
    parsed = parse_dump_lines(spark.createDataFrame(rows, "line_no long, line string"))
    assert [r.reason for r in parsed.orderBy("line_no").collect()] == [None, "bad_json", "bad_json", "bad_json"]


def test_page_counts_at_the_limits(spark):
    values = ["-2147483648", "-2147483647", "9" * 30, "12", "x"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(parse_pages(F.col("v")).alias("n")).collect()
    assert [r.n for r in rows] == [None, 2147483647, None, 12, None]


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_language_with_ten_titles(spark):
    titles = [(f"the old house by the river {i}", "eng") for i in range(200)] + [(f"där går ån över ängen {i}", "swe") for i in range(10)]
    model = fit(spark.createDataFrame(titles, "title string, label string"), "title", "label")
    asked = spark.createDataFrame([(1, "ån går över ängen"), (2, "the river house")], "id long, title string")
    assert {r.id: r.language_id for r in detect_language(asked, "id", "title", model).collect()} == {1: "swe", 2: "eng"}
