"""Raw dump files read from disk, plain and gzip-compressed."""

import gzip
import json
import os

from libroflow.sources.activity import RATING, parse_activity_lines
from libroflow.sources.catalogue import catalogue_rejects, good_records, latest_dump_lines, parse_dump_lines
from libroflow.sources.checkouts import book_rows, checkout_reasons, parse_checkout_lines
from libroflow.sources.raw_files import read_dump_files


def _line(kind, key, payload):
    return "\t".join([f"/type/{kind}", key, "1", "2025-01-01T00:00:00", json.dumps({"type": {"key": f"/type/{kind}"}, "key": key, **payload})])


def test_read_dump_files_orders_lines_across_files(spark, scratch):
    # Made-up dump lines: an older plain file and a newer gzip file with a bad line.
    old = [_line("work", f"/works/OL{i}W", {"title": f"old {i}"}) for i in range(5)]
    new = [_line("edition", f"/books/OL{i}M", {"title": f"new {i}"}) for i in range(3000)] + ["broken\tline"]
    with open(os.path.join(scratch, "catalogue_dump_2025-01-31.txt"), "w") as f:
        f.write("\n".join(old) + "\n")
    with gzip.open(os.path.join(scratch, "catalogue_dump_2025-02-28.txt.gz"), "wt") as f:
        f.write("\n".join(new) + "\n")
    lines = read_dump_files(spark, scratch)
    rows = lines.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(len(old) + len(new)))
    assert [r.line for r in rows] == old + new
    latest = latest_dump_lines(lines)
    assert latest.count() == len(new)
    parsed = parse_dump_lines(latest)
    assert good_records(parsed).count() == 3000
    assert [(r.line, r.reason) for r in catalogue_rejects(parsed).collect()] == [("broken\tline", "too_few_fields")]


def test_a_checkout_line_is_parsed_once(spark):
    lines = spark.createDataFrame([
        (1, '[{"materialtype": "BOOK", "checkoutyear": "2020", "checkoutmonth": "5", "checkouts": "3", "isbn": "1"}'),
        (2, ',{"materialtype": "BOOK"} {}'), (3, ""), (4, None)], "line_no long, line string")
    checked = checkout_reasons(parse_checkout_lines(lines))
    assert [(r.line_no, r.reason) for r in checked.orderBy("line_no").collect()] == [(1, None), (2, "bad_json"), (3, "bad_json"), (4, "bad_json")]
    books = book_rows(checked)
    assert [(r.year, r.month, r.checkouts) for r in books.collect()] == [(2020, 5, 3)]
    plan = books._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert plan.count(r"^[\[,]") == 1


def test_an_activity_line_is_split_once(spark):
    lines = spark.createDataFrame([(1, "/works/OL1W\t\t4\t2020-01-02"), (2, "/works/OL2W\t5\t2020-01-03"), (3, "x"), (4, None)], "line_no long, line string")
    parsed = parse_activity_lines(lines, RATING)
    assert [(r.line_no, r.work_key, r.value) for r in parsed.where("work_key != ''").orderBy("line_no").collect()] == [(1, "/works/OL1W", "4"), (2, "/works/OL2W", "5")]
    assert [r.line_no for r in parsed.where("work_key is null").orderBy("line_no").collect()] == [3, 4]
    assert parsed.where("work_key != ''")._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_dump_lines_are_parsed_once(spark):
    # Made-up lines: a good one, one with text after its object, one with too few fields.
    good = _line("work", "/works/OL1W", {"title": "A", "subjects": ["b"]})
    lines = spark.createDataFrame([(0, good), (1, good + "{}"), (2, "a\tb")], "line_no long, line string")
    parsed = parse_dump_lines(lines)
    records = good_records(parsed)
    assert [(r.line_no, r.record_type, r.title, r.n_fields) for r in records.collect()] == [(0, "work", "A", 5)]
    assert {(r.line_no, r.reason) for r in catalogue_rejects(parsed).collect()} == {(1, "bad_json"), (2, "too_few_fields")}
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
