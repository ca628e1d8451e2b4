"""A library of a few made-up records, with the results worked out by hand, and jobs on small tables."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from libroflow.functions.trigrams import trigram_set
from libroflow.operators.chains import follow_chains
from libroflow.plans import jobs, library, reports
from libroflow.sources.raw_files import newest_files, read_feed

RECORDS = [
    ("edition", "/books/1", {"works": [{"key": "/works/1"}], "title": "salt &amp stone", "languages": [{"key": "/languages/fre"}],
     "isbn_13": ["9780306406157"], "publishers": ["Acme, Inc."], "authors": [{"key": "/authors/1"}, "/authors/9"]}),
    ("edition", "/books/2", {"title": " ", "languages": [{"key": "/languages/rus"}]}),
    ("edition", "/books/3", {"title": "Excluded", "languages": [{"key": "/languages/rus"}]}),
    ("edition", "/books/4", {"title": "No number", "languages": [{"key": "/languages/eng"}]}),
    ("edition", "/books/5", {"title": "shs", "languages": [{"key": "/languages/ukr"}], "isbn_13": ["9781861972712"], "publishers": ["acme"]}),
    ("work", "/works/1", {"authors": [{"author": {"key": "/authors/2"}}, {"author": "/authors/1"}, {}], "subjects": ["wyverns", "Wyverns", "&quot;"]}),
    ("author", "/authors/1", {"name": "Ann"}),
    ("author", "/authors/2", {"name": "Bo"}),
    ("author", "/authors/3", {"name": "Cy, whom no work names"}),
    ("redirect", "/works/7", {"location": "/works/8"}),
    ("redirect", "/works/8", {"location": "/works/1"}),
    ("redirect", "/works/9", {"location": 5}),
]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    lines = [
        (i, "catalogue_dump_2025-01-01.txt", "\t".join([f"/type/{kind}", key, "1", "2025-01-01", json.dumps({"type": {"key": f"/type/{kind}"}, "key": key, **more})]))
        for i, (kind, key, more) in enumerate(RECORDS, 1)]
    lines.append((len(lines) + 1, "catalogue_dump_2025-01-01.txt", '/type/work\t/works/2\t1\t2025-01-01\t{"type": {"key": 5}}'))
    tables = {
        "catalogue_lines": (lines, "line_no long, dump_file string, line string"),
        "language_code_map": ([("fre", "fra"), ("rus", None)], "old_code string, new_code string"),
        "translit_rules": ([(1, "s", "с"), (0, "hs", "х")], "pos int, source string, target string"),
        "subject_themes": ([(0, "Fantasy", "dragons"), (1, "Horror", "ghosts")], "pos int, subject string, theme string"),
        "word_vectors": ([("dragons", [1.0, 0.0]), ("ghosts", [0.0, 1.0]), ("wyverns", [4.0, 3.0])], "token string, vector array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_editions(spark, small):
    assert [r.reason for r in library.catalogue_rejects(spark, small).collect()] == ["bad_json"]
    assert rows(library.edition_languages(spark, small), "line_no", "language_id") == [(1, "fra"), (2, None), (3, None), (4, "eng"), (5, "ukr")]
    assert rows(library.edition_admission(spark, small), "line_no", "reject_reason") == [
        (1, None), (2, "no_title"), (3, "no_language"), (4, "no_isbn"), (5, None)]
    assert rows(library.title_transliterate(spark, small), "title_in", "title_out") == [("Shs", "Sх")]
    assert rows(library.work_table(spark, small), "title", "isbn") == [("Salt & stone", "9780306406157"), ("Sх", "9781861972712")]
    assert {r.component_size for r in library.publisher_merge_components(spark, small).collect()} == {2}


def test_authors(spark, small):
    assert rows(library.author_refs(spark, small), "line_no", "position", "author_key", "source") == [
        (1, 0, "/authors/1", "edition"), (6, 0, "/authors/2", "work"), (6, 1, "/authors/1", "work")]
    assert rows(library.author_table(spark, small), "full_name") == [("Ann",), ("Bo",)]
    assert library.work_author_table(spark, small).count() == 2


def test_subjects(spark, small):
    salt = library.work_table(spark, small).where("title like 'Salt%'").first().work_id
    assert rows(library.work_subject_terms(spark, small), "work_id", "subject_term") == [(salt, "Wyverns")]
    match = library.subject_theme_match(spark, small).first()
    assert (match.theme, match.subject, round(match.similarity, 6)) == ("dragons", "Fantasy", 0.8)
    links = dict(rows(library.work_subject_table(spark, small), "work_id", "subject_id"))
    assert len(links) == 2 and links[salt] == 0


def test_redirects(spark, small):
    assert rows(jobs.redirect_targets(spark, small), "source_key", "target_key", "n_steps", "status") == [
        ("/works/7", "/works/1", 2, "found"), ("/works/8", "/works/1", 1, "found"), ("/works/9", None, None, "missing")]


def test_chains(spark):
    links = [(f"c{i}", f"c{i + 1}") for i in range(37)] + [("a", "b"), ("b", "a"), ("into", "a"), ("self", "self"), ("end", None), ("to end", "end")]
    got = {r.source: (r.target, r.steps, r.loop) for r in follow_chains(spark.createDataFrame(links, "source string, target string")).collect()}
    assert all(got[f"c{i}"] == ("c37", 37 - i, False) for i in range(37))
    assert all(got[k] == (None, None, True) for k in ("a", "b", "into", "self"))
    assert got["end"][0] is got["to end"][0] is None and not got["end"][2]


def test_subject_use(spark):
    subjects = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], "subject_id long, subject_name string")
    works = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1), (4, 1)], "work_id long, subject_id long")
    loans = spark.createDataFrame([(1, 6), (1, 2), (3, 2), (9, 50)], "work_id long, checkouts int")
    assert rows(reports.subject_use(subjects, works, loans), "subject_id", "n_works", "total_checkouts", "use_ratio") == [
        (0, 2, 8, pytest.approx(1.6)), (1, 3, 10, pytest.approx(4 / 3)), (2, 0, 0, None)]
    assert {r.use_ratio for r in reports.subject_use(subjects, works, loans.limit(0)).collect()} == {None}


def test_name_search(spark):
    names = ["Ann Lee", "Lee, Ann", "Anne Leigh", "Bo", "!!", "The Long River", "Long Rivers", "A long, long way", "ann"]
    entries = spark.createDataFrame([("author", str(i), n) for i, n in enumerate(names)], "kind string, entity_id string, name string")
    queries = spark.createDataFrame([(n,) for n in [*names, None, "ANN LEE"]], "query string")
    grams = {r.query: set(r.g) for r in queries.where("query is not null").select("query", trigram_set(F.col("query")).alias("g")).collect()}
    for threshold in (0.3, 0.7):
        got = {(r.query, r.name): r.similarity for r in jobs.search_names(entries, queries, threshold).collect()}
        want = {(q, n): len(grams[q] & grams[n]) / len(grams[q] | grams[n]) for q in grams for n in names if grams[q] and grams[n]}
        assert got == pytest.approx({pair: s for pair, s in want.items() if s >= threshold})


def test_work_documents(spark, sf001):
    docs = jobs.work_documents(spark, sf001).collect()
    assert len(docs) == len({d.work_id for d in docs}) == library.work_table(spark, sf001).count()
    assert sum(d.n_ratings for d in docs) == library.rating_table(spark, sf001).count()
    assert sum(d.n_listings for d in docs) == library.listing_table(spark, sf001).count()
    assert sum(len(d.authors) for d in docs) == library.work_author_table(spark, sf001).count()
    assert sum(d.available for d in docs) == sum(r.available for r in jobs.available_copies(spark, sf001).collect())
    assert all(d.authors == sorted(d.authors) and d.subjects for d in docs)


def test_raw_files(spark, tmp_path):
    text = "[a\tb\r\n\n \"q\\\" \rü x\nlast"
    for name, data in {"rating_2024-05-01.txt": b"old\n", "rating_2024-05-02.txt": text.encode(), "reading_log_2024-05-02.txt.gz": gzip.compress(text.encode()), "rating_notes.txt": b"no"}.items():
        (tmp_path / name).write_bytes(data)
    found = newest_files(spark, str(tmp_path))
    assert {feed: path.rsplit("/", 1)[1] for feed, path in found.items()} == {"rating": "rating_2024-05-02.txt", "reading_log": "reading_log_2024-05-02.txt.gz"}
    lines = list(enumerate(["[a\tb", "", " \"q\\\" ", "ü x", "last"]))
    assert all(rows(read_feed(spark, path), "line_no", "line") == lines for path in found.values())
    loaded = jobs.load_raw_dumps(spark, str(tmp_path), str(tmp_path / "loaded"))
    assert rows(loaded, "feed", "line_no", "line") == [(feed, *line) for feed in ("rating", "reading_log") for line in lines]
