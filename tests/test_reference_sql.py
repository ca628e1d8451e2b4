"""Queries with reference SQL give the same rows as DuckDB over the raw tables."""

import math

import duckdb
import pytest

from libroflow.plans import jobs, library
from libroflow.sql import reference_sql

TABLES = [
    "catalogue_lines", "rating_lines", "reading_log_lines", "checkout_lines", "work_upserts",
    "language_list", "language_speakers", "language_code_map", "subject_themes", "translit_rules",
    "word_vectors", "reader_names",
]
SQL = reference_sql()


def _query(name):
    return getattr(library, name, None) or getattr(jobs, name)


def _canon(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple(map(str, r)))


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    got = _query(name)(spark, folder).collect()
    want = _duck(folder).execute(SQL[name]).fetchall()
    assert _canon(got) == _canon(want)
