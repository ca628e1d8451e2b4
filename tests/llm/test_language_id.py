import os

import pytest
from pyspark.sql import functions as F

from libroflow.llm import language_id, queries

# Made-up texts in three languages.
WORDS = {
    "en": "the river of stone and a silver house by the old northern road with night garden".split(),
    "fr": "la rivière du château et le vieux jardin été mémoire près de une maison".split(),
    "de": "der große fluss und die alte straße über das haus am wald mit einer brücke".split(),
}
SCHEMA = "doc_id long, text string, lang string, best string, label string"


def text(lang, i, n=40):
    words = WORDS[lang]
    return " ".join(words[(i * 7 + k * k + k * i) % len(words)] for k in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i * 3 + j, text(lang, i), lang, "clash", None) for i in range(60) for j, lang in enumerate(WORDS)]
    rows += [(1000, None, "en", "clash", None), (1001, "no label", None, "clash", None), (1002, "", "fr", "clash", None)]
    return spark.createDataFrame(rows, SCHEMA)


def results(docs, dictionaries, **options):
    found, name = language_id.predict(docs, dictionaries, **options)
    assert set(docs.columns) < set(found.columns)
    return {r["doc_id"]: r[name] for r in found.collect()}


def test_languages_are_told_apart(spark, labelled):
    learned = language_id.fit(labelled)
    assert set(learned) == set(WORDS) and all(0 < len(d) <= language_id.DICTIONARY_BYTES for d in learned.values())
    texts = [(i, text(lang, 1000 + i), lang, None, None) for i, lang in enumerate([*WORDS] * 20)]
    got = results(spark.createDataFrame(texts, SCHEMA), learned)
    assert all(got[i].best == lang for i, _, lang, _, _ in texts)
    assert all(0 <= r.score <= 1 and r.language in (r.best, "und") for r in got.values())


def test_odd_texts(spark, labelled):
    learned = language_id.fit(labelled)
    long = text("de", 5, 200_000)
    rows = [(0, None), (1, ""), (2, " 12 -- 34 \n"), (3, long), (4, "я"), (5, text("fr", 3)), (5, text("fr", 3))]
    got = results(spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA), learned)
    assert all(tuple(got[i]) == ("und", "und", 0.0) for i in (0, 1, 2))
    assert got[3].best == "de" and got[4].best in WORDS and got[5].best == "fr"


def test_close_calls_are_rejected(spark, labelled):
    learned = language_id.fit(labelled)
    both = {"a": learned["en"], "b": learned["en"]}
    row = spark.createDataFrame([(1, text("en", 4), None, None, None)], SCHEMA)
    assert tuple(results(row, both)[1]) == ("und", "a", 0.0)  # equal sizes go by name
    assert results(row, both, min_margin=0.0)[1].language == "a"


def test_empty_tables(spark, labelled):
    none = labelled.limit(0)
    assert language_id.fit(none) == {} and results(none, {}) == {}
    assert {r.best for r in results(labelled, {}).values()} == {"und"}


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = queries.predicted_languages(spark, folder).where("held_out")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and text rlike '[a-zA-Z]'").select("doc_id", "lang")
    right = got.join(known, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.95
