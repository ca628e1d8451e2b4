"""Corpus jobs over a folder of tables: each reads its table whole and returns one result table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from libroflow.llm import (
    bpe,
    filter_audit,
    html,
    knn,
    language_id,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    suffix_dedup,
    token_counts,
)
from libroflow.llm.columns import column_function, with_result
from libroflow.sources.tables import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics, compression ratios and the verdict for every document."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest to compare runs by."""
    spans = pii.personal_spans(read_table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(*kinds: str) -> Column:
        return F.array_join(F.transform(of(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.FORMS],
        F.sha2(listed(*pii.FORMS), 256).alias("base_sha256"), listed(*pii.KINDS).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens within every context limit."""
    return token_counts.limits_report(token_counts.length_histogram(read_table(spark, folder, "documents")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of what they decode to."""
    path = bpe.default_path()

    def run(texts: list[str | None]) -> list[list]:
        tokenizer = bpe.load(path)
        ids = tokenizer.encode(texts)
        return [
            [len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
            [hashlib.sha256(tokenizer.decode(i).encode()).hexdigest() for i in ids]]

    digests = column_function(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    docs, name = with_result(read_table(spark, folder, "documents").select("doc_id", "text"), digests, "text")
    return docs.select("doc_id", f"{name}.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten other vectors with the largest inner products, for one vector in a hundred."""
    return knn.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 or more words that occur anywhere else."""
    found = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 100 or more bytes that occurred earlier."""
    found = suffix_dedup.remove_earlier(read_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order, with labelled documents lost."""
    part = F.coalesce("source", F.lit(""))
    rows = filter_audit.judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), part)
    return filter_audit.order_report(filter_audit.survivors(rows))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the others. ``certain`` is false
    where the runner-up is close."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found, name = language_id.predict(docs, language_id.fit(docs.where(~held_out)))
    result = F.col(name)
    return found.select(
        "doc_id", held_out.alias("held_out"), result["best"].alias("lang_pred"), result["score"].alias("score"),
        (result["language"] == result["best"]).alias("certain"))
