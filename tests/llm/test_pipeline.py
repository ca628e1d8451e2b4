"""Every stage from raw documents to packed sequences, against a direct computation on made-up rows."""

import random

import pytest
import tokenizers
import xxhash

import corpus_pipeline
from libroflow.llm import bpe, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
SECRET = "write to ann.lee@example.org or call +49 (30) 1234-5678"


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioubcdfglmnprstéß") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    out = {i: prose(rng, rng.randint(60, 200)) for i in range(12)}
    passage = "é" + prose(rng, 40)
    out[20], out[21] = f"{prose(rng, 50)} {passage} {prose(rng, 50)}", f"{prose(rng, 50)} è{passage[1:]} {prose(rng, 50)}"  # é and è share their first byte
    out |= {30: out[3], 31: out[3], 32: out[5] + " end", 40: None, 41: "", 42: " \n", 43: "too short", 44: "same words again and " * 60, 45: f"{prose(rng, 60)} {SECRET} {prose(rng, 60)}"}
    return out


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "clash") for i, t in texts.items()], SCHEMA).repartition(3)


def kept(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert all(r["row"] == "clash" and r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)
    return {r["doc_id"]: r["text"] for r in rows}


def stage(name, spark, docs):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, "")


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def without_earlier(texts, length=100):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data, gone = (text or "").encode(), set()
        for j in range(len(data) - length + 1):
            if data[j:j + length] in seen:
                gone.update(range(j, j + length))
            seen.add(data[j:j + length])
        out[i] = bytes(b for j, b in enumerate(data) if j not in gone).decode(errors="ignore")
    return out


def test_quality_rules(spark, texts):
    assert kept(stage("quality rules", spark, frame(spark, texts))) == {i: t for i, t in texts.items() if i not in range(40, 45)}


def test_near_duplicates(spark, texts):
    group = {i: i for i in texts}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    for i in sorted(texts):
        for j in sorted(texts):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert group[30] == group[31] == 3 and group[41] == 40
    assert kept(stage("near duplicates", spark, frame(spark, texts))) == {i: t for i, t in texts.items() if group[i] == i}


def test_repeated_strings(spark, texts):
    want = without_earlier(texts)
    assert {r["doc_id"]: r["text"] for r in suffix_dedup.strip_earlier(frame(spark, texts)).collect()} == want
    assert len(want[21]) < len(texts[21]) - 100 and want[30] == ""
    assert kept(stage("repeated strings", spark, frame(spark, texts))) == {i: t for i, t in want.items() if t.strip(" ")}


def test_personal_data(spark, texts):
    want = texts | {45: texts[45].replace(SECRET, "write to <EMAIL> or call <PHONE>")}
    assert kept(stage("personal data", spark, frame(spark, texts))) == want


def test_whole_run(spark, texts, tmp_path):
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    lengths = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    left = {i: t for i, t in texts.items() if i not in (30, 31, *range(40, 45))}
    final = without_earlier(left)
    final[45] = final[45].replace(SECRET, "write to <EMAIL> or call <PHONE>")
    encode = tokenizers.Tokenizer.from_file(bpe.default_path()).encode
    assert lengths == {i: len(encode(t, add_special_tokens=False).ids) + 1 for i, t in final.items()}


def test_no_documents(spark, tmp_path):
    frame(spark, {1: "x"}).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
