"""Corpus operators against direct computations, on small made-up rows with odd ones among them."""

import base64
import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from libroflow.llm import bpe, html, knn, packing, pii, quality, simhash, substrings, suffix_dedup, tables, token_counts

DOCS = "doc_id long, text string, row string, lang string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Prose, copies, near copies, shared passages, periodic and very long texts, nulls and empty ones."""
    rng = random.Random(5)
    out = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    passage = prose(rng, 60)
    out += [f"{prose(rng, 30)} {passage} {prose(rng, 20)}" for _ in range(6)]
    out += [out[0], out[0], out[3] + " more", "x" * 5000, "a b " * 400, "a b " * 300, passage + "\n\n" + passage, None, "", None, "  \t\n", "é" * 150, "é" * 150]
    out += [prose(rng, 20_000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra", None) for i, t in enumerate(texts)], DOCS).repartition(3)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert quality.quality_report(none).count() == quality.keep_good(none).count() == 0
    assert pii.personal_spans(none).count() == pii.redacted(none).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.one_of_each(none).count() == 0
    assert substrings.remove_repeats(none).count() == suffix_dedup.remove_earlier(none).count() == 0
    assert packing.pack(none).count() == 0
    assert token_counts.limits_report(token_counts.length_histogram(none)).count() == 0
    assert html.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert knn.top_products(vectors, F.lit(True), 3).count() == 0


def test_quality(docs, texts):
    got = by_id(quality.quality_report(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        counts = collections.Counter(runs)
        hit = {j + k for j, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
        assert got[i] == (len(words), len(b"".join(words).decode()), 0, len(lines) - len(set(lines)), len(hit), failed), i


def test_compression_bands(spark):
    rng = random.Random(1)
    good = " ".join(rng.choice(["river", "stone", "walks", "under", "light", "seven", "quiet"]) + str(rng.random())[2:5] for _ in range(900))
    noise = " ".join("".join(chr(rng.randint(33, 0x2FFF)) for _ in range(40)) for _ in range(80))  # made up to be incompressible
    hidden = good[:3000] + " ".join("same%d" % (i % 6 + i // 5000) for i in range(9000))
    rows = spark.createDataFrame([(0, good, "", ""), (1, noise, "", ""), (2, hidden, "", "")], DOCS)
    assert by_id(quality.quality_report(rows), "kept") == {0: (True,), 1: (False,), 2: (False,)}
    assert quality.keep_good(rows).columns == rows.columns


def wordy(rng, size):
    """Text that compresses like prose: some words are common, most are rare."""
    words = ["".join(rng.choices("etaoinshrdlu", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3], k=rng.randint(2, 8))) for _ in range(400)]
    return " ".join(rng.choices(words, [1 / (i + 3) for i in range(400)], k=size))[:size]


def encoded(rng, size):
    """Random bytes in base 64, made up for the test."""
    code = base64.b64encode(rng.randbytes(size)).decode()
    return " ".join(code[i:i + 12] for i in range(0, size, 12))[:size]


@pytest.mark.parametrize("size", [least for least, *_ in quality.BANDS if least >= 128] + [3 * quality.CHUNK])
def test_each_band(spark, size):
    """Prose passes; encoded random bytes and a few words in turn don't."""
    rng = random.Random(size)
    phrases = " ".join(" ".join(rng.sample(["alpha", "river", "stone"], 3)) for _ in range(size))[:size]
    rows = spark.createDataFrame(list(enumerate([wordy(rng, size), encoded(rng, size), phrases])), "doc_id long, text string")
    ratio = by_id(quality.quality_report(rows), "ratio")
    low, high = quality.band_of(size)
    assert ratio[2][0] < low <= ratio[0][0] <= high < ratio[1][0]


def test_last_chunk_counts(spark):
    rng = random.Random(8)
    good, bad = wordy(rng, quality.CHUNK), encoded(rng, quality.CHUNK + 600)
    rows = spark.createDataFrame([(0, good + bad[:-600]), (1, good + bad), (2, good + good[::-1] + bad[:600])], "doc_id long, text string")
    assert by_id(quality.quality_report(rows), "base_failed", "n_bad_chunks", "kept") == {0: (False, 1, True), 1: (False, 2, False), 2: (False, 1, True)}


def test_personal_data(spark):
    # Made up for the test.
    text = "Mail é.b+c@d-e.org.uk, ip 10.0.0.255 or 1.2.3.999, card 4111 1111 1111 1111, +49 (30) 1234-5678; IBAN DE89 3704 0044 0532 0130 00. Tel 030 123 4567"
    spans = pii.find_spans(text)
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [
        ("email", ".b+c@d-e.org.uk"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678"),
        ("local_phone", "030 123 4567"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert pii.redact(text, spans).startswith("Mail é<EMAIL>, ip <IP> or 1.2.3.999, card <CARD>, <PHONE>; IBAN <IBAN>. Tel <PHONE>")
    assert not pii.find_spans("4111 1111 1111 1112 and DE88 3704 0044 0532 0130 00 and 030 123 4567")
    assert [s.kind for s in pii.find_spans("a@b.c+d@e.f")] == ["email", "email"]
    assert len(pii.find_spans("Tel 030 123 4567, " * 30_000)) == 30_000
    for long in ("1" * 300_000, "a" * 300_000, "+1" + " " * 300_000, "1." * 200_000, "@" * 300_000):
        pii.find_spans(long)  # linear time
    rows = spark.createDataFrame([(1, text, "x", "y"), (2, None, "x", "y")], DOCS)
    assert by_id(pii.redacted(rows), "text", "row")[2] == (None, "x")


def test_fingerprints(texts):
    for text in texts[:60]:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == want


def test_links_join_all_fingerprints_within_two_bits(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {0, 1, 3, 2**64 - 1, 2**63} | set(centres)
    for c in centres:
        for _ in range(12):
            for _ in range(rng.randint(1, 3)):
                c ^= 1 << rng.randrange(64)
            values.add(c)
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    edges = [tuple(r) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()]

    def groups(pairs):
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[root(a)] = root(b)
        return {frozenset(v for v in signed if root(v) == r) for r in {root(v) for v in signed}}

    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in edges)
    assert groups(edges) == groups([(a, b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= 2])


def test_near_duplicates_keep_one(docs, texts):
    found = by_id(simhash.near_duplicates(docs), "component_id")
    assert found[46] == found[47] == found[0] == (0,)
    empty = [i for i, t in enumerate(texts) if not (t or "").split()]
    assert {found[i] for i in empty} == {(empty[0],)}
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (c,) in found.items() if i == c}


def test_large_groups_are_dealt_to_several_tasks(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, null, if(id % 3 = 1, 7, id)) key", "if(id % 2 = 0, null, id) other")
    groups = tables.saved(rows.where("key is not null").groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where("key < 2000"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = tables.balanced_join(rows, groups, ["key"], "n", most=0.1)
        assert got.columns == ["key", "id", "other", "n", "last"]
        assert sorted(got.collect()) == sorted(rows.join(groups, "key").collect())
        assert got.where("key = 7").select(F.spark_partition_id()).distinct().count() > 3
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeated_passages(docs, texts):
    length = 35
    words = [(t or "").encode().split() for t in texts]
    counts = collections.Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    got = by_id(substrings.remove_repeats(docs), "n_words", "n_removed", "kept")
    for i, w in enumerate(words):
        gone = {j + k for j in range(len(w) - length + 1) if counts[tuple(w[j:j + length])] > 1 for k in range(length)}
        assert got[i] == (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()), i


@pytest.mark.parametrize("shard_bytes", [1 << 22, 2000])
def test_earlier_strings(docs, texts, shard_bytes):
    """Small shards split frequent anchors, so that shards have to be merged."""
    length, seen = 100, set()
    got = by_id(suffix_dedup.remove_earlier(docs, shard_bytes=shard_bytes), "n_bytes", "n_removed", "n_spans", "kept")
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for j in range(len(data) - length + 1):
            if data[j:j + length] in seen:
                gone.update(range(j, j + length))
            seen.add(data[j:j + length])
        spans = sum(j - 1 not in gone for j in gone)
        assert got[i] == (len(data), len(gone), spans, bytes(b for j, b in enumerate(data) if j not in gone)), i


def test_encoding_equals_the_library(texts):
    path = bpe.default_path()
    library, own = tokenizers.Tokenizer.from_file(path), bpe.load(path)
    rng = random.Random(2)
    odd = ["a\x1cb İx ΑΣ <|endoftext|>q é \x85z", "aaaa hahahaha aaa", "don't I'M", "漢字 ١٢ 🎉🎉!!..--", "ab" * 400, "​ a　b", None]
    odd += ["".join(rng.choice("abcdehilnorst'.!0é ") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    for text, ids in zip(texts + odd, own.encode(texts + odd), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_token_limits(docs, texts):
    lengths = [len(i) // 4 for i in bpe.load(bpe.default_path()).encode(texts)]
    report = token_counts.limits_report(token_counts.length_histogram(docs))
    rows = {r["n_tokens"]: r for r in report.collect()}
    assert set(rows) == set(lengths)
    for n, r in rows.items():
        within = [x for x in lengths if x <= n]
        assert (r["n_docs"], r["docs_within"], r["tokens_within"]) == (lengths.count(n), len(within), sum(within))
        assert r["truncated_tokens"] == sum(min(x, n) for x in lengths)
        assert r["quantile"] == pytest.approx(len(within) / len(lengths))
    limits = [0, 1, 17, 100, 10**6]
    got = {r["context_limit"]: r["truncated_tokens"] for r in token_counts.truncated_totals(report, limits).collect()}
    assert got == {x: sum(min(n, x) for n in lengths) for x in limits}


def test_packing(docs, texts):
    capacity = 128
    ids = [i + b"\2\0\0\0" for i in bpe.load(bpe.default_path()).encode(texts)]
    rows = packing.pack(docs.unionByName(docs.where("doc_id = 1")), capacity=capacity).collect()
    places, seen = collections.defaultdict(list), collections.Counter()
    for r in rows:
        part = ids[r["doc_id"]][4 * r["start"]:4 * (r["start"] + r["length"])]
        assert zlib.crc32(part) == r["ids_crc32"]
        seen[r["doc_id"]] += r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert all(seen[i] == len(x) // 4 * (2 if i == 1 else 1) for i, x in enumerate(ids))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert sum(seen.values()) > 0.98 * capacity * len(places)


@pytest.mark.parametrize(("clusters", "part"), [(0, 90), (0, 3), (12, 10**5)])
def test_vector_search(spark, clusters, part):
    """Spread out and in clusters, with cells whole and in parts."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 8)) * rng.uniform(0.1, 3, size=(400, 1))
    if clusters:
        vectors = 3 * rng.normal(size=(clusters, 8))[np.arange(400) % clusters] + 0.05 * vectors
    vectors[50:60] = vectors[50]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(400, None, "x"), (500, [1.0] * 7 + [float("nan")], "x"), (600, [1.0] * 7 + [None], "x"), rows[3]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = collections.defaultdict(list)
    for r in knn.top_products(table, F.col("vec_id") % 10 == 0, 5, part=part).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(1024 * vectors).astype(np.int64)
    assert set(got) == set(range(0, 400, 10))
    for q, found in got.items():
        scores = whole @ whole[q]
        assert found == [(i, scores[i]) for i in sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]]


def test_queries_reach_few_cells_among_clusters(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1)[:, None]
    vectors = (centres[np.arange(2000) % 20] + rng.normal(size=(2000, 16)) * 10).astype(int)
    data = spark.createDataFrame([(i, v.tolist(), i % 100 < 20) for i, v in enumerate(vectors)], "id long, v array<long>, is_query boolean")
    pivots = data.where("id < 100").collect()
    longest = float((vectors**2).sum(axis=1).max())
    rows = knn.placed(data, pivots, longest, 5).checkpoint()
    cells = knn.summaries(rows, 5, 1000)
    assert knn.needed_cells(rows, cells, len(pivots), 0.001).count() < 0.1 * 400 * cells.count()


def test_page_text(spark):
    menu = "<nav><a href='/a'>Home page</a> <a>Our best offers today here</a></nav>"
    pages = [
        (1, "http://a.org/1", f"<title>T</title>{menu}<article><h1>One &amp; two</h1><p>First <b>bold</b>\n text<br>line<p>Second &lt;p&gt;</p>"
            "<div class='comments'>Nice!</div><script>var x='</p>';</script></article><footer>Footer</footer>"),
        (2, "http://a.org/2", "<body><div>All rights reserved by us since 1990</div><p>A text of its own</p></body>"),
        (3, "http://a.org/3", "<body><div>All rights reserved by us since 1990</div><p>Quite another text"),
        (4, "http://b.org/3", "<div>All rights reserved by us since 1990</div>"),
        (5, None, None), (6, "", "plain & simple"), (6, "", "<!-- x"),
    ]
    got = sorted((r["page_id"], r["text"]) for r in html.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())
    assert got == [
        (1, "One & two\nFirst bold text line\nSecond <p>"), (2, "A text of its own"), (3, "Quite another text"),
        (4, "All rights reserved by us since 1990"), (5, ""), (6, ""), (6, "plain & simple")]


def shown(page):
    """Text of the blocks that the markup does not name as boilerplate."""
    return [b["text"] for b in html.page_blocks(page) if not b["aside"]]


def test_scripts_are_not_markup():
    assert shown("<script>for(i=0;i<n;i++){}</script><article>One</article><style>a<b{}</STYLE ><p>Two") == ["One", "Two"]
    assert shown("<p>One<script>x = '</scripts>' < y") == ["One"]


def test_names_of_boilerplate():
    article = "<article class='post comments ad'><h2 id=related>Work</h2><p class='ad-hoc no-sidebar' data-id=ad>One</p><p class='wide AD'>Buy</p></article>"
    for page in (article, f"<body class='sidebar'>{article}", f"<form><nav>Menu</nav><div class=widget>{article}</div></form>",
                 f"<form>{article}<aside><article>Another</article></aside></form>"):
        assert shown(page) == ["Work", "One"]
    assert shown("<p>The text of the page<div class=related><article>Another</article></div>") == ["The text of the page"]


def page_texts(spark, pages, **options):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string").repartition(3)
    return [r["text"] for r in html.extract_text(rows, **options).orderBy("page_id").collect()]


def test_bank_accounts():
    # Made up for the test.
    accounts = [
        "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "UA213223130000026007233566001", "RS35 2600 0560 1001 6113 79",
        "IL62 0108 0000 0009 9999 999", "AE07 0331 2345 6789 0123 456", "SA03 8000 0000 6080 1016 7519", "BR18 0036 0305 0000 1000 9795 493C 1"]
    for text in (" ".join(accounts), "".join(accounts), "AB12 DE12 " + " DE12 ".join(accounts)):
        assert [text[a:b] for a, b in pii.ibans(text)] == accounts
    assert not pii.ibans("DE88 3704 0044 0532 0130 00 " * 30_000)


def test_notices_in_articles(spark):
    rng = random.Random(1)
    notice, texts = prose(rng, 8), [prose(rng, 40) for _ in range(6)]
    shared = prose(rng, 30)  # on two pages only
    pages = [("http://a.org", f"<article><p>{t}</p><div>{notice}</div><p>{shared if i < 2 else t[:50].strip()}</p></article>") for i, t in enumerate(texts)]
    assert page_texts(spark, pages) == [f"{t}\n{shared if i < 2 else t[:50].strip()}" for i, t in enumerate(texts)]


def test_copies_and_phrases_are_no_boilerplate(spark):
    rng = random.Random(2)
    phrase, texts = prose(rng, 7), [prose(rng, 40) for _ in range(4)]
    pages = [(f"http://a.org/{i}", f"<p>{t} {phrase} {t}</p>") for i, t in enumerate(texts)]
    pages += [("http://a.org/0?utm_source=x", pages[0][1]), ("http://b.org/1", pages[0][1]), ("http://b.org/1?ref=y", pages[0][1])]
    # Words that a text has twice are on one page all the same.
    assert page_texts(spark, pages) == [f"{t} {phrase} {t}" for t in [*texts, texts[0], texts[0], texts[0]]]


def test_repeats_meet_however_large_the_host(spark):
    rng = random.Random(3)
    notice, texts = prose(rng, 20), [prose(rng, 30) for _ in range(20)]
    pages = [("http://a.org", f"<p>{t} {notice if i in (4, 17) else ''}</p><p>{t[:9]}</p>") for i, t in enumerate(texts)]
    for words in (10, 1 << 20):
        assert page_texts(spark, pages, shard_words=words) == [f"{t}\n{t[:9].strip()}" for t in texts]


def test_passage_on_few_pages_stays(spark):
    rng = random.Random(4)
    passage, texts = prose(rng, 20), [prose(rng, 10) for _ in range(21)]
    pages = [("http://a.org", f"<p>{t}</p><p>{passage if i < 2 else t[::-1]}</p>") for i, t in enumerate(texts)]
    assert page_texts(spark, pages) == [f"{t}\n{passage if i < 2 else t[::-1]}" for i, t in enumerate(texts)]


def test_digests_of_whole_documents(spark, data_root):
    from libroflow.llm import queries

    folder = os.path.join(data_root, "odd")
    text = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = by_id(queries.encoded_documents(spark, folder), "ids_sha256")
    want = bpe.load(bpe.default_path()).encode(list(text.values()))
    assert got == {i: (hashlib.sha256(ids).hexdigest(),) for i, ids in zip(text, want, strict=True)}
