"""The main text of web pages, found by what the pages of a host have in common.

A page is cut into blocks of text. Menus, notices, adverts and footers are told from the text by their repetition: suffix
arrays show every run of words and every whole block that recurs on a fair share of a host's pages. Copies of a page
under several URLs count as one page. What recurs is dropped, and so is what the markup names as boilerplate or, where
it has an article, leaves outside. Within an article only whole blocks that recur on most pages are
dropped: two pages may rightly carry the same passage.

A host may have more text than fits one suffix array. Every run has an anchor, and equal runs have the same. Only anchors that
recur on enough pages are looked at, and equal runs of a host meet in one array, however many there are.
"""

from __future__ import annotations

import hashlib
import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result
from libroflow.llm.suffixes import common_prefixes, repeat_groups, suffix_array
from libroflow.llm.tables import saved
from libroflow.llm.windows import anchor_runs, span_keys
from libroflow.llm.words import covered, find_words, mix, window_keys

MIN_BLOCK = 5  # words; shorter blocks, such as headings, recur in real text
LONG_RUN = 15  # words
SEED = 4
# Boilerplate recurs on one page of a host in so many, and on so many pages at least.
ONE_IN, LEAST = 10, 2
ARTICLE_ONE_IN, ARTICLE_LEAST = 2, 3
SHARD_WORDS = 1 << 20
PAGES_AT_ONCE = 200

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# White space that HTML collapses.
SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")

# Elements whose text is not shown as text.
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "object", "canvas"}
# What ends each of them; nothing before it is markup.
RAW_END = {name: re.compile(rf"</{name}(?![^\s/>])[^>]*+(?:>|\Z)", re.I) for name in RAW}
# Elements that hold something other than the main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "aside", "menu", "dialog",
}
# Elements that are never boilerplate because of a name.
CONTENT = MAIN | {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6"}
# Classes, ids and roles of such parts.
ASIDE_NAMES = {
    "ad", "ads", "ad-banner", "ad-container", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "comment-list", "comments-area", "complementary", "consent", "contentinfo", "cookie", "cookies", "cookie-banner",
    "cookie-consent", "cookie-notice", "disqus", "disqus_thread", "footer", "main-menu", "main-nav", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "newsletter-signup", "notice", "notices", "page-footer", "popup", "promo", "promoted", "recommended", "related", "related-articles",
    "related-posts", "replies", "share", "share-buttons", "sharing", "sidebar", "site-footer", "site-nav", "social", "social-links", "social-share",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widget-area",
}


def names_aside(name: str, attributes: str) -> bool:
    """Whether a class, id or role of an element names boilerplate."""
    return name not in CONTENT and any(
        not ASIDE_NAMES.isdisjoint("".join(m.groups("")).lower().split()) for m in ATTRIBUTE.finditer(attributes))


def page_blocks(page: str | None) -> list[dict]:
    """The blocks of text of a page in order: ``text``, ``main`` (in the article) and ``aside`` (in
    markup that names boilerplate). Scripts, styles and comments give none; a null page has none.

    Where all articles lie in such markup, as in a form around the page, and hold more text than
    there is outside of it, the markup around them is not boilerplate."""
    blocks, around = read_blocks(page or "", set())
    outside = sum(len(b["text"]) for b in blocks if not b["aside"])
    # First only the outermost: an article within may have others in boilerplate beside it.
    for spared in ({start for start, depth in around.items() if not depth}, set(around)) if around and not any(b["main"] for b in blocks) else ():
        inner, _ = read_blocks(page or "", spared)
        if sum(len(b["text"]) for b in inner if b["main"] and not b["aside"]) > outside:
            return inner
    return blocks


def read_blocks(page: str, spared: set[int]) -> tuple[list[dict], dict[int, int]]:
    """The blocks of a page, and where the boilerplate elements around articles start, each with the number of those around it. Elements that
    start at one of ``spared`` are not boilerplate."""
    blocks: list[dict] = []
    around: dict[int, int] = {}
    parts: list[str] = []
    main = 0
    aside: list[str] = []  # open elements since the outermost that is boilerplate
    named: list[tuple[int, int]] = []  # those of them that are boilerplate themselves: place in ``aside``, start in the page

    def close_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append({"text": text, "main": main > 0, "aside": bool(aside)})

    at = 0
    while m := TOKEN.search(page, at):
        parts.append(page[at:m.start()])
        at = m.end()
        if m.group(2) is None:
            continue
        closing, name = m.group(1) == "/", m.group(2).lower()
        if name in BLOCK or name in RAW or name in ASIDE:
            close_block()
        elif name == "br":
            parts.append(" ")
        if name in VOID:
            continue
        if closing:
            if name in aside:
                while aside.pop() != name:
                    pass
                while named and named[-1][0] >= len(aside):
                    named.pop()
            elif name in MAIN and not aside:
                main = max(0, main - 1)
        elif name in RAW:
            end = RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
        else:
            if aside and name == "p" and aside[-1] == "p":
                aside.pop()  # a paragraph ends where the next begins
                while named and named[-1][0] >= len(aside):
                    named.pop()
            if m.start() not in spared and (name in ASIDE or name == "header" and not main or names_aside(name, m.group(3))):
                named.append((len(aside), m.start()))
                aside.append(name)
            elif aside:
                aside.append(name)
                if name in MAIN:
                    for depth in reversed(range(len(named))):
                        if named[depth][1] in around:
                            break  # and so are those around it
                        around[named[depth][1]] = depth
            elif name in MAIN:
                main += 1
    parts.append(page[at:])
    close_block()
    return blocks, around


def main_blocks(blocks: list[dict]) -> list[dict]:
    """The blocks that the markup lets pass as main text."""
    article = any(b["main"] for b in blocks)
    return [b for b in blocks if not b["aside"] and b["main"] == article]


def items_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of each text, and where the texts begin and end in them. A text of less than ``LONG_RUN``
    words has its own key that many times instead, so that it only equals the same whole text; one of less
    than ``MIN_BLOCK`` has none."""
    words = find_words([t.encode() for t in texts])
    length = np.diff(words.bounds)
    size = np.where(length >= LONG_RUN, length, np.where(length >= MIN_BLOCK, LONG_RUN, 0))
    bounds = np.append(0, np.cumsum(size))
    text = np.repeat(np.arange(len(texts)), size)
    place = words.bounds[text] + np.minimum(np.arange(len(text)) - bounds[text], length[text] - 1)
    whole = span_keys(words.keys, words.bounds[:-1], words.bounds[1:]).view(np.uint64)
    return np.where(length[text] < LONG_RUN, whole[text], words.keys[place]), bounds


def anchors_of(pages: list[str | None]) -> list:
    """Per page: a key of its main text, which copies share, and the anchors of all its blocks."""
    keys, anchors = [], []
    for at in range(0, len(pages), PAGES_AT_ONCE):
        cut = [page_blocks(p) for p in pages[at:at + PAGES_AT_ONCE]]
        keys += [page_key(blocks) for blocks in cut]
        items, bounds = items_of([b["text"] for blocks in cut for b in blocks])
        runs = anchor_runs(items, bounds, LONG_RUN, SEED)
        ends = np.searchsorted(runs.first, bounds[np.cumsum([0, *map(len, cut)])])
        anchors += [np.unique(runs.anchor[a:b]) for a, b in zip(ends, ends[1:])]
    return [keys, anchors]


def page_key(blocks: list[dict]) -> int:
    text = "\n".join(b["text"] for b in main_blocks(blocks))
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def stretches_of(rows: list[dict]) -> list[list]:
    """Per page: its key, and the words that the runs at each of ``anchors`` cover."""
    keys, found = [], []
    for row in rows:
        blocks = page_blocks(row["page"])
        keys.append(page_key(blocks))
        items, bounds = items_of([b["text"] for b in blocks])
        runs = anchor_runs(items, bounds, LONG_RUN, SEED)
        at = np.flatnonzero(np.isin(runs.anchor, row["anchors"]))
        found.append([
            {"anchor": anchor, "items": items[a:a + n + LONG_RUN - 1].view(np.int64)}
            for anchor, a, n in zip(runs.anchor[at].tolist(), runs.first[at].tolist(), runs.count[at].tolist(), strict=True)])
    return [keys, found]


def pages_of_runs(shard: pa.Table) -> pa.Table:
    """On how many pages of its host each run of ``LONG_RUN`` words occurs, for stretches of words (``items``) and the
    ``pages`` that hold them."""
    stretches, pages = shard["items"].combine_chunks(), shard["pages"].to_pylist()
    size = stretches.value_lengths().to_numpy(zero_copy_only=False)
    items = stretches.flatten().to_numpy().view(np.uint64)
    host = shard["host"].to_numpy()
    n, stretch = len(items), np.repeat(np.arange(len(size)), size)
    room = np.cumsum(size)[stretch] - np.arange(n)
    # Words of two hosts never equal each other.
    codes = np.unique(items ^ mix(host.view(np.uint64))[stretch], return_inverse=True)[1]
    order, rank = suffix_array(codes, LONG_RUN)
    groups = repeat_groups(common_prefixes(codes, order, rank, LONG_RUN), LONG_RUN)
    whole = room[order] >= LONG_RUN
    order, groups = order[whole], groups[whole]
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    counts = []
    for a, b in zip(first, np.append(first[1:], len(order))):
        holders = set(stretch[order[a:b]].tolist())
        counts.append(len(pages[holders.pop()]) if len(holders) == 1 else len(set().union(*[pages[i] for i in holders])))
    runs = window_keys(items, LONG_RUN)[order[first]].view(np.int64)
    return pa.table({"host": host[stretch[order[first]]], "run": runs, "found": pa.array(counts, pa.int64())})


def main_text(page: str | None, often: list[int], mostly: list[int]) -> str:
    """The main text of a page without the runs that its host repeats ``often`` and, in an article, without the
    blocks that consist of what it has on most pages."""
    blocks = main_blocks(page_blocks(page))
    texts = [b["text"] for b in blocks]
    if not often or not blocks:
        return "\n".join(texts)
    items, bounds = items_of(texts)
    article = blocks[0]["main"]
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(items))
    runs = window_keys(items, LONG_RUN).view(np.int64)
    known = np.flatnonzero(np.isin(runs, mostly if article else often) & (room[:len(runs)] >= LONG_RUN))
    hit = covered(known, LONG_RUN, len(items))
    left = []
    for text, a, b in zip(texts, bounds, bounds[1:]):
        gone = hit[a:b]
        if b > a and gone.all():
            continue
        if gone.any() and not article:
            text = b" ".join(w for w, g in zip(text.encode().split(), gone.tolist(), strict=True) if not g).decode()
        left.append(text)
    return "\n".join(left)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", shard_words: int = SHARD_WORDS) -> DataFrame:
    """``id_col, url_col`` and ``text``, one row for each row of ``pages``: the blocks of its main text,
    one a line. White space within a block is one space. A page without main text has an empty one.
    Other columns are ignored.

    Suffix arrays hold about ``shard_words`` words each; the result does not depend on it."""
    name = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.xxhash64(name).alias("host"), F.col(html_col).alias("page"))

    found, name = with_result(rows.select("host", "page"), column_function(anchors_of, "key long, anchors array<long>"), "page")
    anchors = saved(found.select("host", f"{name}.*"))
    hosts = anchors.groupBy("host").agg(F.count_distinct("key").alias("n"))
    hosts = saved(hosts.select("host", *[
        F.greatest(F.lit(least), F.ceil(F.col("n") / one_in)).alias(c)
        for c, one_in, least in (("often", ONE_IN, LEAST), ("mostly", ARTICLE_ONE_IN, ARTICLE_LEAST))]))
    common = anchors.select("host", F.explode("anchors").alias("anchor")).groupBy("host", "anchor").agg(F.count("*").alias("found")).where(f"found >= {LEAST}")
    common = saved(common.join(hosts, "host").where("found >= often").groupBy("host").agg(F.collect_list("anchor").alias("anchors")))

    opened = rows.join(common, "host").select("host", F.struct("page", "anchors").alias("row"))
    opened, name = with_result(opened, column_function(stretches_of, "key long, stretches array<struct<anchor: long, items: array<long>>>"), "row")
    stretches = opened.select("host", F.col(name)["key"].alias("key"), F.inline(F.col(name)["stretches"]))
    stretches = saved(stretches.groupBy("host", "anchor", "items").agg(F.collect_set("key").alias("pages")))
    shards = 1 + (stretches.agg(F.sum(F.size("items"))).first()[0] or 0) // shard_words
    shard = F.pmod(F.xxhash64("host", "anchor"), F.lit(shards)).alias("shard")
    runs = stretches.select("host", "items", "pages", shard).groupBy("shard").applyInArrow(pages_of_runs, "host long, run long, found long")
    repeated = saved(runs.join(hosts, "host").where("found >= often").groupBy("host").agg(
        F.collect_list("run").alias("often"), F.collect_list(F.when(F.col("found") >= F.col("mostly"), F.col("run"))).alias("mostly")))

    judged = rows.join(repeated, "host", "left").select("id", "url", F.struct("page", "often", "mostly").alias("row"))
    clean = column_function(lambda rows: [[main_text(r["page"], r["often"], r["mostly"]) for r in rows]], "text string")
    judged, name = with_result(judged, clean, "row")
    return judged.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.col(name)["text"].alias("text"))
