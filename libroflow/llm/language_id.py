"""The language of a text, by how well it compresses.

For each language a dictionary of sample texts primes a Zstandard compressor. A text is encoded once with
each dictionary; frequent letter sequences of its own language are in that language's dictionary and cost
little, so the smallest encoding names the language. Where the runner-up is nearly as small, the
answer is rejected. (Compression as a measure of similarity: Benedetto, Caglioti and Loreto, "Language Trees and
Zipping", 2002.)
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import lru_cache

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result

UNKNOWN = "und"
LEVEL = 9
CHUNK = 4096  # bytes encoded at once, so that the dictionary matters all through a long text
DICTIONARY_BYTES = 32_768
SAMPLE_ROWS = 1_000  # texts of a language that its dictionary is chosen from
LONGEST_SAMPLE = 8_192  # bytes; no single text fills a dictionary
MAX_LANGUAGES = 256  # the most frequent ones are learned
MIN_MARGIN = 0.01  # by how much the runner-up's encoding must be larger

SCHEMA = "language string, best string, score double"


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id", dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary for each label: whole texts in the order of a hash of their key, as many as fit.

    Rows with a null text or label are ignored. The sample is bounded by the constants above, so what reaches
    Spark's driver is at most ``MAX_LANGUAGES * dictionary_bytes``, whatever the size of ``labelled``."""
    text = F.col(f"`{text_col}`")
    rows = labelled.select(
        F.col(f"`{label_col}`").alias("label"), text.alias("text"), F.octet_length(text).alias("size"),
        F.struct(F.xxhash64(F.col(f"`{key_col}`")).alias("key"), F.xxhash64(text).alias("text")).alias("place"))
    rows = rows.where(F.col("label").isNotNull() & F.col("size").between(1, min(LONGEST_SAMPLE, dictionary_bytes - 1)))
    frequent = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(MAX_LANGUAGES).select("label")
    # Places and sizes are enough to choose; only the chosen texts are read after that.
    by_place = Window.partitionBy("label").orderBy("place")
    sample = rows.drop("text").withColumn("row", F.row_number().over(by_place)).where(F.col("row") <= SAMPLE_ROWS)
    total = F.sum(F.col("size") + 1).over(by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = sample.withColumn("total", total).where(F.col("total") <= dictionary_bytes).join(F.broadcast(frequent), "label", "left_semi")
    texts = rows.join(F.broadcast(chosen.select("label", "place").distinct()), ["label", "place"]).dropDuplicates(["label", "place"])
    found: dict[str, bytes] = {}
    for r in texts.select("label", "place", "text").orderBy("label", "place").collect():
        found[r["label"]] = found.get(r["label"], b"") + r["text"].encode() + b"\n"
    return found


@lru_cache(maxsize=1)
def _coders(dictionaries: tuple[tuple[str, bytes], ...]) -> dict[str, Callable[[bytes], bytes]]:
    """A compressor for each language, made once in each worker."""
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0)
    made = {}
    for label, content in dictionaries:
        primed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(compression_params=settings)
        made[label] = zstandard.ZstdCompressor(dict_data=primed, compression_params=settings).compress
    return made


def classifier(dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN) -> Callable[[Column], Column]:
    """A column expression with the fields of ``SCHEMA`` for a text column: the ``best`` language (equal ones by name),
    its ``score`` from 0 to 1 (how much smaller its encoding is than the runner-up's), and
    ``language``, which is ``best`` unless the margin is below ``min_margin``.

    Both are ``und`` with the score 0 for a text that is null or has no letter, and if nothing was learned."""
    learned = tuple(sorted(dictionaries.items()))

    def judge(text: str | None) -> tuple[str, str, float]:
        if not learned or not any(map(str.isalpha, text or "")):
            return UNKNOWN, UNKNOWN, 0.0
        data = text.encode()
        pieces = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)]
        sizes = sorted((sum(len(encode(p)) for p in pieces), label) for label, encode in _coders(learned).items())
        score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1] if score >= min_margin else UNKNOWN, sizes[0][1], score

    return column_function(lambda texts: [list(c) for c in zip(*map(judge, texts))] or [[], [], []], SCHEMA)


def predict(docs: DataFrame, dictionaries: Mapping[str, bytes], text_col: str = "text", min_margin: float = MIN_MARGIN) -> tuple[DataFrame, str]:
    """``docs`` with all its columns and one more, whose name is returned too: the result of :func:`classifier`."""
    return with_result(docs, classifier(dictionaries, min_margin), text_col)
