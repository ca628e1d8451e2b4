"""Quality rules for texts: word and line statistics, and compression bands.

Natural prose compresses by about the same factor whatever its subject. Text that repeats
itself compresses far better, and noise (encoded data, random characters) hardly at all. Short
texts compress worse, so each band of lengths has limits of its own. A long text can hide a bad
stretch in a good whole, so fixed chunks are compressed as well.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result
from libroflow.llm.words import SPACES, blocks, covered, find_words, mix, window_keys

LEVEL = 3
CHUNK = 4096
# From so many bytes on, the least and the largest compressed size of a text as a share of its own. The limits lie between
# prose (from 128 bytes on 0.60-1.00, 0.54-0.84, 0.47-0.73, 0.38-0.60, 0.35-0.53, 0.34-0.49) and encoded random bytes (1.07, 0.95,
# 0.84, 0.80, 0.77, 0.76) or a repeated phrase (0.40 and less), with room for scripts that take several bytes a letter.
BANDS = ((0, 0.50, 1.80), (64, 0.45, 1.40), (128, 0.45, 1.04), (256, 0.40, 0.92), (512, 0.36, 0.82), (1024, 0.30, 0.75), (2048, 0.28, 0.72), (4096, 0.25, 0.68))
MAX_BAD_CHUNKS = 0.5  # share of the text that they hold
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    ratio double, n_bad_chunks long, kept boolean"""


def repeated_words(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words, and those in a run of ``window`` words found twice or more in it."""
    totals, repeats = [], []
    for block in blocks(texts):
        words = find_words(block)
        n = len(words.keys)
        text = np.repeat(np.arange(len(block)), np.diff(words.bounds))
        keys = window_keys(words.keys, window)
        starts = np.flatnonzero(text[:len(keys)] == text[window - 1:]) if len(keys) else np.zeros(0, np.int64)
        keys = mix(keys[starts] + text[starts].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found = starts[order[np.append(same, False) | np.append(False, same)]] if len(order) else starts
        hit = np.append(0, np.cumsum(covered(found, window, n)))
        totals.append(np.diff(words.bounds))
        repeats.append(np.diff(hit[words.bounds]))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *totals]), np.concatenate([empty, *repeats])


def band_of(n_bytes: int, bands: Sequence[tuple[int, float, float]] = BANDS) -> tuple[float, float]:
    """The least and largest ratio for a text of ``n_bytes`` bytes."""
    return next((low, high) for least, low, high in reversed(bands) if n_bytes >= least)


def quality(bands: Sequence[tuple[int, float, float]] = BANDS, chunk: int = CHUNK, max_bad_chunks: float = MAX_BAD_CHUNKS, level: int = LEVEL) -> Callable[[Column], Column]:
    """A column expression with the fields of ``SCHEMA`` for a text column.

    ``kept`` is false for texts with fewer than 10 words or more than 20 % of words in repeated
    runs, for those whose compressed share (``ratio``) leaves its band, and for those with more
    than ``max_bad_chunks`` of their bytes in chunks outside the band for a chunk's length; the last chunk may
    be shorter than the others. A null text counts as empty, has the ratio 0 and is not kept."""

    def fits(part: bytes, ratio: float) -> bool:
        low, high = band_of(len(part), bands)
        return low <= ratio <= high

    def run(texts: list[str | None]) -> list[list]:
        compress = zstandard.ZstdCompressor(level=level).compress
        data = [(t or "").encode() for t in texts]
        n_words, repeated = repeated_words(data)
        chars = [len(t or "") - len(b) + len(b.translate(None, SPACES)) for t, b in zip(texts, data, strict=True)]
        symbols = [len(b) - len(b.translate(None, SYMBOLS)) for b in data]
        dups, ratios, bad, passed = [], [], [], []
        for b in data:
            lines = [line for line in b.split(b"\n") if line.strip()]
            dups.append(len(lines) - len(set(lines)))
            ratios.append(len(compress(b)) / len(b) if b else 0.0)
            chunks = (b[i:i + chunk] for i in range(0, len(b), chunk))
            wrong = [len(c) for c in chunks if not fits(c, len(compress(c)) / len(c))]
            bad.append(len(wrong))
            passed.append(fits(b, ratios[-1]) and sum(wrong) <= max_bad_chunks * len(b))
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        kept = [p and not f for p, f in zip(passed, failed.tolist(), strict=True)]
        return [n_words, chars, symbols, dups, repeated, failed, ratios, bad, kept]

    return column_function(run, SCHEMA)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the fields of ``SCHEMA``, one row for each row of ``docs``; repeated rows
    are judged each, and other columns are ignored."""
    docs, name = with_result(docs.select(id_col, text_col), quality(), text_col)
    return docs.select(id_col, f"{name}.*")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a text that passes, with all their columns."""
    judged, name = with_result(docs, quality(), text_col)
    return judged.where(F.col(name)["kept"]).drop(name)
