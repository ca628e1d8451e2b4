"""Language identification from short texts by hashed character n-grams.

Training counts how often each label's texts hold each of a fixed number of buckets of n-grams. The counts
become one small matrix of weights, which goes to every task and scores each text where it lies, so no
n-gram is ever joined. Labels are compared by their prior share and the evidence of the n-grams, and
part of the training rows decides how much that evidence may count: where the texts hardly follow
their labels it counts little, and the most frequent label wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SIZES = (1, 2, 3)
MIX = 0.5  # share of the general distribution in each label's own
EVIDENCE = (0.0, 0.01, 0.03, 0.1, 0.3, 1.0)
TUNING_PARTS = 5  # one part in so many decides on the weight of the evidence
BLOCK_CHARS = 1 << 18
_END = 0x10FFFF


def bucket_runs(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The n-grams of consecutive texts as bucket numbers, and for each the place of its text in ``texts``,
    in blocks that begin with the text of the returned number. Case and the length of white space don't matter."""
    first, block, size = 0, [], 0
    for i, text in enumerate([*texts, None]):
        if block and (text is None or size + len(text) > BLOCK_CHARS):
            yield first, *_buckets(block)
            first, block, size = i, [], 0
        if text is not None:
            block.append(f" {' '.join(text.lower().split())} {chr(_END)}")
            size += len(block[-1])


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner, inside = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), codes != _END
    found, owners, keys = [], [], np.zeros(len(codes), np.uint64)
    for n in range(1, max(SIZES) + 1):
        keys = keys[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(1)
        inside = inside[:len(keys)] & (codes[n - 1:] != _END)
        if n in SIZES:
            mixed = (keys[inside] ^ keys[inside] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
            owners.append(owner[:len(keys)][inside])
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class LanguageModel:
    """``labels`` with the logarithms of their shares (``priors``) and of what each bucket says for each label (``weights``,
    a row for each bucket), and how much that ``evidence`` counts."""

    labels: list[str]
    priors: np.ndarray
    weights: np.ndarray
    evidence: float = 1.0

    def sums(self, texts: list[str]) -> np.ndarray:
        """The summed weights of each text's n-grams, a row for each text."""
        out = np.zeros((len(texts), len(self.labels)))
        for first, buckets, owners in bucket_runs(texts):
            n = owners.max() + 1
            for i, weights in enumerate(self.weights.T):
                out[first:first + n, i] = np.bincount(owners, weights[buckets], n)
        return out


def bucket_counts(labelled: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """``label, tuning, bucket, n``: how often the n-grams of a label's texts fall into each bucket; the bucket -1 counts
    the texts. ``tuning`` marks the part that :func:`fit` judges the evidence by. Null texts and labels are ignored."""
    text, schema = F.col(text_col), "label string, tuning boolean, bucket int, n long"
    tuning = F.pmod(F.xxhash64(text, label_col), F.lit(TUNING_PARTS)) == 0
    rows = labelled.where(text.isNotNull() & F.col(label_col).isNotNull()).select(F.col(label_col).alias("label"), text.alias("text"), tuning.alias("tuning"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["label"].dictionary_encode()
            group = names.indices.to_numpy() * 2 + batch["tuning"].to_numpy(zero_copy_only=False)
            parts = [np.unique(group * (BUCKETS + 1), return_counts=True)]
            for first, buckets, owners in bucket_runs(batch["text"].to_pylist()):
                parts.append(np.unique(group[first + owners] * (BUCKETS + 1) + buckets + 1, return_counts=True))
            cells, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in parts]), len(cells))
            group, bucket = cells // (BUCKETS + 1), cells % (BUCKETS + 1) - 1
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(group // 2)), pa.array(group % 2 == 1), pa.array(bucket.astype(np.int32)), pa.array(n.astype(np.int64))],
                names=["label", "tuning", "bucket", "n"])

    return rows.mapInArrow(count, schema).groupBy("label", "tuning", "bucket").agg(F.sum("n").alias("n"))


def weigh(counts: pa.Table) -> LanguageModel:
    """The model for a table of ``label, bucket, n``."""
    names = counts["label"].combine_chunks().dictionary_encode()
    order = np.argsort(names.dictionary.to_numpy(zero_copy_only=False))  # equal scores go by label
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    table = np.zeros((BUCKETS + 1, len(order)))
    np.add.at(table, (counts["bucket"].to_numpy() + 1, place[names.indices.to_numpy()]), counts["n"].to_numpy())
    texts, grams = table[0], table[1:]
    general = (grams.sum(axis=1, keepdims=True) + 1) / (grams.sum() + BUCKETS)
    own = grams / np.maximum(grams.sum(axis=0), 1)
    with np.errstate(divide="ignore"):
        priors = np.log(texts / texts.sum())
    return LanguageModel([names.dictionary[int(i)].as_py() for i in order], priors, np.log((1 - MIX) * own / general + MIX))


def fit(labelled: DataFrame, text_col: str, label_col: str, counts: DataFrame | None = None) -> LanguageModel:
    """Learn labels from texts; ``counts`` are their :func:`bucket_counts`, if already made. Spark's driver gets two numbers
    at most for each label and bucket, whatever the number of rows."""
    counts = (counts if counts is not None else bucket_counts(labelled, text_col, label_col)).toArrow()
    if not counts.num_rows:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    tuning = counts["tuning"].to_numpy()
    model, trial = weigh(counts), weigh(counts.filter(pa.array(~tuning)))
    if tuning.any() and trial.labels:
        marked = F.pmod(F.xxhash64(text_col, label_col), F.lit(TUNING_PARTS)) == 0
        judged = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & marked)
        guesses = judged.select(label_col, guess(trial, EVIDENCE)(F.col(text_col)).alias("guesses"))
        right = guesses.agg(*[F.count_if(F.get("guesses", F.lit(i)) == F.col(label_col)) for i in range(len(EVIDENCE))]).first()
        model.evidence = EVIDENCE[int(np.argmax(right))]
    return model


def guess(model: LanguageModel, evidence: tuple[float, ...]):
    """A column expression for a text column: the best label for each weight of the evidence; null for a null text and
    one without letters."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            sums = model.sums(texts)
            best = np.stack([(model.priors + e * sums).argmax(axis=1) for e in evidence], axis=1).tolist()
            yield pa.array([[model.labels[i] for i in b] if any(map(str.isalpha, t)) else None for t, b in zip(texts, best, strict=True)], pa.list_(pa.string()))

    return F.arrow_udf(run, "array<string>") if model.labels else lambda _: F.lit(None).cast("array<string>")


def detect_language(df: DataFrame, id_col: str, text_col: str, model: LanguageModel) -> DataFrame:
    """``id_col`` and ``language_id`` for each row of ``df``: the most likely label, null where the text has no letters or
    nothing was learned."""
    return df.select(id_col, F.get(guess(model, (model.evidence,))(F.col(text_col)), F.lit(0)).alias("language_id"))
