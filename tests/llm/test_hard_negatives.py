import numpy as np
import pytest
from pyspark.sql import functions as F

from libroflow.llm import hard_negatives
from libroflow.llm.hilbert import curve_keys

SCHEMA = "vec_id long, embedding array<float>, label int, part int, id string"


def test_curve_visits_neighbours():
    for bits, dims in ((3, 2), (2, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = curve_keys(cells, bits)
        order = sorted(range(len(cells)), key=keys.__getitem__)
        assert len(set(keys)) == len(cells)
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def directly(rows, every, positives, negatives, low, high):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    v = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = v @ v[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [n for n in order if labels[n] != labels[a] and low * scores[p] <= 100 * scores[n] <= high * scores[p]]
            out += [(ids[a], ids[p], k, ids[n], scores[p], scores[n]) for k, n in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def clusters():
    """Made-up vectors around a few centres, with ties, copies and labels that cut through the centres."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    v = (centres[rng.integers(0, 6, 900)] + rng.normal(scale=0.2, size=(900, 8))) / 3
    v[100:140] = v[7]
    return [(i, row.tolist(), int(rng.integers(0, 4)), 1, "clash") for i, row in enumerate(v.astype(np.float32))]


@pytest.mark.parametrize("window", [(50, 95), (0, 100), (90, 95)])
def test_equals_direct_search(spark, clusters, window, monkeypatch):
    for name, size in {"BLOCK": 16, "LEAST_PART": 200, "LARGEST_PART": 300, "ANCHOR_GROUP": 40, "ANCHORS_AT_ONCE": 7}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    odd = [(9000, None, 1, 1, None), (9001, [None] * 8, 1, 1, None), (9002, [float("nan")] * 8, 1, 1, None), (9010, [0.5] * 8, None, 1, None), (None, [0.5] * 8, 1, 1, None)]
    frame = spark.createDataFrame([*clusters, *odd, clusters[0]], SCHEMA)
    got = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0, 4, 3, window)
    assert sorted(map(tuple, got.collect())) == directly(clusters, 10, 4, 3, *window)


def test_bounds_exclude_blocks(spark, clusters, monkeypatch):
    """Among clusters, most blocks are out of reach of an anchor's windows."""
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    rows = spark.createDataFrame([(i, 0, [int(256 * x) for x in v], i == 0) for i, v, *_ in clusters], "id long, label long, v array<long>, is_anchor boolean")
    values = [int(256 * x) for _, v, *_ in clusters for x in v]
    blocks = hard_negatives.candidate_blocks(rows, 2, np.dtype(np.int16), min(values), max(values)).collect()
    low, high = (np.array([np.frombuffer(b[c], np.int16) for b in blocks]) for c in ("low", "high"))
    anchor = np.array([[int(256 * x) for x in clusters[0][1]]])
    least, most = hard_negatives.bounds(anchor, low, high)
    for b, lo, hi in zip(blocks, least[0], most[0], strict=True):
        scores = np.frombuffer(b["vectors"], np.int16).reshape(-1, 8).astype(int) @ anchor[0]
        assert lo <= scores.min() and scores.max() <= hi
    assert (most[0] < 0.9 * (anchor**2).sum()).mean() > 0.5


def test_few_or_no_rows(spark, clusters):
    def count(rows, anchors=F.lit(True)):
        return hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), anchors).count()

    assert count([]) == count(clusters[:1]) == count(clusters[:5], F.lit(False)) == count(clusters[:5], F.lit(None).cast("boolean")) == 0
    two = [(i, [1.0, 0.1 * i], i // 2, 0, None) for i in range(3)]
    assert count(two) == 0  # the only other label scores above the window
    assert count([*two, (9, [0.7, 0.0], 5, 0, None)]) == 2
