"""Similar works and the index behind them, against an exact search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from libroflow.operators import neighbours
from libroflow.plans import library


def compare(found, ids, v, k):
    """Check ids, ranks and similarities of every row, and return the share of rows that an exact search beats by at most 0.02."""
    place, near, lists = {i: p for p, i in enumerate(ids)}, 0, {}
    for r in found:
        lists.setdefault(r[0], []).append(tuple(r)[1:])
    assert set(lists) == (set(ids) if len(ids) > 1 else set())
    for i, rows in lists.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, min(k, len(ids) - 1) + 1))
        assert len({r[1] for r in rows} - {i}) == len(rows)
        assert [(-s, j) for _, j, s in rows] == sorted((-s, j) for _, j, s in rows)
        closeness = v @ v[place[i]]
        assert [s for *_, s in rows] == pytest.approx([closeness[place[j]] for _, j, _ in rows], abs=1e-9)
        best = np.sort(np.delete(closeness, place[i]))[::-1][:k]
        near += int((np.array([s for *_, s in rows]) >= best - 0.02).sum())
    return near / len(found) if found else 1.0


@pytest.mark.parametrize("n,block", [(0, 9), (1, 9), (5, 9), (11, 9), (2000, 20_000), (2000, 30)])
def test_index(spark, n, block, monkeypatch):
    """Made-up vectors, a third of them equal."""
    monkeypatch.setattr(neighbours, "LARGEST_BLOCK", block)
    v = np.random.default_rng(n).normal(size=(n, 6))
    v[: n // 3] = v[:1]
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    rows = [(i * 3, x.tolist(), "clash") for i, x in enumerate(v)]
    frame = spark.createDataFrame([*rows, (None, [1.0] * 6, None), (1, None, None)], "id long, v array<double>, entry string")
    found = neighbours.most_similar(frame, 10).collect()
    assert compare(found, [r[0] for r in rows], v, 10) >= 0.95


def test_similar_works(spark, data_root):
    cat = library.catalogue_job(spark, data_root + "/sf0.1")
    rows = cat.work_vectors.collect()
    v = np.array([r.v for r in rows])
    assert compare(library.similar_works(spark, data_root + "/sf0.1").collect(), [r.id for r in rows], v, 10) >= 0.95
    # Works with the same subjects have the same vector, whatever the order of the rows.
    terms = cat.work_subject_terms.groupBy("work_id").agg(F.array_sort(F.collect_set("subject_term")).alias("t"))
    assert terms.join(cat.work_vectors, F.col("id") == F.col("work_id")).groupBy("t").agg(F.countDistinct("v").alias("n")).where("n > 1").isEmpty()
