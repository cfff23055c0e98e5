"""Nearest neighbours against brute force: recall, exact scores, ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import nearest as nn

SCHEMA = "vec_id long, embedding array<float>, score double"


def brute_force(rows, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    found = {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        found[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return found


def searched(spark, rows, k=20):
    df = spark.createDataFrame([(*r, 0.0) for r in rows], SCHEMA)
    found = {}
    for r in nn.nearest(df, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("even", [True, False])
def test_recall_of_uneven_lengths_and_blocks(spark, monkeypatch, even):
    monkeypatch.setattr(nn, "BLOCK_VECTORS", 1500)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 32)) + rng.standard_normal((8, 32))[rng.integers(0, 8, 4000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) / (1 if even else rng.uniform(0.5, 1.5, (4000, 1)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    truth, found = brute_force(rows, 20), searched(spark, rows)
    assert truth.keys() == found.keys()
    assert np.mean([len({i for i, _ in truth[q]} & {i for i, _ in found[q]}) / 20 for q in truth]) >= 0.9


@pytest.mark.parametrize(("count", "times"), [(1, 4), (20, 10)])
def test_recall_with_a_few_very_long_vectors(spark, count, times):
    vectors = np.random.default_rng(2).standard_normal((6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1:1 + count] *= times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    truth, found = brute_force(rows, 20), searched(spark, rows)
    assert np.mean([len({i for i, _ in truth[q]} & {i for i, _ in found[q]}) / 20 for q in truth]) >= 0.9


def test_copies_ties_and_unusable_rows(spark):
    same = [(i, [1.0, 0.0]) for i in range(60)]
    odd = [(100, None), (120, [0.0, 0.0]), (101, [float("nan"), 1.0]), (102, [None, 1.0]), (140, [1.0]), (None, [1.0, 1.0])]
    found = searched(spark, same + same[:5] + odd, k=5)
    assert set(found) == {0, 20, 40}
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5] and [i for i, _ in found[40]] == [0, 1, 2, 3, 4]


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0, 0.5]), (2, [-1.0, 0.0])]
    assert searched(spark, rows) == {0: [(1, 3.0), (2, -1.0)]}
    assert searched(spark, []) == {} == searched(spark, [(1, [1.0])])
