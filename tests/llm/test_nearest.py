"""Exact nearest vectors against all scores."""

from __future__ import annotations

import math

import numpy as np

from entiflow.llm.nearest import SortedLists, nearest, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_nearest_match_all_scores(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(700, 12)).astype(np.float32)
    values[100:140] = values[100]
    values[5] = 0
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [math.nan] * 12, 1), (903, [math.inf] * 12, 1), (None, [1.0] * 12, 1), (904, [2.0, 1.0], 1), (905, [], 1)]
    vectors = whole_vectors(spark.createDataFrame([*rows, *odd], SCHEMA))
    got = {}
    for r in nearest(vectors, vectors.filter("vec_id % 50 = 0 or vec_id = 904")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(values.astype(np.float64) * 256).astype(np.int64)
    assert sorted(got) == list(range(0, 700, 50))
    for q, found in got.items():
        scores = whole @ whole[q]
        want = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert sorted(found) == [(n, i, scores[i]) for n, i in enumerate(want, 1)]


def test_few_and_no_vectors(spark):
    few = whole_vectors(spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [0.0, 0.0], 1)], SCHEMA))
    got = nearest(few, few.filter("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 5 * 256 * 256), (2, 2, 0)]
    none = whole_vectors(spark.createDataFrame([], SCHEMA))
    assert nearest(none, none).count() == 0


def test_the_bound_ends_the_search_before_the_lists_do():
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 16))
    values = np.floor(256 * (centres[rng.integers(0, 40, 4000)] + 0.2 * rng.normal(size=(4000, 16)))).astype(np.int64)
    lists = SortedLists(np.arange(4000), values)
    for i in range(0, 4000, 100):
        scores = values @ values[i]
        scores[i] = -2**62
        want = np.lexsort((np.arange(4000), -scores))[:5]
        ids, found = lists.top(i, values[i], 5)
        assert ids.tolist() == want.tolist() and found.tolist() == scores[want].tolist()
    assert max(lists.depths) < 4000
