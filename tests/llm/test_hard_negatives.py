"""Hard negatives against all scores."""

from __future__ import annotations

import numpy as np
import pytest

from entiflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


@pytest.mark.parametrize("largest", [3, 1000, 3 * 10**7])
def test_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = rng.integers(-largest, largest + 1, (9, 1500)), rng.integers(-largest, largest + 1, (11, 1500))
    assert (mining.exact_products(a, b) == a @ b.T).all()


def test_products_at_the_ends_of_64_bits():
    a, b = np.array([[2**62, 1], [-2**62, 0]]), np.array([[1, 2**62 - 1], [1, -5]])
    assert (mining.exact_products(a, b) == a @ b.T).all()


def expected(rows: list[tuple], every: int) -> list[tuple]:
    out = []
    for i, label, vector in rows:
        if i % every == 0:
            scored = sorted((-int(vector @ v), j, own) for j, own, v in rows if j != i and len(v) == len(vector))
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                near = [(j, -s) for s, j, own in scored if own != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
                out += [(i, positive, rank, j, -p, s) for rank, (j, s) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(mining, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(8)
    values = rng.normal(size=(300, 5)).astype(np.float32)
    values[60:90] = values[60]  # ties
    values[20] = 0
    labels = rng.integers(0, 3, 300)
    labels[:150] = 1
    rows = [(i, int(n), v.tolist(), "x") for i, (n, v) in enumerate(zip(labels, values))]
    odd = [(900, 1, None, ""), (910, None, [1.0] * 5, ""), (920, 1, [1.0, None], ""), (930, 1, [float("nan")] * 5, ""), (None, 1, [1.0] * 5, ""),
           (940, 1, [1.0], ""), (950, 2, [2.0], ""), (951, 1, [3.0], ""), (960, 5, [], "")]
    vectors = mining.labelled_vectors(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4))
    got = mining.hard_negatives(vectors, vectors.filter("vec_id % 10 = 0"))
    plain = [(i, n, np.floor(np.array(v, float) * 256).astype(int)) for i, n, v, _ in [*rows, odd[5], odd[6], odd[7], odd[8]]]
    want = expected(plain, 10)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert (940, 951, 1, 950, 3 * 256 * 256, 2 * 256 * 256) in want


def test_no_vectors_and_no_positives(spark):
    none = mining.labelled_vectors(spark.createDataFrame([], SCHEMA))
    assert mining.hard_negatives(none, none).count() == 0
    alone = mining.labelled_vectors(spark.createDataFrame([(0, 1, [1.0], ""), (1, 2, [1.0], "")], SCHEMA))
    assert mining.hard_negatives(alone, alone).count() == 0
