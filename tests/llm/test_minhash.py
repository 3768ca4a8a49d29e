"""Near-duplicates by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from entiflow.llm import minhash

from .rows import ODD_TEXTS, documents, words


def expected(texts: list, percent: int = 85) -> list[tuple[int, int]]:
    """Set size and smallest linked position of each text, from all pairs."""
    sets = []
    for text in texts:
        own = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(rng: random.Random, text: str, changes: int) -> str:
    own = text.split()
    for at in rng.sample(range(len(own)), changes):
        own[at] = rng.choice(["new", "other", own[at] + "x"])
    return " ".join(own)


@pytest.fixture(scope="module")
def made_up():
    """Made-up families of copies with a few words changed, texts of all short lengths, and odd ones."""
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for n in [*range(3, 16), 30, 60, 150, 400]:
        base = words(rng, n)
        texts += [base, base.upper(), base + " end", "begin " + base, *(edited(rng, base, rng.randint(1, max(1, n // 40))) for _ in range(8))]
    rng.shuffle(texts)
    return texts


def found(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_match_all_pairs(spark, made_up):
    result = minhash.near_duplicates(documents(spark, made_up))
    want = expected(made_up)
    assert found(result) == dict(enumerate(want))
    assert {r.doc_id for r in result.filter("kept").collect()} == {i for i, (_, g) in enumerate(want) if g == i}


def test_long_lists_are_compared_in_parts(spark, made_up, monkeypatch):
    monkeypatch.setattr(minhash, "PART_SETS", 3)
    monkeypatch.setattr(minhash, "PART_BYTES", 2000)
    assert found(minhash.near_duplicates(documents(spark, made_up))) == dict(enumerate(expected(made_up)))


def test_overlapping_lists_meet_as_one(spark):
    rng = random.Random(5)
    # Made-up near copies of one text: each shares dozens of lists with ever different others.
    base = words(rng, 150)
    texts = [edited(rng, base, 3) + f" end{i}" for i in range(60)]
    rows = minhash.sketches(documents(spark, texts), 5)
    met = minhash.meetings(rows.select("row", "keys", "bytes"))
    assert met.select("row").distinct().count() == 60
    assert met.distinct().count() == 60


def test_empty_table_missing_ids_and_clashing_columns(spark):
    assert minhash.near_duplicates(documents(spark, [])).count() == 0
    text = "one two three four five six"
    rows = [(None, text, 1, "a"), (7, text, 2, "b"), (7, text, 3, "c"), (None, "alone", 4, "d"), (None, None, 5, "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row int, component_id string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in minhash.near_duplicates(df).collect())
    assert got == [(0, 0, 0, True), (0, 1, 0, True), (0, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True)]


def test_estimates_are_exact_for_small_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(12)]
    want = [[len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in sets] for a in sets]
    assert np.allclose(minhash.estimates(sets), want)
    values = rng.integers(0, 1 << 62, 2200).astype(np.uint64)
    assert abs(minhash.estimates([np.sort(values[:2000]), np.sort(values[200:])])[0, 1] - 1800 / 2200) < minhash.MARGIN
