"""Carried values and runs against plain loops, with one group that holds a third of all rows."""

from __future__ import annotations

import random
from datetime import date
from itertools import groupby

from entiflow.operators import runs


def made_rows():
    rng = random.Random(11)
    rows, last = [], None
    for i in range(3000):
        last = rng.choice([last, last, last, None, "a", "b"])
        rows.append(("hot" if rng.random() < 0.35 else f"g{rng.randrange(400)}", i, last, rng.choice([None, None, i])))
    return rows


def test_runs_and_carried_values(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "k string, at int, v string, w int").repartition(7)
    numbers, filled = set(), set()
    for k, own in groupby(sorted(rows), key=lambda r: r[0]):
        number, before, v_last, w_last = 0, object(), None, None
        for _, at, v, w in own:
            number, before = number + (v != before), v
            numbers.add((k, at, v, w, number))
            v_last, w_last = v if v is not None else v_last, w if w is not None else w_last
            filled.add((k, at, v_last, w_last))
    assert {tuple(r) for r in runs.numbered_runs(df, "k", ["at"], "v").collect()} == numbers
    assert {tuple(r) for r in runs.carried(df, "k", ["at"], ["v", "w"]).collect()} == filled
    assert runs.numbered_runs(df.limit(0), "k", ["at"], "v").count() == 0
    assert runs.carried(df.limit(0), "k", ["at"], ["v"]).count() == 0
