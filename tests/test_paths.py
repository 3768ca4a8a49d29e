"""Figures of hierarchy paths are carried down the paths, whichever way the links of large parents are dealt."""

from __future__ import annotations

import random

import pytest

from entiflow.operators import graph

REPORTS = [graph.path_revenue_sum, graph.relationship_network, graph.path_recurrence_count]


@pytest.mark.parametrize("report", REPORTS)
def test_paths_are_not_shuffled_for_their_figures(spark, monkeypatch, report):
    rng = random.Random(4)
    # Made-up relationships with a repeated one, circles and some large parents.
    pairs = [("root", "n0"), ("root", "n0"), ("root", "n1"), *((f"n{int(rng.random() ** 3 * 60)}", f"n{rng.randrange(60)}") for _ in range(120))]
    ids = sorted({i for p in pairs for i in p})
    tables = (spark.createDataFrame([(i, f'{{"revenue": {n}}}' if n % 3 else "{}") for n, i in enumerate(ids)], "entity_id string, attributes string"),
              spark.createDataFrame(pairs, "parent_entity_id string, child_entity_id string"))
    got = report(*tables)
    assert "hashpartitioning(path" not in got._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(graph, "FAN", 2)
    assert sorted(map(str, report(*tables).collect())) == sorted(map(str, got.collect()))
