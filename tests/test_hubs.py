"""Graph reports where a few entities own very many: right figures, and work that follows the entities."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from entiflow.operators import graph, reach
from entiflow.session import materialize

START = datetime(2020, 1, 1)
OWNED = "parent_entity_id string, child_entity_id string, relationship_type string, effective_from timestamp, effective_to timestamp"
READINGS = "entity_id string, metric_date date, metric_type string, value decimal(15,2)"


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "parent_entity_id string, child_entity_id string")


def entities_of(spark, pairs):
    # Every third entity has no revenue.
    return spark.createDataFrame([(i, f'{{"revenue": {n}}}' if n % 3 else "{}") for n, i in enumerate(sorted({i for p in pairs for i in p}))],
                                 "entity_id string, attributes string")


def made_up_pairs(seed):
    rng = random.Random(seed)
    # Hubs below hubs, some in circles, with ways around them.
    return [(f"n{int(rng.random() ** 3 * 60)}", f"n{rng.randrange(60)}") for _ in range(140)] + [("top", "n0"), ("top", "n1"), ("over", "top")]


@pytest.mark.parametrize("seed", [1, 2])
def test_descendants_behind_hubs(spark, monkeypatch, seed):
    monkeypatch.setattr(graph, "HUB", 4)
    pairs = made_up_pairs(seed)
    entities = entities_of(spark, pairs)
    revenue = {i: n for n, i in enumerate(sorted({i for p in pairs for i in p})) if n % 3}
    links = defaultdict(set)
    for a, b in pairs:
        if a != b:
            links[a].add(b)
    want = {}
    for source in list(links):
        dist, level = {source: 0}, {source}
        for d in range(1, graph.MAX_DEPTH + 1):
            level = {b for a in level for b in links.get(a, ())} - dist.keys()
            dist |= dict.fromkeys(level, d)
        known = [revenue[i] for i in dist if i != source and i in revenue]
        want[source] = (len(dist) - 1, sum(known) if known else None, max(dist.values()))
    got = graph.relationship_descendants(entities, edges_of(spark, pairs)).collect()
    assert {r.entity_id: tuple(r[1:]) for r in got} == want
    assert len(got) == len(want)


def test_group_revenue_behind_hubs(spark, monkeypatch):
    rng = random.Random(5)
    # Ownership that changes from month to month.
    owned = [(a, b, "subsidiary", datetime(2020, rng.randrange(1, 5), 1), rng.choice([None, datetime(2020, rng.randrange(5, 8), 1)]))
             for a, b in made_up_pairs(3)]
    series = [(f"n{i}", date(2020, m, 3), "revenue", Decimal(i * m) / 4) for i in range(0, 60, 2) for m in range(1, 8)]
    tables = spark.createDataFrame(owned, OWNED), spark.createDataFrame(series, READINGS)
    want = sorted(reach.group_revenue(*tables).collect())
    monkeypatch.setattr(graph, "HUB", 4)
    assert sorted(reach.group_revenue(*tables).collect()) == want


@pytest.fixture
def stored(monkeypatch):
    """Rows of every step that a report stores."""
    rows = []

    def count(df, *name):
        out = materialize(df, *name)
        rows.append(out.count())
        return out

    for module in (graph, reach):
        monkeypatch.setattr(module, "materialize", count)
    return rows


# 100 owners above a hub of 1500: 150,000 pairs.
CROWD = [(f"over{i}", "hub") for i in range(100)] + [("hub", f"under{i}") for i in range(1500)]


def test_descendants_store_no_pairs_across_a_hub(spark, stored):
    got = {r.entity_id: r.descendant_count for r in graph.relationship_descendants(entities_of(spark, CROWD), edges_of(spark, CROWD)).collect()}
    assert got == {"hub": 1500} | {f"over{i}": 1501 for i in range(100)}
    assert max(stored) < 10_000


def test_groups_store_no_pairs_across_a_hub(spark, stored):
    owned = spark.createDataFrame([(a, b, "division", START, None) for a, b in CROWD], OWNED)
    series = spark.createDataFrame([(b, date(2020, 2, 1), "revenue", Decimal(2)) for _, b in CROWD[100:]], READINGS)
    got = {r.entity_id: tuple(r[2:]) for r in reach.group_revenue(owned, series).collect()}
    assert got == {"hub": (1501, 1500, 3000, None)} | {f"over{i}": (1502, 1500, 3000, None) for i in range(100)}
    assert max(stored) < 10_000
