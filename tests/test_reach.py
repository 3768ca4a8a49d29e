"""Groups in force and loops against plain searches over made-up relationships."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from entiflow.operators import reach

EDGES = ("parent_entity_id string, child_entity_id string, relationship_type string, effective_from timestamp, "
         "effective_to timestamp")
READINGS = "entity_id string, metric_date date, metric_type string, value decimal(15,2)"
START = datetime(2018, 1, 1)


def followed(start, links):
    """All that ``start`` leads to in one or more steps."""
    seen, todo = set(), [start]
    while todo:
        for other in links[todo.pop()]:
            if other not in seen:
                seen.add(other)
                todo.append(other)
    return seen


def links_of(pairs):
    links = defaultdict(set)
    for a, b in pairs:
        links[a].add(b)
    return links


def test_group_revenue(spark):
    rng = random.Random(3)
    day = lambda: START + timedelta(days=rng.randrange(0, 2500), hours=rng.choice([0, 5]))
    edges = [(f"c{i}", f"c{i + 1}", "subsidiary", START, None) for i in range(50)]  # a chain of 50 steps
    edges += [("a", "b", "division", START, None), ("a", "c", "division", START, None),  # a diamond, twice over one side
              ("b", "d", "acquisition", START, None), ("c", "d", "acquisition", START, None), ("c", "d", "division", START, None),
              ("d", "a", "subsidiary", datetime(2020, 3, 1), datetime(2020, 5, 1)),  # a circle for two months
              ("a", "a", "subsidiary", START, None), ("a", "x", "partner", START, None),
              ("b", "c5", "division", datetime(2020, 3, 1, 1), None)]
    for _ in range(150):
        edges.append((f"r{rng.randrange(40)}", f"r{rng.randrange(40)}", rng.choice([*reach.OWNERSHIP, "contact", "Division"]),
                      day(), rng.choice([None, day(), day()])))
    ids = sorted({e[0] for e in edges} | {e[1] for e in edges})
    readings = {(rng.choice(ids), day().date(), rng.choice(["revenue", "revenue", "orders"])): Decimal(rng.randrange(-500, 90000)) / 100
                for _ in range(1500)}
    readings = {(e, d, m): v for (e, d, m), v in readings.items() if e != "c7"}
    rows = [(e, d, m, v) for (e, d, m), v in readings.items()]

    revenue = {}
    for (e, d, m), v in sorted(readings.items(), key=lambda r: r[0][1]):
        if m == "revenue":
            revenue[e, d.replace(day=1)] = v
    months = sorted({month for _, month in revenue})
    assert len(months) > reach.MASK_MONTHS
    want = {}
    for month in months:
        first = datetime(month.year, month.month, 1)
        links = links_of((a, b) for a, b, kind, since, until in edges
                         if kind in reach.OWNERSHIP and a != b and since <= first and (until is None or until > first))
        for owner in list(links):
            members = followed(owner, links) | {owner}
            known = [revenue[m, month] for m in members if (m, month) in revenue]
            want[month, owner] = (len(members), len(known), sum(known) if known else None, revenue.get((owner, month)))

    got = reach.group_revenue(spark.createDataFrame(edges, EDGES), spark.createDataFrame(rows, READINGS)).collect()
    assert {(r.month_start, r.entity_id): tuple(r[2:]) for r in got} == want
    assert len(got) == len(want)
    assert want[date(2020, 3, 1), "c0"][0] == 51


def test_group_revenue_of_nothing(spark):
    edges = spark.createDataFrame([("a", "b", "division", START, None)], EDGES)
    assert reach.group_revenue(edges, spark.createDataFrame([], READINGS)).count() == 0
    assert reach.group_revenue(edges.limit(0), spark.createDataFrame([("a", date(2020, 1, 1), "revenue", Decimal(1))], READINGS)).count() == 0


def test_loops(spark):
    rng = random.Random(8)
    # A ring behind a root, a pure ring that leads on to a second one, a self-link, repeated edges and a random part.
    pairs = [("root", "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "leaf"),
             ("p", "q"), ("q", "p"), ("q", "p"), ("q", "between"), ("between", "s"), ("s", "t"), ("t", "s"), ("t", "leaf"), ("t", "end"),
             ("self", "self"), ("up", "down")]
    pairs += [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(75)]
    links = links_of(pairs)
    ids = sorted({i for p in pairs for i in p})
    leads = {i: followed(i, links) for i in ids}
    entities = [i for i in ids if i != "up"]  # not every edge belongs to a known entity
    shown = set().union(*({i} | leads[i] for i in entities if i not in {b for _, b in pairs}))
    want = {}
    for i in ids:
        if i in leads[i]:
            group = sorted(j for j in leads[i] if i in leads[j])
            want[group[0]] = (group, len(leads[i] - set(group)), len((leads[i] | set(group)) - shown))

    edges = spark.createDataFrame(pairs, "parent_entity_id string, child_entity_id string")
    got = reach.relationship_loops(spark.createDataFrame([(i,) for i in entities], "entity_id string"), edges).collect()
    assert {r.group_id: tuple(r[1:]) for r in got} == want
    assert len(got) == len(want) > 4
    assert want["p"] == (["p", "q"], 4 + 1, 6)
    assert reach.relationship_loops(spark.createDataFrame([("a",)], "entity_id string"), edges.limit(0)).count() == 0
