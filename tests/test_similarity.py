"""Trigram similarity: its laws on made-up names, and the pair reports against brute force SQL."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from entiflow.plans import reports

from .compare import duck


def _companies(spark):
    """Made-up records: 20 of one company in each of two systems, half of them with another revenue, and one of a company alone."""
    rows = [(f"{system}{i:02d}", system, {"name": "Nordic Foods Trading", "revenue": 5000 * (i % 2)}) for system in ("crm", "erp") for i in range(20)]
    rows.append(("crm99", "crm", {"name": "Zeta"}))
    return spark.createDataFrame([(f"id-{c}", c, system, json.dumps(bag)) for c, system, bag in rows],
                                 "entity_id string, canonical_id string, source_system string, attributes string")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path, duck(path)


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    from entiflow.operators import graph
    # Made-up graph: a 60-vertex chain numbered against its order, a star, a cycle,
    # a repeated edge, a self-loop and a lone pair.
    chain = [(f"c{60 - i:02d}", f"c{59 - i:02d}") for i in range(59)]
    star = [("s0", f"s{i}") for i in range(1, 30)]
    cycle = [("y1", "y2"), ("y2", "y3"), ("y3", "y1")]
    extra = [("p1", "p2"), ("p2", "p1"), ("q1", "q1"), ("q1", "q2")]
    pairs = chain + star + cycle + extra
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r["id"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert got == _union_find(pairs)


def test_duplicate_clusters_have_one_survivor_each(spark, data_root):
    d = reports.duplicate_clusters(spark, os.path.join(data_root, "odd"))
    per = d.groupBy("cluster_id").agg(F.sum(F.col("is_survivor").cast("int")).alias("s"),
                                     F.count(F.lit(1)).alias("n"), F.max("cluster_size").alias("size"))
    assert per.filter((F.col("s") != 1) | (F.col("n") != F.col("size")) | (F.col("n") < 2)).count() == 0
