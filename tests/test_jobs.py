"""Logged requests run as jobs: counts equal direct runs, results read back, failures stay apart."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from entiflow.plans import reports, service
from entiflow.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The entity tables with a made-up log of requests."""
    path = tmp_path_factory.mktemp("requests")
    for name in ("entities", "entity_relationships", "time_series_data"):
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), path / f"{name}.parquet")
    asked = [(" Revenue_Analysis", None), ("revenue_analysis", "{}"), ("revenue_analysis", '{"group_by": "entity_type"}'),
             ("customer_analysis", '{"group_by": "entity_type"}'), ("count_analysis", '{"group_by": "source_system", "metric": "revenue"}'),
             ("count_analysis", '{"group_by": "source_system"}'), (None, None), ("relationship_network", None), ("relationship_network", '{"rootEntityId": "nobody"}'),
             ("data_integrity_analysis", None), ("time_series_patterns", '{"analysisPeriod": "1 year"}'), ("time_series_patterns", '{"analysisPeriod": "soon"}'),
             ("database_info", None), ("health_check", None), ("custom_complex_query", '{"query": "SELECT 1"}'), ("multi_dimensional_analytics", "[]")]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(asked)], "request_id long, operation string, parameters string")
    rows.selectExpr("*", "timestamp '2024-07-05 01:02:03' AS submitted_at").write.parquet(str(path / "query_requests.parquet"))
    return str(path)


def jobs(spark, folder, root):
    return {r.request_id: r for r in service.analytics_jobs(spark, folder, output_root=str(root)).collect()}


def test_jobs(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(service, "LARGE_ROWS", 20)
    got = jobs(spark, folder, tmp_path)
    assert sorted(got) == [i for i in range(16) if i != 14]
    assert {i: r.error for i, r in got.items() if r.status != "completed"} == {
        3: "operation_error", 11: "bad_interval", 13: "unknown_operation", 15: "bad_parameters"}
    direct = {0: reports.revenue_analysis(spark, folder), 2: reports.revenue_analysis(spark, folder, group_by="entity_type"), 6: spark.range(3),
              5: spark.range(1), 7: reports.relationship_network(spark, folder), 8: spark.range(0), 9: reports.data_integrity_analysis(spark, folder),
              10: reports.segment_trend(spark, folder, None, "1 year"), 12: service.database_info(spark, folder)}
    for i, want in direct.items():
        count = want.count()
        assert (got[i].record_count, got[i].large, got[i].location is not None) == (count, count > 20, count > 20), got[i]
        if got[i].large:
            saved = spark.read.parquet(got[i].location)
            assert saved.count() == count and set(want.columns) < set(saved.columns)
    assert got[0].record_count == got[1].record_count and got[4].record_count == got[5].record_count
    asked = read_table(spark, folder, "query_requests").first().submitted_at
    assert {r.expires_at for r in got.values()} == {asked + timedelta(days=30)}


def test_a_failing_operation_fails_alone(spark, folder, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("no such table")

    monkeypatch.setattr(reports, "relationship_network", fail)
    got = jobs(spark, folder, tmp_path)
    assert {i for i, r in got.items() if r.error == "operation_error"} == {3, 7, 8}
    assert all(got[i].status == "completed" for i in (0, 1, 2, 4, 5, 6, 9, 10, 12))
