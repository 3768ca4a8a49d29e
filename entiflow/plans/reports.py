"""Named analytics reports: each reads its tables from a folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``entiflow.operators``. Parameters carry the documented defaults.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregates, bag, graph, periods, reach, segments, similarity, timeseries, windows
from ..session import scratch_path
from ..tables import read_table


def revenue_analysis(spark: SparkSession, data_dir: str, metric: str = "annual_revenue",
                     group_by: str = "region") -> DataFrame:
    return segments.revenue_analysis(read_table(spark, data_dir, "entities"), metric, group_by)


def revenue_ranked_detail(spark: SparkSession, data_dir: str, metric: str = "annual_revenue",
                          group_by: str = "region") -> DataFrame:
    return segments.revenue_ranked_detail(read_table(spark, data_dir, "entities"), metric, group_by)


def customer_analysis(spark: SparkSession, data_dir: str, metric: str = "lifetime_value",
                      group_by: str = "industry") -> DataFrame:
    return segments.customer_analysis(read_table(spark, data_dir, "entities"), metric, group_by)


def count_analysis(spark: SparkSession, data_dir: str, group_by: str = "industry") -> DataFrame:
    return segments.count_analysis(read_table(spark, data_dir, "entities"), group_by)


def entity_topn(spark: SparkSession, data_dir: str, start: str = "2024-01-01 00:00:00",
                end: str = "2024-06-30 23:59:59.999999", top_n: int = 10) -> DataFrame:
    return segments.entity_topn(read_table(spark, data_dir, "entities"), start, end, top_n)


def entity_listing(spark: SparkSession, data_dir: str, entity_type: str | None = None,
                   status: str | None = None, limit: int = 100) -> DataFrame:
    return segments.entity_listing(read_table(spark, data_dir, "entities"), entity_type, status, limit)


def entity_count_latest(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return segments.entity_count_latest(read_table(spark, data_dir, "entities"), n)


def _entities(spark, data_dir):
    return read_table(spark, data_dir, "entities")


def _series(spark, data_dir):
    return read_table(spark, data_dir, "time_series_data")


def _edges(spark, data_dir):
    return read_table(spark, data_dir, "entity_relationships")


def agg_count_sum_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.agg_count_sum_avg(_entities(spark, data_dir))


def agg_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.agg_distinct(_series(spark, data_dir))


def agg_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.agg_conditional(_entities(spark, data_dir))


def agg_stddev_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.agg_stddev_corr(_entities(spark, data_dir))


def agg_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.agg_percentiles(_entities(spark, data_dir))


def agg_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    return aggregates.agg_percentiles_approx(_entities(spark, data_dir), accuracy)


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.agg_having(_entities(spark, data_dir))


def agg_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.agg_nested(_entities(spark, data_dir))


def series_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.series_monthly_rollup(_series(spark, data_dir))


def status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.status_profile(_entities(spark, data_dir))


def win_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.win_percent_rank(_entities(spark, data_dir))


def win_percentile_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.win_percentile_global(_entities(spark, data_dir))


def win_rank_of_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.win_rank_of_agg(_entities(spark, data_dir))


def win_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.win_row_number(_entities(spark, data_dir))


def win_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.win_lag(_series(spark, data_dir))


def win_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.win_moving_avg(_series(spark, data_dir))


def win_partition_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.win_partition_agg(_entities(spark, data_dir))


def topk_per_group(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return windows.topk_per_group(_entities(spark, data_dir), k)


def sort_limit(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return windows.sort_limit(_entities(spark, data_dir), n)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.union_all(_edges(spark, data_dir))


def attribute_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    return bag.attribute_typing(_entities(spark, data_dir))


def json_key_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return bag.json_key_exists(_entities(spark, data_dir))


def relative_time_filter(spark: SparkSession, data_dir: str, as_of=None,
                         interval: str = "6 months") -> DataFrame:
    return bag.relative_time_filter(_entities(spark, data_dir), as_of, interval)


def month_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return timeseries.month_series(_entities(spark, data_dir), as_of)


def series_join(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return timeseries.series_join(_entities(spark, data_dir), _series(spark, data_dir), as_of)


def entity_month_growth(spark: SparkSession, data_dir: str, as_of=None,
                        analysis_period: str = "6 months") -> DataFrame:
    return timeseries.entity_month_growth(_entities(spark, data_dir), _series(spark, data_dir),
                                          as_of, analysis_period)


def segment_trend(spark: SparkSession, data_dir: str, as_of=None,
                  analysis_period: str = "6 months") -> DataFrame:
    return timeseries.segment_trend(entity_month_growth(spark, data_dir, as_of, analysis_period))


def time_series_patterns(spark: SparkSession, data_dir: str, as_of=None,
                         analysis_period: str = "6 months") -> DataFrame:
    return timeseries.time_series_patterns(_entities(spark, data_dir), _series(spark, data_dir),
                                           as_of, analysis_period)


def time_series_patterns_static(spark: SparkSession, data_dir: str, as_of=None,
                                analysis_period: str = "6 months") -> DataFrame:
    return timeseries.time_series_patterns(_entities(spark, data_dir), None, as_of, analysis_period)


def time_series_sink(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the series month-partitioned to ``output_dir`` (a fresh folder) and read it back."""
    path = output_dir or scratch_path(spark, f"time_series_{uuid.uuid4().hex}")
    timeseries.write_series(_series(spark, data_dir), path)
    back = spark.read.parquet(path)
    return back.select("entity_id", "metric_date", "metric_type", "value", "quality_score", "tags",
                       "metric_month")


def join_period_range(spark: SparkSession, data_dir: str, as_of=None, timeframe: str = "3 months") -> DataFrame:
    return periods.join_period_range(_entities(spark, data_dir), as_of, timeframe)


def multi_dimensional_analytics(spark: SparkSession, data_dir: str, as_of=None,
                                timeframe: str = "3 months") -> DataFrame:
    return periods.multi_dimensional_analytics(_entities(spark, data_dir), as_of, timeframe)


def graph_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_roots(_entities(spark, data_dir), _edges(spark, data_dir))


def graph_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_paths(_entities(spark, data_dir), _edges(spark, data_dir))


def path_recurrence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.path_recurrence_count(_entities(spark, data_dir), _edges(spark, data_dir))


def path_revenue_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.path_revenue_sum(_entities(spark, data_dir), _edges(spark, data_dir))


def relationship_network(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return graph.relationship_network(_entities(spark, data_dir), _edges(spark, data_dir), root)


def relationship_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.relationship_descendants(_entities(spark, data_dir), _edges(spark, data_dir))


def trigram_similarity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    return similarity.trigram_similarity(_entities(spark, data_dir), threshold)


def data_integrity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.data_integrity_analysis(_entities(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.duplicate_clusters(_entities(spark, data_dir))


def group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.group_revenue(_edges(spark, data_dir), _series(spark, data_dir))


def relationship_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.relationship_loops(_entities(spark, data_dir), _edges(spark, data_dir))


def metrics_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.metrics_in_force(_series(spark, data_dir))
