"""Rankings, lags, moving averages and shares as window plans.

Rankings of all entities split large groups over many tasks (see ``ranking``).
Windows over one entity's readings, or over aggregated rows, are small. Whole-group figures such as a
type's mean or total are computed by a grouped aggregate and joined back;
adaptive execution broadcasts that side when it turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.attributes import as_number, attr, industry_fallback, parse_attributes
from . import ranking
from .aggregates import typed_revenue


def _region_revenue(entities: DataFrame) -> DataFrame:
    return entities.select("entity_id", "status", parse_attributes().alias("a")).select(
        "entity_id", "status",
        F.coalesce(attr("region"), F.lit("unknown")).alias("region"),
        as_number(attr("annual_revenue")).alias("revenue"),
    )


def win_percent_rank(entities: DataFrame) -> DataFrame:
    return ranking.with_places(_region_revenue(entities), "region", "revenue", "entity_id").select(
        "entity_id", "region", "revenue", ranking.percent_rank().alias("percent_rank"))


def win_percentile_global(entities: DataFrame) -> DataFrame:
    counts = (entities.select(parse_attributes().alias("a"))
              .groupBy(F.coalesce(attr("industry"), F.lit("unknown")).alias("category"))
              .agg(F.count(F.lit(1)).alias("record_count")))
    p80 = counts.agg(F.percentile("record_count", 0.8).alias("p80_count"))
    return counts.crossJoin(F.broadcast(p80)).select(
        "category", "record_count", "p80_count",
        (F.col("record_count") > F.col("p80_count")).alias("above_p80"))


def win_rank_of_agg(entities: DataFrame) -> DataFrame:
    avgs = (entities.select("entity_type", parse_attributes().alias("a"))
            .select("entity_type", industry_fallback().alias("industry"),
                    as_number(attr("revenue")).alias("revenue"))
            .groupBy("entity_type", "industry").agg(F.avg("revenue").alias("avg_revenue")))
    w = Window.partitionBy("entity_type").orderBy(F.col("avg_revenue").desc_nulls_first())
    return avgs.withColumn("rank_in_type", F.rank().over(w))


def win_row_number(entities: DataFrame) -> DataFrame:
    rows = typed_revenue(entities, "entity_id", "entity_type").select("entity_id", "entity_type", "revenue")
    return ranking.row_numbers(rows, "entity_type", [F.col("revenue").desc_nulls_last(), F.col("entity_id")], "position")


def win_lag(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("entity_id", "metric_type").orderBy("metric_date")
    prev = F.lag("value").over(w)
    rows = series.select("entity_id", "metric_date", "metric_type", "value", prev.alias("prev_value"))
    v, p = F.col("value").cast("double"), F.col("prev_value").cast("double")
    return rows.withColumn("change_pct", F.when(p != 0, 100.0 * (v - p) / p))


def win_moving_avg(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("entity_id").orderBy("metric_date").rowsBetween(-3, 0)
    return series.filter(F.col("metric_type") == "revenue").select(
        "entity_id", "metric_date",
        F.avg(F.col("value").cast("double")).over(w).alias("moving_avg"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
    )


def win_partition_agg(entities: DataFrame) -> DataFrame:
    rows = typed_revenue(entities, "entity_id", "entity_type")
    per_type = rows.groupBy("entity_type").agg(
        F.avg("revenue").alias("type_avg"),
        F.stddev_samp("revenue").alias("type_stddev"),
        F.sum("revenue").alias("type_total"),
    )
    return rows.join(per_type, "entity_type").select(
        "entity_id", "entity_type", "revenue", "type_avg", "type_stddev",
        F.when(F.col("type_total") != 0, F.col("revenue") / F.col("type_total")).alias("share_of_type"),
    )


def topk_per_group(entities: DataFrame, k: int = 100) -> DataFrame:
    rows = _region_revenue(entities).filter(F.col("status") == "active")
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc_nulls_first())
    return (rows.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
            .select("entity_id", "region", "revenue", "rank"))


def sort_limit(entities: DataFrame, n: int = 100) -> DataFrame:
    """Top n overall: a bounded top-k per task, then one merge of n rows per task."""
    top = (typed_revenue(entities, "entity_id")
           .orderBy(F.col("revenue").desc_nulls_last(), "entity_id").limit(n))
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), "entity_id")
    return top.select(F.row_number().over(w).alias("position"), "entity_id", "revenue")


def union_all(edges: DataFrame) -> DataFrame:
    parents = edges.select(F.col("parent_entity_id").alias("entity_id"), F.lit("parent").alias("role"),
                           "relationship_id")
    children = edges.select(F.col("child_entity_id").alias("entity_id"), F.lit("child").alias("role"),
                            "relationship_id")
    return parents.unionByName(children)


_REGION = (f"SELECT entity_id, status, coalesce({S.text('region')}, 'unknown') AS region, "
           f"{S.num_attr('annual_revenue')} AS revenue FROM entities")
_TYPED = f"SELECT entity_id, entity_type, {S.num_attr('revenue')} AS revenue FROM entities"

WIN_PERCENT_RANK_SQL = f"""
SELECT entity_id, region, revenue,
       percent_rank() OVER (PARTITION BY region ORDER BY revenue ASC NULLS FIRST) AS percent_rank
FROM ({_REGION})
"""

WIN_PERCENTILE_GLOBAL_SQL = f"""
WITH c AS (SELECT coalesce({S.text('industry')}, 'unknown') AS category, count(*) AS record_count
           FROM entities GROUP BY 1),
p AS (SELECT quantile_cont(record_count, 0.8) AS p80_count FROM c)
SELECT category, record_count, p80_count, record_count > p80_count AS above_p80 FROM c, p
"""

WIN_RANK_OF_AGG_SQL = f"""
WITH a AS (SELECT entity_type,
             coalesce({S.text('industry')}, {S.text('industry_code')}, {S.text('sector')}, 'unknown') AS industry,
             avg({S.num_attr('revenue')}) AS avg_revenue FROM entities GROUP BY 1, 2)
SELECT entity_type, industry, avg_revenue,
  CAST(rank() OVER (PARTITION BY entity_type ORDER BY avg_revenue DESC NULLS FIRST) AS INTEGER) AS rank_in_type
FROM a
"""

WIN_ROW_NUMBER_SQL = f"""
SELECT entity_id, entity_type, revenue,
  CAST(row_number() OVER (PARTITION BY entity_type ORDER BY revenue DESC NULLS LAST, entity_id) AS INTEGER) AS position
FROM ({_TYPED})
"""

WIN_LAG_SQL = """
WITH l AS (SELECT entity_id, metric_date, metric_type, value,
                  lag(value) OVER (PARTITION BY entity_id, metric_type ORDER BY metric_date) AS prev_value
           FROM time_series_data)
SELECT *, CASE WHEN prev_value <> 0 THEN 100.0 * (CAST(value AS DOUBLE) - CAST(prev_value AS DOUBLE))
               / CAST(prev_value AS DOUBLE) END AS change_pct FROM l
"""

WIN_MOVING_AVG_SQL = """
SELECT entity_id, metric_date,
  avg(CAST(value AS DOUBLE)) OVER (PARTITION BY entity_id ORDER BY metric_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg,
  CAST(count(*) OVER (PARTITION BY entity_id ORDER BY metric_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS INTEGER) AS window_rows
FROM time_series_data WHERE metric_type = 'revenue'
"""

WIN_PARTITION_AGG_SQL = f"""
SELECT entity_id, entity_type, revenue,
  avg(revenue) OVER (PARTITION BY entity_type) AS type_avg,
  stddev_samp(revenue) OVER (PARTITION BY entity_type) AS type_stddev,
  CASE WHEN sum(revenue) OVER (PARTITION BY entity_type) <> 0
       THEN revenue / sum(revenue) OVER (PARTITION BY entity_type) END AS share_of_type
FROM ({_TYPED})
"""

TOPK_PER_GROUP_SQL = f"""
SELECT entity_id, region, revenue, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS FIRST) AS rk
  FROM ({_REGION}) WHERE status = 'active') WHERE rk <= 100
"""

SORT_LIMIT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, entity_id) AS INTEGER) AS position,
       entity_id, revenue
FROM ({_TYPED}) ORDER BY revenue DESC NULLS LAST, entity_id LIMIT 100
"""

UNION_ALL_SQL = """
SELECT parent_entity_id AS entity_id, 'parent' AS role, relationship_id FROM entity_relationships
UNION ALL
SELECT child_entity_id, 'child', relationship_id FROM entity_relationships
"""
