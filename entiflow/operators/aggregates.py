"""Grouped aggregates over entities and the metric series.

All of them are single ``groupBy().agg()`` plans: Spark computes partial
aggregates per input partition before shuffling on the group key, so a hot
group costs one partial row per map task. Figures that relate a group to the
whole table join a one-row aggregate instead of using an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.attributes import as_number, as_whole, attr, industry_fallback, parse_attributes
from .ranking import percentiles


def typed_revenue(entities: DataFrame, *keep: str) -> DataFrame:
    """entities with revenue, employees (typed) and the text of industry."""
    return entities.select(*keep, parse_attributes().alias("a")).select(
        *keep,
        as_number(attr("revenue")).alias("revenue"),
        as_whole(attr("employees")).alias("employees"),
        attr("industry").alias("industry"),
    )


def agg_count_sum_avg(entities: DataFrame) -> DataFrame:
    rows = typed_revenue(entities, "entity_type", "source_system")
    return rows.groupBy("entity_type", "source_system").agg(
        F.count(F.lit(1)).alias("entity_count"),
        F.count("revenue").alias("revenue_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("employees").cast("double").alias("avg_employees"),
    )


def agg_distinct(series: DataFrame) -> DataFrame:
    return series.groupBy("metric_type").agg(
        F.count_distinct("entity_id").alias("entity_count"),
        F.count_distinct(F.trunc("metric_date", "month")).alias("month_count"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def agg_conditional(entities: DataFrame) -> DataFrame:
    rows = typed_revenue(entities.filter(F.col("status") == "active"), "entity_type")
    r = F.col("revenue")
    return rows.groupBy("entity_type").agg(
        F.count_if(r > 1000000).alias("enterprise_count"),
        F.count_if(r.between(500000, 1000000)).alias("medium_business_count"),
        F.count_if(r.isNull()).alias("no_revenue_count"),
    )


def safe_corr(x: str, y: str):
    """Pearson correlation over rows where both are set; null for zero variance.

    Built from population moments so a constant column yields null rather
    than a division error under ANSI mode.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    denom = F.stddev_pop(xs) * F.stddev_pop(ys)
    return F.when(denom > 0, F.covar_pop(xs, ys) / denom)


def agg_stddev_corr(entities: DataFrame) -> DataFrame:
    rows = typed_revenue(entities).withColumn("industry", F.coalesce("industry", F.lit("unknown")))
    rows = rows.withColumn("employees", F.col("employees").cast("double"))
    return rows.groupBy("industry").agg(
        F.count_if(F.col("revenue").isNotNull() & F.col("employees").isNotNull()).alias("n"),
        F.stddev_samp("revenue").alias("stddev_revenue"),
        safe_corr("revenue", "employees").alias("corr"),
    )


def agg_percentiles(entities: DataFrame) -> DataFrame:
    return percentiles(typed_revenue(entities, "entity_type"), "entity_type", "revenue", [0.25, 0.5, 0.75, 0.8]).select(
        "entity_type",
        *[F.col("p")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p80"))],
    )


def agg_percentiles_approx(entities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable sketch: bounded memory per group, partial per task."""
    rows = (typed_revenue(entities)
            .withColumn("industry", F.coalesce("industry", F.lit("unknown")))
            .filter(F.col("revenue").isNotNull()))
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("industry").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "industry", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def agg_having(entities: DataFrame) -> DataFrame:
    rows = (entities.filter(F.col("status") == "active")
            .select(parse_attributes().alias("a"))
            .select(industry_fallback(with_sector=False).alias("industry"),
                    as_number(attr("lifetime_value")).alias("v")))
    return (rows.groupBy("industry")
            .agg(F.count(F.lit(1)).alias("member_count"), F.avg("v").alias("avg_value"))
            .filter((F.col("member_count") > 5) & (F.col("avg_value") > 0)))


def agg_nested(entities: DataFrame) -> DataFrame:
    per_month = (entities.groupBy("entity_type", F.date_trunc("month", "created_at").alias("m"))
                 .agg(F.count(F.lit(1)).alias("c")))
    return per_month.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("c").alias("avg_per_month"),
        F.max("c").alias("max_per_month"),
        F.min("c").alias("min_per_month"),
        F.percentile("c", 0.5).alias("median_per_month"),
    )


def series_monthly_rollup(series: DataFrame) -> DataFrame:
    return series.groupBy("metric_type", F.trunc("metric_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("entity_id").alias("entities"),
        F.sum("value").cast("decimal(25,2)").alias("total_value"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("quality_score").alias("avg_quality"),
    )


def status_profile(entities: DataFrame) -> DataFrame:
    total = entities.agg(F.count(F.lit(1)).alias("total"))
    return (entities.groupBy("status", "source_system")
            .agg(F.count(F.lit(1)).alias("entity_count"), F.max("version").alias("max_version"))
            .crossJoin(F.broadcast(total))
            .select("status", "source_system", "entity_count", "max_version",
                    (F.col("entity_count") / F.col("total")).alias("share")))


_TYPED = (f"SELECT *, {S.num_attr('revenue')} AS revenue, {S.whole_attr('employees')} AS employees, "
          f"{S.text('industry')} AS industry FROM entities")

AGG_COUNT_SUM_AVG_SQL = f"""
SELECT entity_type, source_system, count(*) AS entity_count, count(revenue) AS revenue_count,
       sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue, CAST(avg(employees) AS DOUBLE) AS avg_employees
FROM ({_TYPED}) GROUP BY entity_type, source_system
"""

AGG_DISTINCT_SQL = """
SELECT metric_type, count(DISTINCT entity_id) AS entity_count,
       count(DISTINCT date_trunc('month', metric_date)) AS month_count, count(*) AS reading_count
FROM time_series_data GROUP BY metric_type
"""

AGG_CONDITIONAL_SQL = f"""
SELECT entity_type, count(*) FILTER (WHERE revenue > 1000000) AS enterprise_count,
       count(*) FILTER (WHERE revenue BETWEEN 500000 AND 1000000) AS medium_business_count,
       count(*) FILTER (WHERE revenue IS NULL) AS no_revenue_count
FROM ({_TYPED}) WHERE status = 'active' GROUP BY entity_type
"""

AGG_STDDEV_CORR_SQL = f"""
WITH t AS (SELECT coalesce(industry, 'unknown') AS industry, revenue, CAST(employees AS DOUBLE) AS employees,
                  revenue IS NOT NULL AND employees IS NOT NULL AS both_set FROM ({_TYPED}))
SELECT industry, count(*) FILTER (WHERE both_set) AS n, stddev_samp(revenue) AS stddev_revenue,
  CASE WHEN stddev_pop(revenue) FILTER (WHERE both_set) * stddev_pop(employees) FILTER (WHERE both_set) > 0
       THEN covar_pop(revenue, employees) FILTER (WHERE both_set)
            / (stddev_pop(revenue) FILTER (WHERE both_set) * stddev_pop(employees) FILTER (WHERE both_set)) END AS corr
FROM t GROUP BY industry
"""

AGG_PERCENTILES_SQL = f"""
SELECT entity_type, quantile_cont(revenue, 0.25) AS p25, quantile_cont(revenue, 0.5) AS p50,
       quantile_cont(revenue, 0.75) AS p75, quantile_cont(revenue, 0.8) AS p80
FROM ({_TYPED}) WHERE revenue IS NOT NULL GROUP BY entity_type
"""

AGG_HAVING_SQL = f"""
SELECT industry, count(*) AS member_count, avg(v) AS avg_value FROM (
  SELECT coalesce({S.text('industry')}, {S.text('industry_code')}, 'unknown') AS industry,
         {S.num_attr('lifetime_value')} AS v FROM entities WHERE status = 'active')
GROUP BY industry HAVING count(*) > 5 AND avg(v) > 0
"""

AGG_NESTED_SQL = """
WITH m AS (SELECT entity_type, date_trunc('month', created_at) AS m, count(*) AS c FROM entities GROUP BY 1, 2)
SELECT entity_type, count(*) AS months, avg(c) AS avg_per_month, max(c) AS max_per_month,
       min(c) AS min_per_month, quantile_cont(c, 0.5) AS median_per_month
FROM m GROUP BY entity_type
"""

SERIES_MONTHLY_ROLLUP_SQL = """
SELECT metric_type, CAST(date_trunc('month', metric_date) AS DATE) AS month_start, count(*) AS readings,
       count(DISTINCT entity_id) AS entities, CAST(sum(value) AS DECIMAL(25,2)) AS total_value,
       avg(CAST(value AS DOUBLE)) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       avg(quality_score) AS avg_quality
FROM time_series_data GROUP BY 1, 2
"""

STATUS_PROFILE_SQL = """
SELECT status, source_system, count(*) AS entity_count, max(version) AS max_version,
       count(*) / (SELECT count(*) FROM entities) AS share
FROM entities GROUP BY status, source_system
"""
