"""Request handling, ad-hoc SQL, catalog listing, result saving and the scheduled run.

These are the jobs behind an analytics service: requests are resolved and
checked as DataFrames, ad-hoc SQL runs only after the read-only guard, large
results are written to storage with their row count computed by Spark, and
the periodic run saves its two reports independently of each other.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import requests
from ..session import discard, materialize, scratch_path
from ..tables import read_table, register_views
from . import reports

# Tables an analytics session registers under their own names.
ANALYTICS_TABLES = ["entities", "entity_relationships", "time_series_data"]

LOG = logging.getLogger(__name__)
LARGE_ROWS = 1000
LARGE_JSON_CHARS = 5_000_000


def request_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_dispatch(read_table(spark, data_dir, "query_requests"))


def custom_query_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.custom_query_guard(read_table(spark, data_dir, "query_requests"))


def custom_query_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.custom_query_escapes(read_table(spark, data_dir, "query_requests"))


def custom_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every allowed ad-hoc request over the analytics tables; one outcome row each.

    A query's own result is what ``requests.run_custom_query`` returns; this
    job reports, per allowed request, whether it ran and how many rows it
    gave (counted by Spark), or the error Spark raised. Requests with the same
    text and parameters share one run.
    """
    register_views(spark, data_dir, ANALYTICS_TABLES)
    reqs = read_table(spark, data_dir, "query_requests")
    allowed = (requests.custom_requests(reqs).filter(requests.guard(F.col("query")).isNull())
               .withColumn("job", F.to_json(F.struct("query", "params"))))

    def run(r: Row) -> tuple:
        try:
            df = requests.run_custom_query(spark, r["query"], r["params"])
            return r["job"], "ok", df.count(), ", ".join(df.columns), None
        except Exception as e:  # a failing query is reported, the others still run
            return r["job"], "error", None, None, f"{type(e).__name__}: {e}"

    # One row for each Spark job that is started below.
    distinct = allowed.select("job", "query", "params").distinct().collect()
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        done = list(pool.map(run, distinct))
    outcomes = spark.createDataFrame(done, "job string, status string, row_count bigint, columns string, error string")
    return allowed.join(outcomes, "job").select("request_id", "status", "row_count", "columns", "error")


def database_info(spark: SparkSession, data_dir: str) -> DataFrame:
    register_views(spark, data_dir, ANALYTICS_TABLES)
    return requests.catalog_listing(spark, ANALYTICS_TABLES)


def save_result(result: DataFrame, operation: str, output_root: str | None = None,
                force: bool = False) -> DataFrame:
    """Save a large result under ``<root>/<operation>/`` and return one summary row.

    Size is decided by Spark: the row count, and for results of few rows the total
    JSON length, are aggregates over the result, never a collect. A result is saved when it has
    more than 1000 rows or more than 5,000,000 JSON characters (or always,
    with ``force``), together with operation, generation time and row count.
    """
    spark = result.sparkSession
    result = materialize(result, "result")  # computed once, then counted and saved
    generated_at = spark.range(1).select(F.current_timestamp()).first()[0]
    n = result.count()
    # The text of a result that has too many rows anyway is never built.
    large = n > LARGE_ROWS or (result.select(F.sum(F.length(F.to_json(F.struct(*result.columns))))).first()[0] or 0) > LARGE_JSON_CHARS
    location = None
    if large or force:
        root = output_root or scratch_path(spark, "results")
        location = f"{root}/{operation}/{generated_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        (result.withColumn("operation", F.lit(operation))
         .withColumn("generated_at", F.lit(generated_at).cast("timestamp"))
         .withColumn("record_count", F.lit(n).cast("bigint"))
         .write.parquet(location))
    discard(result)
    return spark.createDataFrame(
        [(operation, n, large, location, generated_at)],
        "operation string, record_count bigint, large boolean, location string, generated_at timestamp")


def latest_result(spark: SparkSession, operation: str, output_root: str | None = None) -> DataFrame:
    """The rows of an operation's latest saved result, with ``generated_at`` and ``record_count``."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{output_root or scratch_path(spark, 'results')}/{operation}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    saved = [s.getPath() for s in files.listStatus(folder)] if files.exists(folder) else []
    whole = [p.toString() for p in saved if files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    if not whole:
        raise FileNotFoundError(f"no saved result of {operation}")
    return spark.read.parquet(max(whole))  # names begin with the time


def result_sink(spark: SparkSession, data_dir: str, operation: str = "entities_snapshot") -> DataFrame:
    """Save the entity table as an operation result through the size rule."""
    return save_result(read_table(spark, data_dir, "entities"), operation)


#: How long a job and its saved result are kept.
KEPT_DAYS = 30
#: Operations that run at the same time, so that small ones don't wait for large ones.
PARALLEL_JOBS = 4


def _operation(spark: SparkSession, data_dir: str, request: Row, as_of) -> DataFrame:
    """The result of a checked request for a named operation."""
    def demo() -> DataFrame:
        return spark.createDataFrame([(1, "first"), (2, "second"), (3, "third")], "id int, name string")

    run = {
        "simple_demo": demo,
        "database_info": lambda: database_info(spark, data_dir),
        "multi_dimensional_analytics": lambda: reports.multi_dimensional_analytics(spark, data_dir, as_of, request.interval_text),
        "time_series_patterns": lambda: reports.segment_trend(spark, data_dir, as_of, request.interval_text),
        "relationship_network": lambda: reports.relationship_network(spark, data_dir, request.root_entity_id),
        "data_integrity_analysis": lambda: reports.data_integrity_analysis(spark, data_dir),
        "customer_analysis": lambda: reports.customer_analysis(spark, data_dir, request.metric, request.group_by),
        "revenue_analysis": lambda: reports.revenue_analysis(spark, data_dir, request.metric, request.group_by),
        "count_analysis": lambda: reports.count_analysis(spark, data_dir, request.group_by),
    }
    return run[request.operation]()


def analytics_jobs(spark: SparkSession, data_dir: str, as_of=None, output_root: str | None = None) -> DataFrame:
    """Run every logged request for a named operation, save large results, and report each as completed or failed.

    Requests for the same operation with the same parameters share one run and its saved
    result. A failing operation fails its own requests only. Ad-hoc queries are left to
    ``custom_query``.
    """
    root = output_root or scratch_path(spark, f"jobs-{uuid.uuid4().hex}")
    logged = read_table(spark, data_dir, "query_requests")
    asked = requests.request_dispatch(logged).filter(F.col("operation") != requests.CUSTOM_OPERATION)
    # Counting has no use for a metric, so it doesn't tell requests apart.
    asked = asked.withColumn("metric", F.when(F.col("operation") != "count_analysis", F.col("metric")))
    parameters = ["interval_text", "metric", "group_by", "root_entity_id"]
    asked = asked.withColumn("job", F.to_json(F.struct("operation", *parameters)))

    def run(request: Row) -> tuple:
        try:
            saved = save_result(_operation(spark, data_dir, request, as_of), request.operation, root).first()
            return request.job, "completed", None, saved["record_count"], saved["large"], saved["location"]
        except Exception as e:  # the other jobs go on
            LOG.error("operation %s failed: %s", request.job, e)
            return request.job, "failed", "operation_error", None, None, None

    # One row for each Spark job that is started below.
    distinct = asked.filter("status = 'ok'").select("job", "operation", *parameters).distinct().collect()
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        done = list(pool.map(run, distinct))
    outcomes = spark.createDataFrame(done, "job string, outcome string, error string, record_count bigint, large boolean, location string")
    return (asked.join(outcomes, "job", "left").join(logged.select("request_id", "submitted_at"), "request_id")
            .select("request_id", "operation", F.coalesce("outcome", F.lit("failed")).alias("status"),
                    F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("error")).alias("error"),
                    "record_count", "large", "location", (F.col("submitted_at") + F.make_dt_interval(F.lit(KEPT_DAYS))).alias("expires_at")))


def scheduled_analytics_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run and save the multi-dimensional and data-integrity reports; one row per report.

    Each report is saved on its own; a failing report gives a row with a null
    count and location, and the other one is still saved.
    """
    root = scratch_path(spark, f"scheduled-{uuid.uuid4().hex}")
    jobs = {
        "multi_dimensional_analytics":
            lambda: reports.multi_dimensional_analytics(spark, data_dir, as_of, "3 months"),
        "data_integrity_analysis": lambda: reports.data_integrity_analysis(spark, data_dir),
    }
    rows = []
    for op, job in jobs.items():
        try:
            s = save_result(job(), op, root, force=True).first()
            rows.append((op, s["record_count"], s["location"]))
        except Exception:  # one report's failure must not drop the other
            LOG.exception("report %s failed", op)
            rows.append((op, None, None))
    return spark.createDataFrame(rows, "operation string, record_count bigint, location string")
