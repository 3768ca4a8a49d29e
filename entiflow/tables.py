"""Reading the entity tables and their landing inputs from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "entities",
    "entity_relationships",
    "time_series_data",
    "landing_files",
    "landing_records",
    "query_requests",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet``.

    The scan is lazy: Catalyst prunes columns and pushes filters of the
    consuming query into the Parquet reader.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def register_views(spark: SparkSession, data_dir: str, names=TABLE_NAMES) -> list[str]:
    """Register each available table as a temporary view under its own name."""
    done = []
    for name in names:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path) or "://" in data_dir:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
            done.append(name)
    return done
