"""Intermediate tables: what stays on disk behind them."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from entiflow.session import materialize

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_no_shuffle_stays_behind_a_written_table(spark):
    setting, before = spark.conf.get(SETTING), shuffle_files(spark)
    tables = [spark.range(10_000).withColumn("n", F.lit(i)).repartition(5, "id") for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        written = list(pool.map(materialize, tables))
    until = time.time() + 5
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(SETTING) == setting
    assert [t.count() for t in written] == [10_000] * 4
