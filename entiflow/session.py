"""Spark session defaults used by every entiflow job."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A JSON object that repeats a key keeps the last value, as JSON.parse does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "entiflow",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with entiflow's defaults.

    On a cluster the master and partition count come from the submit
    configuration; the arguments are for local runs and tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local master may leave it
    unset; a fresh folder under the system's temporary area is then made and set. On a
    cluster such a folder would be visible to one machine alone, so that is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that all machines of {master} share")
        conf_dir = tempfile.mkdtemp(prefix="entiflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    return conf_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate table inside the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), name)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that no other job uses."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleaning = threading.Lock()
#: For each session (by its Java object's hash) the writes under way and the setting before the first of them.
_writes: dict[int, tuple[int, str | None]] = {}


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query run within as soon as that query ends.

    Else they stay until the JVM happens to collect the plan, so a job of many steps holds
    the shuffles of all of them on disk. Writes of several threads may overlap.
    """
    key = spark._jsparkSession.hashCode()
    with _cleaning:
        under_way, before = _writes.get(key) or (0, spark.conf.get(SHUFFLE_CLEANUP, None))
        _writes[key] = under_way + 1, before
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleaning:
            under_way, before = _writes.pop(key)
            if under_way > 1:
                _writes[key] = under_way - 1, before
            elif before is None:
                spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                spark.conf.set(SHUFFLE_CLEANUP, before)


#: Folders that ``materialize`` wrote in this process, by the frame that reads them.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes the plan
    once: a reliable checkpoint of an unpersisted frame runs it a second time
    to write the files. Executors lost later re-read the written table, so
    the shuffles behind it are removed at once.
    """
    path = scratch_folder(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    # The schema is known, so no job is needed to infer it.
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[out] = path
    return out


def discard(df: DataFrame) -> None:
    """Remove the table behind a frame that ``materialize`` returned, once nothing reads it any more."""
    path = _written.pop(df, None)
    if path:
        jvm = df.sparkSession._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
