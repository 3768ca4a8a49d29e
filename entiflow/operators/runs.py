"""Values carried forward along ordered rows, and unbroken runs of equal values, in groups of any size.

An ordered window sorts a whole group in one task, and one person or account can hold a
third of all rows. Here rows are range-partitioned on group and order, which splits a large
group over many tasks. What crosses the border of a range comes from a small table with one
row for each group and range. The order must leave no ties within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize


def _ranged(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    # The ranges are written once, because a second run of the plan could cut them elsewhere.
    return materialize(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")


def carried(rows: DataFrame, group: str, order: list[str], values: list[str]) -> DataFrame:
    """The rows with each null in ``values`` replaced by the group's latest earlier value, if it has one."""
    ranged = _ranged(rows, group, order)
    place = F.struct(*order)
    ends = ranged.groupBy("_range", group).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("_range", group, *[F.last(v, ignorenulls=True).over(earlier).alias(f"_{v}") for v in values])
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.withColumns({v: F.last(v, ignorenulls=True).over(within) for v in values})
    return filled.join(before, ["_range", group]).select(
        *[F.coalesce(c, f"_{c}").alias(c) if c in values else c for c in rows.columns])


def numbered_runs(rows: DataFrame, group: str, order: list[str], value: str, name: str = "run") -> DataFrame:
    """The rows with the number of their run: 1 for the group's first rows of equal ``value``, then 2, and so on.

    A null equals a null. A return to an earlier value starts a new run.
    """
    ranged = _ranged(rows, group, order)
    within = Window.partitionBy("_range", group).orderBy(*order)
    differs = (F.row_number().over(within) > 1) & ~F.col(value).eqNullSafe(F.lag(value).over(within))
    marked = ranged.withColumn("_starts", F.sum(differs.cast("int")).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct(*order)
    ends = marked.groupBy("_range", group).agg(
        F.min_by(value, place).alias("_first"), F.max_by(value, place).alias("_last"), F.max("_starts").alias("_inner"))
    by_range = Window.partitionBy(group).orderBy("_range")
    opens = (F.row_number().over(by_range) == 1) | ~F.col("_first").eqNullSafe(F.lag("_last").over(by_range))
    opened = ends.withColumn("_opens", opens.cast("int"))
    before = opened.select("_range", group, (F.sum(F.col("_opens") + F.col("_inner")).over(by_range) - F.col("_inner")).alias("_before"))
    return marked.join(before, ["_range", group]).select(*rows.columns, (F.col("_before") + F.col("_starts")).cast("int").alias(name))
