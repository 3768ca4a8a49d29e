"""What entities were and all they hold: periods of equal values, and attributes with every delivered field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import records as R
from ..functions.attributes import as_number, as_whole, attr, parse_attributes
from ..session import materialize
from .ranking import running_totals
from .runs import numbered_runs
from .upsert import order_key

VALUES = ["name", "revenue", "employees", "industry"]
STATE_ORDER = ["loaded", "first_arrived_at", "file_key", "etag"]


def entity_timeline(entities: DataFrame, rows: DataFrame) -> DataFrame:
    """One row for each period in which an entity kept its name, revenue, staff and industry.

    The stored values count from their last update. ``rows`` are canonically mapped records: a
    file counts as a whole from its arrival, so its last record of an entity gives the values,
    and every record raises the version. A return to earlier values starts a new period.
    """
    stored = entities.withColumn("a", parse_attributes()).select(
        "canonical_id", F.lit(0).alias("loaded"), F.lit(None).cast("timestamp").alias("first_arrived_at"),
        F.lit(None).cast("string").alias("file_key"), F.lit(None).cast("string").alias("etag"), F.col("updated_at").alias("since"),
        F.col("version").cast("long").alias("updates"),
        F.struct(attr("name").alias("name"), as_number(attr("revenue")).alias("revenue"), as_whole(attr("employees")).alias("employees"),
                 attr("industry").alias("industry")).alias("state"))
    loaded = (rows.groupBy("canonical_id", *STATE_ORDER[1:])
              .agg(F.count("*").alias("updates"), F.max_by(F.struct(*VALUES), "record_index").alias("state"))
              .withColumns({"loaded": F.lit(1), "since": F.col("first_arrived_at")}))
    states = stored.unionByName(loaded)
    versions = running_totals(states, "canonical_id", [F.col(c) for c in STATE_ORDER], F.col("updates"), "version")
    periods = materialize(numbered_runs(versions, "canonical_id", STATE_ORDER, "state", "period").groupBy("canonical_id", "period", "state").agg(
        F.min_by("since", F.struct(*STATE_ORDER)).alias("valid_from"),
        F.min("version").cast("int").alias("first_version"), F.max("version").cast("int").alias("last_version")), "periods")
    following = periods.select("canonical_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["canonical_id", "period"], "left").select(
        "canonical_id", "period", "state.*", "valid_from", "valid_to", "first_version", "last_version")


def with_all_fields(updated: DataFrame, stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``updated`` entities with the attributes they had in ``stored``, overlaid with every field of ``rows``.

    ``rows`` are canonically mapped records with ``extra``, the fields that no mapper reads. Of
    each field the last value that isn't null counts. It replaces a nested value as a whole.
    """
    mapped = {**{v: v for v in VALUES}, "annual_revenue": "revenue"}
    brought = F.map_concat("extra", F.create_map(*[c for key, v in mapped.items() for c in (F.lit(key), F.col(v).cast("variant"))]))
    fields = (rows.select("canonical_id", order_key().alias("place"), F.explode(brought))
              .filter(F.col("value").isNotNull() & (R.kind(F.col("value")) != R.NULL))
              .groupBy("canonical_id", "key").agg(F.max_by("value", "place").alias("value"))
              .groupBy("canonical_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("brought")))
    bag = F.try_variant_get(R.parse(F.col("had")), "$", "map<string,variant>")
    kept = F.map_filter(F.coalesce(bag, F.map_filter("brought", lambda k, v: F.lit(False))), lambda k, v: ~F.map_contains_key("brought", k))
    attributes = F.when(F.col("brought").isNull(), F.col("had")).otherwise(F.to_json(F.map_concat(kept, "brought")))
    return (updated.drop("attributes").join(stored.select("canonical_id", F.col("attributes").alias("had")), "canonical_id", "left")
            .join(fields, "canonical_id", "left").withColumn("attributes", attributes))
