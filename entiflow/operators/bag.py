"""Typed columns, key tests and time filters over the entity attribute bag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.attributes import (
    NUMERIC_KEYS, WHOLE_KEYS, as_number, as_whole, attr, key_exists, parse_attributes,
)
from ..functions.intervals import as_of_column, minus_interval

TEXT_KEYS = ("name", "industry", "industry_code", "sector", "region")


def attribute_typing(entities: DataFrame) -> DataFrame:
    """Hot keys as typed columns; bad_values counts set numeric keys that did not convert."""
    rows = entities.select("entity_id", parse_attributes().alias("a"))
    typed = [attr(k).alias(k) for k in TEXT_KEYS]
    typed += [as_number(attr(k)).alias(k) for k in NUMERIC_KEYS]
    typed += [as_whole(attr(k)).alias(k) for k in WHOLE_KEYS]
    bad = sum(
        (F.when(attr(k).isNotNull() & conv(attr(k)).isNull(), 1).otherwise(0)
         for k, conv in [(k, as_number) for k in NUMERIC_KEYS] + [(k, as_whole) for k in WHOLE_KEYS]),
        F.lit(0),
    )
    return rows.select("entity_id", *typed, bad.cast("int").alias("bad_values"))


def json_key_exists(entities: DataFrame) -> DataFrame:
    return entities.select(
        "entity_id",
        key_exists("acquisitions").alias("has_acquisitions"),
        key_exists("subsidiaries").alias("has_subsidiaries"),
    )


def relative_time_filter(entities: DataFrame, as_of=None, interval: str = "6 months") -> DataFrame:
    """Entities created in [as_of - interval, as_of], any status."""
    t = as_of_column(as_of, entities)
    return (entities.filter((F.col("created_at") >= minus_interval(t, interval)) & (F.col("created_at") <= t))
            .select("entity_id", "created_at"))


ATTRIBUTE_TYPING_SQL = (
    "SELECT entity_id, "
    + ", ".join(f"{S.text(k)} AS {k}" for k in TEXT_KEYS) + ", "
    + ", ".join(f"{S.num_attr(k)} AS {k}" for k in NUMERIC_KEYS) + ", "
    + ", ".join(f"{S.whole_attr(k)} AS {k}" for k in WHOLE_KEYS) + ", CAST("
    + " + ".join(f"(CASE WHEN {S.text(k)} IS NOT NULL AND {S.num_attr(k)} IS NULL THEN 1 ELSE 0 END)"
                 for k in NUMERIC_KEYS)
    + " + "
    + " + ".join(f"(CASE WHEN {S.text(k)} IS NOT NULL AND {S.whole_attr(k)} IS NULL THEN 1 ELSE 0 END)"
                 for k in WHOLE_KEYS)
    + " AS INTEGER) AS bad_values FROM entities"
)

JSON_KEY_EXISTS_SQL = """
SELECT entity_id, coalesce(list_contains(json_keys(attributes), 'acquisitions'), false) AS has_acquisitions,
       coalesce(list_contains(json_keys(attributes), 'subsidiaries'), false) AS has_subsidiaries
FROM entities
"""

RELATIVE_TIME_FILTER_SQL = """
SELECT entity_id, created_at FROM entities
WHERE created_at >= (SELECT max(created_at) FROM entities) - INTERVAL 6 MONTH
  AND created_at <= (SELECT max(created_at) FROM entities)
"""
