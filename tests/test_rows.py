"""Small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from entiflow.functions import records
from entiflow.sources import landing

ENTITY = "entity_id string, entity_type string, source_system string, attributes string, created_at timestamp, status string"


def entities(spark, revenue):
    return spark.createDataFrame(
        [("a", "business_entity", "crm", f'{{"revenue": {revenue}, "industry": "tech"}}', dt.datetime(2024, 4, 10), "active")], ENTITY)


def test_only_whole_numbers_lose_their_fraction(spark):
    texts = ['{"id": 42.5}', '{"id": 43}', '{"id": 42.0}', '{"id": "42.0"}']
    parsed = spark.createDataFrame(list(enumerate(texts)), "i int, record string").withColumn("v", records.parse(F.col("record")))
    rows = records.with_typed_fields(parsed).select("i", records.id_text(records.record_id()).alias("id")).collect()
    assert [r.id for r in sorted(rows)] == ["42.5", "43", "42", "42.0"]


def test_field_profile_of_nested_records(spark):
    # Made-up files: a replayed notice, two spellings of one system, nested and odd values.
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    files = spark.createDataFrame(
        [("a", "1", at[1], 9, '{"sourceSystem": "crm", "records": []}'), ("a", "1", at[2], 9, '{"sourceSystem": "crm", "records": []}'),
         ("b", "1", at[0], 9, '{"sourceSystem": "crm-system", "records": []}'), ("c", "1", at[0], 9, "no JSON")],
        "file_key string, etag string, arrived_at timestamp, byte_size long, envelope string")
    rows = [("a", '{"x": 1, "h": {"x": null, "deep": {"y": [{"z": 1}]}}}'), ("a", '{"x": "1", "h": {}}'), ("b", '{"x": true, "h": 2}'),
            ("b", "[1]"), ("b", "broken"), ("c", '{" X": {}}'), ("lost", '{"x": 1}')]
    records_ = spark.createDataFrame([(k, "1", i, r) for i, (k, r) in enumerate(rows)], "file_key string, etag string, record_index int, record string")
    got = {(r.source_system, *r.field_path): tuple(r)[2:] for r in landing.record_field_profile(files, records_).collect()}
    crm = "crm-system"
    assert got == {
        (crm, "x"): (3, 0, 1, 1, 1, 0, 0, 1.0, at[0], at[1]),
        (crm, "h"): (3, 0, 0, 1, 0, 2, 0, 1.0, at[0], at[1]),
        (crm, "h", "x"): (1, 1, 0, 0, 0, 0, 0, 1 / 3, at[1], at[1]),
        (crm, "h", "deep"): (1, 0, 0, 0, 0, 1, 0, 1 / 3, at[1], at[1]),
        (crm, "h", "deep", "y"): (1, 0, 0, 0, 0, 0, 1, 1 / 3, at[1], at[1]),
        ("unknown", " X"): (1, 0, 0, 0, 0, 1, 0, 1.0, at[0], at[0]),
    }
