"""Opening landed JSON files: whole and large ones, broken ones, and a second run."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from entiflow.sources import landing

# Made-up files: name, content, and the status that it should get.
CONTENT = {
    "crm/a": ('{"sourceSystem": "crm",\n "records": [{"id": 1, "name": "One", "revenue": 44.0}, null, {"name": "no id"},\n {"id": "2"}, {"id": 1, "name": "Uno"}]}', "ok"),
    "crm/b": ('{"records": [{"id": 2, "name": "Two"}, {"id": 3}]}', "ok"),
    "erp/none": ('{"records": []}', "ok"),
    "erp/cut": ('{"records": [{"id": 9}, {"i', "not_json"),
    "erp/list": ('[{"records": [{"id": 9}]}]', "not_json"),
    "erp/text": ('{"records": "soon"}', "records_not_array"),
    "erp/other": ('{"data": [{"id": 9}]}', "no_records"),
    "erp/empty": ("", "not_json"),
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    notices = spark.createDataFrame([(key, "e+1", datetime(2024, 7, 1, i)) for i, key in enumerate([*CONTENT, "crm/b"])], "file_key string, etag string, arrived_at timestamp")
    for r in notices.select("file_key", landing.version_name(F.col("file_key"), F.col("etag")).alias("version")).distinct().collect():
        (folder / f"version={r.version}").mkdir()
        (folder / f"version={r.version}" / "content.json").write_text(CONTENT[r.file_key][0])
    return notices, str(folder)


@pytest.fixture(scope="module")
def entities(spark, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.001/entities.parquet").limit(1)
    return given.withColumn("canonical_id", F.lit("crm_3"))


def test_large_files_are_read_record_by_record(landed, spark, monkeypatch):
    _, folder = landed

    def content():
        read = landing.landed_content(spark, folder).filter("status = 'ok' AND path NOT LIKE '%list%'")
        return {r.version: (r.source_system, r.records) for r in read.withColumn("records", F.to_json("records")).collect()}

    whole = content()
    monkeypatch.setattr(landing, "WHOLE_BYTES", 45)
    large = content()
    assert {v: large[v] for v in whole} == whole and len(whole) == 3
