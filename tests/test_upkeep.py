"""Contact links, series loads and merges against plain loops over the same tables."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from itertools import groupby
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from entiflow.operators import contacts
from entiflow.plans import landing
from entiflow.tables import read_table

LANDED = "file_key string, etag string, record_index int, record string"
NOTICES = "file_key string, etag string, arrived_at timestamp, byte_size long, envelope string"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def id_text(value):
    if isinstance(value, float) and value == int(value):
        return str(int(value))
    return value if isinstance(value, str) else json.dumps(value)


def in_order(spark, folder):
    """First arrival, key and parsed content of all landed records, in the order in which they count."""
    arrived = {(r.file_key, r.etag): r.first for r in read_table(spark, folder, "landing_files").groupBy("file_key", "etag")
               .agg(F.min("arrived_at").alias("first")).collect()}
    landed = [(arrived[r.file_key, r.etag], r.file_key, r.etag, r.record_index, json.loads(r.record))
              for r in read_table(spark, folder, "landing_records").collect() if (r.file_key, r.etag) in arrived]
    return sorted(landed, key=lambda r: r[:4])


def expected_periods(landed):
    named = defaultdict(list)
    for at, key, _, _, record in landed:
        if isinstance(record, dict):
            tag = "crm" if "crm" in unquote_plus(key) else "erp"
            own = record.get("id") if record.get("id") not in (None, "") else record.get("customer_id")
            company = record.get("company_id")
            if own not in (None, "") and not isinstance(company, (bool, list, dict)) and company not in (None, ""):
                named[f"{tag}_{id_text(own)}"].append((f"{tag}_{id_text(company)}", at))
    out = []
    for person, own in named.items():
        runs = [list(g) for _, g in groupby(own, key=lambda r: r[0])]
        starts = [run[0][1] for run in runs] + [None]
        out += [(person, i + 1, run[0][0], starts[i], starts[i + 1], len(run)) for i, run in enumerate(runs)]
    return sorted(out, key=repr)


def test_contact_returns_to_an_earlier_company(spark, tmp_path):
    # Made-up records: one person leaves a company and comes back, with records that name none in between.
    companies = [7, "7", None, 7.0, "x", "", True, "x", 7]
    landed = [("crm/a", "e", i, json.dumps({"id": 1, "company_id": c})) for i, c in enumerate(companies)]
    spark.createDataFrame([*landed, ("crm/a", "e", 99, "17"), ("crm/a", "e", 100, '{"company_id": 7}')], LANDED).write.parquet(str(tmp_path / "landing_records.parquet"))
    spark.sql("SELECT 'crm/a' AS file_key, 'e' AS etag, timestamp '2024-07-01' + make_interval(0, 0, 0, id) AS arrived_at, 9L AS byte_size, "
              "'{\"records\": []}' AS envelope FROM range(2)").write.parquet(str(tmp_path / "landing_files.parquet"))
    periods = contacts.contact_periods(landing.tagged_records(spark, str(tmp_path)))
    assert rows(periods, "run_number", "company", "record_count") == [(1, "crm_7", 3), (2, "crm_x", 2), (3, "crm_7", 1)]


def merged_by_hand(entities, pairs, edges, readings):
    """Plain merge of the linked entities: by canonical_id, with edges and readings."""
    group = {c: {c} for c in entities}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for c in group[b]:
                group[c] = group[a]
    place = {c: (-e.version, e.created_at, c) for c, e in entities.items()}
    first = {c: min(group[c], key=place.get) for c in entities}
    after = {}
    for c, e in entities.items():
        bag = json.loads(e.attributes)
        if first[c] == c:
            for other in sorted(group[c] - {c}, key=place.get):
                for key, value in json.loads(entities[other].attributes).items():
                    if value is not None and bag.get(key) is None:
                        bag[key] = value
        alone = len(group[c]) == 1
        after[c] = (bag, e.version + (not alone), e.status if first[c] == c else "merged", None if first[c] == c else first[c])
    own = {e.entity_id: c for c, e in entities.items()}
    moved = {i: entities[first[c]].entity_id for i, c in own.items()}
    kept = []
    for r in edges:
        a, b = moved.get(r.parent_entity_id, r.parent_entity_id), moved.get(r.child_entity_id, r.child_entity_id)
        if a != b or r.parent_entity_id == r.child_entity_id:
            kept.append((r.relationship_id, a, b))
    values = {}
    for r in sorted(readings, key=lambda r: place[own[r.entity_id]] if r.entity_id in own else ()):
        values.setdefault((moved.get(r.entity_id, r.entity_id), r.metric_date, r.metric_type), r.value)
    return after, sorted(kept), values
