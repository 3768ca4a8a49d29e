"""Record validation and source-to-canonical mapping, as DataFrame expressions.

Every rule here is a column expression over the record's VARIANT ``v`` (see
``entiflow.functions.records``): no Python runs per record, and one
projection computes all mapped fields of a record in a single pass.

Two mappers exist. The *simple* mapper is what arrival ingestion applies: it
tags the record by the object key of its file and maps name, revenue and staff
with the or-rule. The *canonical* mapper validates first, then maps by the
source system the envelope names, reading the nested ERP fields, and assigns a
three-tier size class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonsql as J
from ..functions import records as R

RECORD_KEY = ["file_key", "etag", "record_index"]

NAME_FIELDS = ("name", "company_name", "business_name", "businessName")
NUMERIC_FIELDS = ("revenue", "annual_revenue", "employees", "employee_count")

# Alternative source fields of each canonical field, in or-rule order, per mapper.
SIMPLE_FIELDS = {
    "name": ("company_name", "business_name", "name"),
    "revenue": ("annual_revenue", "revenue"),
    "employees": ("employee_count", "employees"),
    "industry": ("industry_code", "industry"),
}
ERP_FIELDS = {
    "name": ("businessName", "company_name", "name"),
    "revenue": ("financials.annualRevenue", "revenue"),
    "employees": ("hrData.employeeCount", "employees"),
    "industry": ("sector", "industry"),
}
LEGACY_FIELDS = {"name": ("name",), "revenue": ("revenue",), "employees": ("employees",),
                 "industry": ("industry",)}

# Keys the mappers read; everything else is passed through untouched.
MAPPED_KEYS = ("id", "customer_id", "name", "company_name", "business_name", "businessName",
               "revenue", "annual_revenue", "financials", "employees", "employee_count", "hrData",
               "industry", "industry_code", "sector")

# Canonical id prefix and size rule per source system.
PREFIX = {"crm-system": "crm", "erp-system": "erp", "legacy-system": "legacy"}
TRANSFORMATION_VERSION = "1.0.0"


def _or(fields) -> Column:
    return R.first_truthy([R.f(p) for p in fields])


def _or_name(fields) -> Column:
    return R.first_truthy_name([R.f(p) for p in fields], list(fields))


def _text(t: Column) -> Column:
    return t.getField("text")


def _num(t: Column) -> Column:
    return t.getField("num")


def _count(t: Column) -> Column:
    """BIGINT of a number or numeric text, fraction cut off; NULL otherwise."""
    return t.getField("num").try_cast("bigint")


def canonical_id(prefix: Column) -> Column:
    """``<prefix>_<record id>``; NULL when the record has no id."""
    return F.concat(prefix, F.lit("_"), R.id_text(R.record_id()))


# ---------------------------------------------------------------- validation

def validation_error() -> Column:
    """Message of the first rule the record breaks; NULL for a valid record."""
    rid = R.record_id()
    checks = [(~F.col("is_object"), "Record must be an object"),
              (R.missing(rid) | (R.is_kind(rid, R.STRING) & (_text(rid) == "")), "id is required"),
              (~R.is_kind(rid, R.STRING, R.NUMBER), "id must be a string or number")]
    for name in NAME_FIELDS:
        t = R.f(name)
        good = R.is_kind(t, R.STRING) & F.coalesce(F.char_length(_text(t)).between(1, 255), F.lit(False))
        checks.append((R.present(t) & ~good, f"{name} must be 1-255 characters"))
    for name in NUMERIC_FIELDS:
        t = R.f(name)
        checks.append((R.present(t) & ~F.coalesce(_num(t) >= 0, F.lit(False)),
                       f"{name} must be a non-negative number"))
    has_name = F.lit(False)
    for name in NAME_FIELDS:
        t = R.f(name)
        has_name = has_name | (R.is_kind(t, R.STRING) & F.coalesce(_text(t) != "", F.lit(False)))
    checks.append((~has_name, "No name field found"))
    expr = None
    for cond, msg in checks:
        expr = F.when(cond, F.lit(msg)) if expr is None else expr.when(cond, F.lit(msg))
    return expr


def record_validation(records: DataFrame) -> DataFrame:
    """``records``: parsed landing records. One row per record with its first error."""
    err = validation_error()
    return records.select(*RECORD_KEY, err.isNull().alias("is_valid"), err.alias("error"))


# ---------------------------------------------------------------- size classes

def entity_type_2tier() -> Column:
    r = _num(R.first_truthy([R.f("annual_revenue"), R.f("revenue"), R.typed_literal(0)]))
    return F.when(F.coalesce(r > 1_000_000, F.lit(False)), F.lit("medium_business")) \
        .otherwise(F.lit("small_business"))


def entity_type_3tier() -> Column:
    zero = R.typed_literal(0)
    r = _num(R.first_truthy([R.f("annual_revenue"), R.f("revenue"), R.f("financials.annualRevenue"), zero]))
    e = _num(R.first_truthy([R.f("employee_count"), R.f("employees"), R.f("hrData.employeeCount"), zero]))
    large = F.coalesce(r > 10_000_000, F.lit(False)) | F.coalesce(e > 1000, F.lit(False))
    medium = F.coalesce(r > 1_000_000, F.lit(False)) | F.coalesce(e > 100, F.lit(False))
    return (F.when(large, F.lit("large_enterprise"))
            .when(medium, F.lit("medium_business"))
            .otherwise(F.lit("small_business")))


def data_quality() -> Column:
    """0-100: +50 for an id, +50 for any name field, -25 per negative revenue or staff."""
    score = F.when(R.present_not_null(R.f("id")), 50).otherwise(0)
    any_name = F.lit(False)
    for name in NAME_FIELDS:
        any_name = any_name | R.present_not_null(R.f(name))
    score = score + F.when(any_name, 50).otherwise(0)
    for fields in (("annual_revenue", "revenue"), ("employee_count", "employees")):
        t = _or(fields)
        negative = t.getField("truthy") & F.coalesce(_num(t) < 0, F.lit(False))
        score = score - F.when(negative, 25).otherwise(0)
    return F.greatest(score, F.lit(0)).cast("int")


# ---------------------------------------------------------------- per-record views

def objects(records: DataFrame) -> DataFrame:
    return records.filter(F.col("is_object"))


def entity_type_2tier_report(records: DataFrame) -> DataFrame:
    return objects(records).select(*RECORD_KEY, entity_type_2tier().alias("entity_type"))


def entity_type_3tier_report(records: DataFrame) -> DataFrame:
    return objects(records).select(*RECORD_KEY, entity_type_3tier().alias("entity_type"))


def data_quality_report(records: DataFrame) -> DataFrame:
    return objects(records).select(*RECORD_KEY, data_quality().alias("data_quality"))


def field_fallback(records: DataFrame) -> DataFrame:
    """Value and source field the or-rule picks for name, revenue, employees, industry."""
    cols = []
    for target, fields in SIMPLE_FIELDS.items():
        cols += [_text(_or(fields)).alias(target), _or_name(fields).alias(f"chosen_{target}")]
    return objects(records).select(*RECORD_KEY, *cols)


def unmapped_fields() -> Column:
    """The record's keys that no mapper reads, with their values."""
    mapped = F.array(*[F.lit(k) for k in MAPPED_KEYS])
    return F.map_filter(F.try_variant_get(F.col("v"), "$", "map<string,variant>"), lambda k, _: ~F.array_contains(mapped, k))


def attribute_passthrough(records: DataFrame) -> DataFrame:
    """The keys no mapper reads, as a JSON object, and their sorted names."""
    return (objects(records)
            .select(*RECORD_KEY, unmapped_fields().alias("bag"))
            .select(*RECORD_KEY, F.to_json("bag").alias("extra"),
                    F.array_sort(F.map_keys("bag")).alias("extra_keys")))


SIMPLE_COLUMNS = ["file_key", "etag", "record_index", "canonical_id", "source_system", "name",
                  "revenue", "employees", "entity_type", "status"]


def simple_fields() -> list[Column]:
    """Mapped columns of a record in a file with a ``source_tag``."""
    tag = F.col("source_tag")
    return [
        canonical_id(tag).alias("canonical_id"),
        F.concat(tag, F.lit("-system")).alias("source_system"),
        _text(_or(SIMPLE_FIELDS["name"])).alias("name"),
        _num(_or(SIMPLE_FIELDS["revenue"])).alias("revenue"),
        _count(_or(SIMPLE_FIELDS["employees"])).alias("employees"),
        entity_type_2tier().alias("entity_type"),
        F.lit("active").alias("status"),
    ]


def simple_rows(records: DataFrame) -> DataFrame:
    """Simple canonical form of each object record, with arrival order and record text.

    ``records`` carries the file version's ``source_tag`` and ``first_arrived_at``.
    """
    return objects(records).select(*RECORD_KEY, *simple_fields(), "first_arrived_at", "record")


def _with_reason(mapped: DataFrame, reason: Column) -> DataFrame:
    """Adds the ``reason`` for setting a record aside; only such records keep their text."""
    named = mapped.withColumn("reason", reason)
    return named.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))


def checked_simple_rows(records: DataFrame) -> DataFrame:
    """Simple canonical form of every record of a well-formed file, with the ``reason`` if it can't be used."""
    rows = records.filter(F.col("status") == "ok").select(
        *RECORD_KEY, *simple_fields(), "first_arrived_at", "record", "is_object")
    return _with_reason(rows, F.when(~F.col("is_object"), "Record must be an object")
                        .when(F.col("canonical_id").isNull(), "id is required")).drop("is_object")


def map_simple(records: DataFrame) -> DataFrame:
    """Simple canonical form of each object record, as arrival ingestion maps it."""
    return simple_rows(records).select(*SIMPLE_COLUMNS)


def _by_system(system: Column, per_system: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for s, c in per_system.items():
        expr = F.when(system == s, c) if expr is None else expr.when(system == s, c)
    return expr if default is None else expr.otherwise(default)


def with_error(records: DataFrame) -> DataFrame:
    """Records with their validation ``error`` computed once (see ``records.fence``)."""
    return R.fence(records, error=validation_error())


def valid_known(records: DataFrame) -> DataFrame:
    """Valid records of 'ok' file versions whose envelope names a known system."""
    return (with_error(records)
            .filter((F.col("status") == "ok") & F.col("system").isNotNull() & F.col("error").isNull()))


def canonical_fields(system: Column) -> list[Column]:
    """Mapped columns of a valid record whose envelope names ``system``."""
    layouts = {"crm-system": SIMPLE_FIELDS, "erp-system": ERP_FIELDS, "legacy-system": LEGACY_FIELDS}
    out = [F.concat(_by_system(system, {s: F.lit(p) for s, p in PREFIX.items()}), F.lit("_"),
                    R.id_text(R.record_id())).alias("canonical_id"),
           system.alias("source_system"),
           F.when(system == "legacy-system", F.lit("business_entity"))
           .otherwise(entity_type_3tier()).alias("entity_type")]
    converters = {"name": _text, "revenue": _num, "employees": _count, "industry": _text}
    for target, conv in converters.items():
        out.append(_by_system(system, {s: conv(_or(layout[target])) for s, layout in layouts.items()})
                   .alias(target))
    return out


CANONICAL_COLUMNS = ["file_key", "etag", "record_index", "canonical_id", "source_system",
                     "entity_type", "name", "revenue", "employees", "industry"]


def canonical_rows(records: DataFrame, *more: Column) -> DataFrame:
    """Mapped valid records with metadata fields, arrival order and record text, and ``more`` columns of the records.

    ``records`` carries the envelope's ``status`` and ``system`` (canonical
    spelling, NULL when unknown) and the version's ``first_arrived_at``.
    """
    return valid_known(records).select(*_canonical_columns(), *more)


def _canonical_columns() -> list[str | Column]:
    return [*RECORD_KEY, *canonical_fields(F.col("system")), R.id_text(R.record_id()).alias("source_id"),
            data_quality().alias("data_quality"), "first_arrived_at", "record"]


def checked_canonical_rows(records: DataFrame) -> DataFrame:
    """Every record of a well-formed file mapped for its system, with the ``reason`` if it can't be used."""
    rows = with_error(records).filter(F.col("status") == "ok").select(*_canonical_columns(), "error", "system")
    return _with_reason(rows, F.coalesce("error", F.when(F.col("system").isNull(), "unknown source system"))).drop("error", "system")


def map_canonical(records: DataFrame) -> DataFrame:
    """Valid records of well-formed files from known systems, mapped per system."""
    return canonical_rows(records).select(*CANONICAL_COLUMNS)


def stamp_metadata(records: DataFrame, as_of: Column) -> DataFrame:
    """Metadata block of each mapped record: source id, extraction time, score, version."""
    return canonical_rows(records).select(
        *RECORD_KEY, "source_id", as_of.cast("timestamp").alias("extraction_date"),
        "data_quality", F.lit(TRANSFORMATION_VERSION).alias("transformation_version"))


# ---------------------------------------------------------------- control totals

CONTROL_CHECKS = (
    ("record_count", "metadata.recordCount", "records"),
    ("total_customers", "summary.totalCustomers", "records"),
    ("total_lifetime_value", "summary.totalLifetimeValue", "lifetime_value"),
    ("average_revenue", "summary.averageRevenue", "annual_revenue"),
)
TOLERANCE = 0.005


def export_control_totals(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Stated export figures against the figures of the landed records.

    ``versions`` has one row per file version with its ``envelope``; the record
    figures are one partial aggregate over the record table.
    """
    figures = (objects(records).groupBy("file_key", "etag").agg(
        F.count(F.lit(1)).cast("double").alias("records"),
        F.sum(_num(R.f("lifetime_value"))).alias("lifetime_value"),
        F.avg(_num(R.f("annual_revenue"))).alias("annual_revenue")))
    env = R.parse(F.col("envelope"))
    with_summary = (versions.select("file_key", "etag", env.alias("env"))
                    .filter(R.kind(R.field(F.col("env"), "summary")) == R.OBJECT))
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"),
                                _num(R.typed(R.field(F.col("env"), path))).alias("stated"),
                                F.lit(figure).alias("figure"))
                       for name, path, figure in CONTROL_CHECKS])
    rows = (with_summary.select("file_key", "etag", F.inline(checks))
            .join(figures, ["file_key", "etag"], "left"))
    computed = (F.when(F.col("figure") == "records", F.coalesce("records", F.lit(0.0)))
                .when(F.col("figure") == "lifetime_value", F.col("lifetime_value"))
                .otherwise(F.col("annual_revenue")))
    return (rows.select("file_key", "etag", "check_name", "stated", computed.alias("computed"))
            .withColumn("ok", F.coalesce(F.abs(F.col("stated") - F.col("computed")) <= TOLERANCE,
                                         F.lit(False))))


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The same rules in plain SQL over the landing tables, built from the
# fragments of ``entiflow.functions.jsonsql``; tests compare them with the
# Spark plans above.

_OBJ_RECORDS = f"""object_records AS (
    SELECT file_key, etag, record_index, record AS raw,
           CASE WHEN {J.OBJECT_ROWS} THEN record END AS record
    FROM landing_records)"""


def _validation_sql() -> str:
    rid_kind = J.record_id_kind()
    checks = [("record IS NULL", "Record must be an object"),
              (f"{rid_kind} IS NULL OR {rid_kind} = 'null' OR ({rid_kind} = 'string' AND {J.record_id_text()} = '')",
               "id is required"),
              (f"{rid_kind} NOT IN ('string', 'number')", "id must be a string or number")]
    for f in NAME_FIELDS:
        checks.append((f"{J.present(f)} AND NOT coalesce({J.kind(f)} = 'string' AND "
                       f"length({J.text(f)}) BETWEEN 1 AND 255, false)", f"{f} must be 1-255 characters"))
    for f in NUMERIC_FIELDS:
        checks.append((f"{J.present(f)} AND NOT coalesce({J.num(f)} >= 0, false)",
                       f"{f} must be a non-negative number"))
    has_name = " OR ".join(f"coalesce({J.kind(f)} = 'string' AND {J.text(f)} <> '', false)" for f in NAME_FIELDS)
    checks.append((f"NOT ({has_name})", "No name field found"))
    return "(CASE " + " ".join(f"WHEN {c} THEN '{m}'" for c, m in checks) + " END)"


VALIDATED_RECORDS_SQL = f"""
WITH {_OBJ_RECORDS}
SELECT file_key, etag, record_index, raw AS record, {_validation_sql()} AS error FROM object_records
"""

RECORD_VALIDATION_SQL = f"""
WITH {_OBJ_RECORDS},
checked AS (SELECT file_key, etag, record_index, {_validation_sql()} AS error FROM object_records)
SELECT file_key, etag, record_index, error IS NULL AS is_valid, error FROM checked
"""

_ZERO = "0"
_TWO_TIER = (f"(CASE WHEN coalesce({J.or_chain(['annual_revenue', 'revenue'], J.num, _ZERO)} > 1000000, false) "
             f"THEN 'medium_business' ELSE 'small_business' END)")
_R3 = J.or_chain(["annual_revenue", "revenue", "financials.annualRevenue"], J.num, _ZERO)
_E3 = J.or_chain(["employee_count", "employees", "hrData.employeeCount"], J.num, _ZERO)
_THREE_TIER = (f"(CASE WHEN coalesce({_R3} > 10000000, false) OR coalesce({_E3} > 1000, false) "
               f"THEN 'large_enterprise' WHEN coalesce({_R3} > 1000000, false) OR coalesce({_E3} > 100, false) "
               f"THEN 'medium_business' ELSE 'small_business' END)")


def _quality_sql() -> str:
    any_name = " OR ".join(J.present_not_null(f) for f in NAME_FIELDS)
    parts = [f"(CASE WHEN {J.present_not_null('id')} THEN 50 ELSE 0 END)",
             f"(CASE WHEN {any_name} THEN 50 ELSE 0 END)"]
    for fields in (["annual_revenue", "revenue"], ["employee_count", "employees"]):
        truthy = J.or_chain(fields, J.truthy)
        value = J.or_chain(fields, J.num)
        parts.append(f"(CASE WHEN {truthy} AND coalesce({value} < 0, false) THEN 25 ELSE 0 END)")
    return f"CAST(greatest({parts[0]} + {parts[1]} - {parts[2]} - {parts[3]}, 0) AS INTEGER)"


ENTITY_TYPE_2TIER_SQL = f"""
WITH {_OBJ_RECORDS}
SELECT file_key, etag, record_index, {_TWO_TIER} AS entity_type FROM object_records WHERE record IS NOT NULL
"""

ENTITY_TYPE_3TIER_SQL = f"""
WITH {_OBJ_RECORDS}
SELECT file_key, etag, record_index, {_THREE_TIER} AS entity_type FROM object_records WHERE record IS NOT NULL
"""

DATA_QUALITY_SCORE_SQL = f"""
WITH {_OBJ_RECORDS}
SELECT file_key, etag, record_index, {_quality_sql()} AS data_quality
FROM object_records WHERE record IS NOT NULL
"""


def _fallback_sql() -> str:
    cols = []
    for target, fields in SIMPLE_FIELDS.items():
        cols.append(f"{J.or_chain(list(fields), J.text)} AS {target}")
        cols.append(f"{J.chosen_name(list(fields))} AS chosen_{target}")
    return ", ".join(cols)


FIELD_FALLBACK_SQL = f"""
WITH {_OBJ_RECORDS}
SELECT file_key, etag, record_index, {_fallback_sql()} FROM object_records WHERE record IS NOT NULL
"""

_COUNT = "CAST(trunc({}) AS BIGINT)"

_SIMPLE_ROWS_SQL = f"""
WITH {_OBJ_RECORDS},
versions AS (SELECT DISTINCT file_key, etag FROM landing_files),
tagged AS (SELECT o.*, {J.source_tag('o.file_key')} AS tag
           FROM object_records o JOIN versions v ON o.file_key = v.file_key AND o.etag = v.etag
           WHERE o.record IS NOT NULL)
SELECT file_key, etag, record_index,
       tag || '_' || {J.record_id_text()} AS canonical_id,
       tag || '-system' AS source_system,
       {J.or_chain(list(SIMPLE_FIELDS['name']), J.text)} AS name,
       {J.or_chain(list(SIMPLE_FIELDS['revenue']), J.num)} AS revenue,
       {_COUNT.format(J.or_chain(list(SIMPLE_FIELDS['employees']), J.num))} AS employees,
       {_TWO_TIER} AS entity_type,
       'active' AS status,
       raw AS record
FROM tagged
"""


def _canonical_sql() -> str:
    layouts = {"crm-system": SIMPLE_FIELDS, "erp-system": ERP_FIELDS, "legacy-system": LEGACY_FIELDS}

    def per_system(fn):
        return "(CASE " + " ".join(f"WHEN system = '{s}' THEN {fn(layout)}" for s, layout in layouts.items()) + " END)"

    return f"""
WITH {_OBJ_RECORDS},
versions AS (
    SELECT file_key, etag, arg_min(envelope, arrived_at) AS envelope FROM landing_files GROUP BY file_key, etag),
envelopes AS (
    SELECT file_key, etag,
           CASE WHEN json_valid(envelope) THEN
                CASE WHEN json_type(envelope) = 'OBJECT' AND json_type(envelope, '$.records') = 'ARRAY'
                     THEN 'ok' END END AS status,
           CASE WHEN json_valid(envelope) THEN
                CASE WHEN json_type(envelope, '$.sourceSystem') = 'VARCHAR' THEN json_extract_string(envelope, '$.sourceSystem')
                     WHEN json_type(envelope, '$.metadata.sourceSystem') = 'VARCHAR'
                     THEN json_extract_string(envelope, '$.metadata.sourceSystem') END END AS written
    FROM versions),
systems AS (
    SELECT file_key, etag, status,
           CASE WHEN written = 'crm' THEN 'crm-system'
                WHEN written IN ('crm-system', 'erp-system', 'legacy-system') THEN written END AS system
    FROM envelopes),
checked AS (
    SELECT o.*, s.system, {_validation_sql()} AS error
    FROM object_records o JOIN systems s ON o.file_key = s.file_key AND o.etag = s.etag
    WHERE s.status = 'ok' AND s.system IS NOT NULL)
SELECT file_key, etag, record_index,
       (CASE system WHEN 'crm-system' THEN 'crm' WHEN 'erp-system' THEN 'erp' ELSE 'legacy' END)
           || '_' || {J.record_id_text()} AS canonical_id,
       system AS source_system,
       CASE WHEN system = 'legacy-system' THEN 'business_entity' ELSE {_THREE_TIER} END AS entity_type,
       {per_system(lambda L: J.or_chain(list(L['name']), J.text))} AS name,
       {per_system(lambda L: J.or_chain(list(L['revenue']), J.num))} AS revenue,
       {_COUNT.format(per_system(lambda L: J.or_chain(list(L['employees']), J.num)))} AS employees,
       {per_system(lambda L: J.or_chain(list(L['industry']), J.text))} AS industry,
       {J.record_id_text()} AS source_id,
       {_quality_sql()} AS data_quality
FROM checked WHERE error IS NULL
"""


_CANONICAL = _canonical_sql()

MAP_CANONICAL_SQL = (f"SELECT {', '.join(CANONICAL_COLUMNS)} FROM ({_CANONICAL}) canonical")

STAMP_METADATA_SQL = (
    "SELECT file_key, etag, record_index, source_id, "
    "(SELECT max(arrived_at) FROM landing_files)::TIMESTAMP AS extraction_date, data_quality, "
    f"'{TRANSFORMATION_VERSION}' AS transformation_version FROM ({_CANONICAL}) canonical")

MAP_SIMPLE_SQL = f"SELECT {', '.join(SIMPLE_COLUMNS)} FROM ({_SIMPLE_ROWS_SQL}) simple_rows"
SIMPLE_ROWS_SQL = _SIMPLE_ROWS_SQL


def _control_sql() -> str:
    figures = {"records": "f.records", "lifetime_value": "f.lifetime_value", "annual_revenue": "f.annual_revenue"}
    parts = []
    for name, path, figure in CONTROL_CHECKS:
        computed = f"coalesce({figures[figure]}, 0.0)" if figure == "records" else figures[figure]
        parts.append(f"SELECT s.file_key, s.etag, '{name}' AS check_name, {J.num(path, 'envelope')} AS stated, "
                     f"{computed} AS computed FROM s LEFT JOIN f ON s.file_key = f.file_key AND s.etag = f.etag")
    return "\nUNION ALL\n".join(parts)


EXPORT_CONTROL_TOTALS_SQL = f"""
WITH {_OBJ_RECORDS},
v AS (SELECT file_key, etag, arg_min(envelope, arrived_at) AS envelope FROM landing_files GROUP BY file_key, etag),
s AS (SELECT * FROM v WHERE CASE WHEN json_valid(envelope) THEN json_type(envelope, '$.summary') = 'OBJECT'
                            ELSE false END),
f AS (SELECT file_key, etag, CAST(count(*) AS DOUBLE) AS records,
             sum({J.num("lifetime_value")}) AS lifetime_value, avg({J.num("annual_revenue")}) AS annual_revenue
      FROM object_records WHERE record IS NOT NULL GROUP BY file_key, etag),
c AS ({_control_sql()})
SELECT *, coalesce(abs(stated - computed) <= {TOLERANCE}, false) AS ok FROM c
"""
