"""The landing area: arrival notices of JSON files and the records inside them.

``landing_files`` holds one row per arrival notice of an object key. A notice
can be replayed (same key, same etag) or announce new content under a known
key (new etag). Everything downstream works on *file versions*, one per
distinct (file_key, etag), ordered per key by first arrival.

The file's JSON envelope is kept as text with its ``records`` array written
empty; the array's elements are the ``landing_records`` rows of the version.
Both are parsed with Spark's JSON-to-VARIANT reader, so the envelope needs no
inferred schema and a malformed file never stops the job: it gets a status.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import records as R
from ..session import materialize

VERSION_KEY = ["file_key", "etag"]

# Envelope status values, in the order they are tested.
NOT_JSON, NO_RECORDS, RECORDS_NOT_ARRAY, OK = "not_json", "no_records", "records_not_array", "ok"

# Source systems an envelope may name, with the short spelling some sources use.
KNOWN_SYSTEMS = ("crm-system", "erp-system", "legacy-system")
SYSTEM_ALIASES = {"crm": "crm-system"}


def decoded_key(file_key: Column) -> Column:
    """The object key URL-decoded ('+' is a blank, %XX are UTF-8 bytes); kept as is if malformed."""
    return F.coalesce(F.try_url_decode(file_key), file_key)


def source_tag(file_key: Column) -> Column:
    """'crm' when the decoded key contains the lower-case text 'crm', else 'erp' (case-sensitive)."""
    return F.when(decoded_key(file_key).contains("crm"), F.lit("crm")).otherwise(F.lit("erp"))


def file_versions(landing_files: DataFrame) -> DataFrame:
    """One row per distinct (file_key, etag) with its first notice and version order.

    The aggregation is a partial (map-side) hash aggregate, so replayed notices
    collapse before the shuffle. The per-key window then runs on one row per
    version, which is small next to the record table.
    """
    first = F.min(F.struct("arrived_at", "byte_size", "envelope")).alias("first")
    versions = (landing_files.groupBy(*VERSION_KEY)
                .agg(first, F.count(F.lit(1)).alias("notice_count"))
                .select(*VERSION_KEY,
                        F.col("first.arrived_at").alias("first_arrived_at"),
                        "notice_count",
                        F.col("first.byte_size").alias("byte_size"),
                        F.col("first.envelope").alias("envelope")))
    per_key = Window.partitionBy("file_key")
    seq = F.row_number().over(per_key.orderBy("first_arrived_at", "etag"))
    return (versions.withColumn("version_seq", seq.cast("int"))
            .withColumn("is_latest", F.col("version_seq") == F.max("version_seq").over(per_key)))


def envelope_fields(envelope: Column) -> list[Column]:
    """status, source_system, batch_id and stated_count of an envelope text."""
    return _envelope_columns(R.parse(envelope))


def _envelope_columns(v: Column) -> list[Column]:
    records = R.field(v, "records")
    status = (F.when(~R.is_object(v), F.lit(NOT_JSON))
              .when(records.isNull(), F.lit(NO_RECORDS))
              .when(R.kind(records) != R.ARRAY, F.lit(RECORDS_NOT_ARRAY))
              .otherwise(F.lit(OK)))
    top_system = R.field(v, "sourceSystem")
    meta_system = R.field(v, "metadata.sourceSystem")
    system = (F.when(R.kind(top_system) == R.STRING, R.text(top_system))
              .when(R.kind(meta_system) == R.STRING, R.text(meta_system)))
    batch_id = F.coalesce(R.text(R.field(v, "batchId")), R.text(R.field(v, "metadata.exportId")))
    count = R.field(v, "metadata.recordCount")
    stated = F.when(R.kind(count) == R.NUMBER, F.try_variant_get(count, "$", "double").try_cast("bigint"))
    return [status.alias("status"), system.alias("source_system"),
            batch_id.alias("batch_id"), stated.alias("stated_count")]


def canonical_system(system: Column) -> Column:
    """The envelope's source system as a mapper name; NULL when unknown or missing."""
    s = system
    for short, full in SYSTEM_ALIASES.items():
        s = F.when(system == short, F.lit(full)).otherwise(s)
    return F.when(s.isin(*KNOWN_SYSTEMS), s)


def parsed_versions(landing_files: DataFrame) -> DataFrame:
    """File versions with the envelope parsed and the source tag of the key."""
    return (file_versions(landing_files)
            .select("*", *envelope_fields(F.col("envelope")),
                    source_tag(F.col("file_key")).alias("source_tag"))
            .drop("envelope"))


def parsed_records(landing_records: DataFrame) -> DataFrame:
    """Landing records with the element parsed (``v``), an object flag and typed fields."""
    keyed = landing_records.select("file_key", "etag", "record_index", "record")
    parsed = R.fence(keyed, v=R.parse(F.col("record")))
    return R.with_typed_fields(parsed.withColumn("is_object", R.is_object(F.col("v"))))


#: Largest file that is parsed as one value; the parser refuses those beyond 128 MB.
WHOLE_BYTES = 96 << 20


def version_name(file_key: Column, etag: Column) -> Column:
    """Name of the folder that holds the content of one file version."""
    return F.sha2(F.concat_ws("\n", file_key, etag), 256)


def landed_content(spark: SparkSession, folder: str) -> DataFrame:
    """``version``, ``path``, the envelope's fields and ``records`` (a list of values) of all JSON files below ``folder``.

    Each file version lies in a folder ``version=<version_name>``. Files of any size are read:
    from a large one only the fields that are needed, each record as a value of its own. An
    empty file has no row.
    """
    path = F.col("_metadata.file_path")
    found = [F.regexp_extract(path, "version=([0-9a-f]+)/[^/]*$", 1).alias("version"), path.alias("path")]
    reader = (lambda: spark.read.option("multiLine", True).option("recursiveFileLookup", True).option("columnNameOfCorruptRecord", "bad"))
    whole = (reader().option("singleVariantColumn", "v").schema("v variant, bad string").json(folder)
             .filter(F.col("_metadata.file_size") <= WHOLE_BYTES)
             .select(*found, *_envelope_columns(F.col("v")), F.try_variant_get("v", "$.records", "array<variant>").alias("records")))
    fields = ("sourceSystem", "metadata", "batchId")
    large = (reader().schema(", ".join(["records array<variant>", *(f"{f} variant" for f in fields), "bad string"])).json(folder)
             .filter(F.col("_metadata.file_size") > WHOLE_BYTES))
    rest = R.parse(F.to_json(F.struct(*fields)))
    status = F.when(F.col("records").isNotNull(), OK).when(F.col("bad").isNotNull(), NOT_JSON).otherwise(NO_RECORDS)
    return whole.unionByName(large.select(*found, status.alias("status"), *_envelope_columns(rest)[1:], "records"))


def records_of_files(files: DataFrame) -> DataFrame:
    """One row for each element of ``records``, with its place and the file's other columns, typed like landed records."""
    placed = files.select(*[c for c in files.columns if c != "records"], F.posexplode("records").alias("record_index", "v"))
    parsed = R.fence(placed, record=F.to_json("v"), is_object=R.is_object(F.col("v")))
    return R.with_typed_fields(parsed)


def records_of_versions(landing_records: DataFrame, versions: DataFrame) -> DataFrame:
    """Parsed records joined with the facts of their file version.

    ``versions`` has one row per file, far fewer than records: the optimizer
    broadcasts it while its estimated size stays under the broadcast
    threshold, and shuffles both sides on (file_key, etag) beyond that,
    where adaptive execution splits a skewed large file.
    """
    return parsed_records(landing_records).join(versions, VERSION_KEY, "inner")


def landing_file_versions(landing_files: DataFrame) -> DataFrame:
    return file_versions(landing_files).select(
        "file_key", "etag", "first_arrived_at", "notice_count", "version_seq", "is_latest",
        "byte_size")


def envelope_parse(landing_files: DataFrame, landing_records: DataFrame) -> DataFrame:
    """Status and header fields of each file version, with its landed record count."""
    counts = (landing_records.groupBy(*VERSION_KEY)
              .agg(F.count(F.lit(1)).alias("record_count")))
    return (file_versions(landing_files)
            .select(*VERSION_KEY, *envelope_fields(F.col("envelope")))
            .join(counts, VERSION_KEY, "left")
            .select(*VERSION_KEY, "status", "source_system", "batch_id", "stated_count",
                    F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")))


def record_field_profile(landing_files: DataFrame, landing_records: DataFrame) -> DataFrame:
    """The fields that each source system sends: how often, with which JSON types, and since when.

    A change of format shows as a field whose types mix, or that appears or ends at some
    time. Objects are opened level by level, as deep as they go; arrays are not entered.
    A level's fields are counted as they are opened, and only nested objects are written.
    """
    spark = landing_records.sparkSession
    system = F.coalesce(envelope_fields(F.col("envelope"))[1], F.lit("unknown"))
    versions = file_versions(landing_files).select(
        *VERSION_KEY, F.col("first_arrived_at").alias("seen"),
        F.when(system.isin("crm", "erp"), F.concat(system, F.lit("-system"))).otherwise(system).alias("source_system"))
    records = (landing_records.select(*VERSION_KEY, R.parse(F.col("record")).alias("object"))
               .filter(R.is_object(F.col("object"))).join(versions, VERSION_KEY))
    totals = records.groupBy("source_system").agg(F.count(F.lit(1)).alias("total"))

    kinds = (R.NULL, R.STRING, R.NUMBER, R.BOOLEAN, R.OBJECT, R.ARRAY)
    objects = records.select("source_system", "seen", F.array().cast("array<string>").alias("parent"), "object")
    levels = []
    while not levels or not objects.isEmpty():
        fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("object").outer())).select(
            "source_system", "seen", F.array_append("parent", F.col("key")).alias("field_path"), "value",
            R.kind(F.col("value")).alias("kind"))
        levels.append(fields.groupBy("source_system", "field_path").agg(
            F.count(F.lit(1)).alias("record_count"), *[F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in kinds],
            F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))
        objects = materialize(fields.filter(F.col("kind") == R.OBJECT).select(
            "source_system", "seen", F.col("field_path").alias("parent"), F.col("value").alias("object")), "objects")
    return reduce(DataFrame.unionByName, levels).join(totals, "source_system").select(
        "source_system", "field_path", "record_count", *[f"{k}_count" for k in kinds],
        (F.col("record_count") / F.col("total")).alias("presence"), "first_seen", "last_seen")


def source_from_path(landing_files: DataFrame) -> DataFrame:
    """Each distinct object key with its decoded form and source tag."""
    keys = landing_files.select("file_key").distinct()
    return keys.select("file_key", decoded_key(F.col("file_key")).alias("decoded_key"),
                       source_tag(F.col("file_key")).alias("source_tag"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LANDING_FILE_VERSIONS_SQL = """
WITH v AS (
    SELECT file_key, etag, min(arrived_at) AS first_arrived_at, count(*) AS notice_count,
           arg_min(byte_size, arrived_at) AS byte_size
    FROM landing_files GROUP BY file_key, etag),
s AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY file_key ORDER BY first_arrived_at, etag) AS INTEGER) AS version_seq
    FROM v)
SELECT file_key, etag, first_arrived_at, notice_count, version_seq,
       version_seq = max(version_seq) OVER (PARTITION BY file_key) AS is_latest, byte_size
FROM s
"""

ENVELOPE_PARSE_SQL = """
WITH v AS (
    SELECT file_key, etag, arg_min(envelope, arrived_at) AS envelope
    FROM landing_files GROUP BY file_key, etag),
j AS (SELECT file_key, etag, CASE WHEN json_valid(envelope) AND json_type(envelope) = 'OBJECT'
                                  THEN envelope END AS env FROM v),
c AS (SELECT file_key, etag, count(*) AS n FROM landing_records GROUP BY file_key, etag)
SELECT j.file_key, j.etag,
       CASE WHEN env IS NULL THEN 'not_json'
            WHEN json_type(env, '$.records') IS NULL THEN 'no_records'
            WHEN json_type(env, '$.records') <> 'ARRAY' THEN 'records_not_array'
            ELSE 'ok' END AS status,
       CASE WHEN json_type(env, '$.sourceSystem') = 'VARCHAR' THEN json_extract_string(env, '$.sourceSystem')
            WHEN json_type(env, '$.metadata.sourceSystem') = 'VARCHAR'
            THEN json_extract_string(env, '$.metadata.sourceSystem') END AS source_system,
       coalesce(json_extract_string(env, '$.batchId'), json_extract_string(env, '$.metadata.exportId')) AS batch_id,
       CASE WHEN json_type(env, '$.metadata.recordCount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(trunc(CAST(json_extract(env, '$.metadata.recordCount') AS DOUBLE)) AS BIGINT) END AS stated_count,
       coalesce(c.n, 0) AS record_count
FROM j LEFT JOIN c ON j.file_key = c.file_key AND j.etag = c.etag
"""

SOURCE_FROM_PATH_SQL = """
SELECT file_key, url_decode(replace(file_key, '+', ' ')) AS decoded_key,
       CASE WHEN contains(url_decode(replace(file_key, '+', ' ')), 'crm') THEN 'crm' ELSE 'erp' END AS source_tag
FROM (SELECT DISTINCT file_key FROM landing_files) k
"""
