"""Landing-area and record-mapping reports: each reads its tables from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mapping
from ..sources import landing
from ..tables import read_table


def _files(spark, data_dir):
    return read_table(spark, data_dir, "landing_files")


def _records(spark, data_dir):
    return read_table(spark, data_dir, "landing_records")


def ingest_as_of(landing_files: DataFrame, as_of=None) -> Column:
    """The job's reference time: ``as_of`` when given, else the latest arrival notice."""
    if as_of is not None:
        return F.lit(str(as_of)).cast("timestamp")
    return landing_files.select(F.max("arrived_at")).scalar()


def tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records of every file version with the version's envelope facts and key tag."""
    versions = landing.parsed_versions(_files(spark, data_dir)).withColumn(
        "system", landing.canonical_system(F.col("source_system")))
    return landing.records_of_versions(_records(spark, data_dir), versions)


def landing_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_file_versions(_files(spark, data_dir))


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.envelope_parse(_files(spark, data_dir), _records(spark, data_dir))


def source_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.source_from_path(_files(spark, data_dir))


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.record_validation(landing.parsed_records(_records(spark, data_dir)))


def field_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.field_fallback(landing.parsed_records(_records(spark, data_dir)))


def entity_type_2tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.entity_type_2tier_report(landing.parsed_records(_records(spark, data_dir)))


def entity_type_3tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.entity_type_3tier_report(landing.parsed_records(_records(spark, data_dir)))


def data_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.data_quality_report(landing.parsed_records(_records(spark, data_dir)))


def attribute_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.attribute_passthrough(landing.parsed_records(_records(spark, data_dir)))


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.record_field_profile(_files(spark, data_dir), _records(spark, data_dir))


def map_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.map_simple(tagged_records(spark, data_dir))


def map_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.map_canonical(tagged_records(spark, data_dir))


def stamp_metadata(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = ingest_as_of(_files(spark, data_dir), as_of)
    return mapping.stamp_metadata(tagged_records(spark, data_dir), t)


def export_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = landing.file_versions(_files(spark, data_dir))
    records = landing.parsed_records(_records(spark, data_dir))
    return mapping.export_control_totals(versions, records)
