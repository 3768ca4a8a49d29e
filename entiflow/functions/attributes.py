"""Typed access to the JSON attribute bag of an entity.

``entities.attributes`` is JSON object text. It is parsed once per query with
``from_json`` into a struct of the hot keys, each read as text: JSON strings
come back as written, numbers as their JSON text, JSON null as null. Typed
views (numbers, whole numbers) are derived from that text with JVM-side
expressions, so the whole projection stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Keys an attribute bag may hold; queries may only address these by name.
ATTRIBUTE_KEYS = (
    "name", "revenue", "annual_revenue", "employees", "industry", "industry_code",
    "sector", "region", "lifetime_value", "customer_count", "email",
    "acquisitions", "subsidiaries", "notes",
)

NUMERIC_KEYS = ("revenue", "annual_revenue", "lifetime_value")
WHOLE_KEYS = ("employees", "customer_count")

ATTRIBUTES_SCHEMA = StructType([StructField(k, StringType()) for k in ATTRIBUTE_KEYS])

# A decimal number written as text, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_attributes(col: str | Column = "attributes", *more: str) -> Column:
    """Struct of the hot keys of a JSON attribute bag, and of ``more`` keys, every value as text."""
    c = F.col(col) if isinstance(col, str) else col
    others = [StructField(k, StringType()) for k in dict.fromkeys(more) if k not in ATTRIBUTE_KEYS]
    return F.from_json(c, StructType([*ATTRIBUTES_SCHEMA, *others]))


def check_key(key: str) -> str:
    """Refuse attribute names outside the known key set (no text reaches SQL)."""
    if key not in ATTRIBUTE_KEYS:
        raise ValueError(f"unknown attribute key: {key!r}")
    return key


def attr(key: str, parsed: str = "a") -> Column:
    """Text of one attribute of a parsed bag column named ``parsed``."""
    return F.col(parsed).getField(check_key(key))


def as_number(text: Column) -> Column:
    """DOUBLE of a JSON number or numeric text (blanks trimmed); else null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def as_whole(text: Column) -> Column:
    """BIGINT of a number without a fractional part; else null."""
    d = as_number(text)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def as_int(text: Column) -> Column:
    """INT of a whole number that fits; else null."""
    return as_whole(text).try_cast("int")


def key_exists(key: str, col: str | Column = "attributes") -> Column:
    """True when the JSON object has ``key`` at top level, whatever its value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.array_contains(F.json_object_keys(c), key), F.lit(False))


def industry_fallback(parsed: str = "a", with_sector: bool = True) -> Column:
    """First non-null of industry, industry_code (, sector), else 'unknown'."""
    parts = [attr("industry", parsed), attr("industry_code", parsed)]
    if with_sector:
        parts.append(attr("sector", parsed))
    return F.coalesce(*parts, F.lit("unknown"))


def text_or_unknown(key: str, parsed: str = "a") -> Column:
    return F.coalesce(attr(key, parsed), F.lit("unknown"))
