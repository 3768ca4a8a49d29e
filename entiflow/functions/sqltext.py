"""SQL text fragments for the DuckDB reference queries kept beside each operator.

The reference queries restate what an operator returns in plain SQL over the
same tables, so tests can compare the Spark plan with an independent engine.
"""

from __future__ import annotations

from .attributes import ATTRIBUTE_KEYS

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def text(key: str, col: str = "attributes") -> str:
    assert key in ATTRIBUTE_KEYS
    return f"json_extract_string({col}, '$.{key}')"


def number(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '{NUMBER_RE}') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END)")


def whole(expr: str) -> str:
    d = number(expr)
    return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"


def num_attr(key: str, col: str = "attributes") -> str:
    return number(text(key, col))


def whole_attr(key: str, col: str = "attributes") -> str:
    return whole(text(key, col))
