"""SQL fragments over JSON record text, for the DuckDB reference queries.

They restate the typed-field rules of ``entiflow.functions.records`` in plain
SQL with DuckDB's JSON functions, so tests can check the Spark expressions
against an independent engine. ``col`` is the JSON text column; callers keep
only valid JSON objects before using field fragments.
"""

from __future__ import annotations

from .sqltext import number

OBJECT_ROWS = "json_valid(record) AND json_type(record) = 'OBJECT'"


def _path(p: str) -> str:
    return "$." + p


def kind(p: str, col: str = "record") -> str:
    t = f"json_type({col}, '{_path(p)}')"
    return (f"(CASE WHEN {t} IS NULL THEN NULL WHEN {t} = 'VARCHAR' THEN 'string' "
            f"WHEN {t} = 'NULL' THEN 'null' WHEN {t} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {t} = 'OBJECT' THEN 'object' WHEN {t} = 'ARRAY' THEN 'array' ELSE 'number' END)")


def text(p: str, col: str = "record") -> str:
    return f"json_extract_string({col}, '{_path(p)}')"


def num(p: str, col: str = "record") -> str:
    k = kind(p, col)
    return (f"(CASE WHEN {k} = 'number' THEN CAST(json_extract({col}, '{_path(p)}') AS DOUBLE) "
            f"WHEN {k} = 'string' THEN {number(text(p, col))} END)")


def truthy(p: str, col: str = "record") -> str:
    k = kind(p, col)
    return (f"(CASE WHEN {k} IS NULL OR {k} = 'null' THEN false "
            f"WHEN {k} = 'boolean' THEN {text(p, col)} = 'true' "
            f"WHEN {k} = 'number' THEN {num(p, col)} <> 0 "
            f"WHEN {k} = 'string' THEN {text(p, col)} <> '' ELSE true END)")


def present(p: str, col: str = "record") -> str:
    return f"({kind(p, col)} IS NOT NULL)"


def present_not_null(p: str, col: str = "record") -> str:
    return f"coalesce({kind(p, col)} <> 'null', false)"


def or_chain(paths, pick, last_literal: str | None = None) -> str:
    """``a || b || …``: ``pick(path)`` of the first truthy path, else of the last (or a literal)."""
    whens = paths if last_literal is not None else paths[:-1]
    tail = last_literal if last_literal is not None else pick(paths[-1])
    if not whens:
        return tail
    return "(CASE " + " ".join(f"WHEN {truthy(p)} THEN {pick(p)}" for p in whens) + f" ELSE {tail} END)"


def chosen_name(paths) -> str:
    return "(CASE " + " ".join(f"WHEN {truthy(p)} THEN '{p}'" for p in paths[:-1]) + f" ELSE '{paths[-1]}' END)"


def record_id_path() -> str:
    """'id' when the id is usable (present, not null, not ''), else 'customer_id'."""
    return (f"(CASE WHEN {present_not_null('id')} AND NOT ({kind('id')} = 'string' AND {text('id')} = '') "
            f"THEN 'id' ELSE 'customer_id' END)")


def id_text(p: str) -> str:
    return (f"(CASE WHEN {kind(p)} = 'number' AND NOT regexp_full_match({text(p)}, '-?[0-9]+') "
            f"THEN CAST(CAST({num(p)} AS DECIMAL(38,0)) AS VARCHAR) ELSE {text(p)} END)")


def record_id_text() -> str:
    return f"(CASE WHEN {record_id_path()} = 'id' THEN {id_text('id')} ELSE {id_text('customer_id')} END)"


def record_id_kind() -> str:
    return f"(CASE WHEN {record_id_path()} = 'id' THEN {kind('id')} ELSE {kind('customer_id')} END)"


def source_tag(col: str = "file_key") -> str:
    return f"(CASE WHEN contains(url_decode(replace({col}, '+', ' ')), 'crm') THEN 'crm' ELSE 'erp' END)"
