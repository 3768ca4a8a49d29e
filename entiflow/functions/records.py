"""Typed access to landed JSON records, with JavaScript-style truthiness.

Each landed record is JSON text written by a source system: usually an object,
sometimes ``null``, a string, a number or an array. It is parsed once into a
VARIANT column with ``try_parse_json`` (text that is not JSON gives NULL).

The fields the mappers read are then extracted once each into a *typed field*
struct ``{kind, text, num, truthy}``:

- ``kind``: null, string, number, boolean, object or array; NULL when absent,
  so the number ``0`` and the text ``"0"`` stay different and an absent key
  differs from a JSON ``null``;
- ``text``: strings as written, numbers and booleans as JSON text, objects and
  arrays as JSON; NULL for absent and JSON null;
- ``num``: DOUBLE of a JSON number or of numeric text; else NULL;
- ``truthy``: JavaScript truthiness: present, not null, not ``false``, not
  the number 0 and not the empty text.

The source mappers combine alternative fields with an or-rule: the first value
that is truthy wins, else the last one as it is. On typed fields that is one
short CASE over struct fields, so all rules stay JVM-side and compact enough
for whole-stage code generation, and each variant lookup runs once per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .attributes import NUMBER_PATTERN

# JSON kinds.
NULL, STRING, NUMBER, BOOLEAN, OBJECT, ARRAY = "null", "string", "number", "boolean", "object", "array"

# Fields of a landed record that mapping and validation read (dotted = nested).
RECORD_FIELDS = (
    "id", "customer_id",
    "name", "company_name", "business_name", "businessName",
    "revenue", "annual_revenue", "financials.annualRevenue",
    "employees", "employee_count", "hrData.employeeCount",
    "industry", "industry_code", "sector",
    "lifetime_value",
)


def parse(text: Column | str) -> Column:
    """VARIANT of JSON text; NULL when the text is not JSON."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)


def field(v: Column, path: str) -> Column:
    """Value at a dotted path (``financials.annualRevenue``) as VARIANT; NULL when absent.

    A JSON null comes back as a variant null, not as SQL NULL; a value that is
    not an object has no fields.
    """
    steps = "".join(f"['{p}']" for p in path.split("."))
    return F.try_variant_get(v, f"${steps}", "variant")


def kind_of_schema(s: Column) -> Column:
    """JSON kind from a value's ``schema_of_variant`` text; NULL if absent."""
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", F.lit(NULL))
            .when(s == "STRING", F.lit(STRING))
            .when(s == "BOOLEAN", F.lit(BOOLEAN))
            .when(s.startswith("OBJECT"), F.lit(OBJECT))
            .when(s.startswith("ARRAY"), F.lit(ARRAY))
            .otherwise(F.lit(NUMBER)))


def kind(x: Column) -> Column:
    """JSON kind of a VARIANT value; NULL if absent."""
    return kind_of_schema(F.schema_of_variant(x))


def text_of_schema(s: Column, x: Column) -> Column:
    """Text of a VARIANT value; a JSON number written with a fraction keeps it ("44.0").

    The variant reader stores such a number as a DECIMAL with trailing zeros
    dropped, so a whole value gets its ".0" back here.
    """
    t = F.try_variant_get(x, "$", "string")
    return F.when(s.startswith("DECIMAL") & ~t.contains("."), F.concat(t, F.lit(".0"))).otherwise(t)


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object (false for other JSON and for non-JSON)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def text(x: Column) -> Column:
    """A VARIANT value as text (see module doc); NULL for absent or JSON null."""
    return F.try_variant_get(x, "$", "string")


def number_of_text(t: Column) -> Column:
    """DOUBLE of numeric text (blanks trimmed); NULL otherwise."""
    t = F.trim(t)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def _typed_from(k: Column, t: Column, x: Column) -> Column:
    num = (F.when(k == NUMBER, F.try_variant_get(x, "$", "double"))
           .when(k == STRING, number_of_text(t)))
    truthy = (F.when(k.isNull() | (k == NULL), F.lit(False))
              .when(k == BOOLEAN, t == "true")
              .when(k == NUMBER, num != 0)
              .when(k == STRING, t != "")
              .otherwise(F.lit(True)))
    return F.struct(k.alias("kind"), t.alias("text"), num.alias("num"), truthy.alias("truthy"))


def typed(x: Column) -> Column:
    """Typed field struct of a VARIANT value."""
    s = F.schema_of_variant(x)
    return _typed_from(kind_of_schema(s), text_of_schema(s, x), x)


def typed_literal(value: float) -> Column:
    """Typed field of a JSON number constant (the ``|| 0`` at the end of an or-chain)."""
    return F.struct(F.lit(NUMBER).alias("kind"), F.lit(str(int(value))).alias("text"),
                    F.lit(float(value)).alias("num"), F.lit(value != 0).alias("truthy"))


def fence(df: DataFrame, **cols: Column) -> DataFrame:
    """Add computed columns that later filters read without re-deriving them.

    Catalyst pushes a filter below the projection that defines the columns it
    tests, substituting their definitions. For a parsed record that would
    parse the JSON again inside the filter, and for the validation rules it
    would inline every field lookup into one condition too large for code
    generation. Columns produced by a generator are not substituted, so the
    columns are emitted by a one-element ``inline``: one output row per input
    row, computed once, inside the same code-generated stage.
    """
    names = list(cols)
    row = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(row))).select(*df.columns, *names)


def field_column(path: str) -> str:
    """Column name of the typed field of ``path``."""
    return "f_" + path.replace(".", "_")


def f(path: str) -> Column:
    """The typed field of ``path`` (added by ``with_typed_fields``)."""
    return F.col(field_column(path))


def with_typed_fields(df: DataFrame, v: str = "v", paths=RECORD_FIELDS) -> DataFrame:
    """Add one typed field struct per path.

    The variant lookups, their schemas, their kinds and texts, and the structs
    are separate projections; since each value feeds several members of the next step, the
    optimizer keeps them apart and evaluates every lookup once. Unused fields
    are pruned.
    """
    raw = {p: "_raw_" + field_column(p) for p in paths}
    step = df.select("*", *[field(F.col(v), p).alias(raw[p]) for p in paths])
    schemas = step.select("*", *[F.schema_of_variant(F.col(raw[p])).alias(raw[p] + "_s") for p in paths])
    kinds = schemas.select("*", *[c for p in paths for c in (
        kind_of_schema(F.col(raw[p] + "_s")).alias(raw[p] + "_k"),
        text_of_schema(F.col(raw[p] + "_s"), F.col(raw[p])).alias(raw[p] + "_t"))])
    return kinds.select(*df.columns, *[
        _typed_from(F.col(raw[p] + "_k"), F.col(raw[p] + "_t"), F.col(raw[p])).alias(field_column(p))
        for p in paths])


def present(t: Column) -> Column:
    return t.getField("kind").isNotNull()


def present_not_null(t: Column) -> Column:
    return F.coalesce(t.getField("kind") != NULL, F.lit(False))


def missing(t: Column) -> Column:
    """Absent or JSON null."""
    return ~present_not_null(t)


def is_kind(t: Column, *kinds: str) -> Column:
    return F.coalesce(t.getField("kind").isin(*kinds), F.lit(False))


def first_truthy(values: list[Column]) -> Column:
    """``a || b || …`` over typed fields: the first truthy one, else the last as it is."""
    expr = None
    for t in values[:-1]:
        cond = t.getField("truthy")
        expr = F.when(cond, t) if expr is None else expr.when(cond, t)
    return values[-1] if expr is None else expr.otherwise(values[-1])


def first_truthy_name(values: list[Column], names: list[str]) -> Column:
    """Name of the operand ``first_truthy`` picks."""
    expr = None
    for t, n in zip(values[:-1], names[:-1]):
        cond = t.getField("truthy")
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))


def record_id() -> Column:
    """Typed ``id`` unless absent, null or '', else typed ``customer_id``."""
    i = f("id")
    usable = present_not_null(i) & ~(is_kind(i, STRING) & (i.getField("text") == ""))
    return F.when(usable, i).otherwise(f("customer_id"))


def id_text(t: Column) -> Column:
    """Record id as text: a whole JSON number as its integer text (42.0 is 42), all else as written."""
    txt = t.getField("text")
    return (F.when(is_kind(t, NUMBER) & ~txt.rlike(r"^-?[0-9]+$") & (t.getField("num") % 1 == 0),
                   t.getField("num").try_cast("decimal(38,0)").cast("string"))
            .otherwise(txt))
