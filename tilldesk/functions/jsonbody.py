"""Typed access to JSON request bodies.

Bodies are parsed once into a VARIANT (``try_parse_json``); fields are read
with ``variant_get`` and their JSON type is told by ``schema_of_variant``, so
"absent", "null", "string", "number" and "boolean" stay distinct, as a
JavaScript validator sees them. Duplicate keys keep their last value when the
session allows it (``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    return F.try_parse_json(text)


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """Raw variant of top-level ``key``; SQL null when absent."""
    return F.variant_get(v, _path(key), "variant")


def jtype(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def is_present(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def is_null_value(v: Column, key: str) -> Column:
    """Present with JSON null."""
    f = field(v, key)
    return f.isNotNull() & F.is_variant_null(f)


def is_present_not_null(v: Column, key: str) -> Column:
    f = field(v, key)
    return f.isNotNull() & ~F.is_variant_null(f)


def is_string(f: Column) -> Column:
    return F.coalesce(jtype(f) == F.lit("STRING"), F.lit(False))


def is_boolean(f: Column) -> Column:
    return F.coalesce(jtype(f) == F.lit("BOOLEAN"), F.lit(False))


def is_number(f: Column) -> Column:
    t = jtype(f)
    return F.coalesce(t.isin("BIGINT", "DOUBLE", "FLOAT", "INT") | t.startswith("DECIMAL"), F.lit(False))


def is_object(f: Column) -> Column:
    # A cast instead of the type name: naming a nested value's type spells out its whole schema.
    return F.try_variant_get(f, "$", "map<string,variant>").isNotNull()


def is_array(f: Column) -> Column:
    return F.try_variant_get(f, "$", "array<variant>").isNotNull()


def as_string(f: Column) -> Column:
    """The text of a JSON string; null for any other type."""
    return F.when(is_string(f), F.try_variant_get(f, "$", "string"))


def as_double(f: Column) -> Column:
    """The value of a JSON number as double; null for any other type."""
    return F.when(is_number(f), F.try_variant_get(f, "$", "double"))


def as_boolean(f: Column) -> Column:
    return F.when(is_boolean(f), F.try_variant_get(f, "$", "boolean"))


def is_integer_number(f: Column) -> Column:
    d = as_double(f)
    return F.coalesce(is_number(f) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))) & (d == F.floor(d)), F.lit(False))


def is_nonempty_string(f: Column) -> Column:
    return is_string(f) & (F.length(as_string(f)) > 0)


def keys(v: Column) -> Column:
    """Top-level keys of a JSON object (empty array for other values)."""
    return F.coalesce(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")), F.array().cast("array<string>"))
