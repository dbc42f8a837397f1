"""Typed access to JSON request bodies.

Bodies are parsed once into Spark's VARIANT type. A field's JSON type is read
with ``schema_of_variant``, which separates a JSON integer from a digit string
and a string from a number, as the request rules need. All of it is
JVM-side and inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"


def parse_body(body: Column | str = "body") -> Column:
    """VARIANT of the body, or null when the text is not one JSON value.

    The parser stops after the first value, so text behind it would pass. Inside an array, only a closing bracket
    could hide such text; inside an object, only a closing brace. A body that fits both is a single value.
    """
    body = F.col(body) if isinstance(body, str) else body
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(body))


def json_kind(v: Column) -> Column:
    """JSON type of a parsed value: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN or VOID (null).

    Containers and decimals carry their element types or precision in the
    schema text, so only those are matched by prefix; no regex runs per row.
    """
    schema = F.schema_of_variant(v)
    return (F.when(schema.startswith("OBJECT"), F.lit("OBJECT"))
            .when(schema.startswith("ARRAY"), F.lit("ARRAY"))
            .when(schema.startswith("DECIMAL"), F.lit("DECIMAL"))
            .otherwise(schema))


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v) == F.lit("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The raw VARIANT value of a top-level field, null if absent or if ``v`` is not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_kind(v: Column, name: str) -> Column:
    return json_kind(field(v, name))


def json_string(v: Column, name: str) -> Column:
    """The field if it is a JSON string, else null."""
    return F.when(field_kind(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def json_integer(v: Column, name: str) -> Column:
    """The field if it is a JSON integer that fits in 64 bits, else null."""
    return F.when(field_kind(v, name) == "BIGINT", F.try_variant_get(v, f"$.{name}", "bigint"))


def json_id(v: Column, name: str) -> Column:
    """The field if it is a JSON integer or a string of digits, as a bigint; else null."""
    text = json_string(v, name)
    return F.coalesce(json_integer(v, name), F.when(text.rlike(DIGITS), text.try_cast("bigint")))


def json_array(v: Column, name: str, element: str = "variant") -> Column:
    """The field as ``array<element>`` when it is a JSON array, else null."""
    return F.when(field_kind(v, name) == "ARRAY", F.try_variant_get(v, f"$.{name}", f"array<{element}>"))


def object_size(body: Column | str = "body") -> Column:
    """Number of top-level keys of a JSON object body."""
    body = F.col(body) if isinstance(body, str) else body
    return F.size(F.json_object_keys(body))


def json_flag(v: Column, name: str) -> Column:
    """The field as a boolean: a JSON true/false, or the strings "true"/"false" in any case; else null."""
    text = F.lower(json_string(v, name))
    return F.coalesce(F.when(field_kind(v, name) == "BOOLEAN", F.try_variant_get(v, f"$.{name}", "boolean")),
                      F.when(text.isin("true", "false"), text == "true"))
