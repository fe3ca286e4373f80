"""JSON helpers over columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_keys(json_text: Column) -> Column:
    """A JSON object with every top-level field name lower-cased, values unchanged."""
    parsed = F.try_variant_get(F.try_parse_json(json_text), "$", "map<string,variant>")
    lowered = F.transform_keys(parsed, lambda k, _v: F.lower(k))
    return F.when(json_text.isNotNull(), F.to_json(lowered))


def integer_field(json_text: Column, field: str) -> Column:
    """The value at top-level ``field`` when the text is a JSON object and the
    value is an integer number within 64 bits; null otherwise."""
    v = F.try_parse_json(json_text)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    item = F.try_variant_get(v, f"$.{field}", "variant")
    is_integer = F.schema_of_variant(item) == "BIGINT"
    return F.when(is_object & is_integer, F.try_variant_get(v, f"$.{field}", "bigint"))


def object_field_text(json_text: Column, path: Column) -> Column:
    """The text of the value at a dotted ``path`` (a column) of a JSON object."""
    return F.call_function("get_json_object", json_text, F.concat(F.lit("$."), path))
