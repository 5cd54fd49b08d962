"""Strictly typed accessors for parsed JSON values.

Values are stored as VARIANT, which preserves two things that a typed read loses: the original JSON type, and the
difference between a missing key (SQL null) and an explicit null (variant null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    to_json,
    try_element_at,
    when,
)

from starcart.model import MONEY

# Maps Spark variant types to JSON type names. Each Spark type has a unique two-letter prefix.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}

# Wide enough to preserve the source precision of any quantity or price that fits its target column.
_HIGH_PRECISION_DECIMAL = "DECIMAL(36,26)"


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'object', 'array' or 'null', or SQL null for a missing value."""
    types_by_prefix = map_from_arrays(
        lit([name[:2] for name in _JSON_TYPES]), lit(list(_JSON_TYPES.values()))
    )
    return try_element_at(types_by_prefix, substring(schema_of_variant(value), 1, 2))


def is_present(value: Column) -> Column:
    """Check whether the key exists and has a non-null value."""
    return value.isNotNull() & ~is_variant_null(value)


def is_blank(value: Column) -> Column:
    """Check whether the value is missing, null, false, zero, or an empty string, array or object."""
    return coalesce(
        to_json(value).isin("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"),
        lit(True),
    )


def as_struct(value: Column, *keys: str) -> Column:
    """Cast a JSON object to a struct of the given case-sensitive keys. Return null for non-objects."""
    return value.try_cast(_variant_struct_type(keys))


def as_struct_array(value: Column, *keys: str) -> Column:
    """Cast a JSON array to an array of structs of the given keys. Non-arrays and non-object elements become null."""
    return value.try_cast(f"ARRAY<{_variant_struct_type(keys)}>")


def as_map(value: Column) -> Column:
    """Cast a JSON object to a map of variants. Return null for non-objects."""
    return value.try_cast("MAP<STRING, VARIANT>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Return null for non-arrays."""
    return value.try_cast("ARRAY<VARIANT>")


def as_string(value: Column) -> Column:
    """Extract a JSON string. Return null for other types instead of coercing them."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column, sql_type: str = "INT") -> Column:
    """Cast a JSON integer literal to `sql_type`. Return null for other types or on overflow."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))


def as_whole_number(value: Column) -> Column:
    """Cast a whole JSON number, such as 2, 2.0 or 2e0, to INT. Return null for other values or on overflow."""
    variant_type = schema_of_variant(value)
    int_value = value.try_cast("INT")
    return when(
        (variant_type == "BIGINT")
        | (as_decimal(value, _HIGH_PRECISION_DECIMAL) == int_value),
        int_value,
    )


def as_decimal(value: Column, sql_type: str) -> Column:
    """Cast a JSON number to a decimal, rounding half away from zero. Return null for other types or on overflow."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(sql_type)
    )


def as_money(value: Column) -> Column:
    """Cast a JSON number to MONEY, rounding to cents. Return null for other types or on overflow."""
    return as_decimal(value, MONEY)


def beyond_cents(value: Column) -> Column:
    """Return the rounding remainder discarded by `as_money`, exact to 26 decimal places."""
    return (as_decimal(value, _HIGH_PRECISION_DECIMAL) - as_money(value)).cast(
        "DECIMAL(26,26)"
    )


def _variant_struct_type(keys: tuple[str, ...]) -> str:
    return f"STRUCT<{', '.join(f'{key}: VARIANT' for key in keys)}>"
