"""Field accessors for parsed JSON (``VARIANT``) that distinguish missing fields, nulls and type mismatches."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_replace,
    schema_of_variant,
    try_variant_get,
    when,
)

from marketloom.functions.coerce import to_number

# Group 1 consumes strings, integers and punctuation; group 2 is the next number with a fraction or an exponent.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)
# The marker is random so that no string in a response can be mistaken for an escaped decimal.
_DECIMAL_MARKER = uuid.uuid4().hex


def member(document: Column, *path: str, as_type: str = "variant") -> Column:
    """Return the field at ``path``, or null if it is missing or can't be cast to ``as_type``."""
    return try_variant_get(
        document, "$" + "".join(f'["{name}"]' for name in path), as_type
    )


def has_field(document: Column, name: str) -> Column:
    """Check whether the field exists, even if its value is JSON null."""
    return member(document, name).isNotNull()


def has_object(document: Column, name: str) -> Column:
    """Check whether the field is an object. Casting to an empty struct avoids reading its contents."""
    return member(document, name, as_type="struct<>").isNotNull()


def has_array(document: Column, name: str) -> Column:
    """Check whether the field is an array of any element type."""
    return member(document, name, as_type="array<struct<>>").isNotNull()


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_string_field(document: Column, *path: str) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return string_value(member(document, *path))


def get_number_field(document: Column, *path: str) -> Column:
    """Return the field as a double if it is a valid number, quoted or unquoted, otherwise null."""
    return to_number(member(document, *path, as_type="string"))


def default_if_absent(document: Column, name: str, default: Column) -> Column:
    """Return the field as a string, or ``default`` if it is missing. JSON nulls and empty strings are preserved."""
    return when(
        has_field(document, name), member(document, name, as_type="string")
    ).otherwise(default)


def escape_decimals(json_text: Column) -> Column:
    """Rewrite unquoted decimals as marker-prefixed strings so Spark's JSON parser doesn't round them to doubles."""
    return regexp_replace(json_text, _NEXT_DECIMAL_PATTERN, f'$1"{_DECIMAL_MARKER}$2"')


def unescape_decimals(json_text: Column) -> Column:
    """Reverse ``escape_decimals`` on a JSON document or fragment."""
    return regexp_replace(json_text, f'"{_DECIMAL_MARKER}([^"]*)"', "$1")
