"""Parsing of JSON from the shop's producers, which may emit a bare `NaN` for a missing string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from ordertrail.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    cast_if_valid,
)
from ordertrail.schemas import DOUBLE, LONG, TIMESTAMP

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Match everything up to the next NaN value, or number, outside a string literal.
_UP_TO_BARE_NAN = rf'\G((?:[^"N]++|{_STRING})*+)NaN(?!\s*+:)'
_UP_TO_NUMBER = (
    rf'\G((?:[^"\d]++|{_STRING})*+)(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+'
)

# Match the contents of a well-formed string that cannot decode to NaN, even through escapes.
_PLAIN_TEXT = (
    r'(?!NaN")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?!004[eE]|0061)\p{XDigit}{4})*+'
)

# Capture only the quotes of such a string if it is not a key; otherwise capture the whole string.
_QUOTES_OR_STRING = rf'("){_PLAIN_TEXT}(")(?!\s*+:)|({_STRING})'

_TYPE_PATTERNS = {
    LONG: INTEGER_PATTERN,
    DOUBLE: rf"{DECIMAL_PATTERN}(?:[eE]{INTEGER_PATTERN})?",
    TIMESTAMP: rf"{TIMESTAMP_PATTERN}(?:\.\d+)?",
}


def replace_bare_nan(text: Column, replacement: str) -> Column:
    """Replace bare NaN values to produce standard JSON. NaN inside a string is left unchanged."""
    replaced = regexp_replace(text, _UP_TO_BARE_NAN, f"$1{replacement}")
    return when(text.contains("NaN"), replaced).otherwise(text)


def outline(text: Column) -> Column:
    """Normalize JSON text by replacing string values with empty strings and numbers with zero.

    Keys, types, NaN and syntax errors are preserved, so the result has the input's structure.
    """
    blanked = regexp_replace(text, _QUOTES_OR_STRING, "$1$2$3")
    # The trailing space prevents adjacent numbers from merging.
    return regexp_replace(blanked, _UP_TO_NUMBER, r"$1\0 ")


def read_field(field: Column, kind: DataType) -> Column:
    """Cast a JSON value's text to the data type `kind`, returning null if it cannot be parsed."""
    return cast_if_valid(field, kind, _TYPE_PATTERNS)


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    lookup = create_map(*[lit(name) for pair in type_names.items() for name in pair])
    spark_type = substring_index(schema_of_variant(variant), "<", 1)
    return coalesce(try_element_at(lookup, spark_type), lit("number"))
