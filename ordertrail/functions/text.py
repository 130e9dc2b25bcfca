"""Strict conversion of strings to typed values.

Spark's casts are lenient: they trim whitespace and accept `2024` as a timestamp. Here a string must
first match the expected pattern. Malformed or out-of-range values become null and never raise.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, unhex, when
from pyspark.sql.types import DataType

from ordertrail.schemas import DOUBLE, STRING

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty. Whitespace counts as content."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_valid(
    text: Column, data_type: DataType, patterns: Mapping[DataType, str]
) -> Column:
    """Cast a string to `data_type` if it matches that type's pattern; otherwise return null."""
    if data_type == STRING:
        return text
    value = when(matches_pattern(text, patterns[data_type]), text.try_cast(data_type))
    return when(F.abs(value) < float("inf"), value) if data_type == DOUBLE else value


def compact_key(text: Column) -> Column:
    """Encode a string as a collision-free binary key, halving the size of 32-digit hex IDs.

    These IDs do not compress in shuffles, so use this when one is only a join or grouping key.
    """
    prefixed_key = concat(lit(bytes(17)), text.cast("binary"))
    return when(text.rlike(r"\A[0-9a-f]{32}\z"), unhex(text)).otherwise(prefixed_key)
