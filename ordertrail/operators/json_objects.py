"""Strict parsing of text that must be exactly one JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from ordertrail.operators.frames import compute_once
from ordertrail.schemas import BOOLEAN, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse `text` into column `name`, or null unless it is exactly one JSON value of that type.

    `from_json` alone ignores trailing content after the first value. To detect it, the text is
    wrapped in an array followed by a sentinel field, which the parser reaches only if the value
    spans the entire text.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"closed":true}'))
    wrapper_schema = build_schema(
        values=ArrayType(schema), closed=BOOLEAN, fault=STRING
    )
    parsed = col(name)
    is_single_value = parsed["closed"] & (array_size(parsed["values"]) == 1)
    # A corrupt record means invalid syntax or just a field type mismatch. Reparse to tell which.
    is_well_formed = (
        parsed["fault"].isNull() | try_parse_json(parsed["fault"]).isNotNull()
    )
    return compute_once(
        df, name, from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    ).withColumn(name, when(is_single_value & is_well_formed, get(parsed["values"], 0)))
