"""Parsing of RFC 4180 CSV stored in a string column.

Spark's CSV reader takes files and `from_csv` takes one record; neither splits a column of whole
files into records or reports a record's field count. A quote is special only at the start of
a field, so a stray quote cannot corrupt other records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType

from ordertrail.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    cast_if_valid,
)
from ordertrail.schemas import DOUBLE, INT, TIMESTAMP

# All quantifiers are possessive to avoid backtracking, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\ufeff"

_TYPE_PATTERNS = {
    INT: INTEGER_PATTERN,
    DOUBLE: DECIMAL_PATTERN,
    TIMESTAMP: TIMESTAMP_PATTERN,
}


def split_records(file_text: Column) -> Column:
    """Split a file into records, including the header. Drop empty lines and line terminators."""
    text = ltrim(file_text, lit(_BYTE_ORDER_MARK))
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields become null."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return transform(fields, _unquote)


def ends_in_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field."""
    return line.rlike(rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z')


def read_field(field: Column, kind: DataType) -> Column:
    """Cast a field to the data type `kind`, returning null if it cannot be parsed."""
    return cast_if_valid(field, kind, _TYPE_PATTERNS)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"') & (field != '"'), unquoted)
        .otherwise(field)
    )
