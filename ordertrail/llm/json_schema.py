"""Checking JSON values against a JSON Schema with built-in functions.

The keywords are those that tool definitions use: `type`, `enum`, `minimum`, `maximum`, `minLength`,
`maxLength`, `pattern`, `items`, `properties`, `required`, and `additionalProperties` as a boolean.
"""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_keys,
    parse_json,
    size,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# How a value of each type begins, or looks as a whole, in canonical JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": "^[-0-9]",
    "integer": "^-?[0-9]+$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}
_CHECKED_KEYWORDS = set(
    "type enum minimum maximum minLength maxLength pattern items properties".split()
)
_SUPPORTED_KEYWORDS = _CHECKED_KEYWORDS | {
    "required",
    "additionalProperties",
    "title",
    "description",
    "default",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """What is wrong with a variant, as an array of texts like `$.city: required`.

    An absent value breaks nothing. A keyword that cannot be checked is an error, not a pass.
    """
    if unknown := set(schema) - _SUPPORTED_KEYWORDS:
        raise ValueError(f"{path}: cannot check {', '.join(sorted(unknown))}")
    own = [
        when(broken, f"{at}: {word}")
        for at, word, broken in _keyword_checks(value, schema, path)
    ]
    nested = [
        coalesce(found, array()) for found in _nested_violations(value, schema, path)
    ]
    found = concat(array(*own).cast("array<string>"), *nested)
    return array_distinct(array_compact(found))


def _has_type(value: Column, *kinds: str) -> Column:
    return to_json(value).rlike("|".join(_TYPE_PATTERNS[kind] for kind in kinds))


def _object_fields(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _keyword_checks(
    value: Column, schema: Mapping, path: str
) -> Iterator[tuple[str, str, Column]]:
    number = when(_has_type(value, "number"), try_variant_get(value, "$", "double"))
    text = when(_has_type(value, "string"), try_variant_get(value, "$", "string"))
    tests = {
        "type": lambda kinds: ~_has_type(
            value, *([kinds] if isinstance(kinds, str) else kinds)
        ),
        "enum": lambda options: ~to_json(value).isin(
            [_canonical_json(option) for option in options]
        ),
        "minimum": lambda least: number < least,
        "maximum": lambda most: number > most,
        "minLength": lambda least: length(text) < least,
        "maxLength": lambda most: length(text) > most,
        "pattern": lambda pattern: ~text.rlike(pattern),
    }
    yield from (
        (path, word, test(schema[word]))
        for word, test in tests.items()
        if word in schema
    )

    names = map_keys(_object_fields(value))
    for name in schema.get("required", ()):
        yield f"{path}.{name}", "required", ~array_contains(names, name)
    if schema.get("additionalProperties") is False:
        declared = lit(list(schema.get("properties", ()))).cast("array<string>")
        yield path, "additionalProperties", size(array_except(names, declared)) > 0


def _nested_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    for name, part in schema.get("properties", {}).items():
        yield find_violations(
            try_element_at(_object_fields(value), lit(name)), part, f"{path}.{name}"
        )
    if "items" in schema:
        items = try_variant_get(value, "$", "array<variant>")
        each = transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        yield flatten(each)


def _canonical_json(value: object) -> Column:
    return to_json(parse_json(lit(json.dumps(value))))
