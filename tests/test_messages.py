"""Tests that compare message parsing with Python's JSON parser on randomly corrupted synthetic input."""

import json
import random
from collections import Counter
from math import nan

import pytest

from ordertrail.audits.topic import message_field_census
from ordertrail.events.messages import read_parsed
from tests.comparison import collect_as_dict, rows
from tests.shop import make_event_json, make_message

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    payload = {"customer_city": 'NaN "\\é', "customer_state": nan, "order_value": -10.5}
    base_json = json.dumps(
        {"event_id": "m1", "payload": payload, "more": [1e30, None, {}], "on": True}
    )
    fragments = [*'{}[]",:\\ 0.e-\n', "NaN", "null", "", "", ""]

    def corrupt(text):
        start = rng.randrange(len(text) + 1)
        return (
            text[:start]
            + rng.choice(fragments)
            + text[start + rng.choice([0, 1, 1, 9]) :]
        )

    return [corrupt(corrupt(base_json) if i % 2 else base_json) for i in range(20_000)]


@pytest.fixture(scope="module")
def topic(make_data, texts):
    return make_data(
        order_messages=[make_message(offset, text) for offset, text in enumerate(texts)]
    )


def as_object(text):
    try:
        value = json.loads(text, parse_constant=str)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_is_readable_matches_python_json_object_parsing(spark, topic, texts):
    readable = collect_as_dict(read_parsed(spark, topic), "msg_offset", "is_readable")
    mismatches = [
        text
        for offset, text in enumerate(texts)
        if readable[offset] == (as_object(text) is None)
    ]
    assert mismatches == []


def test_field_census_counts_all_fields_by_path_and_type(spark, topic, texts):
    expected = Counter()
    for fields in filter(None, map(as_object, texts)):
        if isinstance(fields.get("payload"), dict):
            fields |= {
                f"payload.{key}": value for key, value in fields["payload"].items()
            }
        for path, value in fields.items():
            expected[path, "nan" if value == "NaN" else JSON_TYPES[type(value)]] += 1
    field_profile = rows(message_field_census(spark, topic))
    counts = {
        (row["field_path"], row["json_type"]): row["message_count"]
        for row in field_profile
    }
    assert counts == expected


def test_fields_are_parsed_from_text_regardless_of_json_type(spark, make_data):
    value = make_event_json(
        7, order_value="-5", freight_value="free", item_count=True, customer_id=[]
    )
    (parsed,) = rows(
        read_parsed(spark, make_data(order_messages=[make_message(0, value)]))
    )
    field_names = [
        "event_id",
        "order_value",
        "freight_value",
        "item_count",
        "customer_id",
    ]
    assert [parsed[name] for name in field_names] == ["7", -5.0, None, None, "[]"]
