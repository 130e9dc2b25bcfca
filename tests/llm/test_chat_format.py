"""Tests for tool call linking, ordering and validation. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import parse_json

from ordertrail.llm.chat_format import format_conversations
from ordertrail.llm.corpus import read_table
from ordertrail.llm.json_schema import find_violations
from tests.comparison import collect_as_dict, rows, query_duckdb
from tests.llm.corpora import with_clashing_columns

pytestmark = pytest.mark.concurrent

WEATHER_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["°C", 1]},
        "near": {"type": "array", "items": {"type": "object", "required": ["lat"]}},
    },
}
TOOLS = {"weather": WEATHER_SCHEMA, "clock": {"type": "object"}}


def make_tool_call(call_id, *dependencies, name="clock", **fields):
    body = {"name": name, "id": call_id, **fields} | (
        {"depends_on": dependencies} if dependencies else {}
    )
    return "tool_call", json.dumps(body, indent=1)


def result(call_id, content="ok"):
    return "tool", json.dumps({"content": content, "call_id": call_id})


def format_turns(spark, turns, **options):
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    return format_conversations(
        with_clashing_columns(turns_df.repartition(3)), TOOLS, **options
    )


def number_turns(*conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]


def extract_messages(parts_df) -> dict:
    messages_by_conv = {}
    for row in rows(parts_df.orderBy("part")):
        messages_by_conv.setdefault(row["conv_id"], []).extend(
            json.loads(row["json"])["messages"]
        )
    return messages_by_conv


def test_formats_conversation_as_canonical_json(spark):
    conversation = [
        ("user", 'Is it "warm"?\n'),
        result("b", {"z": 1.50, "a": None}),
        make_tool_call(
            "b", "a", name="weather", arguments='{"days": 2.0, "city": "Köln"}'
        ),
        make_tool_call("a"),
        ("assistant", "Yes."),
        result("a"),
    ]
    assert rows(format_turns(spark, number_turns(conversation))) == [
        {
            "conv_id": 0,
            "part": 0,
            "json": '{"messages":[{"content":"Is it \\"warm\\"?\\n","role":"user"},'
            '{"arguments":{},"id":"a","name":"clock","role":"tool_call"},'
            '{"call_id":"a","content":"ok","role":"tool"},'
            '{"arguments":{"city":"Köln","days":2},"depends_on":["a"],"id":"b","name":"weather",'
            '"role":"tool_call"},'
            '{"call_id":"b","content":{"a":null,"z":1.5},"role":"tool"},'
            '{"content":"Yes.","role":"assistant"}]}',
            "n_messages": 6,
            "n_calls": 2,
            "problems": [],
            "valid": True,
        }
    ]


def test_reports_each_validation_error_without_dropping_messages(spark):
    cases = {
        "unanswered_call": [make_tool_call("a")],
        "orphan_result": [result("a")],
        "duplicate_call": [make_tool_call("a"), make_tool_call("a"), result("a")],
        "duplicate_result": [make_tool_call("a"), result("a"), result("a", "again")],
        "unknown_tool": [make_tool_call("a", name="other"), result("a")],
        "unknown_dependency": [make_tool_call("a", "z"), result("a")],
        "dependency_cycle": [
            make_tool_call("a", "b"),
            make_tool_call("b", "a", "c"),
            make_tool_call("c"),
            *map(result, "abc"),
        ],
        "malformed_call": [
            ("tool_call", '{"id": '),
            ("tool_call", None),
            ("tool_call", "[]"),
        ],
        "malformed_result": [("tool", "plain words")],
        "$.city: required": [make_tool_call("a", name="weather"), result("a")],
    }
    parts = rows(format_turns(spark, number_turns(*cases.values())).orderBy("conv_id"))
    assert [row["problems"] for row in parts] == [[name] for name in cases]
    assert [row["n_messages"] for row in parts] == list(map(len, cases.values()))


def test_sorts_shuffled_tool_calls_topologically(spark):
    rng, conversations = random.Random(0), []
    for _ in range(30):
        ids = rng.sample("abcdefg", 7)
        calls = [
            make_tool_call(ids[n], *rng.sample(ids[:n], rng.randint(0, min(n, 2))))
            for n in range(7)
        ]
        conversations.append(rng.sample([*calls, *map(result, ids)], 14))
    for messages in extract_messages(
        format_turns(spark, number_turns(*conversations))
    ).values():
        assert len(messages) == 14 and not any(
            "problems" in message for message in messages
        )
        completed_ids = set()
        for call, response in zip(messages[::2], messages[1::2]):
            assert response["call_id"] == call["id"] and completed_ids >= set(
                call.get("depends_on", [])
            )
            completed_ids.add(call["id"])


def test_schema_violations(spark):
    expected = {
        '{"city": "Rome", "days": null, "unit": "°C", "near": [{"lat": 1}]}': [],
        '{"city": 12, "days": "3", "unit": "1"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": "r", "days": 0}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.days: minimum",
        ],
        '{"city": "Wolverhampton", "days": 8}': [
            "$.city: maxLength",
            "$.days: maximum",
        ],
        '{"city": "Rome", "near": [{}, {}, 3]}': [
            "$.near[].lat: required",
            "$.near[]: type",
        ],
        '{"City": 1, "days": 1.5}': [
            "$.city: required",
            "$: additionalProperties",
            "$.days: type",
        ],
        "[1]": ["$: type"],
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    violations_df = texts_df.withColumn(
        "found", find_violations(parse_json("text"), WEATHER_SCHEMA)
    )
    assert collect_as_dict(violations_df, "text", "found") == expected
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("text"), {"oneOf": []})


def test_handles_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, long_text),
    ] * 2
    assert extract_messages(format_turns(spark, [*turns, (None, 5, "user", "")])) == {
        1: [
            {"content": long_text, "role": "unknown"},
            {"content": "", "role": "user"},
            {"content": "last", "role": "user"},
        ],
        None: [{"content": "", "role": "user"}],
    }
    assert format_turns(spark, []).isEmpty()


def test_splits_long_conversation_into_parts(spark):
    messages = [("user", str(i)) for i in range(2_500)]
    parts_df = format_turns(spark, number_turns(messages, messages[:2]))
    assert collect_as_dict(parts_df.filter("conv_id = 0"), "part", "n_messages") == {
        0: 1000,
        1: 1000,
        2: 500,
    }
    assert [message["content"] for message in extract_messages(parts_df)[0]] == [
        text for _, text in messages
    ]


def test_sample_conversations_round_trip(spark, data):
    parts_df = format_conversations(read_table(spark, data, "conversations"), {})
    sql = """SELECT conv_id, list({'content': text, 'role': role} ORDER BY turn) AS messages
        FROM conversations GROUP BY conv_id"""
    assert extract_messages(parts_df) == {
        row["conv_id"]: row["messages"] for row in query_duckdb(data, sql)
    }
