"""Tests for money, time, CSV and JSON column expressions. The malformed input is synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime

from pyspark.sql.functions import col, lit, timestamp_micros, transform

from ordertrail.functions import csv_text, json_text
from ordertrail.functions.money import array_total, mean_amount, sum_amounts
from ordertrail.functions.times import month_start, seconds_between, week_start
from ordertrail.schemas import DOUBLE, INT, LONG, TIMESTAMP
from tests.comparison import rows


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in rows(df.select(column_fn(col("value")).alias("result")))
    ]


def assert_field_parses(spark, read_field, data_type, cases):
    results = evaluate(spark, lambda text: read_field(text, data_type), cases)
    assert dict(zip(cases, results)) == cases


def test_amount_aggregates_are_exact_across_partitions(spark):
    prices = spark.range(100_003, numPartitions=7).select(lit(0.1).alias("price"))
    assert tuple(prices.agg(sum_amounts("price"), mean_amount("price")).first()) == (
        10_000.3,
        0.1,
    )


def test_array_total_is_null_without_amounts(spark):
    arrays = [[0.1, None, 0.2], [1.15, -1.15], [None], [], None]
    assert evaluate(spark, array_total, arrays, "array<double>") == [
        0.3,
        0.0,
        None,
        None,
        None,
    ]


def test_weeks_start_on_monday_and_months_on_the_first(spark):
    timestamps = ["2024-03-03 23:59:59.999999", "2024-03-04 00:00:00"]
    assert evaluate(spark, week_start, timestamps) == [
        date(2024, 2, 26),
        date(2024, 3, 4),
    ]
    assert evaluate(spark, month_start, timestamps) == [date(2024, 3, 1)] * 2


def test_seconds_between_floors_positive_and_negative_durations(spark):
    def to_epoch_seconds(micros):
        return seconds_between(timestamp_micros(lit(0)), timestamp_micros(micros))

    micros = [-1_000_001, -1, 0, 999_999, 1_000_000, None]
    assert evaluate(spark, to_epoch_seconds, micros, "long") == [-2, -1, 0, 0, 1, None]


def test_csv_splitting_round_trips_stdlib_writer_output(spark):
    rng = random.Random(1)
    expected, texts = [], []
    for _ in range(200):
        table = [
            ["".join(rng.choices('ab,"\n \\é', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(table)
        expected.append([[field or None for field in fields] for fields in table])
        texts.append(buffer.getvalue())

    def parse_csv(text):
        return transform(csv_text.split_records(text), csv_text.split_fields)

    assert evaluate(spark, parse_csv, texts) == expected


def test_long_quoted_field_is_not_truncated(spark):
    content = 'line "one"\n' * 100_000
    record = 'a,"' + content.replace('"', '""') + '"'
    assert evaluate(spark, csv_text.split_fields, [record]) == [["a", content]]


def test_unbalanced_quote_does_not_affect_other_records(spark):
    records = evaluate(
        spark, csv_text.split_records, ['a,5" nail\nb,c\nd,"never closed\ne,f']
    )
    assert records == [['a,5" nail', "b,c", 'd,"never closed', "e,f"]]


def test_csv_field_parsing_is_strict(spark):
    integers = {"7": 7, "-0": 0} | dict.fromkeys(
        ["7.0", " 7", "7\n", "1e2", "2147483648"]
    )
    amounts = {"1.50": 1.5, "-3": -3.0} | dict.fromkeys(["1,5", "NaN", "1d", "9" * 400])
    timestamps = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)
    } | dict.fromkeys(
        ["2023-02-29 00:00:00", "2024-01-01", "2024-1-1 0:0:0", "0000-00-00 00:00:00"]
    )
    for data_type, cases in {
        INT: integers,
        DOUBLE: amounts,
        TIMESTAMP: timestamps,
    }.items():
        assert_field_parses(spark, csv_text.read_field, data_type, cases)


def test_json_field_parsing_accepts_exponents_and_fractional_seconds(spark):
    fractional = {"2024-01-01 00:00:00.5": datetime(2024, 1, 1, microsecond=500_000)}
    assert_field_parses(
        spark, json_text.read_field, DOUBLE, {"1.5E2": 150.0, "1e999": None}
    )
    assert_field_parses(spark, json_text.read_field, LONG, {"3": 3, "3.5": None})
    assert_field_parses(
        spark,
        json_text.read_field,
        TIMESTAMP,
        fractional | {"2024-01-01 00:00:00Z": None},
    )


def test_only_unquoted_nan_is_replaced(spark):
    text = json.dumps(
        {"NaN": float("nan"), "b": 'say "NaN": NaN \\', "c": [float("nan")]}
    )
    (replaced,) = evaluate(
        spark, lambda value: json_text.replace_bare_nan(value, "null"), [text]
    )
    assert json.loads(replaced) == {"NaN": None, "b": 'say "NaN": NaN \\', "c": [None]}


def test_outline_preserves_keys_and_types_and_masks_values(spark):
    text = json.dumps(
        {"a1": 'x": 1', "b": 12.5e30, "c": {"d": [1, "é", None]}, "e": "NaN"}
    )
    (outline,) = evaluate(spark, json_text.outline, [text])
    assert json.loads(outline) == {
        "a1": "",
        "b": 0,
        "c": {"d": [0, "", None]},
        "e": "NaN",
    }
