"""Data quality checks for the order topic: message delivery, fields and arrival delays."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    lit,
    map_entries,
    struct,
    to_date,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

from ordertrail.events.messages import read_parsed
from ordertrail.functions.json_text import json_type, outline, replace_bare_nan
from ordertrail.functions.times import seconds_between
from ordertrail.operators.frames import rows_of
from ordertrail.operators.json_objects import with_parsed_json
from ordertrail.operators.sequence import in_sequence
from ordertrail.schemas import INT, POSITION_SCHEMA, STRING
from ordertrail.sources.topic import once_per_position, open_topic

# Exclusive upper bounds in seconds. A delay is assigned to the first matching band.
DELAY_BANDS = {
    "future": 0,
    "under_1_minute": 60,
    "under_1_hour": 3_600,
    "under_1_day": 86_400,
    "under_1_week": 604_800,
}


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous ranges of missing or redelivered offsets."""
    offset_ranges = _offset_ranges_by_delivery_count(open_topic(spark, data_dir).read())
    range_length = col("last_offset") - col("first_offset") + 1
    deliveries = col("deliveries")
    finding = when(deliveries == 0, "missing").otherwise("redelivered")
    return (
        offset_ranges.filter(deliveries != 1)
        .groupBy("msg_partition", "run_no", finding.alias("finding"))
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(range_length).alias("offset_count"),
            F.sum(range_length * greatest(deliveries - 1, lit(0))).alias(
                "extra_deliveries"
            ),
        )
        .select(
            "msg_partition",
            "first_offset",
            "last_offset",
            "finding",
            "offset_count",
            "extra_deliveries",
        )
    )


def _offset_ranges_by_delivery_count(messages: DataFrame) -> DataFrame:
    """Group offsets into maximal contiguous ranges with the same number of `deliveries`.

    Only offsets where the delivery count changes are sorted, and a healthy topic has few of them.
    Adjacent ranges with two or more deliveries share a `run_no`.
    """
    offset = col("msg_offset")
    offset_markers = rows_of(
        [
            {"offset": offset, "at_offset": 1, "before_offset": 0},
            {"offset": offset + 1, "at_offset": 0, "before_offset": 1},
        ]
    )
    changes = (
        messages.select("msg_partition", offset_markers)
        .groupBy("msg_partition", "offset")
        .agg(
            F.sum("at_offset").alias("following"),
            F.sum("before_offset").alias("deliveries"),
        )
        .filter(col("following") != col("deliveries"))
        .withColumn("ends_run", (col("deliveries") < 2).cast(INT))
    )
    return (
        in_sequence(
            changes,
            "msg_partition",
            ["offset"],
            previous=["offset"],
            running=["ends_run"],
        )
        .filter(col("previous_offset").isNotNull())
        .select(
            "msg_partition",
            col("previous_offset").alias("first_offset"),
            (col("offset") - 1).alias("last_offset"),
            "deliveries",
            col("running_ends_run").alias("run_no"),
        )
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by field and JSON type, with first and last seen timestamps.

    Covers top-level and payload keys, including those not in the schema. Messages are grouped by
    JSON structure (`outline`) first, so only the few distinct structures need to be parsed.
    """
    topic = open_topic(spark, data_dir)
    structure_counts = (
        topic.for_parsing(topic.read())
        .select(
            *POSITION_SCHEMA.names,
            "appended_at",
            outline(col("msg_value")).alias("outline"),
        )
        .transform(once_per_position)
        .groupBy("outline")
        .agg(
            count("*").alias("message_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    sanitized_json = replace_bare_nan(col("outline"), '"NaN"')
    fields = array_union(_typed_keys("$", ""), _typed_keys("$.payload", "payload."))
    return (
        with_parsed_json(structure_counts, "document", sanitized_json, VariantType())
        .select("*", inline(fields))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _typed_keys(path: str, prefix: str) -> Column:
    """Return the path and JSON type of each field of the object at `path` in `document`."""

    def describe_field(entry: Column) -> Column:
        value = entry["value"]
        value_type = when(value.try_cast(STRING) == "NaN", "nan").otherwise(
            json_type(value)
        )
        field_path = concat(lit(prefix), entry["key"])
        return struct(field_path.alias("field_path"), value_type.alias("json_type"))

    entries = map_entries(try_variant_get("document", path, "map<string, variant>"))
    return coalesce(transform(entries, describe_field), array())


def message_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket messages by the delay from event time to topic append time, per arrival date."""
    delays = read_parsed(spark, data_dir).select(
        *POSITION_SCHEMA.names,
        to_date("appended_at").alias("arrival_date"),
        seconds_between("occurred_at", "appended_at").alias("delay"),
    )
    bands = [
        when(col("delay") < seconds, band) for band, seconds in DELAY_BANDS.items()
    ]
    daily_total = F.sum("message_count").over(Window.partitionBy("arrival_date"))
    return (
        delays.distinct()
        .filter(col("delay").isNotNull())
        .groupBy("arrival_date", coalesce(*bands, lit("longer")).alias("delay_band"))
        .agg(
            count("*").alias("message_count"), F.max("delay").alias("max_delay_seconds")
        )
        .withColumn("day_share", col("message_count") / daily_total)
    )
