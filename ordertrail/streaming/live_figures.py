"""Dashboard metrics updated incrementally from the topic.

Late messages must still update their hour or window, so these jobs set no watermark. Each batch
adds its new data to the stored aggregates without reprocessing earlier messages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    current_timestamp,
    date_sub,
    date_trunc,
    desc,
    explode,
    flatten,
    isnotnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
    to_date,
    transform,
    try_divide,
    unix_micros,
)

from ordertrail.events import rules
from ordertrail.events.messages import has_valid_event_time, parse_messages
from ordertrail.functions.money import from_cents, sum_cents
from ordertrail.functions.text import non_empty
from ordertrail.operators.frames import cached, materialized, union_by_name
from ordertrail.operators.lookups import prefilter_by_keys, find_unmatched_rows
from ordertrail.operators.ranking import top_per_key
from ordertrail.schemas import (
    ARRIVAL_ORDER,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PLACED,
    POSITION_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from ordertrail.sources.topic import open_topic
from ordertrail.stores.table import LOAD_NO, Commit, Table
from ordertrail.streaming.positions import MessageTable, filter_new_messages
from ordertrail.streaming.runner import (
    StreamJob,
    deduplicate_stream_by_key,
    make_idempotent,
)

WINDOW_DAYS = 7

# Wrapped in a struct so it can serve as a key even when `event_type` is null.
_HOURLY_KEY_SCHEMA = build_schema(hour_start=TIMESTAMP, event_type=STRING)

COUNTED_MESSAGE_SCHEMA = build_schema(
    POSITION_SCHEMA, appended_at=TIMESTAMP, cell=_HOURLY_KEY_SCHEMA, event_id=STRING
)
HOURLY_COUNTS_SCHEMA = build_schema(
    cell=_HOURLY_KEY_SCHEMA, event_count=LONG, message_count=LONG
)

STATE_KPIS_SCHEMA = build_schema(
    customer_state=STRING,
    order_count=LONG,
    revenue=DOUBLE,
    freight=DOUBLE,
    avg_order_value=DOUBLE,
    valued_orders=LONG,
)

WINDOW_COUNTS_SCHEMA = build_schema(span_start=DATE, category=STRING, order_count=LONG)
TRENDING_SCHEMA = build_schema(
    span_start=DATE, category_rank=INT, category=STRING, order_count=LONG
)


class HourlyCounts:
    """Stores deduplicated valid messages in `counted_messages` and counts in `hourly_event_counts`.

    Uses no streaming state. Redeliveries are looked up by arrival time and duplicate event ids by
    hour, so file statistics let a batch skip all history before its most delayed message.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.messages = MessageTable(
            spark, f"{folder}/counted_messages", COUNTED_MESSAGE_SCHEMA
        )
        self.counts = Table(
            spark, f"{folder}/hourly_event_counts", HOURLY_COUNTS_SCHEMA, key=["cell"]
        )

    def add(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Add the batch's new messages to the hourly counts.

        Each commit to the counts table records the last message load it includes, so a failure
        between the two writes cannot drop or double-count a message.
        """
        hourly_key = struct(date_trunc("hour", "occurred_at"), "event_type")
        valid_messages = parse_messages(
            filter_new_messages(batch_df, self.messages)
        ).filter(col("event_id").isNotNull() & has_valid_event_time())
        commit = self.messages.append(valid_messages.withColumn("cell", hourly_key))

        last_counted_load = self.counts.last_commit().notes.get("through", 0)
        uncounted = self.messages.read_loads(after=last_counted_load)
        events = self._new_events(
            uncounted.select("cell", "event_id").distinct(), last_counted_load
        )
        increments = (
            union_by_name([events, uncounted.select("cell", "msg_offset")])
            .groupBy("cell")
            .agg(
                count("event_id").alias("event_count"),
                count("msg_offset").alias("message_count"),
            )
        )
        _increment_counts(self.counts, increments, through=commit.load_no)

    def _new_events(self, events: DataFrame, last_counted_load: int) -> DataFrame:
        if not last_counted_load:
            return events
        hour = col("cell.hour_start")
        min_hour_micros = lit(events.agg(F.min(unix_micros(hour))).first()[0]).cast(
            LONG
        )
        counted = self.messages.read_loads().filter(col(LOAD_NO) <= last_counted_load)
        return find_unmatched_rows(
            events,
            counted.filter(hour >= timestamp_micros(min_hour_micros)),
            events.columns,
        )


def stream_hourly_event_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Maintain `hourly_event_counts`: distinct events and messages per event-time hour and type."""
    job = StreamJob.open(spark, out_dir, "hourly_counts", batch_size)
    hourly = HourlyCounts(spark, job.folder)
    job.drain_batches(job.messages(open_topic(spark, data_dir)), hourly.add)
    return hourly.counts.read().select("cell.*", "event_count", "message_count")


def stream_live_state_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Maintain `state_kpis`: orders, revenue, freight and average order value per customer state.

    Each order is counted once, using its first valid `order_placed` message. The streaming state
    holds one row per order.
    """
    job = StreamJob.open(spark, out_dir, "state_kpis", batch_size)
    table = Table(spark, f"{job.folder}/state_kpis", STATE_KPIS_SCHEMA)

    def update_kpis(orders: DataFrame, **notes: object) -> Commit:
        totals = (
            union_by_name([table.read(), orders])
            .groupBy("customer_state")
            .agg(
                *[F.sum(name).alias(name) for name in ("order_count", "valued_orders")],
                *[
                    from_cents(sum_cents(name)).alias(name)
                    for name in ("revenue", "freight")
                ],
            )
        )
        avg_order_value = try_divide("revenue", "valued_orders")
        return table.replace(
            totals.withColumn("avg_order_value", avg_order_value), **notes
        )

    placed_orders = (
        job.parsed(data_dir)
        .filter(
            (col("event_type") == PLACED)
            & rules.first_failed_rule(rules.serving_rules()).isNull()
        )
        .select(
            *ARRIVAL_ORDER,
            "order_id",
            "customer_state",
            lit(1).alias("order_count"),
            col("order_value").alias("revenue"),
            col("freight_value").alias("freight"),
            isnotnull("order_value").cast(LONG).alias("valued_orders"),
        )
    )
    new_orders = deduplicate_stream_by_key(placed_orders, ["order_id"], ARRIVAL_ORDER)
    job.drain_updates(new_orders, make_idempotent(table, update_kpis))
    return table.read().drop("valued_orders")


def stream_trending_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
    limit: int = 3,
) -> DataFrame:
    """Maintain `trending_categories`: the top `limit` categories by orders per 7-day sliding window.

    The streaming state holds one row per order and category, with the dates it was placed on.
    """
    job = StreamJob.open(spark, out_dir, "trending", batch_size)
    counts = Table(
        spark,
        f"{job.folder}/span_counts",
        WINDOW_COUNTS_SCHEMA,
        key=["span_start", "category"],
    )
    trending = Table(spark, f"{job.folder}/trending_categories", TRENDING_SCHEMA)

    def update_counts(batch_df: DataFrame, **notes: object) -> Commit:
        order_windows = batch_df.select(
            "category", explode("new_spans").alias("span_start")
        )
        increments = order_windows.groupBy(*counts.key).agg(
            count("*").alias("order_count")
        )
        # Materialize, since every further action on the batch would hit the state store again.
        with materialized(increments) as materialized_df:
            return _increment_counts(counts, materialized_df, **notes)

    # Counts only increase, so only a window's previous top N and changed categories need ranking.
    def update_trending(batch_df: DataFrame, batch_id: int) -> None:
        make_idempotent(counts, update_counts)(batch_df, batch_id)
        changed_counts = counts.read_loads(
            after=trending.last_commit().notes.get("through", 0)
        )
        candidates = union_by_name([changed_counts, trending.read()]).groupBy(
            *counts.key
        )
        latest_counts = candidates.agg(F.max("order_count").alias("order_count"))
        rank_order = [desc("order_count"), "category"]
        ranked = top_per_key(
            latest_counts, ["span_start"], rank_order, limit, "category_rank"
        )
        trending.replace(ranked, through=counts.last_commit().load_no)

    # In a streaming query, `current_timestamp` is constant within a micro-batch.
    occurrence = struct(
        to_date("occurred_at").alias("day"), current_timestamp().alias("batch")
    )
    prior_occurrences = F.filter("sightings", lambda x: x.batch != current_timestamp())
    new_windows = array_except(
        _window_start_dates(col("sightings")), _window_start_dates(prior_occurrences)
    )
    orders = (
        job.parsed(data_dir)
        .filter((col("event_type") == PLACED) & has_valid_event_time())
        .filter(non_empty("order_id") & non_empty("product_category"))
        .select(
            "order_id",
            col("product_category").alias("category"),
            occurrence.alias("seen"),
        )
        .groupBy("order_id", "category")
        .agg(collect_set("seen").alias("sightings"))
        .select("category", new_windows.alias("new_spans"))
    )
    job.drain_updates(orders, update_trending)
    return trending.read()


def _window_start_dates(occurrences: Column) -> Column:
    """Return the start dates of all sliding windows that contain any of the occurrences."""
    start_dates = transform(
        occurrences.day, lambda day: sequence(date_sub(day, WINDOW_DAYS - 1), day)
    )
    return flatten(start_dates)


def _increment_counts(table: Table, increments: DataFrame, **notes: object) -> Commit:
    """Add `increments`, which must be unique on the table's key, to the stored counts."""
    if table.is_empty():
        return table.append(increments, **notes)
    sums = [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.key
    ]
    with cached(increments):
        existing = prefilter_by_keys(table.read(), increments, table.key)
        return table.upsert(
            union_by_name([increments, existing]).groupBy(*table.key).agg(*sums),
            **notes,
        )
