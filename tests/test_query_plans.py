"""Tests for the query plan properties needed to scale to large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, md5, timestamp_seconds, when

from ordertrail.events.enrichment import enrich_orders
from ordertrail.events.envelopes import explode_lifecycle_steps
from ordertrail.events.facts import FACTS
from ordertrail.events.messages import has_valid_event_time, read_parsed
from ordertrail.operators.lookups import find_unmatched_rows
from ordertrail.reports import dashboard, event_reads
from ordertrail.schemas import EVENT_TYPE_BY_TIME_COLUMN, REVIEWED
from ordertrail.session import temporary_settings
from ordertrail.sources import parquet
from ordertrail.sources.exports import Exports, read_export
from ordertrail.stores.event_store import EventFilter, EventStore, read_stored_events


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_lines_starting_with(text, prefix_pattern):
    return re.findall(rf"^{prefix_pattern}.*", text, re.MULTILINE)


def test_lifecycle_steps_use_single_scan_without_shuffle(spark, data, plan):
    plan_text = plan(explode_lifecycle_steps(read_export(spark, data, "shop_orders")))
    assert len(find_lines_starting_with(plan_text, "ReadSchema")) == 1
    assert "Exchange" not in plan_text


def test_item_list_aggregation_is_pruned_when_unused(spark, data, plan):
    enriched = enrich_orders(Exports(spark, data))
    assert "collect_list" in plan(enriched)
    assert "collect_list" not in plan(enriched.drop("items"))


def test_time_range_read_pushes_down_filters_and_prunes_items(spark, data, plan):
    plan_text = plan(event_reads.events_in_time_range(spark, data, state="AA"))
    (filters,), (schema,) = find_lines_starting_with(
        plan_text, "PushedFilters"
    ), find_lines_starting_with(plan_text, "ReadSchema")
    assert (
        "LessThan(occurred_at" in filters
        and "EqualTo(payload.customer_state,AA)" in filters
    )
    assert "items" not in schema


def test_report_prunes_unused_payload_fields(spark, data, plan):
    (schema,) = find_lines_starting_with(
        plan(dashboard.review_score_distribution(spark, data)), "ReadSchema"
    )
    assert "payload:struct<order_id:string,review_score:int,col4:int>" in schema


def test_event_type_filter_prunes_partitions(spark, odd_data, folder, plan):
    store = EventStore(spark, folder)
    store.append(read_stored_events(spark, odd_data))
    (partition_filters,) = find_lines_starting_with(
        plan(store.read(EventFilter(REVIEWED))), "PartitionFilters"
    )
    assert REVIEWED in partition_filters


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_facts_are_partially_deduplicated_before_single_shuffle(
    spark, data, plan, fact
):
    plan_text = plan(fact.rows(read_stored_events(spark, data)))
    assert len(find_lines_starting_with(plan_text, r"\(\d+\) Exchange")) == 1
    assert "row_number(), 1, Partial" in plan_text


def test_messages_are_parsed_once_without_python_udfs(spark, data, plan):
    messages = read_parsed(spark, data)
    plan_text = plan(messages.filter(has_valid_event_time() & (col("order_value") > 0)))
    assert plan_text.count("from_json") == 1
    assert "Python" not in plan_text


def test_large_message_file_is_repartitioned_for_parallel_parsing(
    spark, data, plan, monkeypatch
):
    assert "Exchange" not in plan(read_parsed(spark, data))
    monkeypatch.setattr(parquet, "MIN_TASK_BYTES", 1_000)
    has_idle_cores = spark.sparkContext.defaultParallelism > 2
    assert ("Exchange" in plan(read_parsed(spark, data))) == has_idle_cores


def test_skew_joins_split_hot_customer_and_product_partitions(spark, plan):
    row_id = col("id").cast("string")
    skewed_key = when(col("id") % 3 == 0, "0").otherwise(row_id)
    base_df = spark.range(60_000, numPartitions=8)
    export_columns = {
        "shop_orders": {"order_id": md5(row_id), "customer_id": skewed_key}
        | dict.fromkeys(EVENT_TYPE_BY_TIME_COLUMN, timestamp_seconds("id")),
        "order_items": {"order_id": md5(row_id), "product_id": skewed_key}
        | dict.fromkeys(["order_item_id", "price", "freight_value"], col("id")),
        "shop_customers": dict.fromkeys(
            ["customer_id", "customer_state", "customer_city"], row_id
        ),
        "shop_products": dict.fromkeys(["product_id", "product_category_name"], row_id),
    }
    # Scale the thresholds to the test data, which would otherwise be small enough to broadcast.
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with temporary_settings(spark, skew_join_conf):
        tables = {
            name: base_df.withColumns(columns).drop("id")
            for name, columns in export_columns.items()
        }
        enriched = enrich_orders(tables)
        assert enriched.toArrow().num_rows == 60_000
    assert (
        len(find_lines_starting_with(plan(enriched), r"\(\d+\) \w+Join\(skew=true\)"))
        == 2
    )


def test_large_batch_lookup_prefilters_table_before_shuffle(spark, capsys):
    table, batch = (
        spark.range(n).selectExpr("md5(string(id)) AS k") for n in (10**12, 10**7)
    )
    find_unmatched_rows(batch, table, ["k"]).explain()
    plan_above_scan = capsys.readouterr().out.partition(f"Range (0, {10**12}")[0]
    _, broadcast_join, plan_below_join = plan_above_scan.rpartition("BroadcastHashJoin")
    assert broadcast_join and "Exchange" not in plan_below_join
