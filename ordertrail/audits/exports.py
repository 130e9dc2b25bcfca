"""Data quality checks for export issues that a load would silently ignore."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField

from ordertrail.defaults import NOW
from ordertrail.functions.money import to_cents, from_cents
from ordertrail.functions.times import timestamp_literal
from ordertrail.operators.frames import materialize, rows_of, union_by_name
from ordertrail.schemas import (
    DOUBLE,
    EXPORT_SCHEMAS,
    INT,
    EVENT_TYPE_BY_TIME_COLUMN,
    LINE_KEY,
    LONG,
    STRING,
    TIMESTAMP,
)
from ordertrail.sources.exports import Exports, read_export


class Link(NamedTuple):
    """A foreign key relationship: table `origin` references table `target` on `id_column`."""

    origin: str
    target: str
    id_column: str


LINKS = {
    "order_customer": Link("shop_orders", "shop_customers", "customer_id"),
    "item_product": Link("order_items", "shop_products", "product_id"),
    "item_order": Link("order_items", "shop_orders", "order_id"),
    "review_order": Link("order_reviews", "shop_orders", "order_id"),
    "order_item": Link("shop_orders", "order_items", "order_id"),
    "order_review": Link("shop_orders", "order_reviews", "order_id"),
}


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null, matched or dangling foreign keys for each export relationship.

    Avoids joins by counting each id's occurrences per table in a single aggregation.
    """
    exports = Exports(spark, data_dir)
    id_columns = {link.id_column for link in LINKS.values()}
    ids = union_by_name(
        exports[table].select(
            rows_of(
                {"table": table, "id_column": name, "id": col(name)}
                for name in schema.names
                if name in id_columns
            )
        )
        for table, schema in EXPORT_SCHEMAS.items()
    )
    id_counts = ids.groupBy("id_column", "id").agg(
        *[count_if(col("table") == table).alias(table) for table in EXPORT_SCHEMAS]
    )
    metrics = [_link_metrics(name, link) for name, link in LINKS.items()]
    return id_counts.agg(array(*metrics).alias("links")).select(inline("links"))


def _link_metrics(name: str, link: Link) -> Column:
    in_origin = (col("id_column") == link.id_column) & (col(link.origin) > 0)
    has_id = col("id").isNotNull()
    is_dangling = has_id & (col(link.target) == 0)

    def count_rows(condition: Column) -> Column:
        return zeroifnull(F.sum(when(in_origin & condition, col(link.origin))))

    return struct(
        lit(name).alias("link_name"),
        count_rows(lit(True)).alias("row_count"),
        count_rows(~has_id).alias("null_rows"),
        count_rows(has_id & ~is_dangling).alias("matched_rows"),
        count_rows(is_dangling).alias("dangling_rows"),
        count_if(in_origin & is_dangling).alias("dangling_ids"),
    )


def audit_item_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order line keys and the revenue lost by loading only the cheapest line."""
    keyed_lines = read_export(spark, data_dir, "order_items").dropna(subset=LINE_KEY)
    # Duplicate keys are rare, so prefilter to their lines by shuffling only the key hashes.
    lines = keyed_lines.withColumn("key_hash", xxhash64(*LINE_KEY))
    duplicate_hashes = materialize(
        lines.groupBy("key_hash").count().filter(col("count") > 1)
    )
    return (
        lines.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            count_distinct(struct("price", "freight_value")).alias("variants"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            from_cents(F.sum(to_cents("price")) - F.min(to_cents("price"))).alias(
                "excess_value"
            ),
        )
        .filter(col("line_count") > 1)
    )


def audit_lifecycle_times(
    spark: SparkSession, data_dir: str, as_of: str = NOW
) -> DataFrame:
    """Find lifecycle steps that are skipped, out of sequence or future-dated."""
    timestamps = [col(name) for name in EVENT_TYPE_BY_TIME_COLUMN]
    null_timestamp = lit(None).cast(TIMESTAMP)
    steps = rows_of(
        {
            "event_type": event_type,
            "occurred_at": timestamps[step_index],
            "previous_at": coalesce(*reversed(timestamps[:step_index]), null_timestamp),
            "next_at": coalesce(*timestamps[step_index + 1 :], null_timestamp),
        }
        for step_index, event_type in enumerate(EVENT_TYPE_BY_TIME_COLUMN.values())
    )
    time = col("occurred_at")
    findings = array(
        when(time.isNull() & col("next_at").isNotNull(), "skipped"),
        when(time < col("previous_at"), "out_of_sequence"),
        when(time > timestamp_literal(as_of), "future"),
    )
    return (
        read_export(spark, data_dir, "shop_orders")
        .select("order_id", steps)
        .select(
            "order_id",
            "event_type",
            explode(findings).alias("finding"),
            time,
            "previous_at",
        )
        .filter(col("finding").isNotNull())
    )


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: null count, distinct count and top value frequency.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    exports = Exports(spark, data_dir)
    column_ids = count()
    columns = {
        table: {next(column_ids): field for field in EXPORT_SCHEMAS[table]}
        for table in EXPORT_SCHEMAS
    }
    unpivoted = union_by_name(
        exports[table].select(
            rows_of(
                {"column_no": column_id} | _typed_value_columns(field)
                for column_id, field in fields.items()
            )
        )
        for table, fields in columns.items()
    )
    has_value = isnotnull("text") | isnotnull("whole") | isnotnull("real")
    metrics = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~has_value, col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.max(when(has_value, col("count"))).alias("top_count"),
        )
    )
    column_names = spark.range(1).select(
        rows_of(
            {"column_no": column_id, "table_name": table, "column_name": field.name}
            for table, fields in columns.items()
            for column_id, field in fields.items()
        )
    )
    return (
        column_names.join(metrics, "column_no", "left")
        .drop("column_no")
        .fillna(0)
        .withColumn("is_key", col("distinct_count") == col("row_count"))
    )


def _typed_value_columns(field: StructField) -> dict[str, Column]:
    """Map a field to the value column for its type, so mixed types unpivot into one schema."""
    value = unix_micros(field.name) if field.dataType == TIMESTAMP else col(field.name)
    target_col = {STRING: "text", INT: "whole", TIMESTAMP: "whole", DOUBLE: "real"}[
        field.dataType
    ]
    return {
        name: lit(value if name == target_col else None).cast(data_type)
        for name, data_type in {"text": STRING, "whole": LONG, "real": DOUBLE}.items()
    }
