"""Producer that publishes order events from the exports to the topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple

from ordertrail.events.messages import order_messages
from ordertrail.folders import output_folder
from ordertrail.schemas import MESSAGE_SCHEMA, TIMESTAMP
from ordertrail.sources.exports import ORDER_EXPORTS, Exports
from ordertrail.sources.topic import open_topic

log = logging.getLogger(__name__)


def publish_order_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Publish order events chronologically as JSON, keyed by order; return the topic's messages.

    `out_dir` is the topic location: a folder or `kafka://servers/name`. If `partitions` is omitted,
    a folder topic gets three and a Kafka topic uses all its existing partitions.
    """
    topic = open_topic(spark, output_folder(spark, out_dir), partitions)
    sent_count = topic.send(order_messages(Exports(spark, data_dir, ORDER_EXPORTS)))
    log.info("messages sent: %d", sent_count)
    envelope_fields = ["event_id", "event_type", "occurred_at"]
    return (
        topic.read()
        .select(
            json_tuple("msg_value", *envelope_fields).alias(*envelope_fields),
            *MESSAGE_SCHEMA.names
        )
        .withColumn("occurred_at", col("occurred_at").try_cast(TIMESTAMP))
        .drop("appended_at")
    )
