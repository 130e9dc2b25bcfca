"""Stream lifecycle events from order files as they arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ordertrail.events.envelopes import explode_lifecycle_steps
from ordertrail.events.rules import filter_valid
from ordertrail.operators.frames import materialized
from ordertrail.operators.lookups import prefilter_by_keys
from ordertrail.schemas import STRING, TIMESTAMP, build_schema
from ordertrail.sources.deliveries import (
    DELIVERY_ORDER,
    parse_order_records,
    stream_deliveries,
)
from ordertrail.sources.exports import read_export
from ordertrail.stores.table import Commit, Table
from ordertrail.streaming.runner import (
    StreamJob,
    deduplicate_stream_by_key,
    make_idempotent,
)

log = logging.getLogger(__name__)

FILE_EVENT_SCHEMA = build_schema(
    order_id=STRING,
    event_type=STRING,
    occurred_at=TIMESTAMP,
    customer_id=STRING,
    order_status=STRING,
    file_name=STRING,
)

_EVENT_KEY = ["order_id", "event_type"]


def stream_order_file_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Append previously unseen lifecycle steps from new order files to `file_events`.

    A step is skipped if the order export or an earlier record already has a timestamp for it.
    Files are processed in order of landing time, then name, `batch_size` at a time.
    """
    job = StreamJob.open(spark, out_dir, "order_files", batch_size)
    table = Table(spark, f"{job.folder}/file_events", FILE_EVENT_SCHEMA, key=_EVENT_KEY)
    orders_df = read_export(spark, data_dir, "shop_orders")

    def append_new_events(batch_df: DataFrame, **notes: object) -> Commit:
        # Materialize the batch, since each reuse would otherwise rerun the stateful operator.
        with materialized(batch_df) as materialized_df:
            known_steps_df = explode_lifecycle_steps(
                prefilter_by_keys(orders_df, materialized_df, ["order_id"])
            )
            commit = table.append(
                materialized_df.join(known_steps_df, _EVENT_KEY, "left_anti"), **notes
            )
        log.info("new lifecycle events: %d", commit.rows)
        return commit

    files_df = job.in_batches(
        stream_deliveries(spark, data_dir), ["landed_at", "file_name"]
    )
    exploded_df = explode_lifecycle_steps(filter_valid(parse_order_records(files_df)))
    steps_df = exploded_df.select(*FILE_EVENT_SCHEMA.names, "landed_at", "record_no")
    job.drain_updates(
        deduplicate_stream_by_key(steps_df, _EVENT_KEY, DELIVERY_ORDER),
        make_idempotent(table, append_new_events),
    )
    return table.read()
