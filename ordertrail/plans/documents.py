"""Export stored events as documents to JSON files or a document store."""

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from ordertrail.events.rules import stored_score
from ordertrail.folders import output_folder
from ordertrail.schemas import ENVELOPE_SCHEMA, LONG, PAYLOAD_SCHEMA, build_schema
from ordertrail.session import configure_session
from ordertrail.stores.documents import (
    DEFAULT_CHUNK_SIZE,
    JSON_TIME_FORMAT,
    ConnectionFactory,
    write_in_chunks,
)
from ordertrail.stores.event_store import read_stored_events

_HEADER_SCHEMA = build_schema(build_schema(store_seq=LONG), ENVELOPE_SCHEMA)
DOCUMENT_SCHEMA = build_schema(
    _HEADER_SCHEMA,
    payload=StructType([field for field in PAYLOAD_SCHEMA if field.name != "col4"]),
)


def dump_documents(events: DataFrame, path: str) -> int:
    """Write stored events to a new directory as JSON Lines and return the row count.

    Legacy review scores are migrated from `col4` to `review_score`.
    """
    payload = (
        col("payload").withField("review_score", stored_score()).dropFields("col4")
    )
    observation = Observation()
    documents = events.withColumn("payload", payload).observe(
        observation, count("*").alias("rows")
    )
    documents.write.json(path, timestampFormat=JSON_TIME_FORMAT)
    return observation.get["rows"]


def restore_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON dump. A malformed line fails the read instead of becoming a row of nulls."""
    return configure_session(spark).read.json(
        path, schema=DOCUMENT_SCHEMA, mode="FAILFAST"
    )


def event_documents_json_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dump the event store to a new `dump-<id>` directory, restore it, and verify the row count.

    Returns the restored events, flattened.
    """
    path = f"{output_folder(spark, out_dir)}/dump-{uuid4().hex[:8]}"
    written_count = dump_documents(read_stored_events(spark, data_dir), path)
    documents = restore_documents(spark, path)
    if (restored_count := documents.count()) != written_count:
        raise RuntimeError(
            f"{path}: {written_count} documents written but {restored_count} restored"
        )
    has_payload = col("payload").isNotNull().alias("has_payload")
    return documents.select(*_HEADER_SCHEMA.names, has_payload, "payload.*")


def write_documents_in_chunks(
    spark: SparkSession,
    data_dir: str,
    connect: ConnectionFactory,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Bulk-load the stored events into a caller-supplied document store and return the counts.

    `connect` opens a `stores.documents.Connection`. Rejected documents do not fail the load.
    """
    return write_in_chunks(
        read_stored_events(spark, data_dir), connect, chunk_size
    ).as_row(spark)
