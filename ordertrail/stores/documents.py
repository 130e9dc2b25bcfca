"""Bulk writes to an external data store, using caller-supplied connections."""

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from itertools import islice
from typing import Any, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json

from ordertrail.schemas import INT, LONG, TIMESTAMP

# Pickle this module by value so executors can run its code without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CHUNK_SIZE = 1_000

# Spark's default format truncates timestamps to milliseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Opens a connection. The factory is serialized and called on the executors.
ConnectionFactory = Callable[[], Any]


class Connection(Protocol):
    """A connection to an external data store."""

    def insert_many(self, documents: list[dict]) -> int:
        """Insert documents, skipping any the store rejects, and return the number inserted."""

    def close(self) -> None:
        """Release the connection."""


@dataclass(frozen=True)
class LoadTally:
    """Bulk load metrics: rows submitted, rows the store reports inserted, and max chunk size."""

    offered: int
    inserted: int
    largest_chunk: int

    def __add__(self, other: "LoadTally") -> "LoadTally":
        return LoadTally(
            self.offered + other.offered,
            self.inserted + other.inserted,
            max(self.largest_chunk, other.largest_chunk),
        )

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return the metrics as a single-row DataFrame."""
        return spark.range(1, numPartitions=1).select(
            lit(self.offered).cast(LONG).alias("offered"),
            lit(self.inserted).cast(LONG).alias("inserted"),
            lit(self.offered - self.inserted).cast(LONG).alias("refused"),
            lit(self.largest_chunk).cast(INT).alias("largest_chunk"),
        )


def write_in_chunks(
    df: DataFrame,
    connect: Callable[[], Connection],
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> LoadTally:
    """Write each row to the store as a nested dict, using one connection per task.

    Rows are not shuffled, and each task holds at most one Arrow batch in memory. A retried task
    resends its documents, so the store should reject duplicate keys.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    timestamp_cols = [
        column.name for column in df.schema if column.dataType == TIMESTAMP
    ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _decode_documents(batches, timestamp_cols)
        chunk = list(islice(documents, chunk_size))
        if not chunk:
            return
        metrics = {"offered": 0, "inserted": 0, "largest_chunk": len(chunk)}
        with closing(connect()) as connection:
            while chunk:
                metrics["offered"] += len(chunk)
                metrics["inserted"] += connection.insert_many(chunk)
                chunk = list(islice(documents, chunk_size))
        yield pa.RecordBatch.from_pylist([metrics])

    # Python builds nested dicts several times faster from JSON than from Arrow structs.
    json_options = {"timestampFormat": JSON_TIME_FORMAT, "ignoreNullFields": "false"}
    totals_df = (
        df.select(to_json(struct("*"), json_options))
        .mapInArrow(write_partition, "offered long, inserted long, largest_chunk long")
        .agg(F.sum("offered"), F.sum("inserted"), F.max("largest_chunk"))
    )
    return LoadTally(*[value or 0 for value in totals_df.first()])


def _decode_documents(
    batches: Iterator[pa.RecordBatch], timestamp_cols: Sequence[str]
) -> Iterator[dict]:
    for batch in batches:
        for json_str in batch.column(0).to_pylist():
            document = json.loads(json_str)
            for name in timestamp_cols:
                document[name] = document[name] and datetime.fromisoformat(
                    document[name]
                )
            yield document
