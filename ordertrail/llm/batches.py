"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields name-to-column mappings that are cast to `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[object, pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `func` with each `key` value and its rows from both sides, which must fit in memory."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_cogroup(
        group_key: tuple, left_table: pa.Table, right_table: pa.Table
    ) -> pa.Table:
        results = func(group_key[0].as_py(), left_table, right_table)
        batches = [
            pa.record_batch(dict(columns), schema=arrow_schema) for columns in results
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, spark_schema)
    )


def iter_records(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, materializing about `CHUNK_BYTES` of data at a time."""
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()


def text_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches on row boundaries into chunks of one `text` plus at most `chunk_bytes`."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        target_bytes = end_offsets[-1] // (end_offsets[-1] // chunk_bytes + 1) + 1
        split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)


def arrow_filesystem(uri: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at a shared folder's Spark URI, for use in tasks."""
    filesystem, path = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://"), safe="/:@")
    )
    return fs.SubTreeFileSystem(path, filesystem)


def to_bytes(texts: pa.Array) -> list[bytes]:
    """Return each string's raw bytes. Spark does not guarantee that they are valid UTF-8."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def iter_numpy_views(list_array: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each numeric list as a zero-copy NumPy view of the batch's memory."""
    values = list_array.values.to_numpy()
    return (
        values[start:stop] for start, stop in pairwise(list_array.offsets.to_pylist())
    )


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
