"""Structured Streaming readers for file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ordertrail.folders import Folder
from ordertrail.session import configure_session

# By default, Spark skips new files modified over a week before the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that ingests every new file, regardless of modification time."""
    return configure_session(spark).readStream.option("maxFileAge", _MAX_FILE_AGE)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet file or a folder of Parquet files as a stream."""
    parent, name = path.rsplit("/", 1)
    if not Folder(spark, parent).has(name):
        raise FileNotFoundError(f"there is nothing at {path}")
    # Use a glob that matches only this path. Unlike a plain path, it can refer to a single file,
    # and it lets a stream finish a micro-batch that it started on different files.
    return (
        create_file_stream_reader(spark).schema(schema).parquet(f"{parent}/{{{name}}}")
    )
