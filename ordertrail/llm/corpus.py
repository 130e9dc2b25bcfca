"""Document table conventions and helpers shared by all operators.

A document has a `doc_id` and a `text`. Null text is treated as empty. Ids may be null or duplicated,
so results are joined to documents on both id and text. Other columns are read only if an operator
references them, and are kept apart from its intermediate columns to avoid name collisions.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from ordertrail.operators.frames import materialize, materialized, union_by_name
from ordertrail.operators.lookups import split_by_keys
from ordertrail.session import configure_session, temporary_settings
from ordertrail.sources.parquet import repartition_if_needed

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_if_needed(configure_session(spark).read.parquet(path), path)


def document_text(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit("")).alias("text")


def document_key(docs: DataFrame) -> Column:
    """Return a non-null composite key of id and text hash. Duplicate rows share the same key."""
    doc_id = docs["doc_id"].cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(document_text(docs)).alias("text_hash")).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `key` and `text` of each document."""
    return docs.select(document_key(docs), document_text(docs))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each document's `key`, with all its columns nested in the struct `row`."""
    return docs.select(document_key(docs), struct("*").alias("row"))


def left_join_findings(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `findings` on `key`, skipping the shuffle for rows that cannot match."""
    candidates, unmatched = split_by_keys(rows, findings, ["key"])
    return union_by_name([candidates.join(findings, "key", "left"), unmatched])


def exclude_by_key(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti join the documents with `exclusions` on `key`, leaving the remaining rows unchanged."""
    keys = materialize_and_clean_shuffles(exclusions.select("key").distinct())
    candidates, unmatched = split_by_keys(keyed_rows(docs), keys, ["key"])
    return union_by_name([candidates.join(keys, "key", "left_anti"), unmatched]).select(
        "row.*"
    )


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared storage and delete the upstream shuffle files.

    These shuffles are as large as the corpus and would otherwise accumulate on executor disks.
    """
    with temporary_settings(
        configure_session(rows.sparkSession), _SHUFFLE_CLEANUP_CONF
    ):
        return materialize(rows)


@contextmanager
def settled(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_and_clean_shuffles`, but also delete the written files on context exit."""
    with ExitStack() as stack:
        with temporary_settings(
            configure_session(rows.sparkSession), _SHUFFLE_CLEANUP_CONF
        ):
            materialized_df = stack.enter_context(materialized(rows))
        yield materialized_df
