"""Export the fact tables to a relational database for dashboards that cannot read Parquet.

Works with any DB-API driver whose database supports `ON CONFLICT DO NOTHING`. Spark's JDBC writer
only issues plain inserts, so a rerun or task retry would violate the primary key constraint.
"""

import sys
from contextlib import closing
from dataclasses import replace
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ordertrail.events.facts import FactDefinition
from ordertrail.schemas import DOUBLE, INT, STRING, TIMESTAMP
from ordertrail.stores.documents import ConnectionFactory, LoadTally, write_in_chunks

# Pickle this module by value so executors can run its code without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SQL_TYPES = {
    STRING: "TEXT",
    INT: "INTEGER",
    DOUBLE: "DOUBLE PRECISION",
    TIMESTAMP: "TIMESTAMP WITH TIME ZONE",
}


def build_create_table_sql(fact: FactDefinition, table_name: str | None = None) -> str:
    """Build the `CREATE TABLE IF NOT EXISTS` DDL for a fact, optionally under another name."""
    column_defs = [
        f"{column.name} {_SQL_TYPES[column.dataType]}" for column in fact.schema
    ]
    primary_key = f"PRIMARY KEY ({', '.join(fact.key)})"
    return f"CREATE TABLE IF NOT EXISTS {table_name or fact.name} ({', '.join([*column_defs, primary_key])})"


def copy_to_database(
    fact: FactDefinition,
    df: DataFrame,
    connect: ConnectionFactory,
    placeholder: str = "%s",
) -> LoadTally:
    """Create the fact table if needed and atomically insert the rows with new keys.

    Tasks write to a per-load staging table, which is copied to the target in one transaction.
    Each task opens one connection, so use `df.coalesce(n)` to limit connections. `placeholder` is
    the driver's bind parameter marker.
    """
    staging_table = f"{fact.name}_load_{uuid4().hex[:12]}"
    columns = ", ".join(fact.schema.names)
    placeholders = ", ".join([placeholder] * len(fact.schema))
    stage_sql = f"INSERT INTO {staging_table} ({columns}) VALUES ({placeholders}) ON CONFLICT DO NOTHING"
    # Without a WHERE clause, some databases parse ON as the start of a join condition.
    publish_sql = (
        f"INSERT INTO {fact.name} ({columns}) SELECT {columns} FROM {staging_table} WHERE TRUE "
        "ON CONFLICT DO NOTHING"
    )
    _execute_transaction(
        connect,
        build_create_table_sql(fact),
        build_create_table_sql(fact, staging_table),
    )
    try:
        metrics = write_in_chunks(
            df.select(fact.schema.names), lambda: _Inserter(connect(), stage_sql)
        )
        return replace(metrics, inserted=_execute_transaction(connect, publish_sql))
    finally:
        _execute_transaction(connect, f"DROP TABLE {staging_table}")


def _execute_transaction(connect: ConnectionFactory, *statements: str) -> int:
    """Run statements in one transaction and return the last statement's affected row count."""
    with closing(connect()) as database:
        cursor = database.cursor()
        for statement in statements:
            cursor.execute(statement)
        database.commit()
        return cursor.rowcount


class _Inserter:
    """Executes a parameterized statement for each row, using one transaction per chunk."""

    def __init__(self, database: Any, statement: str):
        self._database = database
        self._statement = statement

    def insert_many(self, documents: list[dict]) -> int:
        cursor = self._database.cursor()
        cursor.executemany(
            self._statement, [list(document.values()) for document in documents]
        )
        self._database.commit()
        return cursor.rowcount

    def close(self) -> None:
        self._database.close()
