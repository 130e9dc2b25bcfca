"""A Parquet table with atomic commits.

Each load writes to its own folder, then publishes a small commit file listing the folders in the
new snapshot. An interrupted load has no commit and is never read. Files are never modified or
deleted, so concurrent readers are unaffected. Only one writer at a time is supported.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, lit, struct
from pyspark.sql.types import StructType

from ordertrail.folders import Folder
from ordertrail.operators.frames import cached, create_empty_df
from ordertrail.operators.lookups import prefilter_by_keys, find_unmatched_rows
from ordertrail.operators.ranking import first_per_key
from ordertrail.schemas import INT, build_schema
from ordertrail.session import parquet_settings, configure_session

LOAD_NO = "load_no"

# Upserts are merge-on-read, and are compacted once this many have accumulated.
MAX_PENDING_UPSERTS = 32

# Every LOADS_PER_MERGE loads, compact the most recent consecutive loads under SMALL_LOAD_BYTES.
LOADS_PER_MERGE = 32
SMALL_LOAD_BYTES = 256 * 2**20

_DEFINITION_FILE = "table.json"


@dataclass(frozen=True)
class Commit:
    """A committed load: its row count, metadata (`notes`), and the folders in its snapshot."""

    load_no: int = 0
    rows: int = 0
    notes: dict = field(default_factory=dict)
    base: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    table_id: str = ""

    @property
    def folders(self) -> list[str]:
        """All data folders in this snapshot."""
        return self.base + self.upserts


@dataclass(frozen=True)
class Table:
    """A table at `path`. It reads as empty until the first load creates it.

    `key` lists the non-null primary key columns. Rows passed to a key-based method must have
    unique keys within that call. `partition_by`, `sort_by` and `options` control the file layout.

    A load can record commit metadata in `notes`: literals, or aggregates over the written rows.
    Each entry carries forward to later commits until another load overwrites it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[Column | str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the existing table at `path` from its saved definition."""
        commits_dir = Folder(spark, f"{path}/_commits")
        if not commits_dir.has(_DEFINITION_FILE):
            raise FileNotFoundError(f"there is no table at {path}")
        definition = json.loads(commits_dir.read_text(_DEFINITION_FILE))
        return cls(
            spark, path, StructType.fromJson(definition.pop("schema")), **definition
        )

    def last_commit(self) -> Commit:
        """Return the latest commit, or an empty one with `load_no` 0 if there are none."""
        return next(self.history(), Commit())

    def history(self) -> Iterator[Commit]:
        """Yield commits lazily, newest first."""
        commits_dir = self._commits()
        for load_no in range(_find_latest_load_no(commits_dir), 0, -1):
            yield Commit(**json.loads(commits_dir.read_text(_commit_name(load_no))))

    def exists(self) -> bool:
        """Return whether any load, even an empty one, has been committed."""
        return self.last_commit().load_no > 0

    def is_empty(self) -> bool:
        """Return whether the table has no rows, without running a Spark job."""
        return not self.last_commit().folders

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        return self.read_loads().drop(LOAD_NO)

    def read_loads(self, after: int = 0) -> DataFrame:
        """Read the current rows written after load number `after`, including `load_no`."""
        commit = self.last_commit()
        base, upserts = (
            [name for name in folders if name >= _folder_prefix(after + 1)]
            for folders in (commit.base, commit.upserts)
        )
        rows = self._scan(base)
        if upserts:
            upserts_df = self._scan(upserts)
            rows = rows.join(upserts_df.select(*self.key), list(self.key), "left_anti")
            if len(upserts) > 1:
                upserts_df = first_per_key(upserts_df, self.key, [desc(LOAD_NO)])
            rows = upserts_df.unionByName(rows)
        return rows.filter(col(LOAD_NO) > after) if after else rows

    def bookmark(self) -> str:
        """Return a bookmark for the latest commit, for incremental reads with `appended_since`."""
        last_commit = self.last_commit()
        return f"{last_commit.table_id}:{last_commit.load_no}"

    def appended_since(self, bookmark: str | None) -> DataFrame:
        """Read rows written after `bookmark`, or all rows if it is unset or from another table."""
        table_id, _, load_no = (bookmark or "").partition(":")
        is_same_table = load_no and table_id == self.last_commit().table_id
        return self.read_loads(after=int(load_no) if is_same_table else 0).drop(LOAD_NO)

    def append(self, rows: DataFrame, **notes: object) -> Commit:
        """Append rows to the table."""
        last_commit = self.last_commit()
        if last_commit.load_no % LOADS_PER_MERGE == 0:
            last_commit = self._merge_small_loads(last_commit)
        row_count, notes, new_folders = self._write(
            rows, last_commit.load_no + 1, notes
        )
        return self._commit(
            last_commit,
            row_count,
            notes,
            last_commit.base + new_folders,
            last_commit.upserts,
        )

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        return rows.join(self.read().select(*self.key), list(self.key), "left_anti")

    def insert_absent(self, rows: DataFrame, **notes: object) -> Commit:
        """Insert the rows whose key is not in the table. This is idempotent."""
        return self.append(self.absent(rows), **notes)

    def insert_absent_batch(self, batch_df: DataFrame, **notes: object) -> Commit:
        """Like `insert_absent`, but prefilter the table by the batch's keys to reduce shuffle."""
        if self.is_empty():
            return self.append(batch_df, **notes)
        with cached(batch_df.select(self.schema.names)) as rows:
            return self.append(
                find_unmatched_rows(rows, self.read(), self.key), **notes
            )

    def differing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are new or changed. The input is evaluated twice."""
        row_struct = struct(*self.schema.names).alias("_whole")
        existing_df = prefilter_by_keys(self.read(), rows, self.key).select(
            *self.key, row_struct
        )
        changed_df = rows.select("*", row_struct).join(
            existing_df, [*self.key, "_whole"], "left_anti"
        )
        return changed_df.drop("_whole")

    def upsert(self, rows: DataFrame, **notes: object) -> Commit:
        """Upsert rows by key, writing only the given rows (merge-on-read)."""
        last_commit = self.last_commit()
        if len(last_commit.upserts) >= MAX_PENDING_UPSERTS:
            last_commit = self._fold_upserts(last_commit)
        row_count, notes, new_folders = self._write(
            rows, last_commit.load_no + 1, notes
        )
        return self._commit(
            last_commit,
            row_count,
            notes,
            last_commit.base,
            last_commit.upserts + new_folders,
        )

    def replace(self, rows: DataFrame, **notes: object) -> Commit:
        """Overwrite the table with the given rows."""
        last_commit = self.last_commit()
        row_count, notes, new_folders = self._write(
            rows, last_commit.load_no + 1, notes
        )
        return self._commit(last_commit, row_count, notes, new_folders, [])

    def compact(self) -> Commit:
        """Compact all loads into one, preserving the rows and their load numbers."""
        return self.replace(self.read_loads().hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted load folders, safe to delete while no job is running."""
        active_folders = set(self.last_commit().folders)
        folder_names = Folder(self.spark, self.path).names("load=*")
        return [
            f"{self.path}/{name}" for name in folder_names if name not in active_folders
        ]

    def _merge_small_loads(self, last_commit: Commit) -> Commit:
        newest_first = reversed(last_commit.base)
        small_loads = list(
            takewhile(lambda name: self._bytes([name]) < SMALL_LOAD_BYTES, newest_first)
        )
        if len(small_loads) < 2:
            return last_commit
        rows = self._scan(small_loads).repartitionByRange(
            *self.partition_by, *self.sort_by, LOAD_NO
        )
        row_count, notes, new_folders = self._write(rows, last_commit.load_no + 1, {})
        return self._commit(
            last_commit,
            row_count,
            notes,
            last_commit.base[: -len(small_loads)] + new_folders,
            last_commit.upserts,
        )

    def _fold_upserts(self, last_commit: Commit) -> Commit:
        """Compact upserts into one load, or the whole table once they reach 25% of base size."""
        if 4 * self._bytes(last_commit.upserts) >= self._bytes(last_commit.base):
            return self.compact()
        latest_df = first_per_key(
            self._scan(last_commit.upserts), self.key, [desc(LOAD_NO)]
        )
        row_count, notes, new_folders = self._write(
            latest_df, last_commit.load_no + 1, {}
        )
        return self._commit(
            last_commit, row_count, notes, last_commit.base, new_folders
        )

    def _bytes(self, folders: Sequence[str]) -> int:
        return sum(
            Folder(self.spark, f"{self.path}/{name}").extent()[1] for name in folders
        )

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        spark = configure_session(self.spark)
        schema = build_schema(self.schema, **{LOAD_NO: INT})
        if not folders:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).select(
            schema.names
        )

    def _write(
        self, rows: DataFrame, load_no: int, notes: dict
    ) -> tuple[int, dict, list[str]]:
        """Write a load folder. Return its row count, metadata and `[folder]` (`[]` if empty)."""
        if LOAD_NO not in rows.columns:
            rows = rows.withColumn(LOAD_NO, lit(load_no))
        cast_cols = [col(column.name).cast(column.dataType) for column in self.schema]
        metrics = [
            value.alias(name)
            for name, value in notes.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        rows = rows.select(*cast_cols, LOAD_NO).observe(
            observation, count("*").alias("_rows"), *metrics
        )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        folder = f"{_folder_prefix(load_no)}-{uuid4().hex[:8]}"
        with parquet_settings(rows.sparkSession):
            writer = rows.write.options(**self.options).partitionBy(*self.partition_by)
            writer.parquet(f"{self.path}/{folder}")
        notes = notes | observation.get
        row_count = notes.pop("_rows")
        return row_count, notes, [folder] if row_count else []

    def _commit(
        self,
        last_commit: Commit,
        rows: int,
        notes: dict,
        base: list[str],
        upserts: list[str],
    ) -> Commit:
        commits_dir = self._commits()
        if not commits_dir.has(_DEFINITION_FILE):
            definition = {
                "schema": self.schema.jsonValue(),
                "key": self.key,
                "partition_by": self.partition_by,
            }
            commits_dir.publish_text(_DEFINITION_FILE, json.dumps(definition))
        table_id = last_commit.table_id or uuid4().hex
        commit = Commit(
            last_commit.load_no + 1,
            rows,
            last_commit.notes | notes,
            base,
            upserts,
            table_id,
        )
        commits_dir.publish_text(
            _commit_name(commit.load_no), json.dumps(asdict(commit))
        )
        return commit


def save_as_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the given rows and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def _find_latest_load_no(commits_dir: Folder) -> int:
    """Find the latest commit by exponential search. Numbering has no gaps, so skip the listing."""
    upper_bound = 1
    while commits_dir.has(_commit_name(upper_bound)):
        upper_bound *= 2
    load_numbers = range(1, upper_bound)
    return bisect_left(
        load_numbers,
        True,
        upper_bound // 2,
        key=lambda n: not commits_dir.has(_commit_name(n)),
    )


def _commit_name(load_no: int) -> str:
    return f"{load_no:010d}.json"


def _folder_prefix(load_no: int) -> str:
    return f"load={load_no:010d}"
