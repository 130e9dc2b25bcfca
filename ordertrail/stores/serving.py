"""The serving layer: three fact tables in one folder, populated from stored events."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from ordertrail.events.facts import EVENT_FACTS, FACTS, ITEM_FACTS, FactDefinition
from ordertrail.operators.frames import count_by, union_by_name
from ordertrail.schemas import FCT_ORDER_ITEMS_SCHEMA, INT, LONG, STRING, build_schema
from ordertrail.session import map_concurrently
from ordertrail.stores.event_store import EventFilter, EventStore
from ordertrail.stores.table import Commit, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncOutcome:
    """Row counts from syncing one fact table. `skipped` counts invalid rows by reason."""

    offered: int
    skipped: dict[str, int]
    inserted: int

    @property
    def ignored(self) -> int:
        """Number of valid rows ignored because of a duplicate key."""
        return self.offered - self.inserted


# Keyed by table name.
SyncOutcomes = dict[str, SyncOutcome]


class ServingLayer:
    """Manages the fact tables in `folder`. Each table is created on its first sync."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.unkeyed_items = Table(
            spark,
            f"{folder}/quarantine_order_items",
            build_schema(
                FCT_ORDER_ITEMS_SCHEMA, store_seq=LONG, list_index=INT, reason=STRING
            ),
            key=["store_seq", "list_index"],
        )

    def read(self, fact: FactDefinition) -> DataFrame:
        """Read a fact table."""
        return self._table(fact).read()

    def register_views(self) -> None:
        """Register the current snapshot of each fact table as a temp view of the same name."""
        for fact in FACTS:
            self.read(fact).createOrReplaceTempView(fact.name)

    def sync(
        self,
        events: DataFrame,
        facts: Sequence[FactDefinition] = FACTS,
        run_id: str | None = None,
    ) -> SyncOutcomes:
        """Insert fact rows with new keys, leaving existing rows unchanged.

        Restarting an interrupted run with the same `run_id` skips the tables it already
        completed and reports their original outcomes.
        """

        def sync_table(fact: FactDefinition, table: Table, **notes: object) -> Commit:
            return table.insert_absent(
                fact.rows(events), **notes, **self._vet(fact, events)
            )

        return self._fill(facts, run_id, sync_table)

    def catch_up(
        self,
        store: EventStore,
        facts: Sequence[FactDefinition] = FACTS,
        run_id: str | None = None,
    ) -> SyncOutcomes:
        """Like `sync`, but incremental: each table reads only events added since its bookmark."""
        bookmark = store.table.bookmark()

        def sync_table_incrementally(
            fact: FactDefinition, table: Table, **notes: object
        ) -> Commit:
            prev_bookmark = table.last_commit().notes.get("bookmark")
            events = store.read(EventFilter(fact.event_type), prev_bookmark)
            notes |= self._vet(fact, events)
            return table.insert_absent_batch(
                fact.stored_rows(events), bookmark=bookmark, **notes
            )

        return self._fill(facts, run_id, sync_table_incrementally)

    def breakdown(self) -> DataFrame:
        """Return row counts per table, largest first, with `fct_events` split by event type."""
        count_dfs = [
            self.read(fact)
            .groupBy(["event_type"] if fact is EVENT_FACTS else [])
            .agg(lit(fact.name).alias("fact_table"), count("*").alias("row_count"))
            for fact in FACTS
        ]
        return (
            union_by_name(count_dfs)
            .select("fact_table", "event_type", "row_count")
            .orderBy(desc("row_count"), "fact_table", "event_type")
        )

    def _fill(
        self,
        facts: Sequence[FactDefinition],
        run_id: str | None,
        load_fn: Callable[..., Commit],
    ) -> SyncOutcomes:
        def load_fact_table(fact: FactDefinition) -> SyncOutcome:
            table = self._table(fact)
            notes = table.last_commit().notes
            if run_id is None or notes.get("run_id") != run_id:
                notes = load_fn(
                    fact, table, run_id=run_id, inserted=count("*"), synced=True
                ).notes
            return SyncOutcome(notes["offered"], notes["skipped"], notes["inserted"])

        outcomes_by_fact = map_concurrently(self.spark, load_fact_table, facts)
        outcomes = {fact.name: outcome for fact, outcome in outcomes_by_fact.items()}
        for name, outcome in outcomes.items():
            log.info("%s: %s", name, outcome)
        return outcomes

    def _vet(self, fact: FactDefinition, events: DataFrame) -> dict[str, object]:
        """Count valid and invalid candidate rows, and quarantine items with a missing key.

        Counts come from a separate column-pruned scan. Metrics collected before the write's
        shuffle would overcount whenever tasks are recomputed after an executor is lost.
        """
        candidates_df = fact.candidates(events)
        counts_by_reason = count_by(candidates_df, "reason")
        if fact is ITEM_FACTS and "missing_key" in counts_by_reason:
            missing_key_df = candidates_df.filter(col("reason") == "missing_key")
            self.unkeyed_items.insert_absent(missing_key_df.hint("rebalance"))
        return {"offered": counts_by_reason.pop(None, 0), "skipped": counts_by_reason}

    def _table(self, fact: FactDefinition) -> Table:
        return fact.table(self.spark, self.folder)
