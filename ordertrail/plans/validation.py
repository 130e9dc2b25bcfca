"""Jobs that validate events and quarantine the failures."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, try_divide, when

from ordertrail.defaults import NOW
from ordertrail.events import rules
from ordertrail.folders import output_folder
from ordertrail.functions.times import timestamp_literal
from ordertrail.operators.frames import rows_of, union_by_name
from ordertrail.schemas import REVIEWED, STORED_EVENT_SCHEMA, STRING, build_schema
from ordertrail.session import run_concurrently
from ordertrail.stores.event_store import EventFilter, read_stored_events
from ordertrail.stores.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Valid and rejected events. Both keep all input columns; `rejected` also has `reason`."""

    valid: DataFrame
    rejected: DataFrame
    total: int
    dropped: int

    @property
    def passed(self) -> int:
        """The number of valid events."""
        return self.total - self.dropped

    @property
    def percent_dropped(self) -> float | None:
        """The percentage of events rejected, or None if there were no events."""
        return 100 * self.dropped / self.total if self.total else None

    def verdicts(self) -> DataFrame:
        """Return the union of valid and rejected events, with `reason` and `is_valid`."""
        return union_by_name([self.rejected, self.valid]).withColumn(
            "is_valid", isnull("reason")
        )


def apply_event_rules(events: DataFrame, as_of: str = NOW) -> DataFrame:
    """Add a rejection `reason`, using review rules for reviews and order rules for other events."""
    reason = when(
        rules.is_review(), rules.first_failed_rule(rules.review_rules())
    ).otherwise(rules.first_failed_rule(rules.order_rules(timestamp_literal(as_of))))
    return rules.with_payload_fields(events).select(
        *events.columns, reason.alias("reason")
    )


def validate_events(
    events: DataFrame, quarantine_path: str, as_of: str = NOW
) -> ValidationResult:
    """Split events into valid and rejected, overwriting the quarantine table with the latter."""
    checked_events = apply_event_rules(events, as_of)
    quarantine = Table(
        events.sparkSession, quarantine_path, build_schema(events.schema, reason=STRING)
    )
    rejected = rules.filter_rejected(checked_events).hint("rebalance")
    quarantine_commit, total = run_concurrently(
        quarantine.spark, lambda: quarantine.replace(rejected), events.count
    )
    result = ValidationResult(
        rules.filter_valid(checked_events),
        quarantine.read(),
        total,
        quarantine_commit.rows,
    )
    log.info(
        "validation: %d of %d passed, %d dropped (%.1f%%)",
        result.passed,
        result.total,
        result.dropped,
        result.percent_dropped or 0,
    )
    return result


def validate_order_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = NOW
) -> DataFrame:
    """Validate every stored order event. Failures go to `quarantine_order_events`."""
    events = read_stored_events(spark, data_dir).filter(~rules.is_review())
    quarantine_path = f"{output_folder(spark, out_dir)}/quarantine_order_events"
    checked_events = validate_events(events, quarantine_path, as_of).verdicts()
    return checked_events.select(
        "store_seq",
        "event_id",
        "event_type",
        "occurred_at",
        "payload.order_id",
        "is_valid",
        "reason",
    )


def validate_review_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every stored review event. Failures go to `quarantine_review_events`."""
    events = read_stored_events(spark, data_dir, EventFilter(REVIEWED))
    quarantine_path = f"{output_folder(spark, out_dir)}/quarantine_review_events"
    checked_events = validate_events(events, quarantine_path).verdicts()
    return checked_events.select(
        "store_seq",
        "event_id",
        "payload.order_id",
        "payload.review_id",
        rules.stored_score().alias("review_score"),
        "is_valid",
        "reason",
    )


class ValidatedEvents:
    """Stored order events, split into `valid_order_events` and quarantined `held_order_events`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.valid = Table(
            spark,
            f"{folder}/valid_order_events",
            STORED_EVENT_SCHEMA,
            key=["store_seq"],
        )
        self.held = Table(
            spark,
            f"{folder}/held_order_events",
            build_schema(STORED_EVENT_SCHEMA, reason=STRING),
        )

    def admit(self, events: DataFrame, now: Column) -> None:
        """Validate the order events above the `store_seq` high-water mark.

        Quarantined events are committed last, together with the new high-water mark. A retry after
        an interruption skips the valid events that were already written.
        """
        if (
            high_water_mark := self.held.last_commit().notes.get("through")
        ) is not None:
            events = events.filter(col("store_seq") > high_water_mark)
        max_store_seq = events.agg(F.max("store_seq")).first()[0]
        if max_store_seq is not None:
            checked_events = _apply_order_rules(events.filter(~rules.is_review()), now)
            self.valid.insert_absent_batch(rules.filter_valid(checked_events))
            self.held.append(
                rules.filter_rejected(checked_events).hint("rebalance"),
                through=max_store_seq,
            )

    def release(self, now: Column) -> DataFrame:
        """Revalidate quarantined events and move those that now pass to the valid table.

        Returns all revalidated events with their previous and current rejection reasons.
        """
        checked_events = _apply_order_rules(
            self.held.read().withColumnRenamed("reason", "first_reason"), now
        )
        release_commit = self.valid.insert_absent_batch(
            rules.filter_valid(checked_events)
        )
        quarantine_commit = self.held.replace(rules.filter_rejected(checked_events))
        log.info(
            "events released: %d, still held: %d",
            release_commit.rows,
            quarantine_commit.rows,
        )
        return checked_events


def _apply_order_rules(events: DataFrame, now: Column) -> DataFrame:
    return rules.with_rejection_reason(
        rules.with_payload_fields(events), rules.order_rules(now)
    )


def release_quarantined_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = NOW
) -> DataFrame:
    """Release quarantined order events that are valid at `as_of`, then validate new events.

    The `ValidatedEvents` tables persist across runs. Returns the events that were quarantined at
    the start of this run, with their previous and current rejection reasons.
    """
    validated = ValidatedEvents(spark, output_folder(spark, out_dir))
    now = timestamp_literal(as_of)
    rechecked_events = validated.release(now)
    validated.admit(read_stored_events(spark, data_dir), now)
    return rechecked_events.select(
        "store_seq",
        "event_id",
        "event_type",
        "occurred_at",
        "order_id",
        "first_reason",
        "reason",
        isnull("reason").alias("released"),
        now.alias("checked_at"),
    )


def validation_report(
    spark: SparkSession, data_dir: str, as_of: str = NOW
) -> DataFrame:
    """Count the stored events that fail validation, per rule and per rule set, in a single pass."""
    rule_sets = {
        "orders": (~rules.is_review(), rules.order_rules(timestamp_literal(as_of))),
        "reviews": (rules.is_review(), rules.review_rules()),
    }
    counts: dict[str, Column] = {}
    report_rows = []
    for rule_set, (is_applicable, rule_conditions) in rule_sets.items():
        counts[rule_set] = count_if(is_applicable)
        any_rule = {"any": rules.first_failed_rule(rule_conditions).isNotNull()}
        for name, is_violated in (rule_conditions | any_rule).items():
            counts[f"{rule_set}_{name}"] = count_if(is_applicable & is_violated)
            report_rows.append(
                {
                    "rule_set": rule_set,
                    "rule_name": name,
                    "checked": col(rule_set),
                    "failed": col(f"{rule_set}_{name}"),
                }
            )
    return (
        rules.with_payload_fields(read_stored_events(spark, data_dir))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select(rows_of(report_rows))
        .withColumn("passed", col("checked") - col("failed"))
        .withColumn("failed_pct", try_divide(col("failed") * 100, "checked"))
    )
