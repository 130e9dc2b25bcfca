"""Validation rules.

A rule set maps each rejection reason, in order of precedence, to the condition under which a row
fails the rule. Conditions reference top-level columns, so the same set works for stored events (see
`with_payload_fields`) and parsed messages. A condition that evaluates to null counts as a pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from ordertrail.functions.text import non_empty
from ordertrail.schemas import REVIEWED

Rules = dict[str, Column]

MIN_SCORE = 1
MAX_SCORE = 5

# Scores at or below this threshold count as low.
LOW_SCORE_THRESHOLD = 2


def is_review() -> Column:
    """Check whether an event is a review. Any other type, including null, is an order event."""
    return col("event_type").eqNullSafe(REVIEWED)


def has_valid_score() -> Column:
    """Check whether `review_score` is within the valid range."""
    return col("review_score").between(MIN_SCORE, MAX_SCORE)


def stored_score() -> Column:
    """Return a stored review's score. Legacy loads left it null or 0 and wrote `col4` instead."""
    return coalesce(nullif("payload.review_score", lit(0)), "payload.col4")


def with_payload_fields(events: DataFrame) -> DataFrame:
    """Flatten the payload into columns, reading the score from its current or legacy field."""
    return events.select("*", "payload.*").withColumn("review_score", stored_score())


def serving_rules() -> Rules:
    """Return the rules an order event must pass to become a fact. Event time is not checked."""
    return {
        "missing_order_id": ~non_empty("order_id"),
        "missing_customer_id": ~non_empty("customer_id"),
        "negative_value": col("order_value") < 0,
    }


def order_rules(now: Column) -> Rules:
    """Return the serving rules plus checks that the event time is non-null and not after `now`."""
    rules = serving_rules()
    negative_value = rules.pop("negative_value")
    return rules | {
        "missing_time": col("occurred_at").isNull(),
        "negative_value": negative_value,
        "future_time": col("occurred_at") > now,
    }


def message_rules() -> Rules:
    """Return the rules for parsed messages. The event time must not be after the arrival time."""
    return {
        "unreadable": ~col("is_readable"),
        "missing_event_id": ~non_empty("event_id"),
        **order_rules(now=col("appended_at")),
    }


def review_rules() -> Rules:
    """Return the review rules: an order ID and a valid score. Customer and time are optional."""
    return {
        "missing_order_id": ~non_empty("order_id"),
        "missing_score": col("review_score").isNull(),
        "score_out_of_range": ~has_valid_score(),
    }


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all of them."""
    return coalesce(*[when(condition, name) for name, condition in rules.items()])


def with_rejection_reason(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a `reason` column with the name of the first failed rule."""
    return df.withColumn("reason", first_failed_rule(rules))


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`, dropping that column."""
    return df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection `reason`."""
    return df.filter(col("reason").isNotNull())
