"""Arithmetic on monetary amounts.

Amounts are summed as whole cents stored in doubles. Within a double's exact integer range, these
sums are exact and therefore independent of row order and partitioning. Unlike decimals, doubles
stay primitive in generated code, and unlike longs they cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    lit,
    rint,
    size,
    when,
)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents."""
    return rint(_to_column(amount) * 100)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount."""
    return _to_column(cents) / 100


def sum_cents(amount: Column | str) -> Column:
    """Aggregate: return the sum in cents, or 0 if there are no non-null amounts."""
    return coalesce(F.sum(to_cents(amount)), lit(0.0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate: return the sum, exact to the cent, or null if there are no non-null amounts."""
    return from_cents(F.sum(to_cents(amount)))


def mean_amount(amount: Column | str) -> Column:
    """Aggregate: return the unrounded mean, or null if there are no non-null amounts."""
    return from_cents(avg(to_cents(amount)))


def array_total(amounts: Column) -> Column:
    """Return the sum of an array, exact to the cent, or null if it has no non-null amounts."""
    non_null = array_compact(amounts)
    total_cents = aggregate(
        non_null, lit(0.0), lambda acc, amount: acc + to_cents(amount)
    )
    return when(size(non_null) > 0, from_cents(total_cents))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
