"""Message tables deduplicated by topic position (partition and offset).

A redelivered message keeps its append time, and every load records the maximum append time so far.
A batch is therefore checked only against recent loads, without keeping every position in state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros

from ordertrail.operators.frames import union_by_name
from ordertrail.sources.topic import POSITION_KEY, once_per_position
from ordertrail.stores.table import Commit, Table

_LATEST_ARRIVAL = "latest_arrival"


class MessageTable(Table):
    """An append-only table whose rows have a topic position and `appended_at`."""

    def append(self, rows: DataFrame, **notes: object) -> Commit:
        previous_max = lit(self.last_commit().notes.get(_LATEST_ARRIVAL))
        latest_arrival = greatest(F.max(unix_micros("appended_at")), previous_max)
        return super().append(rows, **notes, **{_LATEST_ARRIVAL: latest_arrival})

    def positions_between(self, start_micros: int, end_micros: int) -> DataFrame:
        """Return the positions of messages appended to the topic in an inclusive time range."""
        older_loads = (
            commit.load_no
            for commit in self.history()
            if commit.notes[_LATEST_ARRIVAL] is None
            or commit.notes[_LATEST_ARRIVAL] < start_micros
        )
        start_ts, end_ts = (
            timestamp_micros(lit(bound)) for bound in (start_micros, end_micros)
        )
        recent_messages = self.read_loads(after=next(older_loads, 0))
        return recent_messages.filter(
            col("appended_at").between(start_ts, end_ts)
        ).select(POSITION_KEY)


def filter_new_messages(batch_df: DataFrame, *tables: MessageTable) -> DataFrame:
    """Deduplicate messages by position and drop those already stored in any of the tables."""
    messages = once_per_position(batch_df)
    if all(table.is_empty() for table in tables):
        return messages
    arrival_micros = unix_micros("appended_at")
    start_micros, end_micros = batch_df.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if start_micros is None:
        return messages
    stored_positions = union_by_name(
        table.positions_between(start_micros, end_micros) for table in tables
    )
    return messages.join(stored_positions, POSITION_KEY, "left_anti")
