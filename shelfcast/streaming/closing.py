"""Finalization of weekly sales totals per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, when
from pyspark.sql.types import StructType

from shelfcast.functions.amounts import total
from shelfcast.functions.calendar import start_of_week
from shelfcast.incremental.partitioning import BY_MONTH
from shelfcast.incremental.tables import AppendOnlyTable, KeyedTable
from shelfcast.sources.folders import Folder

# A week closes at 00:00 on Wednesday of the following week.
DAYS_UNTIL_CLOSING = 9

_WEEK = ("week_start",)
_KEY = ("product_id", *_WEEK)
_TOTALS_SCHEMA = """
    product_id bigint, week_start date,
    on_time_lines bigint, on_time_quantity decimal(28,2), late_lines bigint, late_quantity decimal(28,2)
"""


class WeekFinalizer:
    """Publishes a week's totals to ``closed`` once the latest ``sent_at`` reaches the week's closing time.

    Lateness is based on send time, not arrival time. A watermark would drop a line that was sent on time but delayed
    in transit; here it updates the published row. Late lines are also appended to ``late_lines``. A calendar table
    with one row per week identifies the weeks a batch closes, so it reads only those and the weeks it updates.
    """

    def __init__(self, folder: Folder, lines: DataFrame) -> None:
        self.late_lines = AppendOnlyTable(folder / "late_lines", lines.schema)
        self.closed = KeyedTable(
            folder / "closed", _KEY, StructType.fromDDL(_TOTALS_SCHEMA), BY_MONTH
        )
        state_schema = StructType.fromDDL(f"{_TOTALS_SCHEMA}, sent_at timestamp_ntz")
        self._all_weeks = KeyedTable(folder / "all", _KEY, state_schema, BY_MONTH)
        self._calendar = KeyedTable.starting_with(
            _latest_sent_at_by_week(self._all_weeks.read()), folder / "calendar", _WEEK
        )

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Merge new lines into the weekly totals, and publish newly closed or corrected weeks."""
        is_late = col("sent_at") >= _closing_time(start_of_week("txn_date"))
        self.late_lines.append(batch_id, lines.filter(is_late))

        increments = lines.select(
            "product_id",
            start_of_week("txn_date").alias("week_start"),
            (~is_late).cast("bigint").alias("on_time_lines"),
            when(~is_late, col("quantity")).alias("on_time_quantity"),
            is_late.cast("bigint").alias("late_lines"),
            when(is_late, col("quantity")).alias("late_quantity"),
            "sent_at",
        )
        weekly_totals = (
            increments.unionByName(
                self._all_weeks.read(increments.select(*_KEY).distinct())
            )
            .groupBy(*_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in ("on_time_lines", "late_lines")),
                *(
                    total(name).alias(name)
                    for name in ("on_time_quantity", "late_quantity")
                ),
                F.max("sent_at").alias("sent_at"),
            )
        )
        self._all_weeks.upsert(batch_id, weekly_totals)
        self._publish(batch_id)

    def _publish(self, batch_id: str) -> None:
        """Upsert closed weeks. The calendar is written last so that a replayed batch still sees its previous state."""
        changed = self._all_weeks.changes(batch_id).drop("deleted")
        prev_calendar = self._calendar.read()
        calendar = _latest_sent_at_by_week(
            changed.select(prev_calendar.columns).unionByName(prev_calendar)
        )
        newly_closed = prev_calendar.filter(
            _is_closed(calendar) & ~_is_closed(prev_calendar)
        ).select(*_WEEK)
        to_publish = changed.filter(_is_closed(calendar)).unionByName(
            self._all_weeks.read(newly_closed)
        )
        self.closed.upsert(batch_id, to_publish.distinct())
        self._calendar.upsert(batch_id, calendar)


def _latest_sent_at_by_week(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.groupBy(*_WEEK).agg(F.max("sent_at").alias("sent_at"))


def _is_closed(calendar: DataFrame) -> Column:
    """Return whether a row's week is closed as of the latest ``sent_at`` in ``calendar``."""
    return _closing_time(col("week_start")) <= calendar.agg(F.max("sent_at")).scalar()


def _closing_time(week_start: Column) -> Column:
    return date_add(week_start, DAYS_UNTIL_CLOSING).cast("timestamp_ntz")
