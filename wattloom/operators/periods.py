"""Named backtest periods. Bounds are inclusive, and periods may overlap."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from wattloom.defaults import HOURS_PER_WEEK
from wattloom.functions.clock import (
    SECONDS_PER_HOUR,
    add_hours,
    from_micros,
    time_bucket_index,
)

MAX_INLINED_PERIODS = 64
_WEEK_SECONDS = HOURS_PER_WEEK * SECONDS_PER_HOUR
_LABEL_BUCKETS = 64
_SERIES_BUCKETS = 64


class Period(NamedTuple):
    label: str
    start: datetime
    end: datetime

    def reach(self, lead_hours: int) -> tuple[datetime, datetime]:
        """Return the inclusive bounds extended by a ``lead_hours`` lookback, which also applies to empty periods."""
        return self.start - timedelta(hours=lead_hours), max(
            self.end, self.start - timedelta.resolution
        )


def _to_period(row: Row) -> Period:
    return Period(row.label, from_micros(row.start), from_micros(row.end))


class Periods:
    """Matches rows to a table of periods, using either inlined literals or a join.

    Small tables, the common case, are inlined into the query plan. This avoids a join and lets the scan skip
    data outside the periods. A table with more than ``max_inlined`` rows is joined instead.
    """

    def __init__(self, periods_df: DataFrame, max_inlined: int = MAX_INLINED_PERIODS):
        self._table = periods_df
        self._bounds = periods_df.selectExpr(
            "label", "unix_micros(start_ts) AS start", "unix_micros(end_ts) AS end"
        )
        rows = self._bounds.take(max_inlined + 1)
        self._inlined = (
            [_to_period(row) for row in rows] if len(rows) <= max_inlined else []
        )

    def __iter__(self) -> Iterator[Period]:
        return iter(self._inlined or map(_to_period, self._bounds.toLocalIterator()))

    def restrict(self, df: DataFrame, lead_hours: int = 0) -> DataFrame:
        """Filter out rows that fall outside all periods. This is a no-op unless the periods are inlined."""
        if not self._inlined:
            return df
        predicates = [
            col("ts").between(*period.reach(lead_hours)) for period in self._inlined
        ]
        return df.where(reduce(or_, predicates))

    def tag(self, df: DataFrame, lead_hours: int = 0) -> DataFrame:
        """Emit each row once per period containing its ``ts``, adding ``label`` and ``start_ts``.

        ``lead_hours`` extends the match to that many hours before each period.
        """
        if not self._inlined:
            return self._tag_by_join(df, lead_hours)
        tags = [
            when(
                col("ts").between(*period.reach(lead_hours)),
                struct(lit(period.label), lit(period.start)),
            )
            for period in self._inlined
        ]
        tagged_df = self.restrict(df, lead_hours).select(
            "*", inline(array(*tags)).alias("label", "start_ts")
        )
        return tagged_df.where("label IS NOT NULL")

    def _tag_by_join(self, df: DataFrame, lead_hours: int) -> DataFrame:
        weeks = sequence(
            time_bucket_index("from_ts", _WEEK_SECONDS),
            time_bucket_index("to_ts", _WEEK_SECONDS),
        )
        salted_periods_df = (
            self._table.withColumn("from_ts", add_hours("start_ts", -lead_hours))
            .withColumn(
                "to_ts",
                expr("greatest(end_ts, timestamp_micros(unix_micros(start_ts) - 1))"),
            )
            .where("from_ts <= to_ts")
            .withColumn("week", explode(weeks))
            .withColumn("bucket", expr(f"explode(sequence(0, {_SERIES_BUCKETS - 1}))"))
        )
        return (
            df.withColumn("week", time_bucket_index("ts", _WEEK_SECONDS))
            .withColumn("bucket", pmod(F.hash("series_id"), _SERIES_BUCKETS))
            .join(salted_periods_df, ["week", "bucket"])
            .where("ts BETWEEN from_ts AND to_ts")
            .select(*df.columns, "label", "start_ts")
        )

    def with_every_label(self, df: DataFrame) -> DataFrame:
        """Cross join the rows with every period ``label``, so reports can include combinations with no data."""
        if self._inlined:
            return df.withColumn(
                "label", explode(lit([period.label for period in self._inlined]))
            )
        labels_df = self._table.selectExpr(
            "label", f"pmod(hash(label), {_LABEL_BUCKETS}) AS bucket"
        )
        replicated_df = df.selectExpr(
            "*", f"explode(sequence(0, {_LABEL_BUCKETS - 1})) AS bucket"
        )
        return replicated_df.join(labels_df, "bucket").drop("bucket")
