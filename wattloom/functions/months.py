"""Helpers for partitioning tables and pruning scans by UTC month. A month is identified by its first day."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column

from wattloom.functions.clock import utc_month

MONTH_COLUMN = "utc_month"


def month_column() -> Column:
    """Return the UTC month partition column, derived from ``ts``."""
    return utc_month("ts").alias(MONTH_COLUMN)


def build_month_predicate(months: Iterable[str]) -> str:
    """Build a SQL predicate that restricts ``ts`` to the given months, using plain ranges to allow file skipping."""
    starts = {date.fromisoformat(month) for month in months}
    ends = {(start + timedelta(days=31)).replace(day=1) for start in starts}
    merged_ranges = zip(sorted(starts - ends), sorted(ends - starts))
    predicates = [
        f"ts >= TIMESTAMP '{start} 00:00:00Z' AND ts < TIMESTAMP '{end} 00:00:00Z'"
        for start, end in merged_ranges
    ]
    return f"({' OR '.join(predicates) or 'false'})"
