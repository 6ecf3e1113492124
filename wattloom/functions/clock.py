"""Timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``hour`` and interval addition depend on the session time zone. These functions
use epoch time instead, so a job produces the same result in any session.
"""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from wattloom.defaults import LOCAL_ZONE

SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def local_midnight(day: date, zone: str = LOCAL_ZONE) -> datetime:
    """Return the start of ``day`` in ``zone`` as a UTC datetime."""
    return datetime.combine(day, time(), ZoneInfo(zone)).astimezone(UTC)


def time_bucket_index(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket that contains ``ts``."""
    return floor(unix_seconds(ts) / bucket_seconds)


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours from the epoch to ``ts``."""
    return time_bucket_index(ts, SECONDS_PER_HOUR)


def floor_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(ts) * SECONDS_PER_HOUR)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to ``ts``, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + hours * MICROS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours elapsed from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def is_first_minute(ts: Column | str) -> Column:
    """Return whether ``ts`` falls in minute 0 of its UTC hour, ignoring seconds."""
    return pmod(unix_seconds(ts), SECONDS_PER_HOUR) < 60


def quarter_hour_index(ts: Column | str) -> Column:
    """Return the index (0 to 3) of the 15-minute interval that contains ``ts`` within its UTC hour."""
    return pmod(
        time_bucket_index(ts, SECONDS_PER_QUARTER_HOUR),
        SECONDS_PER_HOUR // SECONDS_PER_QUARTER_HOUR,
    )


def micros_since_quarter_hour(ts: Column | str) -> Column:
    """Return the microseconds from the most recent 15-minute boundary to ``ts``."""
    return pmod(unix_micros(ts), SECONDS_PER_QUARTER_HOUR * 1_000_000)


def is_on_quarter_hour(ts: Column | str) -> Column:
    """Return whether ``ts`` is exactly 0, 15, 30 or 45 minutes past the hour."""
    return micros_since_quarter_hour(ts) == 0


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket_index(ts, SECONDS_PER_DAY))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month of ``ts``."""
    return trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day (0 to 23) of ``ts``."""
    return pmod(epoch_hour(ts), 24).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Return the minute (0 to 59) of ``ts`` within its UTC hour."""
    return pmod(time_bucket_index(ts, 60), 60).cast("int")


def shift_to_local_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Shift ``ts`` by the UTC offset of ``zone``, so that the ``utc_`` functions extract local time fields."""
    return from_utc_timestamp(ts, zone)


def to_local_timestamp_ntz(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert ``ts`` to wall-clock time in ``zone``, as a TIMESTAMP_NTZ."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(shift_to_local_time(ts, zone)),
        expr("TIMESTAMP_NTZ '1970-01-01'"),
    )


def day_start(day: Column | str, zone: str) -> Column:
    """Return the timestamp at which ``day`` starts in ``zone``, which may be a region ID or a fixed offset."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY), zone
    )


def parse_iso_timestamp(text: Column, separator: str = "T") -> Column:
    """Parse an ISO 8601 string ending in ``Z`` or an offset. Return null for other formats or invalid dates."""
    pattern = (
        rf"\A\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
    )
    return when(text.rlike(pattern), text.try_cast("timestamp"))
