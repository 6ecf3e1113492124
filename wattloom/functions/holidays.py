"""French public holidays as column expressions, which cover any year without joining a lookup table."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Fixed-date holidays, as (month, day).
FIXED_HOLIDAYS = ((1, 1), (5, 1), (5, 8), (7, 14), (8, 15), (11, 1), (11, 11), (12, 25))
# Easter Monday, Ascension and Whit Monday, as days after Easter Sunday.
EASTER_HOLIDAY_OFFSETS = (1, 39, 50)


def _build_easter_sunday_sql(year_sql: str) -> str:
    """Build SQL for Gregorian Easter, the Sunday after the paschal full moon (Gauss-Lichtenberg algorithm)."""
    century = f"({year_sql} div 100)"
    metonic_index = f"({year_sql} % 19)"
    lunar_correction = f"15 + (3 * {century} + 3) div 4 - (8 * {century} + 13) div 25"
    full_moon_seed = f"((19 * {metonic_index} + {lunar_correction}) % 30)"
    days_to_full_moon = (
        f"int({full_moon_seed} - ({full_moon_seed} + {metonic_index} div 11) div 29)"
    )
    return (
        f"next_day(date_add(make_date({year_sql}, 3, 21), {days_to_full_moon}), 'SUN')"
    )


def holidays_of_year(year_col: str) -> Column:
    """Return the holiday dates for the year in ``year_col``, deduplicated since Ascension can fall on 1 or 8 May."""
    fixed_dates = [
        f"make_date({year_col}, {month}, {day})" for month, day in FIXED_HOLIDAYS
    ]
    movable_dates = [
        f"date_add({_build_easter_sunday_sql(year_col)}, {offset})"
        for offset in EASTER_HOLIDAY_OFFSETS
    ]
    return expr(f"array_distinct(array({', '.join(fixed_dates + movable_dates)}))")


def is_holiday(date_col: str) -> Column:
    """Return whether the date in ``date_col`` is a public holiday."""
    fixed_mmdd = tuple(
        100 * month + day_of_month for month, day_of_month in FIXED_HOLIDAYS
    )
    easter_sql = _build_easter_sunday_sql(f"year({date_col})")
    return expr(
        f"100 * month({date_col}) + day({date_col}) IN {fixed_mmdd}"
        f" OR (month({date_col}) BETWEEN 3 AND 6 AND datediff({date_col}, {easter_sql}) IN {EASTER_HOLIDAY_OFFSETS})"
    )
