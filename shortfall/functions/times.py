"""Timestamp parsing and date arithmetic. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    trunc,
    unix_micros,
)

from shortfall.functions.sql_text import matches_sql

MICROS_PER_DAY = 86_400_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"


def parse_instant(column: str) -> Column:
    """Parse an ISO date with an optional time and offset into a timestamp, defaulting to UTC.

    Other formats and invalid dates become null. Spark's cast alone is too lenient: it accepts
    a bare year, and resolves a time-only string against the current date.
    """

    def matches_format(pattern: str) -> str:
        return matches_sql(column, rf"^ *{pattern} *\z")

    return expr(
        f"""try_cast(CASE WHEN {matches_format(_DATE + _TIME + _OFFSET)} THEN {column}
                          WHEN {matches_format(_DATE)} THEN rtrim({column}) || 'T00:00:00Z'
                          WHEN {matches_format(_DATE + _TIME)} THEN rtrim({column}) || 'Z' END AS timestamp_ltz)"""
    )


def event_start(actual_col: str, anticipated_col: str) -> Column:
    """Return a report's actual start time, falling back to the anticipated start if missing or unparseable."""
    return coalesce(parse_instant(actual_col), parse_instant(anticipated_col))


def floor_days(micros: Column) -> Column:
    """Convert microseconds to whole days, rounding toward negative infinity."""
    micros_per_day = lit(MICROS_PER_DAY)
    return call_function("div", micros - pmod(micros, micros_per_day), micros_per_day)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count the whole 24-hour periods (not calendar days) between two timestamps."""
    return floor_days(unix_micros(end) - unix_micros(start))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor_days(unix_micros(instant)).cast("int"))


def utc_week_start(instant: Column | str) -> Column:
    """Return the date of the Monday on or before a timestamp, in UTC."""
    return trunc(utc_date(instant), "week")
