"""Date and time functions for timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert such timestamps through the session
time zone, which shifts values that fall in a daylight saving gap. These functions avoid that.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdepot.schema import TIMESTAMP_TYPE

BUCKET_WIDTHS = ("hour", "day", "week", "month", "quarter", "year")
EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def day_of(time_col: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(time_col).cast("date")


def month_of(time_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return F.trunc(day_of(time_col), "month")


def is_on_days(time_col: str, days: Iterable[date]) -> Column:
    """Return whether a timestamp or date column falls on one of ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(
        f"CAST({time_col} AS DATE) IN ({date_literals})" if date_literals else "false"
    )


def bucket_start(time_col: str, width: str = "day") -> Column:
    """Truncate a timestamp to its hour, day, week (starting Monday), month, quarter or year."""
    if width not in BUCKET_WIDTHS:
        raise ValueError(
            f"The bucket width must be one of {BUCKET_WIDTHS}, not {width!r}."
        )
    if width == "hour":
        return day_of(time_col).cast(TIMESTAMP_TYPE) + F.make_dt_interval(
            hours=F.hour(time_col)
        )
    return (
        day_of(time_col) if width == "day" else F.trunc(day_of(time_col), width)
    ).cast(TIMESTAMP_TYPE)


def microseconds_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock difference between two timestamp columns in microseconds."""
    return F.expr(f"({end_col} - {start_col}) DIV INTERVAL '0.000001' SECOND")


def as_instant(time_col: str) -> Column:
    """Interpret a timezone-naive timestamp as UTC, since watermarks only accept instants."""
    return F.timestamp_micros(microseconds_between(EPOCH, time_col))


def as_wall_clock(instant_col: str) -> Column:
    """Convert an instant back to a timezone-naive timestamp, inverting :func:`as_instant`."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant_col}), {EPOCH})")
