"""Helpers for ERP dates, stored as `YYYYMMDD` strings that may not be valid calendar dates."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    translate,
    unix_micros,
    when,
)

from pricepact.columns import VALID_FROM, VALID_TO

_MICROS_PER_DAY = 86_400_000_000


def in_force(
    day: str | Column, start_col: str = VALID_FROM, end_col: str = VALID_TO
) -> Column:
    """Check by string comparison that `day` is in the validity period; a null end never matches."""
    return (col(start_col) <= day) & (col(end_col) >= day)


def parse_date(column: str) -> Column:
    """Parse a `YYYYMMDD` string, returning null unless it is a valid date from 1900 to 9999."""
    parts = (
        substring(column, start, length) for start, length in ((1, 4), (5, 2), (7, 2))
    )
    well_formed = col(column).rlike(r"^[0-9]{8}\z") & (col(column) >= "19000101")
    return when(well_formed, concat_ws("-", *parts).try_cast("date"))


def format_erp_date(date: Column) -> Column:
    """Format a date as a `YYYYMMDD` string."""
    return translate(date.cast("string"), "-", "")


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def add_days(day: str, days: int) -> str:
    """Add `days`, which may be negative, to a `YYYYMMDD` date."""
    return (datetime.strptime(day, "%Y%m%d") + timedelta(days=days)).strftime("%Y%m%d")


def subtract_month(day: str) -> str:
    """Return the same day of the previous month, clamped to that month's last day."""
    prev_month_end = add_days(day[:6] + "01", -1)
    return min(prev_month_end, prev_month_end[:6] + day[6:])


def previous_month_ends(day: str, months: int) -> list[str]:
    """Return the last `months` month-end dates before `day`, oldest first."""
    month_ends = []
    for _ in range(months):
        day = add_days(day[:6] + "01", -1)
        month_ends.append(day)
    return month_ends[::-1]


def quarter_start(day: str) -> str:
    """Return the first day of the calendar quarter containing `day`."""
    return f"{day[:4]}{(int(day[4:6]) - 1) // 3 * 3 + 1:02d}01"


def checked_day(day: str) -> str:
    """Validate and return a `YYYYMMDD` date; a malformed one would silently select wrong rows."""
    if add_days(day, 0) != day:
        raise ValueError(f"a day is written as YYYYMMDD, not {day!r}")
    return day
