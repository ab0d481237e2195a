"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_format``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone and shift values near
DST transitions. These helpers are time zone independent: every day has 86,400 seconds.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, month, trunc, year

from tallyhouse.functions import ColumnOrName, to_column

EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive ``datetime`` or a ``date`` (at midnight)."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(day_of(time), "month")


def month_index(time: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(day_of(time)) * 12 + month(day_of(time))


def format_year_month(time: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    date_str = day_of(time).cast("string")
    return left(date_str, length(date_str) - 3)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    elapsed = to_column(end) - to_column(start)
    truncated_seconds = elapsed.cast("bigint")
    return truncated_seconds - (
        elapsed < truncated_seconds.cast("interval second")
    ).cast("int")


def add_seconds(time: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return to_column(time) + to_column(seconds).cast("interval second")
