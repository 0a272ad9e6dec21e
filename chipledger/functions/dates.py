"""Date ranges and timestamp arithmetic.

Timestamps are `timestamp_ntz`. Spark's `date_trunc`, `date_format` and `timestamp_diff` convert
them using the session time zone, which shifts times that fall in a daylight-saving gap. These
helpers are independent of the time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def today(as_of: date | None = None) -> Column:
    """Return `as_of` as a date literal, or the session's current date if it is None."""
    return F.expr(today_sql(as_of))


def today_sql(as_of: date | None) -> str:
    """Return the SQL expression for `today`."""
    return "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"


def days_before(as_of: date | None, days: int) -> Column:
    """Return the date `days` days before `as_of`."""
    return F.date_sub(today(as_of), days)


def months_before(as_of: date | None, months: int) -> Column:
    """Return the date `months` months before `as_of`, clamped to the end of a shorter month."""
    return F.add_months(today(as_of), -months)


def month_starts(start_date: Column, end_date: Column) -> Column:
    """Return an array of the first day of each month that the inclusive date range overlaps."""
    start = F.trunc(start_date, "month")
    month_diff = F.months_between(F.trunc(end_date, "month"), start).cast("int")
    return F.transform(
        F.sequence(F.lit(0), month_diff), lambda offset: F.add_months(start, offset)
    )


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive `datetime` to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp like `2024-08-25 09:05:07`, dropping fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    fractional_micros = F.pmod(epoch_micros(timestamp), F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", -fractional_micros, timestamp)
