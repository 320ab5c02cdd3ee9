"""Extract UTC date and time parts from epoch milliseconds, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import as_column, integer_divide

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

_END_OF_YEAR_9999_MS = 253_402_300_799_999
# 1970-01-01 was a Thursday.
_EPOCH_DAYS_AFTER_MONDAY = 3
_EPOCH_DAYS_AFTER_SUNDAY = 4


def digit_count(ts: Column | str = "ts") -> Column:
    """Return the timestamp's length as a decimal string: 13 for milliseconds, 10 for seconds."""
    return F.length(as_column(ts).cast("string"))


def is_valid_time(ts: Column | str = "ts") -> Column:
    """Return whether the timestamp is a positive 13-digit number; false for null.

    This covers the years 2001 to 2286, so a user has at most 104,167 days or 14,882 weeks. The
    per-user windows over days and weeks rely on this bound.
    """
    ts = as_column(ts)
    return ts.isNotNull() & ts.between(10**12, 10**13 - 1)


def _null_if_out_of_range(ts: Column | str) -> Column:
    ts = as_column(ts)
    return F.when(ts.between(0, _END_OF_YEAR_9999_MS), ts)


def _add_to_epoch(unit: str, amount: Column) -> Column:
    return F.timestamp_add(unit, amount, F.lit("1970-01-01").cast("timestamp_ntz"))


def utc_time(ts: Column | str = "ts") -> Column:
    """Convert to a UTC `timestamp_ntz`. Null outside 1970-9999, like all date and time parts."""
    return _add_to_epoch("MILLISECOND", _null_if_out_of_range(ts))


def format_datetime(ts: Column | str = "ts") -> Column:
    """Format the timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return _add_to_epoch(
        "SECOND", integer_divide(_null_if_out_of_range(ts), 1000)
    ).cast("string")


def epoch_day(ts: Column | str = "ts") -> Column:
    """Return the number of whole days since 1970-01-01."""
    return integer_divide(_null_if_out_of_range(ts), DAY_MS).cast("int")


def event_date(ts: Column | str = "ts") -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def epoch_week(ts: Column | str = "ts") -> Column:
    """Return the week index since the Unix epoch, with weeks starting on Monday."""
    return integer_divide(epoch_day(ts) + _EPOCH_DAYS_AFTER_MONDAY, 7).cast("int")


def week_start(week: Column | str) -> Column:
    """Return the date of the Monday that starts the given `epoch_week`."""
    return F.date_from_unix_date(as_column(week) * 7 - _EPOCH_DAYS_AFTER_MONDAY)


def day_of_week(ts: Column | str = "ts") -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return (epoch_day(ts) + _EPOCH_DAYS_AFTER_SUNDAY) % 7 + 1


def day_name(weekday: Column | str) -> Column:
    """Map a `day_of_week` value to its abbreviated name, `Sun` to `Sat`."""
    return F.get(F.lit(list(DAY_NAMES)), as_column(weekday) - 1)


def hour_of_day(ts: Column | str = "ts") -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (integer_divide(_null_if_out_of_range(ts), HOUR_MS) % 24).cast("int")
