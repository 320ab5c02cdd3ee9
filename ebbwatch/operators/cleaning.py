"""Clean and filter the raw event log, and add columns derived from individual events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions import devices, places, times
from ebbwatch.functions.events import fill_missing_gender, is_churn, parse_user_id
from ebbwatch.schema import CHURN_PAGES, EVENT_COLUMNS


def prepare_events(
    log: DataFrame, churn_pages: Sequence[str] = CHURN_PAGES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the event columns, parse `user_id` as an integer, fill missing gender and flag churn.

    `churn` is 1 on the cancellation or downgrade itself, not on the user's other events. `keep`
    lists extra columns to pass through.
    """
    has_int_user_id = dict(log.dtypes)["user_id"] == "int"
    return log.select("event_id", *EVENT_COLUMNS, *keep).withColumns(
        {
            "gender": fill_missing_gender(),
            "user_id": F.col("user_id") if has_int_user_id else parse_user_id(),
            "churn": is_churn(churn_pages).cast("int"),
        }
    )


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed on `event_id` to remove redelivered events."""
    return feed.dropDuplicates(["event_id"])


def filter_user_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `user_id`."""
    return events.filter(F.col("user_id").isNotNull())


def filter_timestamped_user_events(events: DataFrame) -> DataFrame:
    """Return events with a `user_id` and a valid timestamp, as needed to build user histories."""
    return filter_user_events(events.filter(times.is_valid_time()))


def filter_by_pages(events: DataFrame, *pages: str) -> DataFrame:
    """Return events on any of the given pages."""
    return events.filter(F.col("page").isin(*pages))


def add_device(events: DataFrame) -> DataFrame:
    """Add the parsed `os_raw` and `browser_raw`, and `os` and `browser` with missing values filled."""
    parsed = events.withColumns(
        {"os_raw": devices.parse_os(), "browser_raw": devices.parse_browser()}
    )
    return parsed.withColumns(
        {
            "os": devices.fill_missing_os("os_raw"),
            "browser": devices.fill_missing_browser("browser_raw"),
        }
    )


def add_region(events: DataFrame) -> DataFrame:
    """Add the location's raw `state`, its first `state_code` and that code's census `region`."""
    return (
        events.withColumn("state", places.extract_state_field())
        .withColumn("state_code", places.extract_state_code("state"))
        .withColumn("region", places.census_region("state_code"))
    )


def add_time_parts(events: DataFrame) -> DataFrame:
    """Add `ts_digits`, `ts_date`, `day_of_week` and `hour`, treating `ts` as epoch milliseconds."""
    return events.withColumns(
        {
            "ts_digits": times.digit_count(),
            "ts_date": times.format_datetime(),
            "day_of_week": times.day_of_week(),
            "hour": times.hour_of_day(),
        }
    )
