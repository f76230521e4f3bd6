"""Date and time expressions on epoch seconds, independent of the session time zone and the current time."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    date_add,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    make_date,
    pmod,
    timestamp_add,
    weekday,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MAX_EPOCH_SECONDS = (
    4_102_444_800  # 2100-01-01 UTC; exclusive upper bound for stored timestamps.
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def bucket(epoch: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-wide time bucket containing a timestamp, counted from the Unix epoch."""
    return floor(as_column(epoch) / seconds)


def floor_epoch(epoch: Column | str, seconds: int = SECONDS_PER_HOUR) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    return bucket(epoch, seconds) * seconds


def utc_date(epoch: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return date_from_unix_date(bucket(epoch, SECONDS_PER_DAY).try_cast("int"))


def calendar_parts(epoch: Column | str) -> dict[str, Column]:
    """Extract the UTC `year`, `month`, `day`, `hour` and `weekday` (Monday = 0)."""
    date = utc_date(epoch)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": dayofmonth(date),
        "hour": pmod(bucket(epoch, SECONDS_PER_HOUR), lit(24)).cast("int"),
        "weekday": weekday(date),
    }


def local_time_parts(epoch: Column | str, timezone: Column | str) -> dict[str, Column]:
    """Extract the DST-aware local `hour`, `day` and `month` in an IANA time zone. A null time zone means UTC."""
    utc_ts = timestamp_add("SECOND", epoch, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    local_ts = convert_timezone(lit("UTC"), coalesce(timezone, lit("UTC")), utc_ts)
    return {
        "hour": hour(local_ts),
        "day": dayofmonth(local_ts),
        "month": F.month(local_ts),
    }


def date_from_parts(
    year: Column | str = "year",
    month: Column | str = "month",
    day: Column | str = "day",
) -> Column:
    """Build a date from year, month and day columns."""
    return make_date(year, month, day)


def slot_bounds(
    slot: Column | str, slot_seconds: int = SECONDS_PER_HOUR
) -> dict[str, Column]:
    """Return a time slot's API request parameters: `slot_end` for air quality and `weather_date` as YYYY-MM-DD."""
    return {
        "slot_end": as_column(slot) + slot_seconds,
        "weather_date": utc_date(slot).cast("string"),
    }


def horizon_dates(
    issued: Column | str, horizon: Column | str, offset: int = 1
) -> Column:
    """Return a forecast's display date. Horizon 0 is the day after issue by default, or the issue date at offset 0."""
    return date_add(utc_date(issued), as_column(horizon) + offset)
