"""Date and time helpers for UTC timestamps. All results are independent of the session time zone."""

from datetime import UTC, date, datetime, time, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MARKET_ZONE = "America/New_York"
MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400
QUARTER_HOUR_SECONDS = 900


def instant(moment: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def get_utc_date_range(
    df: DataFrame, timestamp_col: str
) -> tuple[date | None, date | None]:
    """Eagerly compute the min and max UTC dates of a timestamp column, or (None, None) if it has no values."""
    return tuple(
        df.agg(utc_date(F.min(timestamp_col)), utc_date(F.max(timestamp_col))).first()
    )


def market_date(timestamp: Column | str) -> Column:
    """Return the New York date of a timestamp."""
    return utc_date(from_utc_timestamp(timestamp, MARKET_ZONE))


def market_minute(timestamp: Column | str) -> Column:
    """Return the New York time of day as fractional minutes since midnight."""
    local_micros = unix_micros(from_utc_timestamp(timestamp, MARKET_ZONE))
    return pmod(local_micros, lit(DAY_SECONDS * MICROS_PER_SECOND)) / (
        60 * MICROS_PER_SECOND
    )


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def is_weekday(day: Column | str) -> Column:
    """Return true for Monday to Friday."""
    return F.weekday(day) < 5


def next_weekday(day: Column | str) -> Column:
    """Return the first weekday (Monday to Friday) strictly after `day`."""
    weekday = F.weekday(day)
    return date_add(day, when(weekday >= 4, 7 - weekday).otherwise(1))


def between_dates(day: Column, first: date | None, last: date | None) -> Column:
    """Check whether `day` is between `first` and `last`, inclusive. None means unbounded."""
    meets_lower_bound = lit(True) if first is None else day >= lit(first)
    return meets_lower_bound if last is None else meets_lower_bound & (day <= lit(last))


def between_times(
    timestamp: Column,
    first: date | datetime | None,
    last: date | datetime | None,
    zone: tzinfo = ZoneInfo(MARKET_ZONE),
) -> Column:
    """Check whether `timestamp` is between `first` and `last`, inclusive. None means unbounded.

    A date bound covers the whole day in `zone`. Bounds are converted to literals and compared directly with
    the column to allow predicate pushdown.
    """

    def to_bound(value: date | datetime, default_time: time) -> Column:
        return instant(
            value
            if isinstance(value, datetime)
            else datetime.combine(value, default_time, zone)
        )

    meets_lower_bound = (
        lit(True) if first is None else timestamp >= to_bound(first, time.min)
    )
    return (
        meets_lower_bound
        if last is None
        else meets_lower_bound & (timestamp <= to_bound(last, time.max))
    )
