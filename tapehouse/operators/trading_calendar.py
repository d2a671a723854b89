"""Trading days and market hours.

A trading day is a weekday that the calendar does not mark closed. Unlisted weekdays are open, even
outside the calendar's range, and weekends are closed regardless of the calendar. The calendar has at most
one row per date, so it and its derived lookups are broadcast, and the tagged data is never shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    explode,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from tapehouse.functions.clock import (
    is_weekday,
    market_date,
    market_minute,
    next_weekday,
)

# Regular hours, 09:30 to 16:00, in minutes after midnight in New York.
OPEN_MINUTE = 9 * 60 + 30
CLOSE_MINUTE = 16 * 60


def build_date_spine(
    rows: DataFrame,
    day: Column | str = "date",
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return one row per calendar `date` from `first` to `last`, defaulting to the min and max `day` in `rows`."""
    bounds = rows.agg(
        coalesce(lit(first), F.min(day)), coalesce(lit(last), F.max(day))
    ).toDF("first", "last")
    return bounds.filter(col("first") <= col("last")).select(
        explode(sequence("first", "last")).alias("date")
    )


def tag_trading_day(
    rows: DataFrame, calendar: DataFrame, day: str = "date"
) -> DataFrame:
    """Add `is_trading_day`, `holiday_name` and `close_minute` for the date in the column `day`."""
    calendar_lookup = calendar.select(
        col("date").alias(day), "is_trading_day", "holiday_name", "early_close"
    )
    return rows.join(broadcast(calendar_lookup), day, "left").select(
        *rows.columns,
        (is_weekday(day) & coalesce("is_trading_day", lit(True))).alias(
            "is_trading_day"
        ),
        "holiday_name",
        coalesce("early_close", lit(CLOSE_MINUTE)).alias("close_minute"),
    )


def tag_market_open(rows: DataFrame, calendar: DataFrame, time_col: str) -> DataFrame:
    """Add `local_date`, `is_trading_day` and `is_market_open` for the timestamp in `time_col`.

    The opening and closing times are both inclusive.
    """
    tagged = tag_trading_day(
        rows.withColumn("local_date", market_date(time_col)), calendar, "local_date"
    )
    is_open = col("is_trading_day") & market_minute(time_col).between(
        OPEN_MINUTE, col("close_minute")
    )
    return tagged.select(
        *rows.columns, "local_date", "is_trading_day", is_open.alias("is_market_open")
    )


def filter_trading_days(
    rows: DataFrame, calendar: DataFrame, time_col: str
) -> DataFrame:
    """Return the rows whose `time_col` falls on a trading day in New York."""
    return (
        tag_market_open(rows, calendar, time_col)
        .filter("is_trading_day")
        .select(*rows.columns)
    )


def filter_market_hours(
    rows: DataFrame, calendar: DataFrame, time_col: str
) -> DataFrame:
    """Return the rows whose `time_col` falls within market hours."""
    return (
        tag_market_open(rows, calendar, time_col)
        .filter("is_market_open")
        .select(*rows.columns)
    )


def _get_closed_weekdays(calendar: DataFrame) -> DataFrame:
    return calendar.filter(~col("is_trading_day") & is_weekday("date"))


def _collect_sorted_dates(days: DataFrame) -> Column:
    return days.agg(sort_array(collect_list("date"))).scalar()


def _with_next_open_weekday(
    rows: DataFrame, calendar: DataFrame, day: str
) -> DataFrame:
    """Add `next_trading_day` as the next weekday, skipping any consecutive market closures."""
    date_desc_window = Window.partitionBy("is_trading_day").orderBy(desc("date"))
    is_closure_end = (
        ~lag("date").over(date_desc_window).eqNullSafe(next_weekday("date"))
    )
    reopen_dates = (
        _get_closed_weekdays(calendar)
        .withColumn("reopens", when(is_closure_end, next_weekday("date")))
        .select(
            col("date").alias("closed_on"),
            F.min("reopens").over(date_desc_window).alias("reopens"),
        )
    )
    joined = rows.join(
        broadcast(reopen_dates), next_weekday(day) == col("closed_on"), "left"
    )
    return joined.select(
        *rows.columns, coalesce("reopens", next_weekday(day)).alias("next_trading_day")
    )


def _with_next_listed_day(rows: DataFrame, calendar: DataFrame, day: str) -> DataFrame:
    """Add `next_trading_day` as the next day listed as open, falling back to the next weekday if there is none."""
    open_days = calendar.filter("is_trading_day")
    previous_open_day = lag("date").over(
        Window.partitionBy("is_trading_day").orderBy("date")
    )
    next_day_lookup = open_days.withColumn("previous", previous_open_day).select(
        explode(sequence("previous", date_sub("date", 1))).alias(day),
        col("date").alias("listed_on"),
    )
    first = open_days.agg(F.min("date")).scalar()
    next_day = coalesce("listed_on", when(col(day) < first, first), next_weekday(day))
    return rows.join(broadcast(next_day_lookup), day, "left").select(
        *rows.columns, next_day.alias("next_trading_day")
    )


def with_next_trading_day(
    rows: DataFrame, calendar: DataFrame, day: str, listed_only: bool = False
) -> DataFrame:
    """Add `next_trading_day`, the first trading day strictly after the date in the column `day`.

    With `listed_only`, use the next day that the calendar lists as open, even on a weekend.
    """
    return (_with_next_listed_day if listed_only else _with_next_open_weekday)(
        rows, calendar, day
    )


def with_trading_days_between(
    rows: DataFrame,
    calendar: DataFrame,
    start_col: str = "start_date",
    end_col: str = "end_date",
    listed_only: bool = False,
) -> DataFrame:
    """Add `trading_dates`, the sorted trading days from `start_col` to `end_col`, and their `day_count`.

    The array is empty if either bound is null or the range is reversed. With `listed_only`, include exactly
    the days that the calendar lists as open, even on a weekend.
    """
    date_range = when(
        col(start_col) <= col(end_col), sequence(start_col, end_col)
    ).otherwise(array())
    if listed_only:
        dates = array_intersect(
            date_range, _collect_sorted_dates(calendar.filter("is_trading_day"))
        )
    else:
        dates = array_except(
            F.filter(date_range, is_weekday),
            _collect_sorted_dates(_get_closed_weekdays(calendar)),
        )
    return rows.withColumn("trading_dates", dates).withColumn(
        "day_count", size("trading_dates")
    )
