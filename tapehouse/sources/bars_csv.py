"""The CSV price feed: one unquoted file per ticker, with case-insensitive headers in any order.

Unlike in the JSON feed, a malformed line is dropped without rejecting the rest of the payload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    lower,
    posexplode_outer,
    size,
    split,
    struct,
    when,
)

from tapehouse.functions.clock import market_date
from tapehouse.functions.parsing import (
    is_number,
    is_integer,
    parse_date,
    parse_number,
    parse_integer,
)
from tapehouse.operators.rows import with_pushdown_barrier, get_last_per_key
from tapehouse.schemas import BAR_PRICES, BAR_VALUES, PRICE
from tapehouse.sources.tables import deduplicate_responses

FEED = "bars_csv"
COLUMNS = ("date", *BAR_VALUES)
HISTORY_MONTHS = 12


def _files(payloads: DataFrame) -> DataFrame:
    """Return one row per file with its data `lines` and column `positions` (-1 for a missing column)."""
    lines = col("lines")
    positions = [
        (array_position("header", name) - 1).cast("int").alias(name) for name in COLUMNS
    ]
    return (
        deduplicate_responses(payloads, FEED)
        .withColumn("lines", split(coalesce("payload", lit("")), r"\r\n?|\n"))
        .withColumn("header", split(lower(lines[0]), ","))
        .select(
            "payload_id",
            "batch_id",
            "run_at",
            col("source_key").alias("ticker"),
            struct(*positions).alias("positions"),
            F.slice(lines, 2, size(lines)).alias("lines"),
        )
    )


def _explode_lines(payloads: DataFrame) -> DataFrame:
    """Explode files into one row per line, with fields as strings. A file with no data lines yields one null row."""
    return (
        _files(payloads)
        .select("*", posexplode_outer("lines").alias("line_number", "line"))
        .withColumn("fields", split("line", ","))
        .withColumns({name: get("fields", col("positions")[name]) for name in COLUMNS})
    )


def _parse_date_prefix(field: Column) -> Column:
    """Parse the date at the start of a field, ignoring any time and UTC offset."""
    return parse_date(field.substr(1, 10))


def parse_lines(payloads: DataFrame) -> DataFrame:
    """Parse each valid line into a typed bar with its `line_number`, without filtering or deduplicating by date."""
    parsed = _explode_lines(payloads).select(
        "payload_id",
        "batch_id",
        "run_at",
        "line_number",
        "ticker",
        _parse_date_prefix(col("date")).alias("date"),
        *[parse_number(col(name), PRICE).alias(name) for name in BAR_PRICES],
        parse_integer(col("volume")).alias("volume"),
    )
    return with_pushdown_barrier(parsed, *COLUMNS).dropna(subset=COLUMNS)


def parse_recent_lines(
    payloads: DataFrame, lookback_months: int = HISTORY_MONTHS
) -> DataFrame:
    """Parse the valid lines dated at most `lookback_months` before their run date in New York time."""
    return parse_lines(payloads).filter(
        col("date") >= add_months(market_date("run_at"), -lookback_months)
    )


def parse_bars(payloads: DataFrame, lookback_months: int = HISTORY_MONTHS) -> DataFrame:
    """Parse recent bars and deduplicate them by file and date, keeping the last line."""
    bars = get_last_per_key(
        parse_recent_lines(payloads, lookback_months),
        ["payload_id", "date"],
        "line_number",
    )
    return bars.select("payload_id", "date", "ticker", *BAR_VALUES)


def find_column_problems(payloads: DataFrame) -> DataFrame:
    """Check each file's required columns, reporting missing headers as errors and mistyped values as warnings."""
    has_valid_type = {
        "date": _parse_date_prefix(col("date")).isNotNull(),
        **{name: is_number(col(name)) for name in BAR_PRICES},
        "volume": is_integer(col("volume")),
    }
    checks = [
        struct(
            lit(name).alias("column_name"),
            bool_or(col("positions")[name] < 0).alias("missing"),
            count_if((col(name) != "") & ~has_valid_type[name]).alias("bad_values"),
        )
        for name in COLUMNS
    ]
    is_missing = col("missing")
    return (
        _explode_lines(payloads)
        .groupBy("payload_id", "ticker")
        .agg(array(*checks).alias("checks"))
        .select("payload_id", "ticker", inline("checks"))
        .filter(is_missing | (col("bad_values") > 0))
        .select(
            "payload_id",
            "column_name",
            "ticker",
            when(is_missing, "missing").otherwise("wrong_type").alias("problem"),
            when(is_missing, "error").otherwise("warning").alias("severity"),
            when(~is_missing, col("bad_values")).alias("bad_values"),
        )
    )
