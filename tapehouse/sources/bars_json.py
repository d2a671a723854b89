"""The JSON price feed: one response per ticker, holding a daily series keyed by date.

A single malformed entry invalidates its whole response. Other responses are unaffected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    forall,
    inline,
    lower,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, VariantType

from tapehouse.functions.parsing import (
    has_json_key,
    is_number,
    is_integer,
    json_entries,
    parse_date,
    parse_json,
)
from tapehouse.functions.prices import percent
from tapehouse.schemas import BAR_COLUMNS, BAR_PRICES, BAR_VALUES, STRING, schema_of
from tapehouse.sources.tables import deduplicate_responses, filter_feed

FEED = "bars_json"

# The vendor's JSON keys, and the phrase that identifies its rate limit responses.
SERIES_KEY = "Time Series (Daily)"
ERROR_KEY = "Error Message"
FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}
THROTTLE_PHRASE = "thank you for using"

# Parse the error field as a variant to distinguish a JSON null from a missing key.
_RESPONSE_SCHEMA = schema_of(
    **{
        ERROR_KEY: VariantType(),
        SERIES_KEY: MapType(
            STRING, schema_of(**dict.fromkeys(FIELDS.values(), STRING))
        ),
    }
)
_ENVELOPE_COLUMNS = ("payload_id", "batch_id", "run_at", "ticker")


def _is_well_formed(entry: Column) -> Column:
    well_formed = parse_date(entry["key"]).isNotNull() & is_integer(
        entry["value"][FIELDS["volume"]]
    )
    for name in BAR_PRICES:
        well_formed &= is_number(entry["value"][FIELDS[name]])
    return well_formed


def _cast_bar(entry: Column) -> Column:
    values = [
        entry["value"][FIELDS[name]].try_cast(BAR_COLUMNS[name]).alias(name)
        for name in BAR_VALUES
    ]
    return struct(entry["key"].try_cast("date").alias("date"), *values)


def _fits_column_types(bar: Column) -> Column:
    casts_succeeded = bar["volume"].isNotNull()
    for name in BAR_PRICES:
        casts_succeeded &= bar[name].isNotNull()
    return casts_succeeded


def _parse_responses(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with its `status` and, if the status is ok, its raw `entries`."""
    payload = col("payload")
    response = col("response")
    entries = col("entries")
    has_error = response[ERROR_KEY].isNotNull()
    status = (
        when(~has_error & (size(entries) > 0) & forall(entries, _is_well_formed), "ok")
        .when(lower(payload).contains(THROTTLE_PHRASE), "throttled")
        .when(has_error, "vendor_error")
        .when(
            response.isNotNull() & ~has_json_key(payload, response, SERIES_KEY),
            "bad_format",
        )
        .otherwise("failed")
    )
    return (
        filter_feed(payloads, FEED)
        .withColumns(
            {
                "ticker": col("source_key"),
                "response": parse_json(payload, _RESPONSE_SCHEMA),
            }
        )
        .withColumn("entries", json_entries(response[SERIES_KEY]))
        .withColumn("status", status)
        .select(
            *_ENVELOPE_COLUMNS,
            "status",
            when(col("status") == "ok", entries).alias("entries")
        )
    )


def classify_responses(payloads: DataFrame) -> DataFrame:
    """Classify each response as ok, throttled, vendor_error, bad_format or failed."""
    return (
        _parse_responses(payloads)
        .select("payload_id", "batch_id", "ticker", "status")
        .distinct()
    )


def parse_bars(payloads: DataFrame, keep_oversized: bool = False) -> DataFrame:
    """Parse each ok response into one typed bar per entry.

    A value that overflows its column type also invalidates the response. With `keep_oversized` it becomes
    null instead, so that a downstream quality gate sees the bar and can fail its batch.
    """
    responses = _parse_responses(deduplicate_responses(payloads, FEED)).withColumn(
        "bars", transform("entries", _cast_bar)
    )
    is_usable = (
        col("bars").isNotNull()
        if keep_oversized
        else forall("bars", _fits_column_types)
    )
    # Avoid `where` here: predicate pushdown would cause the payload to be parsed again.
    return responses.select(*_ENVELOPE_COLUMNS, inline(when(is_usable, col("bars"))))


def summarise_batches(payloads: DataFrame) -> DataFrame:
    """Summarise each batch: tickers requested, succeeded and failed, plus the distinct bar count and date range."""
    bar_dates = _parse_responses(payloads).select(
        "batch_id", "ticker", explode_outer("entries.key").alias("day")
    )
    date = col("day").cast("date")
    ticker_stats = bar_dates.groupBy("batch_id", "ticker").agg(
        count_distinct(date).alias("bar_count"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    requested = count("*")
    succeeded = count_if(col("bar_count") > 0)
    return ticker_stats.groupBy("batch_id").agg(
        requested.alias("requested"),
        succeeded.alias("succeeded"),
        (requested - succeeded).alias("failed"),
        percent(succeeded, requested).alias("success_rate"),
        F.sum("bar_count").alias("bar_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
