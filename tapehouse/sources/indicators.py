"""Parsers for the two indicator feeds: economic series and daily volatility index bars."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline_outer,
    size,
    struct,
    timestamp_millis,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import MapType, VariantType

from tapehouse.functions.clock import utc_date
from tapehouse.functions.parsing import (
    json_entries,
    parse_date,
    parse_json,
    parse_number,
    parse_integer,
)
from tapehouse.schemas import INDICATOR_VALUE, STRING, schema_of
from tapehouse.sources.tables import deduplicate_responses

SERIES_FEED = "series"
VOLATILITY_FEED = "volatility"

# VariantType preserves full numeric precision; parsing as a string would convert through a double first.
_READINGS_SCHEMA = MapType(STRING, VariantType())

# Epoch millisecond bounds for the years 1 to 9999.
_VALID_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_ENVELOPE_COLUMNS = ("payload_id", "batch_id", "run_at", "feed", "source_key")


def _parse_observations(
    readings: Column, date_parser: Callable[[Column], Column]
) -> Column:
    """Parse a JSON object into (date, value) pairs, dropping invalid dates. Non-numeric or overflowing values become null."""
    observations = transform(
        json_entries(readings),
        lambda entry: struct(
            date_parser(entry["key"]).alias("date"),
            parse_number(entry["value"].try_cast("string"), INDICATOR_VALUE).alias(
                "value"
            ),
        ),
    )
    return F.filter(observations, lambda observation: observation["date"].isNotNull())


def _millis_to_date(key: Column) -> Column:
    millis = parse_integer(key)
    return utc_date(
        timestamp_millis(when(millis.between(*_VALID_MILLIS_RANGE), millis))
    )


def parse_economic_series(payloads: DataFrame) -> DataFrame:
    """Return one row of `observations` per response and indicator code. Unparseable responses get a null code."""
    payload = col("payload")
    # A series that is not a JSON object, such as an error message, fails the direct parse of the whole response.
    # Fall back to parsing each series separately: as variants, or as strings if duplicate date keys prevent that.
    lossless_json = transform_values(
        parse_json(payload, _READINGS_SCHEMA), lambda _, series: to_json(series)
    )
    json_by_code = coalesce(lossless_json, parse_json(payload, MapType(STRING, STRING)))
    fallback = transform_values(
        json_by_code, lambda _, series: parse_json(series, _READINGS_SCHEMA)
    )
    return (
        deduplicate_responses(payloads, SERIES_FEED)
        .withColumn(
            "response",
            coalesce(parse_json(payload, MapType(STRING, _READINGS_SCHEMA)), fallback),
        )
        .withColumn("entries", json_entries(col("response")))
        .select(
            *_ENVELOPE_COLUMNS,
            inline_outer("entries").alias("indicator_code", "readings"),
        )
        .select(
            *_ENVELOPE_COLUMNS,
            "indicator_code",
            _parse_observations(col("readings"), parse_date).alias("observations"),
        )
    )


def parse_volatility_series(payloads: DataFrame) -> DataFrame:
    """Return one row per response, with the index's closing values as `observations`."""
    return (
        deduplicate_responses(payloads, VOLATILITY_FEED)
        .withColumn(
            "response", parse_json(col("payload"), schema_of(Close=_READINGS_SCHEMA))
        )
        .select(
            *_ENVELOPE_COLUMNS,
            col("source_key").alias("indicator_code"),
            _parse_observations(col("response.Close"), _millis_to_date).alias(
                "observations"
            ),
        )
    )


def parse_all_series(payloads: DataFrame) -> DataFrame:
    """Parse and union the economic and volatility series."""
    return parse_economic_series(payloads).unionByName(
        parse_volatility_series(payloads)
    )


def explode_observations(series: DataFrame) -> DataFrame:
    """Explode `observations` into one row per response, indicator code and date."""
    exploded = series.select(
        "payload_id",
        "batch_id",
        "run_at",
        "indicator_code",
        inline_outer("observations"),
    )
    return exploded.filter(col("date").isNotNull())


def get_failed_series(series: DataFrame) -> DataFrame:
    """Return unparseable responses and series that have no observation with a valid date."""
    failure_reason = when(col("indicator_code").isNull(), "unreadable").otherwise(
        "no_observations"
    )
    failed = series.filter(col("observations").isNull() | (size("observations") == 0))
    return failed.select(
        *_ENVELOPE_COLUMNS, "indicator_code", failure_reason.alias("problem")
    )
