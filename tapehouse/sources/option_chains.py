"""Parsers for the option chain feed, which lists calls and puts by expiration for each underlying."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    from_json,
    inline,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tapehouse.functions.parsing import (
    is_number,
    quote_json_numbers,
    parse_date,
    parse_json_with_corrupt_record,
)
from tapehouse.quality.constraints import cast_value
from tapehouse.schemas import OPTION_COLUMNS, QUOTE_COLUMNS, STRING, schema_of
from tapehouse.sources.tables import deduplicate_responses

FEED = "option_chain"
NUM_NEAREST_EXPIRATIONS = 3

# Maps each numeric quote column to the vendor's field name.
FIELDS = {
    "strike": "strike",
    "bid": "bid",
    "ask": "ask",
    "last": "lastPrice",
    "volume": "volume",
    "open_interest": "openInterest",
    "implied_volatility": "impliedVolatility",
}

_QUOTE_SCHEMA = schema_of(**dict.fromkeys(FIELDS.values(), STRING))


def _build_listing_schema(quote_type: DataType) -> StructType:
    return schema_of(
        expiration=STRING, calls=ArrayType(quote_type), puts=ArrayType(quote_type)
    )


def _parse_chain_leniently(payload: Column) -> Column:
    """Parse a chain one nesting level at a time, so a malformed listing or quote does not invalidate the rest."""

    def parse_listing_quotes(listing: Column) -> Column:
        sides = (
            transform(listing[side], lambda quote: from_json(quote, _QUOTE_SCHEMA))
            for side in ("calls", "puts")
        )
        return struct(listing["expiration"], *sides).cast(
            _build_listing_schema(_QUOTE_SCHEMA)
        )

    listings = transform(
        from_json(payload, ArrayType(STRING)),
        lambda raw: from_json(raw, _build_listing_schema(STRING)),
    )
    return transform(listings, parse_listing_quotes)


def _tag_option_type(option_type: str, quotes: Column) -> Column:
    return struct(lit(option_type).alias("option_type"), quotes.alias("quotes"))


def extract_listed_quotes(
    payloads: DataFrame, num_expirations: int = NUM_NEAREST_EXPIRATIONS
) -> DataFrame:
    """Extract quotes that have both a bid and an ask from each response's earliest expirations.

    Numbers remain full-precision strings, so overflowing values can be distinguished from missing ones.
    `position` increases in the order in which an option appears in the response.
    """
    payload = quote_json_numbers(col("payload"))
    raw_values = {name: col("quote")[field] for name, field in FIELDS.items()}
    chain = when(col("parsed.misfit").isNull(), col("parsed.document")).otherwise(
        _parse_chain_leniently(payload)
    )
    expiration_dates = array_compact(transform("chain.expiration", parse_date))
    nearest_listings = F.filter(
        "chain",
        lambda listing: array_contains("earliest", parse_date(listing["expiration"])),
    )
    sides = array(
        _tag_option_type("call", col("listing.calls")),
        _tag_option_type("put", col("listing.puts")),
    )
    return (
        deduplicate_responses(payloads, FEED)
        .withColumn(
            "parsed",
            parse_json_with_corrupt_record(
                payload, ArrayType(_build_listing_schema(_QUOTE_SCHEMA))
            ),
        )
        .withColumn("chain", chain)
        .withColumn(
            "earliest",
            F.slice(sort_array(array_distinct(expiration_dates)), 1, num_expirations),
        )
        .select("*", posexplode(nearest_listings).alias("listing_number", "listing"))
        .withColumn("expiration", col("listing.expiration").cast("date"))
        .select("*", inline(sides))
        .select("*", posexplode("quotes").alias("quote_number", "quote"))
        .select(
            "payload_id",
            "batch_id",
            (
                shiftleft(col("listing_number").cast("bigint"), 32)
                + col("quote_number")
            ).alias("position"),
            col("source_key").alias("ticker"),
            "expiration",
            "option_type",
            col("run_at").alias("quoted_at"),
            *[
                when(is_number(value), value).alias(name)
                for name, value in raw_values.items()
            ],
        )
        .dropna(subset=["bid", "ask"])
    )


def parse_quotes(
    payloads: DataFrame, num_expirations: int = NUM_NEAREST_EXPIRATIONS
) -> DataFrame:
    """Return the listed quotes cast to the polled quote types: four-decimal prices and integer counts."""

    def cast_columns(column_types: dict[str, DataType]) -> list[Column]:
        return [
            cast_value(quotes.schema[name], data_type).alias(name)
            for name, data_type in column_types.items()
        ]

    quotes = extract_listed_quotes(payloads, num_expirations)
    return quotes.select(
        "payload_id",
        *cast_columns(OPTION_COLUMNS),
        "quoted_at",
        *cast_columns(QUOTE_COLUMNS),
    )
