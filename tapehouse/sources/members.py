"""Parsers for the member list feed: quoted CSV tables of index constituents and curated tickers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lit,
    size,
    translate,
    when,
)

from tapehouse.functions.parsing import parse_csv_fields, split_csv_records
from tapehouse.operators.rows import with_pushdown_barrier, join_skewed
from tapehouse.sources.tables import filter_feed

FEED = "members"
BROAD_INDEX = "broad_index"
BROAD_FALLBACK = "broad_fallback"
TECH_INDEX = "tech_index"
EXTRA_LIQUID = "extra_liquid"
LIQUID_OPTIONS = "liquid_options"


def hyphenate_ticker(ticker: Column | str) -> Column:
    """Normalize a share class ticker to the price feed format, e.g. ABC.B to ABC-B."""
    return translate(ticker, ".", "-")


def parse_listed_symbols(payloads: DataFrame) -> DataFrame:
    """Return (batch_id, list_name, ticker) for every non-empty symbol in each list, without normalization."""
    records = col("records")
    ticker_header = when(col("source_key") == TECH_INDEX, "Ticker").otherwise("Symbol")
    symbols = (
        filter_feed(payloads, FEED)
        .withColumn("records", split_csv_records(col("payload")))
        .withColumn(
            "position",
            (array_position(parse_csv_fields(get(records, 0)), ticker_header) - 1).cast(
                "int"
            ),
        )
        .withColumn("record", explode(F.slice(records, 2, size(records))))
        .select(
            "batch_id",
            col("source_key").alias("list_name"),
            get(parse_csv_fields(col("record")), col("position")).alias("ticker"),
        )
    )
    return with_pushdown_barrier(symbols, "ticker").filter(col("ticker") != "")


def get_effective_symbols(payloads: DataFrame) -> DataFrame:
    """Return the listed symbols, using the fallback list only for batches with no broad index symbols."""
    broad_symbols = parse_listed_symbols(
        payloads.filter(col("source_key") == BROAD_INDEX)
    )
    unused_fallbacks = broad_symbols.select(
        "batch_id", lit(BROAD_FALLBACK).alias("list_name")
    ).distinct()
    return join_skewed(
        parse_listed_symbols(payloads),
        unused_fallbacks,
        ["batch_id", "list_name"],
        "left_anti",
    )


def get_constituents(payloads: DataFrame) -> DataFrame:
    """Return the distinct constituents of the broad and technology indices for each batch."""
    list_name = col("list_name")
    index_payloads = payloads.filter(
        col("source_key").isin(BROAD_INDEX, BROAD_FALLBACK, TECH_INDEX)
    )
    return (
        get_effective_symbols(index_payloads)
        .select(
            "batch_id",
            when(list_name == TECH_INDEX, TECH_INDEX)
            .otherwise(BROAD_INDEX)
            .alias("index_name"),
            when(list_name == BROAD_INDEX, hyphenate_ticker("ticker"))
            .otherwise(col("ticker"))
            .alias("ticker"),
            (list_name == BROAD_FALLBACK).alias("from_fallback"),
        )
        .distinct()
    )
