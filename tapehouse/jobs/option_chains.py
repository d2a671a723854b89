"""15-minute options job: load raw chains into the quote table, applying market-hours and quality checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapehouse.jobs.gate import QualityGate, filter_batches_containing
from tapehouse.operators.merge import build_version
from tapehouse.operators.trading_calendar import filter_market_hours
from tapehouse.quality.constraints import Constraints, conform
from tapehouse.quality.quotes import DATASET, validate_quotes
from tapehouse.quality.rules import error_rule, ticker_length_rule, verdicts
from tapehouse.session import staged
from tapehouse.sources import option_chains
from tapehouse.sources.tables import filter_feed, read_payloads
from tapehouse.storage.catalog import CALENDAR, QUOTES
from tapehouse.storage.store import Store

NAME = "option_chains"
FEEDS = (option_chains.FEED,)


def run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    first: date | datetime | None = None,
    last: date | datetime | None = None,
) -> DataFrame:
    """Load the runs in `data_dir` from `first` to `last` (dates or timestamps) and return the quote table."""
    store = Store(spark, store_dir, data_dir)
    load(store, read_payloads(spark, data_dir, first, last))
    return store[QUOTES].read()


def load(store: Store, payloads: DataFrame) -> None:
    """Validate each batch polled during market hours, log the results, and upsert the batches that pass.

    All quotes in a run share its timestamp, so a retry updates the existing snapshot instead of adding one.
    """

    def parse(responses: DataFrame) -> DataFrame:
        raw_quotes = option_chains.extract_listed_quotes(
            filter_market_hours(responses, store[CALENDAR].read(), "run_at")
        )
        conformed = conform(
            raw_quotes.withColumn("created_at", col("quoted_at")),
            QUOTES.schema,
            Constraints(QUOTES.keys),
        )
        return conformed.drop("bad_columns")

    def read_history(retracted: DataFrame) -> DataFrame:
        poll_keys = retracted.select("ticker", "quoted_at").toDF("source_key", "run_at")
        return parse(
            filter_batches_containing(
                filter_feed(store.with_landed(payloads), option_chains.FEED), poll_keys
            )
        )

    with staged(parse(payloads)) as quotes:
        QualityGate(
            NAME, _validate_quotes, [(QUOTES, _build_updates)], at="quoted_at"
        ).load(store, quotes, read_history)


def _validate_quotes(quotes: DataFrame) -> DataFrame:
    """Run the quality suite, also failing batches with an overlong ticker, a missing strike or numeric overflow."""
    storage_rules = [ticker_length_rule(), error_rule("unstorable", "NOT accepted")]
    return verdicts(validate_quotes(quotes, "quoted_at", storage_rules), DATASET)


def _build_updates(quotes: DataFrame) -> DataFrame:
    return quotes.select("*", build_version("quoted_at", "payload_id", col("position")))
