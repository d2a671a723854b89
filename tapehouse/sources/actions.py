"""The corporate actions feed: each response holds a ticker's full dividend and split history, keyed by timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    inline_outer,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import MapType

from tapehouse.functions.clock import utc_date
from tapehouse.functions.parsing import (
    non_finite_to_null,
    has_json_key,
    json_entries,
    quote_json_numbers,
    parse_timestamp,
    parse_json,
    parse_number,
)
from tapehouse.functions.prices import percent
from tapehouse.operators.rows import with_pushdown_barrier
from tapehouse.schemas import DOUBLE, PRICE, SPLIT_RATIO, STRING, schema_of
from tapehouse.sources.tables import filter_feed

FEED = "actions"
HISTORY_DAYS = 365
MAX_FAILURE_PCT = 50

_RESPONSE_SCHEMA = schema_of(
    dividends=MapType(STRING, STRING), splits=MapType(STRING, STRING)
)


def _tag_entries(history: Column, action_type: str) -> Column:
    tagged = transform(
        json_entries(history),
        lambda entry: entry.withField("action_type", lit(action_type)),
    )
    return coalesce(tagged, array())


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with its raw `entries`. It is `readable` if it has a dividends or splits key."""
    payload = col("payload")
    response = col("response")
    has_history = has_json_key(payload, response, "dividends") | has_json_key(
        payload, response, "splits"
    )
    entries = concat(
        _tag_entries(response["dividends"], "dividend"),
        _tag_entries(response["splits"], "split"),
    )
    return (
        filter_feed(payloads, FEED)
        .withColumn(
            "response", parse_json(quote_json_numbers(payload), _RESPONSE_SCHEMA)
        )
        .select(
            "payload_id",
            "batch_id",
            "run_at",
            col("source_key").alias("ticker"),
            (response.isNotNull() & has_history).alias("readable"),
            entries.alias("entries"),
        )
    )


def compute_failure_rates(
    responses: DataFrame, max_failure_pct: float = MAX_FAILURE_PCT
) -> DataFrame:
    """Compute ticker success and failure rates per batch, and whether the batch `passed` the failure threshold.

    A ticker fails if none of its responses is readable. A readable ticker with no actions counts toward neither rate.
    """
    ticker_stats = responses.groupBy("batch_id", "ticker").agg(
        bool_or("readable").alias("readable"),
        bool_or(size("entries") > 0).alias("has_actions"),
        F.max("run_at").alias("run_at"),
    )
    requested = count("*")
    succeeded = count_if("has_actions")
    failed = count_if(~col("readable"))
    return ticker_stats.groupBy("batch_id").agg(
        requested.alias("requested"),
        succeeded.alias("succeeded"),
        failed.alias("failed"),
        percent(succeeded, requested).alias("success_rate"),
        percent(failed, requested).alias("failure_rate"),
        (failed * 100 <= requested * max_failure_pct).alias("passed"),
        F.max("run_at").alias("run_at"),
    )


def get_recent_actions(
    responses: DataFrame, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return one row per action dated at most `lookback_days` before its run, including future-dated actions.

    `amount` and `split_ratio` are doubles; `split_ratio` is 0 for dividends and `amount` is 0 for splits.
    `value` keeps the original numeric string.
    """
    value = non_finite_to_null(parse_number(col("value"), DOUBLE))
    is_dividend = col("action_type") == "dividend"
    actions = (
        responses.select("*", inline_outer("entries"))
        .withColumn("effective_at", parse_timestamp(col("key")))
        .select(
            "payload_id",
            "batch_id",
            "run_at",
            "effective_at",
            "ticker",
            "action_type",
            "value",
            utc_date("effective_at").alias("ex_date"),
            when(is_dividend, value).otherwise(0.0).alias("amount"),
            when(is_dividend, 0.0).otherwise(value).alias("split_ratio"),
        )
    )
    parsed = with_pushdown_barrier(actions, "ex_date", "amount", "split_ratio")
    return parsed.filter(col("ex_date") >= date_sub(utc_date("run_at"), lookback_days))


def filter_loadable(actions: DataFrame) -> DataFrame:
    """Keep actions with a positive measure that fits its target type, rounded to it. The other measure is null."""
    target_types = {"amount": PRICE, "split_ratio": SPLIT_RATIO}
    measures = {
        name: when(col(name) > 0, col("value").try_cast(data_type))
        for name, data_type in target_types.items()
    }
    return actions.withColumns(measures).dropna(how="all", subset=list(measures))


def extract_dividends(actions: DataFrame) -> DataFrame:
    """Return the loadable dividends from `actions`."""
    return filter_loadable(actions).dropna(subset="amount").drop("split_ratio")


def extract_splits(actions: DataFrame) -> DataFrame:
    """Return the loadable splits from `actions`."""
    return filter_loadable(actions).dropna(subset="split_ratio").drop("amount")
