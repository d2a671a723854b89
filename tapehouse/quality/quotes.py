"""The quality suite for option quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapehouse.functions.clock import market_date
from tapehouse.operators.options import has_plausible_volatility
from tapehouse.quality.rules import (
    Rule,
    check_columns,
    error_rule,
    evaluate_rules,
    warning_rule,
)
from tapehouse.schemas import OPTION_COLUMNS, OPTION_TYPES, QUOTE_COLUMNS

DATASET = "option quotes"
MIN_STRIKE = 0.01


def validate_quotes(
    quotes: DataFrame,
    timestamp_col: str = "received_at",
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Return one validation result per batch and rule. `quotes` need `batch_id`, `quoted_at` and `timestamp_col`."""
    quotes, schema_rules = check_columns(quotes, OPTION_COLUMNS | QUOTE_COLUMNS)
    rules = [
        error_rule("option_type", ~col("option_type").isin(*OPTION_TYPES)),
        error_rule("strike", col("strike") < MIN_STRIKE),
        error_rule("spread", col("ask") < col("bid")),
        error_rule("expired", col("expiration") < market_date("quoted_at")),
        warning_rule("implied_volatility", ~has_plausible_volatility()),
    ]
    return evaluate_rules(quotes, [*schema_rules, *rules, *extra_rules], timestamp_col)
