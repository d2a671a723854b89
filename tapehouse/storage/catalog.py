"""Specs for the store's main tables. Tables used by a single job or stream are declared alongside it."""

from tapehouse.quality.constraints import Constraints
from tapehouse.schemas import (
    ADJUSTED_PRICE,
    BAR_COLUMNS,
    BAR_KEY,
    BAR_PRICES,
    BAR_VALUES,
    DATE,
    BOOLEAN,
    INPUT_SCHEMAS,
    TIMESTAMP,
    INT,
    LONG,
    MAX_TICKER_LENGTH,
    METRIC_VALUE,
    STRING_ARRAY,
    OPTION_COLUMNS,
    OPTION_KEY,
    OPTION_TYPES,
    QUOTE_COLUMNS,
    QUOTE_VALUES,
    STRING,
    VOLATILITY,
    schema_of,
)
from tapehouse.storage.spec import (
    SINGLE_PARTITION,
    ExpressionPartitioning,
    MonthTickerPartitioning,
    PeriodPartitioning,
    TableSpec,
)

_TICKER_LENGTH = {"ticker": MAX_TICKER_LENGTH}

BARS = TableSpec(
    "daily_bars",
    INPUT_SCHEMAS["daily_bars"],
    keys=BAR_KEY,
    layout=PeriodPartitioning("month", "date"),
    replaced=(*BAR_VALUES, "updated_at"),
    constraints=Constraints(
        required=(*BAR_KEY, *BAR_VALUES),
        max_length=_TICKER_LENGTH,
        defaults={"adjusted_for_splits": False},
    ),
)

ADJUSTED_BARS = TableSpec(
    "adjusted_bars",
    schema_of(
        **BAR_COLUMNS | dict.fromkeys(BAR_PRICES, ADJUSTED_PRICE),
        adjusted_for_splits=BOOLEAN,
    ),
    keys=BAR_KEY,
    layout=MonthTickerPartitioning("month_bucket", "date", buckets=8),
)

QUOTES = TableSpec(
    "option_quotes",
    schema_of(
        **OPTION_COLUMNS,
        quoted_at=TIMESTAMP,
        **QUOTE_COLUMNS
        | dict(volume=INT, open_interest=INT, implied_volatility=VOLATILITY),
        created_at=TIMESTAMP,
    ),
    keys=(*OPTION_KEY, "quoted_at"),
    layout=PeriodPartitioning("day", "quoted_at"),
    replaced=QUOTE_VALUES,
    constraints=Constraints(
        required=(*OPTION_KEY, "quoted_at"),
        max_length=_TICKER_LENGTH,
        allowed={"option_type": OPTION_TYPES},
    ),
)

DIVIDENDS = TableSpec(
    "dividends",
    INPUT_SCHEMAS["dividends"],
    keys=("ticker", "ex_date"),
    layout=PeriodPartitioning("year", "ex_date"),
    replaced=("payment_date", "amount"),
    constraints=Constraints(
        required=("ticker", "ex_date", "amount"),
        max_length=_TICKER_LENGTH | {"currency": 3, "dividend_type": 20},
        defaults={"currency": "USD"},
    ),
)

SPLITS = TableSpec(
    "stock_splits",
    INPUT_SCHEMAS["stock_splits"],
    keys=("ticker", "ex_date"),
    layout=PeriodPartitioning("year", "ex_date"),
    replaced=("split_ratio",),
    constraints=Constraints(
        required=("ticker", "ex_date", "split_ratio"), max_length=_TICKER_LENGTH
    ),
)

INDICATORS = TableSpec(
    "economic_indicators",
    INPUT_SCHEMAS["economic_indicators"],
    keys=("indicator_code", "date"),
    layout=PeriodPartitioning("year", "date"),
    replaced=("value",),
    constraints=Constraints(
        required=("indicator_code", "date"),
        max_length={"indicator_code": 20, "indicator_name": 100},
    ),
)

CALENDAR = TableSpec(
    "market_calendar",
    INPUT_SCHEMAS["market_calendar"],
    keys=("date",),
    layout=PeriodPartitioning("year", "date"),
    constraints=Constraints(
        required=("date", "is_trading_day"),
        max_length={"market": 10, "holiday_name": 100},
        defaults={"market": "NYSE"},
    ),
)

UNIVERSE = TableSpec(
    "stock_universe",
    schema_of(
        ticker=STRING,
        in_index=BOOLEAN,
        is_extra=BOOLEAN,
        has_options=BOOLEAN,
        is_active=BOOLEAN,
        was_active=BOOLEAN,
    ),
    keys=("ticker",),
    layout=SINGLE_PARTITION,
)

VERDICTS = TableSpec(
    "verdicts",
    schema_of(
        dag_id=STRING,
        run_id=STRING,
        validation_timestamp=TIMESTAMP,
        validation_success=BOOLEAN,
        errors=STRING_ARRAY,
        warnings=STRING_ARRAY,
        error_count=INT,
        warning_count=INT,
        rows_admitted=LONG,
        report=STRING,
    ),
    keys=("dag_id", "run_id"),
    layout=PeriodPartitioning("month", "validation_timestamp"),
)

METRICS = TableSpec(
    "daily_metrics",
    schema_of(
        date=DATE,
        metric_name=STRING,
        metric_value=METRIC_VALUE,
        metadata=STRING,
        created_at=TIMESTAMP,
    ),
    keys=("date", "metric_name"),
    layout=PeriodPartitioning("year", "date"),
    constraints=Constraints(
        required=("date", "metric_name"), max_length={"metric_name": 50}
    ),
)

SNAPSHOTS = TableSpec(
    "snapshots",
    schema_of(cache_key=STRING, value=STRING, expires_at=TIMESTAMP),
    keys=("cache_key",),
    layout=ExpressionPartitioning("kind", "lower(substring_index(cache_key, ':', 1))"),
)

CHAIN_SNAPSHOTS = TableSpec(
    "chain_snapshots",
    schema_of(
        cache_key=STRING,
        quoted_at=TIMESTAMP,
        contracts=LONG,
        value=STRING,
        expires_at=TIMESTAMP,
    ),
    keys=("cache_key",),
    layout=SINGLE_PARTITION,
)

# Tables seeded from the input table of the same name, if one is provided.
SEEDED_TABLES = (BARS, DIVIDENDS, SPLITS, INDICATORS, CALENDAR, UNIVERSE)
