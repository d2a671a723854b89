"""Column types and input table schemas."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(12, 4)
ADJUSTED_PRICE = DecimalType(18, 4)
SPLIT_RATIO = DecimalType(10, 6)
VOLATILITY = DecimalType(8, 6)
INDICATOR_VALUE = DecimalType(18, 6)
REPORTED_VALUE = DecimalType(18, 4)
# Enough precision for any bar metric, including the mean of the largest possible volumes.
METRIC_VALUE = DecimalType(24, 4)
STRING_ARRAY = ArrayType(STRING)

BAR_KEY = ("ticker", "date")
BAR_PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*BAR_PRICES, "volume")
OPTION_KEY = ("ticker", "expiration", "strike", "option_type")
OPTION_TYPES = ("call", "put")
QUOTE_VALUES = ("bid", "ask", "last", "volume", "open_interest", "implied_volatility")
MAX_TICKER_LENGTH = 10


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


BAR_COLUMNS = dict(
    ticker=STRING,
    date=DATE,
    open=PRICE,
    high=PRICE,
    low=PRICE,
    close=PRICE,
    volume=LONG,
)
OPTION_COLUMNS = dict(ticker=STRING, expiration=DATE, strike=PRICE, option_type=STRING)
QUOTE_COLUMNS = dict(
    bid=PRICE,
    ask=PRICE,
    last=PRICE,
    volume=LONG,
    open_interest=LONG,
    implied_volatility=DOUBLE,
)

INPUT_SCHEMAS = {
    "feed_payloads": schema_of(
        payload_id=LONG,
        feed=STRING,
        batch_id=LONG,
        run_at=TIMESTAMP,
        source_key=STRING,
        fetched_at=TIMESTAMP,
        payload=STRING,
    ),
    "bar_arrivals": schema_of(
        arrival_id=LONG, batch_id=LONG, run_at=TIMESTAMP, **BAR_COLUMNS
    ),
    "option_quotes": schema_of(
        quote_id=LONG,
        batch_id=LONG,
        **OPTION_COLUMNS,
        **QUOTE_COLUMNS,
        quoted_at=TIMESTAMP,
        received_at=TIMESTAMP
    ),
    "daily_bars": schema_of(
        **BAR_COLUMNS,
        adjusted_for_splits=BOOLEAN,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP
    ),
    "dividends": schema_of(
        ticker=STRING,
        ex_date=DATE,
        payment_date=DATE,
        amount=PRICE,
        currency=STRING,
        dividend_type=STRING,
        created_at=TIMESTAMP,
    ),
    "stock_splits": schema_of(
        ticker=STRING, ex_date=DATE, split_ratio=SPLIT_RATIO, created_at=TIMESTAMP
    ),
    "economic_indicators": schema_of(
        indicator_code=STRING,
        date=DATE,
        indicator_name=STRING,
        value=INDICATOR_VALUE,
        created_at=TIMESTAMP,
    ),
    "market_calendar": schema_of(
        date=DATE,
        is_trading_day=BOOLEAN,
        market=STRING,
        holiday_name=STRING,
        early_close=INT,
        notes=STRING,
    ),
    "stock_universe": schema_of(ticker=STRING, is_active=BOOLEAN),
    "quality_log": schema_of(
        dag_id=STRING,
        run_id=STRING,
        validation_timestamp=TIMESTAMP,
        validation_success=BOOLEAN,
        error_count=INT,
        warning_count=INT,
    ),
    "metric_history": schema_of(
        metric_id=LONG,
        date=DATE,
        metric_name=STRING,
        metric_value=REPORTED_VALUE,
        metadata=STRING,
        created_at=TIMESTAMP,
    ),
    "price_requests": schema_of(
        request_id=LONG,
        identifier=STRING,
        ts=TIMESTAMP,
        ticker=STRING,
        start_date=DATE,
        end_date=DATE,
    ),
}
