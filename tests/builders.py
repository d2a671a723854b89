"""Builders for small test inputs. All tickers, prices and vendor responses in the tests are synthetic."""

import json
import uuid
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from tapehouse.schemas import INPUT_SCHEMAS
from tapehouse.sources.bars_json import FIELDS, SERIES_KEY
from tapehouse.sources.tables import get_table_path

STORED_AT = "2026-01-20 21:15:00"
RUN_AT = "2026-03-16 20:15:00"
QUOTED_AT = "2026-03-10 15:00:00"


def _coerce_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType):
        return date.fromisoformat(str(value))
    return (
        parse_utc_timestamp(str(value))
        if isinstance(data_type, TimestampType)
        else value
    )


def _decimal_to_float(value):
    if isinstance(value, list):
        return [_decimal_to_float(item) for item in value]
    if isinstance(value, datetime):
        return str(value.astimezone(UTC).replace(tzinfo=None))
    if isinstance(value, date):
        return str(value)
    return float(value) if isinstance(value, Decimal) else value


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(schema: StructType, records) -> pa.Table:
    records = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    columns = {
        field.name: [
            _coerce_value(record.get(field.name), field.dataType) for record in records
        ]
        for field in schema
    }
    return pa.table(columns, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, records=()) -> DataFrame:
    """Build a DataFrame from dicts or tuples. `schema` is an input table name or DDL. Missing values are null."""
    resolved_schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(resolved_schema, records), resolved_schema
    )


def write_input_file(data_dir: Path, table_name: str, records) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(INPUT_SCHEMAS[table_name], records),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect some or all columns as sorted tuples, nulls last. Dates and UTC times become strings, decimals floats."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = [
        tuple(map(_decimal_to_float, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values in sorted order."""
    return [value for (value,) in rows(df, name)]


def list_data_files(directory: str | Path) -> set[str]:
    """List the data files under a directory. Spark's file names identify the write that produced them."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def corrupt_data_files(directory: str | Path, path_fragment: str) -> None:
    """Corrupt every data file whose path contains `path_fragment`, so that reading it fails."""
    names = [name for name in list_data_files(directory) if path_fragment in name]
    assert names
    for name in names:
        Path(directory, name).write_text("not parquet")


def make_bar(ticker, day, price=10, **overrides) -> dict:
    """Build a stored bar with equal OHLC prices."""
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    metadata = dict(
        adjusted_for_splits=False, created_at=STORED_AT, updated_at=STORED_AT
    )
    return dict(ticker=ticker, date=day, volume=1000) | prices | metadata | overrides


def make_bar_arrival(
    arrival_id, ticker="AAA", day="2026-03-16", price=10, **overrides
) -> dict:
    """Build an incoming bar with equal OHLC prices."""
    return (
        make_bar(ticker, day, price)
        | dict(arrival_id=arrival_id, batch_id=1, run_at=RUN_AT)
        | overrides
    )


def make_quote(quote_id, **overrides) -> dict:
    """Build a valid option quote polled during market hours."""
    option = dict(ticker="AAA", expiration="2026-03-20", strike=10, option_type="call")
    values = dict(
        bid=1, ask=1.2, last=1.1, volume=5, open_interest=50, implied_volatility=0.3
    )
    return (
        dict(quote_id=quote_id, batch_id=1, quoted_at=QUOTED_AT, received_at=QUOTED_AT)
        | option
        | values
        | overrides
    )


def make_payload(payload_id, feed, content, source_key="AAA", **overrides) -> dict:
    """Build a raw vendor response. Content that is neither a string nor null is serialised as JSON."""
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    metadata = dict(batch_id=1, run_at=RUN_AT, fetched_at=RUN_AT)
    return (
        dict(payload_id=payload_id, feed=feed, source_key=source_key, payload=text)
        | metadata
        | overrides
    )


def make_series_entry(price="10", **overrides) -> dict:
    """Build one daily entry of a JSON price response, with equal OHLC prices."""
    values = (
        dict(open=price, high=price, low=price, close=price, volume="100") | overrides
    )
    return {FIELDS[name]: value for name, value in values.items()}


def make_price_response(payload_id, entries: dict, ticker="AAA", **overrides) -> dict:
    """Build a raw JSON price response from entries keyed by date."""
    return make_payload(
        payload_id, "bars_json", {SERIES_KEY: entries}, ticker, **overrides
    )


def sample_bars() -> list[dict]:
    """Return a short price history with two stock splits for AAA, a price crash for BBB and a zero open for CCC."""
    history = [
        ("AAA", "2026-01-13", 100, 104, 99, 102, 1000),
        ("AAA", "2026-01-14", 102, 110, 101, 108, 2000),
        ("AAA", "2026-01-16", 54, 56, 53, 55, 3),
        ("AAA", "2026-01-20", 36, 40, 35, 39.6, 6000),
        ("BBB", "2026-01-16", 20, 21, 19, 20, 500),
        ("BBB", "2026-01-20", 20, 20, 8, 9, 100),
        ("CCC", "2026-01-20", 0, 1, 0, 1, 0),
        ("DDD-B", "2026-01-14", 400, 401, 399, 400, 10),
    ]
    return [
        make_bar(ticker, day, **dict(zip(FIELDS, values)))
        for ticker, day, *values in history
    ]


SAMPLE_SPLITS = [("AAA", "2026-01-16", 2), ("AAA", "2026-01-20", 1.5)]
