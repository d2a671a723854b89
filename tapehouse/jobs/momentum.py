"""Momentum backtest: rank all tickers into portfolios by trailing return, with a one-month holding period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    max_by,
    month,
    product,
    row_number,
    trunc,
    year,
)

from tapehouse.functions.prices import change, to_ticks
from tapehouse.operators.splits import adjust_for_splits
from tapehouse.schemas import DATE, DOUBLE, INT, LONG, STRING, schema_of
from tapehouse.session import staged
from tapehouse.storage.catalog import BARS, SPLITS
from tapehouse.storage.spec import PeriodPartitioning, TableSpec
from tapehouse.storage.store import Store

LOOKBACK_MONTHS = 6
PORTFOLIOS = 5
# Rank tickers within narrow momentum bands to avoid sorting a whole month in a single task.
_BANDS_PER_DOUBLING = 256

HOLDINGS = TableSpec(
    "momentum_holdings",
    schema_of(
        month_start=DATE,
        ticker=STRING,
        portfolio=INT,
        momentum=DOUBLE,
        holding_return=DOUBLE,
    ),
    keys=("month_start", "ticker"),
    layout=PeriodPartitioning("year", "month_start"),
)
RETURNS = TableSpec(
    "momentum_returns",
    schema_of(
        month_start=DATE,
        portfolio=INT,
        holdings=LONG,
        portfolio_return=DOUBLE,
        wealth=DOUBLE,
    ),
    keys=("month_start", "portfolio"),
    layout=PeriodPartitioning("year", "month_start"),
)


def backtest(
    store: Store, lookback: int = LOOKBACK_MONTHS, portfolios: int = PORTFOLIOS
) -> DataFrame:
    """Backtest the full split-adjusted history, overwrite stored holdings and returns, and return the returns table.

    Portfolio 1 has the lowest momentum. Holdings are equal-weighted, and dividends and costs are ignored.
    """

    def overwrite_and_read(spec: TableSpec, df: DataFrame) -> DataFrame:
        store[spec].replace_partitions(df, store[spec].partitions().keys())
        return store[spec].read()

    with staged(
        _candidates(store[BARS].read(), store[SPLITS].read(), lookback)
    ) as candidates:
        holdings = overwrite_and_read(
            HOLDINGS, _assign_portfolios(portfolios, candidates)
        )
    returns = holdings.groupBy(*RETURNS.keys).agg(
        count("*").alias("holdings"), avg("holding_return").alias("portfolio_return")
    )
    wealth = product(1 + col("portfolio_return")).over(
        Window.partitionBy("portfolio").orderBy("month_start")
    )
    return overwrite_and_read(RETURNS, returns.withColumn("wealth", wealth))


def _candidates(bars: DataFrame, splits: DataFrame, lookback: int) -> DataFrame:
    """For each holding month, return tickers with a price in the prior month and `lookback` months before that.

    The monthly price is the last positive adjusted close. The return is 0 if the holding month has no price.
    """
    valid_bars = adjust_for_splits(bars, splits).filter(col("close") > 0)
    prices = valid_bars.groupBy("ticker", trunc("date", "month").alias("month")).agg(
        max_by("close", "date").alias("price")
    )
    ticker_window = Window.partitionBy("ticker").orderBy(
        year("month") * 12 + month("month")
    )

    def get_price_at_offset(months: int) -> Column:
        return F.max("price").over(ticker_window.rangeBetween(months, months))

    offset_prices = prices.withColumns(
        {"earlier": get_price_at_offset(-lookback), "next": get_price_at_offset(1)}
    ).dropna(subset="earlier")
    candidates = offset_prices.select(
        add_months("month", 1).alias("month_start"),
        "ticker",
        (to_ticks("price") / to_ticks("earlier")).alias("momentum"),
        (col("price") / col("earlier")).alias("finer_momentum"),
        coalesce(change("price", "next"), lit(0.0)).alias("holding_return"),
    )
    return candidates.filter(col("month_start") <= bars.agg(F.max("date")).scalar())


def _assign_portfolios(portfolios: int, candidates: DataFrame) -> DataFrame:
    """Assign `portfolio` by monthly rank, computed as the rank within a band plus the row count of lower bands."""
    band_keys = ["month_start", "band"]
    month_window = Window.partitionBy("month_start")
    banded = candidates.withColumn(
        "band", floor(log2("momentum") * _BANDS_PER_DOUBLING)
    )
    rank_offset = F.sum("count").over(month_window.orderBy("band")) - col("count")
    band_stats = (
        banded.groupBy(band_keys)
        .count()
        .select(
            *band_keys,
            rank_offset.alias("below"),
            F.sum("count").over(month_window).alias("total"),
        )
    )
    rank_in_band = row_number().over(
        Window.partitionBy(band_keys).orderBy("momentum", "finer_momentum", "ticker")
    )
    ranked = banded.withColumn("place", rank_in_band).join(band_stats, band_keys)
    return ranked.withColumn(
        "portfolio", expr(f"int({portfolios} * (below + place - 1) div total + 1)")
    )
