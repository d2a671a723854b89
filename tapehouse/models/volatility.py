"""Recompute implied volatility from option prices and smooth it across strikes."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

from tapehouse.functions.prices import TICKS_PER_UNIT, to_ticks
from tapehouse.models import kernels
from tapehouse.operators.options import (
    MAX_VOLATILITY,
    filter_complete_quotes,
    has_plausible_volatility,
    get_latest_quotes,
    with_market_date,
)
from tapehouse.schemas import BAR_KEY, DOUBLE, OPTION_KEY, OPTION_TYPES

DAYS_PER_YEAR = 365
MIN_SMILE_STRIKES = 3


def solve_implied_volatility(
    quotes: DataFrame, bars: DataFrame, max_volatility: float = MAX_VOLATILITY
) -> DataFrame:
    """Compute each unexpired option's daily implied volatility from its last valid mid price and the underlying close.

    Uses European Black-Scholes with no interest or dividends. A price at or below intrinsic value,
    or above the model price at `max_volatility`, is not `solvable`.
    """

    @arrow_udf(DOUBLE)
    def solve(
        spot: pa.Array, strike: pa.Array, years: pa.Array, time_value: pa.Array
    ) -> pa.Array:
        inputs = [column.to_numpy() for column in (spot, strike, years, time_value)]
        return pa.array(
            kernels.implied_volatility(*inputs, max_volatility), from_pandas=True
        )

    valid_quotes = with_market_date(filter_complete_quotes(quotes)).where(
        (col("strike") > 0)
        & col("bid").between(0, col("ask"))
        & (col("expiration") > col("date"))
    )
    spot_prices = bars.where(col("close") > 0).select(*BAR_KEY, "close")
    mid_ticks = (to_ticks("bid") + to_ticks("ask")) / 2
    moneyness_ticks = (to_ticks("close") - to_ticks("strike")) * when(
        col("option_type") == "call", 1
    ).otherwise(-1)
    time_value = (mid_ticks - greatest(moneyness_ticks, lit(0))) / TICKS_PER_UNIT
    years = datediff("expiration", "date") / DAYS_PER_YEAR
    implied_vol = solve(
        col("close").cast(DOUBLE), col("strike").cast(DOUBLE), years, time_value
    )
    return (
        get_latest_quotes(valid_quotes, "date")
        .join(spot_prices, list(BAR_KEY))
        .withColumn("solved_volatility", implied_vol)
        .select(
            "date",
            *OPTION_KEY,
            (mid_ticks / TICKS_PER_UNIT).alias("mid"),
            col("implied_volatility").alias("vendor_volatility"),
            col("solved_volatility").isNotNull().alias("solvable"),
            "solved_volatility",
        )
    )


def fit_smile(quotes: DataFrame) -> DataFrame:
    """Fit a least-squares quadratic volatility smile per ticker, date and expiration, and evaluate it at each strike.

    Quotes are first aggregated to one weighted point per strike, so group size does not depend on polling
    frequency. The fit is a sum of projections onto orthogonal polynomials, which stays numerically stable
    for large, closely spaced strikes where the normal equations do not.
    """
    valid_quotes = with_market_date(quotes.dropna(subset=OPTION_KEY)).where(
        (col("strike") > 0)
        & col("option_type").isin(*OPTION_TYPES)
        & has_plausible_volatility()
    )
    smile_key = ["ticker", "date", "expiration"]
    points = (
        valid_quotes.select(*smile_key, "strike", "quote_id", "implied_volatility")
        .distinct()
        .groupBy(*smile_key, "strike")
        .agg(
            count("*").alias("quote_count"),
            avg("implied_volatility").alias("mean_volatility"),
        )
    )
    window = Window.partitionBy(*smile_key)

    def project(values: Column, basis: Column) -> Column:
        weighted = col("quote_count") * basis
        return basis * try_divide(
            F.sum(weighted * values).over(window), F.sum(weighted * basis).over(window)
        )

    strike = to_ticks("strike")
    volatility = col("mean_volatility")
    constant = lit(1.0)
    linear = col("slope")
    quadratic = col("bend")
    return (
        points.withColumns(
            {
                "strikes": count("*").over(window),
                "slope": strike - project(strike, constant),
            }
        )
        .where(col("strikes") >= MIN_SMILE_STRIKES)
        .withColumns(
            {
                "bend": linear * linear
                - project(linear * linear, constant)
                - project(linear * linear, linear),
                "line": project(volatility, constant) + project(volatility, linear),
            }
        )
        .select(
            *points.columns,
            (col("line") + project(volatility - col("line"), quadratic)).alias(
                "fitted_volatility"
            ),
        )
    )
