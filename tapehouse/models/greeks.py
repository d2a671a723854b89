"""Option sensitivities in the European Black-Scholes model without interest or dividends, as built-in expressions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, lit, log, sqrt, when

from tapehouse.models.volatility import DAYS_PER_YEAR
from tapehouse.operators.options import (
    has_plausible_volatility,
    get_latest_quotes,
    with_market_date,
)
from tapehouse.schemas import BAR_KEY, DOUBLE, OPTION_KEY, OPTION_TYPES

# The scale and coefficients of formula 26.2.17 of Abramowitz and Stegun, whose error is below 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def _normal_pdf(x: Column) -> Column:
    return exp(-x * x / 2) / math.sqrt(2 * math.pi)


def _normal_cdf(x: Column) -> Column:
    t = 1 / (1 + _TAIL_SCALE * F.abs(x))
    series = lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        series = (series + coefficient) * t
    return when(x < 0, _normal_pdf(x) * series).otherwise(1 - _normal_pdf(x) * series)


def compute_option_greeks(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Per day and live option, the sensitivities at the day's raw close and its last plausible implied volatility.

    They are for one share: `vega` per point of volatility, and `theta` per calendar day.
    """
    volatility = col("implied_volatility")
    usable = with_market_date(quotes).filter(
        col("option_type").isin(*OPTION_TYPES)
        & (col("strike") > 0)
        & (volatility > 0)
        & has_plausible_volatility()
        & (col("expiration") > col("date"))
    )
    spots = bars.filter(col("close") > 0).select(*BAR_KEY, col("close").alias("spot"))
    spot = col("spot").cast(DOUBLE)
    root_years = sqrt(datediff("expiration", "date") / DAYS_PER_YEAR)
    spread, d1 = volatility * root_years, col("d1")
    priced = get_latest_quotes(usable, "date").join(spots, list(BAR_KEY))
    return priced.withColumn(
        "d1", log(spot / col("strike").cast(DOUBLE)) / spread + spread / 2
    ).select(
        "date",
        *OPTION_KEY,
        "spot",
        volatility,
        (_normal_cdf(d1) - (col("option_type") == "put").cast("int")).alias("delta"),
        (_normal_pdf(d1) / (spot * spread)).alias("gamma"),
        (spot * _normal_pdf(d1) * root_years / 100).alias("vega"),
        (-spot * _normal_pdf(d1) * volatility / (2 * root_years) / DAYS_PER_YEAR).alias(
            "theta"
        ),
    )
