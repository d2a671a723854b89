"""Predict the probability that a ticker's next bar moves more than 5% from open to close.

Volatility varies by ticker and clusters in time, so a logistic regression combines a ticker's historical
large-move rate with the high-low ranges of its most recent bars.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    rint,
)

from tapehouse.functions.prices import to_ticks
from tapehouse.operators.health import is_large_move
from tapehouse.schemas import BAR_KEY
from tapehouse.session import checkpoint

FEATURES = ("large_move_odds", "range_of_week", "range_of_month")

# Priors for a ticker with no history, and a cap that keeps a bad print from dominating a mean.
_PRIOR_LARGE_MOVE_RATE = 0.05
_PRIOR_RANGE = 0.03
_MAX_RANGE = 0.3

# All tickers share one model. Shrinking towards a ticker's historical rate limits the error where it fits poorly.
_TICKER_HISTORY_WEIGHT = 0.25
_GRID_STEP = 0.1


def with_features(bars: DataFrame) -> DataFrame:
    """Return `is_large_move` and features for each bar with a positive open. Features use only earlier bars."""

    def smoothed_trailing_mean(
        col_name: str, window_start: int, prior: float, prior_weight: int
    ) -> Column:
        trailing_window = (
            Window.partitionBy("ticker").orderBy("date").rowsBetween(window_start, -1)
        )
        total = coalesce(F.sum(col_name).over(trailing_window), lit(0))
        return (total + prior * prior_weight) / (
            count(col_name).over(trailing_window) + prior_weight
        )

    large_move_rate = smoothed_trailing_mean(
        "label", Window.unboundedPreceding, _PRIOR_LARGE_MOVE_RATE, prior_weight=5
    )
    labelled_bars = bars.filter(col("open") > 0).select(
        *BAR_KEY,
        is_large_move().cast("int").alias("label"),
        least(
            F.abs(to_ticks("high") - to_ticks("low")) / to_ticks("open"),
            lit(_MAX_RANGE),
        ).alias("range"),
    )
    return labelled_bars.select(
        *BAR_KEY,
        (col("label") == 1).alias("is_large_move"),
        log(large_move_rate / (1 - large_move_rate)).alias("large_move_odds"),
        log(smoothed_trailing_mean("range", -5, _PRIOR_RANGE, prior_weight=1)).alias(
            "range_of_week"
        ),
        log(smoothed_trailing_mean("range", -20, _PRIOR_RANGE, prior_weight=1)).alias(
            "range_of_month"
        ),
    )


def predict_large_moves(bars: DataFrame, train_before: date) -> DataFrame:
    """Train on bars before `train_before` and return the predicted `probability` and actual outcome for the rest."""
    is_training = col("date") < lit(train_before)
    fitted = _sigmoid(_fit_log_odds(with_features(bars.filter(is_training))))
    probability = (
        1 - _TICKER_HISTORY_WEIGHT
    ) * fitted + _TICKER_HISTORY_WEIGHT * _sigmoid(col("large_move_odds"))
    return (
        with_features(bars)
        .filter(~is_training)
        .select(*BAR_KEY, "is_large_move", probability.alias("probability"))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_log_odds(training_data: DataFrame) -> Column:
    """Return the fitted log odds as a column expression, or the ticker's historical log odds if there is no data.

    All training rows are binned on a fine feature grid, with bin counts used as weights. The history is
    read only once, and the solver iterates over a bounded number of bins regardless of its size.
    """
    binned_features = [
        (rint(col(name) / _GRID_STEP) * _GRID_STEP).alias(name) for name in FEATURES
    ]
    bins = checkpoint(
        training_data.groupBy(
            col("is_large_move").cast("double").alias("label"), *binned_features
        ).count()
    )
    if bins.isEmpty():
        return col("large_move_odds")
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, tol=1e-4, family="binomial"
    )
    model = regression.fit(
        bins.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    # Round to remove floating-point noise caused by summation order.
    terms = [
        round(float(weight), 6) * col(name)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    ]
    return sum(terms, lit(round(model.intercept, 6)))
