"""Clustering of tickers by volatility, liquidity and price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
    stddev_samp,
)

from tapehouse.models.moves import with_moves
from tapehouse.session import checkpoint

CLUSTERS = 8
MIN_BARS = 20
FEATURES = ("volatility", "log_volume", "log_price")

_EPSILON = 1e-12


def ticker_features(bars: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Compute return volatility, mean log volume and mean log price for tickers with at least `min_bars` traded bars."""
    return (
        with_moves(bars.filter(col("volume") > 0))
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            stddev_samp("move").alias("volatility"),
            avg(log("volume")).alias("log_volume"),
            avg(log("close")).alias("log_price"),
        )
        .filter(col("bars") >= min_bars)
        .drop("bars")
    )


def cluster_tickers(
    bars: DataFrame, num_clusters: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each ticker's features and its `cluster`, assigned by k-means on the standardised features."""
    features = checkpoint(ticker_features(bars))
    num_distinct, *stddevs = features.agg(
        count_distinct(*FEATURES), *map(stddev_pop, FEATURES)
    ).first()
    # Drop near-constant features so that scaling does not amplify floating-point noise.
    scaled_cols = [
        col(name) / stddev
        for name, stddev in zip(FEATURES, stddevs)
        if (stddev or 0) > _EPSILON
    ]
    if not scaled_cols:
        return features.withColumn("cluster", lit(0))

    points = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    k = min(num_clusters, num_distinct)
    # k-means|| initialisation favours distant points, so a few outliers can leave it with fewer than k centres.
    for init_steps in (2, 2 * num_clusters, 4 * num_clusters):
        model = KMeans(
            k=k, initSteps=init_steps, tol=1e-2, seed=seed, predictionCol="cluster"
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(points).drop("features")
