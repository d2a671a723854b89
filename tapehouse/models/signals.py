"""Standard technical indicators: exponential moving averages, MACD, RSI and drawdown."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from tapehouse.models import kernels
from tapehouse.schemas import DOUBLE, schema_of

_SIGNALS_SCHEMA = schema_of(
    **dict.fromkeys(
        ("ema_12", "ema_26", "macd", "macd_signal", "rsi", "drawdown"), DOUBLE
    )
)


def chart_signals(adjusted_bars: DataFrame) -> DataFrame:
    """Compute technical indicators over each ticker's full history of bars with a positive close.

    Exponential smoothing is recursive, so no window function expresses it. It runs on one array per ticker, bounded
    by the calendar, and on a limited number of bars at a time. `rsi` is null until the price first changes.
    """

    @arrow_udf(ArrayType(_SIGNALS_SCHEMA))
    def compute_signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for closes in batches:
            yield from map(kernels.chart_signals, kernels.iter_history_chunks(closes))

    history = sort_array(
        collect_list(struct("date", col("close").alias("adjusted_close")))
    )
    histories = (
        adjusted_bars.filter(col("close") > 0)
        .groupBy("ticker")
        .agg(history.alias("bar"))
    )
    signals = histories.withColumn(
        "signal", compute_signals(col("bar.adjusted_close").cast("array<double>"))
    )
    return signals.select("ticker", inline(arrays_zip("bar", "signal"))).select(
        "ticker", "bar.*", "signal.*"
    )
