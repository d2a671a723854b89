"""Mean move and volatility per ticker, excluding outliers such as bad prints and price shocks."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, count, sort_array
from pyspark.sql.pandas.types import to_arrow_type

from tapehouse.models import kernels
from tapehouse.models.moves import with_moves
from tapehouse.schemas import DOUBLE, INT, LONG, schema_of

CLIP_DEVIATIONS = 3.0

_STATS_SCHEMA = schema_of(
    kept_count=LONG, rounds=INT, mean_move=DOUBLE, volatility=DOUBLE
)


def compute_clipped_move_stats(
    bars: DataFrame, num_std: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Compute the mean and standard deviation of each ticker's moves after iterative sigma clipping at `num_std`.

    A ticker has at most one move per date, so all its iterations run in one task after a single
    shuffle, avoiding a table scan per iteration.
    """
    arrow_type = to_arrow_type(_STATS_SCHEMA)

    @arrow_udf(_STATS_SCHEMA)
    def sigma_clip(histories: pa.Array) -> pa.Array:
        return pa.array(
            [
                kernels.clip_outliers(moves.values.to_numpy(), num_std)
                for moves in histories
            ],
            arrow_type,
        )

    histories = (
        with_moves(bars)
        .groupBy("ticker")
        .agg(
            count("*").alias("move_count"),
            sort_array(collect_list("move")).alias("moves"),
        )
    )
    return histories.withColumn("stats", sigma_clip("moves")).select(
        "ticker", "move_count", "stats.*"
    )
