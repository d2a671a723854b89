"""Market exposure per ticker: beta and loading on the leading common factor."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    lit,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    when,
)

from tapehouse.models import kernels
from tapehouse.models.moves import get_comparable_histories, with_moves
from tapehouse.session import checkpoint

MIN_FIT_MOVES = 3

# Size limit for the days-by-vectors basis matrix held by each task: 8 MB.
MAX_BASIS_ELEMENTS = 2**20
_MIN_BASIS_VECTORS = 4
_NUM_CHUNKS = 64


def market_beta(bars: DataFrame) -> DataFrame:
    """Regress each ticker's moves on the mean move of all tickers on the same dates, using least squares."""

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    moves = with_moves(bars)
    # Round away summation-order noise so that days with the same mean compare equal.
    market_moves = moves.groupBy("date").agg(
        F.round(avg("move"), 15).alias("market_move")
    )
    can_fit = (count("*") >= MIN_FIT_MOVES) & has_variance("market_move")
    # Market moves have one row per calendar date, so they are small enough to broadcast.
    return (
        moves.join(broadcast(market_moves), "date")
        .groupBy("ticker")
        .agg(
            count("*").alias("move_count"),
            when(can_fit, regr_intercept("move", "market_move")).alias("alpha"),
            when(can_fit, regr_slope("move", "market_move")).alias("beta"),
            when(can_fit & has_variance("move"), regr_r2("move", "market_move")).alias(
                "r_squared"
            ),
        )
    )


def compute_factor_loadings(
    bars: DataFrame, max_basis_elements: int = MAX_BASIS_ELEMENTS
) -> DataFrame:
    """Compute each ticker's `loading` on the leading singular vector of the tickers-by-days move profile matrix.

    The matrix stays distributed. Only the day dimension, which is bounded by the calendar, is solved on the driver.
    """
    histories = checkpoint(get_comparable_histories(bars))
    all_days, num_tickers = (
        histories.select(posexplode("days").alias("position", "day"))
        .agg(sort_array(collect_set("day")), count_if(col("position") == 0))
        .first()
    )
    days = np.array(all_days)
    eigenvector, eigenvalue = (
        _compute_leading_eigenpair(histories, days, max_basis_elements)
        if num_tickers
        else (days, 0.0)
    )

    def project_profiles(batches):
        for chunk in kernels.iter_chunks(batches):
            chunk_days, matrix = kernels.build_profile_matrix(chunk)
            loadings = (
                matrix
                @ eigenvector[np.searchsorted(days, chunk_days)]
                / np.sqrt(eigenvalue)
            )
            yield chunk.select(["ticker", "move_count"]).append_column(
                "loading", pa.array(loadings)
            )

    return (
        histories.withColumn("move_count", size("moves").cast("bigint"))
        .mapInArrow(
            project_profiles, "ticker string, move_count bigint, loading double"
        )
        .withColumn("explained_share", lit(eigenvalue / max(num_tickers, 1)))
    )


def _compute_leading_eigenpair(
    histories: DataFrame, days: np.ndarray, max_basis_elements: int
) -> tuple[np.ndarray, float]:
    """Compute the leading eigenvector and eigenvalue of A'A by subspace iteration.

    The eigenvector's sign is chosen so that the loadings have a positive sum. For up to about four years
    of days, the basis spans the full space and the first iteration is exact.
    """
    num_vectors = min(
        len(days), max(max_basis_elements // len(days), _MIN_BASIS_VECTORS)
    )
    gram_product = np.random.default_rng(0).standard_normal((len(days), num_vectors))
    while True:
        basis = np.linalg.qr(gram_product).Q
        gram_product, day_totals = _multiply_gram_matrix(histories, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        leading_vector = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            gram_product @ eigenvectors[:, -1] - eigenvalues[-1] * leading_vector
        )
        # The eigenvector error is bounded by the residual divided by the gap to the next eigenvalue.
        if residual <= max(
            1e-5 * (eigenvalues[-1] - eigenvalues[-2]), 1e-10 * eigenvalues[-1]
        ):
            return (
                leading_vector if day_totals @ leading_vector >= 0 else -leading_vector
            ), float(eigenvalues[-1])


def _multiply_gram_matrix(
    histories: DataFrame, days: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return A'A times `basis` and the column sums of A. The result size depends on the basis, not the ticker count.

    Each task computes partial sums over its tickers, which Spark then aggregates chunk by chunk.
    """

    def compute_partial_sums(batches):
        sums = np.zeros((len(days), basis.shape[1] + 1))
        for chunk in kernels.iter_chunks(batches):
            chunk_days, matrix = kernels.build_profile_matrix(chunk)
            day_idx = np.searchsorted(days, chunk_days)
            sums[day_idx] += matrix.T @ np.column_stack(
                [matrix @ basis[day_idx], np.ones(len(matrix))]
            )
        yield pa.record_batch(
            {
                "piece": range(_NUM_CHUNKS),
                "sums": np.array_split(sums.ravel(), _NUM_CHUNKS),
            }
        )

    partial_sums = histories.mapInArrow(
        compute_partial_sums, "piece bigint, sums array<double>"
    )
    chunk_sums = dict(
        partial_sums.groupBy("piece")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    sums = np.concatenate(
        [chunk_sums[chunk_id].toArray() for chunk_id in range(_NUM_CHUNKS)]
    ).reshape(len(days), -1)
    return sums[:, :-1], sums[:, -1]
