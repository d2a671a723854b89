"""Numerical kernels with no Spark built-in equivalent. Each runs inside a task on one Arrow batch or tile."""

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Offset of the hyperplanes in each day's random draws. Arbitrary, but changing it changes the results for a given seed.
_FIRST_PLANE = 2048
_CHUNK_ROWS = 512
_CHUNK_CELLS = 2**21
_SLICE_BARS = 2**16


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches of move histories to keep their dense matrix small, even with a very long history."""
    for batch in batches:
        max_length = pc.max(pc.list_value_length(batch["moves"])).as_py() or 0
        if batch.num_rows > 1 and batch.num_rows * max_length > _CHUNK_CELLS:
            yield from iter_chunks(
                [batch.slice(0, batch.num_rows // 2), batch.slice(batch.num_rows // 2)]
            )
        elif batch.num_rows:
            yield batch


def _normalized_sparse_entries(
    days: pa.Array, moves: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, day and value of every move after mean-centring and L2-normalizing each history."""
    lengths = np.asarray(pc.list_value_length(moves))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    moves = np.asarray(pc.list_flatten(moves))
    centred = moves - (np.bincount(rows, moves) / lengths)[rows]
    return (
        rows,
        np.asarray(pc.list_flatten(days)),
        centred / np.sqrt(np.bincount(rows, centred * centred))[rows],
    )


def build_profile_matrix(
    histories: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct days and a dense matrix of centred, L2-normalized histories, with 0 for missing days."""
    rows, days, values = _normalized_sparse_entries(
        histories["days"], histories["moves"]
    )
    days, columns = np.unique(days, return_inverse=True)
    matrix = np.zeros((len(histories), len(days)))
    matrix[rows, columns] = values
    return days, matrix


def hyperplane_sketch(
    histories: pa.RecordBatch, num_tables: int, num_bits: int, seed: int
) -> pa.RecordBatch:
    """Compute each profile's random-hyperplane LSH codes (`num_bits` per hash table) and its `signature`.

    A signature holds the profile's values on its `days` in half precision.
    Hyperplane coordinates are seeded per day, so all tasks generate the same ones without shared state.
    """
    days, matrix = build_profile_matrix(histories)
    projections = np.zeros((len(matrix), num_tables * num_bits))
    for day_idx in np.array_split(np.arange(len(days)), len(days) // _CHUNK_ROWS + 1):
        generators = (
            np.random.default_rng([seed, day])
            for day in days[day_idx].astype(np.uint32)
        )
        draws = np.array(
            [
                generator.standard_normal(_FIRST_PLANE + num_tables * num_bits)
                for generator in generators
            ]
        )
        projections += matrix[:, day_idx] @ draws[:, _FIRST_PLANE:]
    codes = (projections > 0).reshape(-1, num_tables, num_bits) @ (
        1 << np.arange(num_bits)
    )
    rows, _, values = _normalized_sparse_entries(histories["days"], histories["moves"])
    signatures = [
        profile.tobytes()
        for profile in np.split(values.astype("<f2"), np.flatnonzero(np.diff(rows)) + 1)
    ]
    columns = [histories["ticker"], histories["days"], list(codes), signatures]
    return pa.record_batch(columns, names=["ticker", "days", "codes", "signature"])


def add_rounding_margin(distance):
    """Pad a squared distance (an array or a column) by the worst-case rounding error between two distances.

    Half precision rotates each of the four profiles by at most 2**-11, and dot products accumulate in single precision.
    """
    return ((distance + 2e-5) ** 0.5 + 4 * 2**-11) ** 2 + 2e-5


def _iter_signature_matrices(
    tile: pa.Table, row_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, days and L2-normalized signature matrix for each chunk of the given tile rows."""
    for start in range(0, len(row_idx), _CHUNK_ROWS):
        chunk_idx = row_idx[start : start + _CHUNK_ROWS]
        chunk = tile.take(chunk_idx)
        lengths = np.asarray(pc.list_value_length(chunk["days"]), np.int64)
        if len(chunk_idx) > 1 and len(chunk_idx) * lengths.max() > _CHUNK_CELLS:
            for half in np.array_split(chunk_idx, 2):
                yield from _iter_signature_matrices(tile, half)
            continue
        day_idx, days = pd.factorize(np.asarray(pc.list_flatten(chunk["days"])))
        matrix = np.zeros((len(days), len(chunk_idx)), np.float32)
        values = np.frombuffer(b"".join(chunk["signature"].to_pylist()), "<f2")
        matrix[day_idx, np.repeat(np.arange(len(chunk_idx)), lengths)] = values
        yield chunk_idx, days, matrix / np.linalg.norm(matrix, axis=0)


def find_candidate_neighbours(
    tile: pa.Table, count: int, max_distance: float
) -> Iterator[pa.RecordBatch]:
    """Yield candidates for each signature's `count` nearest neighbours within `max_distance` in the paired block."""
    tile = tile.combine_chunks()
    blocks = tile["block"].to_numpy()
    other_blocks = tile["other"].to_numpy()
    chunks = {
        block: list(_iter_signature_matrices(tile, np.flatnonzero(blocks == block)))
        for block in np.unique(blocks)
    }
    for query_idx, days, matrix in chain.from_iterable(chunks.values()):
        cutoffs = np.full(len(query_idx), max_distance, np.float32)
        rows = np.empty(0, int)
        peers = np.empty(0, int)
        distances = np.empty(0, np.float32)
        for peer_idx, peer_days, peer_matrix in chunks.get(
            other_blocks[query_idx[0]], ()
        ):
            _, day_idx, peer_day_idx = np.intersect1d(
                days, peer_days, assume_unique=True, return_indices=True
            )
            cosines = matrix[day_idx].T @ peer_matrix[peer_day_idx]
            if peer_idx is query_idx:
                np.fill_diagonal(cosines, -np.inf)
            row, peer = np.divmod(
                np.flatnonzero(
                    cosines >= 1 - add_rounding_margin(cutoffs)[:, None] / 2
                ),
                len(peer_idx),
            )
            rows = np.append(rows, row)
            peers = np.append(peers, peer_idx[peer])
            distances = np.append(distances, (2 - 2 * cosines[row, peer]).clip(min=0))
            order = np.lexsort((distances, rows))
            kth_idx = order[
                np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
                == count - 1
            ]
            cutoffs[rows[kth_idx]] = np.minimum(distances[kth_idx], max_distance)
            within_cutoff = distances <= add_rounding_margin(cutoffs)[rows]
            rows = rows[within_cutoff]
            peers = peers[within_cutoff]
            distances = distances[within_cutoff]
        columns = [
            tile["ticker"].take(query_idx[rows]),
            tile["ticker"].take(peers),
            distances,
        ]
        yield from pa.table(columns, names=["ticker", "peer", "distance"]).to_batches()


def pair_cosines(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the cosine similarity of each ticker-peer pair, rounded so that equally similar pairs tie."""
    rows, days, values = _normalized_sparse_entries(pairs["days"], pairs["moves"])
    peer_rows, peer_days, peer_values = _normalized_sparse_entries(
        pairs["peer_days"], pairs["peer_moves"]
    )
    keys = (rows << 32) + days
    peer_keys = (peer_rows << 32) + peer_days
    match_idx = np.searchsorted(peer_keys, keys).clip(max=len(peer_keys) - 1)
    cosines = np.bincount(
        rows,
        values * peer_values[match_idx] * (peer_keys[match_idx] == keys),
        len(pairs),
    )
    return pairs.select(["ticker", "peer"]).append_column(
        "similarity", pa.array(cosines.round(12))
    )


def iter_history_chunks(histories: pa.ListArray) -> Iterator[pa.ListArray]:
    """Yield consecutive chunks of whole histories, each with at most `_SLICE_BARS` values before its last history."""
    sizes = np.asarray(pc.list_value_length(histories), np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _SLICE_BARS)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(histories)]):
        yield histories[start:end]


def chart_signals(closes: pa.ListArray) -> pa.ListArray:
    """Compute technical indicators for each history of closes. Each EMA is seeded with its series' first value."""
    history_ids = np.asarray(pc.list_parent_indices(closes))
    close = pd.Series(pc.list_flatten(closes))

    def ema(series: pd.Series, alpha: float) -> pd.Series:
        return (
            series.groupby(history_ids)
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .droplevel(0)
        )

    fast_ema = ema(close, 2 / 13)
    slow_ema = ema(close, 2 / 27)
    change = close.groupby(history_ids).diff()
    avg_gain = ema(change.clip(lower=0), 1 / 14)
    avg_loss = ema(-change.clip(upper=0), 1 / 14)
    signals = {
        "ema_12": fast_ema,
        "ema_26": slow_ema,
        "macd": fast_ema - slow_ema,
        "macd_signal": ema(fast_ema - slow_ema, 2 / 10),
        # Forward-fill RSI while the price is unchanged: the ratio is constant however far both averages decay.
        "rsi": (100 * avg_gain / (avg_gain + avg_loss))
        .where(change != 0)
        .groupby(history_ids)
        .ffill(),
        "drawdown": 1 - close / close.groupby(history_ids).cummax(),
    }
    offsets = np.asarray(closes.offsets)
    return pa.ListArray.from_arrays(
        offsets - offsets[0], pa.record_batch(signals).to_struct_array()
    )


def clip_outliers(moves: np.ndarray, num_std: float) -> dict:
    """Iteratively drop moves more than `num_std` standard deviations from the mean, then summarize the rest."""
    iterations = 0
    while len(moves) > 1:
        inliers = moves[np.abs(moves - moves.mean()) <= num_std * moves.std(ddof=1)]
        if len(inliers) == len(moves):
            break
        moves, iterations = inliers, iterations + 1
    volatility = (moves - moves[0]).std(ddof=1) if len(moves) > 1 else None
    return {
        "kept_count": len(moves),
        "rounds": iterations,
        "mean_move": moves.mean(),
        "volatility": volatility,
    }


def _tail_exponent(t: np.ndarray) -> list[float]:
    """Evaluate the smooth function g such that erfc(z) = t * exp(g(t) - z * z), where t = 2 / (2 + z)."""
    return [math.log(math.erfc(z) * (2 + z) / 2) + z * z for z in 2 / t - 2]


# NumPy has no error function. This Chebyshev series, fitted once, gives erfc to twelve digits until it underflows.
_TAIL_EXPONENT = np.polynomial.Chebyshev.interpolate(
    _tail_exponent, 26, domain=[2 / 28, 1]
)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal cumulative distribution function."""
    z = np.abs(x) / math.sqrt(2)
    t = 2 / (2 + z)
    tail = t * np.exp(_TAIL_EXPONENT(t) - z * z) / 2
    return np.where(x < 0, tail, 1 - tail)


def implied_volatility(
    spot, strike, years, time_value, max_volatility: float
) -> np.ndarray:
    """Solve for Black-Scholes implied volatility from a positive time value, assuming no interest or dividends.

    Returns NaN where even `max_volatility` underprices the option. A call and a put at the same strike have the same
    time value, equal to the price of the out-of-the-money one. Uses Newton's method with a bisection fallback.
    """
    lesser = np.minimum(spot, strike)
    greater = np.maximum(spot, strike)
    sqrt_years = np.sqrt(years)

    def compute_residual_and_vega(idx: np.ndarray, volatility: np.ndarray):
        total_vol = volatility * sqrt_years[idx]
        d1 = np.log(lesser[idx] / greater[idx]) / total_vol + total_vol / 2
        price = lesser[idx] * normal_cdf(d1) - greater[idx] * normal_cdf(d1 - total_vol)
        return price - time_value[idx], lesser[idx] * sqrt_years[idx] * np.exp(
            -d1 * d1 / 2
        ) / math.sqrt(2 * math.pi)

    implied_vol = np.full(len(spot), np.nan)
    active_idx = np.flatnonzero(
        (time_value > 0)
        & (compute_residual_and_vega(np.arange(len(spot)), max_volatility)[0] >= 0)
    )
    low, high, guess = (
        np.full(len(active_idx), initial)
        for initial in (0.0, max_volatility, max_volatility / 10)
    )
    while len(active_idx):
        residual, vega = compute_residual_and_vega(active_idx, guess)
        implied_vol[active_idx] = guess
        low = np.where(residual < 0, guess, low)
        high = np.where(residual < 0, high, guess)
        with np.errstate(all="ignore"):
            newton_guess = guess - residual / vega
        guess = np.where(
            (newton_guess > low) & (newton_guess < high), newton_guess, (low + high) / 2
        )
        unconverged = (np.abs(residual) > 1e-9) & (guess > low) & (guess < high)
        active_idx, low, high, guess = (
            active_idx[unconverged],
            low[unconverged],
            high[unconverged],
            guess[unconverged],
        )
    return implied_vol
