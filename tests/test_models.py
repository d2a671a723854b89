"""Test models and approximations against brute-force references, exact solutions and held-out data."""

import math
import statistics
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from tapehouse.models import (
    clusters,
    kernels,
    large_moves,
    market,
    outliers,
    peers,
    signals,
    volatility,
)
from tapehouse.models.moves import get_comparable_histories
from tapehouse.plans import models, quality
from tapehouse.sources.tables import read_table
from tests.builders import make_bar, column, make_df, make_quote, rows
from tests.compare import assert_same_rows, run_named_statement


def make_price_history(ticker: str, moves, **overrides) -> list[dict]:
    """Build daily bars that open at 100 with the given intraday returns, skipping days whose return is None."""
    daily_moves = (
        (date(2025, 10, 1) + timedelta(days=i), move)
        for i, move in enumerate(moves)
        if move is not None
    )
    return [
        make_bar(ticker, day, 100, close=round(100 * (1 + move), 4), **overrides)
        for day, move in daily_moves
    ]


def pivot_returns(bars) -> pd.DataFrame:
    returns_df = bars.where("open > 0 AND close > 0").selectExpr(
        "ticker", "date", "double((close - open) / open) move"
    )
    return (
        returns_df.toArrow()
        .to_pandas()
        .pivot(index="ticker", columns="date", values="move")
    )


def compute_return_profiles(bars) -> pd.DataFrame:
    returns = pivot_returns(bars)
    returns = returns[(returns.count(axis=1) >= 60) & (returns.nunique(axis=1) > 1)]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


@pytest.fixture(scope="module")
def sample_bars(spark, sample_dir):
    return read_table(spark, sample_dir, "daily_bars")


@pytest.fixture(scope="module")
def crowded_bars(spark):
    """Bars for 20 identical, 20 highly correlated and 20 independent tickers, plus flat and short histories."""
    rng = np.random.default_rng(4)
    base_returns = rng.standard_t(3, 80) / 100
    bars = [
        row
        for i in range(20)
        for row in make_price_history(f"COPY{i:02}", base_returns)
    ]
    bars += [
        row
        for i in range(20)
        for row in make_price_history(
            f"NEAR{i:02}", -base_returns + rng.normal(0, 0.004, 80)
        )
    ]
    bars += [
        row
        for i in range(20)
        for row in make_price_history(
            f"LONE{i:02}", [None] * i + list(rng.normal(0, 0.01, 70))
        )
    ]
    bars += (
        make_price_history("FLAT", [0.01] * 80)
        + make_price_history("SHORT", base_returns[:59])
        + make_price_history("ONE", [0.02, -1])
    )
    return make_df(spark, "daily_bars", bars)


@pytest.mark.parametrize(
    "data, bucket_size", [("sample_bars", peers.BUCKET_SIZE), ("crowded_bars", 3)]
)
def test_correlated_peers_have_exact_similarity_and_high_recall(
    request, data, bucket_size
):
    bars = request.getfixturevalue(data)
    profiles = compute_return_profiles(bars)
    cosines = (profiles @ profiles.T).round(12)
    expected_pairs = set()
    for ticker, row in cosines.iterrows():
        similar = row.drop(ticker)[lambda values: values >= 0.6]
        expected_pairs |= {
            (ticker, peer)
            for peer in sorted(similar.index, key=lambda peer: (-similar[peer], peer))[
                :5
            ]
        }

    actual = rows(peers.find_correlated_peers(bars, bucket_size=bucket_size))
    pairs = {(ticker, peer) for ticker, peer, _ in actual}
    assert (
        len(pairs) == len(actual)
        and pd.Series([ticker for ticker, _ in pairs]).value_counts().max() <= 5
    )
    assert all(
        ticker != peer and 0.6 <= value == approx(cosines.at[ticker, peer])
        for ticker, peer, value in actual
    )
    assert len(expected_pairs - pairs) <= 0.05 * len(expected_pairs) > 0


def test_profile_matrix_size_is_bounded_with_skewed_history_lengths():
    rng = np.random.default_rng(5)
    lengths = [*[100] * 200, 100_000]
    batch = pa.record_batch(
        {
            "days": [np.arange(n) for n in lengths],
            "moves": [rng.normal(size=n) for n in lengths],
        }
    )
    matrices = [
        kernels.build_profile_matrix(chunk)[1] for chunk in kernels.iter_chunks([batch])
    ]
    assert max(matrix.size for matrix in matrices) <= 2**21
    profiles = np.vstack([matrix[:, :100] for matrix in matrices])
    tickers = [""] * 200
    columns = [tickers, tickers, *batch[:200].columns, *batch[1:].columns]
    pairs = pa.record_batch(
        columns, names=["ticker", "peer", "days", "moves", "peer_days", "peer_moves"]
    )
    assert kernels.pair_cosines(pairs)["similarity"].to_pylist() == approx(
        (profiles[:200] * profiles[1:]).sum(axis=1)
    )


def test_lsh_prunes_most_candidate_pairs(sample_bars):
    histories = get_comparable_histories(sample_bars)
    pairs = peers.find_candidate_pairs(
        histories, 5, 0.6, peers.MISS_RATE, peers.BUCKET_SIZE, 0
    )
    assert 0 < pairs.count() < 0.1 * math.comb(histories.count(), 2)


def test_normal_cdf_is_accurate_in_extreme_tails():
    x = np.linspace(-36, 9, 4001)
    assert kernels.normal_cdf(x) == approx(
        [math.erfc(-v / math.sqrt(2)) / 2 for v in x], rel=1e-11, abs=0
    )
    assert kernels.normal_cdf(np.array([-1e9, 1e9])).tolist() == [0, 1]


def test_greeks_match_finite_differences(spark, sample_dir):
    def price_option(row, spot=0.0, vol=0.0, days=0.0):
        spot = float(row["spot"]) + spot
        strike = float(row["strike"])
        total_vol = (row["implied_volatility"] + vol) * math.sqrt(
            ((row["expiration"] - row["date"]).days + days) / 365
        )
        d1 = math.log(spot / strike) / total_vol + total_vol / 2
        cdf = statistics.NormalDist().cdf
        return (
            spot * cdf(d1)
            - strike * cdf(d1 - total_vol)
            + (strike - spot) * (row["option_type"] == "put")
        )

    actual = models.option_greeks(spark, sample_dir).toArrow()
    inputs = run_named_statement(sample_dir, "greek_inputs")
    assert_same_rows(actual.select(inputs.column_names), inputs)
    for row in actual.to_pylist():
        step = float(row["spot"]) * row["implied_volatility"] * 1e-4
        price_up = price_option(row, spot=step)
        price_down = price_option(row, spot=-step)
        expected = [
            (price_up - price_down) / (2 * step),
            (price_up - 2 * price_option(row) + price_down) / step**2,
            (price_option(row, vol=1e-6) - price_option(row, vol=-1e-6)) / 2e-4,
            (price_option(row, days=-1e-4) - price_option(row, days=1e-4)) / 2e-4,
        ]
        if row["implied_volatility"] > 0.01:
            assert [
                row[name] for name in ("delta", "gamma", "vega", "theta")
            ] == approx(expected, rel=1e-5, abs=1e-5)


def test_chart_signals_match_iterative_reference(spark):
    random_walk = (
        (20 * np.exp(np.random.default_rng(6).normal(0, 0.03, 60).cumsum()))
        .round(4)
        .tolist()
    )
    closes = {
        "WALK": [10, 10, *random_walk, random_walk[-1], 5],
        "ONE": [7],
        "FLAT": [3, 3, 3],
        "DOWN": [4, 2],
    }
    dates = [date(2025, 1, 1) + timedelta(days=2 * i) for i in range(70)]
    bars = [
        make_bar(ticker, dates[i], close)
        for ticker in closes
        for i, close in enumerate(closes[ticker])
    ]
    actual = rows(
        signals.chart_signals(
            make_df(
                spark, "daily_bars", [*bars[::-1], make_bar("WALK", "2025-01-02", 0)]
            )
        )
    )
    expected = []
    for ticker, series in sorted(closes.items()):
        fast_ema = series[0]
        slow_ema = series[0]
        signal = 0
        gain = 0
        loss = 0
        for i, close in enumerate(series):
            fast_ema = fast_ema + (close - fast_ema) * 2 / 13
            slow_ema = slow_ema + (close - slow_ema) * 2 / 27
            signal += (fast_ema - slow_ema - signal) / 5
            change = close - series[max(i - 1, 0)]
            weight = 1 / 14 if i > 1 else 1
            gain = gain + (max(change, 0) - gain) * weight
            loss = loss + (max(-change, 0) - loss) * weight
            rsi = 100 * gain / (gain + loss) if gain + loss else None
            drawdown = 1 - close / max(series[: i + 1])
            expected.append(
                approx(
                    (
                        ticker,
                        str(dates[i]),
                        close,
                        fast_ema,
                        slow_ema,
                        fast_ema - slow_ema,
                        signal,
                        rsi,
                        drawdown,
                    )
                )
            )
    assert actual == expected


def test_lsh_params_bound_bucket_size_and_miss_rate():
    for num_tickers in (0, 10_000, 10_000_000):
        num_tables, num_bits = peers.choose_lsh_params(num_tickers, 0.6, 0.03, 1024)
        assert num_tickers / 2**num_bits <= 1024
        assert (1 - (1 - math.acos(0.6) / math.pi) ** num_bits) ** num_tables <= 0.03


@pytest.mark.parametrize(
    "data, cells", [("sample_bars", market.MAX_BASIS_ELEMENTS), ("crowded_bars", 1)]
)
def test_factor_loadings_match_leading_singular_vector(request, data, cells):
    bars = request.getfixturevalue(data)
    profiles = compute_return_profiles(bars)
    left_vectors, singular_values, _ = np.linalg.svd(profiles, full_matrices=False)
    tickers, _, loadings, variance_ratios = zip(
        *rows(market.compute_factor_loadings(bars, cells))
    )
    assert list(tickers) == list(profiles.index)
    assert (
        np.linalg.norm(
            loadings - left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())
        )
        < 1e-4
    )
    assert variance_ratios == approx(
        [singular_values[0] ** 2 / len(tickers)] * len(tickers)
    )


@pytest.mark.parametrize("data", ["sample_bars", "crowded_bars"])
def test_sigma_clipping_matches_iterative_reference(request, data):
    bars = request.getfixturevalue(data)
    expected = []
    for ticker, row in pivot_returns(bars).iterrows():
        inliers, passes = list(row.dropna()), 0
        while len(inliers) > 1:
            mean, threshold = statistics.mean(inliers), 3 * statistics.stdev(inliers)
            if all(abs(move - mean) <= threshold for move in inliers):
                break
            inliers, passes = [
                move for move in inliers if abs(move - mean) <= threshold
            ], passes + 1
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        expected.append(
            approx(
                (
                    ticker,
                    row.count(),
                    len(inliers),
                    passes,
                    statistics.mean(inliers),
                    stddev,
                )
            )
        )
    assert rows(outliers.compute_clipped_move_stats(bars)) == expected


def test_beta_requires_three_returns_and_nonzero_market_variance(spark):
    bars = (
        make_price_history("TWICE", [0.02, 0.04, -0.06])
        + make_price_history("FLAT", [0, 0, 0])
        + make_price_history("FEW", [None] * 3 + [0.1, 0.2])
    )
    bars += make_price_history(
        "UP", [None] * 5 + [0.01, 0.02, 0.07]
    ) + make_price_history("DOWN", [None] * 5 + [0.09, 0.08, 0.03])
    assert rows(market.market_beta(make_df(spark, "daily_bars", bars))) == [
        ("DOWN", 3, None, None, None),
        ("FEW", 2, None, None, None),
        ("FLAT", 3, 0, 0, None),
        approx(("TWICE", 3, 0, 2, 1)),
        ("UP", 3, None, None, None),
    ]


def model_price(option_type, spot, strike, days, sigma) -> float:
    total_vol = sigma * math.sqrt(days / 365)
    sign = 1 if option_type == "call" else -1
    d1 = math.log(spot / strike) / total_vol + total_vol / 2
    cdf = statistics.NormalDist().cdf
    return sign * (spot * cdf(sign * d1) - strike * cdf(sign * (d1 - total_vol)))


def assert_prices_round_trip(solved_df, bars):
    for row in solved_df.join(bars, ["ticker", "date"]).collect():
        pricing_args = (
            row.option_type,
            float(row.close),
            float(row.strike),
            (row.expiration - row.date).days,
        )
        intrinsic = max(
            (row.close - row.strike) * (1 if row.option_type == "call" else -1), 0
        )
        assert row.solvable == (
            float(intrinsic) < row.mid <= model_price(*pricing_args, 5)
        )
        if row.solvable:
            assert 0 < row.solved_volatility <= 5
            assert model_price(*pricing_args, row.solved_volatility) == approx(
                row.mid, rel=0, abs=1e-6
            )
        else:
            assert row.solved_volatility is None


def test_implied_volatility_reprices_sample_quotes(spark, sample_dir, sample_bars):
    solved_df = models.solve_implied_volatility(spark, sample_dir)
    assert_same_rows(
        solved_df.drop("solvable", "solved_volatility"),
        run_named_statement(sample_dir, "closing_mid_prices"),
    )
    assert_prices_round_trip(solved_df, sample_bars)


def test_implied_volatility_reprices_extreme_quotes(spark):
    prices = [0, 0.0001, 0.5, 50, 50.0001, 99.9, 100, 9900.5]
    quotes = [
        make_quote(
            0,
            ticker=str(price),
            option_type=option_type,
            strike=strike,
            expiration=expiry,
            bid=price,
            ask=price,
        )
        for price in prices
        for option_type in ("call", "put")
        for strike in (0.0001, 50, 100, 150, 10_000)
        for expiry in ("2026-03-11", "2027-03-10")
    ]
    spot_bars = make_df(
        spark,
        "daily_bars",
        [make_bar(str(price), "2026-03-10", 100) for price in prices],
    )
    solved_df = volatility.solve_implied_volatility(
        make_df(spark, "option_quotes", quotes), spot_bars
    )
    assert len(quotes) == solved_df.count() > solved_df.where("solvable").count() > 0
    assert_prices_round_trip(solved_df, spot_bars)


def fit_exact_quadratic(points: list[tuple]) -> dict:
    """Return the least-squares quadratic fit at each x, using Gauss-Jordan elimination with exact fractions."""
    exact_points = [(Fraction(str(x)), Fraction(y)) for x, y in points]
    system = np.array(
        [
            [
                *(sum(x ** (i + j) for x, _ in exact_points) for j in range(3)),
                sum(x**i * y for x, y in exact_points),
            ]
            for i in range(3)
        ]
    )
    for i in range(3):
        pivot = system[i] / system[i, i]
        system -= np.outer(system[:, i], pivot)
        system[i] = pivot
    return {
        float(x): float(sum(system[i, 3] * x**i for i in range(3)))
        for x, _ in exact_points
    }


def test_smile_matches_exact_fit_for_clustered_and_outlier_strikes(spark):
    points_by_ticker = {
        "CLOSE": [
            (99_999.0001, 0.3),
            (99_999.0002, 0.2),
            (99_999.0002, 0.25),
            (99_999.0004, 0.22),
            (99_999.0007, 0.5),
        ],
        "FAR": [(10, 0.3), (11, 0.2), (12, 0.25), (13, 0.4), (9_999_999, 0.9)],
        "THREE": [(10, 0.3), (10, 0.5), (11, 0.2), (15, 0.9)],
    }
    points = [
        (ticker, *point)
        for ticker in points_by_ticker
        for point in points_by_ticker[ticker]
    ]
    points += [
        ("TWO", 10, 0.3),
        ("TWO", 11, 0.3),
        ("TWO", 12, float("nan")),
        ("TWO", 13, 5.1),
        ("TWO", 0, 0.3),
    ]
    quotes = [
        make_quote(i, ticker=ticker, strike=x, implied_volatility=y)
        for i, (ticker, x, y) in enumerate(points)
    ]
    smile_df = volatility.fit_smile(
        make_df(spark, "option_quotes", [*quotes, quotes[0]])
    )
    assert rows(smile_df, "ticker", "strike", "fitted_volatility") == [
        (ticker, x, approx(y, abs=1e-8))
        for ticker in points_by_ticker
        for x, y in fit_exact_quadratic(points_by_ticker[ticker]).items()
    ]


def test_smile_matches_numpy_fit_on_sample_data(spark, sample_dir):
    expected = []
    for key, group in (
        run_named_statement(sample_dir, "smile_points")
        .to_pandas()
        .groupby(["ticker", "date", "expiration"])
    ):
        if group.x.nunique() >= 3:
            curve = np.polynomial.Polynomial.fit(group.x, group.y, 2)
            expected += [
                approx((*key, x, len(points), points.y.mean(), curve(x)))
                for x, points in group.groupby("x")
            ]
    assert rows(models.fit_volatility_smile(spark, sample_dir)) == expected


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    result = models.cluster_tickers(spark, sample_dir).toArrow()
    assert_same_rows(
        result.drop_columns("cluster"),
        run_named_statement(sample_dir, "ticker_features"),
    )

    result_pdf = result.to_pandas()
    points = result_pdf[list(clusters.FEATURES)].pipe(
        lambda values: values / values.std()
    )
    centroids = points.groupby(result_pdf.cluster).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.95
    assert (
        distances[result_pdf.index, result_pdf.cluster].sum()
        <= ((points - points.mean()) ** 2).values.sum() / 2
    )


def test_clustering_has_no_empty_clusters_with_duplicate_points(spark):
    volumes = [1000] * 30 + [1001, 1002, 1003, 1004, 1005, 10**6, 10**15]
    bars = [
        row
        for i, volume in enumerate(volumes)
        for row in make_price_history(f"T{i}", [0.01] * (20 + i), volume=volume)
    ]
    assert (
        len(
            set(
                column(
                    clusters.cluster_tickers(make_df(spark, "daily_bars", bars)),
                    "cluster",
                )
            )
        )
        == 8
    )


def test_large_move_model_outperforms_per_ticker_base_rate(spark, sample_dir):
    outcomes = run_named_statement(sample_dir, "large_move_outcomes").to_pandas()
    training = outcomes[outcomes.date < date(2026, 1, 1)]
    held_out = outcomes[outcomes.date >= date(2026, 1, 1)]
    scored = (
        models.predict_large_moves(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(held_out, how="outer")
    )
    base_rate = scored.ticker.map(training.groupby("ticker").large.mean()).fillna(
        training.large.mean()
    )
    assert len(scored) == len(held_out) and (scored.is_large_move == scored.large).all()
    assert scored.probability.between(0, 1).all()
    assert ((scored.probability - scored.large) ** 2).mean() < (
        (base_rate - scored.large) ** 2
    ).mean()


def test_predictions_have_no_lookahead_bias(crowded_bars):
    cutoff = date(2025, 12, 1)
    shock_date = lit(date(2025, 12, 10))
    shocked_bars = crowded_bars.withColumns(
        {
            name: when(col("date") >= shock_date, 150).otherwise(col(name))
            for name in ("high", "close")
        }
    )
    before_df, after_df = (
        large_moves.predict_large_moves(bars, cutoff)
        .where(col("date") <= shock_date)
        .drop("is_large_move")
        for bars in (crowded_bars, shocked_bars)
    )
    assert rows(before_df) == rows(after_df)


def test_models_handle_insufficient_data(spark):
    bars = make_df(spark, "daily_bars", make_price_history("AAA", [0.01] * 20))
    assert (
        rows(peers.find_correlated_peers(bars))
        == rows(market.compute_factor_loadings(bars))
        == []
    )
    assert column(clusters.cluster_tickers(bars), "cluster") == [0]
    for cutoff in (date(2025, 1, 1), date(2025, 10, 10)):
        assert all(
            0 <= probability <= 1
            for probability in column(
                large_moves.predict_large_moves(bars, cutoff), "probability"
            )
        )


def assert_near_rank(volumes, estimate, quantile, relative_error):
    left_rank, right_rank = (
        np.searchsorted(np.sort(volumes), estimate, side) for side in ("left", "right")
    )
    tolerance = relative_error * len(volumes) + 1
    assert (
        left_rank < right_rank
        and left_rank + 1 - tolerance
        <= quantile * len(volumes)
        <= right_rank + tolerance
    )


def test_approx_volume_quantiles_are_within_rank_tolerance(
    spark, sample_dir, sample_bars
):
    bars = pd.DataFrame(rows(sample_bars, "date", "volume"), columns=["date", "volume"])
    volumes_by_date = bars[bars.volume > 0].groupby("date").volume
    daily_quantiles = rows(quality.approx_volume_quantiles(spark, sample_dir))
    assert [day[:2] for day in daily_quantiles] == list(volumes_by_date.size().items())
    for day, _, *estimates in daily_quantiles:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_near_rank(volumes_by_date.get_group(day), estimate, quantile, 0.005)

    [(total, median, low_count, triggered)] = rows(
        quality.approx_low_volume_check(spark, sample_dir)
    )
    assert_near_rank(bars.volume, median, 0.5, 0.001)
    assert (total, low_count, triggered) == (
        len(bars),
        (bars.volume * 100 < median).sum(),
        low_count * 10 > total,
    )


def test_approx_option_coverage_is_close_to_exact_counts(spark, sample_dir):
    counts = zip(
        *run_named_statement(sample_dir, "exact_option_coverage").to_pydict().values()
    )
    expected = [
        (str(day), total, *(approx(count, rel=0.05, abs=2) for count in rest))
        for day, total, *rest in counts
    ]
    assert rows(quality.approx_option_coverage(spark, sample_dir)) == expected


def test_chart_signals_batch_size_is_bounded(spark, monkeypatch):
    original_kernel = kernels.chart_signals

    def run_with_size_limit(closes):
        if len(closes.flatten()) > 70_000:
            raise MemoryError
        return original_kernel(closes)

    monkeypatch.setattr(kernels, "chart_signals", run_with_size_limit)
    bars = spark.range(150_000).selectExpr(
        "string(id DIV 300) AS ticker",
        "date_add('2025-01-01', int(id % 300)) AS date",
        "1D + id DIV 300 AS close",
    )
    signals_df = signals.chart_signals(bars.coalesce(1))
    assert (
        signals_df.where("abs(ema_26 - 1 - double(ticker)) < 1e-9").count() == 150_000
    )


def test_candidate_pair_count_is_bounded_with_many_correlated_tickers(spark):
    rng = np.random.default_rng(7)
    moves = rng.normal(size=80) + rng.normal(0, 0.7, (1500, 80))
    tickers = [f"T{i:04}" for i in range(1500)]
    records = [
        (ticker, list(range(80)), row) for ticker, row in zip(tickers, moves.tolist())
    ]
    histories = make_df(
        spark, "ticker string, days array<int>, moves array<double>", records
    )
    pairs = set(
        rows(
            peers.find_candidate_pairs(
                histories, 5, 0.6, peers.MISS_RATE, peers.BUCKET_SIZE, 0
            )
        )
    )
    nearest_indices = np.argsort(-np.corrcoef(moves), axis=1)[:, 1:6]
    expected_pairs = {
        (tickers[min(i, j)], tickers[max(i, j)])
        for i, row in enumerate(nearest_indices)
        for j in row
    }
    assert len(expected_pairs - pairs) <= 0.03 * len(expected_pairs) and len(
        pairs
    ) < 1.3 * len(expected_pairs)
