"""Test that AQE splits a skewed join key across tasks, with auto-broadcast disabled to simulate large inputs."""

import pytest

from tapehouse.operators import options, prices, returns
from tapehouse.quality.bars import validate_bars
from tapehouse.quality.quotes import validate_quotes
from tapehouse.quality.rules import apply_quality_gate, verdicts

SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

JOINS = {
    "quality gate": lambda df: apply_quality_gate(
        df, verdicts(validate_quotes(df), "quotes")
    ),
    "low volume": validate_bars,
    "latest price": lambda df: prices.look_up_latest_prices(
        df.select("request_id", "ticker"), df
    ),
    "period return": lambda df: returns.compute_period_returns(
        df, df.dropDuplicates(["ticker", "date"])
    ),
    "nearest expirations": options.nearest_expirations,
    "newest chains": options.newest_chains,
}


@pytest.fixture
def hot_rows(spark):
    """Yield a DataFrame with bar, quote and request columns. A third of its rows share one ticker and batch."""
    original_conf = {name: spark.conf.get(name) for name in SCALED_DOWN_CONF}
    for name, value in SCALED_DOWN_CONF.items():
        spark.conf.set(name, value)
    yield spark.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id DIV 30) AS batch_id",
        "string(batch_id) AS ticker",
        "'call' AS option_type",
        "0.3D AS implied_volatility",
        *[
            f"abs(xxhash64(id)) AS {name}"
            for name in ("quote_id", "request_id", "volume", "open_interest")
        ],
        *[
            f"10.0 AS {name}"
            for name in ("open", "high", "low", "close", "strike", "bid", "ask", "last")
        ],
        *[
            f"date_add('2026-03-02', int(batch_id % 5)) AS {name}"
            for name in ("date", "expiration", "start_date")
        ],
        "start_date AS end_date",
        *[
            f"timestamp_seconds(batch_id) AS {name}"
            for name in ("run_at", "quoted_at", "received_at")
        ],
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("name", JOINS)
def test_skew_join_optimization_is_applied(hot_rows, capsys, name):
    result = JOINS[name](hot_rows)
    assert result.toArrow().num_rows > 0
    result.explain()
    assert "skew=true" in capsys.readouterr().out
