"""Test that the partition count for per-ticker sorts scales with input size, regardless of the session setting."""

import re

import pytest

from tapehouse.operators import partitions
from tapehouse.plans import analytics, serving
from tests.builders import make_bar, write_input_file, rows


@pytest.fixture
def market_dir(tmp_path):
    data_dir = tmp_path / "odd name 100%"
    write_input_file(
        data_dir,
        "daily_bars",
        [
            make_bar(f"T{i}", f"2026-01-{day}", day)
            for i in range(50)
            for day in (10, 20)
        ],
    )
    write_input_file(
        data_dir, "dividends", [dict(ticker="T0", ex_date="2026-01-15", amount=1)]
    )
    write_input_file(data_dir, "stock_splits", [("T1", "2026-01-15", 2)])
    period = dict(start_date="2026-01-01", end_date="2026-01-31")
    write_input_file(
        data_dir,
        "price_requests",
        [dict(request_id=i, ticker=f"T{i}") | period for i in range(50)],
    )
    return data_dir


@pytest.mark.parametrize(
    "query, key",
    [
        (analytics.total_return_index, "ticker"),
        (serving.period_return, "ticker"),
        (serving.period_return, "request_id"),
    ],
)
def test_partition_count_scales_with_input_size(
    spark, market_dir, monkeypatch, capsys, query, key
):
    expected = rows(query(spark, str(market_dir)))
    monkeypatch.setattr(partitions, "TASK_BYTES", 50)
    result_df = query(spark, str(market_dir))
    result_df.explain()
    (num_partitions,) = re.findall(
        rf"hashpartitioning\({key}#\w+, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert (
        int(num_partitions)
        > sum(file.stat().st_size for file in market_dir.glob("daily_bars.parquet/*"))
        / 50
    )
    assert rows(result_df) == expected
