"""End-to-end tests for the batch jobs: quality gates, side outputs, idempotent reruns and failure recovery."""

from datetime import date

import pytest

from tapehouse import cli
from tapehouse.jobs import (
    backfill,
    catch_up,
    corporate_actions,
    daily_bars,
    daily_metrics,
    economic_indicators,
    option_chains,
    universe,
)
from tapehouse.storage import catalog
from tests.builders import (
    QUOTED_AT,
    RUN_AT,
    STORED_AT,
    make_bar_arrival,
    make_bar,
    column,
    corrupt_data_files,
    list_data_files,
    write_input_file,
    parse_utc_timestamp,
    make_payload,
    make_price_response,
    make_quote,
    rows,
    make_series_entry,
)

MONDAY = date(2026, 3, 16)
TUESDAY = date(2026, 3, 17)
NEXT_RUN_AT = "2026-03-17 20:15:00"


def make_chain_payload(payload_id, *quotes, **overrides):
    calls = [{"strike": 10, "bid": 1, "ask": 2} | quote for quote in quotes]
    content = [{"expiration": "2026-03-20", "calls": calls}]
    return (
        make_payload(payload_id, "option_chain", content)
        | dict(run_at=QUOTED_AT)
        | overrides
    )


@pytest.fixture
def data_dir(tmp_path):
    """Write one existing bar, a Wednesday holiday, and synthetic batches for every feed, some deliberately invalid."""
    input_dir = tmp_path / "data"
    write_input_file(
        input_dir,
        "daily_bars",
        [make_bar("AAA", "2026-03-13", adjusted_for_splits=True)],
    )
    write_input_file(
        input_dir,
        "stock_universe",
        [("AAA", True), ("AAA", True), ("BBB", True), ("OFF", False), ("OLD.B", True)],
    )
    write_input_file(input_dir, "market_calendar", [("2026-03-18", False)])
    write_input_file(
        input_dir,
        "dividends",
        [("AAA", "2026-01-09", "2026-01-23", 0.2, "CAD", "regular", STORED_AT)],
    )
    write_input_file(
        input_dir,
        "economic_indicators",
        [("DFF", "2026-03-12", "Rate", 2.5, STORED_AT)],
    )
    actions = {
        "dividends": {"2026-01-09T00:00:00-05:00": 0.25},
        "splits": {"2026-03-16T00:00:00-04:00": 2},
    }
    csv = "Date,Open,High,Low,Close,Volume\n2026-03-12,7,7,7,7,1\n2026-03-12,8,8,8,8,1\n2026-03-13,9,9,9,9,1"
    payloads = [
        make_price_response(
            1,
            {
                "2026-03-13": make_series_entry("11"),
                "2026-03-16": make_series_entry("12"),
            },
        ),
        make_price_response(2, {"2026-03-16": make_series_entry("0")}, "OFF"),
        make_price_response(
            3, {"2026-03-13": make_series_entry("13")}, batch_id=2, run_at=NEXT_RUN_AT
        ),
        make_price_response(
            4, {"2026-03-17": make_series_entry("14")}, batch_id=3, run_at=NEXT_RUN_AT
        ),
        make_price_response(
            5,
            {"2026-03-17": make_series_entry(high="9")},
            "BBB",
            batch_id=3,
            run_at=NEXT_RUN_AT,
        ),
        make_price_response(
            6,
            {"2026-03-18": make_series_entry("15")},
            batch_id=4,
            run_at="2026-03-18 20:15:00",
        ),
        make_chain_payload(11, {"bid": 0.5}),
        make_chain_payload(12, {"bid": 0.9}, {"bid": 0.7, "impliedVolatility": 9}),
        make_chain_payload(13, {"strike": 20}, {"volume": 2**31}, batch_id=2),
        make_chain_payload(14, {"strike": 30}, {"strike": None}, batch_id=3),
        make_chain_payload(
            15, {"strike": 40}, batch_id=4, run_at="2026-03-10 20:00:01"
        ),
        make_payload(21, "actions", actions),
        make_payload(
            22, "actions", {"splits": {"2026-03-17T00:00:00-04:00": 5}}, batch_id=2
        ),
        make_payload(23, "actions", None, "BBB", batch_id=2),
        make_payload(24, "actions", {"error": "timed out"}, "CCC", batch_id=2),
        make_payload(
            31, "series", {"DFF": {"2026-03-12": None, "2026-03-13": 2.6}, "GDP": None}
        ),
        make_payload(
            32, "volatility", {"Close": {"1773360000000": 17.5}}, "VIX", batch_id=2
        ),
        make_payload(41, "bars_csv", csv),
        make_payload(51, "members", "Symbol\nSTALE", "broad_index", run_at=STORED_AT),
        make_payload(52, "members", "Symbol\nBBB\nNEW.B", "broad_fallback", batch_id=2),
        make_payload(53, "members", "Symbol\nOFF", "liquid_options", batch_id=2),
    ]
    write_input_file(input_dir, "feed_payloads", [*payloads, payloads[0]])
    return input_dir


def test_daily_bars_handles_out_of_order_runs(spark, data_dir, store):
    for day in (TUESDAY, MONDAY, TUESDAY):
        bars_df = daily_bars.run(spark, str(data_dir), store.root, day, day)
    assert rows(
        bars_df, "date", "close", "adjusted_for_splits", "created_at", "updated_at"
    ) == [
        ("2026-03-13", 13, True, STORED_AT, NEXT_RUN_AT),
        ("2026-03-16", 12, False, RUN_AT, RUN_AT),
    ]
    ohlc_errors = ["high_below_close", "high_below_low", "high_below_open"]
    assert rows(store.verdicts(daily_bars.NAME), "batch_id", "errors") == [
        (1, []),
        (2, []),
        (3, ohlc_errors),
    ]
    [snapshot] = column(store[catalog.SNAPSHOTS].read(), "value")
    assert '"date":"2026-03-16"' in snapshot
    pass_rates_df = (
        store[catalog.METRICS].read().filter("metric_name = 'validation_pass_rate'")
    )
    assert rows(pass_rates_df, "date", "metric_value") == [
        ("2026-03-16", 100),
        ("2026-03-17", 50),
    ]


def test_option_chains_keep_latest_quote_from_valid_batches(spark, data_dir, store):
    assert (
        rows(
            option_chains.run(
                spark,
                str(data_dir),
                store.root,
                last=parse_utc_timestamp("2026-03-10 14:59:59"),
            )
        )
        == []
    )
    for _ in range(2):
        quotes_df = option_chains.run(spark, str(data_dir), store.root)
    assert rows(quotes_df, "strike", "bid", "implied_volatility") == [(10, 0.7, 9)]
    assert rows(
        store.verdicts(option_chains.NAME), "batch_id", "errors", "warnings"
    ) == [
        (1, [], ["implied_volatility"]),
        (2, ["unstorable"], []),
        (3, ["unstorable"], []),
    ]


def test_corporate_action_adjustments_are_idempotent(spark, data_dir, store):
    for _ in range(2):
        adjusted_df = corporate_actions.run(spark, str(data_dir), store.root)
    assert rows(adjusted_df, "close", "volume", "adjusted_for_splits") == [
        (5, 2000, True)
    ]
    assert rows(store[catalog.DIVIDENDS].read()) == [
        ("AAA", "2026-01-09", None, 0.25, "CAD", "regular", STORED_AT)
    ]
    assert rows(store[catalog.SPLITS].read()) == [("AAA", "2026-03-16", 2, RUN_AT)]
    assert rows(store.verdicts(corporate_actions.NAME), "batch_id", "errors") == [
        (1, []),
        (2, ["failure_rate"]),
    ]


def test_indicator_upsert_applies_null_revisions_and_reports_failures(
    spark, data_dir, store
):
    for _ in range(2):
        indicators_df = economic_indicators.run(spark, str(data_dir), store.root)
    assert rows(indicators_df) == [
        ("DFF", "2026-03-12", "Rate", None, STORED_AT),
        ("DFF", "2026-03-13", None, 2.6, RUN_AT),
        ("VIX", "2026-03-13", None, 17.5, RUN_AT),
    ]
    assert column(
        store[economic_indicators.FAILED_SERIES].read(), "indicator_code"
    ) == ["GDP"]
    missing_df = (
        store[economic_indicators.SERIES_CHECKS].read().filter("warning = 'missing'")
    )
    assert column(missing_df, "indicator_code") == ["T10Y2Y", "UNRATE"]


def test_backfill_inserts_first_record_per_key_without_overwriting(
    spark, data_dir, store
):
    for _ in range(2):
        bars_df = backfill.run(spark, str(data_dir), store.root)
    assert rows(bars_df, "date", "close", "updated_at") == [
        ("2026-03-12", 7, RUN_AT),
        ("2026-03-13", 10, STORED_AT),
    ]


def test_universe_uses_latest_constituent_lists(spark, data_dir, store):
    for _ in range(2):
        universe_df = universe.run(spark, str(data_dir), store.root)
    assert rows(universe_df) == [
        ("AAA", False, False, False, False, True),
        ("BBB", True, False, False, True, True),
        ("NEW-B", True, False, False, True, False),
        ("OFF", False, False, True, False, False),
        ("OLD-B", False, False, False, False, True),
    ]
    with pytest.raises(LookupError):
        universe.run(spark, str(data_dir), store.root, TUESDAY, TUESDAY)
    write_input_file(
        data_dir,
        "feed_payloads",
        [
            make_payload(
                54, "members", "Symbol\n", "broad_index", batch_id=3, run_at=NEXT_RUN_AT
            )
        ],
    )
    with pytest.raises(LookupError):
        cli.main(["universe", "--data", str(data_dir), "--store", store.root])


def test_daily_metrics_rerun_overwrites_only_requested_date(spark, data_dir, store):
    friday = date(2026, 3, 13)
    saturday = date(2026, 3, 14)
    daily_metrics.run(
        spark,
        str(data_dir),
        store.root,
        friday,
        saturday,
        as_of=parse_utc_timestamp("2026-01-20 21:16:00"),
    )
    daily_metrics.run(
        spark,
        str(data_dir),
        store.root,
        friday,
        friday,
        as_of=parse_utc_timestamp("2026-01-20 21:35:20"),
    )
    metrics_df = (
        store[catalog.METRICS]
        .read()
        .filter("metric_name LIKE '%freshness%' OR metric_name = 'collection_rate'")
    )
    assert rows(metrics_df.drop("created_at")) == [
        ("2026-03-13", "collection_rate", 25, "{}"),
        ("2026-03-13", "data_freshness_minutes", 20.3333, "{}"),
        ("2026-03-13", "sla_freshness_met", 0, "{}"),
        ("2026-03-14", "collection_rate", 0, "{}"),
    ]


def test_catch_up_resumes_after_interruption_and_loads_late_payloads(
    spark, data_dir, store, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corporate_actions, "split_updates", raise_interrupted)
        catch_up.run(spark, str(data_dir), store.root)
    committed_bar_files = list_data_files(store[catalog.BARS].path)
    write_input_file(
        data_dir,
        "feed_payloads",
        [make_payload(33, "series", {"UNRATE": {"2026-02-01": 4}})],
    )

    outcomes_df = catch_up.run(spark, str(data_dir), store.root)
    expected = {
        "corporate_actions": ["loaded", "refused"],
        "daily_bars": ["loaded", "loaded", "refused", "skipped"],
        "economic_indicators": ["loaded", "loaded"],
        "option_chains": ["loaded", "refused", "refused", "skipped"],
    }
    assert rows(outcomes_df, "job", "batch_id", "outcome") == [
        (job, batch_id, outcome)
        for job in expected
        for batch_id, outcome in enumerate(expected[job], 1)
    ]
    assert list_data_files(store[catalog.BARS].path) == committed_bar_files
    assert column(store[catalog.INDICATORS].read(), "indicator_code") == [
        "DFF",
        "DFF",
        "UNRATE",
        "VIX",
    ]
    assert column(store[catalog.ADJUSTED_BARS].read(), "close") == [6.5, 12]
    assert set(column(store[catalog.METRICS].read(), "date")) == {
        "2026-03-16",
        "2026-03-17",
        "2026-03-18",
    }

    files_before_rerun = list_data_files(store.root)
    catch_up.run(spark, str(data_dir), store.root)
    assert list_data_files(store.root) == files_before_rerun

    checks_before = rows(store[economic_indicators.SERIES_CHECKS].read())
    write_input_file(
        data_dir,
        "feed_payloads",
        [make_payload(34, "series", "<html>Bad gateway</html>", batch_id=3)],
    )
    indicator_outcomes_df = catch_up.run(spark, str(data_dir), store.root).filter(
        "job = 'economic_indicators'"
    )
    assert column(indicator_outcomes_df, "outcome") == ["loaded", "loaded", "skipped"]
    assert rows(store[economic_indicators.SERIES_CHECKS].read()) == checks_before


def test_cli_backfills_queries_and_exports(spark, data_dir, store, tmp_path, capsys):
    path_args = ["--data", str(data_dir), "--store", store.root]
    cli.main(["backfill", *path_args, "--from", "2026-03-16", "--to", "2026-03-16"])
    query = "SELECT round(calculate_returns('AAA', DATE '2026-03-01', DATE '2026-03-31'), 3)"
    cli.main(["sql", *path_args, query])
    assert "42.857" in capsys.readouterr().out
    cli.main(["export", *path_args, str(tmp_path / "out"), "--to", "2026-03-12"])
    assert spark.read.csv(capsys.readouterr().out.strip(), header=True).count() == 1
    cli.main(
        [
            "query",
            "distinct_tickers",
            "--data",
            str(data_dir),
            "--output",
            str(tmp_path / "tickers"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "tickers"))) == [("AAA",)]


def test_cli_loads_and_reads_back_daily_data(spark, data_dir, store, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        cli.main([*args, "--data", str(data_dir), "--store", store.root])
        return capsys.readouterr().out

    later_run = dict(run_at="2026-05-04 20:15:00")
    write_input_file(
        data_dir,
        "bar_arrivals",
        [
            make_bar_arrival(1, day="2026-05-04", price=77, **later_run),
            make_bar_arrival(2, "BBB", price=88),
        ]
        * 2,
    )
    write_input_file(data_dir, "option_quotes", [make_quote(1)])
    assert "Records loaded: 2" in run_cli("load", "bar_arrivals")
    assert "Records loaded: 3" in run_cli("backfill")
    assert "Records loaded: 3" in run_cli("economic-indicators")
    for command in (["query", "price_history", "--ticker", "AAA"], ["lookup", "AAA"]):
        output = run_cli(*command, "--as-of", "2026-05-04")
        assert (
            "77.0000" in output and "BBB" not in output and "2026-03-13" not in output
        )

    run_cli("publish", "--as-of", "2026-05-04T20:20")
    assert "77.0000" in run_cli("snapshots", "price:", "--as-of", "2026-05-04T20:34")
    assert "77.0000" not in run_cli(
        "snapshots", "price:", "--as-of", "2026-05-04T20:35"
    )
    assert "Options:AAA:snapshot" in run_cli(
        "sql", "SELECT cache_key FROM chain_snapshots"
    )

    (tmp_path / "days.csv").write_text(
        "date,is_trading_day\n2026-03-18,true\n2026-05-05,true\n2026-05-05,false\n"
    )
    assert "Dates added: 1" in run_cli("calendar", str(tmp_path / "days.csv"))
    calendar_rows = rows(
        store[catalog.CALENDAR].read(), "date", "is_trading_day", "market"
    )
    assert calendar_rows == [("2026-03-18", False, None), ("2026-05-05", False, "NYSE")]

    corrupt_data_files(store[catalog.BARS].path, "month=2026-03")
    assert "77.0000" in run_cli("sql", "SELECT * FROM v_top_movers")
    assert "77.0000" in run_cli(
        "sql", "SELECT * FROM daily_bars WHERE month = DATE '2026-05-01'"
    )


def test_batch_load_and_stream_upsert_into_same_bars_table(spark, data_dir, store):
    path_args = ["--data", str(data_dir), "--store", store.root]
    write_input_file(
        data_dir, "bar_arrivals", [make_bar_arrival(2, price=12, run_at=NEXT_RUN_AT)]
    )
    cli.main(["load", "bar_arrivals", *path_args])
    write_input_file(
        data_dir, "bar_arrivals", [make_bar_arrival(1, price=11, batch_id=2)]
    )
    cli.main(["stream", "bar-upserts", *path_args])
    assert rows(
        store[catalog.BARS].read(), "date", "close", "created_at", "updated_at"
    ) == [
        ("2026-03-13", 10, STORED_AT, STORED_AT),
        ("2026-03-16", 12, RUN_AT, NEXT_RUN_AT),
    ]


def test_strict_mode_loads_valid_batches_then_exits_nonzero(
    spark, data_dir, store, capsys
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "option-chains",
                "--data",
                str(data_dir),
                "--store",
                store.root,
                "--from",
                QUOTED_AT,
                "--strict",
            ]
        )
    assert "Batches refused: 2" in capsys.readouterr().err
    assert column(store[catalog.QUOTES].read(), "strike") == [10]
