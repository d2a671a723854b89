"""Tests for incremental loads into a populated store: partial batches, run order, and partition pruning."""

from datetime import date

import pytest

from tapehouse.jobs import catch_up, corporate_actions, daily_bars, loads
from tapehouse.sql_api import open_store
from tapehouse.storage import catalog
from tapehouse.storage.store import Store
from tests.builders import (
    QUOTED_AT,
    RUN_AT,
    STORED_AT,
    make_bar_arrival,
    make_bar,
    corrupt_data_files,
    list_data_files,
    make_df,
    write_input_file,
    make_payload,
    make_price_response,
    rows,
    make_series_entry,
)

FRIDAY = date(2026, 3, 13)
MONDAY = date(2026, 3, 16)
TUESDAY = date(2026, 3, 17)
DAYS = {"friday": FRIDAY, "monday": MONDAY, "tuesday": TUESDAY}
TABLES = (
    "BARS",
    "ADJUSTED_BARS",
    "QUOTES",
    "DIVIDENDS",
    "SPLITS",
    "VERDICTS",
    "METRICS",
    "SNAPSHOTS",
)


def collect_tables(store: Store) -> dict[str, list[tuple]]:
    return {name: rows(store[getattr(catalog, name)].read()) for name in TABLES}


def make_prices_payload(
    payload_id: int, batch_id: int, run_date: date, ticker: str, **closes: str
) -> dict:
    """Build a price response for the evening run on `run_date`, with `closes` keyed by the day names in `DAYS`."""
    entries = {
        str(DAYS[day_name]): make_series_entry(close)
        for day_name, close in closes.items()
    }
    return make_price_response(
        payload_id, entries, ticker, batch_id=batch_id, run_at=f"{run_date} 20:15:00"
    )


def make_chain_payload(
    payload_id: int, batch_id: int, ticker: str, bid: float, *strikes: int
) -> dict:
    chain = {
        "expiration": "2026-03-20",
        "calls": [{"strike": strike, "bid": bid, "ask": 9} for strike in strikes],
    }
    return make_payload(
        payload_id, "option_chain", [chain], ticker, batch_id=batch_id, run_at=QUOTED_AT
    )


def make_actions_payload(
    payload_id: int, batch_id: int, ticker: str, amount: float, ratio: float | None
) -> dict:
    actions = {
        "dividends": {"2026-01-09T12:00:00Z": amount},
        "splits": {"2026-02-02T12:00:00Z": ratio},
    }
    return make_payload(payload_id, "actions", actions, ticker, batch_id=batch_id)


@pytest.fixture
def data_dir(tmp_path):
    input_dir = tmp_path / "data"
    write_input_file(
        input_dir,
        "daily_bars",
        [
            make_bar(ticker, day)
            for ticker in ("AAA", "BBB")
            for day in ("2026-01-20", "2026-03-12")
        ],
    )
    write_input_file(
        input_dir,
        "stock_universe",
        [(ticker, True) for ticker in ("AAA", "BBB", "CCC", "ELEVENCHARS")],
    )
    write_input_file(
        input_dir,
        "dividends",
        [("BBB", "2026-01-09", "2026-01-23", 0.2, "CAD", None, STORED_AT)],
    )
    return input_dir


@pytest.fixture
def stores(spark, data_dir, tmp_path):
    return [
        Store(spark, str(tmp_path / name), str(data_dir))
        for name in ("stepwise", "at_once")
    ]


def test_incremental_load_matches_full_load_when_late_payloads_invalidate_batches(
    spark, data_dir, stores
):
    valid_payloads = [
        make_prices_payload(1, 1, FRIDAY, "AAA", friday="11"),
        make_prices_payload(4, 3, TUESDAY, "BBB", monday="12"),
    ]
    valid_payloads += [
        make_chain_payload(10, 1, "AAA", 1, 10),
        make_actions_payload(20, 1, "AAA", 0.1, None),
    ]
    partial_batch_payloads = [
        make_prices_payload(2, 2, MONDAY, "AAA", friday="99", monday="99"),
        make_prices_payload(3, 2, MONDAY, "BBB", monday="99"),
        make_prices_payload(5, 2, MONDAY, "CCC", monday="99"),
        make_chain_payload(11, 2, "AAA", 2, 10, 20),
        *[
            make_actions_payload(21 + i, 2, ticker, 0.9, 2)
            for i, ticker in enumerate(["AAA", "BBB"])
        ],
    ]
    late_invalid_payloads = [
        make_prices_payload(6, 2, MONDAY, "ELEVENCHARS", monday="5"),
        make_chain_payload(12, 2, "ELEVENCHARS", 1, 10),
    ]
    late_invalid_payloads += [
        make_payload(30 + i, "actions", None, f"X{i}", batch_id=2) for i in range(3)
    ]
    incremental_store, full_load_store = stores

    write_input_file(data_dir, "feed_payloads", valid_payloads + partial_batch_payloads)
    catch_up.run(spark, str(data_dir), incremental_store.root)
    assert len(rows(incremental_store[catalog.SPLITS].read())) == 2
    write_input_file(data_dir, "feed_payloads", late_invalid_payloads)
    for store in stores:
        catch_up.run(spark, str(data_dir), store.root)

    assert collect_tables(incremental_store) == collect_tables(full_load_store)
    assert rows(incremental_store[catalog.BARS].read(FRIDAY), "ticker", "close") == [
        ("AAA", 11),
        ("BBB", 12),
    ]
    assert rows(incremental_store[catalog.QUOTES].read(), "strike", "bid") == [(10, 1)]
    assert rows(
        incremental_store[catalog.DIVIDENDS].read(), "amount", "payment_date"
    ) == [(0.1, None), (0.2, "2026-01-23")]
    assert spark.read.parquet(incremental_store[catalog.SPLITS].path).isEmpty()


def test_daily_loads_and_rerun_of_earlier_day_match_full_load(spark, data_dir, stores):
    payloads = [
        make_prices_payload(1, 1, FRIDAY, "AAA", friday="11"),
        make_prices_payload(2, 1, FRIDAY, "CCC", friday="31"),
        make_prices_payload(3, 2, MONDAY, "AAA", monday="12"),
        make_prices_payload(4, 3, TUESDAY, "AAA", friday="13"),
        make_prices_payload(5, 3, TUESDAY, "BBB", monday="21", tuesday="22"),
    ]
    write_input_file(data_dir, "feed_payloads", payloads)
    incremental_store, full_load_store = stores
    daily_bars.run(spark, str(data_dir), full_load_store.root)
    expected = collect_tables(full_load_store)
    for days in ([FRIDAY, MONDAY, TUESDAY], [MONDAY]):
        for day in days:
            daily_bars.run(spark, str(data_dir), incremental_store.root, day, day)
        assert collect_tables(incremental_store) == expected
    assert [expiry[:10] for _, _, expiry in expected["SNAPSHOTS"]] == [
        str(day) for day in (TUESDAY, TUESDAY, FRIDAY)
    ]
    assert [
        row[2] for row in expected["METRICS"] if row[1] == "data_freshness_minutes"
    ] == [0, 0, 0]


def test_single_day_load_reads_only_its_month_partition(spark, data_dir, stores):
    january_payload = make_price_response(
        1, {"2026-01-20": make_series_entry()}, run_at=STORED_AT
    )
    write_input_file(
        data_dir,
        "feed_payloads",
        [january_payload, make_prices_payload(2, 2, MONDAY, "AAA", monday="12")],
    )
    store = stores[0]
    daily_bars.run(spark, str(data_dir), store.root, last=FRIDAY)
    corrupt_data_files(store.root, "month=2026-01")
    daily_bars.run(spark, str(data_dir), store.root, MONDAY, MONDAY)
    assert rows(store[catalog.BARS].read(MONDAY), "close", "created_at") == [
        (12, RUN_AT)
    ]


def test_sql_date_filter_prunes_other_month_partitions(spark, stores):
    store = stores[0]
    loads.upsert_bars(store, make_df(spark, "bar_arrivals", []))
    open_store(store)
    assert spark.table("daily_bars").count() == 4
    corrupt_data_files(store.root, "month=2026-01")
    open_store(store)
    assert rows(
        spark.sql("SELECT ticker FROM daily_bars WHERE date = '2026-03-12'")
    ) == [("AAA",), ("BBB",)]


def test_restate_bars_rewrites_only_affected_partitions(spark, stores):
    store = stores[0]
    adjusted_table = stores[0][catalog.ADJUSTED_BARS]

    def restate_and_get_rewritten_rows() -> list[tuple]:
        files_before = list_data_files(adjusted_table.path)
        corporate_actions.restate_bars(store)
        partitions = {
            path.split("/")[0].split("=")[1]
            for path in list_data_files(adjusted_table.path) - files_before
        }
        return rows(adjusted_table.rows_in(partitions), "ticker", "date", "close")

    loads.upsert_bars(store, make_df(spark, "bar_arrivals", []))
    assert len(restate_and_get_rewritten_rows()) == 4
    assert restate_and_get_rewritten_rows() == []
    corporate_actions.load(
        store,
        make_df(spark, "feed_payloads", [make_actions_payload(1, 1, "AAA", 0.1, 2)]),
    )
    assert restate_and_get_rewritten_rows() == [("AAA", "2026-01-20", 5)]
    loads.upsert_bars(
        store,
        make_df(spark, "bar_arrivals", [make_bar_arrival(1, "BBB", "2026-03-12", 7)]),
    )
    assert restate_and_get_rewritten_rows() == [
        ("AAA", "2026-03-12", 10),
        ("BBB", "2026-03-12", 7),
    ]
    assert rows(adjusted_table.read(last=date(2026, 1, 31)), "close") == [(5,), (10,)]
