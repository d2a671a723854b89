"""Tests for parsing raw feed responses. The malformed and truncated responses are synthetic."""

import json

from pyspark.sql.functions import col

from tapehouse.functions import parsing
from tapehouse.schemas import PRICE
from tapehouse.sources import (
    actions,
    bars_csv,
    bars_json,
    indicators,
    members,
    option_chains,
)
from tapehouse.sources.bars_json import ERROR_KEY, SERIES_KEY
from tapehouse.sources.tables import read_response_files
from tests.builders import (
    RUN_AT,
    column,
    make_df,
    make_payload,
    make_price_response,
    rows,
    make_series_entry,
)

VALID_RESPONSE = {SERIES_KEY: {"2026-03-16": make_series_entry()}}


def make_payloads_df(spark, *responses):
    return make_df(spark, "feed_payloads", responses)


def apply_parser(spark, parser, raw_values):
    return dict(
        rows(
            make_df(spark, "text string", zip(raw_values)).select(
                "text", parser(col("text"))
            )
        )
    )


def test_parse_number_rejects_malformed_and_out_of_range_values(spark):
    expected = {"1.00005": 1.0001, "-1.00005": -1.0001, "+.5": 0.5, "7.": 7, "1e2": 100}
    expected["99999999.99994"] = 99999999.9999
    invalid = dict.fromkeys(
        [
            "",
            " 1",
            "1\n",
            "1,5",
            "NaN",
            "inf",
            "0x1",
            "1d",
            "٣",
            "99999999.99995",
            "1e-99999",
        ]
    )
    assert (
        apply_parser(
            spark, lambda text: parsing.parse_number(text, PRICE), expected | invalid
        )
        == expected | invalid
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = dict.fromkeys(
        [
            "2026-02-30",
            "2026-3-1",
            "2026-03",
            "2026-03-01 ",
            "2026-03-01T00",
            "0000-01-01",
        ]
    )
    expected = {"2024-02-29": "2024-02-29"} | invalid
    assert apply_parser(spark, parsing.parse_date, expected) == expected


def test_classify_responses_assigns_first_matching_status(spark):
    cases = [
        (VALID_RESPONSE, "ok"),
        (
            VALID_RESPONSE
            | {"Note": "Thank you for using us", "About": {ERROR_KEY: "nested"}},
            "ok",
        ),
        ({SERIES_KEY: {"2026-03-16": make_series_entry("123456789012")}}, "ok"),
        ({"Note": "THANK YOU FOR USING the relay"}, "throttled"),
        ({ERROR_KEY: "thank you for using"}, "throttled"),
        ("<p>Thank you for using us</p>", "throttled"),
        (VALID_RESPONSE | {ERROR_KEY: "no such symbol"}, "vendor_error"),
        (VALID_RESPONSE | {ERROR_KEY: None}, "vendor_error"),
        ({}, "bad_format"),
        ({SERIES_KEY.lower(): VALID_RESPONSE[SERIES_KEY]}, "bad_format"),
        (None, "failed"),
        ("  ", "failed"),
        ([VALID_RESPONSE], "failed"),
        (json.dumps(VALID_RESPONSE)[:-1], "failed"),
        (json.dumps(VALID_RESPONSE) + "}", "failed"),
        (json.dumps(VALID_RESPONSE) + ', "more": 1', "failed"),
        (str(VALID_RESPONSE), "failed"),
        ({SERIES_KEY: {}}, "failed"),
        ({SERIES_KEY: None}, "failed"),
        ({SERIES_KEY: "none today"}, "failed"),
        ({SERIES_KEY: VALID_RESPONSE[SERIES_KEY] | {"2026-03-17": "halted"}}, "failed"),
        ({SERIES_KEY: VALID_RESPONSE[SERIES_KEY] | {"2026-03-17": None}}, "failed"),
        (
            {
                SERIES_KEY: VALID_RESPONSE[SERIES_KEY]
                | {"2026-02-30": make_series_entry()}
            },
            "failed",
        ),
        ({SERIES_KEY: {"2026-03-16": make_series_entry(volume="1.0")}}, "failed"),
    ]
    responses = make_payloads_df(
        spark,
        *[
            make_payload(i, "bars_json", content)
            for i, (content, _) in enumerate(cases)
        ],
    )
    assert rows(bars_json.classify_responses(responses), "payload_id", "status") == [
        (i, s) for i, (_, s) in enumerate(cases)
    ]


def test_json_parser_skips_invalid_responses_and_deduplicates_payloads(spark):
    valid = make_price_response(1, {"2026-03-16": make_series_entry("0.00005")})
    oversized = make_price_response(
        2, {"2026-03-13": make_series_entry(), "2026-03-16": make_series_entry("1e9")}
    )
    responses = make_payloads_df(
        spark, valid, valid, oversized, make_payload(3, "bars_json ", VALID_RESPONSE)
    )
    assert rows(bars_json.parse_bars(responses), "payload_id", "close") == [(1, 0.0001)]
    bars_with_oversized = bars_json.parse_bars(responses, keep_oversized=True)
    assert rows(bars_with_oversized, "payload_id", "close") == [
        (1, 0.0001),
        (2, 10),
        (2, None),
    ]


def test_reads_responses_from_individual_files(spark, tmp_path):
    partition_dir = tmp_path / "feed=bars_json" / "batch_id=7" / "run_at=1773692100"
    partition_dir.mkdir(parents=True)
    for ticker in ("AA.B", "^C+ D"):
        (partition_dir / f"{ticker}.json").write_text(
            json.dumps(VALID_RESPONSE, indent=2)
        )
    bars = bars_json.parse_bars(read_response_files(spark, str(tmp_path)))
    assert rows(bars, "ticker", "batch_id", "run_at", "close") == [
        ("AA.B", 7, RUN_AT, 10),
        ("^C+ D", 7, RUN_AT, 10),
    ]


def test_duplicate_json_key_uses_last_value(spark):
    entry = json.dumps(make_series_entry("11"))[:-1] + ', "4. close": "12"}'
    text = f'{{"{SERIES_KEY}": {{"2026-03-16": {{"1. open": "bad"}}, "2026-03-16": {entry}}}}}'
    assert rows(
        bars_json.parse_bars(
            make_payloads_df(spark, make_payload(1, "bars_json", text))
        ),
        "open",
        "close",
    ) == [(11, 12)]


def test_fetch_summary_counts_successful_retry(spark):
    responses = make_payloads_df(
        spark,
        make_payload(1, "bars_json", None),
        make_payload(2, "bars_json", VALID_RESPONSE),
        make_price_response(
            3, {"2026-03-13": make_series_entry(), "2026-03-16": make_series_entry()}
        ),
        make_payload(4, "bars_json", {}, "aaa"),
        make_payload(5, "bars_json", {}, batch_id=2),
    )
    assert rows(bars_json.summarise_batches(responses)) == [
        (1, 2, 1, 1, 50, 2, "2026-03-13", "2026-03-16"),
        (2, 1, 0, 1, 0, 0, None, None),
    ]


def test_csv_parser_resolves_columns_by_name_and_skips_malformed_rows(spark):
    lines = [
        "VOLUME,Adj Close,date,Close,low,High,Open",
        "1,x,2025-03-14,1,1,1,1",
        "2,x,2025-03-15 00:00:00-04:00,4,3,2,1.00005",
        "3,x,2026-03-12,1,1,1,1",
        "4,x,2026-03-12,1,1,1,1",
        "5,x,2026-03-12,halted,1,1,1",
        "6,x,2026-03-13",
        "",
    ]
    just_after_utc_midnight = "2026-03-16 01:00:00"
    responses = make_payloads_df(
        spark,
        make_payload(1, "bars_csv", "\r\n".join(lines), run_at=just_after_utc_midnight),
        make_payload(2, "bars_csv", "Date,Open,High,Low,Close\n2026-03-12,1,1,1,1"),
        make_payload(3, "bars_csv", None),
    )
    assert rows(bars_csv.parse_bars(responses)) == [
        (1, "2025-03-15", "AAA", 1.0001, 2, 3, 4, 2),
        (1, "2026-03-12", "AAA", 1, 1, 1, 1, 4),
    ]


def test_reports_missing_csv_columns_and_invalid_values(spark):
    malformed = make_payload(
        1, "bars_csv", "Date,Open,High,Low,Volume\nsoon,,1e99,x,1.5\nsoon,1,1,1,1\n"
    )
    header_only = make_payload(2, "bars_csv", "date,open,high,low,close,volume")
    problems = bars_csv.find_column_problems(
        make_payloads_df(
            spark, malformed, malformed, header_only, make_payload(3, "bars_csv", None)
        )
    )
    assert rows(problems, "payload_id", "column_name", "severity", "bad_values") == [
        (1, "close", "error", None),
        (1, "date", "warning", 2),
        (1, "low", "warning", 1),
        (1, "volume", "warning", 1),
        *[(3, name, "error", None) for name in sorted(bars_csv.COLUMNS)],
    ]


def test_chain_parser_keeps_two_sided_quotes_for_three_earliest_distinct_expirations(
    spark,
):
    quote = {"strike": 10, "bid": 1, "ask": 2}
    chain = [
        {"expiration": "2026-04-17", "calls": [quote]},
        {
            "expiration": "2026-03-20",
            "calls": [quote, quote, None, quote | {"bid": float("nan")}],
        },
        {"expiration": "2026-02-30", "calls": [quote]},
        {"expiration": "2026-03-27"},
        {
            "expiration": "2026-03-20",
            "puts": [quote | {"lastPrice": 1.00005, "volume": 4.5, "lot": 100}],
        },
        {
            "expiration": "2020-01-17",
            "calls": None,
            "puts": [quote | {"strike": None}, quote | {"ask": None}],
        },
    ]
    malformed = [
        make_payload(2, "option_chain", json.dumps(chain)[:-9]),
        make_payload(3, "option_chain", chain[0]),
    ]
    quotes = option_chains.parse_quotes(
        make_payloads_df(spark, make_payload(1, "option_chain", chain), *malformed)
    )
    assert rows(quotes, "expiration", "option_type", "strike", "last", "volume") == [
        ("2020-01-17", "put", None, None, None),
        ("2026-03-20", "call", 10, None, None),
        ("2026-03-20", "call", 10, None, None),
        ("2026-03-20", "put", 10, 1.0001, 5),
    ]


def test_chain_parser_skips_only_malformed_elements(spark):
    def make_chain_entry(*strikes) -> dict:
        quotes = [
            (
                {"strike": strike, "bid": 1, "ask": 2}
                if isinstance(strike, float)
                else strike
            )
            for strike in strikes
        ]
        return {"calls": quotes, "puts": "none", "expiration": "2026-03-20"}

    chains = [
        [make_chain_entry(1.0, 7, 2.0)],
        ["text", make_chain_entry(3.0), 7, [], make_chain_entry("x", [1], 4.0)],
    ]
    quotes = option_chains.parse_quotes(
        make_payloads_df(
            spark, *(make_payload(i, "option_chain", c) for i, c in enumerate(chains))
        )
    )
    assert rows(quotes, "payload_id", "strike") == [(0, 1), (0, 2), (1, 3), (1, 4)]


def test_high_precision_numbers_round_without_floating_point_error(spark):
    quote_json = (
        '{"strike": 1e1, "bid": 1.00004'
        + "9" * 50
        + ', "ask" : 2.00005, "volume": 9007199254740993}'
    )
    chains = [
        f'[{{"expiration": "2026-03-20", "calls": [{quote_json}{invalid_element}]}}]'
        for invalid_element in ("", ", 7")
    ]
    quotes = option_chains.parse_quotes(
        make_payloads_df(
            spark, *(make_payload(i, "option_chain", c) for i, c in enumerate(chains))
        )
    )
    assert (
        rows(quotes, "strike", "bid", "ask", "volume")
        == [(10, 1, 2.0001, 9007199254740993)] * 2
    )
    history = make_payload(
        1, "actions", '{"dividends": {"2026-01-09T00:00:00Z": 0.25004999999999999999}}'
    )
    recent_actions = actions.get_recent_actions(
        actions.parse_responses(make_payloads_df(spark, history))
    )
    assert column(actions.extract_dividends(recent_actions), "amount") == [0.25]


def test_actions_use_utc_dates_and_one_year_lookback_and_are_routed_by_amount_or_ratio(
    spark,
):
    history = {
        "dividends": {
            "2025-03-16T00:00:00+09:00": 9,
            "2025-03-16T00:00:00-04:00": 0.12345,
            "2026-01-09T00:00:00-05:00": None,
            "2026-02-09T00:00:00-05:00": 1e12,
            "2026-01-10": 9,
        },
        "splits": {"2026-06-01T00:00:00+09:00": 2, "2026-07-01T00:00:00Z": 0},
    }
    recent_actions = actions.get_recent_actions(
        actions.parse_responses(
            make_payloads_df(spark, make_payload(1, "actions", history))
        )
    )
    assert rows(recent_actions, "ex_date", "action_type", "amount", "split_ratio") == [
        ("2025-03-16", "dividend", 0.12345, 0),
        ("2026-01-09", "dividend", None, 0),
        ("2026-02-09", "dividend", 1e12, 0),
        ("2026-05-31", "split", 0, 2),
        ("2026-07-01", "split", 0, 0),
    ]
    assert column(actions.extract_dividends(recent_actions), "amount") == [0.1235]
    assert column(actions.extract_splits(recent_actions), "split_ratio") == [2]


def test_actions_batch_fails_only_when_over_half_of_tickers_fail(spark):
    responses = make_payloads_df(
        spark,
        make_payload(1, "actions", {"error": "timed out"}, "AAA"),
        make_payload(2, "actions", {"splits": {"whenever": None}}, "AAA"),
        make_payload(3, "actions", {"dividends": None}, "BBB"),
        make_payload(4, "actions", None, "CCC"),
        make_payload(5, "actions", '{"dividends": {}', "DDD"),
        make_payload(6, "actions", {}, "AAA", batch_id=2),
    )
    rates = actions.compute_failure_rates(actions.parse_responses(responses))
    assert rows(rates.drop("run_at")) == [
        (1, 4, 1, 2, 25, 50, True),
        (2, 1, 0, 1, 0, 100, False),
    ]


def test_failed_series_does_not_affect_other_series(spark):
    text = (
        '{"ERR": "unavailable", "NUL": null, "OLD": {"2026-01-01": 1}, "OLD": {}, "DFF": {"2026-03-01": 1.0000005,'
        ' "2026-03-02": NaN, "2026-03-03": true, "2026-03-04": 1e12, "2026-03-05": 0.00000049999999999999999, "x": 1}}'
    )
    closes = {
        "Open": {"1773360000000": 1},
        "Close": {"1773360000000": 17.5, "soon": 1, "9" * 18: 1},
    }
    responses = [
        make_payload(1, "series", text),
        make_payload(2, "series", text[:-1]),
        make_payload(3, "volatility", closes, "VIX"),
    ]
    series = indicators.parse_all_series(make_payloads_df(spark, *responses))
    assert rows(
        indicators.explode_observations(series), "indicator_code", "date", "value"
    ) == [
        ("DFF", "2026-03-01", 1.000001),
        ("DFF", "2026-03-02", None),
        ("DFF", "2026-03-03", None),
        ("DFF", "2026-03-04", None),
        ("DFF", "2026-03-05", 0),
        ("VIX", "2026-03-13", 17.5),
    ]
    assert rows(
        indicators.get_failed_series(series), "payload_id", "indicator_code", "problem"
    ) == [
        *[(1, code, "no_observations") for code in ("ERR", "NUL", "OLD")],
        (2, None, "unreadable"),
    ]


def test_get_constituents_parses_quoted_csv_and_falls_back_per_batch(spark):
    csv_text = 'Security,Symbol\r\n"Sons, ""&"" Daughters",AA.B\r\n"Two\nlines","B""B"\r\n5" Disks, cc\r\nNone,""\r\n'
    responses = make_payloads_df(
        spark,
        make_payload(1, "members", csv_text, "broad_index"),
        make_payload(2, "members", "Symbol\nUNUSED", "broad_fallback"),
        make_payload(3, "members", "symbol\nAAA", "broad_index", batch_id=2),
        make_payload(4, "members", "Symbol\nFF.B\nFF.B", "broad_fallback", batch_id=2),
        make_payload(5, "members", "Symbol,Ticker\nNO,TT.B", "tech_index", batch_id=2),
        make_payload(6, "members", None, "tech_index"),
        make_payload(7, "members", "", "tech_index"),
    )
    assert rows(members.get_constituents(responses)) == [
        (1, "broad_index", " cc", False),
        (1, "broad_index", "AA-B", False),
        (1, "broad_index", 'B"B', False),
        (2, "broad_index", "FF.B", True),
        (2, "tech_index", "TT.B", False),
    ]
