"""Test the physical plan properties that queries need in order to scale."""

import contextlib
import io
import re

import pytest

from tapehouse.cli import get_builtin_queries
from tapehouse.plans import analytics, feeds, quality, serving

WRITERS = (
    *("publish_", "serve_", "live_", "read_snapshot"),
    *("read_validation", "validate_bars", "log_validation", "validation_report"),
)
LAZY_QUERIES = {
    name: query
    for name, query in get_builtin_queries().items()
    if query.__module__
    in {module.__name__ for module in (analytics, feeds, quality, serving)}
    and not name.startswith(WRITERS)
}


@pytest.fixture
def plan_of(spark, tiny_dir):
    def explain(name: str) -> str:
        with contextlib.redirect_stdout(io.StringIO()) as buffer:
            LAZY_QUERIES[name](spark, tiny_dir).explain("formatted")
        return buffer.getvalue()

    return explain


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cartesian_nested_loop_or_python_operators(plan_of, name):
    assert not [
        op
        for op in extract_plan_operators(plan_of(name))
        if re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", op)
    ]


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("tag_trading_day", 0),
        ("validate_option_quotes", 1),
        ("ingest_bars_json", 1),
        ("ingest_bars_tabular", 1),
        ("latest_prices", 1),
        ("adjust_for_splits", 1),
        ("total_return_index", 1),
        ("return_stats", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert extract_plan_operators(plan_of(name)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["daily_top_movers", "recent_bars", "option_chain_summary"]
)
def test_window_group_limit_runs_before_shuffle(plan_of, name):
    operators = extract_plan_operators(plan_of(name))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name", ["ingest_bars_json", "ingest_option_chains", "ingest_corporate_actions"]
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count('concat({"document":') == 1


@pytest.mark.parametrize(
    "name",
    [
        "classify_payloads",
        "ingest_summary",
        "ingest_failure_gate",
        "ingest_constituents",
    ],
)
def test_raw_payloads_are_not_shuffled_for_unnecessary_deduplication(plan_of, name):
    assert "first(payload" not in plan_of(name)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThanOrEqual(date,2026-02-11)" in plan_of("price_history")
    assert "EqualTo(feed,bars_json)" in plan_of("classify_payloads")
    assert "ReadSchema: struct<ticker:string,date:date,close:decimal(12,4)>" in plan_of(
        "daily_returns"
    )
