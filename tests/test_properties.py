"""Property-based tests comparing the skew-safe operators with pure Python reference implementations."""

from datetime import timedelta
from statistics import median

from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.operators import merge, quota, timeline
from tapehouse.operators.median import compute_exact_median
from tests.builders import make_df, parse_utc_timestamp, rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
keys = st.integers(0, 2)
seconds = st.integers(0, 60)


def at(second: int) -> str:
    return str(
        (parse_utc_timestamp("2026-01-01") + timedelta(seconds=second)).replace(
            tzinfo=None
        )
    )


def records_strategy(*fields):
    """Return a strategy that generates lists of tuples, each prefixed with a unique ID."""
    return st.lists(st.tuples(*fields), min_size=25).map(
        lambda records: [(i, *row) for i, row in enumerate(records)]
    )


@few_examples
@given(
    st.lists(
        st.lists(
            st.integers(-3, 3) | st.integers(995, 1015) | st.integers(-(2**50), 2**50)
        ),
        min_size=20,
    )
)
def test_exact_median(spark, groups):
    values = [
        (key, value) for key, group in enumerate(groups) for value in (*group, None)
    ]
    result_df = compute_exact_median(
        make_df(spark, "key int, value long", values), "key", "value"
    )
    assert rows(result_df) == [
        (key, median(group)) for key, group in enumerate(groups) if group
    ]


@few_examples
@given(records_strategy(keys, seconds))
def test_with_previous_matches_lag_across_time_slices(spark, events):
    events_df = make_df(
        spark,
        "id int, key int, at timestamp",
        [(i, key, at(s)) for i, key, s in events],
    )
    last_id_by_key, expected = {}, []
    for i, key, _ in sorted(events, key=lambda event: (event[2], event[0])):
        expected.append((i, last_id_by_key.get(key)))
        last_id_by_key[key] = i
    result_df = timeline.with_previous(
        events_df, ["key"], "at", "id", ["id"], slice_seconds=20
    )
    assert rows(result_df, "id", "previous.id") == sorted(expected)


@few_examples
@given(records_strategy(st.integers(0, 3), seconds), records_strategy(keys, seconds))
def test_as_of_join_returns_running_max_across_time_slices(spark, probes, events):
    result_df = timeline.join_max_as_of(
        make_df(
            spark,
            "id int, key int, at timestamp",
            [(i, key, at(s)) for i, key, s in probes],
        ),
        make_df(
            spark,
            "value int, key int, at timestamp",
            [(i, key, at(s)) for i, key, s in events],
        ),
        "key",
        "at",
        ["value"],
        slice_seconds=7,
    )
    assert rows(result_df, "id", "value") == [
        (
            i,
            max(
                (value for value, k, s in events if k == key and s <= second),
                default=None,
            ),
        )
        for i, key, second in probes
    ]


@few_examples
@given(records_strategy(keys, seconds))
def test_request_numbering_resets_after_idle_timeout(spark, requests):
    counters, expected = {}, []
    for i, caller, second in sorted(
        requests, key=lambda request: (request[2], request[0])
    ):
        session_start, last_seen, count = counters.get(caller, (second, second, 0))
        session_start, count = (
            (session_start, count + 1) if second - last_seen <= 5 else (second, 1)
        )
        counters[caller] = session_start, second, count
        expected.append((i, at(session_start), count))
    requests_df = make_df(
        spark,
        "price_requests",
        [(i, str(caller), at(second)) for i, caller, second in requests],
    )
    numbered_df = quota.number_requests(requests_df, idle_seconds=5)
    assert rows(numbered_df, "request_id", "session_start", "request_number") == sorted(
        expected
    )


@few_examples
@given(records_strategy(st.integers(0, 6), seconds, st.none() | st.integers(0, 9)))
def test_upsert_is_idempotent_and_independent_of_batching(spark, updates):
    target_df = make_df(
        spark,
        "key int, value int, note string, created_at timestamp",
        [(0, -1, "kept", at(30))],
    )
    for batch in (updates[10:], updates[:15]):
        update_rows = [
            (key, value, "new", at(second), i) for i, key, second, value in batch
        ]
        updates_df = make_df(
            spark,
            "key int, value int, note string, created_at timestamp, id long",
            update_rows,
        )
        target_df = merge.upsert(
            target_df,
            updates_df.select("*", merge.build_version("created_at", "id")),
            ["key"],
            ["value"],
        )

    expected = {0: (0, -1, "kept", at(30))}
    for _, key, second, value in sorted(
        updates, key=lambda update: (update[2], update[0])
    ):
        expected[key] = (
            key,
            value,
            *expected.get(key, (key, value, "new", at(second)))[2:],
        )
    assert rows(target_df, "key", "value", "note", "created_at") == sorted(
        expected.values()
    )
