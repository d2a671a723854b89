"""Tests for table storage, the shared checkpoint directory and CSV export."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import month, raise_error, when

from tapehouse.jobs import loads
from tapehouse.quality.quotes import validate_quotes
from tapehouse.quality.rules import verdicts
from tapehouse.session import (
    broadcast_if_small,
    get_checkpoint_dir,
    run_concurrently,
    staged,
)
from tapehouse.storage import folders
from tapehouse.storage.catalog import BARS, CALENDAR, QUOTES, VERDICTS
from tapehouse.storage.export import export_bars, read_exported_bars
from tapehouse.storage.table import Table
from tests.builders import (
    RUN_AT,
    STORED_AT,
    make_bar_arrival,
    make_bar,
    column,
    corrupt_data_files,
    list_data_files,
    make_df,
    make_quote,
    rows,
)
from tests.compare import assert_same_rows


@pytest.fixture
def bars(spark, store):
    """Return a bars table with one row in each of the January and February partitions."""
    stored = [
        make_bar("AAA", "2026-01-30"),
        make_bar("AAA", "2026-02-02", adjusted_for_splits=None),
    ]
    store[BARS].replace_partitions(make_df(spark, "daily_bars", stored))
    return store[BARS]


def test_upsert_rewrites_only_affected_partitions(spark, store, bars):
    original_files = list_data_files(bars.path)
    invalid_arrival = make_bar_arrival(3, "A" * 11, "2026-01-30", low=None)
    arrivals = [
        make_bar_arrival(1, day="2026-02-02", price=11),
        make_bar_arrival(2, price=12),
        invalid_arrival,
    ]
    loads.upsert_bars(store, make_df(spark, "bar_arrivals", arrivals * 2))

    assert {
        name.split("/")[0] for name in original_files & list_data_files(bars.path)
    } == {"month=2026-01-01"}
    assert rows(
        bars.read(), "date", "close", "adjusted_for_splits", "created_at", "updated_at"
    ) == [
        ("2026-01-30", 10, False, STORED_AT, STORED_AT),
        ("2026-02-02", 11, None, STORED_AT, RUN_AT),
        ("2026-03-16", 12, False, RUN_AT, RUN_AT),
    ]
    assert rows(store[loads.QUARANTINED_BARS].read(), "arrival_id", "bad_columns") == [
        (3, ["low", "ticker"])
    ]


def test_date_range_read_prunes_partitions(bars):
    corrupt_data_files(bars.path, "month=2026-01")
    assert column(bars.read(date(2026, 2, 2), date(2026, 2, 2)), "date") == [
        "2026-02-02"
    ]
    assert column(bars.read(first=date(2026, 2, 3)), "date") == []


def test_quote_upsert_keeps_latest_received_values_including_nulls(spark, store):
    for quote_rows in (
        [make_quote(1, received_at="2026-03-10 15:05:00"), make_quote(9, volume=2**40)],
        [
            make_quote(2, received_at="2026-03-11 15:00:00", last=None),
            make_quote(8, bid=None),
        ],
        [make_quote(3, received_at="2026-03-10 15:01:00", last=7)],
    ):
        loads.upsert_quotes(store, make_df(spark, "option_quotes", quote_rows))
    assert rows(store[QUOTES].read(), "last", "created_at") == [
        (None, "2026-03-10 15:01:00")
    ]
    assert folders.exists(spark, f"{store[QUOTES].path}/day=2026-03-10")
    quarantined = store[loads.QUARANTINED_QUOTES].read()
    assert rows(quarantined, "quote_id", "volume", "bad_columns") == [
        (8, 5, ["bid"]),
        (9, 2**40, ["volume"]),
    ]


def test_append_ignores_uncommitted_files_from_interrupted_write(spark, store):
    table = store[QUOTES]
    loads.upsert_quotes(store, make_df(spark, "option_quotes", [make_quote(1)]))
    [first_file] = list_data_files(table.path)
    uncommitted_file = Path(
        table.path, "_temporary", "0", "task_0_m_000000", first_file
    ).with_name("part-left.parquet")
    uncommitted_file.parent.mkdir(parents=True)
    uncommitted_file.write_bytes(Path(table.path, first_file).read_bytes())

    next_poll = make_df(
        spark,
        "option_quotes",
        [make_quote(i, quoted_at="2026-03-10 15:15:00", last=i) for i in (2, 3)],
    )
    loads.upsert_quotes(store, next_poll)
    assert first_file in list_data_files(table.path)
    assert column(table.read(), "last") == [1.1, 3]
    loads.upsert_quotes(store, next_poll)
    assert column(table.read(), "last") == [1.1, 3]


def test_insert_if_absent_preserves_existing_rows(spark, store):
    calendar = store[CALENDAR]
    for calendar_rows in (
        [("2026-01-19", False)],
        [("2026-01-19", True), ("2026-01-20", True)],
    ):
        calendar.insert_if_absent(
            make_df(spark, "date date, is_trading_day boolean", calendar_rows)
        )
    assert [row[:3] for row in rows(calendar.read())] == [
        ("2026-01-19", False, "NYSE"),
        ("2026-01-20", True, "NYSE"),
    ]


def test_new_validation_result_replaces_previous_across_partitions(spark, store):
    quote_rows = [
        make_quote(1),
        make_quote(2, strike=0, received_at="2026-04-01 00:00:00"),
    ]
    for job, batch_rows in (
        ("first", quote_rows[:1]),
        ("second", quote_rows),
        ("first", quote_rows),
    ):
        store.log_verdicts(
            job,
            verdicts(
                validate_quotes(make_df(spark, "option_quotes", batch_rows)), "quotes"
            ),
        )
    assert rows(store.verdicts("first"), "batch_id", "validated_at", "success") == [
        (1, "2026-04-01 00:00:00", False)
    ]
    assert column(store.quality_log(), "dag_id") == ["first", "second"]
    assert column(spark.read.parquet(store[VERDICTS].path), "dag_id") == [
        "first",
        "second",
    ]


def test_failed_write_leaves_table_unchanged(spark, bars):
    original_rows = rows(bars.read())
    failing_df = bars.read().withColumn(
        "volume", when(month("date") == 1, 1).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        bars.replace_partitions(failing_df)
    assert rows(bars.read()) == original_rows


def test_interrupted_partition_swap_is_recovered_once(spark, store, bars, monkeypatch):
    def corrupt_partition_and_raise(table, _):
        corrupt_data_files(table.path, "month=2026-02")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite", corrupt_partition_and_raise)
        bars.replace(make_df(spark, "daily_bars", [make_bar("AAA", "2026-02-03")]))
    for arrival_id, day in enumerate(["2026-02-03", "2026-02-04"]):
        loads.upsert_bars(
            store,
            make_df(spark, "bar_arrivals", [make_bar_arrival(arrival_id, day=day)]),
        )
    assert column(bars.read(), "date") == [
        "2026-01-30",
        "2026-02-02",
        "2026-02-03",
        "2026-02-04",
    ]


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        [path, *_] = staged_df.inputFiles()
        assert column(staged_df, "id") == [0, 1, 2]
    assert get_checkpoint_dir(spark).removeprefix("file:") in path
    assert not folders.exists(spark, path)


@pytest.mark.parametrize(
    "max_rows, strategy", [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, capsys, max_rows, strategy):
    spark.range(9).join(
        broadcast_if_small(spark.range(5), max_rows), "id", "left"
    ).explain()
    assert strategy in capsys.readouterr().out


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_raises_after_all_tasks_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_export_round_trips_and_rerun_overwrites_output(spark, tmp_path):
    tickers = [
        " pad ",
        'A,"B"',
        "",
        '""',
        "#",
        "É\\",
        "two\nlines",
        "cr\rlf\r\n",
        "null",
    ]
    overrides = dict(
        created_at="2026-03-08 06:59:59.000001",
        updated_at=None,
        adjusted_for_splits=None,
    )
    stored = make_df(
        spark,
        "daily_bars",
        [
            make_bar("OLD", "2025-12-31"),
            *[make_bar(t, "2026-01-01", 1e-4, **overrides) for t in tickers],
        ],
    )
    export_bars(stored, str(tmp_path))
    path = export_bars(stored, str(tmp_path), first=date(2026, 1, 1))
    assert_same_rows(read_exported_bars(spark, path), stored.filter("ticker != 'OLD'"))
    assert {
        Path(path, name).read_text().split("\n")[0] for name in list_data_files(path)
    } == {",".join(stored.columns)}


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    stored = make_df(spark, "daily_bars", [make_bar("AAA", "2026-01-01")])
    unrelated_file = Path(export_bars(stored, str(tmp_path)), "notes.txt")
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        export_bars(stored, str(tmp_path))
    assert unrelated_file.read_text() == "keep"


def test_export_splits_large_partition_by_max_records_per_file(spark, tmp_path):
    template_df = make_df(spark, "daily_bars", [make_bar("AAA", "2026-01-01")])
    stored = (
        spark.range(260_000)
        .selectExpr("string(id) AS ticker")
        .crossJoin(template_df.drop("ticker"))
        .coalesce(1)
    )
    path = export_bars(stored, str(tmp_path))
    files = [
        Path(path, name).read_text().splitlines() for name in list_data_files(path)
    ]
    assert sorted(len(lines) - 1 for lines in files) == [10_000, 250_000]
    assert {lines[0] for lines in files} == {",".join(template_df.columns)}
