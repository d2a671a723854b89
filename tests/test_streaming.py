"""Test that streams match their batch SQL across arbitrary micro-batch splits, restarts and replays."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapehouse.jobs import loads
from tapehouse.sources.tables import stream_table, get_table_path
from tapehouse.storage.catalog import BARS
from tapehouse.storage.store import Store
from tapehouse.storage.table import Table
from tapehouse.streaming import (
    bar_upserts,
    latest_prices,
    option_snapshots,
    request_quota,
    validation_stats,
)
from tests.builders import (
    RUN_AT,
    STORED_AT,
    make_bar_arrival,
    make_bar,
    corrupt_data_files,
    make_df,
    parse_utc_timestamp,
    rows,
)
from tests.compare import assert_same_rows, run_named_statement

STREAMS = {
    "stream_bar_upserts": bar_upserts,
    "stream_latest_prices": latest_prices,
    "stream_option_snapshots": option_snapshots,
    "stream_request_quota": request_quota,
    "stream_validation_stats": validation_stats,
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_after_failure_before_commit(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    stream = STREAMS[name]
    store = Store(spark, str(tmp_path / "store"), sample_dir)
    source = pq.read_table(get_table_path(sample_dir, stream.SOURCE))
    shuffled_indices = random.Random(3).sample(range(source.num_rows), source.num_rows)
    landing_dir = Path(get_table_path(str(tmp_path), stream.SOURCE))
    landing_dir.mkdir()

    def ingest_part(part: int) -> None:
        pq.write_table(
            source.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
        )
        stream.start(
            stream_table(spark, str(tmp_path), stream.SOURCE, files_per_trigger=1),
            store,
        ).awaitTermination()

    def write_then_raise(table, new_rows, original_overwrite=Table._overwrite):
        original_overwrite(table, new_rows)
        if table.spec == stream.TABLE:
            raise InterruptedError("stopped before the commit")

    ingest_part(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before the commit"
    ):
        patch.setattr(Table, "_overwrite", write_then_raise)
        ingest_part(1)
    ingest_part(2)

    expected = run_named_statement(sample_dir, name)
    assert_same_rows(store[stream.TABLE].read().select(expected.column_names), expected)


def test_batch_is_rolled_back_when_later_file_fails_validation(spark, store):
    store[BARS].replace_partitions(
        make_df(spark, "daily_bars", [make_bar("AAA", "2026-01-30")])
    )
    loads.upsert_bars(
        store,
        make_df(
            spark,
            "bar_arrivals",
            [make_bar_arrival(1, day="2026-01-29", price=5, run_at=STORED_AT)],
        ),
    )
    days = ["2026-01-28", "2026-01-29", "2026-01-30", "2026-03-16"]
    failed_batch_rows = [
        make_bar_arrival(10 + i, day=day, price=99, batch_id=2)
        for i, day in enumerate(days)
    ]
    micro_batches = [
        [*failed_batch_rows, make_bar_arrival(2, day="2026-01-28", price=7)],
        [make_bar_arrival(20, "A" * 11, batch_id=2)],
        [make_bar_arrival(21, "BBB", batch_id=2)],
    ]
    for micro_batch in micro_batches:
        bar_upserts.load_micro_batch(store, make_df(spark, "bar_arrivals", micro_batch))
    assert rows(store[BARS].read(), "date", "close", "updated_at") == [
        ("2026-01-28", 7, RUN_AT),
        ("2026-01-29", 5, STORED_AT),
        ("2026-01-30", 10, STORED_AT),
    ]
    assert rows(store.verdicts(bar_upserts.NAME), "batch_id", "errors") == [
        (1, []),
        (2, ["ticker_length"]),
    ]


@pytest.mark.parametrize("correction_id", [5, 15])
def test_rollback_preserves_correction_from_another_loader(spark, store, correction_id):
    bar_upserts.load_micro_batch(
        store,
        make_df(
            spark,
            "bar_arrivals",
            [make_bar_arrival(10, price=99), make_bar_arrival(11, "BBB")],
        ),
    )
    loads.upsert_bars(
        store,
        make_df(
            spark,
            "bar_arrivals",
            [make_bar_arrival(correction_id, price=50, batch_id=2)],
        ),
    )
    bar_upserts.load_micro_batch(
        store, make_df(spark, "bar_arrivals", [make_bar_arrival(12, "CCC", volume=-1)])
    )
    assert rows(store[BARS].read(), "ticker", "close") == [("AAA", 50)]


def test_batch_spanning_micro_batches_reads_only_affected_partitions(spark, store):
    old_arrival = make_bar_arrival(1, day="2026-01-20", run_at=STORED_AT)
    bar_upserts.load_micro_batch(
        store,
        make_df(spark, "bar_arrivals", [old_arrival, make_bar_arrival(2, batch_id=2)]),
    )
    corrupt_data_files(store.root, "=2026-01-")
    bar_upserts.load_micro_batch(
        store, make_df(spark, "bar_arrivals", [make_bar_arrival(3, "BBB", batch_id=2)])
    )
    assert rows(store[BARS].rows_in({"2026-03-01"}), "ticker") == [("AAA",), ("BBB",)]


def test_late_request_merges_sessions_across_months(spark, store):
    start = parse_utc_timestamp("2026-03-31 22:30:00")
    requests = [(hours, "caller", start + timedelta(hours=hours)) for hours in range(3)]
    for epoch, micro_batch in [
        (0, requests[::2]),
        (1, requests),
        (1, requests),
        (2, requests[:1]),
        (3, []),
    ]:
        request_quota.load_micro_batch(
            store, make_df(spark, "price_requests", micro_batch), epoch, limit=2
        )
    assert rows(store[request_quota.TABLE].read().drop("epoch")) == [
        (
            "caller",
            "2026-03-31 22:30:00",
            "2026-04-01 00:30:00",
            "2026-04-01 01:30:00",
            3,
            2,
            1,
        )
    ]
