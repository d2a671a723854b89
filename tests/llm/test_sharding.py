"""Tests for rendezvous hashing: shard distribution, rebalancing and slot assignment."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tapehouse.llm import queries
from tapehouse.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.builders import column, make_df, rows
from tests.compare import run_sql


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = Counter(
        column(
            spark.range(40_000).select(
                shard_for_key(col("id"), {3: 1, 5: 2, 9: 5}).alias("s")
            ),
            "s",
        )
    )
    assert shard_sizes == pytest.approx({3: 5_000, 5: 10_000, 9: 25_000}, rel=0.04)


def test_rebalancing_only_moves_records_to_or_from_changed_shard(spark):
    input_df = spark.range(17_000)
    old_weights = equal_shard_weights(16)
    assert Counter(
        column(
            find_shard_moves(input_df, "id", old_weights, equal_shard_weights(17)),
            "to_shard",
        )
    ) == {16: pytest.approx(1000, rel=0.1)}
    assert set(
        column(
            find_shard_moves(input_df, "id", old_weights, equal_shard_weights(15)),
            "from_shard",
        )
    ) == {15}
    assert set(
        column(
            find_shard_moves(input_df, "id", old_weights, old_weights | {4: 2.0}),
            "to_shard",
        )
    ) == {4}


def test_equal_int_and_long_keys_map_to_same_shard(spark):
    records = [(7, "a", 0), (7, "a", 0), (None, "b", 0), (None, None, 0)]
    int_df, long_df = (
        make_df(spark, f"key {key_type}, number string, slot int", records)
        for key_type in ("int", "long")
    )
    assignments = rows(
        assign_shards(int_df, "key", equal_shard_weights(1000)), "key", "shard", "slot"
    )
    assert [slot for _, _, slot in assignments] == [0, 1, 0, 1] and len(
        {row[:2] for row in assignments}
    ) == 2
    assert (
        rows(
            assign_shards(long_df, "key", equal_shard_weights(1000)),
            "key",
            "shard",
            "slot",
        )
        == assignments
    )
    assert column(assign_shards(long_df, "key", equal_shard_weights(2)), "number") == [
        "a",
        "a",
        "b",
        None,
    ]
    assert rows(assign_shards(long_df.limit(0), "key", equal_shard_weights(2))) == []


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), "id", equal_shard_weights(3)),
        str(tmp_path / "out"),
    )
    shard_files = [
        sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        for shard in range(3)
    ]
    shard_slots = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in shard_files
    ]
    assert sum(map(len, shard_slots)) == 500 and all(
        slots == list(range(len(slots))) for slots in shard_slots
    )


def test_query_returns_metadata_and_shard_assignment_for_every_document(
    spark, sample_dir
):
    documents = zip(
        *run_sql(sample_dir, "SELECT doc_id, encode(text) FROM documents ORDER BY 1")
        .to_pydict()
        .values()
    )
    actual = rows(queries.document_shards(spark, sample_dir))
    assert [row[:4] for row in actual] == [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in documents
    ]
    shard_sizes = Counter(row[4] for row in actual)
    assert sorted(row[4:6] for row in actual) == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]
    assert all(new_shard in (shard, 16) for *_, shard, _, new_shard in actual)
