"""Find tickers with similar daily moves using locality-sensitive hashing (LSH) instead of an all-pairs comparison.

Similarity is the cosine of two centred move profiles. Random hyperplanes (Charikar, 2002) hash the profiles into
several tables, so similar profiles are likely to share at least one bucket. Only signatures (half-precision profiles)
are shuffled to the buckets. They prune the candidates to a few pairs per ticker, however many tickers are similar.
Full histories are then joined once to the remaining distinct pairs to compute exact cosine similarities.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    nth_value,
    pmod,
    posexplode,
    row_number,
    sequence,
    stack,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType

from tapehouse.models import kernels
from tapehouse.models.moves import get_comparable_histories
from tapehouse.operators.rows import join_skewed
from tapehouse.schemas import LONG, extend_schema
from tapehouse.session import checkpoint

MAX_PEERS = 5
MIN_SIMILARITY = 0.6
MISS_RATE = 0.03
BUCKET_SIZE = 256
# Smaller buckets need more hash tables, and each table shuffles all signatures. Beyond this bucket count, buckets
# grow instead, up to the maximum size that one task should hold.
_BUCKETS, _MAX_BUCKET_SIZE = 64, 10_000
_SIGNATURES_PER_TASK = 40_000


def choose_lsh_params(
    num_tickers: int, min_similarity: float, miss_rate: float, bucket_size: int
) -> tuple[int, int]:
    """Return the hash table count and bits per table that target `bucket_size` and `miss_rate` at `min_similarity`."""
    num_bits = max(2, math.ceil(math.log2(max(num_tickers, 1) / bucket_size)))
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** num_bits
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    ), num_bits


def find_correlated_peers(
    bars: DataFrame,
    max_peers: int = MAX_PEERS,
    min_similarity: float = MIN_SIMILARITY,
    miss_rate: float = MISS_RATE,
    bucket_size: int = BUCKET_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return up to `max_peers` peers per ticker with an exact `similarity` of at least `min_similarity`.

    A pair at the threshold is missed with a probability of about `miss_rate`; more similar pairs are missed less often.
    """
    histories = checkpoint(
        get_comparable_histories(bars).withColumn(
            "fingerprint", xxhash64("days", "moves")
        )
    )

    # Ties are broken by ticker, so only the first few in a group of duplicate histories can be selected as peers.
    fingerprints = histories.select("ticker", "fingerprint")
    duplicate_rank = row_number().over(
        Window.partitionBy("fingerprint").orderBy("ticker")
    )
    representatives = fingerprints.withColumn("copy", duplicate_rank).filter(
        col("copy") <= max_peers + 1
    )
    top_duplicates = representatives.filter(col("copy") <= max_peers).select(
        "fingerprint", col("ticker").alias("peer")
    )
    duplicate_peers = join_skewed(
        fingerprints.join(representatives, "ticker", "left_anti"),
        top_duplicates,
        ["fingerprint"],
    )

    def compute_similarities(batches):
        return map(kernels.pair_cosines, batches)

    moves = histories.select("ticker", "days", "moves")
    search_histories = moves.join(representatives, "ticker", "left_semi")
    pairs = find_candidate_pairs(
        search_histories, max_peers, min_similarity, miss_rate, bucket_size, seed
    )
    pair_moves = join_skewed(
        join_skewed(pairs, moves, ["ticker"]),
        moves.toDF("peer", "peer_days", "peer_moves"),
        ["peer"],
    )
    symmetric_pairs = stack(lit(2), "ticker", "peer", "peer", "ticker").alias(
        "ticker", "peer"
    )
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("similarity"), "peer")
    )
    return (
        pair_moves.mapInArrow(
            compute_similarities, "ticker string, peer string, similarity double"
        )
        .filter(col("similarity") >= min_similarity)
        .select(symmetric_pairs, "similarity")
        .withColumn("rank", rank)
        .filter(col("rank") <= max_peers)
        .drop("rank")
        .unionByName(
            duplicate_peers.select("ticker", "peer", lit(1.0).alias("similarity"))
        )
    )


def find_candidate_pairs(
    histories: DataFrame,
    max_peers: int,
    min_similarity: float,
    miss_rate: float,
    bucket_size: int,
    seed: int,
) -> DataFrame:
    """Return the distinct candidate pairs that remain after signature pruning, with the smaller `ticker` first."""
    num_tickers = histories.count()
    bucket_size = max(
        bucket_size, min(math.ceil(num_tickers / _BUCKETS), _MAX_BUCKET_SIZE)
    )
    num_tables, num_bits = choose_lsh_params(
        num_tickers, min_similarity, miss_rate, bucket_size
    )

    def compute_sketches(batches):
        return (
            kernels.hyperplane_sketch(chunk, num_tables, num_bits, seed)
            for chunk in kernels.iter_chunks(batches)
        )

    def search_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernels.find_candidate_neighbours(
            pa.Table.from_batches(tile), max_peers, 2 - 2 * min_similarity
        )

    schema = extend_schema(
        histories.select("ticker", "days").schema,
        codes=ArrayType(LONG),
        signature=BinaryType(),
    )
    num_partitions = max(
        num_tickers * num_tables // _SIGNATURES_PER_TASK,
        histories.sparkSession.sparkContext.defaultParallelism,
    )
    tiles = _assign_tiles(
        checkpoint(histories.mapInArrow(compute_sketches, schema)), 4 * bucket_size
    ).repartition(num_partitions, "tile")
    neighbours = tiles.groupBy("tile").applyInArrow(
        search_tile, "ticker string, peer string, distance float"
    )
    distance_window = (
        Window.partitionBy("ticker")
        .orderBy("distance")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = (
        neighbours.repartition("ticker")
        .dropDuplicates(["ticker", "peer"])
        .withColumn(
            "bar", nth_value("distance", max(max_peers, 1)).over(distance_window)
        )
        .filter(
            col("bar").isNull()
            | (col("distance") <= kernels.add_rounding_margin(col("bar")))
        )
    )
    return candidates.selectExpr(
        "least(ticker, peer) AS ticker", "greatest(ticker, peer) AS peer"
    ).distinct()


def _assign_tiles(sketches: DataFrame, block_size: int) -> DataFrame:
    """Assign signatures to tiles of at most about two blocks.

    A typical bucket is one block and one tile. A skewed bucket is split into blocks, with one tile per block and
    one per pair of blocks. Each pair of signatures shares one tile per bucket, and no task holds a whole large bucket.
    """
    bucketed = sketches.select(
        "ticker", "days", "signature", posexplode("codes").alias("table", "code")
    )
    block_counts = bucketed.groupBy("table", "code").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_buckets = broadcast(block_counts.filter(col("blocks") > 1))
    tile_key = concat_ws(
        "/", "table", "code", least("block", "other"), greatest("block", "other")
    )
    return (
        bucketed.join(skewed_buckets, ["table", "code"], "left")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("ticker"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select("ticker", "days", "signature", "block", "other", tile_key.alias("tile"))
    )
