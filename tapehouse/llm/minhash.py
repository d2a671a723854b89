"""Near-duplicate document detection using one-permutation MinHash and locality-sensitive hashing (LSH).

1. Sketch each text once. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Split each signature into bands and hash the bands to buckets. In each bucket, pair the smallest id (the hub) with
   every other member. This star graph gives a document at most one candidate per band, regardless of bucket size.
3. Verify candidate pairs on their full shingle sets and compute connected components from the resulting edges.
4. Two members can be similar to each other but not to the hub. If a bucket still spans multiple components, use each
   of its `stray` members as a hub, in tiles of bounded size. No similar pair that shares a bucket is missed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tapehouse.llm.arrays import (
    distinct_per_segment,
    to_list_array,
    splitmix64,
    counts_to_offsets,
    segment_ids,
)
from tapehouse.llm.components import (
    connected_components,
    find_multi_component_buckets,
    with_component,
)
from tapehouse.llm.tasks import map_texts
from tapehouse.llm.words import NOT_SPACE, Words, shingles
from tapehouse.llm.workspace import Workspace
from tapehouse.session import broadcast_if_small, checkpoint


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with Jaccard similarity s shares no bucket with probability about (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 2 in 100,000 at the threshold and 1 in 8 million at 0.8. `tile_shingles`
    bounds memory use per task and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 5
    tile_shingles: int = 100_000

    def links(self, intersection_size, left_size, right_size):
        """Return whether the Jaccard similarity of two sets is at least `min_percent`. Accepts columns or arrays."""
        return (100 + self.min_percent) * intersection_size >= self.min_percent * (
            left_size + right_size
        )


def find_near_duplicate_groups(
    documents: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `documents` (doc_id, text).

    Text is lower-cased (A-Z only) and split on ASCII whitespace, and shingles are compared by 64-bit hashes.
    `component_id` is the smallest doc_id in the connected component, and that document is marked `kept`. Text shorter
    than the shingle width forms a single shingle. Null or blank text never matches. Rows with a null doc_id never
    match either, and are kept with a null component. Rows that share a doc_id form one graph vertex, but each gets
    its own output row. Other columns are ignored.
    """
    return _build_duplicate_groups(documents, method).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of `documents` that `find_near_duplicate_groups` marks as kept, with all their columns.

    Kept rows are deduplicated on doc_id and text, retaining an arbitrary one. All rows with a null doc_id are retained.
    """

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("doc_id", "text_hash"))
        same_text = xxhash64(documents["text"]) == keys["text_hash"]
        return documents.join(
            keys, (documents["doc_id"] == keys["doc_id"]) & same_text, how
        )

    key_counts = (
        _build_duplicate_groups(documents, method)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicate_keys = checkpoint(key_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = join_documents(duplicate_keys, "left_anti")
    repeated_kept_keys = duplicate_keys.filter("kept")
    # Shuffle text only for repeated rows, and skip the extra corpus scan if there are none.
    if repeated_kept_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_documents(repeated_kept_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _build_duplicate_groups(documents: DataFrame, method: MinHashConfig) -> DataFrame:
    """Build the `find_near_duplicate_groups` result, plus a `text_hash` to distinguish rows that share a doc_id."""
    texts = documents.select(col("doc_id").alias("id"), "text")
    with Workspace() as workspace:
        sketches = texts.select(
            "id", xxhash64("text").alias("text_hash"), _sketch(method).alias("sketch")
        )
        sketches = workspace.keep(sketches.select("id", "text_hash", "sketch.*"))
        valid_sketches = sketches.filter(
            col("id").isNotNull() & (col("n_shingles") > 0)
        )
        representatives = workspace.keep(
            valid_sketches.groupBy("digest").agg(F.min("id").alias("id"))
        )
        members = _find_shared_buckets(
            valid_sketches.join(representatives, ["digest", "id"], "left_semi"),
            workspace,
        )
        candidates = texts.join(
            broadcast_if_small(members.select("id").distinct()), "id", "left_semi"
        )
        shingle_sets = workspace.keep(
            candidates.select("id", _shingle_set(method).alias("shingles"))
        )

        components = connected_components(
            workspace.keep(_verify_star_edges(members, shingle_sets, method)), workspace
        )
        cross_edges = workspace.keep(
            _find_cross_component_edges(
                members, shingle_sets, components, method, workspace
            )
        )
        if not cross_edges.isEmpty():
            components = connected_components(components.union(cross_edges), workspace)

        groups = with_component(representatives, components).select(
            "digest", "component"
        )
        component = when(col("id").isNotNull(), coalesce("component", "id"))
        return checkpoint(
            sketches.join(groups, "digest", "left").select(
                col("id").alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
                "text_hash",
            )
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, with their offsets."""
    words = Words(texts, NOT_SPACE)
    return distinct_per_segment(*shingles(words.hashes(), words.offsets, width))


def densification_order(num_bins: int) -> np.ndarray:
    """Return the donor bin to copy from for each (attempt, bin). Each bin has its own fixed pseudorandom order."""
    return np.argsort(
        splitmix64(np.arange(num_bins * num_bins)).reshape(num_bins, num_bins), axis=0
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, donor_bins: np.ndarray
) -> np.ndarray:
    """Compute one-permutation MinHash signatures of sorted sets: the minimum hash in each equal-width bin.

    An empty bin copies its first originally non-empty donor bin (optimal densification, Shrivastava, 2017).
    Two sets then agree in any bin with probability equal to their Jaccard similarity.
    """
    num_sets = len(offsets) - 1
    num_bins = len(donor_bins)
    bin_indices = segment_ids(offsets) * num_bins + (
        (hashes >> 32) * num_bins >> 32
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(bin_indices, prepend=-1))
    signatures = np.zeros(num_sets * num_bins, np.uint64)
    is_filled = np.zeros(num_sets * num_bins, bool)
    signatures[bin_indices[min_indices]], is_filled[bin_indices[min_indices]] = (
        hashes[min_indices],
        True,
    )
    empty_indices = np.flatnonzero(
        ~is_filled & np.repeat(np.diff(offsets) > 0, num_bins)
    )
    for donor_offsets in donor_bins - np.arange(num_bins):
        if not len(empty_indices):
            break
        donor_indices = empty_indices + donor_offsets[empty_indices % num_bins]
        signatures[empty_indices] = signatures[donor_indices]
        empty_indices = empty_indices[~is_filled[donor_indices]]
    return signatures.reshape(num_sets, num_bins)


def _sketch(method: MinHashConfig) -> Column:
    """Return a struct with the size and digest of the shingle set of `text`, and its LSH bucket for each band."""
    donor_bins = densification_order(method.bands * method.band_rows).astype(np.int16)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(texts, method.shingle_words)
        bin_hashes = splitmix64(
            compute_signatures(hashes, offsets, donor_bins)
            ^ splitmix64(np.arange(len(donor_bins)))
        )
        buckets = bin_hashes.reshape(-1, method.band_rows).sum(axis=1).view(np.int64)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        bucket_lists = to_list_array(buckets, np.arange(len(offsets)) * method.bands)
        fields = [np.diff(offsets), pa.array(digests, pa.binary()), bucket_lists]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "buckets"])

    return map_texts(
        sketch_batch, col("text"), "n_shingles long, digest binary, buckets array<long>"
    )


def _shingle_set(method: MinHashConfig) -> Column:
    def shingle_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(texts, method.shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    return map_texts(shingle_batch, col("text"), "array<long>")


def _find_shared_buckets(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (bucket, id, hub) for each member of a bucket with multiple ids."""
    entries = sketches.select(explode("buckets").alias("bucket"), "id")
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("hub"), F.max("id").alias("last")
    )
    hubs = workspace.keep(buckets.filter(col("hub") != col("last")).drop("last"))
    return workspace.keep(entries.join(hubs, "bucket"))


def _verify_star_edges(
    members: DataFrame, shingle_sets: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return the hub-to-member edges whose full shingle sets meet the Jaccard threshold."""
    edges = members.filter(col("id") != col("hub")).select("hub", "id").distinct()
    pairs = edges.join(shingle_sets.toDF("hub", "hub_shingles"), "hub").join(
        shingle_sets, "id"
    )
    set_columns = [
        array_intersect("hub_shingles", "shingles"),
        "hub_shingles",
        "shingles",
    ]
    return pairs.filter(
        method.links(*(size(column).cast("long") for column in set_columns))
    ).select("hub", "id")


def _find_cross_component_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    method: MinHashConfig,
    workspace: Workspace,
) -> DataFrame:
    """Find edges between components that share a bucket but were not connected by star edges."""
    non_hubs = with_component(members.filter(col("id") != col("hub")), components)
    non_hubs = find_multi_component_buckets(
        non_hubs.withColumn("weight", lit(1))
    ).select("bucket", "id", "component")
    non_hubs = workspace.keep(non_hubs)
    unresolved_sets = shingle_sets.join(
        non_hubs.select("id", "component").distinct(), "id"
    )
    candidates = workspace.keep(
        _find_cross_component_candidates(unresolved_sets, method, workspace)
    )
    weighted_members = non_hubs.join(
        candidates.select("id", size("shingles").alias("weight")), "id"
    )
    tiles = _assign_tiles(
        find_multi_component_buckets(weighted_members), method.tile_shingles
    ).join(candidates, "id")

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, method)

    schema = components.toDF("one", "other").schema
    return tiles.groupBy("bucket", "hub_block", "member_block").applyInArrow(
        find_edges, schema
    )


def _find_cross_component_candidates(
    shingle_sets: DataFrame, method: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return documents that could match another component, keeping only shingles shared across components.

    A shingle found in only one component cannot be in a cross-component intersection. This exact bound prunes large
    buckets of otherwise unrelated documents that share a common passage, without any pairwise comparison.
    """
    postings = shingle_sets.select(
        "id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("crosses")
    )
    shared_postings = postings.join(
        workspace.keep(shingle_flags.filter("crosses").select("shingle")),
        "shingle",
        "left_semi",
    )
    pruned_sets = shared_postings.groupBy("id", "size").agg(
        array_distinct(collect_list("shingle")).alias("shingles")
    )
    max_overlap = size("shingles").cast("long")
    return pruned_sets.filter(method.links(max_overlap, col("size"), max_overlap))


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each bucket's members to tiles, each pairing a block of `stray` members with a block of all members."""
    num_hub_blocks, num_member_blocks = (
        ceil(col(name) / block_weight) for name in ("stray_weight", "bucket_weight")
    )

    def make_tile(hub_block: Column, member_block: Column, is_hub: bool) -> Column:
        return struct(
            hub_block.alias("hub_block"),
            member_block.alias("member_block"),
            lit(is_hub).alias("is_hub"),
        )

    def list_blocks(num_blocks: Column) -> Column:
        return sequence(lit(0), num_blocks - 1)

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("id"), num_blocks)

    member_tiles = transform(
        list_blocks(num_hub_blocks),
        lambda block: make_tile(block, hash_to_block(num_member_blocks), False),
    )
    hub_tiles = transform(
        list_blocks(num_member_blocks),
        lambda block: make_tile(hash_to_block(num_hub_blocks), block, True),
    )
    assignments = when(col("stray"), concat(member_tiles, hub_tiles)).otherwise(
        member_tiles
    )
    return members.select("bucket", "id", "component", inline(assignments))


def _find_tile_edges(tile: pa.Table, method: MinHashConfig) -> pa.Table:
    """Compare each hub with the tile's members and return only the edges that merge two components."""
    tile = tile.sort_by("is_hub")
    first_hub = len(tile) - pc.sum(tile["is_hub"]).as_py()
    offsets = counts_to_offsets(pc.list_value_length(tile["shingles"]).to_numpy())
    vocabulary, codes = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    sizes = tile["size"].to_numpy().astype(np.int64)
    labels = np.unique(tile["component"].to_numpy(), return_inverse=True)[1]
    edges = []
    for hub in range(first_hub, len(tile)):
        in_hub = np.zeros(len(vocabulary), bool)
        in_hub[codes[offsets[hub] : offsets[hub + 1]]] = True
        intersection_sizes = np.add.reduceat(
            in_hub[codes[: offsets[first_hub]]], offsets[:first_hub], dtype=np.int64
        )
        matches = np.flatnonzero(
            method.links(intersection_sizes, sizes[:first_hub], sizes[hub])
        )
        while len(matches := matches[labels[matches] != labels[hub]]):
            edges.append((hub, matches[0]))
            labels[labels == labels[matches[0]]] = labels[hub]
    hub_indices, member_indices = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "one": tile["component"].take(hub_indices),
            "other": tile["component"].take(member_indices),
        }
    )
