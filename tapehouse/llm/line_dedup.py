"""Corpus-wide exact and near-duplicate line removal, using only built-in Spark functions.

1. Deduplicate identical lines and normalise each one to its lower-case words.
2. Generate candidate pairs from shared rare pieces (see `line_pieces`). This covers all matches except those between
   `crowded` lines, which are very short or contain common phrases. Only those lines go through steps 3 and 4.
3. Filter out lines with too many n-grams that occur in no other line. An edit changes only the few word n-grams
   that overlap it, so these lines cannot have a near duplicate.
4. Bucket each remaining line by its rarest n-grams, using one more than the allowed edits can change. Similar lines
   therefore share the bucket of their rarest common n-gram (prefix filtering, Chaudhuri et al., 2006).
5. Add an edge between lines in a candidate pair or bucket if their word edit distance is within the threshold.
6. Keep the occurrence with the smallest doc_id and line number in each connected component.

Every filter is a bound on the edit distance, so the components match those of an all-pairs comparison.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    desc,
    exists,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tapehouse.llm.components import (
    connected_components,
    find_multi_component_buckets,
    with_component,
)
from tapehouse.llm.line_pieces import (
    match_pieces,
    prefilter_lines,
    max_unshared_ngrams,
    tag_lines,
)
from tapehouse.llm.workspace import Workspace
from tapehouse.operators.rows import join_skewed
from tapehouse.session import checkpoint

_WORD = r"[\p{L}[\p{M}\p{N}]]+"
# Short n-grams distinguish lines that share a phrase. Their width does not affect the result.
_BUCKET_WORDS = 2
# Hubs per bucket in the first iteration, and the growth factor per iteration. Neither affects the result.
_FIRST_HUBS, _HUB_GROWTH = 2, 256
# Line count above which a bucket is large, and 64-bit word bitmask columns per line in it. Neither affects the result.
_CROWD, _LANES = 64, 8
_PIECE_WORDS = (16, 256)
# Each word is encoded as one code point outside the Basic Multilingual Plane.
_FIRST_CODE, _CODES = 0x10000, 0x100000


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Two lines match if their similarity is at least `min_percent`.

    Similarity is 1 - (word-level Levenshtein distance / word count of the longer line).
    Documents and lines are identified by 64-bit hashes, and words are compared by 20-bit hashes.
    """

    min_percent: int = 80

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100.")


def drop_duplicate_lines(
    documents: DataFrame, method: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from `documents` (doc_id, text) and add their count as `lines_removed`.

    Text is split on line feeds. Retained lines are unchanged, and lines without words are always retained. Null text
    stays null, and text with every line removed becomes empty. Rows with the same doc_id and text are treated as one
    document and get the same result; a null doc_id sorts first. Other columns pass through, except that an existing
    `lines_removed` column is overwritten.
    """
    keyed_docs = documents.select(struct("*").alias("row"), _document_key())
    retained_lines = F.filter(
        _split_lines(col("row.text")), lambda _, i: ~get("removed", i).eqNullSafe(True)
    )
    cleaned_text = when(col("removed").isNull(), col("row.text")).otherwise(
        array_join(retained_lines, "\n")
    )
    removals = find_duplicate_lines(documents, method).select(
        "document",
        size("numbers").alias("count"),
        _line_numbers_to_mask(col("numbers")).alias("removed"),
    )
    updated_row = (
        col("row")
        .withField("text", cleaned_text)
        .withField("lines_removed", coalesce("count", lit(0)))
    )
    return (
        keyed_docs.join(removals, "document", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_duplicate_lines(
    documents: DataFrame, method: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the ascending line `numbers` to remove from each `document` (a hash of doc_id and text)."""
    with Workspace() as workspace:
        position = struct("doc_id", "document", "number")
        aggregations = F.count("*").alias("copies"), F.min(position).alias("earliest")
        lines = tag_lines(get_distinct_lines(documents, *aggregations), workspace)
        components = _find_line_components(lines, method, workspace)

        vertices = components.select(
            explode(array("id", "component")).alias("id"), "component"
        ).distinct()
        duplicates = lines.select("id", "copies", "earliest").join(
            vertices, "id", "left"
        )
        duplicates = duplicates.filter(
            col("component").isNotNull() | (col("copies") > 1)
        )
        duplicates = workspace.keep(
            duplicates.select(
                "id", coalesce("component", "id").alias("component"), "earliest"
            )
        )
        earliest_by_component = duplicates.groupBy("component").agg(
            F.min("earliest").alias("earliest")
        )
        canonical_positions = join_skewed(
            duplicates.drop("earliest"), earliest_by_component, ["component"]
        )
        removals = join_skewed(
            _explode_lines(documents), canonical_positions, ["id"]
        ).filter(position != col("earliest"))
        return checkpoint(
            removals.groupBy("document").agg(
                sort_array(collect_set("number")).alias("numbers")
            )
        )


def get_distinct_lines(documents: DataFrame, *aggregations: Column) -> DataFrame:
    """Return the id, word hashes (`codes`) and `aggregations` for each distinct line that contains words."""
    lines = (
        _explode_lines(documents)
        .groupBy("id")
        .agg(first("line").alias("line"), *aggregations)
    )
    words = regexp_extract_all(lower("line"), lit(_WORD), 0)
    codes = transform(
        words, lambda word: xxhash64(word).bitwiseAND(_CODES - 1).cast("int")
    )
    return (
        lines.filter(col("line").rlike(_WORD)).withColumn("codes", codes).drop("line")
    )


def line_buckets(lines: DataFrame, method: LineDedupConfig) -> DataFrame:
    """Return (bucket, id, size, word_bits) for `get_distinct_lines` output. Any two similar lines share a bucket."""
    width = _choose_ngram_width(_BUCKET_WORDS, method)
    word_bits = expr(
        "aggregate(array_distinct(codes), 0L, (bits, code) -> bits | shiftleft(1L, code % 64))"
    )
    ngrams = _count_ngrams(
        lines.select(
            "id", "codes", size("codes").alias("size"), word_bits.alias("word_bits")
        ),
        width,
    )
    frequencies = ngrams.groupBy("gram").agg(
        F.sum("count").alias("uses"), F.count("*").alias("lines")
    )
    # N-grams unique to a line rank as its rarest and need no bucket.
    ranked = ngrams.join(frequencies.filter("lines > 1").hint("rebalance"), "gram")
    frequency_window = Window.partitionBy("id").orderBy(desc("uses"), desc("gram"))
    cumulative_count = F.sum("count").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = ranked.withColumn("rarer", col("size") + width - 1 - cumulative_count)
    prefix_ngrams = ranked.filter(
        col("rarer") <= max_unshared_ngrams(col("size"), width, method.min_percent)
    )
    return prefix_ngrams.select(col("gram").alias("bucket"), "id", "size", "word_bits")


def _document_key() -> Column:
    return xxhash64("doc_id", "text").alias("document")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _line_numbers_to_mask(line_numbers: Column) -> Column:
    """Convert ascending line numbers to a boolean mask ending at the last one, for constant-time lookups."""
    gaps = zip_with(
        line_numbers,
        array_prepend(line_numbers, -1),
        lambda current, previous: current - previous - 1,
    )
    runs = transform(
        array_compact(gaps),
        lambda gap: array_append(array_repeat(lit(False), gap), True),
    )
    return flatten(runs)


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return (doc_id, document, number, line, id) for every line. Identical lines share an `id`."""
    # Compute the key in a separate select. Alongside the explode it would be re-evaluated for every element.
    keyed_docs = documents.select("doc_id", _document_key(), "text")
    lines = keyed_docs.select(
        "doc_id",
        "document",
        posexplode(_split_lines(col("text"))).alias("number", "line"),
    )
    return lines.withColumn("id", xxhash64("line"))


def _find_line_components(
    lines: DataFrame, method: LineDedupConfig, workspace: Workspace
) -> DataFrame:
    """Cluster `tag_lines` output into the same connected components as an all-pairs comparison."""
    pairs, lines = match_pieces(lines, method.min_percent, workspace)
    candidates = prefilter_lines(lines.filter("crowded"), method.min_percent, workspace)
    candidates = workspace.keep(
        candidates.select(
            "id", "codes", _encode_words_as_chars(col("codes")).alias("spelling")
        )
    )
    bucket_components = _cluster_within_buckets(
        workspace.keep(line_buckets(candidates, method)), candidates, method, workspace
    )

    pairs = _with_lines(pairs, lines, "tag").filter(
        "one.id != other.id AND NOT (one.crowded AND other.crowded)"
    )
    edges = workspace.keep(
        _verify_pairs(
            pairs, lambda line: _encode_words_as_chars(line["codes"]), method
        ).union(bucket_components)
    )
    return connected_components(edges, workspace)


def _choose_ngram_width(max_width: int, method: LineDedupConfig) -> int:
    """Return the largest width, up to `max_width`, at which similar lines are guaranteed to share an n-gram."""
    return min(max_width, 100 // max(100 - method.min_percent, 1))


def _count_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Count each n-gram of `width` words per line, including padded n-grams at both ends."""
    starts = lines.withColumn(
        "start", explode(sequence(lit(1 - width), size("codes") - 1))
    )
    codes = (coalesce(get("codes", col("start") + i), lit(-1)) for i in range(width))
    return starts.groupBy(
        *lines.drop("codes").columns, xxhash64(*codes).alias("gram")
    ).count()


def _encode_words_as_chars(codes: Column) -> Column:
    """Encode each word as one character, so that Levenshtein distance counts word edits."""
    code_points = array_join(
        transform(codes, lambda code: lpad(F.hex(code + _FIRST_CODE), 8, "0")), ""
    )
    return decode(unhex(code_points), "UTF-32")


def _cluster_within_buckets(
    members: DataFrame, lines: DataFrame, method: LineDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return the same components as an all-pairs comparison within each bucket, without enumerating every pair.

    Each iteration samples a few `stray` members per bucket as hubs, compares them with members of other components,
    then drops them. The first hubs connect a large cluster of similar lines, leaving only the remaining `stray`
    members to process.
    """
    columns = members.columns
    members = members.withColumns({"component": col("id"), "weight": lit(1)})
    components = members.select("id", "component").limit(0)
    for iteration in count():
        members = workspace.keep(find_multi_component_buckets(members))
        if members.isEmpty():
            return components
        uniform_hash = pmod(xxhash64("bucket", "id", lit(iteration)), lit(1 << 40)) / (
            1 << 40
        )
        is_hub = col("stray") & (
            uniform_hash * col("stray_weight") < _FIRST_HUBS * _HUB_GROWTH**iteration
        )
        flagged = members.withColumn("is_hub", is_hub)
        in_large_bucket = col("bucket_weight") > _CROWD
        if iteration == 0 or members.filter(in_large_bucket).isEmpty():
            pairs = _bucket_pairs(flagged, method)
        else:
            large_bucket_members = _enrich_members(
                flagged.filter(in_large_bucket), lines, workspace
            )
            pairs = _bucket_pairs(flagged.filter(~in_large_bucket), method).union(
                _large_bucket_pairs(large_bucket_members, method)
            )
        pairs = _with_lines(pairs.distinct(), lines, "id")
        edges = workspace.keep(
            _verify_pairs(pairs, lambda line: line["spelling"], method)
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges), workspace)
        members = with_component(
            members.filter(~is_hub).select(*columns, "weight"), components
        )


def _lane_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{lane}" for lane in range(_LANES)]


def _count_exclusive_bits(one: list[str], other: list[str]) -> Column:
    """Count the bits set in `one` but not in `other`. Each implies a word missing from the other line."""
    return sum(
        expr(f"bit_count({bits} & ~{other_bits})")
        for bits, other_bits in zip(one, other)
    )


def _is_candidate_pair(
    other: str, max_overlap: Column, method: LineDedupConfig
) -> Column:
    max_size = greatest("hub.size", f"{other}.size").cast("long")
    meets_threshold = 100 * max_overlap.cast("long") >= method.min_percent * max_size
    return (col("hub.component") != col(f"{other}.component")) & meets_threshold


def _near_pairs(
    pairs: DataFrame, bits: list[str], method: LineDedupConfig
) -> DataFrame:
    """Return the ids of hub-member `pairs` that may share enough words and are in different components."""
    hub_bits, member_bits = (
        [f"{side}.{name}" for name in bits] for side in ("hub", "member")
    )
    max_overlap = least(
        col("hub.size") - _count_exclusive_bits(hub_bits, member_bits),
        col("member.size") - _count_exclusive_bits(member_bits, hub_bits),
    )
    ordered_ids = least("hub.id", "member.id").alias("one"), greatest(
        "hub.id", "member.id"
    ).alias("other")
    return pairs.filter(_is_candidate_pair("member", max_overlap, method)).select(
        *ordered_ids
    )


def _bucket_pairs(members: DataFrame, method: LineDedupConfig) -> DataFrame:
    """Join each hub to all members of its bucket and apply `_near_pairs`. Suited to small buckets or few hubs."""
    pairs = members.alias("member").join(
        members.filter("is_hub").alias("hub"), "bucket"
    )
    return _near_pairs(pairs, ["word_bits"], method)


def _enrich_members(
    members: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add a wider word bitmask (`bits_*`), bucket ordering and pivot columns to `members`.

    A line's remaining buckets are ordered by descending size: `first` is the largest, and `earlier` holds up to four
    directly preceding the current one. The pivot is the line whose id labels the member's component. `pivot_*` is
    its bitmask, and `lacks` counts the pivot bits missing from the member.
    """
    ids = members.select(explode(array("id", "component")).alias("id")).distinct()
    lane_template = "aggregate(codes, 0L, (bits, code) -> bits | shiftleft(bigint(code DIV 64 % {} = {}), code % 64)) AS {}"
    lane_exprs = (
        lane_template.format(_LANES, lane, name)
        for lane, name in enumerate(_lane_column_names("bits"))
    )
    bitmasks = workspace.keep(
        lines.join(ids, "id", "left_semi").selectExpr("id", *lane_exprs)
    )
    bucket_window = Window.partitionBy("id").orderBy(desc("bucket_weight"), "bucket")
    earlier_buckets = collect_list("bucket").over(bucket_window.rowsBetween(-4, -1))
    return workspace.keep(
        members.withColumns(
            {"first": first("bucket").over(bucket_window), "earlier": earlier_buckets}
        )
        .join(bitmasks, "id")
        .join(bitmasks.toDF("component", *_lane_column_names("pivot")), "component")
        .withColumn(
            "lacks",
            _count_exclusive_bits(
                _lane_column_names("pivot"), _lane_column_names("bits")
            ),
        )
    )


def _large_bucket_pairs(members: DataFrame, method: LineDedupConfig) -> DataFrame:
    """Return `_near_pairs` for `_enrich_members` output, without joining each hub to every member of a large bucket.

    Hubs are first joined to rings: groups of a component's members with the same size and number of missing pivot
    bits. By the triangle inequality, a hub far from the pivot cannot match any member of a ring. Pairs that also share
    an earlier bucket are handled there, since neither line is dropped from it until they are compared or connected.
    """
    ring_keys = ["bucket", "component", "size", "lacks", "first"]
    max_extra_bits = F.max(
        _count_exclusive_bits(_lane_column_names("bits"), _lane_column_names("pivot"))
    ).alias("adds")
    rings = members.groupBy(*ring_keys, *_lane_column_names("pivot")).agg(
        max_extra_bits
    )
    pivot_bits = _lane_column_names("ring.pivot")
    hub_bits = _lane_column_names("hub.bits")
    max_overlap = least(
        col("ring.size")
        - greatest(
            _count_exclusive_bits(pivot_bits, hub_bits) - col("ring.lacks"), lit(0)
        ),
        col("hub.size")
        - greatest(
            _count_exclusive_bits(hub_bits, pivot_bits) - col("ring.adds"), lit(0)
        ),
    )
    should_compare = (col("hub.first") != col("ring.first")) | (
        col("ring.first") == col("ring.bucket")
    )
    hub_ring_pairs = (
        rings.alias("ring")
        .join(members.filter("is_hub").alias("hub"), "bucket")
        .filter(should_compare & _is_candidate_pair("ring", max_overlap, method))
        .select(
            *(
                f"hub.{name}"
                for name in (
                    "id",
                    "component",
                    "size",
                    "earlier",
                    *_lane_column_names("bits"),
                )
            ),
            *(col(f"ring.{name}").alias(f"ring_{name}") for name in ring_keys),
        )
    )
    pairs = members.alias("member").join(
        hub_ring_pairs.alias("hub"),
        [expr(f"member.{name} = ring_{name}") for name in ring_keys],
    )
    return _near_pairs(
        pairs.filter(~arrays_overlap("hub.earlier", "member.earlier")),
        _lane_column_names("bits"),
        method,
    )


def _with_lines(pairs: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Join both sides of `pairs` to `lines` on `key`, adding the rows as the structs `one` and `other`."""
    pairs = pairs.toDF("one_key", "other_key")
    for side in ("one", "other"):
        pairs = pairs.join(
            lines.select(col(key).alias(f"{side}_key"), struct("*").alias(side)),
            f"{side}_key",
        )
    return pairs


def _verify_pairs(
    pairs: DataFrame, encode_line: Callable[[Column], Column], method: LineDedupConfig
) -> DataFrame:
    """Return the ids of `_with_lines` pairs within the edit distance threshold. Few pairs need `encode_line`."""
    left_codes = col("one.codes")
    right_codes = col("other.codes")
    max_size = greatest(size(left_codes), size(right_codes)).cast("long")
    max_edits = floor(max_size * (100 - method.min_percent) / 100).cast("int")

    def is_within_max_edits(encoded_pair: Column) -> Column:
        encoded_lines = encoded_pair["one"], encoded_pair["other"]
        is_similar = call_function("levenshtein", *encoded_lines, max_edits) >= 0
        for width in reversed(_PIECE_WORDS):
            is_similar = when(
                (max_size > width)
                & (_piecewise_distance(*encoded_lines, width) <= max_edits),
                True,
            ).otherwise(is_similar)
        return is_similar

    # Exact edit distance takes quadratic time, so resolve most pairs with cheaper bounds first. Word-by-word and
    # piecewise distances are upper bounds, and the number of words missing from the other line is a lower bound.
    mismatch_count = size(
        array_remove(
            zip_with(left_codes, right_codes, lambda a, b: a.eqNullSafe(b)), True
        )
    )
    encoded_pair_array = array(
        struct(*(encode_line(col(side)).alias(side) for side in ("one", "other")))
    )
    is_similar = when(mismatch_count <= max_edits, True).when(
        size(array_except(left_codes, right_codes)) > max_edits, False
    )
    verified_pairs = pairs.filter(
        is_similar.otherwise(exists(encoded_pair_array, is_within_max_edits))
    )
    return verified_pairs.select(
        col("one.id").alias("one"), col("other.id").alias("other")
    )


def _piecewise_distance(one: Column, other: Column, width: int) -> Column:
    pieces = (
        regexp_extract_all(encoded_line, lit(f".{{1,{width}}}"), 0)
        for encoded_line in (one, other)
    )
    distances = zip_with(
        *pieces, lambda a, b: levenshtein(coalesce(a, lit("")), coalesce(b, lit("")))
    )
    return aggregate(distances, lit(0), lambda total, distance: total + distance)
