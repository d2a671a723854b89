"""Candidate pair generation for similar lines, based on shared pieces (Pass-Join, Li et al., 2011).

Each line is split into pieces: non-overlapping segments of a few words. An edit changes at most one piece, so for two
similar lines, some pieces of the longer one appear intact among the other's word n-grams. If any of those is rare, the
lines become a candidate pair. If all are common, both are flagged `crowded` for a search that does not enumerate pairs.

There is one n-gram per word, and shuffling a row for each would dominate the cost. Instead, each n-gram is packed
with its line's tag into a 64-bit entry, and entries are collected into arrays sorted to make equal n-grams adjacent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from tapehouse.llm.workspace import Workspace
from tapehouse.session import broadcast_if_small

# Words per piece, and the minimum frequency of a common n-gram (a power of two). Neither affects which lines match.
_PIECE_WORDS, _COMMON = 4, 64
# Entry layout, from high to low bits: n-gram hash prefix, line tag (size and id), and a one-bit piece flag.
_SIZE_BITS, _ID_BITS = 10, 32
_GRAM_SHIFT = _SIZE_BITS + _ID_BITS + 1
_MAX_SIZE = (1 << _SIZE_BITS) - 1
_ARRAY_ENTRIES = 1 << 16
# An n-gram this frequent in a 1/1,024 sample of lines is a hot key: it counts as common and is salted across arrays.
_SAMPLED_IDS, _HOT_USES = (0, 1 << 54), 16
# Tasks build their arrays in memory, so each reads a few small row groups. Dictionary encoding does not help hashes.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
}
_MATCHING_SPARK_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(1 << 18),
    # Without whole-stage codegen, indexing into an exploded array copies it for each element.
    "spark.sql.codegen.wholeStage": "true",
}


def tag_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Add `size` and `tag` to `lines` (id, codes, ...) and materialise them. Lines with equal tags share candidates."""
    capped_size = least("size", lit(_MAX_SIZE)).cast("long")
    tag = shiftleft(capped_size, _ID_BITS).bitwiseOR(
        col("id").bitwiseAND((1 << _ID_BITS) - 1)
    )
    return workspace.keep(
        lines.withColumn("size", F.size("codes")).withColumn("tag", tag),
        _PARQUET_WRITE_OPTIONS,
    )


def match_pieces(
    lines: DataFrame, min_percent: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (one_tag, other_tag) and the paired or `crowded` lines (tag, id, size, codes, crowded).

    Expects `tag_lines` output. Any two lines at least `min_percent` similar are paired or both flagged `crowded`.
    """
    width = _max_piece_width(min_percent)
    matches = workspace.keep(
        _matches(build_ngram_arrays(lines, width), min_percent), _MATCHING_SPARK_CONF
    )
    common_counts = matches.filter(col("other_tag").isNull()).select(
        "one_tag", "grams", col("pieces").alias("unlisted")
    )
    required_pieces = _intact_piece_count(
        _unpack_size(col("one_tag")), width, min_percent
    )
    pairs = matches.filter(col("other_tag").isNotNull()).join(
        common_counts.filter("unlisted > 0"), "one_tag", "left"
    )
    pairs = pairs.filter(
        col("pieces") + coalesce("unlisted", lit(0)) >= required_pieces
    )
    pairs = workspace.keep(pairs.select("one_tag", "other_tag"))

    short_line_tags = lines.filter(
        _min_intact_piece_count(col("size"), width, min_percent) <= 0
    ).select("tag")
    common_phrase_lines = common_counts.filter(
        col("grams")
        >= _min_intact_piece_count(_unpack_size(col("one_tag")), width, min_percent)
    )
    crowded_tags = short_line_tags.union(
        common_phrase_lines.select("one_tag")
    ).withColumn("crowded", lit(True))
    paired_tags = pairs.select(explode(array(*pairs.columns)), lit(False))
    candidate_tags = (
        crowded_tags.union(paired_tags)
        .groupBy("tag")
        .agg(F.max("crowded").alias("crowded"))
    )
    return pairs, workspace.keep(
        lines.select("tag", "id", "size", "codes").join(candidate_tags, "tag"),
        _PARQUET_WRITE_OPTIONS,
    )


def prefilter_lines(
    lines: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Filter `tag_lines` output to lines that share enough n-grams with other lines to be potential matches."""
    width = _max_piece_width(min_percent)
    # Left-padded n-grams help distinguish short lines.
    pad_size = max(width - 2, 0)
    padded = lines.withColumn("codes", concat(array_repeat(lit(-1), pad_size), "codes"))
    shared_entries = _find_shared_ngram_entries(build_ngram_arrays(padded, width))
    shared_counts = workspace.keep(
        shared_entries.groupBy(_unpack_tag(col("entry")).alias("tag")).count(),
        _MATCHING_SPARK_CONF,
    )
    unshared_count = _ngram_count(col("size") + pad_size, width) - coalesce(
        "count", lit(0)
    )
    is_candidate = unshared_count <= max_unshared_ngrams(
        col("size"), width, min_percent
    )
    return lines.join(shared_counts, "tag", "left").filter(is_candidate).drop("count")


def max_unshared_ngrams(size: Column, width: int, min_percent: int) -> Column:
    """Return the maximum number of n-grams in a line of `size` words that can be missing from a similar line.

    An edit changes up to `width` n-grams. A longer line allows more edits, but as long as `width` words allow at most
    one edit, each extra word adds at least as many n-grams as those edits remove.
    """
    return floor(size.cast("long") * width * (100 - min_percent) / 100)


def build_ngram_arrays(lines: DataFrame, width: int) -> DataFrame:
    """Hash-partition packed n-grams into sorted `entries` arrays of roughly equal size.

    All entries of an n-gram go to one array, except for hot n-grams, which are salted and get a zero hash prefix.
    """
    num_arrays = (lines.select(F.sum("size")).first()[0] or 0) // _ARRAY_ENTRIES + 1
    sample_counts = (
        _explode_ngrams(lines.filter(col("id").between(*_SAMPLED_IDS)), width)
        .groupBy("gram")
        .count()
    )
    ngrams = _explode_ngrams(lines, width).join(
        broadcast_if_small(sample_counts.filter(col("count") >= _HOT_USES)),
        "gram",
        "left",
    )
    salted_hash = shiftrightunsigned(xxhash64("tag", "start"), 64 - _GRAM_SHIFT)
    ngrams = ngrams.withColumn(
        "gram", when(col("count").isNull(), col("gram")).otherwise(salted_hash)
    )
    is_piece = (col("start") % width == 0).cast("long")
    entry = (
        col("gram")
        .bitwiseAND(-1 << _GRAM_SHIFT)
        .bitwiseOR(shiftleft("tag", 1))
        .bitwiseOR(is_piece)
    )
    # The explode keeps the entry expression out of the aggregate, where it would be interpreted instead of compiled.
    entries = ngrams.select(
        pmod("gram", lit(num_arrays)).alias("array"),
        explode(array(entry)).alias("entry"),
    )
    return (
        entries.groupBy("array")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .drop("array")
    )


def _max_piece_width(min_percent: int) -> int:
    """Return the largest piece width, up to `_PIECE_WORDS`, at which a long line has more pieces than allowed edits."""
    return min(_PIECE_WORDS, 99 // max(100 - min_percent, 1))


def _unpack_size(tag: Column) -> Column:
    return shiftright(tag, _ID_BITS)


def _unpack_tag(entry: Column) -> Column:
    return shiftright(entry.bitwiseAND((1 << _GRAM_SHIFT) - 1), 1)


def _ngram_count(size: Column, width: int) -> Column:
    """Return the number of n-grams in a line. No n-gram starts at the last word unless `width` is 1."""
    return size - int(width > 1)


def _intact_piece_count(size: Column, width: int, min_percent: int) -> Column:
    """Return the number of pieces guaranteed intact after the allowed edits, given the `size` in a line's tag."""
    intact_count = ceil(_ngram_count(size, width) / width) - floor(
        size * (100 - min_percent) / 100
    )
    return when(size < _MAX_SIZE, intact_count).otherwise(
        _min_intact_piece_count(size, width, min_percent)
    )


def _min_intact_piece_count(size: Column, width: int, min_percent: int) -> Column:
    """Return a lower bound on the pieces intact after the allowed edits, for any line of at least `size` words."""
    size = size.cast("long")
    return ceil(
        (100 * _ngram_count(size, width) - size * width * (100 - min_percent))
        / (100 * width)
    )


def _explode_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Return (tag, start, gram) for each n-gram of `width` words. N-grams may extend past the end of the line."""
    words = lines.select("tag", "codes", posexplode("codes").alias("start", "code"))
    ngram_hash = xxhash64(
        "code", *(get("codes", col("start") + i) for i in range(1, width))
    )
    return words.filter(col("start") < _ngram_count(F.size("codes"), width)).select(
        "tag", "start", ngram_hash.alias("gram")
    )


def _is_same_ngram(index: Column) -> Column:
    return shiftright(get("entries", index).bitwiseXOR(col("entry")), _GRAM_SHIFT) == 0


def _is_hot_ngram() -> Column:
    return shiftright("entry", _GRAM_SHIFT) == 0


def _find_shared_ngram_entries(ngram_arrays: DataFrame) -> DataFrame:
    """Return (entries, place, entry) for each entry whose n-gram occurs more than once."""
    entries = ngram_arrays.select(
        "entries", posexplode("entries").alias("place", "entry")
    )
    return entries.filter(
        _is_hot_ngram()
        | _is_same_ngram(col("place") - 1)
        | _is_same_ngram(col("place") + 1)
    )


def _matches(ngram_arrays: DataFrame, min_percent: int) -> DataFrame:
    """Count occurrences of rare `pieces` of `one_tag` in `other_tag`, a line of equal or slightly shorter length.

    Rows with a null `other_tag` count the common n-grams of `one_tag` (`grams`) and how many of those are `pieces`.
    """
    index, first, last, other_index = map(
        col, ("place", "first", "last", "other_place")
    )
    is_piece = col("entry").bitwiseAND(1) == 1
    # Binary search for the n-gram's first and last entries, limited to the range that a rare n-gram can span.
    shared_entries = _find_shared_ngram_entries(ngram_arrays).withColumns(
        {"first": index, "last": index}
    )
    for step in (_COMMON >> shift for shift in range(1, _COMMON.bit_length())):
        probes = {"first": first - step, "last": last + step}
        shared_entries = shared_entries.withColumns(
            {
                bound: when(_is_same_ngram(probe), probe).otherwise(col(bound))
                for bound, probe in probes.items()
            }
        )
    match_indices = when(
        _is_hot_ngram() | _is_same_ngram(first + _COMMON - 1), lit([-1])
    ).when(is_piece, sequence(first, last))
    entry_pairs = shared_entries.select(
        "entries", "entry", "place", explode(match_indices).alias("other_place")
    ).filter(other_index != index)
    tag_pairs = entry_pairs.withColumns(
        {
            "one_tag": _unpack_tag(col("entry")),
            "other_tag": _unpack_tag(get("entries", other_index)),
        }
    )
    left_tag = col("one_tag")
    right_tag = col("other_tag")
    may_be_shorter = (right_tag <= left_tag) | (_unpack_size(right_tag) == _MAX_SIZE)
    passes_length_filter = may_be_shorter & (
        100 * _unpack_size(right_tag) >= min_percent * _unpack_size(left_tag)
    )
    counts = count("*").alias("grams"), count_if(is_piece).alias("pieces")
    return (
        tag_pairs.filter(right_tag.isNull() | passes_length_filter)
        .groupBy(left_tag, right_tag)
        .agg(*counts)
    )
