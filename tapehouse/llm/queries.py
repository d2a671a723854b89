"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from tapehouse.llm import (
    decontamination,
    licenses,
    line_dedup,
    minhash,
    neighbours,
    packing,
    sharding,
    tokens,
    toxicity,
    url_filter,
    warc,
)
from tapehouse.session import checkpoint, new_scratch_path
from tapehouse.sources.tables import read_with_inferred_schema

QUERY_EVERY, NEIGHBOURS = 20, 20
FOLDS = 5
SEQUENCE_TOKENS = 4096
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 16
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return minhash.find_near_duplicate_groups(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, by inner product, of each embedding whose id is divisible by 20."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search_index(
        neighbours.build_index(embeddings), queries, NEIGHBOURS
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. `score` is the fraction of its words that they cover.

    The base columns describe mentions of license family names. `labels` also includes matched texts and notices.
    """
    scanned_df = licenses.scan_licenses(
        read_with_inferred_schema(spark, data_dir, "documents")
    ).select("doc_id", "licenses.*")
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(*licenses.FAMILY_NAMES)
    )
    return scanned_df.withColumn("named", family_matches).select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.first_word").alias("first_word"),
        array_max("named.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("named.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        col("coverage").alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    documents, benchmark = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        size("leaks").alias("n_items"),
        concat_ws(",", "leaks.item_id").alias("items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels in the `held_out` fold (20%) are reserved for evaluation."""
    scored_df = toxicity.score_toxicity(
        read_with_inferred_schema(spark, data_dir, "documents"),
        toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents and labels in `data_dir`, excluding the held-out labels."""
    documents, labels = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines, and the number removed."""
    return line_dedup.drop_duplicate_lines(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    return packing_manifest(read_with_inferred_schema(spark, data_dir, "documents"))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack `documents`, replacing each piece's token ids with a checksum."""
    tokenizer_path = tokens.vocabulary_path(VOCABULARY, tokenizer_dir)
    pieces = tokens.tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict under `URL_RULES` and the matching rule. Unmatched pages are allowed."""
    pages = read_with_inferred_schema(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory, read them back and report each page's record."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(
        read_with_inferred_schema(spark, data_dir, "pages"), archive_dir
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_cols)
    records = checkpoint(
        records.select(
            "page_id", "record_id", "record_type", "refers_to", *payload_cols
        )
    )
    return warc.resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned to if one more were added."""
    content = coalesce("text", lit("")).cast("binary")
    documents = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        documents, "doc_id", sharding.equal_shard_weights(SHARDS)
    )
    return sharded_df.withColumn(
        "grown_shard",
        sharding.shard_for_key(col("doc_id"), sharding.equal_shard_weights(SHARDS + 1)),
    )
