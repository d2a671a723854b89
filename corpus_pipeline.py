"""Preprocess a raw corpus into packed training sequences.

Each stage consumes the output of the previous stage. All but the last preserve the schema of the documents
table. The last returns a manifest with the position of each document chunk in the packed sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tapehouse.llm import decontamination, line_dedup, minhash, queries, toxicity
from tapehouse.llm.workspace import Workspace
from tapehouse.session import build_session, new_scratch_path
from tapehouse.sources.tables import read_with_inferred_schema


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Null or empty text has no features, so it is kept unless most such training examples were labelled toxic.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then recompute `n_chars` and drop documents left blank.

    Documents with no lines removed pass through unchanged, including duplicate rows and null or empty text.
    """
    metadata = struct("*").dropFields("text").alias("row")
    deduplicated = line_dedup.drop_duplicate_lines(
        docs.select("doc_id", "text", metadata)
    )
    is_unchanged = col("lines_removed") == 0
    updated_columns = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    }
    columns = (
        updated_columns.get(name, col("row")[name]).alias(name) for name in docs.columns
    )
    return deduplicated.filter(is_unchanged | col("text").rlike(r"\S")).select(*columns)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest doc_id.

    Documents with no words are not clustered and are always kept, as are rows with a null doc_id.
    """
    return minhash.drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenise each row and pack its chunks into training sequences. Null or empty text yields one EOS token."""
    return queries.packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materialising each stage's output as Parquet.

    The result goes to the new directory `output`, by default a shared scratch path. Intermediate data is deleted.
    """
    output = output or new_scratch_path(spark)
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output, mode="errorifexists")
    return spark.read.parquet(output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
