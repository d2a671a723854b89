"""Readers for the input tables in a data directory. Each table is a file or directory named `<name>.parquet`."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    timestamp_seconds,
    url_decode,
    xxhash64,
)

from tapehouse.functions.clock import between_times
from tapehouse.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class DataDirOverlay:
    """A data directory with some input tables overridden by `tables`. Can be passed in place of a directory path."""

    folder: str
    tables: Mapping[str, DataFrame]

    def __str__(self) -> str:
        return self.folder


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str | DataDirOverlay, table_name: str
) -> DataFrame:
    """Read an input table with its declared schema."""
    if isinstance(data_dir, DataDirOverlay) and table_name in data_dir.tables:
        return data_dir.tables[table_name]
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table, inferring the schema from its files. A declared schema would mask missing columns as nulls."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source rejects a literal path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(get_table_path(data_dir, "{" + table_name + "}"))


def read_payloads(
    spark: SparkSession,
    data_dir: str,
    first: date | datetime | None = None,
    last: date | datetime | None = None,
) -> DataFrame:
    """Read the landed responses for runs from `first` to `last`, given as New York dates or as timestamps."""
    return read_table(spark, data_dir, "feed_payloads").filter(
        between_times(col("run_at"), first, last)
    )


def read_response_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses stored one per file, returning the same schema as `read_payloads`.

    Files are stored at `feed=<feed>/batch_id=<number>/run_at=<epoch seconds>/<source key>.<extension>` under
    `input_dir`. A retry overwrites the same file, so the path uniquely identifies the response.
    """
    files = spark.read.schema(
        "value string, feed string, batch_id long, run_at long"
    ).text(input_dir, wholetext=True)
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(
        xxhash64("_metadata.file_path").alias("payload_id"),
        "feed",
        "batch_id",
        timestamp_seconds("run_at").alias("run_at"),
        regexp_replace(file_name, r"\.[^.]*$", "").alias("source_key"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("payload"),
    )


def filter_feed(payloads: DataFrame, feed_name: str) -> DataFrame:
    """Filter responses to a single feed. The result may contain duplicates."""
    return payloads.filter(col("feed") == feed_name)


def deduplicate_responses(payloads: DataFrame, feed_name: str) -> DataFrame:
    """Deduplicate a feed's responses by `payload_id`. This shuffles the payloads, so use it only where duplicates matter."""
    return filter_feed(payloads, feed_name).dropDuplicates(["payload_id"])
