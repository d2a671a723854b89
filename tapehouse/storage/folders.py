"""Directory and marker file utilities for any file system Spark is configured to use."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the file names in a directory. Spark's file names are unique per write, so any write changes the digest."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    # Fetch the listing as a single string to avoid several JVM calls per file.
    file_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        .toString(file_paths)
        .removesuffix("}")
    )
    names = sorted(file_path.rpartition("/")[2] for file_path in listing.split(","))
    return hashlib.sha256("/".join(names).encode()).hexdigest()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_file(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a file within one file system. The target path must not already exist."""
    (fs, source), (_, target) = resolve_hadoop_path(
        spark, source_path
    ), resolve_hadoop_path(spark, target_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not move {source_path} to {target_path}.")


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary directory path. It is deleted on success and kept on failure for a rerun to inspect."""
    path = f"{parent}/{uuid.uuid4().hex}"
    yield path
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
