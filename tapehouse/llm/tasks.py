"""Helpers for running NumPy kernels in Spark tasks on slices of bounded size."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Kernels use tens of bytes of memory per byte of text, and run fastest when that fits in the CPU cache.
SLICE_BYTES = 1 << 19


class _PickleByValue:
    """A wrapper that unpickles as its value. Broadcasts use plain pickle, which would import the value's class."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker receives it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `max_bytes` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF. It takes a slice of texts and returns one value per text."""

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, iter_text_slices(texts, max_bytes))
            pa.default_memory_pool().release_unused()

    return apply_kernel(text)


def map_text_partitions(
    kernel: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    texts: DataFrame,
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each partition of a single-column text DataFrame, passing the texts in slices."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return kernel(
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch.column(0))
        )

    return texts.mapInArrow(process_partition, schema)
