"""Default dates and scratch store for the predefined queries."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tapehouse.session import new_scratch_path
from tapehouse.storage.store import Store

# Queries never read the system clock, so results are reproducible. Pass `as_of` or explicit dates to override.
AS_OF = datetime(2026, 3, 13, 20, 25, tzinfo=UTC)
TODAY = AS_OF.date()
THIS_YEAR_START = date(AS_OF.year, 1, 1)
LAST_YEAR_START = date(AS_OF.year - 1, 1, 1)
LAST_YEAR_END = date(AS_OF.year - 1, 12, 31)


def create_scratch_store(spark: SparkSession, data_dir: str | None = None) -> Store:
    """Create a store in the shared directory, seeded from the tables in `data_dir` if given, otherwise empty."""
    return Store(spark, new_scratch_path(spark), data_dir)
