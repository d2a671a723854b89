"""Table specifications and partitioning schemes."""

from dataclasses import dataclass, field
from datetime import UTC, date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    substring_index,
    trunc,
)
from pyspark.sql.types import StructType

from tapehouse.functions.clock import between_dates, between_times, utc_date
from tapehouse.operators.merge import build_metadata_schema
from tapehouse.quality.constraints import Constraints, conform
from tapehouse.schemas import DATE, STRING


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitioning by the "day", "month" or "year" of the date or UTC timestamp column `source`."""

    name: str
    source: str
    kind = DATE

    def day(self, schema: StructType) -> Column:
        """Return the source column as a date, using UTC for timestamps."""
        return (
            col(self.source)
            if schema[self.source].dataType == DATE
            else utc_date(self.source)
        )

    def period(self, day: Column) -> Column:
        """Truncate `day` to the start of its period."""
        return day if self.name == "day" else trunc(day, self.name)

    def value(self, schema: StructType) -> Column:
        """Return the partition value for each row."""
        return self.period(self.day(schema))

    def start(self) -> Column:
        """Return the period start date from a stored row's partition column."""
        return col(self.name)

    def within(
        self, schema: StructType, first: date | None, last: date | None
    ) -> Column:
        """Build a predicate for rows from `first` to `last` that prunes both partitions and row groups."""
        source = col(self.source)
        is_date = schema[self.source].dataType == DATE
        row_filter = (
            between_dates(source, first, last)
            if is_date
            else between_times(source, first, last, UTC)
        )
        predicate = row_filter & between_dates(self.start(), None, last)
        return (
            predicate
            if first is None
            else predicate & (self.start() >= self.period(lit(first)))
        )


@dataclass(frozen=True)
class MonthTickerPartitioning(PeriodPartitioning):
    """Partitioning by month and ticker hash bucket, e.g. `2026-03-01_5`, so updating a ticker rewrites only its bucket."""

    buckets: int
    kind = STRING

    def bucket(self) -> Column:
        """Return the hash bucket of each row's ticker."""
        return pmod(F.hash("ticker"), lit(self.buckets)).cast(STRING)

    def period(self, day: Column) -> Column:
        return trunc(day, "month")

    def value(self, schema: StructType) -> Column:
        return concat_ws("_", super().value(schema), self.bucket())

    def start(self) -> Column:
        return substring_index(self.name, "_", 1).cast(DATE)


@dataclass(frozen=True)
class ExpressionPartitioning:
    """Partitioning by a low-cardinality SQL `expression`, which must return plain words or numbers and never null."""

    name: str
    expression: str
    kind = STRING

    def value(self, schema: StructType) -> Column:
        """Return the partition value for each row."""
        return expr(self.expression).cast(STRING)


# For tables with one row per ticker, where every load touches the whole table. The partition still has multiple files.
SINGLE_PARTITION = ExpressionPartitioning("edition", "'current'")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partition layout.

    `replaced` lists the columns that an upsert overwrites; if it is empty, the table does not support upserts.
    Tables that support upserts are partitioned by the period of a date or timestamp key column.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    layout: PeriodPartitioning | ExpressionPartitioning
    replaced: tuple[str, ...] = ()
    constraints: Constraints = field(default_factory=Constraints)

    @property
    def stored_schema(self) -> StructType:
        """The physical schema of the data files, including any upsert metadata columns."""
        return StructType(
            [
                *self.schema,
                *(
                    build_metadata_schema(self.schema, self.replaced)
                    if self.replaced
                    else ()
                ),
            ]
        )

    def partition(self) -> Column:
        """Return the partition column expression."""
        return self.layout.value(self.schema).alias(self.layout.name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast rows to the table schema and validate its constraints, adding `accepted` and `bad_columns`."""
        return conform(df, self.schema, self.constraints)
