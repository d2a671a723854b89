"""Row-level constraints for the stored tables.

Parquet does not enforce constraints, so rows are cast and validated before they are written. Invalid rows
are rejected individually, with their failing columns, instead of aborting the load.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tapehouse.functions.parsing import non_finite_to_null, nan_to_null


@dataclass(frozen=True)
class Constraints:
    """A table's column constraints beyond data types, and its default values for missing columns."""

    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)


def is_floating(data_type: DataType) -> bool:
    """Return whether a type is floating point and can therefore hold NaN."""
    return isinstance(data_type, DoubleType | FloatType)


def cast_value(source: StructField, target_type: DataType) -> Column:
    """Cast a column to `target_type`, rounding half up. NaN and values that cannot be cast become null."""
    value = (
        nan_to_null(source.name) if is_floating(source.dataType) else col(source.name)
    )
    if isinstance(source.dataType, StringType) and isinstance(
        target_type, IntegralType
    ):
        value = value.try_cast("decimal(38,0)")
    if isinstance(source.dataType, StringType) and is_floating(target_type):
        value = non_finite_to_null(value.try_cast(target_type))
    needs_rounding = isinstance(source.dataType, FractionalType) and isinstance(
        target_type, IntegralType
    )
    return (F.round(value) if needs_rounding else value).try_cast(target_type)


def _fails_cast(source: StructField, target_type: DataType) -> Column:
    value = (
        nan_to_null(source.name) if is_floating(source.dataType) else col(source.name)
    )
    if is_floating(source.dataType) and isinstance(target_type, DecimalType):
        # This range check is equivalent to attempting the cast, which is slow because it converts via a string.
        return F.abs(value) >= float(
            (10**target_type.precision - Decimal("0.5")).scaleb(-target_type.scale)
        )
    return value.isNotNull() & cast_value(source, target_type).isNull()


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Add any `schema` columns missing from `df`, filled with their default value or null."""
    missing_columns = {
        column.name: lit(defaults.get(column.name)).cast(column.dataType)
        for column in schema
        if column.name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def conform(df: DataFrame, schema: StructType, constraints: Constraints) -> DataFrame:
    """Cast `df` to `schema` and check constraints, adding an `accepted` flag and a sorted `bad_columns` array.

    Strings are never trimmed, truncated or case-converted. Columns outside the schema pass through.
    """
    df = with_defaults(df, schema, constraints.defaults)
    cast_columns, violations = {}, []
    for name in sorted(schema.names):
        source = df.schema[name]
        target_type = schema[name].dataType
        checks = []
        value = col(name)
        if source.dataType != target_type or is_floating(target_type):
            value = cast_columns[name] = cast_value(source, target_type)
            checks.append(_fails_cast(source, target_type))
        if name in constraints.required:
            checks.append(
                isnull(nan_to_null(name) if is_floating(source.dataType) else name)
            )
        if name in constraints.max_length:
            checks.append(length(value) > constraints.max_length[name])
        if name in constraints.allowed:
            checks.append(~value.isin(*constraints.allowed[name]))
        if checks:
            violations.append(when(reduce(or_, checks), name))
    accepted = coalesce(*violations, lit(None)).isNull()
    bad_columns = when(accepted, array()).otherwise(
        split(concat_ws(",", *violations), ",")
    )
    return df.withColumns(
        {**cast_columns, "accepted": accepted, "bad_columns": bad_columns}
    )
