"""Upserts and other merges by key.

DataFrames are unordered, so last-write-wins semantics need an explicit ordering. Every update has a
`version`, and each stored row records the version that wrote it. This makes merges idempotent and
commutative: loads can be repeated, split or run out of order and still produce the same table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, xxhash64
from pyspark.sql.types import StructField, StructType

from tapehouse.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, extend_schema, schema_of

_VERSION_SCHEMA = schema_of(at=TIMESTAMP, id=LONG, position=LONG)


def build_metadata_schema(schema: StructType, update_cols: Sequence[str]) -> StructType:
    """Build the schema of the metadata columns that upserts add to a table.

    These columns are null in rows not written by an upsert: any update overwrites such rows, but never changes
    their `created_at`. `gate` is the job whose validation accepted the values, if any. `runner_up` holds the
    highest-versioned values from any other writer, which are restored if that validation result is reversed.
    """
    write = extend_schema(
        StructType([schema[name] for name in update_cols]),
        version=_VERSION_SCHEMA,
        gate=STRING,
    )
    return schema_of(
        version=_VERSION_SCHEMA, gate=STRING, runner_up=write, created_by_upsert=BOOLEAN
    )


def build_version(
    ts: Column | str, delivery_id: Column | str, position: Column | None = None
) -> Column:
    """Build the `version` struct that orders updates by timestamp, delivery id, then position in the delivery."""
    return (
        struct(ts, delivery_id, lit(0) if position is None else position)
        .cast(_VERSION_SCHEMA)
        .alias("version")
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Upsert a single writer's `updates` into `target` by key.

    For matched rows, `update_cols` take the values of the highest version, including nulls, and the other
    columns are unchanged. An inserted row gets the earliest `created_at` of all its updates.

    `updates` has the table's columns, a `version` and optionally a `gate`. `target` may lack the metadata columns.
    """
    metadata = build_metadata_schema(target.schema, update_cols)
    target, updates = _with_missing_columns(target, metadata), _with_missing_columns(
        updates, [metadata["gate"]]
    )
    value_cols = [
        name
        for name in target.columns
        if name not in (*keys, "created_at", "created_by_upsert", "runner_up")
    ]
    # Put a hash of the key first so the aggregation and join sorts compare a single number per row.
    key_hash = xxhash64(*keys).alias("key_hash")
    latest_updates = updates.groupBy(key_hash, *keys).agg(
        max_by(struct(*value_cols), "version").alias("update"),
        F.min("created_at").alias("first_seen"),
    )

    def supersedes(version_col: str) -> str:
        return f"(update IS NOT NULL AND ({version_col} IS NULL OR update.version >= {version_col}))"

    is_new = "is_stored IS NULL"
    versioned_cols = metadata["runner_up"].dataType.names
    merge_exprs = {
        **{name: f"if({is_new}, update.{name}, {name})" for name in value_cols},
        **{
            name: f"if({supersedes('version')}, update.{name}, {name})"
            for name in versioned_cols
        },
        "runner_up": f"""CASE WHEN {is_new} OR gate <=> update.gate THEN runner_up
            WHEN {supersedes("version")} THEN struct({", ".join(versioned_cols)})
            WHEN {supersedes("runner_up.version")} THEN struct({", ".join(f"update.{name}" for name in versioned_cols)})
            ELSE runner_up END""",
        "created_by_upsert": f"{is_new} OR created_by_upsert",
        "created_at": f"if({is_new} OR created_by_upsert, least(created_at, first_seen), created_at)",
    }
    return (
        target.select("*", key_hash, lit(True).alias("is_stored"))
        .join(latest_updates, ["key_hash", *keys], "full_outer")
        .selectExpr(
            *[f"{merge_exprs.get(name, name)} AS {name}" for name in target.columns]
        )
    )


def roll_back_gate_writes(
    target: DataFrame,
    gate: str,
    rejected_updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Roll back the writes of `gate`, restoring other writers' values and dropping rows that only `gate` wrote.

    If one of the `rejected_updates` created a row, its `created_at` is reset to the time of the remaining write.
    """
    is_gate_write = col("gate").eqNullSafe(gate)
    runner_up = col("runner_up")
    versioned_cols = (*update_cols, "version", "gate")
    restored = {
        name: when(is_gate_write, runner_up[name]).otherwise(col(name))
        for name in versioned_cols
    }
    restored["runner_up"] = when(
        ~is_gate_write & ~runner_up["gate"].eqNullSafe(gate), runner_up
    )
    created_by_rejected = col("created_by_upsert") & (
        col("created_at") == col("first_spoiled")
    )
    restored["created_at"] = when(
        created_by_rejected, restored["version"]["at"]
    ).otherwise(col("created_at"))
    earliest_rejected = rejected_updates.groupBy(*keys).agg(
        F.min("created_at").alias("first_spoiled")
    )
    retained = target.filter(~is_gate_write | runner_up.isNotNull()).join(
        earliest_rejected, list(keys), "left"
    )
    return retained.withColumns(restored).select(target.columns)


def _with_missing_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in fields
        if field.name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def get_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `source` rows whose key is not in `target`."""
    return source.join(target, list(keys), "left_anti")


def replace_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the `target` rows that match `source` on `keys`, then append all `source` rows."""
    return target.join(source, list(keys), "left_anti").unionByName(
        source, allowMissingColumns=True
    )
