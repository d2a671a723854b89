"""A keyed table stored as a directory of Parquet partitions, readable by any Parquet reader.

A write reads the affected partitions, merges the incoming rows as a DataFrame, and saves the result with
Spark's dynamic partition overwrite; rows that change no existing row are simply appended. Other
partitions are neither read nor written.

A table supports one writer at a time, and the overwrite is not atomic across partitions. Merged rows are
therefore staged in the table's `_pending` directory first, and every write is idempotent: rerun it if interrupted.
"""

from collections.abc import Sequence, Set
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tapehouse.operators import merge
from tapehouse.quality.constraints import with_defaults
from tapehouse.schemas import extend_schema
from tapehouse.session import staged
from tapehouse.storage import folders
from tapehouse.storage.spec import TableSpec

# Large enough that the table partitions of one write rarely hash together. It does not limit the number of tasks.
_SHUFFLE_SLOTS = 512


def _build_cast_expressions(df: DataFrame, schema: StructType) -> list[str]:
    """Build a SQL cast for each column of `schema`, using null for columns missing from `df`."""
    input_columns = df.columns
    return [
        f"CAST({c.name if c.name in input_columns else 'NULL'} AS {c.dataType.simpleString()}) {c.name}"
        for c in schema
    ]


class Table:
    """The table defined by `spec`, stored in its own directory under `root`.

    Before the first write, reads return `initial`, or no rows. The first write also persists the initial rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._initial = initial
        self._folder_column = spec.layout.name

    def read(
        self,
        first: date | None = None,
        last: date | None = None,
        with_partition: bool = False,
    ) -> DataFrame:
        """Return the current rows, pruning partitions to the date range if given. Read again after a write."""
        df = self._scan()
        if first or last:
            df = df.filter(self.spec.layout.within(self.spec.schema, first, last))
        return df.selectExpr(
            *self.spec.schema.names, *[self._folder_column] * with_partition
        )

    def is_created(self) -> bool:
        """Return whether the table has been written to."""
        return folders.exists(self.spark, f"{self.path}/_CREATED")

    def partitions(self) -> dict[str, str]:
        """Map each written partition's value, as a string, to its directory."""
        parsed_names = (
            name.partition("=")
            for name in folders.list_directory(self.spark, self.path)
        )
        return {
            value: self._folder(value)
            for column, _, value in parsed_names
            if column == self._folder_column
        }

    def rows_in(self, partitions: Set[str]) -> DataFrame:
        """Read the given partitions, including metadata columns, without listing the files of other partitions."""
        if not self.is_created():
            return self._scan().filter(
                col(self._folder_column).cast("string").isin(*partitions)
            )
        paths = [
            path
            for path in map(self._folder, sorted(partitions))
            if folders.exists(self.spark, path)
        ]
        return self._files(paths)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in `keys_df`, including metadata columns. For the table's writer only."""
        return self._stored_around(keys_df).join(
            keys_df, list(self.spec.keys), "left_semi"
        )

    def upsert(self, updates_df: DataFrame, gate: str | None = None) -> None:
        """Upsert rows that have a `version` column. Missing columns take the table's defaults.

        A job that may need to `retract` the rows passes its name as `gate`. The cost of a load with only new keys,
        such as the next poll of a day, depends only on the size of that load.
        """
        updates_df = self._as_updates(updates_df, gate)
        keys = self.spec.keys
        if not self.is_created():
            self._write(
                merge.upsert(
                    self._stored_around(updates_df),
                    updates_df,
                    keys,
                    self.spec.replaced,
                )
            )
            return
        with staged(updates_df, self.spark) as incoming_df:
            stored_df = self._stored_around(incoming_df)
            if self._share_a_key(stored_df, incoming_df):
                self._write(
                    merge.upsert(stored_df, incoming_df, keys, self.spec.replaced)
                )
            else:
                self._append(
                    merge.upsert(
                        stored_df.limit(0), incoming_df, keys, self.spec.replaced
                    )
                )

    def retract(self, gate: str, rejected_df: DataFrame, valid_df: DataFrame) -> None:
        """Roll back a gate's rejected updates, rebuilding their keys from other writers' data and its valid updates."""
        keys = list(self.spec.keys)
        affected_df = self.matching(rejected_df)
        restored_df = merge.roll_back_gate_writes(
            affected_df, gate, rejected_df, keys, self.spec.replaced
        )
        if self._initial is not None:
            initial_df = self._as_stored(self._initial).join(
                rejected_df, keys, "left_semi"
            )
            restored_df = restored_df.unionByName(
                merge.get_new_rows(restored_df, initial_df, keys).drop(
                    self._folder_column
                )
            )
        replay_df = self._as_updates(valid_df, gate).join(
            rejected_df, keys, "left_semi"
        )
        self.substitute(
            affected_df, merge.upsert(restored_df, replay_df, keys, self.spec.replaced)
        )

    def insert_if_absent(self, df: DataFrame) -> None:
        """Insert rows with new keys, leaving stored rows unchanged. Keys must be unique in `df`."""
        if self._is_blank():
            self._write(self._completed(df))
            return
        with staged(self._completed(df), self.spark) as incoming_df:
            stored_df = self._stored_around(incoming_df)
            new_df = merge.get_new_rows(stored_df, incoming_df, self.spec.keys)
            if self.is_created():
                self._append(new_df)
            else:
                self._write(stored_df.unionByName(new_df, allowMissingColumns=True))

    def replace(self, df: DataFrame, by: Sequence[str] | None = None) -> None:
        """Write `df`, replacing stored rows in the same partition that match on the key, or on `by` if given."""
        if self._is_blank():
            self._write(self._completed(df))
            return
        # A stateful stream's session has adaptive query execution disabled, so merge in the table's own session.
        with staged(self._completed(df), self.spark) as incoming_df:
            self._write(
                merge.replace_matching(
                    self._stored_around(incoming_df), incoming_df, by or self.spec.keys
                )
            )

    def replace_partitions(
        self, df: DataFrame, partitions: Set[str] = frozenset()
    ) -> None:
        """Overwrite every partition present in `df`, and truncate any others listed in `partitions`."""
        self._adopt_initial_rows()
        self._write(self._completed(df), partitions)

    def substitute(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the stored rows in `old_df` and insert `new_df`. The two may be in different partitions."""
        if self._is_blank():
            self._write(new_df)
            return
        self._adopt_initial_rows()
        with staged(old_df) as deletes_df, staged(new_df) as inserts_df:
            affected_partitions = self._partitions_of(deletes_df) | self._partitions_of(
                inserts_df
            )
            retained_df = self.rows_in(affected_partitions).join(
                deletes_df, list(self.spec.keys), "left_anti"
            )
            self._write(
                retained_df.unionByName(inserts_df, allowMissingColumns=True),
                affected_partitions,
            )

    def recover(self) -> None:
        """Finish any write that was interrupted while overwriting partitions. For the table's writer only."""
        for name in folders.list_directory(self.spark, f"{self.path}/_pending"):
            staging_dir = f"{self.path}/_pending/{name}"
            if {"ready", "done"}.intersection(
                folders.list_directory(self.spark, staging_dir)
            ) == {"ready"}:
                self._swap_in(staging_dir)

    def _is_blank(self) -> bool:
        self.recover()
        return self._initial is None and not self.is_created()

    def _adopt_initial_rows(self) -> None:
        if not self._is_blank() and not self.is_created():
            self._write(self._initial)

    def _share_a_key(self, stored_df: DataFrame, updates_df: DataFrame) -> bool:
        keys = list(self.spec.keys)
        time_column = self.spec.layout.source
        recent_df = stored_df.filter(
            col(time_column) >= updates_df.agg(F.min(time_column)).scalar()
        )
        return not recent_df.join(updates_df.select(keys).distinct(), keys).isEmpty()

    def _completed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        filled_df = with_defaults(df, self.spec.schema, self.spec.constraints.defaults)
        return filled_df.selectExpr(
            *_build_cast_expressions(filled_df, self.spec.schema), *extra_columns
        )

    def _as_updates(self, df: DataFrame, gate: str | None) -> DataFrame:
        return self._completed(df, "version").withColumn(
            "gate", lit(gate).cast("string")
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *_build_cast_expressions(df, self.spec.stored_schema)
        ).select("*", self.spec.partition())

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self._folder_column}={partition}"

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return set(
            df.agg(collect_set(self.spec.partition()).cast("array<string>")).first()[0]
        )

    def _stored_around(self, df: DataFrame) -> DataFrame:
        """Return the rows to merge `df` with: those in its partitions, or all initial rows before the first write."""
        self.recover()
        stored_df = (
            self.rows_in(self._partitions_of(df)) if self.is_created() else self._scan()
        )
        return stored_df.drop(self._folder_column)

    def _files(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._as_stored(self.spark.range(0).limit(0))
        schema = extend_schema(
            self.spec.stored_schema, **{self._folder_column: self.spec.layout.kind}
        )
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _scan(self) -> DataFrame:
        if self.is_created():
            return self._files([self.path])
        return (
            self._files([]) if self._initial is None else self._as_stored(self._initial)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced_df = self._as_stored(df).hint(
            "rebalance", _SHUFFLE_SLOTS, self._folder_column
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            self._folder_column, *self.spec.keys
        )
        return sorted_df.write.partitionBy(self._folder_column)

    def _write(self, df: DataFrame, partitions: Set[str] = frozenset()) -> None:
        if not self.is_created():
            self._overwrite(df)
            return
        with folders.working_folder(self.spark, f"{self.path}/_pending") as staging_dir:
            self._as_stored(df).write.parquet(f"{staging_dir}/rows")
            for partition in partitions:
                folders.touch_file(self.spark, f"{staging_dir}/partitions/{partition}")
            folders.touch_file(self.spark, f"{staging_dir}/ready")
            self._swap_in(staging_dir)

    def _swap_in(self, staging_dir: str) -> None:
        staged_df = self.spark.read.schema(self.spec.stored_schema).parquet(
            f"{staging_dir}/rows"
        )
        self._overwrite(staged_df)
        # Dynamic overwrite skips partitions that receive no rows, so truncate those by writing an empty file.
        if partitions := set(
            folders.list_directory(self.spark, f"{staging_dir}/partitions")
        ):
            for empty_partition in (
                partitions & self.partitions().keys()
            ) - self._partitions_of(staged_df):
                staged_df.limit(0).write.parquet(
                    self._folder(empty_partition), mode="overwrite"
                )
        folders.touch_file(self.spark, f"{staging_dir}/done")

    def _overwrite(self, df: DataFrame) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        folders.touch_file(self.spark, f"{self.path}/_CREATED")

    def _append(self, df: DataFrame) -> None:
        """Append via a staging directory, as appending in place would publish task files left by a killed append."""
        with folders.working_folder(self.spark, f"{self.path}/_pending") as staging_dir:
            self._writer(df).parquet(staging_dir)
            for file in folders.matching(
                self.spark, f"{staging_dir}/{self._folder_column}=*/part-*"
            ):
                folders.move_file(
                    self.spark, file, "/".join([self.path, *file.split("/")[-2:]])
                )
