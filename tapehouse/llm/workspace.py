"""Staging of intermediate tables for multi-step operators."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame

from tapehouse.session import staged

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ExitStack):
    """Context manager that stages tables in shared storage, where they survive executor loss, until it exits."""

    def keep(
        self, df: DataFrame, conf_overrides: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialise `df` and truncate its lineage. Its shuffle files are no longer needed and are removed immediately.

        `conf_overrides` apply to the session only while this table is computed and written.
        """
        conf = df.sparkSession.conf
        with ExitStack() as restore_stack:
            for key, value in {
                _SHUFFLE_CLEANUP_KEY: "true",
                **(conf_overrides or {}),
            }.items():
                if (previous_value := conf.get(key, None)) is None:
                    restore_stack.callback(conf.unset, key)
                else:
                    restore_stack.callback(conf.set, key, previous_value)
                conf.set(key, value)
            return self.enter_context(staged(df))
