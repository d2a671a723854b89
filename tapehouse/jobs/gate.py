"""Quality gate shared by batch jobs and the bar stream: validate batches, log the results, and load those that pass.

There is no signal that a batch is complete, so late-arriving data can invalidate a batch that already passed.
The affected keys are then rebuilt without that batch. Retraction happens before the new result is logged, and a
pass is logged before its rows are loaded, so an interruption never leaves rows from a batch not logged as passed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapehouse.functions.clock import get_utc_date_range
from tapehouse.operators.rows import join_skewed
from tapehouse.quality.rules import apply_quality_gate
from tapehouse.session import run_concurrently, staged
from tapehouse.storage.catalog import VERDICTS
from tapehouse.storage.spec import TableSpec
from tapehouse.storage.store import Store

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class QualityGate:
    """A job's quality gate, for rows with a `batch_id` and a timestamp column named by `at`.

    `judge` returns the validation results for the rows. `targets` pairs each table with the transform that
    builds its updates.
    """

    job: str
    judge: Transform
    targets: Sequence[tuple[TableSpec, Transform]]
    at: str = "run_at"

    def load(
        self,
        store: Store,
        df: DataFrame,
        history: Transform,
        after_load: Callable[[DataFrame], None] | None = None,
        after_retraction: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Load the batches that pass validation. `df` must contain all rows received so far for each batch.

        `history` is called only when a previously passing batch fails. It takes the rows to retract and returns
        all complete batches, from any time, that may share a key with them. `after_retraction` receives the
        retracted rows and the valid rows of that history. `after_load` receives the accepted rows.
        """
        log = store[VERDICTS]
        log.recover()
        # Stage the results first so Spark knows their size and can broadcast them when they are small enough.
        with staged(self.judge(df)) as results:
            dates = get_utc_date_range(df, self.at) if log.is_created() else ()
            if any(dates):
                newly_failed = apply_quality_gate(
                    results.filter(~col("success")), store.verdicts(self.job, *dates)
                )
                if not newly_failed.isEmpty():
                    self._retract(
                        store,
                        filter_by_batches(df, newly_failed),
                        history,
                        after_retraction,
                    )
            store.log_verdicts(self.job, results, *dates)
            accepted = apply_quality_gate(df, results)
            upserts = (
                partial(store[spec].upsert, build_updates(accepted), self.job)
                for spec, build_updates in self.targets
            )
            run_concurrently(store.spark, *upserts)
            if after_load:
                after_load(accepted)

    def _retract(
        self, store: Store, df: DataFrame, history: Transform, callback: Callable | None
    ) -> None:
        with staged(df) as retracted, staged(history(retracted)) as related:
            loaded = apply_quality_gate(related, store.verdicts(self.job))
            with staged(
                apply_quality_gate(loaded, self.judge(related))
            ) as valid_history:
                for spec, build_updates in self.targets:
                    store[spec].retract(
                        self.job, build_updates(retracted), build_updates(valid_history)
                    )
                if callback:
                    callback(retracted, valid_history)


def filter_by_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the rows whose `batch_id` appears in `batches`."""
    return join_skewed(
        df, batches.select("batch_id").distinct(), ["batch_id"], "left_semi"
    )


def filter_batches_containing(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows of each batch that has a match in `keys`, joining on all columns of `keys`."""
    return filter_by_batches(
        df, join_skewed(df, keys.distinct(), keys.columns, "left_semi")
    )
