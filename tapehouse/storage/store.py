"""Access to all tables stored under one root directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapehouse.functions.clock import between_times
from tapehouse.sources.tables import DataDirOverlay, read_table, get_table_path
from tapehouse.storage import catalog, folders
from tapehouse.storage.spec import TableSpec
from tapehouse.storage.table import Table

_LOG_COLUMN_MAPPING = {
    "validated_at": "validation_timestamp",
    "success": "validation_success",
}


class Store:
    """The tables under `root`, which must be a directory accessible to every executor.

    If `data_dir` is given, it seeds the bars, dividends, splits, indicators, calendar and universe tables,
    and its logs are included when reading the store's logs. The store never writes to `data_dir`.
    """

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None):
        self.spark = spark
        self.root = root
        self._data_dir = data_dir

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            self.root,
            spec,
            self._input(spec.name) if spec in catalog.SEEDED_TABLES else None,
        )

    def log_verdicts(
        self,
        job_name: str,
        verdicts: DataFrame,
        first: date | None = None,
        last: date | None = None,
    ) -> None:
        """Log one validation result per batch of a job, replacing any previous result for that batch.

        A batch that has received more data gets a later validation timestamp, so its previous result may be in another
        monthly partition. Pass the batches' UTC date range as `first` and `last` to scan only those months.
        """
        log_table = self[catalog.VERDICTS]
        log_table.recover()
        keyed_verdicts = verdicts.withColumns(
            {"dag_id": lit(job_name), "run_id": col("batch_id").cast("string")}
        )
        entries = keyed_verdicts.withColumnsRenamed(_LOG_COLUMN_MAPPING).selectExpr(
            *log_table.spec.schema.names
        )
        log_table.substitute(
            log_table.read(first, last).join(
                entries, list(log_table.spec.keys), "left_semi"
            ),
            entries,
        )

    def verdicts(
        self, job_name: str, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Return a job's validation results for a UTC date range, with the column names `log_verdicts` accepts."""
        entries = (
            self[catalog.VERDICTS].read(first, last).filter(col("dag_id") == job_name)
        )
        renamed = entries.withColumnsRenamed(
            {log_name: name for name, log_name in _LOG_COLUMN_MAPPING.items()}
        )
        return renamed.selectExpr(
            "bigint(run_id) AS batch_id", "* EXCEPT (dag_id, run_id)"
        )

    def quality_log(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Return all jobs' validation results for a UTC date range, including history from the data directory."""
        entries = self._continuing(
            "quality_log", self[catalog.VERDICTS].read(first, last)
        )
        return entries.filter(
            between_times(col("validation_timestamp"), first, last, UTC)
        )

    def metric_history(self) -> DataFrame:
        """Return the store's metrics, including history from the data directory."""
        return self._continuing("metric_history", self[catalog.METRICS].read())

    def with_landed(self, payloads: DataFrame) -> DataFrame:
        """Union `payloads` with all responses landed in the data directory. The result may contain duplicates."""
        return self._continuing("feed_payloads", payloads)

    def as_input(self) -> DataDirOverlay:
        """Return a data directory overlay that lets predefined queries read the tables loaded by the jobs."""
        tables = {spec.name: self[spec].read() for spec in catalog.SEEDED_TABLES}
        tables |= {
            "quality_log": self.quality_log(),
            "metric_history": self.metric_history(),
        }
        return DataDirOverlay(self._data_dir, tables)

    @contextmanager
    def changes(self, target: TableSpec, *sources: TableSpec) -> Iterator[set[str]]:
        """Yield the partitions of `sources` written since `target` last processed them, and mark them processed on success."""
        pending_markers = {}
        for table in (self[spec] for spec in sources):
            table.recover()
            for partition, path in table.partitions().items():
                marker = f"{self[target].path}/_derived_from/{folders.listing_digest(self.spark, path)}-{partition}"
                if not folders.exists(self.spark, marker):
                    pending_markers[marker] = partition
        self[target].recover()
        yield set(pending_markers.values())
        for marker in pending_markers:
            folders.touch_file(self.spark, marker)

    def _continuing(self, table_name: str, df: DataFrame) -> DataFrame:
        history = self._input(table_name)
        return (
            df if history is None else history.unionByName(df, allowMissingColumns=True)
        )

    def _input(self, table_name: str) -> DataFrame | None:
        if self._data_dir is None or not folders.exists(
            self.spark, get_table_path(self._data_dir, table_name)
        ):
            return None
        return read_table(self.spark, self._data_dir, table_name)
