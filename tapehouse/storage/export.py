"""Lossless CSV export of daily bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapehouse.functions.clock import between_dates
from tapehouse.schemas import INPUT_SCHEMAS
from tapehouse.storage import folders

_SUBFOLDER = "daily_bars_csv"
_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_SPARK_FILE_PREFIXES = ("part-", ".part-", "_", "._")
# Tickers may contain line breaks, so the files are not splittable: each is read by a single task.
ROWS_PER_FILE = 250_000


def export_bars(
    bars: DataFrame,
    output_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> str:
    """Write the bars from `first` to `last` as CSV files with a header, and return the export subdirectory path.

    Each file has at most `ROWS_PER_FILE` rows. Any previous export is overwritten. If the subdirectory contains
    anything else, raise `FileExistsError` without writing.
    """
    path = f"{output_dir}/{_SUBFOLDER}"
    unexpected = [
        name
        for name in folders.list_directory(bars.sparkSession, path)
        if not name.startswith(_SPARK_FILE_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of an export."
        )
    filtered_bars = bars.filter(between_dates(col("date"), first, last))
    filtered_bars.write.options(**_FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    return path


def read_exported_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export back with its original schema and values."""
    bars = (
        spark.read.schema(INPUT_SCHEMAS["daily_bars"])
        .options(**_FORMAT, multiLine=True)
        .csv(path)
    )
    # The CSV reader parses empty strings as null. Stored tickers are never null, so restore the empty string.
    return bars.fillna({"ticker": ""})
