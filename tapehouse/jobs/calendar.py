"""Add holidays and trading days to the stored calendar without modifying existing dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tapehouse.operators.rows import get_first_per_key
from tapehouse.session import checkpoint
from tapehouse.storage.catalog import CALENDAR
from tapehouse.storage.store import Store


def add_days(store: Store, input_days: DataFrame) -> DataFrame:
    """Insert missing dates and return the full calendar, with the new rows flagged as `added`.

    Columns missing from `input_days` use their defaults. For duplicate dates, a market closure takes precedence.
    An invalid row raises ValueError, since all downstream jobs on the store depend on this table.
    """
    table = store[CALENDAR]
    conformed = CALENDAR.conform(input_days)
    if invalid_row := conformed.filter("NOT accepted").first():
        raise ValueError(
            f"The calendar row for {invalid_row.date} has a bad {' and '.join(invalid_row.bad_columns)}."
        )
    table.recover()
    existing_dates = checkpoint(table.read().select("date", lit(False).alias("added")))
    table.insert_if_absent(
        get_first_per_key(conformed, CALENDAR.keys, *CALENDAR.schema.names)
    )
    return table.read().join(existing_dates, "date", "left").fillna({"added": True})
