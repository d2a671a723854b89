"""The ticker universe: the set of tickers to collect data for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tapehouse.sources import members


def get_active_tickers(universe: DataFrame) -> DataFrame:
    """Return the distinct tickers with an active row. The input may contain duplicates and nulls."""
    return (
        universe.filter(col("is_active") & col("ticker").isNotNull())
        .select("ticker")
        .distinct()
    )


def refresh_universe(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Return one row per ticker in the latest member lists or the existing universe, with membership flags.

    Index members and the extra liquid stocks are active. Tickers removed from those lists are kept as inactive.
    """

    def is_member_of(*list_names: str) -> Column:
        return count_if(col("list_name").isin(*list_names)) > 0

    member_lists = payloads.filter(col("feed") == members.FEED)
    latest_lists = member_lists.filter(
        col("run_at") == member_lists.agg(F.max("run_at")).scalar()
    )
    index_names = (members.BROAD_INDEX, members.BROAD_FALLBACK)
    selected_lists = latest_lists.filter(
        col("source_key").isin(
            *index_names, members.EXTRA_LIQUID, members.LIQUID_OPTIONS
        )
    )
    return (
        members.get_effective_symbols(selected_lists)
        .unionByName(
            universe.select("ticker", "is_active").dropna(subset="ticker"),
            allowMissingColumns=True,
        )
        .groupBy(members.hyphenate_ticker("ticker").alias("ticker"))
        .agg(
            is_member_of(*index_names).alias("in_index"),
            is_member_of(members.EXTRA_LIQUID).alias("is_extra"),
            is_member_of(members.LIQUID_OPTIONS).alias("has_options"),
            is_member_of(*index_names, members.EXTRA_LIQUID).alias("is_active"),
            (count_if("is_active") > 0).alias("was_active"),
        )
    )
