"""Command-line interface for running batch jobs, streams, SQL and built-in queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tapehouse import sql_api
from tapehouse.functions.clock import MARKET_ZONE, between_times
from tapehouse.jobs import (
    backfill,
    calendar,
    catch_up,
    corporate_actions,
    daily_bars,
    daily_metrics,
    economic_indicators,
    load_report,
    loads,
    lookups,
    momentum,
    option_chains,
    publish,
    universe,
)
from tapehouse.plans import analytics, feeds, jobs, models, quality, serving, streams
from tapehouse.session import build_session
from tapehouse.sources.tables import (
    read_payloads,
    read_table,
    read_tables,
    stream_table,
)
from tapehouse.storage.catalog import BARS
from tapehouse.storage.export import export_bars
from tapehouse.storage.store import Store
from tapehouse.streaming import (
    bar_upserts,
    latest_prices,
    option_snapshots,
    request_quota,
    validation_stats,
)

JOBS = {
    "daily-bars": daily_bars,
    "option-chains": option_chains,
    "corporate-actions": corporate_actions,
    "economic-indicators": economic_indicators,
    "daily-metrics": daily_metrics,
    "backfill": backfill,
    "universe": universe,
    "catch-up": catch_up,
}
LOADS = {"bar_arrivals": loads.upsert_bars, "option_quotes": loads.upsert_quotes}
STREAMS = {
    "bar-upserts": bar_upserts,
    "option-snapshots": option_snapshots,
    "latest-prices": latest_prices,
    "request-quota": request_quota,
    "validation-stats": validation_stats,
}
_TIME_HELP = "a time, in UTC unless it names an offset, or a New York date"


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `tapehouse.plans`, keyed by name."""
    return {
        name: function
        for module in (jobs, feeds, quality, analytics, serving, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _date_or_time(text: str) -> date | datetime:
    return datetime.fromisoformat(text) if ":" in text else date.fromisoformat(text)


def _time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=UTC if ":" in text else ZoneInfo(MARKET_ZONE))
    )


def _to_market_date(timestamp: datetime) -> date:
    return timestamp.astimezone(ZoneInfo(MARKET_ZONE)).date()


def _create_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, root=args.store, data_dir=args.data)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
    else:
        result.show(args.rows, truncate=60)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {"as_of": args.as_of} if "as_of" in args else {}
    JOBS[args.command].run(
        spark, args.data, args.store, args.first, args.last, **job_kwargs
    )
    if "strict" in args:
        _report_rejected_batches(spark, args)


def _report_rejected_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    results = Store(spark, args.store).verdicts(JOBS[args.command].NAME)
    rejected_count = results.filter(
        between_times(results.validated_at, args.first, args.last) & ~results.success
    ).count()
    if rejected_count:
        print(
            f"Batches refused: {rejected_count}. Their reports are in the table quality_log.",
            file=sys.stderr,
        )
        if args.strict:
            sys.exit(1)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"Records loaded: {LOADS[args.table](_create_store(spark, args), read_table(spark, args.data, args.table))}"
    )


def _run_ungated_job(spark: SparkSession, args: argparse.Namespace) -> None:
    payloads = read_payloads(spark, args.data, args.first, args.last)
    print(
        f"Records loaded: {JOBS[args.command].load(_create_store(spark, args), payloads)}"
    )


def _report_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    arrivals, payloads = read_tables(spark, args.data, "bar_arrivals", "feed_payloads")
    _write_or_show(
        load_report.run(_create_store(spark, args), arrivals, payloads), args
    )


def _add_calendar_days(spark: SparkSession, args: argparse.Namespace) -> None:
    updated_calendar = calendar.add_days(
        _create_store(spark, args), spark.read.csv(args.file, header=True, escape='"')
    )
    print(f"Dates added: {updated_calendar.filter('added').count()}")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish.publish(
        _create_store(spark, args),
        read_table(spark, args.data, "option_quotes"),
        args.as_of,
    )


def _read_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        publish.read(_create_store(spark, args), args.as_of).filter(
            col("cache_key").startswith(args.prefix)
        ),
        args,
    )


def _look_up(spark: SparkSession, args: argparse.Namespace) -> None:
    lookup_keys = spark.range(1).select(
        explode(lit(args.tickers)), lit(_to_market_date(args.as_of))
    )
    history = lookups.get_recent_history(
        _create_store(spark, args), lookup_keys.toDF("ticker", "as_of")
    )
    _write_or_show(history.sort("ticker", "date"), args)


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        momentum.backtest(_create_store(spark, args)).sort(*momentum.RETURNS.keys), args
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    streaming_job = STREAMS[args.name]
    input_stream = stream_table(
        spark, args.data, streaming_job.SOURCE, args.files_per_trigger
    )
    streaming_job.start(
        input_stream, _create_store(spark, args), args.every
    ).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        export_bars(
            _create_store(spark, args)[BARS].read(args.first, args.last), args.folder
        )
    )


def _ask_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    sql_api.open_store(_create_store(spark, args))
    _write_or_show(spark.sql(args.text), args)


def _ask_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_builtin_queries()[args.name]
    time_kwargs = (
        {"as_of": args.as_of, "today": _to_market_date(args.as_of)}
        if args.as_of
        else {}
    )
    query_kwargs = {
        name: value
        for name, value in time_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    if time_kwargs and not query_kwargs:
        sys.exit(f"The query {args.name} takes no time.")
    result = query(
        spark,
        _create_store(spark, args).as_input() if args.store else args.data,
        **query_kwargs,
    )
    if args.ticker and "ticker" not in result.columns:
        sys.exit(f"The query {args.name} has no ticker column.")
    _write_or_show(
        result.filter(col("ticker").isin(args.ticker)) if args.ticker else result, args
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, handler: Callable, needs_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables; only read"
        )
        if needs_store:
            subparser.add_argument(
                "--store", required=True, help="the root folder of the store"
            )
        return subparser

    def add_range_args(
        subparser: argparse.ArgumentParser, arg_type: Callable = date.fromisoformat
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--from",
            dest="first",
            type=arg_type,
            help="the first date; by default there is no bound",
        )
        subparser.add_argument(
            "--to",
            dest="last",
            type=arg_type,
            help="the last date; by default there is no bound",
        )
        return subparser

    def add_output_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="without --output, how many rows to show",
        )
        return subparser

    def add_as_of_arg(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--as-of",
            type=_time,
            default=datetime.now(UTC),
            help=f"{_TIME_HELP}; by default now",
        )
        return subparser

    for name, job in JOBS.items():
        handler = (
            _run_ungated_job if job in (backfill, economic_indicators) else _run_job
        )
        job_parser = add_command(name, job.__doc__.splitlines()[0], handler)
        add_range_args(
            job_parser, _date_or_time if job is option_chains else date.fromisoformat
        )
        if job is daily_bars:
            job_parser.add_argument(
                "--as-of", type=_time, help=f"{_TIME_HELP}; by default that of each run"
            )
        if job is daily_metrics:
            add_as_of_arg(job_parser)
        if job in (daily_bars, option_chains, corporate_actions):
            job_parser.add_argument(
                "--strict",
                action="store_true",
                help="exit with 1 if a batch was refused",
            )

    load_parser = add_command(
        "load",
        "Merge already parsed rows, and quarantine those that do not fit.",
        _run_load,
    )
    load_parser.add_argument("table", choices=LOADS)

    add_output_args(
        add_command(
            "load-report",
            "Run the three ungated loads and count their rows by day.",
            _report_loads,
        )
    )
    calendar_parser = add_command(
        "calendar",
        "Add holidays and trading days that the calendar lacks.",
        _add_calendar_days,
    )
    calendar_parser.add_argument(
        "file",
        help="CSV with a header: date, is_trading_day and any other columns of the calendar",
    )
    add_as_of_arg(
        add_command(
            "publish",
            "Publish prices, chains, market statistics and verdicts.",
            _publish,
        )
    )
    snapshots_parser = add_as_of_arg(
        add_output_args(
            add_command("snapshots", "Read the published values.", _read_snapshots)
        )
    )
    snapshots_parser.add_argument(
        "prefix", nargs="?", default="", help="only keys that start like this"
    )
    lookup_parser = add_as_of_arg(
        add_output_args(
            add_command("lookup", "Show 30 days of prices and dividends.", _look_up)
        )
    )
    lookup_parser.add_argument("tickers", nargs="+", metavar="TICKER")
    add_output_args(
        add_command(
            "momentum", "Backtest momentum portfolios on the stored history.", _backtest
        )
    )

    stream_parser = add_command(
        "stream", "Keep a table current from arriving files.", _run_stream
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--files-per-trigger", type=int, help="the most files in one micro-batch"
    )

    add_range_args(
        add_command("export", "Export the stored bars as CSV.", _export)
    ).add_argument("folder")
    add_output_args(add_command("sql", "Ask the store in SQL.", _ask_sql)).add_argument(
        "text"
    )
    queries = get_builtin_queries()
    query_parser = add_output_args(
        add_command(
            "query",
            "Run a ready-made query over the inputs.",
            _ask_query,
            needs_store=False,
        )
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--store",
        help="see the bars, actions, indicators, calendar, universe and logs of this store",
    )
    query_parser.add_argument(
        "--as-of", type=_time, help=f"for queries that have a present: {_TIME_HELP}"
    )
    query_parser.add_argument(
        "--ticker", action="append", help="only rows of this ticker; may be repeated"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:32}{function.__doc__}" for name, function in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _parser().parse_args(argv)
    args.handler(SparkSession.getActiveSession() or build_session(), args)
