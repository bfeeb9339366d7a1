"""The command line: ``python -m freehold <command>``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from freehold.feeds import FEEDS
from freehold.functions.charsets import CHARSETS, UTF_8
from freehold.functions.dates import CALENDAR, Calendar
from freehold.operators.frames import empty
from freehold.plans.increments import load_increment, recover_sales
from freehold.plans.rates_load import RateSources, load_currency
from freehold.plans.refresh import refresh
from freehold.registry import discover_queries
from freehold.schemas import (
    CURRENCY_NAMES,
    FACT_SALES,
    LISTING_UPDATES,
    STG_CURRENCY,
    STG_LISTINGS,
)
from freehold.session import build_session
from freehold.sources.delimited import read_landing_folder
from freehold.sources.rates import read_payload_files
from freehold.sources.run_log import now
from freehold.sources.tables import read_table
from freehold.sources.warehouse import Warehouse
from freehold.star.marts import MARTS
from freehold.streaming.landing import build_staging_job, read_landing_stream


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.run(options)


def _refresh(options: argparse.Namespace) -> None:
    """Load a landing folder into staging and the star, and publish the marts."""
    spark = build_session()
    facts = refresh(
        read_landing_folder(spark, options.landing, options.charset),
        _open_warehouse(spark, options),
        now(),
        Calendar(options.first_day, options.last_day),
        options.strict,
        progress=print,
        rates=_read_rate_sources(spark, options) if options.answers else None,
    )
    print(f"{facts} facts")


def _increment(options: argparse.Namespace) -> None:
    """Add a landing folder to the star, keeping its keys and earlier facts."""
    spark = build_session()
    lines = read_landing_folder(spark, options.landing, options.charset)
    print(
        f"{load_increment(lines, _open_warehouse(spark, options), now(), options.delivery)} new facts"
    )


def _recover(options: argparse.Namespace) -> None:
    """Repair missing properties from later listings, and retry the quarantined transactions."""
    spark = build_session()
    warehouse = _open_warehouse(spark, options)
    updates = [read_table(spark, options.data, LISTING_UPDATES)] if options.data else []
    retried = recover_sales(warehouse, now(), warehouse.read(STG_LISTINGS), *updates)
    print(f"{retried.filter('new_reason IS NULL').count()} new facts")


def _rates(options: argparse.Namespace) -> None:
    """Load a folder of exchange-rate answers and convert the published facts to dollars."""
    spark = build_session()
    print(
        f"{load_currency(_read_rate_sources(spark, options), _open_warehouse(spark, options), now())} rates"
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _read_rate_sources(spark: SparkSession, options: argparse.Namespace) -> RateSources:
    history, names = (
        read_table(spark, options.data, table) if options.data else empty(spark, table)
        for table in (STG_CURRENCY, CURRENCY_NAMES)
    )
    return RateSources(read_payload_files(spark, options.answers), history, names)


def _watch(options: argparse.Namespace) -> None:
    """Stage one feed's files as they appear in a folder."""
    spark = build_session()
    (feed,) = (feed for feed in FEEDS if feed.name == options.feed)
    job = build_staging_job(
        read_landing_stream(spark, options.landing, options.charset, feed), feed
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(Warehouse(spark, options.warehouse), **trigger).awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement over a warehouse's tables and marts."""
    spark = build_session()
    tables = Warehouse(spark, options.warehouse).read_all()
    if FACT_SALES.name in tables:
        tables |= {mart.name: mart.from_star(tables) for mart in MARTS}
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    spark.sql(options.statement).show(options.rows, truncate=False)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = discover_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:32}{inspect.getdoc(query)}")


def _superseded(options: argparse.Namespace) -> None:
    """List the folders of a warehouse that no current table uses."""
    warehouse = Warehouse(build_session(), options.warehouse)
    for folder in warehouse.superseded_folders():
        print(f"{warehouse.root}/{folder}")


def _build_parser() -> argparse.ArgumentParser:
    landing, warehouse, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    landing.add_argument("--landing", required=True, help="folder of delimited files")
    landing.add_argument("--charset", choices=CHARSETS, default=UTF_8)
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--database",
        default="freehold",
        help="catalog database for the tables and views",
    )
    shown.add_argument("--rows", type=int, default=20, help="rows to print")

    parser = argparse.ArgumentParser(
        prog="freehold", description="A property-sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=parents,
        )
        added.set_defaults(run=run)
        return added

    daily = command(_refresh, landing, warehouse)
    daily.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=CALENDAR.first,
        help="start of the calendar",
    )
    daily.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=CALENDAR.last,
        help="end of the calendar",
    )
    daily.add_argument(
        "--strict",
        action="store_true",
        help="stop on unknown agents and dates outside the calendar",
    )

    for loading in (daily, command(_rates, warehouse)):
        loading.add_argument(
            "--answers",
            required=loading is not daily,
            help="folder with one JSON answer per file",
        )
        loading.add_argument(
            "--data",
            help="folder with stg_currency.parquet (earlier rates), currency_names.parquet",
        )

    increment = command(_increment, landing, warehouse)
    increment.add_argument(
        "--delivery",
        required=True,
        help="a name for the files; each name is loaded once",
    )
    command(_recover, warehouse).add_argument(
        "--data", help="folder with listing_updates.parquet (later listings)"
    )

    watch = command(_watch, landing, warehouse)
    watch.add_argument("--feed", required=True, choices=[feed.name for feed in FEEDS])
    watch.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up and stop",
    )

    command(_sql, warehouse, shown).add_argument("statement")

    query = command(_query, shown)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )

    command(_list)
    command(_superseded, warehouse)
    return parser
