"""Run the jobs of a taxi lakehouse."""

import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from kerbflow.plans import backfill, daily, live, tables
from kerbflow.plans.bootstrap import Deliveries, bootstrap
from kerbflow.plans.inventory import describe_storage
from kerbflow.plans.lakehouse import Lakehouse, Table, Upkeep
from kerbflow.plans.monthly import merge_new_deliveries
from kerbflow.plans.reconciliation import reconcile_trips
from kerbflow.plans.serving import publish_views, register_all
from kerbflow.queries.index import REPORTS
from kerbflow.session import start_session
from kerbflow.settings import City, Namespaces, Settings
from kerbflow.sources import feeds, trip_files, weather_files
from kerbflow.sources.extracts import Extracts

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = Settings(as_of=options.as_of, city=options.city)
    namespaces = Namespaces.prefixed(options.prefix) if options.prefix else Namespaces()
    spark = start_session(web_ui=options.spark_ui)
    options.run(Lakehouse(spark, options.root, settings, namespaces), options)


def _run_land(lake: Lakehouse, options: Namespace) -> None:
    """Land trips, zones, weather, the schedule and the venue lists from a folder of extracts."""
    extracts = Extracts(lake.spark, options.extracts)
    backfill.land_extracts(lake, extracts, (*backfill.DAILY_FEEDS, feeds.VENUES))
    _show(
        trip_files.build_inventory(lake.landing.folder_of(feeds.TRIPS)).orderBy(
            "file_year"
        )
    )


def _run_land_requests(lake: Lakehouse, options: Namespace) -> None:
    """Land ride requests from a folder of extracts as JSON Lines for the streaming job."""
    backfill.land_extracts(
        lake, Extracts(lake.spark, options.extracts), [feeds.REQUESTS]
    )


def _run_land_weather(lake: Lakehouse, options: Namespace) -> None:
    """Convert the responses saved in landing/weather_pages into yearly weather files."""
    backfill.land_weather_pages(
        lake, lake.landing.read(feeds.WEATHER_PAGES), options.reopen
    )
    _show(
        weather_files.inventory(lake.landing.folder_of(feeds.WEATHER)).orderBy(
            "file_year"
        )
    )


def _run_land_schedule(lake: Lakehouse, options: Namespace) -> None:
    """Curate the responses saved in landing/schedule_payloads and publish the schedule."""
    responses = lake.landing.read(feeds.SCHEDULE_RESPONSES)
    venues = lake.landing.read(feeds.VENUES)
    backfill.land_schedule(lake, responses, venues)


def _run_bootstrap(lake: Lakehouse, options: Namespace) -> None:
    """Land, ingest and clean extracted trips, zones, weather pages and schedule responses."""
    _show(bootstrap(lake, Deliveries.of(Extracts(lake.spark, options.extracts))))


def _run_daily(lake: Lakehouse, options: Namespace) -> None:
    """Ingest the new files, then rebuild the silver tables, the quarantine and the gold tables."""
    daily.run_daily(lake, options.layers, _resolve_tables(options.full_refresh))


def _run_reconcile(lake: Lakehouse, options: Namespace) -> None:
    """Reconcile raw trips against the clean table, the quarantine and the gold layer."""
    _write_or_show(
        reconcile_trips(lake).orderBy("year_month", "pickup_borough"), options.output
    )


def _run_rebuild(lake: Lakehouse, options: Namespace) -> None:
    """Rebuild the given tables from their stored upstream tables."""
    for table in _resolve_tables(options.tables):
        lake.rebuild(table)


def _run_merge_months(lake: Lakehouse, options: Namespace) -> None:
    """Merge the newly landed months of trips into the hourly zone totals."""
    merge_new_deliveries(lake)


def _run_live(lake: Lakehouse, options: Namespace) -> None:
    """Stream the ride requests in landing/request_files into live demand and surge alerts."""
    job = live.LiveJob(lake, streams=[*live.STREAMS, *_resolve_tables(options.also)])
    if options.every:
        job.run_continuously(timedelta(seconds=options.every))
    else:
        job.catch_up()
        _show(live.compute_request_totals(lake))


def _run_views(lake: Lakehouse, options: Namespace) -> None:
    """Publish the dashboard views and verify that each can be queried."""
    _show(publish_views(lake))


def _run_describe(lake: Lakehouse, options: Namespace) -> None:
    """Show the location and storage details of each stored table."""
    stored_tables = tables.list_stored_tables(lake)
    if not stored_tables:
        raise SystemExit(f"No table is stored in {lake.root.path}")
    describe_storage(lake, stored_tables).show(
        len(stored_tables), truncate=False, vertical=True
    )


def _run_superseded(lake: Lakehouse, options: Namespace) -> None:
    """List the folders of old table versions, one per line, for a retention policy to remove."""
    for table in tables.TABLES_BY_NAME.values():
        for folder in lake.storage(table).superseded_folders():
            print(folder)


def _run_report(lake: Lakehouse, options: Namespace) -> None:
    """Run a dashboard query, data quality check or analysis on the stored tables."""
    _write_or_show(REPORTS[options.name](lake.spark, lake), options.output)


def _run_sql(lake: Lakehouse, options: Namespace) -> None:
    """Run a SQL query on the stored tables and their views, such as serving.view_dim_month."""
    register_all(lake)
    _write_or_show(lake.spark.sql(options.query), options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbflow", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="the folder or URL of the lakehouse"
    )
    parser.add_argument("--prefix", help="name the databases PREFIX_bronze and so on")
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="take this local time as now: 2025-01-18T18:00",
    )
    parser.add_argument(
        "--city",
        type=_read_city,
        default=City(),
        help="a TOML file that describes the city",
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )

    def add_command(
        name: str, handler: Callable[[Lakehouse, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def build_table_kwargs(predicate: Callable[[Table], object]) -> dict[str, object]:
        names = [
            name for name, table in tables.TABLES_BY_NAME.items() if predicate(table)
        ]
        return {"nargs": "+", "choices": names, "metavar": "TABLE"}

    extract_commands = {
        "land": _run_land,
        "land-requests": _run_land_requests,
        "bootstrap": _run_bootstrap,
    }
    for name, handler in extract_commands.items():
        add_command(name, handler).add_argument(
            "extracts", help="the folder of Parquet extracts"
        )
    add_command("land-weather", _run_land_weather).add_argument(
        "--reopen",
        nargs="+",
        type=int,
        default=[],
        metavar="YEAR",
        help="replace past years too",
    )
    add_command("land-schedule", _run_land_schedule)

    daily_parser = add_command("daily", _run_daily)
    daily_parser.add_argument(
        "--layers",
        nargs="+",
        choices=daily.LAYERS,
        default=daily.LAYERS,
        help="run only these",
    )
    daily_parser.add_argument(
        "--full-refresh",
        default=[],
        help="ingest all landed files anew for any of: %(choices)s",
        **build_table_kwargs(lambda table: table.feed),
    )
    add_command("rebuild", _run_rebuild).add_argument(
        "tables",
        help="any of: %(choices)s",
        **build_table_kwargs(lambda table: table.upkeep is Upkeep.REBUILT),
    )
    add_command("merge-months", _run_merge_months)

    live_parser = add_command("live", _run_live)
    live_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; without it, catch up and end",
    )
    live_parser.add_argument(
        "--also",
        default=[],
        help="also keep any of: %(choices)s",
        **build_table_kwargs(lambda table: table in live.OPTIONAL_STREAMS),
    )

    add_command("views", _run_views)
    add_command("describe", _run_describe)
    add_command("superseded", _run_superseded)
    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("query")
    for query_parser in (
        report_parser,
        sql_parser,
        add_command("reconcile", _run_reconcile),
    ):
        query_parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def _read_city(path: str) -> City:
    config = tomllib.loads(Path(path).read_text("utf-8"))
    return City(
        **{key: tuple(v) if isinstance(v, list) else v for key, v in config.items()}
    )


def _resolve_tables(names: Sequence[str]) -> list[Table]:
    return [tables.TABLES_BY_NAME[name] for name in names]


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
