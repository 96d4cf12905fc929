"""Run the named queries, batch jobs and streams from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltyard import serving
from voltyard.jobs import (
    backlog,
    export,
    market,
    reports,
    site_days,
    snapshots,
    sync,
    telemetry,
    weather,
)
from voltyard.jobs.landing import audit_files, index_telemetry_days, index_latest_pulls
from voltyard.operators.dashboard import create_single_request
from voltyard.plans.catalog import QUERIES
from voltyard.plans.dashboard import site_dashboard
from voltyard.session import build_session
from voltyard.sources import feeds
from voltyard.sources.warehouse import Warehouse
from voltyard.streaming import battery as battery_streams
from voltyard.streaming import outlook as outlook_streams
from voltyard.streaming import telemetry as telemetry_streams
from voltyard.streaming.runner import StreamRunner, await_all

TELEMETRY_FEEDS = {feed.name: feed for feed in feeds.TELEMETRY}

STREAMS = {
    **{
        f"{feed.name}-deliveries": partial(telemetry_streams.deliveries, feed=feed)
        for feed in feeds.TELEMETRY
    },
    "daily-energy": telemetry_streams.daily_energy,
    "power-irradiance": telemetry_streams.power_irradiance,
    "heartbeats": telemetry_streams.heartbeats,
    "rack-spreads": battery_streams.rack_spreads,
    "module-status": battery_streams.module_status,
    "thermal-alerts": battery_streams.thermal_alerts,
    "market-signals": outlook_streams.market_signals,
    "weather-estimates": outlook_streams.weather_estimates,
    "recommendations": outlook_streams.recommendations,
}

# Each command's options are derived from its function signature. Parameters without a default are required.
OPTIONS = {
    "landing": {"help": "folder in which the raw feeds land"},
    "warehouse": {"help": "root folder of the stored tables"},
    "output": {"help": "folder to write the result to"},
    "source": {
        "help": "a site's folder; without --site, also a pattern for several whose names end in their ids"
    },
    "sites": {
        "help": "a site's folder or a pattern for several; a folder's name ends in its site's id"
    },
    "requests": {"help": "Parquet file or folder of dashboard requests"},
    "market_zone": {
        "help": "time zone of the times in price files (default: %(default)s)"
    },
    "weather_zone": {
        "help": "time zone of the times in forecast files (default: %(default)s)"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "see the list-queries command",
    },
    "streams": {"nargs": "+", "choices": STREAMS},
    "feed": {"choices": TELEMETRY_FEEDS},
    "site": {"type": int},
    "day": {"type": date.fromisoformat, "help": "yyyy-MM-dd or yyyyMMdd"},
    "first_open_day": {
        "type": date.fromisoformat,
        "help": "this day and later ones are left as they are",
    },
    "keep": {
        "type": int,
        "help": "how many versions of each table readers may still use (default: %(default)s)",
    },
    "table": {
        "choices": ("market", "weather"),
        "help": "one of the two published tables",
    },
    "version": {
        "type": int,
        "help": "counted from 0; by default the one before the current",
    },
    "racks": {"nargs": "*", "help": "rack ids, such as rack_01; all by default"},
    "modules": {
        "nargs": "*",
        "help": "module labels, such as 'Rack 01bat3'; all by default",
    },
    "run_id": {
        "help": "yyyyMMdd_HHmm of the pull to publish; each site's latest by default"
    },
    "strict": {"action": "store_true", "help": "fail if any payload is rejected"},
    "with_reports": {
        "action": "store_true",
        "help": "compute the daily reports of the changed days as well",
    },
    "every": {
        "help": "keep running at this pace, such as '10 minutes'; by default catch up and stop"
    },
    "files_per_batch": {
        "type": int,
        "help": "work off a backlog in steps of this many files",
    },
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _write_or_preview(df: DataFrame, output: str | None) -> None:
    """Write the DataFrame as Parquet to a new directory, or print a preview if no output path is given."""
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


@command
def list_queries() -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(function).splitlines()[0]}")


@command
def query(
    spark: SparkSession,
    name: str,
    landing: str,
    day: date | None = None,
    output: str | None = None,
) -> None:
    """Run a named query. Single-day queries accept --day."""
    if day and "day" not in inspect.signature(QUERIES[name]).parameters:
        raise SystemExit(f"{name} covers all days and takes no --day")
    _write_or_preview(
        QUERIES[name](spark, landing, **({"day": day} if day else {})), output
    )


@command
def dashboard(
    spark: SparkSession,
    site: int,
    day: date,
    warehouse: str | None = None,
    landing: str | None = None,
    racks: list[str] | None = None,
    modules: list[str] | None = None,
) -> None:
    """Show the dashboard for a site, day and selection: the full page from a warehouse, or only KPIs from landing data."""
    if bool(warehouse) == bool(landing):
        raise SystemExit("give either --warehouse or --landing")
    if warehouse:
        page_df = serving.build_dashboard_pages(
            Warehouse(spark, warehouse),
            create_single_request(spark, site, day, racks, modules),
        )
    else:
        page_df = site_dashboard(spark, landing, site, day, racks, modules)
    page_df.drop("request_id").show(truncate=False, vertical=True)


@command
def serve(
    spark: SparkSession, warehouse: str, requests: str, output: str | None = None
) -> None:
    """Build dashboard pages from the warehouse tables for a batch of requests."""
    _write_or_preview(
        serving.build_dashboard_pages(
            Warehouse(spark, warehouse), feeds.REQUESTS.read_files(spark, [requests])
        ),
        output,
    )


@command
def charts(
    spark: SparkSession,
    warehouse: str,
    site: int,
    day: date,
    racks: list[str] | None = None,
    modules: list[str] | None = None,
    output: str | None = None,
) -> None:
    """Output chart data (readings, temperature spreads and under-load points) for a site, day and selection."""
    for name, chart_df in (
        serving.get_site_charts(Warehouse(spark, warehouse), site, day, racks, modules)
        ._asdict()
        .items()
    ):
        _write_or_preview(chart_df.sort("ts"), output and f"{output}/{name}")


@command
def outlook(spark: SparkSession, warehouse: str, site: int) -> None:
    """Show a site's weather panel and recommendations based on the published prices and forecast."""
    for build_panel in (serving.weather_panels, serving.recommendations):
        build_panel(Warehouse(spark, warehouse)).filter(f"site_id = {site:d}").show(
            truncate=False, vertical=True
        )


@command
def import_snapshots(
    spark: SparkSession,
    sites: str,
    warehouse: str,
    market_zone: str = "UTC",
    weather_zone: str = "Europe/Warsaw",
) -> None:
    """Archive site-local price and forecast snapshots, and publish those that are the latest."""
    tables = Warehouse(spark, warehouse)
    snapshots.import_snapshots(sites, tables, market_zone, weather_zone)
    market.publish_archived_signals(tables)
    weather.publish_archived_estimates(tables)


@command
def import_telemetry(
    spark: SparkSession, sites: str, warehouse: str, day: date | None = None
) -> None:
    """Import site-local daily telemetry files. A corrected file overwrites the data for its site and day."""
    for result in site_days.import_site_telemetry(
        sites, Warehouse(spark, warehouse), day
    ):
        print(f"{result.path}: {result.rows} rows, {result.files} new or changed files")


@command
def land_site_files(
    spark: SparkSession,
    source: str,
    landing: str,
    site: int | None = None,
    day: date | None = None,
) -> None:
    """Add site-local daily telemetry files to a landing directory. A corrected file overwrites its site and day."""
    site_days.land_site_files(spark, source, site, landing, day)


@command
def check_files(spark: SparkSession, landing: str, output: str | None = None) -> None:
    """Audit the Parquet footer of every landing file, listing invalid files first. Fail if any are invalid."""
    audit_df = audit_files(spark, landing)
    _write_or_preview(audit_df.sort(audit_df.fault.isNull(), "feed", "path"), output)
    if invalid_count := audit_df.filter("fault IS NOT NULL").count():
        raise SystemExit(f"{invalid_count} landed files are unfit")


@command
def index_landing(spark: SparkSession, landing: str) -> None:
    """Index new files by day and pull, so that loading one day or the latest pulls can skip irrelevant files."""
    file_counts = index_telemetry_days(spark, landing) + index_latest_pulls(
        spark, landing
    )
    for feed, file_count in zip(
        (*feeds.TELEMETRY, feeds.PRICES, feeds.FORECASTS), file_counts
    ):
        print(f"{feed.name}: {file_count} new or changed files")


@command
def ingest(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    day: date | None = None,
    output: str | None = None,
) -> None:
    """Load the three telemetry feeds into daily partitions, or overwrite one day, and output an ingestion report."""
    load_results = telemetry.ingest(landing, Warehouse(spark, warehouse), day)
    for result in load_results:
        print(f"{result.path}: {result.rows} rows")
    _write_or_preview(telemetry.build_ingest_report(load_results), output)


@command
def catch_up(
    spark: SparkSession, landing: str, warehouse: str, with_reports: bool = False
) -> None:
    """Incrementally load telemetry files added or modified since the last run, regardless of the dates they cover."""
    for result in backlog.catch_up(landing, Warehouse(spark, warehouse), with_reports):
        print(
            f"{result.feed.name}: {result.files} files, {len(result.loaded)} days loaded, {len(result.merged)} merged into"
        )


@command
def merge_telemetry(
    spark: SparkSession, landing: str, warehouse: str, feed: str
) -> None:
    """Upsert a feed's late and corrected rows into its readings table."""
    selected_feed = TELEMETRY_FEEDS[feed]
    telemetry.merge_readings(
        selected_feed.read_checked(spark, landing),
        selected_feed,
        Warehouse(spark, warehouse),
    )


@command
def compact(spark: SparkSession, warehouse: str, first_open_day: date) -> None:
    """Compact the closed daily partitions of the streaming telemetry tables. Safe to run while streams are active."""
    for feed in feeds.TELEMETRY:
        for day_stats in telemetry.compact_deliveries(
            feed, Warehouse(spark, warehouse), first_open_day
        ):
            print(
                "{} {}: {} files and {} rows, now {} and {}".format(
                    feed.name, *day_stats
                )
            )


@command
def list_superseded(spark: SparkSession, warehouse: str, keep: int = 2) -> None:
    """List the directories of old table versions and already compacted batches that can be deleted."""
    for directory in Warehouse(spark, warehouse).superseded_folders(keep):
        print(directory)


@command
def restore(
    spark: SparkSession, warehouse: str, table: str, version: int | None = None
) -> None:
    """Restore the processed market or weather table to an earlier version."""
    tables = Warehouse(spark, warehouse)
    target_table = (
        tables.processed_market if table == "market" else tables.processed_weather
    )
    target_table.restore(target_table.versions() - 2 if version is None else version)


@command
def daily_reports(spark: SparkSession, warehouse: str, day: date | None = None) -> None:
    """Compute the daily reports from the stored readings, for one day or all days."""
    for table in reports.publish_daily_reports(
        Warehouse(spark, warehouse), [day] if day else None
    ).values():
        print(table.path)


@command
def export_csv(spark: SparkSession, landing: str, output: str) -> None:
    """Export battery telemetry as CSV files, one directory per day."""
    export.export_battery_csv(feeds.BATTERY.read_checked(spark, landing), output)


@command
def archive_prices(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Archive every price pull as a raw snapshot."""
    market.archive_pulls(
        feeds.PRICES.read_checked(spark, landing), Warehouse(spark, warehouse)
    )


@command
def refresh_market(
    spark: SparkSession, landing: str, warehouse: str, run_id: str | None = None
) -> None:
    """Publish charge, hold and discharge signals."""
    market.refresh_signals(landing, Warehouse(spark, warehouse), run_id)


@command
def extract_forecasts(
    spark: SparkSession, landing: str, warehouse: str, strict: bool = False
) -> None:
    """Archive valid forecast responses and quarantine invalid ones."""
    weather.extract_forecasts(
        feeds.PAYLOADS.read_checked(spark, landing), Warehouse(spark, warehouse), strict
    )


@command
def refresh_weather(
    spark: SparkSession, landing: str, warehouse: str, run_id: str | None = None
) -> None:
    """Publish solar estimates."""
    weather.refresh_estimates(landing, Warehouse(spark, warehouse), run_id)


@command
def merge_forecasts(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Upsert forecast pulls into the table of best available forecasts."""
    weather.merge_forecasts(
        feeds.FORECASTS.read_checked(spark, landing), Warehouse(spark, warehouse)
    )


@command
def hourly_sync(
    spark: SparkSession, landing: str, warehouse: str, output: str | None = None
) -> None:
    """Archive and publish both prices and forecasts, and report each site's sync status."""
    tables = Warehouse(spark, warehouse)
    sync.sync(landing, tables)
    _write_or_preview(sync.build_sync_report(landing, tables), output)


@command
def stream(
    spark: SparkSession,
    streams: list[str],
    landing: str,
    warehouse: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run streaming queries that update the live tables as new files arrive."""
    runner = StreamRunner(landing, Warehouse(spark, warehouse), every, files_per_batch)
    await_all(*(STREAMS[name](runner) for name in streams))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                flag = f"--{parameter.name.replace('_', '-')}"
                required_or_default = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    flag, **required_or_default, **OPTIONS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    function = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("voltyard").setLevel(logging.INFO)
    if "spark" in inspect.signature(function).parameters:
        options["spark"] = spark or build_session()
    function(**options)
