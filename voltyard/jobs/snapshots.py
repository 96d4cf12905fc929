"""Import site-provided price and forecast snapshots into the fleet's raw archives."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, convert_timezone, lit, posexplode_outer

from voltyard.functions.clock import seconds_between, to_utc
from voltyard.functions.numeric import replace_nan_with_null
from voltyard.keys import PULL_KEY, RUN_KEY
from voltyard.operators.joins import union_by_name
from voltyard.operators.pulls import with_run_columns
from voltyard.operators.weather import out_of_range
from voltyard.session import run_concurrently
from voltyard.sources.snapshot_files import MARKET, WEATHER, read_snapshots
from voltyard.sources.tables import Table
from voltyard.sources.warehouse import Warehouse


def import_snapshots(
    sites_glob: str,
    warehouse: Warehouse,
    market_zone: str = "UTC",
    weather_zone: str = "Europe/Warsaw",
) -> None:
    """Archive all snapshot files in the site folders matching ``sites_glob``. Nothing is written if any is invalid.

    Each file fully replaces only the archived snapshot for its site and minute. Timestamps are stored as written,
    along with their UTC offset in ``market_zone`` or ``weather_zone``. Nonexistent or ambiguous local times use the
    offset in effect before the DST transition.
    """
    spark = warehouse.spark
    read_site_snapshots = partial(read_snapshots, warehouse.spark, sites_glob)
    prices, forecasts = run_concurrently(
        spark,
        partial(read_site_snapshots, MARKET),
        partial(read_site_snapshots, WEATHER),
    )
    is_out_of_range = out_of_range(col("temperature_2m"))
    flagged_forecasts = _explode_hours(forecasts, weather_zone).withColumn(
        "temperature_out_of_range", is_out_of_range
    )
    run_concurrently(
        spark,
        partial(
            _replace_runs, warehouse.market_archive, _explode_hours(prices, market_zone)
        ),
        partial(_replace_runs, warehouse.weather_archive, flagged_forecasts),
    )


def read_archived_snapshots(warehouse: Warehouse) -> DataFrame:
    """Union the hourly rows of both archives, labelled by ``kind``, with their original and UTC timestamps."""
    archives = {
        "market": warehouse.market_archive,
        "weather": warehouse.weather_archive,
    }
    hours = union_by_name(
        *(
            archive.read().withColumn("kind", lit(kind))
            for kind, archive in archives.items()
        )
    )
    ts_utc = to_utc("ts", "utc_offset_seconds").alias("ts_utc")
    return hours.select(
        "site_id",
        "kind",
        "run_id",
        "ts",
        ts_utc,
        "pulled_at",
        *MARKET.measures,
        *WEATHER.measures
    )


def _explode_hours(snapshots: DataFrame, time_zone: str) -> DataFrame:
    """Explode snapshots into one row per hour. An empty snapshot yields a single row with a null ``hour_index``."""
    hours = snapshots.select(
        *PULL_KEY, posexplode_outer("hours").alias("hour_index", "hour")
    )
    utc_offset = seconds_between(
        convert_timezone(lit(time_zone), lit("UTC"), "ts"), col("ts")
    )
    return with_run_columns(
        replace_nan_with_null(hours.select(*PULL_KEY, "hour_index", "hour.*"))
    ).withColumn("utc_offset_seconds", utc_offset)


def _replace_runs(archive: Table, hours: DataFrame) -> None:
    archive.replace_groups(
        hours.filter("hour_index IS NOT NULL"),
        hours.select(*archive.partition_by, *RUN_KEY),
    )
