"""Loaders for the cleaned input DataFrames shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators.market import get_last_known_prices
from voltyard.operators.pulls import select_pull, deduplicate_pull_rows
from voltyard.operators.readings import (
    battery_readings,
    build_battery_steps,
    deduplicate_site_readings,
)
from voltyard.operators.weather import estimate_solar, fill_gaps
from voltyard.session import create_scratch_dir
from voltyard.sources import feeds
from voltyard.sources.warehouse import Warehouse

# Default processing date for single-day queries.
DEFAULT_DAY = date(2026, 6, 1)


def battery(spark: SparkSession, landing: str) -> DataFrame:
    return battery_readings(feeds.BATTERY.read(spark, landing))


def load_battery_steps(spark: SparkSession, landing: str) -> DataFrame:
    return build_battery_steps(feeds.BATTERY.read(spark, landing))


def inverter(spark: SparkSession, landing: str) -> DataFrame:
    return deduplicate_site_readings(feeds.INVERTER.read(spark, landing))


def environment(spark: SparkSession, landing: str) -> DataFrame:
    return deduplicate_site_readings(feeds.ENVIRONMENT.read(spark, landing))


def load_price_pulls(spark: SparkSession, landing: str) -> DataFrame:
    return deduplicate_pull_rows(feeds.PRICES.read(spark, landing))


def load_latest_prices(spark: SparkSession, landing: str) -> DataFrame:
    return select_pull(feeds.PRICES.read(spark, landing))


def load_last_known_prices(spark: SparkSession, landing: str) -> DataFrame:
    return get_last_known_prices(feeds.PRICES.read(spark, landing))


def load_filled_forecasts(spark: SparkSession, landing: str) -> DataFrame:
    return fill_gaps(deduplicate_pull_rows(feeds.FORECASTS.read(spark, landing)))


def load_latest_estimates(spark: SparkSession, landing: str) -> DataFrame:
    return estimate_solar(fill_gaps(select_pull(feeds.FORECASTS.read(spark, landing))))


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark))
