"""Approximate queries for datasets too large to aggregate exactly."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators import sketches
from voltyard.plans import inputs
from voltyard.sources.feeds import BATTERY


def approx_temperature_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Compute approximate module temperature quantiles over each site's full history, for setting alarm thresholds."""
    return sketches.temperature_quantiles(BATTERY.read(spark, landing))


def approx_fleet_price_thresholds(spark: SparkSession, landing: str) -> DataFrame:
    """Compute approximate fleet-wide charge and discharge thresholds for each hour of the day."""
    return sketches.fleet_price_thresholds(inputs.load_price_pulls(spark, landing))


def approx_fleet_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Compute approximate daily counts of reporting modules and samples across the fleet."""
    return sketches.fleet_coverage(BATTERY.read(spark, landing))


def sample_battery_readings(
    spark: SparkSession, landing: str, fraction: float = 0.1
) -> DataFrame:
    """Return a deterministic sample of battery readings, to keep charts over long periods fast."""
    return sketches.sample_readings(
        BATTERY.read(spark, landing).drop("received_at"), fraction
    )
