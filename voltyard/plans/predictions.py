"""Queries that fit models to fleet history. Backtests return predictions alongside actuals for a holdout period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voltyard.models import (
    ageing,
    attribution,
    faults,
    irradiance,
    lifetime,
    prices,
    profiles,
)
from voltyard.operators.joins import union_by_name
from voltyard.operators.readings import (
    battery_readings,
    build_battery_steps,
    nullify_reset_timestamps,
    build_site_day_filter,
    deduplicate_site_readings,
)
from voltyard.operators.upkeep import compute_monthly_unit_health
from voltyard.operators.weather import join_forecasts_with_actuals
from voltyard.plans import inputs
from voltyard.session import run_concurrently
from voltyard.sources.feeds import (
    BATTERY,
    ENVIRONMENT,
    FORECASTS,
    INSPECTIONS,
    INSTALLATIONS,
    INVERTER,
    MODULE_LOG,
    SITE_LOG,
    Feed,
)


def _read_valid_history(feed: Feed, spark: SparkSession, landing: str) -> DataFrame:
    """Read a feed and null out timestamps caused by clock resets, which would extend the time range by decades."""
    return nullify_reset_timestamps(feed.read(spark, landing))


def day_ahead_price_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Predict each site's hourly prices for the latest day from the preceding days."""
    return prices.backtest_last_day(inputs.load_last_known_prices(spark, landing))


def irradiance_forecast_correction(spark: SparkSession, landing: str) -> DataFrame:
    """Correct the latest day's irradiance forecasts using historical forecast errors."""
    forecast_actuals_df = join_forecasts_with_actuals(
        FORECASTS.read(spark, landing), inputs.environment(spark, landing)
    )
    return irradiance.backtest_last_day(forecast_actuals_df)


def module_fault_prediction(spark: SparkSession, landing: str) -> DataFrame:
    """Predict the fault probability for the latest inspections from each module's pre-inspection telemetry."""
    inspections_df = INSPECTIONS.read(spark, landing)
    lookback_df = build_site_day_filter(faults.explode_lookback_days(inspections_df))(
        BATTERY.read(spark, landing), BATTERY
    )
    return faults.backtest_latest(inspections_df, battery_readings(lookback_df))


def dispatch_profile_clusters(
    spark: SparkSession, landing: str, clusters: int = 4
) -> DataFrame:
    """Cluster site-days by power profile shape and assign each an anomaly score."""
    return profiles.cluster_profiles(inputs.inverter(spark, landing), clusters)


def remaining_life_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Forecast when each module's capacity will fall to 80 percent, for replacement planning."""
    return lifetime.estimate_remaining_life(
        build_battery_steps(_read_valid_history(BATTERY, spark, landing)),
        INSPECTIONS.read(spark, landing),
    )


def weather_degradation_attribution(spark: SparkSession, landing: str) -> DataFrame:
    """Attribute each site's efficiency and capacity losses to weather, season, cycling and age.

    Each loss is attributed once per ``source``: ``telemetry`` (weeks of history) and ``logs`` (years of history).
    """

    def attribute_from_telemetry() -> DataFrame:
        site_days_df = attribution.site_days(
            build_battery_steps(_read_valid_history(BATTERY, spark, landing)),
            deduplicate_site_readings(_read_valid_history(INVERTER, spark, landing)),
            deduplicate_site_readings(_read_valid_history(ENVIRONMENT, spark, landing)),
            FORECASTS.read(spark, landing),
        )
        return attribution.attribute_losses(site_days_df).select(
            lit("telemetry").alias("source"), "*"
        )

    def attribute_from_logs() -> DataFrame:
        log_dfs = (
            feed.read_if_landed(spark, landing)
            for feed in (SITE_LOG, MODULE_LOG, INSTALLATIONS)
        )
        site_days_df = attribution.site_days_from_logs(*log_dfs)
        return attribution.attribute_losses(site_days_df).select(
            lit("logs").alias("source"), "*"
        )

    return union_by_name(
        *run_concurrently(spark, attribute_from_telemetry, attribute_from_logs)
    )


def unit_replacement_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Forecast when each in-service unit will fall to 80 percent of rated capacity, using multi-year daily logs."""
    installations_df = INSTALLATIONS.read(spark, landing)
    return ageing.forecast_replacements(
        compute_monthly_unit_health(MODULE_LOG.read(spark, landing), installations_df),
        installations_df,
    )


def efficiency_loss_causes(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate each site's round-trip efficiency loss from cold, heat, season and age, using multi-year daily logs."""
    return ageing.estimate_efficiency_losses(SITE_LOG.read(spark, landing))
