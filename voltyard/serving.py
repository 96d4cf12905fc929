"""Serve dashboard requests from the warehouse, using the requested daily partitions and the published outlook.

This module never reads landed feeds or writes tables. A missing table is treated as empty, so its panels are empty.
Each page reads a single snapshot of each published table, even if a new version is published concurrently.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from voltyard.keys import RACK_DAY_KEY, RUN_KEY, SITE_KEY
from voltyard.operators import assets, dashboard, strategy, weather
from voltyard.operators.dealing import repartition_by_keys
from voltyard.operators.electrical import CURRENT, VOLTAGE, under_load
from voltyard.operators.thermal import TEMPERATURE, temperature_delta
from voltyard.sources.feeds import BATTERY, TELEMETRY
from voltyard.sources.journals import KeyFilter
from voltyard.sources.warehouse import Warehouse


class Charts(NamedTuple):
    """Battery chart data: voltage and temperature readings, per-rack temperature spread, and voltage vs. current."""

    readings: DataFrame
    spread: DataFrame
    under_load: DataFrame


def build_dashboard_pages(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Build one page per request, with metrics for the selected day and hardware and the site's current outlook.

    Panel values are null unless the page's ``status`` is ``ok``.
    """
    day_filter = _requested_days_filter(requests)
    environment, inverter, battery = (
        day_filter.rows_of(warehouse.readings(feed)) for feed in TELEMETRY
    )
    metrics = dashboard.compute_dashboard_metrics(
        requests, environment, inverter, repartition_by_keys(battery, RACK_DAY_KEY)
    )
    panels = build_outlook_panels(warehouse)
    panel_cols = (
        when(col("status") == "ok", col(name)).alias(name)
        for name in panels.drop(*SITE_KEY).columns
    )
    pages = metrics.join(panels, list(SITE_KEY), "left")
    return pages.select(
        "request_id",
        *SITE_KEY,
        "status",
        *dashboard.HEADLINE_PANEL,
        *dashboard.BATTERY_FIGURES,
        *panel_cols,
    )


def build_chart_points(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the battery chart points for each request, filtered to its selected hardware."""
    return dashboard.get_selected_readings(
        requests, _requested_days_filter(requests).rows_of(warehouse.readings(BATTERY))
    )


def get_site_charts(
    warehouse: Warehouse,
    site_id: int,
    day: date,
    racks: Sequence[str] | None = None,
    modules: Sequence[str] | None = None,
) -> Charts:
    """Return the battery charts for one site, day and hardware selection. The spread covers selected modules only."""
    site_readings = (
        warehouse.readings(BATTERY).read([day]).filter(col("site_id") == site_id)
    )
    selected = assets.with_module_labels(
        assets.filter_hardware(site_readings, racks, modules)
    )
    readings = selected.select(
        "rack_id", "global_module_id", "ts", VOLTAGE, CURRENT, TEMPERATURE
    )
    return Charts(
        readings,
        temperature_delta(readings, ["rack_id", "ts"]),
        under_load(readings).drop(TEMPERATURE),
    )


def weather_panels(warehouse: Warehouse) -> DataFrame:
    """Return the peak values of each site's published forecast, as numbers and display strings."""
    return weather.outlook(warehouse.processed_weather.read())


def recommendations(warehouse: Warehouse, top: int = 2) -> DataFrame:
    """Return the highest-priority recommendations for each site with both published prices and a published forecast."""
    return _build_recommendations(
        warehouse.processed_market.read(), warehouse.processed_weather.read(), top
    )


def build_outlook_panels(warehouse: Warehouse) -> DataFrame:
    """Build one row per site with published data, holding its price signal counts, weather peaks and top two actions."""
    signals = warehouse.processed_market.read()
    estimates = warehouse.processed_weather.read()
    signal = col("recommendation")
    hour_counts = (
        count_if(signal == name.upper()).alias(f"{name}_hours")
        for name in ("charge", "discharge")
    )
    market = signals.groupBy(*SITE_KEY, col("run_id").alias("market_run_id")).agg(
        *hour_counts
    )
    peaks = weather.compute_weather_peaks(estimates, RUN_KEY).withColumnRenamed(
        "run_id", "weather_run_id"
    )
    first_code, second_code = (
        F.max(when(col("action_no") == rank, col("code"))) for rank in (1, 2)
    )
    top_actions = _build_recommendations(signals, estimates, top=2)
    actions = top_actions.groupBy(*SITE_KEY).agg(
        first_code.alias("first_action"), second_code.alias("second_action")
    )
    return market.join(peaks, list(SITE_KEY), "full").join(
        actions, list(SITE_KEY), "full"
    )


def _build_recommendations(
    signals: DataFrame, estimates: DataFrame, top: int
) -> DataFrame:
    return strategy.get_top_recommendations(
        strategy.compute_current_conditions(signals, estimates), top
    )


def _requested_days_filter(requests: DataFrame) -> KeyFilter:
    return KeyFilter(dashboard.with_requested_day(requests), "op_date", SITE_KEY)
