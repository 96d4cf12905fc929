"""Compute the daily reports from stored readings.

The named queries clean the full landed history on every run. A nightly job avoids this by ingesting each day once,
after which every report reads only that day's readings.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from voltyard.operators import (
    anomalies,
    dashboard,
    electrical,
    energy,
    residuals,
    thermal,
)
from voltyard.operators.environment import compare_sensors_to_median
from voltyard.session import run_concurrently
from voltyard.sources.feeds import TELEMETRY
from voltyard.sources.tables import Table
from voltyard.sources.warehouse import Warehouse


def daily_reports(
    environment: DataFrame, inverter: DataFrame, battery: DataFrame
) -> dict[str, DataFrame]:
    """Build the reports that can be computed independently for each day, keyed by query name."""
    return {
        "daily_kpis": dashboard.daily_kpis(environment, inverter),
        "energy_and_rte": energy.energy_and_rte(inverter),
        "inverter_efficiency_residual": residuals.inverter_efficiency_residual(
            inverter
        ),
        "ambient_sensor_consensus": compare_sensors_to_median(environment),
        "rack_daily_summary": electrical.rack_daily_summary(battery),
        "thermal_risk_bands": thermal.compute_risk_bands(battery),
        "hottest_modules": thermal.get_hottest_modules(battery),
        "module_thermal_anomalies": anomalies.detect_module_anomalies(battery),
    }


def publish_daily_reports(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> dict[str, Table]:
    """Overwrite the given days (default: all stored days) in every report table, and return the tables."""
    readings_tables = [warehouse.readings(feed) for feed in TELEMETRY]
    if days is None:
        days = {day for table in readings_tables for day in table.days()}
    reports = daily_reports(*(table.read(days) for table in readings_tables))
    report_tables = {
        name: warehouse.report(name, dict(df.dtypes)) for name, df in reports.items()
    }
    run_concurrently(
        warehouse.spark,
        *(
            partial(report_tables[name].replace_days, df, days)
            for name, df in reports.items()
        )
    )
    return report_tables
