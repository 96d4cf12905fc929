"""Queries for the monitoring dashboard's filters, panels and charts."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltyard import serving
from voltyard.jobs import market, telemetry, weather
from voltyard.operators import assets, dashboard
from voltyard.operators.pulls import select_pull
from voltyard.operators.readings import (
    build_site_day_filter,
    deduplicate_feed_readings,
    is_on_operating_date,
    file_may_contain_samples,
)
from voltyard.operators.weather import estimate_solar
from voltyard.plans import inputs
from voltyard.plans.energy import ENERGY_AND_RTE_SQL
from voltyard.plans.fragments import (
    BATTERY_SQL,
    ENVIRONMENT_SQL,
    FORECAST_PULLS_SQL,
    INVERTER_SQL,
    MODULE_SQL,
    PRICE_PULLS_SQL,
    latest_pull_sql,
    solar_estimate_sql,
)
from voltyard.plans.refresh import (
    REFRESH_MARKET_SIGNALS_SQL,
    REFRESH_WEATHER_ESTIMATES_SQL,
)
from voltyard.plans.strategy import TOP_RECOMMENDATIONS_SQL
from voltyard.session import run_concurrently
from voltyard.sources import feeds

_SHORT_LABEL_SQL = "replace(battery_module_id, 'battery_module_0', 'bat')"
_GLOBAL_LABEL_SQL = rf"""array_to_string([upper(part[1]) || lower(part[2:])
        FOR part IN regexp_extract_all(replace(rack_id, '_', ' '), '\pL+|\PL+')], '')
    || replace({_SHORT_LABEL_SQL}, 'battery_module_', 'bat')"""
_PASSING_SQL = f"""(
    SELECT request_id, b.* FROM dashboard_requests r
    JOIN (SELECT *, {_GLOBAL_LABEL_SQL} AS global_module_id FROM {BATTERY_SQL}) b
        ON b.site_id = r.site_id AND strftime(op_date, '%Y%m%d') = date_key
    WHERE (racks IS NULL OR list_contains(racks, rack_id))
        AND (modules IS NULL OR list_contains(modules, global_module_id)))"""


def _load_day_readings(spark: SparkSession, landing: str, day: date) -> list[DataFrame]:
    """Load one day's environment, inverter and battery readings, pruning files by their footer statistics.

    Raises if a feed cannot be read or if any of its files is missing a column.
    """

    def load_readings(feed: feeds.Feed) -> DataFrame:
        candidates_df = feed.landed(spark, landing).read(
            file_may_contain_samples(feed, day), [day]
        )
        return deduplicate_feed_readings(
            feed, candidates_df.filter(is_on_operating_date(feed, day))
        )

    return run_concurrently(
        spark, *(partial(load_readings, feed) for feed in feeds.TELEMETRY)
    )


def _load_requested_readings(
    requests: DataFrame, landing: str, *source_feeds: feeds.Feed
) -> list[DataFrame]:
    """Load each feed's deduplicated readings for the requested sites and days. The result may include extra rows."""
    prune = build_site_day_filter(dashboard.with_requested_day(requests))
    return [
        deduplicate_feed_readings(
            feed, prune(feed.read(requests.sparkSession, landing), feed)
        )
        for feed in source_feeds
    ]


def available_dates(spark: SparkSession, landing: str) -> DataFrame:
    """List the selectable dates for each site, oldest first. The result is empty if no data has landed."""
    return dashboard.available_dates(feeds.ENVIRONMENT.read_if_landed(spark, landing))


AVAILABLE_DATES_SQL = """
    SELECT *, strftime(op_date, '%Y%m%d') AS date_key, op_date::VARCHAR AS date_label,
        row_number() OVER (PARTITION BY site_id ORDER BY op_date)::INT AS seq
    FROM (SELECT DISTINCT site_id, ts::DATE AS op_date FROM environment_telemetry WHERE ts IS NOT NULL)"""


def load_daily_telemetry(
    spark: SparkSession, landing: str, day: date = inputs.DEFAULT_DAY
) -> DataFrame:
    """Load one day of the three telemetry feeds in time order, for sites with data in all three."""
    return dashboard.union_ordered_telemetry(*_load_day_readings(spark, landing, day))


LOAD_DAILY_TELEMETRY_SQL = f"""
    SELECT site_id, feed, row_number() OVER (PARTITION BY site_id, feed ORDER BY ts, reading_id) AS seq, reading_id,
        ts, rack_id, {_SHORT_LABEL_SQL} AS module_label,
        coalesce(ambient_temp_sensor_01_c, module_temperature_c) AS temperature_c, active_power_output_mw,
        module_voltage_v
    FROM (SELECT 'environment' AS feed, * FROM {ENVIRONMENT_SQL}
        UNION ALL BY NAME SELECT 'inverter' AS feed, * FROM {INVERTER_SQL}
        UNION ALL BY NAME SELECT 'battery' AS feed, * FROM {BATTERY_SQL})
    WHERE op_date = DATE '{inputs.DEFAULT_DAY}' QUALIFY count(DISTINCT feed) OVER (PARTITION BY site_id) = 3"""


def asset_catalog(spark: SparkSession, landing: str) -> DataFrame:
    """List each site's racks and modules with their display labels, in hardware picker order."""
    return assets.asset_catalog(feeds.BATTERY.read(spark, landing))


ASSET_CATALOG_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY global_module_id, rack_id, battery_module_id) AS seq,
        count(DISTINCT rack_id) OVER (PARTITION BY site_id) AS site_racks,
        count(*) OVER (PARTITION BY site_id, rack_id) AS rack_modules
    FROM (SELECT DISTINCT {MODULE_SQL}, {_SHORT_LABEL_SQL} AS module_label, {_GLOBAL_LABEL_SQL} AS global_module_id
        FROM battery_telemetry WHERE rack_id IS NOT NULL AND battery_module_id IS NOT NULL)"""


def filter_hardware(spark: SparkSession, landing: str) -> DataFrame:
    """Return the modules that match each dashboard request's site, day and hardware filters."""
    requests = feeds.REQUESTS.read(spark, landing)
    return dashboard.get_requested_modules(
        requests, *_load_requested_readings(requests, landing, feeds.BATTERY)
    )


FILTER_HARDWARE_SQL = f"""
    SELECT request_id, rack_id, battery_module_id, site_id, op_date, global_module_id, count(*) AS readings,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM {_PASSING_SQL} GROUP BY ALL"""


def daily_kpis(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the KPIs per site and day, as numbers and formatted strings."""
    return dashboard.daily_kpis(
        inputs.environment(spark, landing), inputs.inverter(spark, landing)
    )


DAILY_KPIS_SQL = f"""
    SELECT site_id, op_date, max_ambient_c, total_charged_mwh, total_discharged_mwh, rte_percent,
        printf('%.1f °C', max_ambient_c) AS ambient_text, printf('%.1f %%', rte_percent) AS rte_text,
        printf('%.2f MWh', total_charged_mwh) AS charged_text,
        printf('%.2f MWh', total_discharged_mwh) AS discharged_text
    FROM (SELECT site_id, op_date, max(ambient_temp_sensor_01_c) AS max_ambient_c FROM {ENVIRONMENT_SQL} GROUP BY ALL)
    JOIN ({ENERGY_AND_RTE_SQL}) USING (site_id, op_date)"""


def dashboard_report(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the daily KPIs and the selected hardware's battery metrics for each dashboard request."""
    requests = feeds.REQUESTS.read(spark, landing)
    return dashboard.compute_dashboard_metrics(
        requests, *_load_requested_readings(requests, landing, *feeds.TELEMETRY)
    )


DASHBOARD_REPORT_SQL = f"""
    WITH complete_days AS (
        SELECT *, strftime(op_date, '%Y%m%d') AS date_key
        FROM ({DAILY_KPIS_SQL}) SEMI JOIN {BATTERY_SQL} USING (site_id, op_date)),
    figures AS (
        SELECT request_id, max_ambient_c, total_discharged_mwh, total_charged_mwh, rte_percent,
            count(*) AS battery_readings, count(*) FILTER (abs(rack_total_current_a) > 5) AS under_load_readings,
            max(above_coolest) AS max_delta_t_c
        FROM (SELECT *, module_temperature_c - min(module_temperature_c) OVER (PARTITION BY request_id, rack_id, ts)
                AS above_coolest FROM {_PASSING_SQL})
        JOIN complete_days USING (site_id, op_date) GROUP BY ALL)
    SELECT request_id, site_id,
        CASE WHEN op_date IS NULL THEN 'no_data' WHEN battery_readings IS NULL THEN 'no_assets' ELSE 'ok' END AS status,
        figures.* EXCLUDE (request_id)
    FROM dashboard_requests LEFT JOIN complete_days USING (site_id, date_key) LEFT JOIN figures USING (request_id)"""


def site_dashboard(
    spark: SparkSession,
    landing: str,
    site_id: int,
    day: date,
    racks: Sequence[str] | None = None,
    modules: Sequence[str] | None = None,
) -> DataFrame:
    """Compute dashboard metrics for one site, day and hardware selection, reading only that site and day."""
    request_df = dashboard.create_single_request(spark, site_id, day, racks, modules)
    reading_dfs = (
        df.filter(col("site_id") == site_id)
        for df in _load_day_readings(spark, landing, day)
    )
    return dashboard.compute_dashboard_metrics(request_df, *reading_dfs)


def serve_stored_dashboard(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest telemetry, refresh the market and weather tables, and build each request's page from stored data only."""
    warehouse = inputs.scratch_warehouse(spark)
    jobs = [telemetry.ingest, market.refresh_signals]
    if not feeds.FORECASTS.read_checked(spark, landing).isEmpty():
        jobs.append(weather.refresh_estimates)
    run_concurrently(spark, *(partial(job, landing, warehouse) for job in jobs))
    return serving.build_dashboard_pages(warehouse, feeds.REQUESTS.read(spark, landing))


SERVE_STORED_DASHBOARD_SQL = f"""
    WITH panels AS (
        SELECT *, 'ok' AS status
        FROM (SELECT site_id, run_id AS market_run_id, count(*) FILTER (recommendation = 'CHARGE') AS charge_hours,
                count(*) FILTER (recommendation = 'DISCHARGE') AS discharge_hours
            FROM ({REFRESH_MARKET_SIGNALS_SQL}) GROUP BY ALL)
        FULL JOIN (SELECT site_id, run_id AS weather_run_id, max(temperature_2m) AS max_temp,
                max(global_radiation) AS max_solar, max(estimated_power_kw) AS max_power_kw
            FROM ({REFRESH_WEATHER_ESTIMATES_SQL}) GROUP BY ALL) USING (site_id)
        LEFT JOIN (SELECT site_id, max(code) FILTER (action_no = 1) AS first_action,
                max(code) FILTER (action_no = 2) AS second_action
            FROM {TOP_RECOMMENDATIONS_SQL} GROUP BY ALL) USING (site_id))
    SELECT request_id, site_id, status, max_ambient_c, total_charged_mwh, total_discharged_mwh, rte_percent,
        battery_readings, under_load_readings, max_delta_t_c, panels.* EXCLUDE (site_id, status)
    FROM ({DASHBOARD_REPORT_SQL}) LEFT JOIN panels USING (site_id, status)"""


def selection_chart_series(spark: SparkSession, landing: str) -> DataFrame:
    """Build the battery chart points for each request's day and hardware from the stored battery table."""
    warehouse = inputs.scratch_warehouse(spark)
    telemetry.load_feed(
        feeds.BATTERY.read_checked(spark, landing), feeds.BATTERY, warehouse
    )
    return serving.build_chart_points(warehouse, feeds.REQUESTS.read(spark, landing))


SELECTION_CHART_SERIES_SQL = f"""
    SELECT request_id, reading_id, {MODULE_SQL}, global_module_id, ts, module_voltage_v, rack_total_current_a,
        module_temperature_c, coalesce(abs(rack_total_current_a) > 5, false) AS under_load,
        max(module_temperature_c) OVER peers - min(module_temperature_c) OVER peers AS delta_t_c
    FROM {_PASSING_SQL} WINDOW peers AS (PARTITION BY request_id, rack_id, ts)"""


def metric_series(spark: SparkSession, landing: str) -> DataFrame:
    """Build the line chart series: module voltage and temperature, price, forecast temperature and solar power."""
    estimates_df = estimate_solar(select_pull(feeds.FORECASTS.read(spark, landing)))
    return dashboard.metric_series(
        inputs.battery(spark, landing),
        inputs.load_latest_prices(spark, landing),
        estimates_df,
    )


METRIC_SERIES_SQL = f"""
    SELECT {MODULE_SQL}, unnest(['module_voltage_v', 'module_temperature_c']) AS metric, ts,
        unnest([module_voltage_v, module_temperature_c]) AS metric_value
    FROM {BATTERY_SQL}
    UNION ALL SELECT site_id, '', '', 'price_eur_mwh', ts, price_eur_mwh FROM {latest_pull_sql(PRICE_PULLS_SQL)}
    UNION ALL SELECT site_id, '', '', unnest(['temperature_2m', 'estimated_power_kw']), ts,
        unnest([temperature_2m, estimated_power_kw])
    FROM {solar_estimate_sql(latest_pull_sql(FORECAST_PULLS_SQL))}"""


def inspection_advice_severity(spark: SparkSession, landing: str) -> DataFrame:
    """Return each inspection with its rack and module IDs and its advice classified as warning, success or info."""
    return assets.grade_inspections(feeds.INSPECTIONS.read(spark, landing))


INSPECTION_ADVICE_SEVERITY_SQL = """
    SELECT inspection_id, site_id, printf('rack_%02d', rack_no) AS rack_id,
        printf('battery_module_%02d', module_no) AS battery_module_id,
        CASE WHEN contains(advice, 'WARNING') OR contains(advice, 'RISK') THEN 'warning'
            WHEN contains(advice, 'CHARGE') OR contains(advice, 'ARBITRAGE') THEN 'success' ELSE 'info' END AS severity,
        row_number() OVER (PARTITION BY site_id ORDER BY inspected_at, inspection_id) AS action_no
    FROM module_inspections"""
