"""Queries that run a stream over all available landing data and return the resulting live table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from voltyard.keys import MODULE_TICK_KEY
from voltyard.operators.joins import union_by_name
from voltyard.plans import inputs
from voltyard.plans.energy import ENERGY_AND_RTE_SQL
from voltyard.plans.fragments import (
    BATTERY_SQL,
    ENVIRONMENT_SQL,
    INVERTER_SQL,
    MODULE_SQL,
    TICK_SQL,
    fill_gaps_sql,
    landed_sql,
    signals_sql,
    solar_estimate_sql,
)
from voltyard.plans.ingestion import DELIVERIES_SQL
from voltyard.plans.payloads import latest_hourly_rows_sql
from voltyard.plans.refresh import ARCHIVE_MARKET_PULLS_SQL
from voltyard.plans.strategy import TOP_RECOMMENDATIONS_SQL
from voltyard.plans.thermal import EXTREMES_SQL, RISK_BAND_SQL, THERMAL_ANOMALIES_SQL
from voltyard.plans.weather import MEASURES_SQL
from voltyard.sources.feeds import (
    BATTERY,
    BATTERY_MEASURES,
    TELEMETRY,
    WEATHER_MEASURES,
)
from voltyard.sources.warehouse import Warehouse
from voltyard.streaming import battery, outlook, telemetry
from voltyard.streaming.runner import StreamRunner, await_all


def _run_stream_to_completion(
    stream: Callable[[StreamRunner], StreamingQuery], spark: SparkSession, landing: str
) -> Warehouse:
    warehouse = inputs.scratch_warehouse(spark)
    await_all(stream(StreamRunner(landing, warehouse)))
    return warehouse


def stream_ingest_telemetry(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest each landed file of the three feeds into daily tables exactly once and return a delivery report."""
    runner = StreamRunner(landing, inputs.scratch_warehouse(spark))
    await_all(*(telemetry.deliveries(runner, feed) for feed in TELEMETRY))
    report_dfs = (
        telemetry.build_delivery_report(
            runner.warehouse.deliveries(feed).read()
        ).select(lit(feed.name).alias("feed"), "*")
        for feed in TELEMETRY
    )
    return union_by_name(*report_dfs)


STREAM_INGEST_TELEMETRY_SQL = f"""
    SELECT feed, site_id, op_date, count(*) AS rows_stored, count(DISTINCT reading_id) AS readings,
        max(received_at) AS last_received_at
    FROM {DELIVERIES_SQL} GROUP BY ALL"""


def stream_daily_energy(spark: SparkSession, landing: str) -> DataFrame:
    """Return daily energy and round-trip efficiency per site, updated as readings and corrections arrive."""
    energy_df = _run_stream_to_completion(
        telemetry.daily_energy, spark, landing
    ).live_energy.read()
    return energy_df.select(
        "site_id",
        "op_date",
        "samples",
        "total_discharged_mwh",
        "total_charged_mwh",
        "rte_percent",
    )


STREAM_DAILY_ENERGY_SQL = ENERGY_AND_RTE_SQL


def stream_power_irradiance(spark: SparkSession, landing: str) -> DataFrame:
    """Join the inverter and environment streams on site and timestamp."""
    return (
        _run_stream_to_completion(telemetry.power_irradiance, spark, landing)
        .live_pairs.read()
        .drop("op_date", "op_minute")
    )


STREAM_POWER_IRRADIANCE_SQL = f"""
    SELECT site_id, ts, i.reading_id AS inverter_reading_id, e.reading_id AS environment_reading_id,
        active_power_output_mw, max_solar_radiation_w_m2, grid_condition_ok
    FROM {INVERTER_SQL} i JOIN {ENVIRONMENT_SQL} e USING (site_id, ts)"""


def stream_site_silences(spark: SparkSession, landing: str) -> DataFrame:
    """Detect past and ongoing heartbeat gaps in each site's inverter telemetry."""
    return telemetry.detect_heartbeat_gaps(
        _run_stream_to_completion(
            telemetry.heartbeats, spark, landing
        ).live_heartbeats.read()
    )


STREAM_SITE_SILENCES_SQL = """
    SELECT site_id, received_at AS last_heard_at, heard_again_at,
        floor(epoch(ended_at - received_at))::BIGINT AS silent_seconds, heard_again_at IS NULL AS ongoing
    FROM (SELECT *, lead(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS heard_again_at,
            coalesce(heard_again_at, max(received_at) OVER ()) AS ended_at
        FROM inverter_telemetry)
    WHERE ended_at > received_at + INTERVAL 30 MINUTE"""


def stream_rack_temperature_delta(spark: SparkSession, landing: str) -> DataFrame:
    """Return the temperature spread and risk band per rack and tick, updated as battery readings arrive."""
    return (
        _run_stream_to_completion(battery.rack_spreads, spark, landing)
        .live_spreads.read()
        .drop("op_date")
    )


STREAM_RACK_TEMPERATURE_DELTA_SQL = f"""
    SELECT site_id, rack_id, {TICK_SQL} AS tick, {EXTREMES_SQL}, {RISK_BAND_SQL} FROM {landed_sql(BATTERY)}
    WHERE ts IS NOT NULL AND rack_id IS NOT NULL AND module_temperature_c IS NOT NULL
    GROUP BY site_id, rack_id, tick"""


def stream_module_status(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest reading for each module, for live monitoring."""
    status_df = _run_stream_to_completion(
        battery.module_status, spark, landing
    ).live_modules.read()
    return status_df.select(*MODULE_TICK_KEY, "reading_id", "ts", *BATTERY_MEASURES)


STREAM_MODULE_STATUS_SQL = f"""
    SELECT {MODULE_SQL}, tick, reading_id, ts, {", ".join(BATTERY_MEASURES)} FROM {BATTERY_SQL}
    QUALIFY tick = max(tick) OVER (PARTITION BY {MODULE_SQL})"""


def stream_thermal_alerts(spark: SparkSession, landing: str) -> DataFrame:
    """Return the active hot spot alerts, raised as scans arrive and re-evaluated on late-arriving data."""
    return battery.read_active_alerts(
        _run_stream_to_completion(battery.thermal_alerts, spark, landing)
    )


STREAM_THERMAL_ALERTS_SQL = f"""
    SELECT * EXCLUDE (is_thermal_anomaly) FROM ({THERMAL_ANOMALIES_SQL}) WHERE is_thermal_anomaly"""


def stream_market_signals(spark: SparkSession, landing: str) -> DataFrame:
    """Return the charge, hold and discharge signals computed for each price pull as it arrives."""
    signals_df = _run_stream_to_completion(
        outlook.market_signals, spark, landing
    ).live_signals.read()
    return signals_df.select(
        "site_id", "run_id", "ts", "pulled_at", "price_eur_mwh", "recommendation"
    )


STREAM_MARKET_SIGNALS_SQL = (
    f"SELECT * FROM {signals_sql(f'({ARCHIVE_MARKET_PULLS_SQL})')}"
)


def stream_weather_estimates(spark: SparkSession, landing: str) -> DataFrame:
    """Return each site's solar estimate, updated as forecast payloads arrive."""
    estimates_df = _run_stream_to_completion(
        outlook.weather_estimates, spark, landing
    ).live_weather.read()
    return estimates_df.select(
        "site_id",
        "hour_index",
        "payload_id",
        "ts",
        *WEATHER_MEASURES,
        "global_radiation",
        "estimated_power_kw",
    )


STREAM_WEATHER_ESTIMATES_SQL = f"""
    SELECT site_id, hour_index, payload_id, ts, {MEASURES_SQL}, global_radiation, estimated_power_kw
    FROM {solar_estimate_sql(fill_gaps_sql(latest_hourly_rows_sql("site_id"), "payload_id", "hour_index"))}"""


def stream_recommendations(spark: SparkSession, landing: str) -> DataFrame:
    """Return each site's top two recommendations, updated as prices and forecasts arrive."""
    return (
        _run_stream_to_completion(outlook.recommendations, spark, landing)
        .live_recommendations.read()
        .drop("advice")
    )


STREAM_RECOMMENDATIONS_SQL = f"""
    SELECT site_id, action_no, code, severity, market_pulled_at, weather_pulled_at FROM {TOP_RECOMMENDATIONS_SQL}"""
