"""Queries that store or export telemetry and return what was written."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from voltyard.jobs import export, telemetry
from voltyard.keys import MODULE_TICK_KEY
from voltyard.operators.readings import is_late
from voltyard.plans import inputs
from voltyard.plans.fragments import (
    BATTERY_SQL,
    MODULE_SQL,
    TICK_SQL,
    landed_sql,
    site_readings_sql,
)
from voltyard.session import create_scratch_dir
from voltyard.sources.feeds import (
    AMBIENT_SENSORS,
    BATTERY,
    BATTERY_MEASURES,
    ENVIRONMENT,
    INVERTER,
    INVERTER_MEASURES,
)

_ENVIRONMENT_MEASURES = (
    *AMBIENT_SENSORS,
    "max_solar_radiation_w_m2",
    "grid_condition_ok",
)

DELIVERIES_SQL = f"""(SELECT *, coalesce(sampled_at, received_at)::DATE AS op_date FROM (
    SELECT 'battery' AS feed, {MODULE_SQL}, {TICK_SQL} AS sampled_at, ts, reading_id, received_at FROM battery_telemetry
    UNION ALL SELECT 'inverter', site_id, '', '', ts, ts, reading_id, received_at FROM inverter_telemetry
    UNION ALL SELECT 'environment', site_id, '', '', ts, ts, reading_id, received_at FROM environment_telemetry))"""


def ingest_telemetry(
    spark: SparkSession, landing: str, day: date | None = None
) -> DataFrame:
    """Load the three telemetry feeds by day and return counts of landed, rejected, dropped and stored rows."""
    return telemetry.build_ingest_report(
        telemetry.ingest(landing, inputs.scratch_warehouse(spark), day)
    )


INGEST_TELEMETRY_SQL = f"""
    SELECT feed, site_id, op_date, count(*) AS rows_landed, count(*) FILTER (rejected) AS rows_rejected,
        count(*) FILTER (NOT rejected AND place > 1) AS rows_dropped,
        count(*) FILTER (NOT rejected AND place = 1) AS rows_stored
    FROM (SELECT *, sampled_at IS NULL OR rack_id IS NULL OR battery_module_id IS NULL AS rejected,
            row_number() OVER (PARTITION BY feed, {MODULE_SQL}, sampled_at) AS place
        FROM {DELIVERIES_SQL})
    GROUP BY ALL"""


def ingest_battery_readings(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the battery table, deduplicated per module and tick across jitter, resends and corrections."""
    warehouse = inputs.scratch_warehouse(spark)
    telemetry.load_feed(BATTERY.read_checked(spark, landing), BATTERY, warehouse)
    return (
        warehouse.readings(BATTERY)
        .read()
        .select(*MODULE_TICK_KEY, "op_date", "reading_id", "ts", *BATTERY_MEASURES)
    )


INGEST_BATTERY_READINGS_SQL = f"""
    SELECT {MODULE_SQL}, tick, op_date, reading_id, ts, {", ".join(BATTERY_MEASURES)} FROM {BATTERY_SQL}"""


def replace_inverter_day(
    spark: SparkSession, landing: str, day: date = inputs.DEFAULT_DAY
) -> DataFrame:
    """Simulate the midnight loads, backfill ``day`` with its late-arriving rows, and return the inverter table."""
    warehouse = inputs.scratch_warehouse(spark)
    raw_df = INVERTER.read_checked(spark, landing)
    telemetry.load_feed(
        raw_df.filter(to_date("received_at") == to_date("ts")), INVERTER, warehouse
    )
    telemetry.load_feed(raw_df, INVERTER, warehouse, day)
    return (
        warehouse.readings(INVERTER)
        .read()
        .select("site_id", "ts", "op_date", "reading_id", *INVERTER_MEASURES)
    )


REPLACE_INVERTER_DAY_SQL = f"""
    WITH loaded AS (FROM {landed_sql(INVERTER)} WHERE ts::DATE IN (received_at::DATE, DATE '{inputs.DEFAULT_DAY}'))
    SELECT site_id, ts, op_date, reading_id, {", ".join(INVERTER_MEASURES)} FROM {site_readings_sql("loaded")}"""


def merge_late_environment(spark: SparkSession, landing: str) -> DataFrame:
    """Load the on-time environment rows, upsert the late-arriving ones, and return the resulting table."""
    warehouse = inputs.scratch_warehouse(spark)
    raw_df = ENVIRONMENT.read_checked(spark, landing)
    telemetry.load_feed(raw_df.filter(~is_late()), ENVIRONMENT, warehouse)
    telemetry.merge_readings(raw_df.filter(is_late()), ENVIRONMENT, warehouse)
    merged_df = warehouse.readings(ENVIRONMENT).read()
    return merged_df.select(
        "site_id", "ts", "op_date", "reading_id", "merge_action", *_ENVIRONMENT_MEASURES
    )


MERGE_LATE_ENVIRONMENT_SQL = f"""
    WITH timed AS (
        SELECT *, received_at > ts + INTERVAL 1 HOUR AS late, bool_and(late) OVER (PARTITION BY site_id, ts) AS all_late
        FROM {landed_sql(ENVIRONMENT)})
    SELECT site_id, ts, op_date, reading_id,
        CASE WHEN all_late THEN 'inserted' WHEN late THEN 'updated' ELSE 'kept' END AS merge_action,
        {", ".join(_ENVIRONMENT_MEASURES)}
    FROM {site_readings_sql("timed")}"""


def export_battery_csv(spark: SparkSession, landing: str) -> DataFrame:
    """Export battery telemetry as daily gzip-compressed CSV files and read them back."""
    path = create_scratch_dir(spark)
    export.export_battery_csv(BATTERY.read_checked(spark, landing), path, "gzip")
    reading_id_col, *other_cols = BATTERY.schema
    return export.read_battery_csv(spark, path).select(
        reading_id_col, "op_date", *other_cols
    )


EXPORT_BATTERY_CSV_SQL = f"""
    SELECT DISTINCT reading_id, coalesce({TICK_SQL}, received_at)::DATE AS op_date, * EXCLUDE (reading_id)
    FROM {landed_sql(BATTERY)}"""
