"""Queries on site environment telemetry: ambient temperature sensors, solar irradiance and grid status."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators import environment
from voltyard.plans import inputs
from voltyard.plans.fragments import (
    ENVIRONMENT_SQL,
    INVERTER_SQL,
    landed_sql,
    sessionize_sql,
)
from voltyard.sources.feeds import AMBIENT_SENSORS, ENVIRONMENT

SENSOR_ROWS_SQL = f"""unnest(['S_01', 'S_02', 'S_03', 'S_04_HIGH_ANOMALY', 'S_05_LOW_ANOMALY']) AS sensor,
    unnest([{", ".join(AMBIENT_SENSORS)}]) AS temperature"""


def unpivot_sensors(spark: SparkSession, landing: str) -> DataFrame:
    """Unpivot the five ambient sensor columns of each raw reading into labelled rows for the sensor chart."""
    return environment.unpivot_sensors(
        ENVIRONMENT.read(spark, landing), ["site_id", "reading_id", "ts"]
    )


UNPIVOT_SENSORS_SQL = (
    f"SELECT site_id, reading_id, ts, {SENSOR_ROWS_SQL} FROM {landed_sql(ENVIRONMENT)}"
)


def ambient_sensor_consensus(spark: SparkSession, landing: str) -> DataFrame:
    """Compute daily statistics on each ambient sensor's deviation from the median of its site's sensors."""
    return environment.compare_sensors_to_median(inputs.environment(spark, landing))


AMBIENT_SENSOR_CONSENSUS_SQL = f"""
    SELECT site_id, op_date, sensor, count(*) AS samples, avg(deviation) AS mean_deviation_c,
        max(abs(deviation)) AS max_abs_deviation_c, max(temperature) - min(temperature) AS reading_range_c
    FROM (SELECT *, temperature - median(temperature) OVER reading AS deviation
        FROM (SELECT site_id, ts, op_date, {SENSOR_ROWS_SQL} FROM {ENVIRONMENT_SQL}) WHERE temperature IS NOT NULL
        WINDOW reading AS (PARTITION BY site_id, ts) QUALIFY count(*) OVER reading >= 3)
    GROUP BY ALL"""


def power_vs_irradiance(spark: SparkSession, landing: str) -> DataFrame:
    """Join inverter power and measured irradiance on site and timestamp, and add their daily correlation."""
    return environment.power_vs_irradiance(
        inputs.inverter(spark, landing), inputs.environment(spark, landing)
    )


POWER_VS_IRRADIANCE_SQL = f"""
    WITH aligned AS (
        SELECT site_id, ts, op_date, active_power_output_mw AS p, max_solar_radiation_w_m2 AS s
        FROM {INVERTER_SQL} FULL JOIN {ENVIRONMENT_SQL} USING (site_id, ts, op_date)),
    days AS (
        SELECT site_id, op_date, count(*) AS pairs, if(min(p) < max(p) AND min(s) < max(s), corr(p, s), NULL) AS r
        FROM aligned WHERE p + s IS NOT NULL GROUP BY ALL)
    SELECT site_id, ts, op_date, p AS active_power_output_mw, s AS max_solar_radiation_w_m2,
        coalesce(pairs, 0) AS day_pairs, r AS day_correlation
    FROM aligned LEFT JOIN days USING (site_id, op_date)"""


def efficiency_by_temperature(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate inverter efficiency and throughput by site and ambient temperature bucket."""
    return environment.compute_efficiency_by_temperature(
        inputs.inverter(spark, landing), inputs.environment(spark, landing)
    )


EFFICIENCY_BY_TEMPERATURE_SQL = f"""
    SELECT site_id, (floor(ambient_temp_sensor_01_c / 5) * 5)::BIGINT AS band_from_c, count(*) AS samples,
        avg(ambient_temp_sensor_01_c) AS mean_ambient_c, avg(inverter_efficiency_percent) AS mean_efficiency_percent,
        sum(charged + discharged) AS throughput_mwh
    FROM {INVERTER_SQL} JOIN {ENVIRONMENT_SQL} USING (site_id, ts)
    WHERE ambient_temp_sensor_01_c IS NOT NULL AND inverter_efficiency_percent BETWEEN 95 AND 99.5 GROUP BY ALL"""


def grid_outages(spark: SparkSession, landing: str) -> DataFrame:
    """Detect grid outages and compute the energy charged and discharged by the site's battery during each."""
    return environment.grid_outages(
        inputs.environment(spark, landing), inputs.inverter(spark, landing)
    )


GRID_OUTAGES_SQL = f"""
    WITH flags AS {sessionize_sql(ENVIRONMENT_SQL, "site_id", "ts", "grid_condition_ok", 15)},
    outages AS (
        SELECT site_id, min(ts) AS start_ts, max(ts) AS end_ts, 10 * count(*) AS outage_minutes
        FROM flags WHERE grid_condition_ok = 0 GROUP BY site_id, run_no),
    restored AS (
        SELECT *, (SELECT min(ts) FROM flags f WHERE f.site_id = o.site_id AND ts > end_ts AND grid_condition_ok = 1)
            AS restored_ts
        FROM outages o)
    SELECT o.*, coalesce(sum(discharged), 0) AS discharged_mwh, coalesce(sum(charged), 0) AS charged_mwh
    FROM restored o LEFT JOIN {INVERTER_SQL} i
        ON i.site_id = o.site_id AND ts >= start_ts AND ts < end_ts + INTERVAL 10 MINUTE
    GROUP BY ALL"""
