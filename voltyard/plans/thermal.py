"""Battery temperature queries: per-rack spread, anomaly detection and module thermal models."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators import anomalies, thermal
from voltyard.plans import inputs
from voltyard.plans.fragments import (
    BATTERY_SQL,
    ENVIRONMENT_SQL,
    MODULE_SQL,
    landed_sql,
    sessionize_sql,
)
from voltyard.sources.feeds import BATTERY, SCANS

EXTREMES_SQL = """max(module_temperature_c) AS max_temp_c, min(module_temperature_c) AS min_temp_c,
    max_temp_c - min_temp_c AS delta_t_c"""
RISK_BAND_SQL = """CASE WHEN delta_t_c < 5 THEN 'normal' WHEN delta_t_c <= 10 THEN 'concern'
    WHEN delta_t_c > 10 THEN 'high_risk' END AS risk_band"""


def _z_score_sql(value: str) -> str:
    return f"""({value} - median({value}) OVER peers)
        / if(stddev_samp({value}) OVER peers = 0, 1e-6, stddev_samp({value}) OVER peers)"""


def temperature_delta(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the module temperature spread (max - min) per rack and raw timestamp."""
    return thermal.temperature_delta(BATTERY.read(spark, landing))


TEMPERATURE_DELTA_SQL = f"""
    SELECT site_id, rack_id, ts, {EXTREMES_SQL} FROM {landed_sql(BATTERY)}
    WHERE ts IS NOT NULL AND rack_id IS NOT NULL GROUP BY site_id, rack_id, ts"""


def thermal_risk_bands(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each rack's temperature spread and risk band per sampling tick, so clock jitter cannot mask a spread."""
    return thermal.compute_risk_bands(inputs.battery(spark, landing))


THERMAL_RISK_BANDS_SQL = f"""
    SELECT site_id, rack_id, tick, op_date, count(module_temperature_c) AS modules, {EXTREMES_SQL}, {RISK_BAND_SQL}
    FROM {BATTERY_SQL} GROUP BY site_id, rack_id, tick, op_date"""


def thermal_risk_episodes(spark: SparkSession, landing: str) -> DataFrame:
    """Detect periods when a rack's temperature spread stayed high enough to degrade its modules unevenly."""
    return thermal.detect_risk_episodes(inputs.battery(spark, landing))


THERMAL_RISK_EPISODES_SQL = f"""
    SELECT site_id, rack_id, min(tick) AS start_tick, max(tick) AS end_tick, count(*) AS ticks,
        max(delta_t_c) AS peak_delta_t_c, first(tick ORDER BY delta_t_c DESC, tick) AS peak_tick,
        count(*) FILTER (delta_t_c > 10) AS high_risk_ticks
    FROM {sessionize_sql(f"({THERMAL_RISK_BANDS_SQL})", "site_id, rack_id", "tick", "(delta_t_c >= 5)", 10)}
    WHERE delta_t_c >= 5 GROUP BY site_id, rack_id, run_no"""


def thermal_heatmap(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate each module's temperature and its deviation from the rack mean by hour of day."""
    return thermal.build_temperature_heatmap(inputs.battery(spark, landing))


THERMAL_HEATMAP_SQL = f"""
    SELECT {MODULE_SQL}, hour(tick)::INT AS hour_of_day, count(*) AS samples, avg(t) AS mean_temp_c,
        max(t) AS max_temp_c, avg(t - rack_mean) AS mean_excess_c
    FROM (SELECT *, module_temperature_c AS t, avg(t) OVER (PARTITION BY site_id, rack_id, tick) AS rack_mean
        FROM {BATTERY_SQL} WHERE t IS NOT NULL)
    GROUP BY ALL"""


def hottest_modules(spark: SparkSession, landing: str, top: int = 3) -> DataFrame:
    """Return the ``top`` hottest modules per site and day as candidates for cooling checks."""
    return thermal.get_hottest_modules(inputs.battery(spark, landing), top)


HOTTEST_MODULES_SQL = f"""
    SELECT site_id, op_date,
        row_number() OVER (PARTITION BY site_id, op_date ORDER BY peak_temp_c DESC, rack_id, battery_module_id)::INT
            AS place,
        rack_id, battery_module_id, peak_temp_c, peak_tick
    FROM (SELECT {MODULE_SQL}, op_date, max(module_temperature_c) AS peak_temp_c,
            first(tick ORDER BY module_temperature_c DESC, tick) AS peak_tick
        FROM {BATTERY_SQL} WHERE module_temperature_c IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 3"""


def thermal_model_fit(spark: SparkSession, landing: str) -> DataFrame:
    """Fit each module's heating and cooling coefficients, which help identify blocked cooling."""
    return thermal.thermal_model_fit(
        inputs.load_battery_steps(spark, landing), inputs.environment(spark, landing)
    )


THERMAL_MODEL_FIT_SQL = f"""
    WITH plausible AS (FROM {BATTERY_SQL} WHERE module_temperature_c > -40 AND module_temperature_c < 125),
    steps AS (
        SELECT {MODULE_SQL}, module_temperature_c - previous AS y, pow(rack_total_current_a, 2) AS a,
            ambient - previous AS b
        FROM plausible
        JOIN (SELECT {MODULE_SQL}, tick + INTERVAL 10 MINUTE AS tick, module_temperature_c AS previous FROM plausible)
            USING ({MODULE_SQL}, tick)
        JOIN (SELECT site_id, ts AS tick, ambient_temp_sensor_01_c AS ambient FROM {ENVIRONMENT_SQL})
            USING (site_id, tick)
        WHERE a IS NOT NULL AND b IS NOT NULL),
    planes AS (
        SELECT {MODULE_SQL},
            if(least(var_pop(a), var_pop(b)) > 1e-18 AND abs(corr(a, b)) < 1 - 1e-12,
                var_pop(a) * var_pop(b) - pow(covar_pop(a, b), 2), NULL) AS determinant,
            (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant AS heating,
            (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant AS cooling,
            avg(y) - heating * avg(a) - cooling * avg(b) AS offset_c
        FROM steps GROUP BY {MODULE_SQL} HAVING count(*) >= 30 AND max(a) > 25)
    SELECT {MODULE_SQL}, count(*) AS samples, heating, cooling, offset_c,
        sqrt(avg(pow(y - heating * a - cooling * b - offset_c, 2))) AS rmse_c
    FROM steps JOIN planes USING ({MODULE_SQL}) GROUP BY ALL"""


def spatial_temperature_stats(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the median and standard deviation of battery temperatures per site and scan timestamp."""
    return anomalies.spatial_stats(SCANS.read(spark, landing))


SPATIAL_TEMPERATURE_STATS_SQL = f"""
    SELECT site_id, ts, count(temperature) AS readings, median(temperature) AS spatial_median,
        stddev_samp(temperature) AS spatial_std
    FROM {landed_sql(SCANS)} WHERE ts IS NOT NULL GROUP BY ALL"""


def thermal_anomalies(
    spark: SparkSession,
    landing: str,
    threshold_sigma: float = anomalies.THRESHOLD_SIGMA,
) -> DataFrame:
    """Compute the z-score of each scanned temperature within its site and timestamp, and flag outliers."""
    return anomalies.thermal_anomalies(
        SCANS.read(spark, landing), threshold_sigma=threshold_sigma
    )


THERMAL_ANOMALIES_SQL = f"""
    SELECT *, if(ts IS NULL, NULL, {_z_score_sql("temperature")}) AS temperature_z_score,
        coalesce(round(abs(temperature_z_score), 9) > 3, false) AS is_thermal_anomaly
    FROM {landed_sql(SCANS)} WINDOW peers AS (PARTITION BY site_id, ts)"""


def peeled_thermal_anomalies(spark: SparkSession, landing: str) -> DataFrame:
    """Detect hot spots by iteratively removing the larger outliers that mask them, and record which pass found each."""
    return anomalies.detect_anomalies_iteratively(SCANS.read(spark, landing))


def module_thermal_anomalies(spark: SparkSession, landing: str) -> DataFrame:
    """Return, per day, the modules whose continuous telemetry had temperature outliers relative to their site."""
    return anomalies.detect_module_anomalies(inputs.battery(spark, landing))


MODULE_THERMAL_ANOMALIES_SQL = f"""
    SELECT {MODULE_SQL}, op_date, count(score) AS scored, count(*) FILTER (anomalous) AS anomalies,
        min(tick) FILTER (anomalous) AS first_tick, max(tick) FILTER (anomalous) AS last_tick,
        max(score) AS max_abs_score
    FROM (SELECT *, abs({_z_score_sql("module_temperature_c")}) AS score, round(score, 9) > 3 AS anomalous
        FROM {BATTERY_SQL} WINDOW peers AS (PARTITION BY site_id, tick))
    GROUP BY ALL HAVING anomalies > 0"""
