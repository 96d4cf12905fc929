"""Queries on the electrical health of modules and racks."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators import cycles, electrical, robust_fit
from voltyard.plans import inputs
from voltyard.plans.fragments import BATTERY_SQL, MODULE_SQL, landed_sql
from voltyard.sources.feeds import BATTERY

_FIT_POINTS_SQL = f"""(SELECT *, module_voltage_v AS v, rack_total_current_a AS i FROM {BATTERY_SQL}
    WHERE abs(i) > 5 AND v > 2.5 AND v < 4.2)"""


def under_load_samples(spark: SparkSession, landing: str) -> DataFrame:
    """Return the raw battery readings taken under load, for plotting voltage against current."""
    return electrical.under_load(BATTERY.read(spark, landing)).drop("received_at")


UNDER_LOAD_SAMPLES_SQL = f"""
    SELECT * EXCLUDE (received_at) FROM {landed_sql(BATTERY)} WHERE abs(rack_total_current_a) > 5"""


def internal_resistance_fit(spark: SparkSession, landing: str) -> DataFrame:
    """Fit each module's internal resistance and open-circuit voltage over its full history."""
    return electrical.fit_internal_resistance(inputs.battery(spark, landing))


INTERNAL_RESISTANCE_FIT_SQL = f"""
    SELECT {MODULE_SQL}, count(*) AS samples,
        if(min(i) < max(i), -regr_slope(v, i), NULL) AS resistance_ohm,
        if(min(i) < max(i), regr_intercept(v, i), NULL) AS open_circuit_v,
        if(min(i) < max(i), if(min(v) < max(v), regr_r2(v, i), 1), NULL) AS r_squared
    FROM {_FIT_POINTS_SQL} GROUP BY ALL"""


def robust_resistance_fit(spark: SparkSession, landing: str) -> DataFrame:
    """Fit each module's resistance and open-circuit voltage curve, controlling for outliers and state of charge."""
    return robust_fit.fit_robust_resistance(inputs.battery(spark, landing))


def resistance_trend(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the trend in each module's daily resistance to identify ageing modules."""
    return electrical.compute_resistance_trend(inputs.battery(spark, landing))


RESISTANCE_TREND_SQL = f"""
    SELECT {MODULE_SQL}, count(*) AS fitted_days, arg_min(ohm, op_date) AS first_ohm,
        arg_max(ohm, op_date) AS last_ohm, avg(ohm) AS mean_ohm,
        if(count(*) > 1, regr_slope(ohm, op_date - DATE '2000-01-01'), NULL) AS trend_ohm_per_day
    FROM (SELECT {MODULE_SQL}, op_date, -regr_slope(v, i) AS ohm FROM {_FIT_POINTS_SQL}
        GROUP BY ALL HAVING count(*) >= 10 AND min(i) < 0 AND max(i) > 0)
    GROUP BY ALL"""


def capacity_fade(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate each module's daily usable capacity and its state of health relative to the first estimate."""
    return electrical.capacity_fade(inputs.load_battery_steps(spark, landing))


CAPACITY_FADE_SQL = f"""
    WITH unpinned AS (FROM {BATTERY_SQL} WHERE soc_percent > 0 AND soc_percent < 100),
    days AS (
        SELECT {MODULE_SQL}, op_date, sum(rack_total_current_a / 6) AS discharged_ah,
            sum(previous - soc_percent) AS soc_drop, 100 * discharged_ah / soc_drop AS capacity_ah
        FROM unpinned
        JOIN (SELECT {MODULE_SQL}, tick + INTERVAL 10 MINUTE AS tick, soc_percent AS previous FROM unpinned)
            USING ({MODULE_SQL}, tick)
        WHERE rack_total_current_a > 5 GROUP BY {MODULE_SQL}, op_date HAVING round(soc_drop, 6) >= 10)
    SELECT *, 100 * capacity_ah / first(capacity_ah) OVER (PARTITION BY {MODULE_SQL} ORDER BY op_date) AS soh_percent,
        soh_percent <= 80 AS needs_review
    FROM days"""


def cycle_depth_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Count each module's charge cycles by depth, using rainflow counting over its full history."""
    return cycles.cycle_depth_counts(inputs.battery(spark, landing))


def rack_daily_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize health metrics per rack and day."""
    return electrical.rack_daily_summary(inputs.battery(spark, landing))


RACK_DAILY_SUMMARY_SQL = f"""
    SELECT site_id, rack_id, op_date, count(*) AS ticks, avg(soc) AS mean_soc_percent, avg(volts) AS mean_voltage_v,
        sum(greatest(-amps, 0) / 6) AS charged_ah, sum(greatest(amps, 0) / 6) AS discharged_ah,
        max(volt_spread) AS max_voltage_spread_v, max(soc_spread) AS max_soc_spread,
        count(*) FILTER (outside) AS ticks_outside_range
    FROM (SELECT site_id, rack_id, op_date, tick, avg(soc_percent) AS soc, avg(module_voltage_v) AS volts,
            avg(rack_total_current_a) AS amps, max(module_voltage_v) - min(module_voltage_v) AS volt_spread,
            max(soc_percent) - min(soc_percent) AS soc_spread, bool_or(soc_percent NOT BETWEEN 20 AND 80) AS outside
        FROM {BATTERY_SQL} GROUP BY ALL)
    GROUP BY ALL"""
