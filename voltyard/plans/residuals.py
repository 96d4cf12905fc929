"""Queries that compute telemetry residuals against reference models. Each accepts an optional model override."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.functions.physics import (
    ClearSkyModel,
    DailyTemperatureModel,
    DispatchSchedule,
    InverterEfficiencyCurve,
    SocProfile,
    ThermalModel,
)
from voltyard.operators import residuals
from voltyard.plans import inputs
from voltyard.plans.environment import SENSOR_ROWS_SQL
from voltyard.plans.fragments import (
    BATTERY_SQL,
    ENVIRONMENT_SQL,
    INVERTER_SQL,
    MODULE_SQL,
)

_HOUR_SQL = "hour(ts) + minute(ts) / 60 + second(ts) / 3600"
_CURRENT_SQL = (
    "(-80 * exp(-pow((h - 12.5) / 2.5, 2)) + 115 * exp(-pow((h - 19.5) / 1.8, 2)))"
)
_NUMBERED_SQL = f"""(SELECT *, hour(tick) + minute(tick) / 60 AS h,
    try_cast(regexp_extract(rack_id, '[0-9]+$') AS DOUBLE) AS r,
    try_cast(regexp_extract(battery_module_id, '[0-9]+$') AS DOUBLE) AS m,
    (3.14 * r + 1.618 * m) % 1 AS v FROM {BATTERY_SQL})"""


def irradiance_residual(
    spark: SparkSession, landing: str, sky: ClearSkyModel = ClearSkyModel()
) -> DataFrame:
    """Compute the residual of each irradiance reading against the clear-sky model."""
    return residuals.irradiance_residual(inputs.environment(spark, landing), sky)


IRRADIANCE_RESIDUAL_SQL = f"""
    SELECT site_id, ts, op_date, date_trunc('hour', ts) AS hour_start, date_trunc('minute', ts) AS minute_start,
        {_HOUR_SQL} AS decimal_hour, max_solar_radiation_w_m2 AS measured_w_m2,
        if(decimal_hour > 6 AND decimal_hour < 18, 900 * sin(pi() * (decimal_hour - 6) / 12), 0) AS expected_w_m2,
        measured_w_m2 - expected_w_m2 AS residual_w_m2
    FROM {ENVIRONMENT_SQL}"""


def ambient_sensor_bias(
    spark: SparkSession,
    landing: str,
    air: DailyTemperatureModel = DailyTemperatureModel(),
) -> DataFrame:
    """Compute each ambient sensor's bias against the daily temperature model, to detect offset or stuck sensors."""
    return residuals.ambient_sensor_bias(inputs.environment(spark, landing), air)


AMBIENT_SENSOR_BIAS_SQL = f"""
    SELECT site_id, sensor, count(temperature) AS samples,
        avg(temperature - (24.5 + 2.5 * sin(pi() * (h - 9.5) / 12))) AS mean_residual_c,
        stddev_samp(temperature) AS reading_std_c
    FROM (SELECT site_id, {_HOUR_SQL} AS h, {SENSOR_ROWS_SQL} FROM {ENVIRONMENT_SQL}) GROUP BY ALL"""


def dispatch_power_residual(
    spark: SparkSession, landing: str, schedule: DispatchSchedule = DispatchSchedule()
) -> DataFrame:
    """Compute the residual of each inverter power sample against the dispatch schedule."""
    return residuals.dispatch_power_residual(inputs.inverter(spark, landing), schedule)


DISPATCH_POWER_RESIDUAL_SQL = f"""
    SELECT site_id, ts, active_power_output_mw AS measured_mw, {_CURRENT_SQL} * 800 / 200000 AS expected_mw,
        measured_mw - expected_mw AS residual_mw
    FROM (SELECT *, {_HOUR_SQL} AS h FROM {INVERTER_SQL})"""


def inverter_efficiency_residual(
    spark: SparkSession,
    landing: str,
    curve: InverterEfficiencyCurve = InverterEfficiencyCurve(),
) -> DataFrame:
    """Aggregate efficiency residuals against the reference load curve per inverter and day."""
    return residuals.inverter_efficiency_residual(
        inputs.inverter(spark, landing), curve
    )


INVERTER_EFFICIENCY_RESIDUAL_SQL = f"""
    SELECT site_id, op_date, count(*) AS samples, avg(expected) AS mean_expected_percent,
        avg(residual) AS mean_residual, min(residual) AS min_residual, max(residual) AS max_residual
    FROM (SELECT *, greatest(99.2 - 2 * pow(active_power_output_mw / 5, 2), 95) AS expected,
            inverter_efficiency_percent - expected AS residual
        FROM {INVERTER_SQL} WHERE active_power_output_mw + inverter_efficiency_percent IS NOT NULL)
    GROUP BY ALL"""


def dispatch_current_residual(
    spark: SparkSession, landing: str, schedule: DispatchSchedule = DispatchSchedule()
) -> DataFrame:
    """Aggregate current residuals against the dispatch schedule per rack and day."""
    return residuals.dispatch_current_residual(inputs.battery(spark, landing), schedule)


DISPATCH_CURRENT_RESIDUAL_SQL = f"""
    SELECT site_id, rack_id, op_date, count(*) AS ticks, avg(residual) AS mean_residual_a,
        sqrt(avg(residual * residual)) AS rms_residual_a, max(abs(residual)) AS max_abs_residual_a
    FROM (SELECT site_id, rack_id, op_date, avg(rack_total_current_a) - {_CURRENT_SQL} * if(r = 1, 1, 0.96) AS residual
        FROM {_NUMBERED_SQL} GROUP BY site_id, rack_id, op_date, h, r)
    WHERE residual IS NOT NULL GROUP BY ALL"""


def soc_residual(
    spark: SparkSession, landing: str, profile: SocProfile = SocProfile()
) -> DataFrame:
    """Aggregate state-of-charge residuals against the reference daily profile per module and day."""
    return residuals.compute_soc_residual(inputs.battery(spark, landing), profile)


SOC_RESIDUAL_SQL = f"""
    SELECT {MODULE_SQL}, op_date, count(*) AS samples, avg(residual) AS mean_residual,
        sqrt(avg(residual * residual)) AS rms_residual, max(abs(residual)) AS max_abs_residual
    FROM (SELECT *, CASE WHEN h < 7 THEN 40 WHEN h <= 16 THEN 40 + 45 * sin((h - 7) / 9 * pi() / 2)
                WHEN h <= 22 THEN 30 + 55 * cos((h - 16) / 6 * pi() / 2) ELSE 30 END AS profile,
            soc_percent - least(greatest(profile - 0.15 * m - v, 0), 100) AS residual
        FROM {_NUMBERED_SQL} WHERE v + soc_percent IS NOT NULL)
    GROUP BY ALL"""


def voltage_residual(
    spark: SparkSession, landing: str, resistances: DataFrame | None = None
) -> DataFrame:
    """Compute module voltage residuals against a model of state of charge, current and default or fitted resistance."""
    return residuals.voltage_residual(inputs.battery(spark, landing), resistances)


VOLTAGE_RESIDUAL_SQL = f"""
    SELECT {MODULE_SQL}, tick, resistance_ohm, module_voltage_v AS measured_v,
        CASE WHEN free < 2.5 THEN 2.5 WHEN free > 4.2 THEN 4.2 ELSE free END AS expected_v,
        measured_v - expected_v AS residual_v
    FROM (SELECT *, 0.010 + 0.006 * v AS resistance_ohm,
            3.2 + 0.8 * soc_percent / 100 - rack_total_current_a * resistance_ohm AS free
        FROM {_NUMBERED_SQL} WHERE v IS NOT NULL)"""


def thermal_step_residual(
    spark: SparkSession, landing: str, model: ThermalModel = ThermalModel()
) -> DataFrame:
    """Compute module temperature residuals against a one-step thermal model prediction from the previous reading."""
    return residuals.thermal_step_residual(inputs.battery(spark, landing), model)


THERMAL_STEP_RESIDUAL_SQL = f"""
    SELECT {MODULE_SQL}, tick, op_date,
        if(row_number() OVER in_day = 1, air + 1 + 1.5 * v, lag(module_temperature_c) OVER in_day) AS previous_c,
        module_temperature_c AS measured_c,
        previous_c + 0.05 * pow(rack_total_current_a, 2) * (0.010 + 0.006 * v)
            - (0.010 + 0.004 * v) * (previous_c - air) AS expected_c,
        measured_c - expected_c AS residual_c
    FROM (SELECT *, 21.5 + 6.5 * sin(2 * pi() * (h - 8) / 24) AS air FROM {_NUMBERED_SQL} WHERE v IS NOT NULL)
    WINDOW in_day AS (PARTITION BY {MODULE_SQL}, op_date ORDER BY tick)"""
