"""Weather forecast queries: data quality, solar power estimates and forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators import weather
from voltyard.plans import inputs
from voltyard.plans.fragments import (
    ENVIRONMENT_SQL,
    ESTIMATES_SQL,
    FORECAST_PULLS_SQL,
    INVERTER_SQL,
    latest_pull_sql,
    solar_estimate_sql,
)
from voltyard.sources.feeds import FORECASTS, WEATHER_MEASURES

MEASURES_SQL = ", ".join(WEATHER_MEASURES)


def fill_forecast_gaps(spark: SparkSession, landing: str) -> DataFrame:
    """Every forecast pull with its missing values filled."""
    return inputs.load_filled_forecasts(spark, landing).select(
        *FORECASTS.schema, "filled_values"
    )


FILL_FORECAST_GAPS_SQL = f"""
    SELECT site_id, pulled_at, ts, {MEASURES_SQL},
        {" + ".join(f"(raw_{name} IS NULL AND {name} IS NOT NULL)::INT" for name in WEATHER_MEASURES)} AS filled_values
    FROM {ESTIMATES_SQL}"""


def forecast_quality_report(spark: SparkSession, landing: str) -> DataFrame:
    """The missing values and implausible temperatures of every forecast pull."""
    return weather.build_quality_report(inputs.load_filled_forecasts(spark, landing))


FORECAST_QUALITY_REPORT_SQL = f"""
    SELECT site_id, pulled_at, count(*) AS forecast_hours,
        count(*) - count(raw_temperature_2m) AS missing_temperature,
        count(*) - count(raw_cloudcover_percent) AS missing_cloudcover,
        count(*) - count(raw_direct_radiation_w_m2) AS missing_direct,
        count(*) - count(raw_diffuse_radiation_w_m2) AS missing_diffuse,
        missing_temperature + missing_cloudcover + missing_direct + missing_diffuse > 0 AS has_missing,
        {" + ".join(f"(count({name}) = 0)::INT" for name in WEATHER_MEASURES)} AS unfillable_measures,
        count(*) FILTER (temperature_2m NOT BETWEEN -40 AND 50) AS out_of_range_hours,
        out_of_range_hours > 0 AS temperature_warning
    FROM {ESTIMATES_SQL} GROUP BY site_id, pulled_at"""


def weather_outlook(spark: SparkSession, landing: str) -> DataFrame:
    """Build each site's weather panel from the peak values of its latest forecast."""
    return weather.outlook(inputs.load_latest_estimates(spark, landing))


WEATHER_OUTLOOK_SQL = f"""
    SELECT site_id, pulled_at, max(temperature_2m) AS max_temp, max(global_radiation) AS max_solar,
        max(estimated_power_kw) AS max_power_kw, printf('%.1f °C', max_temp) AS temp_text,
        printf('%.0f W/m²', max_solar) AS solar_text, printf('%.1f kW', max_power_kw) AS power_text
    FROM {latest_pull_sql(ESTIMATES_SQL)} GROUP BY site_id, pulled_at"""


def pv_yield_history(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the expected daily solar energy for each pull, alongside the previous pull's estimate."""
    return weather.pv_yield_history(
        weather.estimate_solar(inputs.load_filled_forecasts(spark, landing))
    )


PV_YIELD_HISTORY_SQL = f"""
    SELECT *, lag(energy_kwh) OVER (PARTITION BY site_id, forecast_date ORDER BY pulled_at) AS previous_energy_kwh
    FROM (SELECT site_id, pulled_at, ts::DATE AS forecast_date, count(estimated_power_kw) AS estimated_hours,
            sum(estimated_power_kw) AS energy_kwh, max(estimated_power_kw) AS peak_power_kw
        FROM {ESTIMATES_SQL} GROUP BY ALL)"""


def forecast_accuracy(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the bias, MAE and RMSE of radiation forecasts against each site's measurements, by lead time."""
    return weather.forecast_accuracy(
        FORECASTS.read(spark, landing), inputs.environment(spark, landing)
    )


FORECAST_ACCURACY_SQL = f"""
    SELECT site_id, (floor(epoch(ts - pulled_at) / 21600) * 6)::INT AS lead_from_h, count(*) AS pairs,
        avg(miss) AS bias_w_m2, avg(abs(miss)) AS mae_w_m2, sqrt(avg(miss * miss)) AS rmse_w_m2
    FROM (SELECT *, global_radiation - max_solar_radiation_w_m2 AS miss
        FROM {solar_estimate_sql(FORECAST_PULLS_SQL)} JOIN {ENVIRONMENT_SQL} USING (site_id, ts))
    WHERE ts > pulled_at AND miss IS NOT NULL GROUP BY ALL"""


def site_power_balance(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each site's hourly solar output, battery power and net export to the grid."""
    return weather.site_power_balance(
        inputs.inverter(spark, landing), FORECASTS.read(spark, landing)
    )


SITE_POWER_BALANCE_SQL = f"""
    SELECT *, pv_kw + battery_kw AS net_export_kw
    FROM (SELECT site_id, date_trunc('hour', ts) AS hour_start, 1000 * avg(active_power_output_mw) AS battery_kw
        FROM {INVERTER_SQL} WHERE active_power_output_mw IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT site_id, ts AS hour_start, arg_max(estimated_power_kw, pulled_at) AS pv_kw
        FROM {solar_estimate_sql(FORECAST_PULLS_SQL)} GROUP BY ALL) USING (site_id, hour_start)"""
