"""Queries on energy throughput and inverter efficiency."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.functions.clock import SAMPLING_MINUTES
from voltyard.operators import energy
from voltyard.plans import inputs
from voltyard.plans.fragments import INVERTER_SQL, rte_sql, sessionize_sql


def energy_and_rte(
    spark: SparkSession, landing: str, interval_minutes: float = SAMPLING_MINUTES
) -> DataFrame:
    """Compute charged energy, discharged energy and round-trip efficiency per site and day."""
    return energy.energy_and_rte(
        inputs.inverter(spark, landing), interval_minutes=interval_minutes
    )


ENERGY_AND_RTE_SQL = f"""
    SELECT site_id, op_date, count(*) AS samples, sum(discharged) AS total_discharged_mwh,
        sum(charged) AS total_charged_mwh, {rte_sql("sum(discharged)", "sum(charged)")} AS rte_percent
    FROM {INVERTER_SQL} GROUP BY site_id, op_date"""


def state_of_energy(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the energy charged and discharged per inverter sample, and the running net total within each day."""
    soe_df = energy.state_of_energy(inputs.inverter(spark, landing))
    return soe_df.select(
        "site_id", "ts", "op_date", "charged_mwh", "discharged_mwh", "soe_mwh"
    )


STATE_OF_ENERGY_SQL = f"""
    SELECT site_id, ts, op_date, charged AS charged_mwh, discharged AS discharged_mwh,
        sum(charged - discharged) OVER (PARTITION BY site_id, op_date ORDER BY ts) AS soe_mwh
    FROM {INVERTER_SQL}"""


def accumulated_energy(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each site's monthly and cumulative throughput and efficiency, along with the fleet-wide efficiency."""
    return energy.accumulated_energy(inputs.inverter(spark, landing))


ACCUMULATED_ENERGY_SQL = f"""
    WITH months AS (
        SELECT site_id, date_trunc('month', ts)::DATE AS month_start, sum(charged) AS charged_mwh,
            sum(discharged) AS discharged_mwh
        FROM {INVERTER_SQL} GROUP BY ALL)
    SELECT *, {rte_sql("discharged_mwh", "charged_mwh")} AS rte_percent,
        sum(charged_mwh) OVER so_far AS accumulated_charged_mwh,
        sum(discharged_mwh) OVER so_far AS accumulated_discharged_mwh,
        {rte_sql("accumulated_discharged_mwh", "accumulated_charged_mwh")} AS accumulated_rte_percent,
        {rte_sql("sum(discharged_mwh) OVER fleet", "sum(charged_mwh) OVER fleet")} AS fleet_rte_percent
    FROM months WINDOW so_far AS (PARTITION BY site_id ORDER BY month_start), fleet AS (PARTITION BY month_start)"""


def rte_trend(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each site's rolling 7-day round-trip efficiency and classify it against the target range."""
    return energy.rte_trend(inputs.inverter(spark, landing))


RTE_TREND_SQL = f"""
    SELECT site_id, op_date, count(*) OVER last_week AS week_days,
        sum(total_charged_mwh) OVER last_week AS week_charged_mwh,
        sum(total_discharged_mwh) OVER last_week AS week_discharged_mwh,
        {rte_sql("week_discharged_mwh", "week_charged_mwh")} AS week_rte_percent,
        CASE WHEN week_charged_mwh = 0 THEN 'no_charge' WHEN week_rte_percent < 85 THEN 'below'
            WHEN week_rte_percent > 95 THEN 'above' ELSE 'on_target' END AS status
    FROM ({ENERGY_AND_RTE_SQL})
    WINDOW last_week AS (PARTITION BY site_id ORDER BY op_date RANGE INTERVAL 6 DAY PRECEDING)"""


def charge_sessions(spark: SparkSession, landing: str) -> DataFrame:
    """Detect continuous charge and discharge sessions, with the energy and peak power of each."""
    return energy.detect_charge_sessions(inputs.inverter(spark, landing))


CHARGE_SESSIONS_SQL = f"""
    SELECT site_id, min(ts) AS start_ts, max(ts) AS end_ts,
        if(min(active_power_output_mw) < 0, 'charge', 'discharge') AS direction, count(*) AS samples,
        sum(charged + discharged) AS energy_mwh, max(abs(active_power_output_mw)) AS peak_mw
    FROM {sessionize_sql(INVERTER_SQL, "site_id", "ts", "sign(active_power_output_mw)", 15)}
    WHERE active_power_output_mw <> 0 GROUP BY site_id, run_no"""


def inverter_curve_fit(spark: SparkSession, landing: str) -> DataFrame:
    """Fit an efficiency-versus-load curve for each inverter."""
    return energy.inverter_curve_fit(inputs.inverter(spark, landing))


INVERTER_CURVE_FIT_SQL = f"""
    WITH points AS (
        SELECT site_id, inverter_efficiency_percent AS y, pow(active_power_output_mw / 5, 2) AS x
        FROM {INVERTER_SQL} WHERE x IS NOT NULL AND y > 95 AND y < 99.5),
    lines AS (
        SELECT site_id, regr_intercept(y, x) AS peak_percent, -regr_slope(y, x) AS load_loss
        FROM points GROUP BY site_id HAVING min(x) < max(x))
    SELECT site_id, count(*) AS samples, peak_percent, load_loss,
        sqrt(avg(pow(y - peak_percent + load_loss * x, 2))) AS rmse_percent
    FROM points LEFT JOIN lines USING (site_id) GROUP BY ALL"""
