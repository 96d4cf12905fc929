"""Module maintenance queries: warranty claims, state of health and repair scheduling."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators import health, upkeep
from voltyard.plans import inputs
from voltyard.plans.fragments import (
    ESTIMATES_SQL,
    MODULE_SQL,
    landed_sql,
    latest_pull_sql,
    rte_sql,
)
from voltyard.sources.feeds import INSPECTIONS, INSTALLATIONS, MODULE_LOG, SITE_LOG


def warranty_claim_candidates(spark: SparkSession, landing: str) -> DataFrame:
    """Find modules with a steep capacity drop, with their age, usage and heat exposure up to that point."""
    return upkeep.find_warranty_candidates(
        MODULE_LOG.read(spark, landing), INSTALLATIONS.read(spark, landing)
    )


_UNIT_HEALTH_SQL = f"""records AS (
        SELECT *, date_trunc('month', ts)::DATE AS month_start FROM {landed_sql(MODULE_LOG)} WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY unit_id, ts::DATE ORDER BY record_id DESC) = 1),
    units AS (FROM {landed_sql(INSTALLATIONS)}),
    health AS (
        SELECT unit_id, month_start, 100 * median(capacity_ah) / min(rated_capacity_ah) AS soh_percent
        FROM records JOIN units USING (unit_id) WHERE capacity_ah > 0 AND rated_capacity_ah > 0
        GROUP BY ALL HAVING count(*) >= 5)"""

WARRANTY_CLAIM_CANDIDATES_SQL = f"""
    WITH {_UNIT_HEALTH_SQL},
    steep AS (
        SELECT own.*, round(before.soh_percent - own.soh_percent, 6) AS drop_points FROM health own JOIN health before
            ON before.unit_id = own.unit_id AND before.month_start + INTERVAL 1 MONTH = own.month_start
        WHERE drop_points >= 3 QUALIFY row_number() OVER (PARTITION BY own.unit_id ORDER BY own.month_start) = 1)
    SELECT unit_id, {MODULE_SQL}, installed_at, month_start, soh_percent, drop_points,
        discharged / rated_capacity_ah AS full_cycles, warm_days,
        (SELECT min(installed_at) FROM units later WHERE later.installed_at > u.installed_at
            AND ({MODULE_SQL}) = (u.site_id, u.rack_id, u.battery_module_id)) AS replaced_at
    FROM steep JOIN units u USING (unit_id),
        (SELECT coalesce(sum(discharged_ah), 0) AS discharged, count(*) FILTER (mean_temperature_c > 25) AS warm_days
            FROM records r WHERE r.unit_id = steep.unit_id AND r.month_start <= steep.month_start)"""


def site_health_history(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each site's monthly state of health across module replacements, with energy totals and efficiency."""
    return health.compute_site_health(
        *(feed.read(spark, landing) for feed in (MODULE_LOG, INSTALLATIONS, SITE_LOG))
    )


SITE_HEALTH_HISTORY_SQL = f"""
    WITH {_UNIT_HEALTH_SQL},
    site_days AS (
        SELECT *, date_trunc('month', ts)::DATE AS month_start FROM {landed_sql(SITE_LOG)} WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site_id, ts::DATE ORDER BY record_id DESC) = 1),
    months AS (
        SELECT site_id, month_start, coalesce(sum(charged_mwh), 0) AS charged_mwh,
            coalesce(sum(discharged_mwh), 0) AS discharged_mwh
        FROM (FROM site_days UNION ALL BY NAME FROM records) GROUP BY ALL),
    serving AS (
        SELECT months.*, unit_id, rated_capacity_ah,
            least(count(*) OVER slot - 1, count(*) FILTER (installed_at >= month_start) OVER slot) AS replacements
        FROM months LEFT JOIN units ON units.site_id = months.site_id AND installed_at < month_start + INTERVAL 1 MONTH
        WINDOW slot AS (PARTITION BY months.site_id, month_start, rack_id, battery_module_id)
        QUALIFY row_number() OVER (slot ORDER BY installed_at DESC, unit_id DESC) = 1)
    SELECT site_id, serving.month_start, count(serving.unit_id) AS units, sum(replacements)::BIGINT AS replacements,
        count(soh_percent) AS measured_units, count(*) FILTER (round(soh_percent, 6) <= 80) AS worn_units,
        sum(soh_percent * rated_capacity_ah) / sum(rated_capacity_ah) FILTER (soh_percent NOT NULL) AS soh_percent,
        charged_mwh, discharged_mwh, {rte_sql("discharged_mwh", "charged_mwh")} AS rte_percent
    FROM serving ASOF LEFT JOIN health USING (unit_id, month_start) GROUP BY ALL"""


def maintenance_day_plan(spark: SparkSession, landing: str) -> DataFrame:
    """Schedule each module with an open fault for repair on the next forecast day without extreme heat."""
    faults = upkeep.find_open_faults(INSPECTIONS.read(spark, landing))
    return upkeep.schedule_repairs(faults, inputs.load_latest_estimates(spark, landing))


MAINTENANCE_DAY_PLAN_SQL = f"""
    WITH faults AS (
        SELECT site_id, rack_no, module_no, min(inspected_at) AS open_since, count(*) AS findings
        FROM (FROM module_inspections WHERE faulty IN (0, 1) AND rack_no IS NOT NULL AND module_no IS NOT NULL
            QUALIFY min(faulty) OVER (
                PARTITION BY site_id, rack_no, module_no ORDER BY inspected_at DESC, inspection_id DESC) = 1)
        GROUP BY ALL),
    coming AS (
        SELECT site_id AS forecast_site, ts::DATE AS forecast_date, round(max(temperature_2m), 6) AS peak
        FROM {latest_pull_sql(ESTIMATES_SQL)} WHERE ts::DATE > pulled_at::DATE GROUP BY ALL HAVING peak IS NOT NULL)
    SELECT faults.*,
        CASE WHEN min(peak) <= 30 THEN 'planned' WHEN count(peak) > 0 THEN 'too_hot' ELSE 'no_forecast' END AS status,
        min(forecast_date) FILTER (peak <= 30) AS planned_date,
        arg_min(peak, forecast_date) FILTER (peak <= 30) AS max_temp
    FROM faults LEFT JOIN coming ON forecast_site = site_id AND forecast_date >= open_since::DATE GROUP BY ALL"""
