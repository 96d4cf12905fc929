"""Data quality queries on telemetry completeness and validity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from voltyard.operators import quality
from voltyard.operators.joins import union_by_name
from voltyard.plans import inputs
from voltyard.plans.fragments import (
    BATTERY_ROWS_SQL,
    BATTERY_SQL,
    INVERTER_SQL,
    MODULE_SQL,
)
from voltyard.sources.feeds import BATTERY, INVERTER, TELEMETRY


def clamp_measurements(spark: SparkSession, landing: str) -> DataFrame:
    """Clamp voltage, state of charge and efficiency to their physical ranges and flag the changed values."""
    battery_df = quality.clamp_measurements(
        BATTERY.read(spark, landing), quality.BATTERY_LIMITS
    )
    return battery_df.union(
        quality.clamp_measurements(
            INVERTER.read(spark, landing), quality.INVERTER_LIMITS
        )
    )


CLAMP_MEASUREMENTS_SQL = """
    SELECT metric, reading_id, site_id, ts, if(isnan(measured), NULL, measured) AS raw_value,
        CASE WHEN raw_value < low THEN low WHEN raw_value > high THEN high ELSE raw_value END AS clamped_value,
        raw_value IS DISTINCT FROM clamped_value AS was_clamped
    FROM (SELECT reading_id, site_id, ts, 'module_voltage_v' AS metric, module_voltage_v AS measured, 2.5 AS low,
            4.2 AS high FROM battery_telemetry
        UNION SELECT reading_id, site_id, ts, 'soc_percent', soc_percent, 0, 100 FROM battery_telemetry
        UNION SELECT reading_id, site_id, ts, 'inverter_efficiency_percent', inverter_efficiency_percent, 95, 99.5
            FROM inverter_telemetry)"""


def telemetry_completeness(spark: SparkSession, landing: str) -> DataFrame:
    """Report completeness per module and day: missing ticks, longest gap, and late and duplicate deliveries."""
    return quality.compute_completeness(BATTERY.read(spark, landing))


TELEMETRY_COMPLETENESS_SQL = f"""
    WITH ticks AS (
        SELECT {MODULE_SQL}, op_date, tick, hour(tick) * 6 + minute(tick) // 10 AS slot, count(*) AS deliveries,
            min(received_at) AS first_received_at
        FROM {BATTERY_ROWS_SQL} GROUP BY ALL),
    reported AS (
        SELECT {MODULE_SQL}, op_date, count(*) AS present, greatest(max(gap), 143 - max(slot)) AS longest,
            sum(deliveries - 1)::BIGINT AS extra, count(*) FILTER (first_received_at > tick + INTERVAL 1 HOUR) AS late
        FROM (SELECT *, slot - lag(slot, 1, -1) OVER (PARTITION BY {MODULE_SQL}, op_date ORDER BY slot) - 1 AS gap
            FROM ticks)
        GROUP BY ALL),
    expected AS (
        SELECT {MODULE_SQL}, op_date
        FROM (SELECT {MODULE_SQL}, min(op_date) AS first_date, max(op_date) AS last_date FROM ticks GROUP BY ALL)
        JOIN (SELECT DISTINCT site_id, op_date FROM ticks) USING (site_id)
        WHERE op_date BETWEEN first_date AND last_date)
    SELECT {MODULE_SQL}, op_date, coalesce(present, 0) AS ticks_present, 144 - ticks_present AS ticks_missing,
        coalesce(longest, 144) AS longest_gap_ticks, coalesce(extra, 0) AS extra_rows, coalesce(late, 0) AS late_ticks
    FROM expected LEFT JOIN reported USING ({MODULE_SQL}, op_date)"""


def delivery_latency(spark: SparkSession, landing: str) -> DataFrame:
    """Compute delivery latency per feed, site and day, to identify which stored days need a backfill."""
    return union_by_name(
        *(
            quality.delivery_latency(feed.read(spark, landing)).select(
                lit(feed.name).alias("feed"), "*"
            )
            for feed in TELEMETRY
        )
    )


DELIVERY_LATENCY_SQL = """
    WITH RECURSIVE landed AS (
        SELECT 'battery' AS feed, site_id, ts, received_at FROM battery_telemetry
        UNION ALL SELECT 'inverter', site_id, ts, received_at FROM inverter_telemetry
        UNION ALL SELECT 'environment', site_id, ts, received_at FROM environment_telemetry),
    years AS (SELECT DISTINCT feed, site_id, unnest([year(ts), year(received_at)]) AS y FROM landed),
    from_epoch AS (
        SELECT *, y AS epoch FROM years ANTI JOIN (SELECT feed, site_id, y + 1 AS y FROM years) USING (feed, site_id, y)
        WHERE y IN (1970, 1980, 2000)
        UNION SELECT feed, site_id, years.y, epoch FROM from_epoch JOIN years USING (feed, site_id)
        WHERE years.y = from_epoch.y + 1),
    resets AS (
        FROM from_epoch JOIN (SELECT feed, site_id, max(y) AS last_year FROM years GROUP BY ALL) USING (feed, site_id)
        QUALIFY max(y) OVER (PARTITION BY feed, site_id, epoch) < last_year)
    SELECT feed, site_id, received_at::DATE AS received_date, count(*) AS rows_landed,
        count(*) - count(sampled_at) AS untimed_rows,
        count(*) FILTER (received_at > sampled_at + INTERVAL 1 HOUR) AS late_rows,
        avg(date_sub('second', sampled_at, received_at)) AS mean_delay_s,
        max(date_sub('second', sampled_at, received_at)) AS max_delay_s,
        max(received_at::DATE - sampled_at::DATE)::INT AS days_back
    FROM (SELECT *, if(epoch IS NULL, ts, NULL) AS sampled_at
        FROM (SELECT *, year(ts) AS y FROM landed) LEFT JOIN resets USING (feed, site_id, y))
    GROUP BY feed, site_id, received_date"""


def metering_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Reconcile total rack current with inverter power per site and day, to detect faulty meters."""
    return quality.metering_reconciliation(
        inputs.battery(spark, landing), inputs.inverter(spark, landing)
    )


METERING_RECONCILIATION_SQL = f"""
    WITH ticks AS (
        SELECT site_id, op_date, tick AS ts, sum(amps) AS i, count(amps) AS racks
        FROM (SELECT site_id, op_date, tick, rack_id, avg(rack_total_current_a) AS amps
            FROM {BATTERY_SQL} GROUP BY ALL)
        GROUP BY site_id, op_date, tick HAVING racks > 0),
    usual AS (
        SELECT site_id, op_date, racks FROM ticks GROUP BY site_id, op_date, racks
        QUALIFY row_number() OVER (PARTITION BY site_id, op_date ORDER BY count(*) DESC, racks) = 1)
    SELECT site_id, op_date, racks, count(*) AS ticks,
        if(min(i) < max(i), 1e6 * regr_slope(p, i), NULL) AS implied_bus_v,
        if(min(i) < max(i), regr_intercept(p, i), NULL) AS offset_mw,
        if(min(i) < max(i), if(min(p) < max(p), regr_r2(p, i), 1), NULL) AS r_squared
    FROM ticks JOIN usual USING (site_id, op_date, racks)
    JOIN (SELECT site_id, ts, active_power_output_mw AS p FROM {INVERTER_SQL}) USING (site_id, ts)
    WHERE p IS NOT NULL GROUP BY ALL"""
