"""Queries that archive and publish prices and forecasts and return what was written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from voltyard.jobs import market, sync, weather
from voltyard.operators.weather import best_forecast
from voltyard.plans import inputs
from voltyard.plans.fragments import (
    ESTIMATES_SQL,
    FORECAST_PULLS_SQL,
    PRICE_PULLS_SQL,
    latest_pull_sql,
    signals_sql,
)
from voltyard.plans.payloads import JUDGED_SQL
from voltyard.plans.weather import MEASURES_SQL
from voltyard.sources.feeds import FORECASTS, PRICES, WEATHER_MEASURES


def archive_market_pulls(spark: SparkSession, landing: str) -> DataFrame:
    """Archive one raw price snapshot per site and pull minute, and return the market archive."""
    warehouse = inputs.scratch_warehouse(spark)
    market.archive_pulls(PRICES.read_checked(spark, landing), warehouse)
    return warehouse.market_archive.read().select(
        "site_id", "run_id", "ts", "pulled_at", "price_eur_mwh"
    )


ARCHIVE_MARKET_PULLS_SQL = f"""
    SELECT site_id, run_id, ts, pulled_at, price_eur_mwh FROM {latest_pull_sql(PRICE_PULLS_SQL, "site_id, run_id")}"""


def refresh_market_signals(
    spark: SparkSession, landing: str, run_id: str | None = None
) -> DataFrame:
    """Refresh and return the processed market table: charge, hold and discharge signals from each site's latest pull."""
    warehouse = inputs.scratch_warehouse(spark)
    market.refresh_signals(landing, warehouse, run_id)
    return warehouse.processed_market.read().select(
        "site_id", "ts", "run_id", "price_eur_mwh", "recommendation"
    )


REFRESH_MARKET_SIGNALS_SQL = f"""
    SELECT site_id, ts, run_id, price_eur_mwh, recommendation FROM {signals_sql(latest_pull_sql(PRICE_PULLS_SQL))}"""


def refresh_weather_estimates(
    spark: SparkSession, landing: str, run_id: str | None = None
) -> DataFrame:
    """Refresh and return the processed weather table: gap-filled solar estimates from each site's latest forecast."""
    warehouse = inputs.scratch_warehouse(spark)
    weather.refresh_estimates(landing, warehouse, run_id)
    published_df = warehouse.processed_weather.read()
    return published_df.select(
        "site_id",
        "ts",
        "run_id",
        *WEATHER_MEASURES,
        "global_radiation",
        "estimated_power_kw",
    )


REFRESH_WEATHER_ESTIMATES_SQL = f"""
    SELECT site_id, ts, run_id, {MEASURES_SQL}, global_radiation, estimated_power_kw
    FROM {latest_pull_sql(ESTIMATES_SQL)}"""


def merge_latest_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Upsert the latest day's pulls into the earlier ones and return the best known forecast per site and hour."""
    warehouse = inputs.scratch_warehouse(spark)
    raw_df = FORECASTS.read_checked(spark, landing)
    pull_date = to_date("pulled_at")
    latest_pull_date = lit(raw_df.agg(F.max(pull_date)).first()[0]).cast("date")
    weather.merge_forecasts(raw_df.filter(pull_date < latest_pull_date), warehouse)
    weather.merge_forecasts(raw_df.filter(pull_date == latest_pull_date), warehouse)
    return best_forecast(warehouse.best_forecast.read())


MERGE_LATEST_FORECAST_SQL = f"""
    SELECT site_id, ts, {", ".join(f"arg_max({name}, pulled_at) AS {name}" for name in WEATHER_MEASURES)},
        count(*) AS versions, min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
    FROM {FORECAST_PULLS_SQL} GROUP BY ALL"""


def sync_market_weather(spark: SparkSession, landing: str) -> DataFrame:
    """Run the hourly refresh end to end and report the status of the market and weather branches per site."""
    warehouse = inputs.scratch_warehouse(spark)
    sync.sync(landing, warehouse)
    return sync.build_sync_report(landing, warehouse)


SYNC_MARKET_WEATHER_SQL = f"""
    WITH received AS (
        SELECT site_id, 'market' AS branch, pulled_at, run_id, 0 AS payload_id, true AS good, count(*) AS hours
        FROM {PRICE_PULLS_SQL} GROUP BY site_id, pulled_at, run_id
        UNION ALL SELECT site_id, 'weather', pulled_at, run_id, payload_id, verdict = 'ok', len(arrays[1])
        FROM {JUDGED_SQL})
    SELECT site_id, branch, count(good) AS pulls, count(*) FILTER (NOT good) AS rejected,
        count(DISTINCT run_id) FILTER (good) AS runs_archived, max(run_id) FILTER (good) AS published_run_id,
        coalesce(last(hours ORDER BY pulled_at, payload_id) FILTER (good), 0) AS published_rows,
        CASE WHEN last(good ORDER BY pulled_at, payload_id) THEN 'fresh' WHEN bool_or(good) THEN 'stale'
            ELSE 'missing' END AS status
    FROM (SELECT DISTINCT site_id, unnest(['market', 'weather']) AS branch FROM received)
    LEFT JOIN received USING (site_id, branch) GROUP BY ALL"""
