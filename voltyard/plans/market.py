"""Queries on electricity prices and energy trading."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators import market, trading
from voltyard.operators.trading import BatteryStorage
from voltyard.plans import inputs
from voltyard.plans.fragments import (
    INVERTER_SQL,
    PRICE_PULLS_SQL,
    SETTLED_SQL,
    signals_sql,
)
from voltyard.sources.feeds import PRICES


def price_thresholds(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the charge and discharge thresholds, min and max prices, and spread for each price pull."""
    return market.price_thresholds(inputs.load_price_pulls(spark, landing))


PRICE_THRESHOLDS_SQL = f"""
    SELECT site_id, pulled_at, count(price_eur_mwh) AS priced_hours,
        quantile_cont(price_eur_mwh, 0.2) AS low_threshold, quantile_cont(price_eur_mwh, 0.8) AS high_threshold,
        min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price, max_price - min_price AS price_spread
    FROM {PRICE_PULLS_SQL} GROUP BY site_id, pulled_at"""


def price_revision_history(spark: SparkSession, landing: str) -> DataFrame:
    """Build the SCD Type 2 history of each hourly price, with a validity period per revision."""
    return market.build_price_revisions(PRICES.read(spark, landing))


PRICE_REVISION_HISTORY_SQL = f"""
    WITH changes AS (
        SELECT *, row_number() OVER pulls AS place, count(*) OVER (PARTITION BY site_id, ts) AS places
        FROM {PRICE_PULLS_SQL} WHERE price_eur_mwh IS NOT NULL
        WINDOW pulls AS (PARTITION BY site_id, ts ORDER BY pulled_at)
        QUALIFY price_eur_mwh IS DISTINCT FROM lag(price_eur_mwh) OVER pulls)
    SELECT site_id, ts, (row_number() OVER versions)::INT AS version_no, price_eur_mwh, pulled_at AS valid_from,
        lead(pulled_at) OVER versions AS valid_to, valid_to IS NULL AS is_current,
        coalesce(lead(place) OVER versions, places + 1) - place AS pulls
    FROM changes WINDOW versions AS (PARTITION BY site_id, ts ORDER BY pulled_at)"""


def arbitrage_revenue(spark: SparkSession, landing: str) -> DataFrame:
    """Compute arbitrage revenue, cost and profit per site and day at market prices."""
    return market.arbitrage_revenue(
        inputs.inverter(spark, landing), inputs.load_last_known_prices(spark, landing)
    )


ARBITRAGE_REVENUE_SQL = f"""
    SELECT i.site_id, i.op_date,
        sum(if(price_eur_mwh IS NULL, 0, discharged)) AS sold_mwh,
        sum(if(price_eur_mwh IS NULL, 0, charged)) AS bought_mwh,
        coalesce(sum(discharged * price_eur_mwh), 0) AS revenue_eur,
        coalesce(sum(charged * price_eur_mwh), 0) AS cost_eur, revenue_eur - cost_eur AS profit_eur,
        sum(if(price_eur_mwh IS NULL, charged + discharged, 0)) AS unpriced_mwh
    FROM {INVERTER_SQL} i LEFT JOIN {SETTLED_SQL} p ON p.site_id = i.site_id AND p.ts = date_trunc('hour', i.ts)
    GROUP BY i.site_id, i.op_date"""


def signal_compliance(spark: SparkSession, landing: str) -> DataFrame:
    """Compare each site's actual dispatch with the price signal in effect at the time of each reading."""
    signals_df = market.with_price_signals(inputs.load_price_pulls(spark, landing))
    return market.signal_compliance(inputs.inverter(spark, landing), signals_df)


SIGNAL_COMPLIANCE_SQL = f"""
    SELECT i.site_id, op_date, coalesce(s.recommendation, 'NONE') AS recommendation,
        count(*) FILTER (active_power_output_mw < 0) AS charging,
        count(*) FILTER (active_power_output_mw > 0) AS discharging,
        count(*) FILTER (active_power_output_mw = 0) AS idle,
        CASE s.recommendation WHEN 'CHARGE' THEN charging WHEN 'DISCHARGE' THEN discharging WHEN 'HOLD' THEN idle END
            / count(*) AS followed_share
    FROM {INVERTER_SQL} i
    ASOF LEFT JOIN (SELECT DISTINCT site_id, pulled_at FROM market_prices) p
        ON p.site_id = i.site_id AND p.pulled_at <= i.ts
    LEFT JOIN {signals_sql(PRICE_PULLS_SQL)} s
        ON s.site_id = i.site_id AND s.pulled_at = p.pulled_at AND s.ts = date_trunc('hour', i.ts)
    WHERE active_power_output_mw IS NOT NULL GROUP BY i.site_id, op_date, s.recommendation"""


def best_arbitrage_trade(
    spark: SparkSession, landing: str, store: BatteryStorage = BatteryStorage()
) -> DataFrame:
    """Find the highest-margin buy-then-sell trade per site and day, net of round-trip losses."""
    return trading.find_best_trade(inputs.load_last_known_prices(spark, landing), store)


BEST_ARBITRAGE_TRADE_SQL = f"""
    SELECT site_id, op_date, buy.ts AS buy_ts, sell.ts AS sell_ts, buy.price_eur_mwh AS buy_price,
        sell.price_eur_mwh AS sell_price, round(0.9 * sell_price - buy_price, 6) AS margin_eur_mwh,
        margin_eur_mwh > 0 AS profitable
    FROM {SETTLED_SQL} buy JOIN {SETTLED_SQL} sell USING (site_id, op_date) WHERE sell.ts > buy.ts
    QUALIFY row_number() OVER (PARTITION BY site_id, op_date ORDER BY margin_eur_mwh DESC, buy_ts, sell_ts) = 1"""


def spread_capture(
    spark: SparkSession, landing: str, store: BatteryStorage = BatteryStorage()
) -> DataFrame:
    """Compute each site's realized margin as a percentage of the day's best available margin."""
    return trading.spread_capture(
        arbitrage_revenue(spark, landing),
        inputs.load_last_known_prices(spark, landing),
        store,
    )


SPREAD_CAPTURE_SQL = f"""
    SELECT site_id, op_date, cost_eur / bought_mwh AS mean_buy_price, revenue_eur / sold_mwh AS mean_sell_price,
        0.9 * mean_sell_price - mean_buy_price AS margin_eur_mwh, best AS best_margin_eur_mwh,
        if(best > 0, 100 * margin_eur_mwh / best, NULL) AS capture_percent
    FROM ({ARBITRAGE_REVENUE_SQL})
    JOIN (SELECT site_id, op_date, margin_eur_mwh AS best FROM ({BEST_ARBITRAGE_TRADE_SQL})) USING (site_id, op_date)
    WHERE bought_mwh > 0 AND sold_mwh > 0"""


def optimal_dispatch_schedule(
    spark: SparkSession, landing: str, store: BatteryStorage = BatteryStorage()
) -> DataFrame:
    """Compute the most profitable hourly schedule per site and day, subject to battery capacity and losses."""
    return trading.compute_optimal_schedule(
        inputs.load_last_known_prices(spark, landing), store
    )


def signal_backtest(
    spark: SparkSession, landing: str, store: BatteryStorage = BatteryStorage()
) -> DataFrame:
    """Backtest each site's profit from following the price signals, carrying stored energy over between days."""
    return trading.signal_backtest(inputs.load_last_known_prices(spark, landing), store)


SIGNAL_BACKTEST_SQL = f"""
    WITH wishes AS (
        SELECT *, CASE recommendation WHEN 'CHARGE' THEN 1 WHEN 'DISCHARGE' THEN -1 ELSE 0 END AS wish
        FROM {signals_sql(SETTLED_SQL, "site_id, op_date")}),
    levels AS (
        SELECT *, list_reduce(list(wish) OVER (PARTITION BY site_id ORDER BY ts),
            lambda held, wished: least(greatest(held + wished, 0), 4), 0) AS held
        FROM wishes),
    moves AS (SELECT *, held - lag(held, 1, 0) OVER (PARTITION BY site_id ORDER BY ts) AS moved FROM levels)
    SELECT site_id, op_date, count(*) FILTER (moved = 1) AS charged_hours,
        count(*) FILTER (moved = -1) AS discharged_hours, count(*) FILTER (moved <> wish) AS blocked_hours,
        sum(price_eur_mwh * CASE moved WHEN 1 THEN -1 WHEN -1 THEN 0.9 ELSE 0 END) AS profit_eur,
        arg_max(held, ts) AS end_stored_mwh
    FROM moves GROUP BY ALL"""
