"""Queries that derive operating recommendations from prices and weather forecasts."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators import strategy
from voltyard.operators.weather import estimate_solar
from voltyard.plans import inputs
from voltyard.plans.fragments import ESTIMATES_SQL, PRICE_PULLS_SQL, latest_pull_sql

_PRICE_EXTREMES_SQL = f"""(SELECT site_id, pulled_at, min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price
    FROM {PRICE_PULLS_SQL} GROUP BY ALL)"""
_WEATHER_EXTREMES_SQL = f"""(SELECT site_id, pulled_at, max(temperature_2m) AS max_temp,
    max(global_radiation) AS max_solar FROM {ESTIMATES_SQL} GROUP BY ALL)"""
_FIRED_CODES_SQL = """coalesce(nullif(concat_ws(',', if(min_price < 0, 'REC_01', NULL),
    if(max_price > 300, 'REC_02', NULL), if(max_solar > 700 AND min_price < 50, 'REC_03', NULL),
    if(max_temp > 30, 'REC_06', NULL), if(max_price - min_price > 200, 'REC_08', NULL)), ''), 'REC_05')"""

TOP_RECOMMENDATIONS_SQL = f"""(
    SELECT *, string_split({_FIRED_CODES_SQL}, ',')[action_no] AS code,
        CASE WHEN code = 'REC_06' THEN 'warning' WHEN code IN ('REC_03', 'REC_05') THEN 'info' ELSE 'success' END
            AS severity
    FROM (SELECT site_id, unnest([1, 2]) AS action_no, min_price, max_price, max_temp, max_solar,
            p.pulled_at AS market_pulled_at, w.pulled_at AS weather_pulled_at
        FROM {latest_pull_sql(_PRICE_EXTREMES_SQL)} p JOIN {latest_pull_sql(_WEATHER_EXTREMES_SQL)} w USING (site_id))
    WHERE code IS NOT NULL)"""


def strategy_recommendations(
    spark: SparkSession, landing: str, top: int = 2
) -> DataFrame:
    """Return each site's highest-priority operating recommendations, based on its latest prices and forecast."""
    conditions = strategy.compute_current_conditions(
        inputs.load_latest_prices(spark, landing),
        inputs.load_latest_estimates(spark, landing),
    )
    recommendations = strategy.get_top_recommendations(conditions, top)
    return recommendations.select(
        "site_id", "action_no", "code", "severity", *strategy.CONDITION_COLUMNS
    )


STRATEGY_RECOMMENDATIONS_SQL = f"""
    SELECT site_id, action_no, code, severity, min_price, max_price, max_temp, max_solar
    FROM {TOP_RECOMMENDATIONS_SQL}"""


def strategy_rule_history(spark: SparkSession, landing: str) -> DataFrame:
    """Return all rules that fired for each historical price pull, flagging warnings ranked below the top two."""
    estimates = estimate_solar(inputs.load_filled_forecasts(spark, landing))
    return strategy.build_rule_history(
        inputs.load_price_pulls(spark, landing), estimates
    )


STRATEGY_RULE_HISTORY_SQL = f"""
    SELECT p.site_id, p.pulled_at, w.pulled_at AS weather_pulled_at, min_price, max_price, max_temp, max_solar,
        {_FIRED_CODES_SQL} AS fired_codes, list_contains(string_split(fired_codes, ',')[3:], 'REC_06') AS warning_hidden
    FROM {_PRICE_EXTREMES_SQL} p ASOF JOIN {_WEATHER_EXTREMES_SQL} w
        ON w.site_id = p.site_id AND w.pulled_at < date_trunc('hour', p.pulled_at) + INTERVAL 1 HOUR"""
