"""Subqueries and expressions shared by the reference SQL of the named queries."""

from voltyard.sources import feeds
from voltyard.sources.feeds import WEATHER_MEASURES, Feed


def landed_sql(feed: Feed) -> str:
    """Build a subquery that selects a feed's rows, replacing NaN with null."""
    select_exprs = [
        f"if(isnan({name}), NULL, {name}) AS {name}" if dtype == "double" else name
        for name, dtype in feed.schema.items()
    ]
    return f"(SELECT {', '.join(select_exprs)} FROM {feed.location.removesuffix('.parquet')})"


def latest_reading_sql(relation: str, keys: str = "site_id, ts") -> str:
    return f"""(FROM {relation} WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY reading_id DESC) = 1)"""


def site_readings_sql(relation: str) -> str:
    return f"(SELECT *, ts::DATE AS op_date FROM {latest_reading_sql(relation)})"


def latest_pull_sql(relation: str, keys: str = "site_id") -> str:
    return f"(FROM {relation} QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY {keys}))"


def fill_gaps_sql(
    relation: str, keys: str = "site_id, pulled_at", order_by: str = "ts"
) -> str:
    """Build a subquery that fills forecast gaps, keeping each measure's original value as ``raw_<measure>``."""
    neighbor_exprs = ", ".join(
        f"""{name} AS raw_{name},
        arg_max({name}, place) OVER behind AS {name}_a, max(place) FILTER ({name} NOT NULL) OVER behind AS {name}_i,
        arg_min({name}, place) OVER ahead AS {name}_b, min(place) FILTER ({name} NOT NULL) OVER ahead AS {name}_j"""
        for name in WEATHER_MEASURES
    )
    fill_exprs = ", ".join(
        f"""coalesce({name}, {name}_a + ({name}_b - {name}_a) / ({name}_j - {name}_i) * (place - {name}_i),
            {name}_a, {name}_b) AS {name}"""
        for name in WEATHER_MEASURES
    )
    return f"""(SELECT * REPLACE ({fill_exprs}) FROM (
        SELECT *, {neighbor_exprs}
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS place FROM {relation})
        WINDOW behind AS (PARTITION BY {keys} ORDER BY place), ahead AS (PARTITION BY {keys} ORDER BY place DESC)))"""


def solar_estimate_sql(relation: str) -> str:
    return f"""(SELECT *, direct_radiation_w_m2 + diffuse_radiation_w_m2 AS global_radiation,
        global_radiation * 0.1 * (1 - cloudcover_percent / 100) AS estimated_power_kw FROM {relation})"""


def signals_sql(relation: str, keys: str = "site_id, pulled_at") -> str:
    """Build a subquery that adds a trading signal to each price, based on rank rather than interpolated quantiles."""
    return f"""(SELECT *, CASE
            WHEN price_eur_mwh IS NULL THEN 'HOLD'
            WHEN 5 * (rank() OVER (pull ORDER BY price_eur_mwh) - 1) < count(price_eur_mwh) OVER pull THEN 'CHARGE'
            WHEN 5 * (rank() OVER (pull ORDER BY -price_eur_mwh) - 1) < count(price_eur_mwh) OVER pull THEN 'DISCHARGE'
            ELSE 'HOLD' END AS recommendation
        FROM {relation} WINDOW pull AS (PARTITION BY {keys}))"""


def sessionize_sql(
    relation: str, keys: str, time_col: str, state_expr: str, gap_minutes: int
) -> str:
    """Build a subquery that adds ``run_no``, a session ID incremented on a state change or gap over ``gap_minutes``."""
    return f"""(SELECT *, sum(opens::INT) OVER (PARTITION BY {keys} ORDER BY {time_col}) AS run_no FROM (
        SELECT *, NOT coalesce({state_expr} = lag({state_expr}) OVER history
            AND {time_col} <= lag({time_col}) OVER history + INTERVAL {gap_minutes} MINUTE, false) AS opens
        FROM {relation} WINDOW history AS (PARTITION BY {keys} ORDER BY {time_col})))"""


def rte_sql(discharged: str, charged: str) -> str:
    return f"CASE WHEN {charged} > 0 THEN 100 * {discharged} / {charged} ELSE 0 END"


MODULE_SQL = "site_id, rack_id, battery_module_id"
TICK_SQL = "time_bucket(INTERVAL 10 MINUTE, ts + INTERVAL 5 MINUTE)"
RUN_ID_SQL = "strftime(pulled_at, '%Y%m%d_%H%M')"

BATTERY_ROWS_SQL = f"""(SELECT *, {TICK_SQL} AS tick, tick::DATE AS op_date FROM {landed_sql(feeds.BATTERY)}
    WHERE ts IS NOT NULL AND rack_id IS NOT NULL AND battery_module_id IS NOT NULL)"""
BATTERY_SQL = latest_reading_sql(BATTERY_ROWS_SQL, f"{MODULE_SQL}, tick")
ENVIRONMENT_SQL = site_readings_sql(landed_sql(feeds.ENVIRONMENT))
INVERTER_SQL = f"""(SELECT *, greatest(-active_power_output_mw, 0) / 6 AS charged,
    greatest(active_power_output_mw, 0) / 6 AS discharged FROM {site_readings_sql(landed_sql(feeds.INVERTER))})"""

PRICE_PULLS_SQL = (
    f"(SELECT DISTINCT *, {RUN_ID_SQL} AS run_id FROM {landed_sql(feeds.PRICES)})"
)
FORECAST_PULLS_SQL = (
    f"(SELECT DISTINCT *, {RUN_ID_SQL} AS run_id FROM {landed_sql(feeds.FORECASTS)})"
)
ESTIMATES_SQL = solar_estimate_sql(fill_gaps_sql(FORECAST_PULLS_SQL))
SETTLED_SQL = f"""(SELECT site_id, ts, ts::DATE AS op_date, arg_max(price_eur_mwh, pulled_at) AS price_eur_mwh
    FROM {PRICE_PULLS_SQL} WHERE price_eur_mwh IS NOT NULL GROUP BY ALL)"""
