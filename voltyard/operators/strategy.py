"""Rule-based operating recommendations derived from price and weather forecast extremes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from voltyard.functions.clock import minute_interval, floor_timestamp
from voltyard.keys import PULL_KEY, SITE_KEY
from voltyard.operators.market import price_thresholds
from voltyard.operators.sequences import asof_join
from voltyard.operators.weather import compute_weather_peaks
from voltyard.session import checkpoint

CONDITION_COLUMNS = ("min_price", "max_price", "max_temp", "max_solar")


@dataclass(frozen=True)
class Rule:
    """A recommendation and the SQL predicate on :data:`CONDITION_COLUMNS` that triggers it."""

    code: str
    severity: str
    advice: str
    condition: str = "true"

    def recommendation(self) -> Column:
        return struct(
            *(
                lit(getattr(self, name)).alias(name)
                for name in ("code", "severity", "advice")
            )
        )


# Operating rules in priority order, with prices in EUR/MWh, radiation in W/m² and temperature in °C.
RULES = (
    Rule(
        "REC_01",
        "success",
        "Prices go below zero: fill the store from the grid.",
        "min_price < 0",
    ),
    Rule(
        "REC_02",
        "success",
        "A price spike is coming: have energy ready to sell.",
        "max_price > 300",
    ),
    Rule(
        "REC_03",
        "info",
        "Sunny and cheap: keep the solar output for later.",
        "max_solar > 700 AND min_price < 50",
    ),
    Rule(
        "REC_06",
        "warning",
        "Hot weather ahead: cool the containers early.",
        "max_temp > 30",
    ),
    Rule(
        "REC_08",
        "success",
        "The price spread pays for extra cycles.",
        "max_price - min_price > 200",
    ),
)
FALLBACK_RULE = Rule(
    "REC_05", "info", "Nothing is worth a cycle: let the battery rest."
)


def evaluate_rules(rules: Sequence[Rule] = RULES) -> Column:
    """Return matching recommendations in priority order, or the fallback if none match. Null conditions never match."""
    fired = array_compact(
        array(*(when(expr(rule.condition), rule.recommendation()) for rule in rules))
    )
    return when(size(fired) > 0, fired).otherwise(array(FALLBACK_RULE.recommendation()))


def _compute_price_extremes(prices: DataFrame) -> DataFrame:
    return price_thresholds(prices).select(*PULL_KEY, "min_price", "max_price")


def _compute_weather_extremes(estimates: DataFrame) -> DataFrame:
    peaks = compute_weather_peaks(estimates)
    return peaks.select(
        *SITE_KEY, col("pulled_at").alias("weather_pulled_at"), "max_temp", "max_solar"
    )


def compute_current_conditions(prices: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join the extremes of one price pull and one forecast per site, keeping only sites that have both.

    Each extreme is computed over its entire pull; prices and forecasts are not aligned by hour.
    """
    price_extremes = _compute_price_extremes(prices).withColumnRenamed(
        "pulled_at", "market_pulled_at"
    )
    return price_extremes.join(_compute_weather_extremes(estimates), list(SITE_KEY))


def get_top_recommendations(
    conditions: DataFrame, top_n: int = 2, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the first ``top_n`` recommendations as rows with ``action_no``, ``code``, ``severity`` and ``advice``."""
    exploded = conditions.select(
        "*",
        posexplode(F.slice(evaluate_rules(rules), 1, top_n)).alias("_place", "_fired"),
    )
    return exploded.select(
        *conditions.columns, (col("_place") + 1).alias("action_no"), "_fired.*"
    )


def build_rule_history(
    prices: DataFrame,
    estimates: DataFrame,
    top_n: int = 2,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return all rules that fired for each price pull, and whether showing only the first ``top_n`` hid a warning.

    Prices and forecasts from the same hourly refresh arrive seconds apart and in either order, so each price pull
    is joined to the latest forecast pulled before the end of its hour.
    """
    pulls = _compute_price_extremes(prices).withColumn(
        "hour_end", floor_timestamp("pulled_at", 60) + minute_interval(60)
    )
    forecasts = checkpoint(_compute_weather_extremes(estimates))
    joined = asof_join(
        pulls, forecasts, SITE_KEY, "hour_end", "weather_pulled_at", inclusive=False
    )
    return (
        joined.filter(col("weather_pulled_at").isNotNull())
        .withColumn("fired", evaluate_rules(rules))
        .select(
            *PULL_KEY,
            "weather_pulled_at",
            *CONDITION_COLUMNS,
            array_join("fired.code", ",").alias("fired_codes"),
            array_contains(
                F.slice("fired.severity", top_n + 1, len(rules)), "warning"
            ).alias("warning_hidden"),
        )
    )
