"""Electricity prices: thresholds, dispatch signals, revision history, arbitrage revenue and signal compliance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    percentile,
    to_date,
    when,
)

from voltyard.functions.clock import SAMPLING_MINUTES, floor_timestamp
from voltyard.functions.numeric import total, value_range
from voltyard.keys import PULL_KEY, SITE_KEY, SITE_DAY_KEY, SITE_TS_KEY
from voltyard.operators.energy import POWER, with_energy_by_direction
from voltyard.operators.pulls import deduplicate_pull_rows
from voltyard.operators.sequences import asof_join

PRICE = "price_eur_mwh"

# Charge in the cheapest 20% of hours and discharge in the most expensive 20%.
SIGNAL_QUANTILES = (0.2, 0.8)


def price_thresholds(
    prices_df: DataFrame,
    keys: Sequence[str] = PULL_KEY,
    quantiles: tuple[float, float] = SIGNAL_QUANTILES,
) -> DataFrame:
    """Compute the exact charge and discharge thresholds and the price range per pull. Expects one row per hour."""
    thresholds = percentile(PRICE, list(quantiles))
    return prices_df.groupBy(*keys).agg(
        count(PRICE).alias("priced_hours"),
        thresholds[0].alias("low_threshold"),
        thresholds[1].alias("high_threshold"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        value_range(PRICE).alias("price_spread"),
    )


def with_price_signals(
    prices_df: DataFrame,
    keys: Sequence[str] = PULL_KEY,
    quantiles: tuple[float, float] = SIGNAL_QUANTILES,
) -> DataFrame:
    """Add an hourly ``recommendation`` based on each pull's price thresholds. Expects one row per hour.

    Ties resolve to ``CHARGE``, so a pull with a constant price is all ``CHARGE``. Hours with a null price are ``HOLD``.
    """
    price = col(PRICE)
    thresholds = col("_thresholds")
    signal = (
        when(price <= thresholds[0], "CHARGE")
        .when(price >= thresholds[1], "DISCHARGE")
        .otherwise("HOLD")
    )
    return (
        prices_df.withColumn(
            "_thresholds",
            percentile(price, list(quantiles)).over(Window.partitionBy(*keys)),
        )
        .withColumn("recommendation", signal)
        .drop("_thresholds")
    )


def get_last_known_prices(raw_df: DataFrame) -> DataFrame:
    """Return the latest non-null price per site and hour, with ``op_date``. Gaps in later pulls do not overwrite it."""
    return (
        raw_df.filter(col(PRICE).isNotNull())
        .groupBy(*SITE_TS_KEY)
        .agg(to_date("ts").alias("op_date"), max_by(PRICE, "pulled_at").alias(PRICE))
    )


def build_price_revisions(raw_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history per site and hour: one row per version, with its validity period."""
    pull_window = Window.partitionBy(*SITE_TS_KEY).orderBy("pulled_at")
    valid_to = lead("valid_from").over(
        Window.partitionBy(*SITE_TS_KEY).orderBy("version_no")
    )
    return (
        deduplicate_pull_rows(raw_df.filter(col(PRICE).isNotNull()))
        .withColumn("revised", ~lag(PRICE).over(pull_window).eqNullSafe(col(PRICE)))
        .withColumn("version_no", count_if("revised").over(pull_window).cast("int"))
        .groupBy(*SITE_TS_KEY, "version_no", PRICE)
        .agg(F.min("pulled_at").alias("valid_from"), count("*").alias("pulls"))
        .withColumns({"valid_to": valid_to, "is_current": valid_to.isNull()})
        .select(
            *SITE_TS_KEY,
            "version_no",
            PRICE,
            "valid_from",
            "valid_to",
            "is_current",
            "pulls"
        )
    )


def arbitrage_revenue(
    inverter_df: DataFrame,
    prices_df: DataFrame,
    interval_minutes: float = SAMPLING_MINUTES,
) -> DataFrame:
    """Compute energy sold, energy bought and profit per site and day. Unpriced energy is reported separately."""
    hourly_df = (
        with_energy_by_direction(inverter_df, interval_minutes)
        .withColumn("ts", floor_timestamp("ts", 60))
        .groupBy(*SITE_TS_KEY)
        .agg(
            F.sum("discharged_mwh").alias("sold"), F.sum("charged_mwh").alias("bought")
        )
    )
    sold = col("sold")
    bought = col("bought")
    price = col(PRICE)
    revenue = total(sold * price)
    cost = total(bought * price)
    return (
        hourly_df.join(prices_df.select(*SITE_TS_KEY, PRICE), list(SITE_TS_KEY), "left")
        .groupBy(*SITE_KEY, to_date("ts").alias("op_date"))
        .agg(
            total(when(price.isNotNull(), sold)).alias("sold_mwh"),
            total(when(price.isNotNull(), bought)).alias("bought_mwh"),
            revenue.alias("revenue_eur"),
            cost.alias("cost_eur"),
            (revenue - cost).alias("profit_eur"),
            total(when(price.isNull(), sold + bought)).alias("unpriced_mwh"),
        )
    )


def signal_compliance(inverter_df: DataFrame, signals_df: DataFrame) -> DataFrame:
    """Count charging, discharging and idle readings per site, day and signal, with the share that followed the signal.

    Each reading is matched to the latest pull as of its timestamp, so later revisions are ignored. The signal is
    ``NONE`` if there was no pull yet or that pull did not cover the hour.
    """
    power = col(POWER)
    signal = col("recommendation")
    readings_df = inverter_df.filter(power.isNotNull()).select(*SITE_TS_KEY, POWER)
    state_conditions = {
        "charging": power < 0,
        "discharging": power > 0,
        "idle": power == 0,
    }
    hourly_df = (
        asof_join(
            readings_df,
            signals_df.select(*PULL_KEY).distinct(),
            SITE_KEY,
            left_time="ts",
            right_time="pulled_at",
        )
        .withColumn("ts", floor_timestamp("ts", 60))
        .groupBy(*PULL_KEY, "ts")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in state_conditions.items()
            )
        )
    )
    charging, discharging, idle = map(col, state_conditions)
    compliant_count = (
        when(signal == "CHARGE", charging)
        .when(signal == "DISCHARGE", discharging)
        .when(signal == "HOLD", idle)
    )
    return (
        hourly_df.join(
            signals_df.select(*PULL_KEY, "ts", signal), [*PULL_KEY, "ts"], "left"
        )
        .withColumns(
            {"op_date": to_date("ts"), "recommendation": coalesce(signal, lit("NONE"))}
        )
        .groupBy(*SITE_DAY_KEY, signal)
        .agg(*(F.sum(name).alias(name) for name in state_conditions))
        .withColumn("followed_share", compliant_count / (charging + discharging + idle))
    )
