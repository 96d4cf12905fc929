"""Electrical health metrics for modules and racks: internal resistance, usable capacity and imbalance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    max_by,
    min_by,
    regr_slope,
    unix_date,
    when,
)

from voltyard.functions.clock import SAMPLING_MINUTES
from voltyard.functions.numeric import strictly_between, total, value_range
from voltyard.functions.physics import (
    LOAD_THRESHOLD_A,
    SOC_LIMITS_PERCENT,
    VOLTAGE_LIMITS_V,
)
from voltyard.keys import MODULE_KEY, MODULE_DAY_KEY, RACK_DAY_KEY, RACK_TICK_KEY
from voltyard.operators.statistics import fit_least_squares

VOLTAGE = "module_voltage_v"
CURRENT = "rack_total_current_a"
SOC = "soc_percent"

END_OF_LIFE_PERCENT = 80.0
LOW_STRESS_SOC_PERCENT = (20.0, 80.0)


def is_under_load(threshold_a: float = LOAD_THRESHOLD_A) -> Column:
    return F.abs(CURRENT) > threshold_a


def under_load(df: DataFrame, threshold_a: float = LOAD_THRESHOLD_A) -> DataFrame:
    """Filter to rows whose current is large enough to cause a measurable voltage drop."""
    return df.filter(is_under_load(threshold_a))


def is_valid_resistance_sample() -> Column:
    """Return whether a reading is under load with an unclipped voltage. Clipping would bias the resistance low."""
    return is_under_load() & strictly_between(col(VOLTAGE), *VOLTAGE_LIMITS_V)


def fit_internal_resistance(
    readings: DataFrame, keys: Sequence[str] = MODULE_KEY
) -> DataFrame:
    """Regress voltage on current to estimate resistance (negated slope) and open-circuit voltage (intercept)."""
    fit_df = fit_least_squares(
        readings.filter(is_valid_resistance_sample()),
        keys,
        col(VOLTAGE),
        {"resistance_ohm": -col(CURRENT)},
    )
    return fit_df.select(
        *keys,
        "samples",
        "resistance_ohm",
        col("intercept").alias("open_circuit_v"),
        "r_squared",
    )


def daily_resistance_agg(min_samples: int = 10) -> Column:
    """Return the aggregate expression for a module's daily resistance.

    The result is null unless there are at least ``min_samples`` valid samples, covering both charge and discharge.
    """
    current = when(is_valid_resistance_sample(), col(CURRENT))
    has_enough_samples = (
        (count(current) >= min_samples) & (F.min(current) < 0) & (F.max(current) > 0)
    )
    return when(has_enough_samples, -regr_slope(VOLTAGE, current))


def compute_resistance_trend(readings: DataFrame) -> DataFrame:
    """Compute the trend in each module's daily resistance. A steady increase indicates ageing."""
    resistance = col("ohm")
    return (
        readings.filter(is_valid_resistance_sample())
        .groupBy(*MODULE_DAY_KEY)
        .agg(daily_resistance_agg().alias("ohm"))
        .filter(resistance.isNotNull())
        .groupBy(*MODULE_KEY)
        .agg(
            count("*").alias("fitted_days"),
            min_by(resistance, "op_date").alias("first_ohm"),
            max_by(resistance, "op_date").alias("last_ohm"),
            avg(resistance).alias("mean_ohm"),
            regr_slope(resistance, unix_date("op_date")).alias("trend_ohm_per_day"),
        )
    )


def daily_capacity_aggs(
    min_soc_drop: float = 10.0, interval_minutes: int = SAMPLING_MINUTES
) -> list[Column]:
    """Return the ``discharged_ah``, ``soc_drop`` and ``capacity_ah`` aggregate expressions for a module and day.

    Capacity is the discharged charge divided by the fractional drop in state of charge (SOC). Readings whose current
    or previous SOC is clipped are ignored, and capacity is null if the SOC dropped by less than ``min_soc_drop``.
    """
    soc = col(SOC)
    previous_soc = col(f"previous_{SOC}")
    is_unclipped = strictly_between(soc, *SOC_LIMITS_PERCENT) & strictly_between(
        previous_soc, *SOC_LIMITS_PERCENT
    )
    is_discharging = is_unclipped & (col(CURRENT) > LOAD_THRESHOLD_A)
    discharged_ah = F.sum(when(is_discharging, col(CURRENT))) * (interval_minutes / 60)
    soc_drop = F.sum(when(is_discharging, previous_soc - soc))
    capacity_ah = when(
        F.round(soc_drop, 6) >= min_soc_drop, 100 * discharged_ah / soc_drop
    )
    return [
        discharged_ah.alias("discharged_ah"),
        soc_drop.alias("soc_drop"),
        capacity_ah.alias("capacity_ah"),
    ]


def capacity_fade(
    lagged_readings: DataFrame, review_at_percent: float = END_OF_LIFE_PERCENT
) -> DataFrame:
    """Compute each module's daily capacity, where measurable, and its state of health relative to the first one."""
    first_capacity = first("capacity_ah").over(
        Window.partitionBy(*MODULE_KEY).orderBy("op_date")
    )
    return (
        lagged_readings.filter(col(CURRENT) > LOAD_THRESHOLD_A)
        .groupBy(*MODULE_DAY_KEY)
        .agg(*daily_capacity_aggs())
        .filter(col("capacity_ah").isNotNull())
        .withColumn("soh_percent", 100 * col("capacity_ah") / first_capacity)
        .withColumn("needs_review", col("soh_percent") <= review_at_percent)
    )


def rack_daily_summary(
    readings: DataFrame, interval_minutes: int = SAMPLING_MINUTES
) -> DataFrame:
    """Summarize each rack per day: mean SOC and voltage, throughput, imbalance and time outside the low-stress range.

    Every module reports the same rack current, so it is averaged across modules rather than summed.
    """
    rack_samples_df = readings.groupBy(*RACK_TICK_KEY, "op_date").agg(
        avg(SOC).alias("soc"),
        avg(VOLTAGE).alias("voltage"),
        avg(CURRENT).alias("current"),
        value_range(VOLTAGE).alias("voltage_spread"),
        value_range(SOC).alias("soc_spread"),
        (
            (F.min(SOC) < LOW_STRESS_SOC_PERCENT[0])
            | (F.max(SOC) > LOW_STRESS_SOC_PERCENT[1])
        ).alias("stressed"),
    )
    charge_ah = col("current") * (interval_minutes / 60)
    return rack_samples_df.groupBy(*RACK_DAY_KEY).agg(
        count("*").alias("ticks"),
        avg("soc").alias("mean_soc_percent"),
        avg("voltage").alias("mean_voltage_v"),
        total(when(charge_ah < 0, -charge_ah)).alias("charged_ah"),
        total(when(charge_ah > 0, charge_ah)).alias("discharged_ah"),
        F.max("voltage_spread").alias("max_voltage_spread_v"),
        F.max("soc_spread").alias("max_soc_spread"),
        count_if("stressed").alias("ticks_outside_range"),
    )
