"""Detection and diagnosis of temperature differences within racks, which cause uneven module aging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    hour,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from voltyard.functions.clock import SAMPLING_MINUTES
from voltyard.functions.numeric import all_not_null, strictly_between, value_range
from voltyard.functions.physics import TEMPERATURE_LIMITS_C
from voltyard.keys import (
    MODULE_KEY,
    MODULE_DAY_KEY,
    RACK_KEY,
    RACK_TICK_KEY,
    SITE_DAY_KEY,
)
from voltyard.operators.dealing import repartition_by_keys
from voltyard.operators.electrical import CURRENT, is_under_load
from voltyard.operators.sequences import runs
from voltyard.operators.statistics import fit_least_squares
from voltyard.sources.feeds import MAIN_SENSOR

TEMPERATURE = "module_temperature_c"

# A rack's temperature spread is a concern at or above the first threshold, and high risk above the second.
CONCERN_THRESHOLD_C = 5.0
HIGH_RISK_THRESHOLD_C = 10.0


def risk_band(delta_t_c: Column) -> Column:
    return (
        when(delta_t_c < CONCERN_THRESHOLD_C, "normal")
        .when(delta_t_c <= HIGH_RISK_THRESHOLD_C, "concern")
        .when(delta_t_c > HIGH_RISK_THRESHOLD_C, "high_risk")
    )


def _temperature_range_aggs() -> list[Column]:
    return [
        F.max(TEMPERATURE).alias("max_temp_c"),
        F.min(TEMPERATURE).alias("min_temp_c"),
        value_range(TEMPERATURE).alias("delta_t_c"),
    ]


def _peak_sort_key(value_col: str) -> Column:
    """Build a struct of a value and its tick whose minimum is the earliest occurrence of the highest value."""
    return struct(
        (-col(value_col)).alias("rank"), "tick", col(value_col).alias("value")
    )


def temperature_delta(
    df: DataFrame, keys: Sequence[str] = (*RACK_KEY, "ts")
) -> DataFrame:
    """Compute the min and max temperature and their difference per rack and exact timestamp.

    Clock jitter splits a rack's readings across timestamps and hides its spread; :func:`compute_risk_bands` is not
    affected by this.
    """
    return df.filter(all_not_null(*keys)).groupBy(*keys).agg(*_temperature_range_aggs())


def compute_risk_bands(readings: DataFrame) -> DataFrame:
    """Compute the temperature spread and risk band per rack and tick."""
    return (
        readings.groupBy(*RACK_TICK_KEY, "op_date")
        .agg(count(TEMPERATURE).alias("modules"), *_temperature_range_aggs())
        .withColumn("risk_band", risk_band(col("delta_t_c")))
    )


def detect_risk_episodes(
    readings: DataFrame,
    threshold_c: float = CONCERN_THRESHOLD_C,
    interval_minutes: int = SAMPLING_MINUTES,
) -> DataFrame:
    """Find runs of consecutive ticks in which a rack's temperature spread is at or above the threshold."""
    spread = col("delta_t_c")
    # Filtering out ticks below the threshold is safe: each one leaves a gap, which also ends the run.
    at_risk = (
        compute_risk_bands(readings)
        .filter(spread >= threshold_c)
        .select(
            *RACK_TICK_KEY,
            lit(True).alias("at_risk"),
            _peak_sort_key("delta_t_c").alias("peak"),
            (spread > HIGH_RISK_THRESHOLD_C).cast("long").alias("high_risk_ticks"),
        )
    )
    return runs(
        at_risk,
        RACK_KEY,
        "tick",
        "at_risk",
        interval_minutes,
        {"peak": F.min, "high_risk_ticks": F.sum},
    ).select(
        *RACK_KEY,
        col("run_start").alias("start_tick"),
        col("run_end").alias("end_tick"),
        col("run_rows").alias("ticks"),
        col("peak.value").alias("peak_delta_t_c"),
        col("peak.tick").alias("peak_tick"),
        "high_risk_ticks",
    )


def build_temperature_heatmap(readings: DataFrame) -> DataFrame:
    """Aggregate module temperatures by hour of day, with the mean excess over the rack average at the same tick."""
    temperature = col(TEMPERATURE)
    return (
        readings.filter(temperature.isNotNull())
        .withColumn(
            "excess_c",
            temperature - avg(temperature).over(Window.partitionBy(*RACK_TICK_KEY)),
        )
        .groupBy(*MODULE_KEY, hour("tick").alias("hour_of_day"))
        .agg(
            count("*").alias("samples"),
            avg(temperature).alias("mean_temp_c"),
            F.max(temperature).alias("max_temp_c"),
            avg("excess_c").alias("mean_excess_c"),
        )
    )


def get_hottest_modules(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` modules by peak temperature for each site and day."""
    rank_window = Window.partitionBy(*SITE_DAY_KEY).orderBy(
        desc("peak_temp_c"), "rack_id", "battery_module_id"
    )
    return (
        readings.filter(col(TEMPERATURE).isNotNull())
        .groupBy(*MODULE_DAY_KEY)
        .agg(F.min(_peak_sort_key(TEMPERATURE)).alias("peak"))
        .select(
            *MODULE_DAY_KEY,
            col("peak.value").alias("peak_temp_c"),
            col("peak.tick").alias("peak_tick"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *SITE_DAY_KEY,
            "place",
            "rack_id",
            "battery_module_id",
            "peak_temp_c",
            "peak_tick",
        )
    )


def thermal_model_fit(
    steps: DataFrame, environment: DataFrame, min_steps: int = 30
) -> DataFrame:
    """Fit ``step = heating * current² - cooling * (previous - ambient) + offset_c`` to each module's battery steps.

    A low ``cooling`` coefficient suggests blocked airflow. Modules never observed under load are excluded because
    their heating coefficient cannot be estimated.
    """
    temperature = col(TEMPERATURE)
    previous = col(f"previous_{TEMPERATURE}")
    is_valid = strictly_between(temperature, *TEMPERATURE_LIMITS_C) & strictly_between(
        previous, *TEMPERATURE_LIMITS_C
    )
    # A hash join on site and day avoids sorting the steps and lets each module-day be aggregated in a single task.
    ambient_by_ts = map_from_entries(collect_list(struct("ts", MAIN_SENSOR)))
    ambient = environment.groupBy(*SITE_DAY_KEY).agg(ambient_by_ts.alias("air"))
    joined = repartition_by_keys(steps.filter(is_valid), SITE_DAY_KEY).join(
        ambient.hint("shuffle_hash"), list(SITE_DAY_KEY)
    )
    fits = fit_least_squares(
        joined.withColumn("ambient_c", try_element_at("air", "tick")),
        MODULE_KEY,
        target=temperature - previous,
        features={"heating": col(CURRENT) ** 2, "cooling": col("ambient_c") - previous},
        also={"loaded": bool_or(is_under_load())},
    )
    return fits.filter((col("samples") >= min_steps) & col("loaded")).select(
        *MODULE_KEY,
        "samples",
        "heating",
        "cooling",
        col("intercept").alias("offset_c"),
        col("rmse").alias("rmse_c"),
    )
