"""Data quality checks for telemetry completeness and plausibility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    bit_or,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lead,
    length,
    lit,
    lpad,
    mode,
    row_number,
    sequence,
    split,
    struct,
    to_date,
    when,
)

from voltyard.functions.clock import (
    MINUTES_PER_DAY,
    SAMPLING_MINUTES,
    minute_of_day,
    seconds_between,
    with_tick,
)
from voltyard.functions.numeric import clamp
from voltyard.functions.physics import (
    EFFICIENCY_LIMITS_PERCENT,
    SOC_LIMITS_PERCENT,
    VOLTAGE_LIMITS_V,
)
from voltyard.keys import (
    MODULE_KEY,
    MODULE_DAY_KEY,
    MODULE_TICK_KEY,
    RACK_TICK_KEY,
    SITE_KEY,
    SITE_DAY_KEY,
    SITE_TS_KEY,
)
from voltyard.operators.electrical import CURRENT
from voltyard.operators.energy import POWER
from voltyard.operators.readings import (
    nullify_reset_timestamps,
    days_late,
    filter_complete_module_ids,
    is_late,
)
from voltyard.operators.statistics import fit_least_squares
from voltyard.session import checkpoint

BATTERY_LIMITS = {
    "module_voltage_v": VOLTAGE_LIMITS_V,
    "soc_percent": SOC_LIMITS_PERCENT,
}
INVERTER_LIMITS = {"inverter_efficiency_percent": EFFICIENCY_LIMITS_PERCENT}

_TICKS_PER_WORD = 48


def clamp_measurements(
    raw_df: DataFrame, limits: dict[str, tuple[float, float]]
) -> DataFrame:
    """Return the raw value, clamped value and ``was_clamped`` flag per distinct reading and measure in ``limits``."""
    raw = col("raw_value")
    clamped = col("clamped_value")
    measurements = array(
        *(
            struct(
                lit(name).alias("metric"),
                col(name).alias("raw_value"),
                clamp(col(name), low, high).alias("clamped_value"),
            )
            for name, (low, high) in limits.items()
        )
    )
    return (
        raw_df.select("reading_id", *SITE_KEY, "ts", *limits)
        .dropDuplicates(["reading_id"])
        .select("*", inline(measurements))
        .select(
            "metric",
            "reading_id",
            *SITE_KEY,
            "ts",
            raw,
            clamped,
            (~raw.eqNullSafe(clamped)).alias("was_clamped"),
        )
    )


def _longest_gap(slot: Column, num_slots: int) -> Column:
    """Return an aggregate for the longest run of consecutive missing slots between 0 and ``num_slots - 1``.

    Present slots are stored as bitmasks, which allow partial aggregation before the shuffle and need no sort.
    """
    bit_strings = []
    for offset in reversed(range(0, num_slots, _TICKS_PER_WORD)):
        width = min(_TICKS_PER_WORD, num_slots - offset)
        bit = call_function("shiftleft", lit(1).cast("long"), slot - offset)
        mask = bit_or(when(slot.between(offset, offset + width - 1), bit).otherwise(0))
        bit_strings.append(lpad(F.bin(mask), width, "0"))
    return length(array_max(split(concat(*bit_strings), "1+"))).cast("long")


def _find_missing_days(module_days_df: DataFrame) -> DataFrame:
    """Find the days between a module's first and last report on which its site has data but the module has none."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("op_date")
    site_days_df = (
        module_days_df.select(*SITE_DAY_KEY)
        .distinct()
        .withColumn("day_no", row_number().over(site_window))
    )
    next_day_no = lead("day_no").over(Window.partitionBy(*MODULE_KEY).orderBy("day_no"))
    intervals_df = module_days_df.join(site_days_df, list(SITE_DAY_KEY)).withColumn(
        "back_on", next_day_no
    )
    missing_day_no = explode(sequence(col("day_no") + 1, col("back_on") - 1)).alias(
        "day_no"
    )
    return (
        intervals_df.filter("back_on > day_no + 1")
        .select(*MODULE_KEY, missing_day_no)
        .join(site_days_df, [*SITE_KEY, "day_no"])
    )


def compute_completeness(
    raw_df: DataFrame, interval_minutes: int = SAMPLING_MINUTES
) -> DataFrame:
    """Count present, missing and late ticks, the longest gap and duplicate rows per module and day."""
    expected_ticks = MINUTES_PER_DAY // interval_minutes
    samples_df = with_tick(filter_complete_module_ids(raw_df), interval_minutes)
    op_date = to_date("tick").alias("op_date")
    reported_df = checkpoint(
        samples_df.groupBy(*MODULE_TICK_KEY)
        .agg(count("*").alias("deliveries"), F.min("received_at").alias("received_at"))
        .withColumn("slot", (minute_of_day("tick") / interval_minutes).cast("int"))
        .groupBy(*MODULE_KEY, op_date)
        .agg(
            count("*").alias("ticks_present"),
            (expected_ticks - count("*")).alias("ticks_missing"),
            _longest_gap(col("slot"), expected_ticks).alias("longest_gap_ticks"),
            F.sum(col("deliveries") - 1).alias("extra_rows"),
            count_if(is_late("tick")).alias("late_ticks"),
        )
    )
    missing_day_defaults = {
        "ticks_present": 0,
        "ticks_missing": expected_ticks,
        "longest_gap_ticks": expected_ticks,
        "extra_rows": 0,
        "late_ticks": 0,
    }
    missing_days_df = _find_missing_days(reported_df.select(*MODULE_DAY_KEY))
    return reported_df.unionByName(
        missing_days_df.select(
            *MODULE_DAY_KEY,
            *(lit(value).alias(name) for name, value in missing_day_defaults.items()),
        )
    )


def delivery_latency(raw_df: DataFrame) -> DataFrame:
    """Compute a feed's ingestion latency per site and arrival date. Duplicates count as separate deliveries.

    ``days_back`` is the maximum lateness in days, and therefore how many stored days those deliveries make stale.
    Rows with a null timestamp or from a reset clock are counted but excluded from the latency metrics.
    """
    delay = seconds_between(col("ts"), col("received_at"))
    cleaned_df = nullify_reset_timestamps(raw_df)
    return cleaned_df.groupBy(
        *SITE_KEY, to_date("received_at").alias("received_date")
    ).agg(
        count("*").alias("rows_landed"),
        (count("*") - count(delay)).alias("untimed_rows"),
        count_if(is_late()).alias("late_rows"),
        avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.max(days_late()).alias("days_back"),
    )


def metering_reconciliation(battery_df: DataFrame, inverter_df: DataFrame) -> DataFrame:
    """Regress inverter power on total rack current per site and day.

    The two are metered independently. ``implied_bus_v`` (watts per ampere) should be stable from day to day with
    ``r_squared`` near 1; a jump or an offset indicates a faulty meter or a rack that is not reporting. Only ticks
    with the day's most common rack count are compared, so that a missing sample is not mistaken for a fault.
    """
    site_current_df = (
        battery_df.filter(col(CURRENT).isNotNull())
        .groupBy(*RACK_TICK_KEY)
        .agg(avg(CURRENT).alias("current"))
        .groupBy(*SITE_KEY, col("tick").alias("ts"))
        .agg(F.sum("current").alias("current"), count("*").alias("reporting"))
        .withColumn(
            "racks",
            mode("reporting", deterministic=True).over(
                Window.partitionBy(*SITE_KEY, to_date("ts"))
            ),
        )
        .filter("reporting = racks")
    )
    fit_df = fit_least_squares(
        site_current_df.join(inverter_df, list(SITE_TS_KEY)),
        [*SITE_DAY_KEY, "racks"],
        col(POWER),
        {"slope": col("current")},
    )
    return fit_df.select(
        *SITE_DAY_KEY,
        "racks",
        col("samples").alias("ticks"),
        (1e6 * col("slope")).alias("implied_bus_v"),
        col("intercept").alias("offset_mw"),
        "r_squared",
    )
