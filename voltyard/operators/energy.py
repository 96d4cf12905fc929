"""Energy throughput and efficiency metrics from inverter readings. Positive power means discharging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from voltyard.functions.clock import SAMPLING_MINUTES
from voltyard.functions.numeric import all_not_null, strictly_between, total
from voltyard.functions.physics import InverterEfficiencyCurve
from voltyard.keys import SITE_KEY, SITE_DAY_KEY, SITE_TS_KEY
from voltyard.operators.sequences import runs
from voltyard.operators.statistics import fit_least_squares

POWER = "active_power_output_mw"
RTE_TARGET_PERCENT = (85.0, 95.0)

# A longer gap between consecutive readings means that a sample is missing.
MAX_GAP_MINUTES = 15


def with_energy_by_direction(
    readings: DataFrame, interval_minutes: float = SAMPLING_MINUTES
) -> DataFrame:
    """Add ``charged_mwh`` and ``discharged_mwh``, both non-negative.

    Each reading covers one sampling interval, regardless of the gap to the next. Both are 0 if power is null.
    """
    power, hours = col(POWER), interval_minutes / 60
    return readings.withColumns(
        {
            "charged_mwh": when(power < 0, -power * hours).otherwise(0.0),
            "discharged_mwh": when(power > 0, power * hours).otherwise(0.0),
        }
    )


def round_trip_efficiency(discharged: Column, charged: Column) -> Column:
    """Return discharged energy as a percentage of charged energy, or 0 if nothing was charged.

    The result is not capped: it can exceed 100 if the period ends at a lower state of charge than it started.
    """
    return when(charged > 0, 100 * discharged / charged).otherwise(0.0)


def energy_and_rte(
    readings: DataFrame,
    keys: Sequence[str] = SITE_DAY_KEY,
    interval_minutes: float = SAMPLING_MINUTES,
) -> DataFrame:
    """Compute discharged energy, charged energy and round-trip efficiency (RTE) per key."""
    return (
        with_energy_by_direction(readings, interval_minutes)
        .groupBy(*keys)
        .agg(
            count("*").alias("samples"),
            total("discharged_mwh").alias("total_discharged_mwh"),
            total("charged_mwh").alias("total_charged_mwh"),
        )
        .withColumn(
            "rte_percent",
            round_trip_efficiency(
                col("total_discharged_mwh"), col("total_charged_mwh")
            ),
        )
    )


def collect_power_deliveries(raw_readings: DataFrame) -> DataFrame:
    """Collect the distinct power records per site and day into ``deliveries``: one per sample and per correction.

    The set is safe to use as streaming state because it is unaffected by row order, batching and duplicates.
    """
    valid_df = raw_readings.filter(all_not_null(*SITE_TS_KEY)).withColumn(
        "op_date", to_date("ts")
    )
    return valid_df.groupBy(*SITE_DAY_KEY).agg(
        collect_set(struct("ts", "reading_id", POWER)).alias("deliveries")
    )


def compute_energy_from_deliveries(
    daily_deliveries: DataFrame, interval_minutes: float = SAMPLING_MINUTES
) -> DataFrame:
    """Compute :func:`energy_and_rte` metrics per :func:`collect_power_deliveries` row, without a shuffle."""
    sorted_deliveries = col("ordered")

    def is_latest_for_timestamp(delivery: Column, index: Column) -> Column:
        return ~get(sorted_deliveries, index + 1)["ts"].eqNullSafe(delivery["ts"])

    def sum_energy(sign: int) -> Column:
        zero, hours = lit(0.0), interval_minutes / 60
        return aggregate(
            "powers",
            zero,
            lambda acc, power: acc + greatest(sign * power, zero) * hours,
        )

    return (
        daily_deliveries.select(
            *SITE_DAY_KEY, sort_array("deliveries").alias("ordered")
        )
        .select(
            *SITE_DAY_KEY,
            F.filter(sorted_deliveries, is_latest_for_timestamp)[POWER].alias("powers"),
        )
        .select(
            *SITE_DAY_KEY,
            size("powers").cast("long").alias("samples"),
            sum_energy(1).alias("total_discharged_mwh"),
            sum_energy(-1).alias("total_charged_mwh"),
        )
        .withColumn(
            "rte_percent",
            round_trip_efficiency(
                col("total_discharged_mwh"), col("total_charged_mwh")
            ),
        )
    )


def state_of_energy(
    readings: DataFrame,
    keys: Sequence[str] = SITE_DAY_KEY,
    interval_minutes: float = SAMPLING_MINUTES,
) -> DataFrame:
    """Add ``soe_mwh``, the running total of net charged energy per key. It ignores losses and may be negative."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    net_energy = col("charged_mwh") - col("discharged_mwh")
    return with_energy_by_direction(readings, interval_minutes).withColumn(
        "soe_mwh", F.sum(net_energy).over(cumulative_window)
    )


def accumulated_energy(
    readings: DataFrame, interval_minutes: float = SAMPLING_MINUTES
) -> DataFrame:
    """Compute each site's monthly and cumulative throughput and efficiency, plus the fleet's monthly efficiency."""
    monthly_df = (
        with_energy_by_direction(readings, interval_minutes)
        .groupBy(*SITE_KEY, trunc("op_date", "month").alias("month_start"))
        .agg(
            F.sum("charged_mwh").alias("charged_mwh"),
            F.sum("discharged_mwh").alias("discharged_mwh"),
        )
    )
    fleet_df = monthly_df.groupBy("month_start").agg(
        round_trip_efficiency(F.sum("discharged_mwh"), F.sum("charged_mwh")).alias(
            "fleet_rte_percent"
        )
    )
    cumulative_window = Window.partitionBy(*SITE_KEY).orderBy("month_start")
    charged = F.sum("charged_mwh").over(cumulative_window)
    discharged = F.sum("discharged_mwh").over(cumulative_window)
    return monthly_df.join(fleet_df, "month_start").select(
        *SITE_KEY,
        "month_start",
        "charged_mwh",
        "discharged_mwh",
        round_trip_efficiency(col("discharged_mwh"), col("charged_mwh")).alias(
            "rte_percent"
        ),
        charged.alias("accumulated_charged_mwh"),
        discharged.alias("accumulated_discharged_mwh"),
        round_trip_efficiency(discharged, charged).alias("accumulated_rte_percent"),
        "fleet_rte_percent",
    )


def rte_trend(
    readings: DataFrame,
    target_percent: tuple[float, float] = RTE_TARGET_PERCENT,
    interval_minutes: float = SAMPLING_MINUTES,
) -> DataFrame:
    """Compute round-trip efficiency over a trailing seven calendar days and classify it against the target range.

    The weekly window smooths out stored energy carried over from one day to the next.
    """
    week_window = (
        Window.partitionBy(*SITE_KEY)
        .orderBy(unix_date("op_date"))
        .rangeBetween(-6, Window.currentRow)
    )
    rolling_df = energy_and_rte(readings, SITE_DAY_KEY, interval_minutes).select(
        *SITE_DAY_KEY,
        count("*").over(week_window).alias("week_days"),
        F.sum("total_charged_mwh").over(week_window).alias("week_charged_mwh"),
        F.sum("total_discharged_mwh").over(week_window).alias("week_discharged_mwh"),
    )
    charged = col("week_charged_mwh")
    efficiency = round_trip_efficiency(col("week_discharged_mwh"), charged)
    status = (
        when(charged == 0, "no_charge")
        .when(efficiency < target_percent[0], "below")
        .when(efficiency > target_percent[1], "above")
        .otherwise("on_target")
    )
    return rolling_df.withColumns({"week_rte_percent": efficiency, "status": status})


def detect_charge_sessions(
    readings: DataFrame,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    interval_minutes: float = SAMPLING_MINUTES,
) -> DataFrame:
    """Sessionize readings into continuous periods of charging or discharging.

    Zero or null power, or a gap in the readings, ends a session. Sessions can span midnight.
    """
    power = col(POWER)
    direction_df = readings.select(
        *SITE_KEY,
        "ts",
        when(power < 0, "charge").when(power > 0, "discharge").alias("direction"),
        (F.abs(power) * (interval_minutes / 60)).alias("energy_mwh"),
        F.abs(power).alias("peak_mw"),
    )
    return runs(
        direction_df,
        SITE_KEY,
        "ts",
        "direction",
        max_gap_minutes,
        {"energy_mwh": F.sum, "peak_mw": F.max},
    ).select(
        *SITE_KEY,
        col("run_start").alias("start_ts"),
        col("run_end").alias("end_ts"),
        "direction",
        col("run_rows").alias("samples"),
        "energy_mwh",
        "peak_mw",
    )


def inverter_curve_fit(
    readings: DataFrame,
    reference_curve: InverterEfficiencyCurve = InverterEfficiencyCurve(),
) -> DataFrame:
    """Fit ``peak_percent`` and ``load_loss`` per site, for comparison with the reference curve.

    Efficiencies at the limits are excluded because they are clipped and would flatten the fitted curve.
    """
    efficiency = col("inverter_efficiency_percent")
    unclipped_df = readings.filter(
        strictly_between(efficiency, *reference_curve.limits_percent)
    )
    return fit_least_squares(
        unclipped_df,
        SITE_KEY,
        efficiency,
        {"load_loss": -reference_curve.squared_load(col(POWER))},
    ).select(
        *SITE_KEY,
        "samples",
        col("intercept").alias("peak_percent"),
        "load_loss",
        col("rmse").alias("rmse_percent"),
    )
