"""Analysis of a site's ambient temperature, solar irradiance and grid status in relation to its inverter readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    floor,
    sequence,
    size,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from voltyard.functions.clock import SAMPLING_MINUTES, minute_interval, floor_timestamp
from voltyard.functions.labels import format_sensor_label
from voltyard.functions.numeric import floor_to_multiple, total, value_range
from voltyard.functions.physics import EFFICIENCY_LIMITS_PERCENT
from voltyard.keys import SITE_KEY, SITE_DAY_KEY, SITE_TS_KEY
from voltyard.operators.energy import MAX_GAP_MINUTES, POWER, with_energy_by_direction
from voltyard.operators.joins import union_by_name
from voltyard.operators.sequences import asof_join, runs
from voltyard.session import checkpoint
from voltyard.sources.feeds import AMBIENT_SENSORS, MAIN_SENSOR

IRRADIANCE = "max_solar_radiation_w_m2"


def unpivot_sensors(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the ambient sensor columns into ``sensor`` and ``temperature``, keeping null values."""
    labeled_df = df.select(
        *id_cols,
        *(col(name).alias(format_sensor_label(name)) for name in AMBIENT_SENSORS),
    )
    return labeled_df.unpivot(list(id_cols), None, "sensor", "temperature")


def compare_sensors_to_median(
    environment: DataFrame, min_sensors: int = 3
) -> DataFrame:
    """Compute each sensor's daily deviation from the median of its site's sensors.

    An offset or drifting sensor has a non-zero mean deviation; a stuck sensor has a ``reading_range_c`` near zero.
    """
    values = col("values")
    temperature = col("temperature")
    median_index = (size(values) - 1) / 2
    median_df = (
        environment.withColumn(
            "values", sort_array(array_compact(array(*AMBIENT_SENSORS)))
        )
        .dropna(thresh=min_sensors, subset=list(AMBIENT_SENSORS))
        .withColumn(
            "consensus", (values[floor(median_index)] + values[ceil(median_index)]) / 2
        )
    )
    deviation = temperature - col("consensus")
    return (
        unpivot_sensors(median_df, [*SITE_DAY_KEY, "consensus"])
        .filter(temperature.isNotNull())
        .groupBy(*SITE_DAY_KEY, "sensor")
        .agg(
            count("*").alias("samples"),
            avg(deviation).alias("mean_deviation_c"),
            F.max(F.abs(deviation)).alias("max_abs_deviation_c"),
            value_range(temperature).alias("reading_range_c"),
        )
    )


def power_vs_irradiance(inverter: DataFrame, environment: DataFrame) -> DataFrame:
    """Align power and irradiance by timestamp and add their daily Pearson correlation over non-null pairs."""
    # Union and groupBy give a full outer join in one shuffle, and the daily window reuses the same partitioning.
    aligned_df = (
        union_by_name(
            inverter.select(*SITE_DAY_KEY, "ts", POWER),
            environment.select(*SITE_DAY_KEY, "ts", IRRADIANCE),
        )
        .repartition(*SITE_DAY_KEY)
        .groupBy(*SITE_TS_KEY, "op_date")
        .agg(F.max(POWER).alias(POWER), F.max(IRRADIANCE).alias(IRRADIANCE))
    )
    day_window = Window.partitionBy(*SITE_DAY_KEY)
    power = when(col(IRRADIANCE).isNotNull(), col(POWER))
    irradiance = when(col(POWER).isNotNull(), col(IRRADIANCE))

    def stddev_unless_constant(column: Column) -> Column:
        return when(
            F.min(column).over(day_window) < F.max(column).over(day_window),
            stddev_pop(column).over(day_window),
        )

    stddev_product = stddev_unless_constant(power) * stddev_unless_constant(irradiance)
    return aligned_df.withColumns(
        {
            "day_pairs": count(power).over(day_window),
            "day_correlation": try_divide(
                covar_pop(POWER, IRRADIANCE).over(day_window), stddev_product
            ),
        }
    )


def compute_efficiency_by_temperature(
    inverter: DataFrame,
    environment: DataFrame,
    band_c: int = 5,
    interval_minutes: float = SAMPLING_MINUTES,
) -> DataFrame:
    """Compute inverter efficiency and throughput per site and ambient temperature band."""
    efficiency = col("inverter_efficiency_percent")
    ambient = col(MAIN_SENSOR)
    return (
        inverter.filter(efficiency.between(*EFFICIENCY_LIMITS_PERCENT))
        .join(
            environment.filter(ambient.isNotNull()).select(*SITE_TS_KEY, ambient),
            list(SITE_TS_KEY),
        )
        .groupBy(*SITE_KEY, floor_to_multiple(ambient, band_c).alias("band_from_c"))
        .agg(
            count("*").alias("samples"),
            avg(ambient).alias("mean_ambient_c"),
            avg(efficiency).alias("mean_efficiency_percent"),
            (total(F.abs(POWER)) * (interval_minutes / 60)).alias("throughput_mwh"),
        )
    )


def grid_outages(
    environment: DataFrame,
    inverter: DataFrame,
    max_gap_minutes: float = MAX_GAP_MINUTES,
    interval_minutes: int = SAMPLING_MINUTES,
) -> DataFrame:
    """Return each grid outage with its observed restoration time and the energy charged and discharged during it."""
    grid_status_df = environment.select(*SITE_TS_KEY, "grid_condition_ok")
    status_runs_df = checkpoint(
        runs(grid_status_df, SITE_KEY, "ts", "grid_condition_ok", max_gap_minutes)
    )
    outages_df = asof_join(
        status_runs_df.filter("grid_condition_ok = 0").select(
            *SITE_KEY,
            col("run_start").alias("start_ts"),
            col("run_end").alias("end_ts"),
            (col("run_rows") * interval_minutes).alias("outage_minutes"),
        ),
        status_runs_df.filter("grid_condition_ok = 1").select(
            *SITE_KEY, col("run_start").alias("restored_ts")
        ),
        SITE_KEY,
        left_time="end_ts",
        right_time="restored_ts",
        forward=True,
    )

    # Explode each outage into time buckets to turn the range join into an equi-join with few candidates per key.
    interval = minute_interval(interval_minutes)
    outage_buckets_df = outages_df.withColumn(
        "slot", floor_timestamp("start_ts", interval_minutes)
    ).withColumn("slot", explode(sequence("slot", col("end_ts") + interval, interval)))
    energy_df = with_energy_by_direction(inverter, interval_minutes).select(
        *SITE_TS_KEY,
        floor_timestamp("ts", interval_minutes).alias("slot"),
        "discharged_mwh",
        "charged_mwh",
    )
    is_during_outage = (col("ts") >= col("start_ts")) & (
        col("ts") < col("end_ts") + interval
    )
    return (
        outage_buckets_df.join(energy_df, [*SITE_KEY, "slot"], "left")
        .groupBy(*outages_df.columns)
        .agg(
            *(
                total(when(is_during_outage, col(name))).alias(name)
                for name in ("discharged_mwh", "charged_mwh")
            )
        )
    )
