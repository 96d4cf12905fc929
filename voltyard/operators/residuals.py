"""Compare measured telemetry with the reference models. A residual is always measured minus expected."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    stddev_samp,
    to_date,
    when,
)

from voltyard.functions.clock import decimal_hour, floor_timestamp
from voltyard.functions.labels import extract_asset_number, ends_in_digit
from voltyard.functions.numeric import root_mean_square
from voltyard.functions.physics import (
    ManufacturingVariation,
    ClearSkyModel,
    DailyTemperatureModel,
    DispatchSchedule,
    InverterEfficiencyCurve,
    SocProfile,
    ThermalModel,
    VoltageModel,
)
from voltyard.keys import (
    MODULE_KEY,
    MODULE_DAY_KEY,
    MODULE_TICK_KEY,
    RACK_KEY,
    RACK_TICK_KEY,
    SITE_KEY,
    SITE_DAY_KEY,
    SITE_TS_KEY,
)
from voltyard.operators.electrical import CURRENT, SOC, VOLTAGE
from voltyard.operators.energy import POWER
from voltyard.operators.environment import IRRADIANCE, unpivot_sensors
from voltyard.operators.thermal import TEMPERATURE


def _select_with_residual(
    df: DataFrame, measured_col: str, expected: Column, unit: str, *keep_cols: str
) -> DataFrame:
    """Select ``keep_cols`` plus the measured, expected and residual values, each suffixed with ``unit``."""
    comparison_df = df.select(
        *keep_cols,
        col(measured_col).alias(f"measured_{unit}"),
        expected.alias(f"expected_{unit}"),
    )
    return comparison_df.withColumn(
        f"residual_{unit}", col(f"measured_{unit}") - col(f"expected_{unit}")
    )


def _residual_summary_aggs(suffix: str = "") -> list[Column]:
    residual = col("residual")
    return [
        avg(residual).alias(f"mean_residual{suffix}"),
        root_mean_square(residual).alias(f"rms_residual{suffix}"),
        F.max(F.abs(residual)).alias(f"max_abs_residual{suffix}"),
    ]


def _with_variation(
    readings_df: DataFrame, variation: ManufacturingVariation
) -> DataFrame:
    """Add ``module_no`` and ``variation``.

    Rows whose rack or module ID does not end in a digit have no reference curve and are dropped.
    """
    return (
        readings_df.filter(
            ends_in_digit("rack_id") & ends_in_digit("battery_module_id")
        )
        .withColumn("module_no", extract_asset_number("battery_module_id"))
        .withColumn(
            "variation", variation.of(extract_asset_number("rack_id"), col("module_no"))
        )
    )


def irradiance_residual(
    environment_df: DataFrame, model: ClearSkyModel = ClearSkyModel()
) -> DataFrame:
    """Compare each irradiance reading with the clear-sky model. A shortfall indicates cloud, shading or soiling."""
    with_time_df = (
        environment_df.withColumn("hour_start", floor_timestamp("ts", 60))
        .withColumn("minute_start", floor_timestamp("ts", 1))
        .withColumn("decimal_hour", decimal_hour("ts"))
    )
    keep_cols = (*SITE_TS_KEY, "op_date", "hour_start", "minute_start", "decimal_hour")
    return _select_with_residual(
        with_time_df,
        IRRADIANCE,
        model.irradiance(col("decimal_hour")),
        "w_m2",
        *keep_cols,
    )


def ambient_sensor_bias(
    environment_df: DataFrame, model: DailyTemperatureModel = DailyTemperatureModel()
) -> DataFrame:
    """Compute each sensor's mean residual, to detect bias, and standard deviation, to detect stuck sensors."""
    expected_df = environment_df.withColumn(
        "expected_c", model.temperature(decimal_hour("ts"))
    )
    return (
        unpivot_sensors(expected_df, [*SITE_KEY, "expected_c"])
        .groupBy(*SITE_KEY, "sensor")
        .agg(
            count("temperature").alias("samples"),
            avg(col("temperature") - col("expected_c")).alias("mean_residual_c"),
            stddev_samp("temperature").alias("reading_std_c"),
        )
    )


def dispatch_power_residual(
    inverter_df: DataFrame, schedule: DispatchSchedule = DispatchSchedule()
) -> DataFrame:
    """Compare each inverter power reading with the scheduled power."""
    return _select_with_residual(
        inverter_df, POWER, schedule.power_mw(decimal_hour("ts")), "mw", *SITE_TS_KEY
    )


def inverter_efficiency_residual(
    inverter_df: DataFrame, curve: InverterEfficiencyCurve = InverterEfficiencyCurve()
) -> DataFrame:
    """Summarize efficiency residuals against the efficiency curve at the same load, per site and day."""
    return (
        inverter_df.withColumn("expected", curve.efficiency(col(POWER)))
        .withColumn("residual", col("inverter_efficiency_percent") - col("expected"))
        .filter(col("residual").isNotNull())
        .groupBy(*SITE_DAY_KEY)
        .agg(
            count("*").alias("samples"),
            avg("expected").alias("mean_expected_percent"),
            avg("residual").alias("mean_residual"),
            F.min("residual").alias("min_residual"),
            F.max("residual").alias("max_residual"),
        )
    )


def dispatch_current_residual(
    battery_df: DataFrame, schedule: DispatchSchedule = DispatchSchedule()
) -> DataFrame:
    """Summarize residuals of rack current (the mean over its modules) against the schedule, per rack and day."""
    return (
        battery_df.filter(col(CURRENT).isNotNull())
        .groupBy(*RACK_TICK_KEY)
        .agg(avg(CURRENT).alias("current"))
        .withColumn(
            "residual",
            col("current")
            - schedule.rack_current(
                decimal_hour("tick"), extract_asset_number("rack_id")
            ),
        )
        .groupBy(*RACK_KEY, to_date("tick").alias("op_date"))
        .agg(count("*").alias("ticks"), *_residual_summary_aggs("_a"))
    )


def compute_soc_residual(
    battery_df: DataFrame,
    profile: SocProfile = SocProfile(),
    variation: ManufacturingVariation = ManufacturingVariation(),
) -> DataFrame:
    """Summarize state-of-charge residuals against the daily profile, per module and day."""
    expected = profile.module_soc(col("hour"), col("module_no"), col("variation"))
    return (
        _with_variation(battery_df.filter(col(SOC).isNotNull()), variation)
        .withColumn("hour", decimal_hour("tick"))
        .withColumn("residual", col(SOC) - expected)
        .groupBy(*MODULE_DAY_KEY)
        .agg(count("*").alias("samples"), *_residual_summary_aggs())
    )


def voltage_residual(
    battery_df: DataFrame,
    resistances_df: DataFrame | None = None,
    model: VoltageModel = VoltageModel(),
    variation: ManufacturingVariation = ManufacturingVariation(),
) -> DataFrame:
    """Compare each module voltage with the value predicted from its state of charge, current and resistance.

    ``resistances_df`` holds one fitted ``resistance_ohm`` per module. It overrides the model's default
    resistance for the modules that have a non-null value in it.
    """
    readings_df = _with_variation(battery_df, variation)
    resistance = model.resistance(col("variation"))
    if resistances_df is not None:
        readings_df = readings_df.join(
            resistances_df.select(*MODULE_KEY, "resistance_ohm"),
            list(MODULE_KEY),
            "left",
        )
        resistance = coalesce("resistance_ohm", resistance)
    expected = model.voltage(col(SOC), col(CURRENT), col("resistance_ohm"))
    readings_df = readings_df.withColumn("resistance_ohm", resistance)
    return _select_with_residual(
        readings_df, VOLTAGE, expected, "v", *MODULE_TICK_KEY, "resistance_ohm"
    )


def thermal_step_residual(
    battery_df: DataFrame,
    model: ThermalModel = ThermalModel(),
    variation: ManufacturingVariation = ManufacturingVariation(),
) -> DataFrame:
    """Compare each module temperature with a one-step-ahead prediction from its previous reading that day.

    Each step starts from a measured value, so errors do not accumulate. Each day starts from the resting temperature.
    """
    day_window = Window.partitionBy(*MODULE_DAY_KEY).orderBy("tick")
    air_temperature = col("air_c")
    module_variation = col("variation")
    lagged_df = battery_df.withColumns(
        {
            "opens_day": lag("tick").over(day_window).isNull(),
            "previous_c": lag(TEMPERATURE).over(day_window),
        }
    )
    start_temperature = when(
        col("opens_day"), model.resting_temperature(air_temperature, module_variation)
    ).otherwise(col("previous_c"))
    steps_df = (
        _with_variation(lagged_df, variation)
        .withColumn("air_c", model.air.temperature(decimal_hour("tick")))
        .withColumn("previous_c", start_temperature)
    )
    expected = model.next_temperature(
        col("previous_c"), col(CURRENT), air_temperature, module_variation
    )
    return _select_with_residual(
        steps_df, TEMPERATURE, expected, "c", *MODULE_TICK_KEY, "op_date", "previous_c"
    )
