"""Weather forecast transformations: gap filling, solar power estimation and accuracy against measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    flatten,
    lag,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    to_date,
    when,
)

from voltyard.functions.clock import seconds_between, floor_timestamp
from voltyard.functions.labels import format_with_unit
from voltyard.functions.numeric import floor_to_multiple, root_mean_square
from voltyard.keys import PULL_KEY, SITE_KEY, SITE_TS_KEY
from voltyard.operators.energy import POWER
from voltyard.operators.environment import IRRADIANCE
from voltyard.operators.pulls import deduplicate_pull_rows
from voltyard.sources.feeds import WEATHER_MEASURES
from voltyard.sources.schema import require_columns

PLAUSIBLE_TEMPERATURE_C = (-40.0, 50.0)

# Clear-sky output of a site's solar array, in kW per W/m^2 of global radiation.
SOLAR_KW_PER_W_M2 = 0.1


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)


def fill_gaps(
    hourly_df: DataFrame,
    keys: Sequence[str] = PULL_KEY,
    order: str = "ts",
    measures: Sequence[str] = WEATHER_MEASURES,
) -> DataFrame:
    """Fill nulls in each measure within each pull. Expects one row per hour.

    Interior gaps are linearly interpolated by row position, not by elapsed time. Leading and trailing gaps take the
    nearest non-null value, and an all-null measure stays null. Adds a ``<measure>_missing`` flag for values that were
    originally null, and ``filled_values``, the number of measures filled in the row.
    """
    pull_window = Window.partitionBy(*keys).orderBy(order)

    def get_non_null_neighbors(expression: str) -> list[Column]:
        return [
            expr(f"{func}({expression}) IGNORE NULLS").over(pull_window)
            for func in ("lag", "lead")
        ]

    def interpolate(measure: str) -> Column:
        prev_value, next_value = get_non_null_neighbors(f"`{measure}`")
        prev_pos, next_pos = get_non_null_neighbors(
            f"if(`{measure}` IS NULL, NULL, _place)"
        )
        interpolated = prev_value + (next_value - prev_value) / (
            next_pos - prev_pos
        ) * (col("_place") - prev_pos)
        return coalesce(measure, interpolated, prev_value, next_value)

    was_filled = [
        col(f"{measure}_missing") & col(measure).isNotNull() for measure in measures
    ]
    return (
        hourly_df.withColumn("_place", row_number().over(pull_window))
        .withColumns(
            {f"{measure}_missing": col(measure).isNull() for measure in measures}
        )
        .withColumns({measure: interpolate(measure) for measure in measures})
        .withColumn("filled_values", _count_true(was_filled))
        .drop("_place")
    )


def out_of_range(temperature: Column) -> Column:
    """Return whether a forecast temperature is outside the plausible range. Such rows are flagged, never dropped."""
    return coalesce(~temperature.between(*PLAUSIBLE_TEMPERATURE_C), lit(False))


def build_quality_report(
    filled_df: DataFrame, keys: Sequence[str] = PULL_KEY
) -> DataFrame:
    """Count missing values, unfillable measures and out-of-range temperatures per pull in :func:`fill_gaps` output."""
    aliases = (
        "missing_temperature",
        "missing_cloudcover",
        "missing_direct",
        "missing_diffuse",
    )
    missing_counts = [count_if(f"{measure}_missing") for measure in WEATHER_MEASURES]
    out_of_range_count = count_if(out_of_range(col("temperature_2m")))
    return filled_df.groupBy(*keys).agg(
        F.count("*").alias("forecast_hours"),
        *(count.alias(name) for name, count in zip(aliases, missing_counts)),
        (sum(missing_counts) > 0).alias("has_missing"),
        _count_true([F.count(measure) == 0 for measure in WEATHER_MEASURES]).alias(
            "unfillable_measures"
        ),
        out_of_range_count.alias("out_of_range_hours"),
        (out_of_range_count > 0).alias("temperature_warning"),
    )


def estimate_solar(
    hourly_df: DataFrame, kw_per_w_m2: float = SOLAR_KW_PER_W_M2
) -> DataFrame:
    """Add ``global_radiation`` and the ``estimated_power_kw`` that it yields through the clouds, unclamped."""
    radiation = col("direct_radiation_w_m2") + col("diffuse_radiation_w_m2")
    power = radiation * kw_per_w_m2 * (1 - col("cloudcover_percent") / 100)
    return hourly_df.withColumns(
        {"global_radiation": radiation, "estimated_power_kw": power}
    )


def compute_weather_peaks(
    estimates_df: DataFrame, keys: Sequence[str] = PULL_KEY
) -> DataFrame:
    """Compute the maximum temperature, radiation and solar power per forecast. They may occur in different hours."""
    peak_columns = {
        "max_temp": "temperature_2m",
        "max_solar": "global_radiation",
        "max_power_kw": "estimated_power_kw",
    }
    require_columns(estimates_df, peak_columns.values(), "the processed weather")
    return estimates_df.groupBy(*keys).agg(
        *(F.max(column).alias(name) for name, column in peak_columns.items())
    )


def outlook(estimates_df: DataFrame, keys: Sequence[str] = PULL_KEY) -> DataFrame:
    """Return the peak values for the weather panel, as numbers and formatted strings."""
    return compute_weather_peaks(estimates_df, keys).withColumns(
        {
            "temp_text": format_with_unit("max_temp", 1, "°C"),
            "solar_text": format_with_unit("max_solar", 0, "W/m²"),
            "power_text": format_with_unit("max_power_kw", 1, "kW"),
        }
    )


def pv_yield_history(estimates_df: DataFrame) -> DataFrame:
    """Compute the estimated solar energy per pull and day, along with the previous pull's estimate for that day."""
    site_day_window = Window.partitionBy(*SITE_KEY, "forecast_date").orderBy(
        "pulled_at"
    )
    return (
        estimates_df.groupBy(*PULL_KEY, to_date("ts").alias("forecast_date"))
        .agg(
            F.count("estimated_power_kw").alias("estimated_hours"),
            F.sum("estimated_power_kw").alias("energy_kwh"),
            F.max("estimated_power_kw").alias("peak_power_kw"),
        )
        .withColumn("previous_energy_kwh", lag("energy_kwh").over(site_day_window))
    )


def to_versioned_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Convert forecasts to the :func:`fold_forecasts` input schema, versioning each non-null value by its pull time."""
    version_cols = {
        f"{name}_pulled_at": when(col(name).isNotNull(), col("pulled_at"))
        for name in WEATHER_MEASURES
    }
    versioned_df = forecasts_df.withColumns(
        {**version_cols, "pulls": array("pulled_at"), "forecast_date": to_date("ts")}
    )
    return versioned_df.drop("pulled_at")


def fold_forecasts(versions: DataFrame) -> DataFrame:
    """Merge forecast versions, keeping the latest non-null value of each measure per site and hour.

    The output has the same schema as the input, and the merge is commutative, associative and idempotent, so pulls
    can be merged in any order or batching and safely replayed.
    """
    return versions.groupBy(*SITE_TS_KEY, "forecast_date").agg(
        *(max_by(name, f"{name}_pulled_at").alias(name) for name in WEATHER_MEASURES),
        *(
            F.max(f"{name}_pulled_at").alias(f"{name}_pulled_at")
            for name in WEATHER_MEASURES
        ),
        sort_array(array_distinct(flatten(collect_set("pulls")))).alias("pulls"),
    )


def best_forecast(merged_df: DataFrame) -> DataFrame:
    """Select the merged measures with each hour's pull count and first and last pull times, dropping merge metadata."""
    return merged_df.select(
        *SITE_TS_KEY,
        *WEATHER_MEASURES,
        size("pulls").cast("long").alias("versions"),
        array_min("pulls").alias("first_pulled_at"),
        array_max("pulls").alias("last_pulled_at"),
    )


def join_forecasts_with_actuals(
    forecasts_df: DataFrame, environment_df: DataFrame
) -> DataFrame:
    """Join forecast radiation (``forecast_w_m2``) to measured radiation (``measured_w_m2``) and add ``lead_hours``.

    Only forecasts pulled before their target hour are included.
    """
    future_df = estimate_solar(forecasts_df).filter(
        "ts > pulled_at AND global_radiation IS NOT NULL"
    )
    actuals_df = environment_df.select(
        *SITE_TS_KEY, col(IRRADIANCE).alias("measured_w_m2")
    )
    return (
        deduplicate_pull_rows(future_df)
        .select(
            *PULL_KEY,
            "ts",
            "cloudcover_percent",
            col("global_radiation").alias("forecast_w_m2"),
        )
        .join(actuals_df.filter("measured_w_m2 IS NOT NULL"), list(SITE_TS_KEY))
        .withColumn("lead_hours", seconds_between(col("pulled_at"), col("ts")) / 3600)
    )


def forecast_accuracy(
    forecasts_df: DataFrame, environment_df: DataFrame, bucket_hours: int = 6
) -> DataFrame:
    """Compute radiation forecast bias, MAE and RMSE per site and lead time bucket. Positive bias is an overestimate."""
    error = col("forecast_w_m2") - col("measured_w_m2")
    return (
        join_forecasts_with_actuals(forecasts_df, environment_df)
        .groupBy(
            *SITE_KEY,
            floor_to_multiple(col("lead_hours"), bucket_hours)
            .cast("int")
            .alias("lead_from_h"),
        )
        .agg(
            F.count("*").alias("pairs"),
            avg(error).alias("bias_w_m2"),
            avg(F.abs(error)).alias("mae_w_m2"),
            root_mean_square(error).alias("rmse_w_m2"),
        )
    )


def site_power_balance(inverter_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Compute battery power, solar power from the latest complete forecast, and net export per site and hour."""
    battery_df = (
        inverter_df.filter(col(POWER).isNotNull())
        .withColumn("hour_start", floor_timestamp("ts", 60))
        .groupBy(*SITE_KEY, "hour_start")
        .agg((1000 * avg(POWER)).alias("battery_kw"))
    )
    solar_df = (
        estimate_solar(forecasts_df)
        .filter("estimated_power_kw IS NOT NULL")
        .groupBy(*SITE_KEY, col("ts").alias("hour_start"))
        .agg(max_by("estimated_power_kw", "pulled_at").alias("pv_kw"))
    )
    balance_df = battery_df.join(solar_df, [*SITE_KEY, "hour_start"], "left")
    return balance_df.withColumn("net_export_kw", col("pv_kw") + col("battery_kw"))
