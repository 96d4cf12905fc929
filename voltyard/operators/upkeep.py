"""Module maintenance: health tracking, warranty candidate detection and repair scheduling for open faults."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lag,
    lead,
    median,
    row_number,
    size,
    struct,
    to_date,
    trunc,
    when,
)

from voltyard.functions.numeric import all_not_null, total
from voltyard.keys import MODULE_KEY, SITE_KEY
from voltyard.operators.joins import summary_to_join
from voltyard.operators.readings import newest

# Days with a mean temperature above this threshold count as warm.
WARM_THRESHOLD_C = 25.0
# Round before comparing with a threshold so that floating-point error cannot flip the result at the boundary.
DECIMALS = 6

_MODULE_NUMBER_KEYS = (*SITE_KEY, "rack_no", "module_no")


def log_days(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a daily log, keeping the highest ``record_id`` per key and ``op_date``."""
    return newest(
        log_df.filter(all_not_null("ts")).withColumn("op_date", to_date("ts")),
        [*keys, "op_date"],
        "record_id",
    )


def with_replaced_at(installations_df: DataFrame) -> DataFrame:
    """Add ``replaced_at``, the next installation time in the same slot, or null if the unit is still installed."""
    install_times_df = installations_df.select(*MODULE_KEY, "installed_at").distinct()
    next_installed_at = lead("installed_at").over(
        Window.partitionBy(*MODULE_KEY).orderBy("installed_at")
    )
    return installations_df.join(
        install_times_df.withColumn("replaced_at", next_installed_at),
        install_times_df.columns,
    )


def aggregate_log_by_month(log_df: DataFrame, min_estimates: int = 5) -> DataFrame:
    """Aggregate log records by unit and calendar month, collecting the reporting ``sites``.

    ``capacity_ah`` is the median of the month's positive capacities, which makes it robust to failed estimates and
    outliers. It is null when there are fewer than ``min_estimates`` positive values.
    """
    valid_capacity = when(col("capacity_ah") > 0, col("capacity_ah"))
    return (
        log_days(log_df, ["unit_id"])
        .groupBy("unit_id", trunc("op_date", "month").alias("month_start"))
        .agg(
            when(count(valid_capacity) >= min_estimates, median(valid_capacity)).alias(
                "capacity_ah"
            ),
            total("discharged_ah").alias("discharged_ah"),
            count_if(col("mean_temperature_c") > WARM_THRESHOLD_C).alias("warm_days"),
            collect_set("site_id").alias("sites"),
        )
    )


def with_state_of_health(
    monthly_df: DataFrame, installations_df: DataFrame
) -> DataFrame:
    """Join :func:`aggregate_log_by_month` output to installations and add ``soh_percent``.

    State of health is capacity as a percentage of rated capacity. Units without a positive rated capacity are dropped.
    """
    rated_capacity = col("rated_capacity_ah")
    joined_df = monthly_df.join(installations_df.filter(rated_capacity > 0), "unit_id")
    return joined_df.withColumn(
        "soh_percent", 100 * col("capacity_ah") / rated_capacity
    )


def compute_monthly_unit_health(
    log_df: DataFrame, installations_df: DataFrame, min_estimates: int = 5
) -> DataFrame:
    """Compute each installed unit's monthly state of health, with cumulative ``full_cycles`` and ``warm_days``.

    ``drop_points`` is the decrease in ``soh_percent`` since the previous calendar month.
    """
    unit_window = Window.partitionBy("unit_id").orderBy("month_start")
    soh = col("soh_percent")
    is_consecutive = lag("month_start").over(unit_window) == add_months(
        "month_start", -1
    )
    return with_state_of_health(
        aggregate_log_by_month(log_df, min_estimates),
        with_replaced_at(installations_df),
    ).select(
        "unit_id",
        *MODULE_KEY,
        "installed_at",
        "month_start",
        soh,
        when(is_consecutive, F.round(lag(soh).over(unit_window) - soh, DECIMALS)).alias(
            "drop_points"
        ),
        (F.sum("discharged_ah").over(unit_window) / col("rated_capacity_ah")).alias(
            "full_cycles"
        ),
        F.sum("warm_days").over(unit_window).alias("warm_days"),
        "replaced_at",
    )


def find_warranty_candidates(
    log_df: DataFrame, installations_df: DataFrame, min_drop_points: float = 3.0
) -> DataFrame:
    """Return each unit's first month with a month-over-month state of health drop of at least ``min_drop_points``."""
    drops_df = compute_monthly_unit_health(log_df, installations_df).filter(
        col("drop_points") >= min_drop_points
    )
    row_num = row_number().over(Window.partitionBy("unit_id").orderBy("month_start"))
    return drops_df.withColumn("place", row_num).filter("place = 1").drop("place")


def find_open_faults(inspections_df: DataFrame) -> DataFrame:
    """Return the modules whose latest conclusive inspection found a fault.

    ``findings`` counts the faulty inspections since the last passing one, and ``open_since`` is the earliest of them.
    """
    sort_key = struct("inspected_at", "inspection_id")
    valid_df = inspections_df.filter(all_not_null(*_MODULE_NUMBER_KEYS))
    last_pass_df = summary_to_join(
        valid_df.filter("faulty = 0"),
        _MODULE_NUMBER_KEYS,
        F.max(sort_key).alias("last_sound"),
    )
    return (
        valid_df.filter("faulty = 1")
        .join(last_pass_df, list(_MODULE_NUMBER_KEYS), "left")
        .filter(col("last_sound").isNull() | (sort_key > col("last_sound")))
        .groupBy(struct(*_MODULE_NUMBER_KEYS).alias("module"))
        .agg(F.min("inspected_at").alias("open_since"), count("*").alias("findings"))
        .select("module.*", "open_since", "findings")
    )


def schedule_repairs(
    faults_df: DataFrame, forecast_df: DataFrame, max_temp_c: float = 30.0
) -> DataFrame:
    """Schedule each open fault for the first forecast day on which its site stays at or below ``max_temp_c``.

    ``forecast_df`` must hold one gap-filled pull per site. Candidate days are after the pull date and on or after the
    date the fault was found. ``status`` is ``planned``, ``too_hot`` if every candidate day exceeds the limit, or
    ``no_forecast`` if there are no candidate days.
    """
    future_df = forecast_df.withColumn("day", to_date("ts")).filter(
        col("day") > to_date("pulled_at")
    )
    daily_highs_df = (
        future_df.filter(all_not_null("temperature_2m"))
        .groupBy(*SITE_KEY, "day")
        .agg(F.round(F.max("temperature_2m"), DECIMALS).alias("max_temp"))
        .transform(
            summary_to_join,
            SITE_KEY,
            collect_list(struct("day", "max_temp")).alias("days"),
        )
    )
    candidates = F.filter("days", lambda entry: entry["day"] >= to_date("open_since"))
    repair_day = array_min(
        F.filter(candidates, lambda entry: entry["max_temp"] <= max_temp_c)
    )
    status = (
        when(repair_day.isNotNull(), "planned")
        .when(size(candidates) > 0, "too_hot")
        .otherwise("no_forecast")
    )
    return faults_df.join(daily_highs_df, list(SITE_KEY), "left").select(
        *faults_df.columns,
        status.alias("status"),
        repair_day["day"].alias("planned_date"),
        repair_day["max_temp"].alias("max_temp"),
    )
