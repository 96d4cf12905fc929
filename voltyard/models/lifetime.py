"""Estimate each module's remaining useful life.

A module's capacity trend is noisy while its history is short, so a fleet-wide regression also predicts its fade rate
from resistance growth, cycling, temperature and inspection history. The two are combined by inverse-variance weighting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    percentile_approx,
    regr_slope,
    regr_sxx,
    regr_syy,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from voltyard.functions.clock import safe_date_add
from voltyard.functions.numeric import clamp, strictly_between
from voltyard.functions.physics import TEMPERATURE_LIMITS_C
from voltyard.keys import MODULE_KEY, MODULE_DAY_KEY
from voltyard.operators.assets import with_asset_ids
from voltyard.operators.electrical import (
    CURRENT,
    END_OF_LIFE_PERCENT,
    daily_capacity_aggs,
    daily_resistance_agg,
)
from voltyard.operators.statistics import fit_least_squares
from voltyard.operators.thermal import TEMPERATURE
from voltyard.session import checkpoint

STRESS_FACTORS = (
    "resistance_growth_percent_per_day",
    "cycles_per_day",
    "mean_temp_c",
    "faulty_share",
)

# Initial and recent capacity are each averaged over this many measured days.
_CAPACITY_WINDOW_DAYS = 3


def _aggregate_module_days(steps: DataFrame) -> DataFrame:
    """Aggregate daily metrics per module, flagging the first and last few days that have a capacity measurement."""
    temperature = col(TEMPERATURE)
    has_capacity = col("capacity_ah").isNotNull()

    def is_in_capacity_window(order: Column) -> Column:
        return has_capacity & (
            count("capacity_ah").over(Window.partitionBy(*MODULE_KEY).orderBy(order))
            <= _CAPACITY_WINDOW_DAYS
        )

    daily_df = steps.groupBy(*MODULE_DAY_KEY).agg(
        *daily_capacity_aggs(),
        daily_resistance_agg().alias("ohm"),
        (24 * avg(F.abs(CURRENT))).alias("moved_ah"),
        avg(
            when(strictly_between(temperature, *TEMPERATURE_LIMITS_C), temperature)
        ).alias("temp_c"),
    )
    return daily_df.withColumns(
        {
            "initial": is_in_capacity_window(asc("op_date")),
            "recent": is_in_capacity_window(desc("op_date")),
        }
    )


def build_module_histories(steps: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return one row per module with its :data:`STRESS_FACTORS`, observed capacity fade rate and that rate's variance.

    ``retained_percent`` is recent capacity relative to initial capacity. ``uncovered_days`` is the part of its measured
    life before the initial window's midpoint or after the recent window's. Metrics without measurements are null.
    """
    capacity = col("capacity_ah")
    day = unix_date("op_date")

    def avg_where(value: Column, flag_column: str) -> Column:
        return avg(when(col(flag_column), value))

    measured_days = count(capacity)
    slope = regr_slope(capacity, day)
    percent_per_ah = 100 / avg_where(capacity, "initial")
    sse_over_sxx = F.abs(
        try_divide(regr_syy(capacity, day), regr_sxx(capacity, day)) - slope**2
    )
    measured_day = when(capacity.isNotNull(), day)
    life_days = F.max(day) - F.min(measured_day)
    histories_df = (
        _aggregate_module_days(steps)
        .groupBy(*MODULE_KEY)
        .agg(
            F.max("op_date").alias("as_of"),
            measured_days.alias("measured_days"),
            (avg_where(capacity, "recent") * percent_per_ah).alias("retained_percent"),
            (life_days - (avg_where(day, "recent") - avg_where(day, "initial"))).alias(
                "uncovered_days"
            ),
            when(measured_days > 2, -slope * percent_per_ah).alias("own_fade"),
            when(
                measured_days > 2,
                try_divide(sse_over_sxx, measured_days - 2) * percent_per_ah**2,
            ).alias("own_variance"),
            (100 * try_divide(regr_slope("ohm", day), avg("ohm"))).alias(
                "resistance_growth_percent_per_day"
            ),
            # Normalize cycles by the first measured capacity; a later one would leak the fade target into this feature.
            (avg("moved_ah") / (2 * min_by(capacity, measured_day))).alias(
                "cycles_per_day"
            ),
            avg("temp_c").alias("mean_temp_c"),
        )
    )
    labelled_df = with_asset_ids(inspections).filter(col("faulty").isin(0, 1))
    return histories_df.join(
        labelled_df.groupBy(*MODULE_KEY).agg(avg("faulty").alias("faulty_share")),
        list(MODULE_KEY),
        "left",
    )


def _with_fade_rate(histories: DataFrame) -> DataFrame:
    """Add ``fade``, in percent of the initial capacity per day, and its standard error ``fade_error``."""
    train_df = histories.filter(col("own_fade").isNotNull())
    fleet_stats = train_df.agg(
        percentile_approx("own_fade", [0.25, 0.75]).alias("quartiles"),
        *(
            percentile_approx(name, 0.5).alias(name)
            for name in (*STRESS_FACTORS, "own_variance")
        ),
    ).first()
    if fleet_stats["quartiles"] is None:
        return histories.withColumns(
            dict.fromkeys(("fade", "fade_error"), lit(None).cast("double"))
        )

    # A sudden capacity loss looks like very fast fade. Clip to the IQR fences so outliers do not dominate the fit.
    q1, q3 = fleet_stats["quartiles"]
    clipped_fade = clamp(col("own_fade"), q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    features = {
        name: coalesce(name, lit(fleet_stats[name] or 0.0)) for name in STRESS_FACTORS
    }
    fit = fit_least_squares(
        train_df, [], clipped_fade, features, ridge=len(STRESS_FACTORS)
    ).first()

    fleet_fade = fit["intercept"] + sum(
        fit[name] * feature for name, feature in features.items()
    )
    # The fleet model's unexplained variance is its MSE minus the measurement noise in the training rates.
    fleet_variance = max(
        fit["rmse"] ** 2 - fleet_stats["own_variance"], fit["rmse"] ** 2 / 10
    )
    module_weight = coalesce(
        try_divide(lit(fleet_variance), fleet_variance + col("own_variance")), lit(0.0)
    )
    return histories.withColumns(
        {
            "fade": fleet_fade
            + module_weight * (coalesce("own_fade", fleet_fade) - fleet_fade),
            "fade_error": sqrt(fleet_variance * (1 - module_weight)),
        }
    )


def estimate_remaining_life(
    steps: DataFrame,
    inspections: DataFrame,
    end_of_life_percent: float = END_OF_LIFE_PERCENT,
) -> DataFrame:
    """Estimate each module's state of health at its last reading and when it will fall to ``end_of_life_percent``.

    ``earliest_date`` assumes a fade rate two standard errors higher. ``outlook`` is ``replace`` at end of life,
    ``fading`` for a positive fade rate, ``stable`` for zero or less, and ``unknown`` if there is too little data.
    ``remaining_days`` is set however slow the fade, but dates outside the supported range are null.
    """
    fade = col("fade")
    soh = col("soh_percent")
    remaining_days = col("remaining_days")

    def days_to_end_of_life(rate: Column) -> Column:
        return ceil(
            when(soh <= end_of_life_percent, 0.0).when(
                rate > 0, (soh - end_of_life_percent) / rate
            )
        )

    outlook = (
        when(remaining_days == 0, "replace")
        .when(remaining_days > 0, "fading")
        .when(soh.isNotNull() & fade.isNotNull(), "stable")
        .otherwise("unknown")
    )
    return (
        _with_fade_rate(checkpoint(build_module_histories(steps, inspections)))
        .withColumn(
            "soh_percent",
            col("retained_percent") - coalesce(fade, lit(0.0)) * col("uncovered_days"),
        )
        .withColumn("remaining_days", days_to_end_of_life(fade))
        .select(
            *MODULE_KEY,
            "as_of",
            "measured_days",
            *STRESS_FACTORS,
            soh,
            fade.alias("fade_percent_per_day"),
            remaining_days,
            safe_date_add("as_of", remaining_days).alias("end_of_life_date"),
            safe_date_add(
                "as_of", days_to_end_of_life(fade + 2 * col("fade_error"))
            ).alias("earliest_date"),
            outlook.alias("outlook"),
        )
    )
