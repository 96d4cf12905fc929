"""Attribution of site efficiency and capacity losses to weather, season, cycling and calendar age.

Within a single site, cumulative heat, cycles and age are collinear and cannot be separated. Across the fleet they
grow at different rates. A fleet-wide fixed-effects regression on daily data, centred per site, therefore estimates
each factor's coefficient, and each site's loss is then decomposed by the change in its own factors.

Daily data comes from two sources. Telemetry covers recent weeks in detail. The daily logs are coarser but span
years, which is necessary to separate seasonality from age.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    max_by,
    percentile_approx,
    regr_slope,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from voltyard.functions.clock import seasonal_terms
from voltyard.functions.numeric import strictly_between
from voltyard.functions.physics import EFFICIENCY_LIMITS_PERCENT, TEMPERATURE_LIMITS_C
from voltyard.keys import SITE_KEY, SITE_DAY_KEY, SITE_TS_KEY
from voltyard.operators.electrical import capacity_fade
from voltyard.operators.energy import POWER
from voltyard.operators.statistics import fit_least_squares
from voltyard.operators.upkeep import log_days, compute_monthly_unit_health
from voltyard.operators.weather import PLAUSIBLE_TEMPERATURE_C
from voltyard.session import checkpoint
from voltyard.sources.feeds import MAIN_SENSOR

# Daily regression factors for each cause. Some are same-day effects, others are cumulative.
FACTORS_BY_CAUSE = {
    "weather": ("ambient_c", "outdoor_c", "heat_so_far"),
    "season": ("season_sine", "season_cosine"),
    "cycling": ("squared_power", "cycles_so_far"),
    "age": ("age_days",),
}
FACTORS = tuple(factor for factors in FACTORS_BY_CAUSE.values() for factor in factors)

# Container air temperatures above this threshold degrade the cells.
_HEAT_THRESHOLD_C = 25.0
# Maximum R-squared of age on the seasonal terms at which the two are separable (a variance inflation factor of 10).
MAX_SEASON_OVERLAP = 0.9


def site_days(
    steps: DataFrame, inverter: DataFrame, environment: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return one row per site and day with the ``efficiency`` and ``capacity`` losses, in percent, and the factors."""
    efficiency, ambient_temp, outdoor_temp = map(
        col, ("inverter_efficiency_percent", MAIN_SENSOR, "temperature_2m")
    )
    efficiency_df = inverter.groupBy(*SITE_DAY_KEY).agg(
        avg(
            when(efficiency.between(*EFFICIENCY_LIMITS_PERCENT), 100 - efficiency)
        ).alias("efficiency"),
        avg(col(POWER) ** 2).alias("squared_power"),
    )
    capacity_df = (
        capacity_fade(steps)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            (100 - percentile_approx("soh_percent", 0.5)).alias("capacity"),
            (avg("soc_drop") / 100).alias("cycles"),
        )
    )
    ambient_df = (
        environment.filter(strictly_between(ambient_temp, *TEMPERATURE_LIMITS_C))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            avg(ambient_temp).alias("ambient_c"),
            avg(_excess_heat(ambient_temp)).alias("heat"),
        )
    )
    outdoor_df = (
        forecasts.filter(strictly_between(outdoor_temp, *PLAUSIBLE_TEMPERATURE_C))
        .groupBy(*SITE_TS_KEY)
        .agg(max_by(outdoor_temp, "pulled_at").alias("outdoor_c"))
        .groupBy(*SITE_KEY, to_date("ts").alias("op_date"))
        .agg(avg("outdoor_c").alias("outdoor_c"))
    )
    return _with_factors(efficiency_df, capacity_df, ambient_df, outdoor_df)


def site_days_from_logs(
    site_log: DataFrame, module_log: DataFrame, installations: DataFrame
) -> DataFrame:
    """Build the same table as :func:`site_days` from the daily logs, using round-trip efficiency.

    Each day's deviation from the site's efficiency is weighted by energy charged, so near-idle days cannot skew it.
    Capacity loss is the cumulative sum of the units' mean monthly fade, so replacing degraded units does not reset it.
    """
    charged = col("charged_mwh")
    discharged = col("discharged_mwh")
    site_window = Window.partitionBy(*SITE_KEY)
    daily_df = checkpoint(log_days(site_log, SITE_KEY))
    mean_charge = avg(charged).over(site_window)
    site_rte = F.sum(discharged).over(site_window) / F.sum(charged).over(site_window)
    efficiency_df = daily_df.filter((charged > 0) & (discharged > 0)).select(
        *SITE_DAY_KEY,
        (100 * (1 - site_rte - (discharged - site_rte * charged) / mean_charge)).alias(
            "efficiency"
        ),
        ((charged / mean_charge) ** 2).alias("squared_power"),
    )

    fade = (
        compute_monthly_unit_health(module_log, installations)
        .filter("soh_percent IS NOT NULL")
        .groupBy(*SITE_KEY, "month_start")
    )
    fade = fade.agg(zeroifnull(avg("drop_points")).alias("capacity"))
    fade = fade.withColumn(
        "capacity", F.sum("capacity").over(site_window.orderBy("month_start"))
    )
    module_temp = col("mean_temperature_c")
    rated_capacities = installations.filter("rated_capacity_ah > 0").select(
        "unit_id", "rated_capacity_ah"
    )
    units_by_site_day = (
        log_days(module_log, ["unit_id"])
        .join(rated_capacities, "unit_id", "left")
        .groupBy(*SITE_DAY_KEY)
    )
    capacity_df = units_by_site_day.agg(
        avg(col("discharged_ah") / col("rated_capacity_ah")).alias("cycles"),
        avg(module_temp).alias("ambient_c"),
        avg(when(module_temp.isNotNull(), _excess_heat(module_temp))).alias("heat"),
    )
    capacity_df = capacity_df.withColumn("month_start", trunc("op_date", "month")).join(
        fade, [*SITE_KEY, "month_start"], "left"
    )
    outdoor_df = daily_df.select(
        *SITE_DAY_KEY, col("outdoor_temperature_c").alias("outdoor_c")
    )
    return _with_factors(efficiency_df, capacity_df, outdoor_df)


def _excess_heat(temperature: Column) -> Column:
    return greatest(temperature - _HEAT_THRESHOLD_C, lit(0.0))


def _with_factors(
    efficiency_df: DataFrame, capacity_df: DataFrame, *temperature_dfs: DataFrame
) -> DataFrame:
    """Derive the factors for days with either loss, imputing missing inputs with the site mean (0 if there is none)."""
    daily_df = efficiency_df.join(capacity_df, list(SITE_DAY_KEY), "full")
    for temperature_df in temperature_dfs:
        daily_df = daily_df.join(temperature_df, list(SITE_DAY_KEY), "left")
    site_window = Window.partitionBy(*SITE_KEY)
    cumulative_window = site_window.orderBy("op_date")
    imputed_cols = ("ambient_c", "outdoor_c", "heat", "squared_power", "cycles")
    age_days = datediff("op_date", F.min("op_date").over(site_window))
    return daily_df.withColumns(
        {
            name: coalesce(name, avg(name).over(site_window), lit(0.0))
            for name in imputed_cols
        }
    ).select(
        *SITE_DAY_KEY,
        "efficiency",
        "capacity",
        "ambient_c",
        "outdoor_c",
        "squared_power",
        F.sum("heat").over(cumulative_window).alias("heat_so_far"),
        F.sum("cycles").over(cumulative_window).alias("cycles_so_far"),
        *(term.alias(name) for name, term in seasonal_terms().items()),
        age_days.cast("double").alias("age_days"),
    )


def attribute_losses(daily_df: DataFrame) -> DataFrame:
    """Decompose each site's historical ``efficiency`` and ``capacity`` loss by cause, in percentage points.

    ``loss_points`` is the change in the loss's linear trend from the first day to the last. It equals the sum of the
    four causes' points and ``unexplained_points``; negative values are gains. ``weather_share`` is the fraction of the
    total absolute contributions that is due to weather and season.

    Over a small part of the year, season and age are collinear; ``season_age_overlap`` is the R-squared between them.
    If it is too high, only their sum, ``calendar_points``, is identifiable. The two causes and ``weather_share`` are
    then null, and the share is bounded by ``min_weather_share`` and ``max_weather_share``, which attribute that sum
    entirely to age and to season respectively.
    """
    series_window = Window.partitionBy(*SITE_KEY, "metric")

    def demean(name: str) -> Column:
        has_variance = F.min(name).over(series_window) < F.max(name).over(series_window)
        return when(has_variance, col(name) - avg(name).over(series_window)).otherwise(
            0.0
        )

    panel_df = checkpoint(
        daily_df.unpivot(
            [*SITE_DAY_KEY, *FACTORS], ["efficiency", "capacity"], "metric", "loss"
        )
        .filter(col("loss").isNotNull())
        .withColumns({name: demean(name) for name in ("loss", *FACTORS)})
    )
    features = {f"per_{name}": col(name) for name in FACTORS}
    coefficients = fit_least_squares(
        panel_df, ["metric"], col("loss"), features, ridge=1.0
    )
    collinearity = fit_least_squares(
        panel_df,
        ["metric"],
        col("age_days"),
        {name: col(name) for name in FACTORS_BY_CAUSE["season"]},
    )
    collinearity = collinearity.select(
        "metric", coalesce("r_squared", lit(1.0)).alias("season_age_overlap")
    )

    span_days = F.max("age_days") - F.min("age_days")
    trend_changes = panel_df.groupBy(*SITE_KEY, "metric").agg(
        F.min("op_date").alias("first_date"),
        F.max("op_date").alias("last_date"),
        count("*").alias("days"),
        *(
            (span_days * regr_slope(name, "age_days")).alias(name)
            for name in ("loss", *FACTORS)
        ),
    )
    contributions = {
        f"{cause}_points": sum(col(name) * col(f"per_{name}") for name in factor_names)
        for cause, factor_names in FACTORS_BY_CAUSE.items()
    }
    contributions["unexplained_points"] = col("loss") - sum(contributions.values())
    contributions["calendar_points"] = (
        contributions["season_points"] + contributions["age_points"]
    )
    for name in ("season_points", "age_points"):
        contributions[name] = when(
            col("season_age_overlap") <= MAX_SEASON_OVERLAP, contributions[name]
        )

    def compute_weather_share(season_points: Column, age_points: Column) -> Column:
        weather_and_season = F.abs("weather_points") + F.abs(season_points)
        return try_divide(
            weather_and_season,
            weather_and_season
            + F.abs(age_points)
            + F.abs("cycling_points")
            + F.abs("unexplained_points"),
        )

    weather_share = compute_weather_share(col("season_points"), col("age_points"))
    calendar_points = col("calendar_points")
    zero = lit(0.0)
    return (
        trend_changes.join(
            broadcast(coefficients.join(collinearity, "metric")), "metric"
        )  # Safe to broadcast: one row per metric.
        .withColumns(contributions)
        .select(
            *SITE_KEY,
            "metric",
            "first_date",
            "last_date",
            "days",
            col("loss").alias("loss_points"),
            *contributions,
            weather_share.alias("weather_share"),
            coalesce(weather_share, compute_weather_share(zero, calendar_points)).alias(
                "min_weather_share"
            ),
            coalesce(weather_share, compute_weather_share(calendar_points, zero)).alias(
                "max_weather_share"
            ),
            "season_age_overlap",
            col("r_squared").alias("fleet_r_squared"),
        )
    )
