"""Long-term ageing models, based on the site controllers' daily logs that predate the telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    expr,
    floor,
    greatest,
    hypot,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from voltyard.functions.clock import DAYS_PER_YEAR, safe_date_add, seasonal_terms
from voltyard.keys import MODULE_KEY, SITE_KEY
from voltyard.models.attribution import MAX_SEASON_OVERLAP
from voltyard.operators.electrical import END_OF_LIFE_PERCENT
from voltyard.operators.health import with_service_period
from voltyard.operators.robust_fit import with_clipped_target
from voltyard.operators.statistics import fit_least_squares
from voltyard.operators.upkeep import WARM_THRESHOLD_C, log_days
from voltyard.session import checkpoint

# Below this outdoor temperature a site uses energy to heat its cells.
COLD_THRESHOLD_C = 10.0


def forecast_replacements(
    monthly_health: DataFrame,
    installations: DataFrame,
    end_percent: float = END_OF_LIFE_PERCENT,
    recent_months: int = 6,
) -> DataFrame:
    """Forecast when each in-service unit's state of health will reach ``end_percent`` at its recent fade rate.

    Fade accelerates with age, so the rate uses only the last ``recent_months`` drops in ``monthly_health``. It is
    their interquartile mean, so that a sudden loss is not mistaken for a trend. ``outlook`` is ``replace`` at end of
    life, ``fading`` if the rate is positive, ``stable`` if it is not, and ``unknown`` until two consecutive months have
    been measured. ``as_of`` is the middle of the last measured month, if any.
    """
    drops = collect_list(
        when(col("drop_points").isNotNull(), struct("month_start", "drop_points"))
    )
    recent_drops = sort_array(
        F.slice(sort_array(drops, asc=False), 1, recent_months)["drop_points"]
    )
    latest_health = (
        monthly_health.filter(col("soh_percent").isNotNull())
        .groupBy("unit_id")
        .agg(
            date_add(F.max("month_start"), 14).alias("as_of"),
            *(
                max_by(name, "month_start").alias(name)
                for name in ("soh_percent", "full_cycles", "warm_days")
            ),
            recent_drops.alias("drops"),
        )
    )
    in_service = (
        with_service_period(installations)
        .filter("until IS NULL")
        .select("unit_id", *MODULE_KEY, "installed_at")
    )
    units = in_service.join(latest_health, "unit_id", "left")
    trim_count = floor(size("drops") / 4).cast("int")
    trimmed_drops = F.slice("drops", trim_count + 1, size("drops") - 2 * trim_count)
    annual_fade = 12 * try_divide(
        aggregate(trimmed_drops, lit(0.0), lambda acc, x: acc + x), size(trimmed_drops)
    )
    fade_rate = col("fade_points_per_year")
    margin = col("soh_percent") - end_percent
    remaining_days = ceil(
        when(margin <= 0, 0.0).when(fade_rate > 0, DAYS_PER_YEAR * margin / fade_rate)
    )
    outlook = (
        when(margin <= 0, "replace")
        .when(fade_rate > 0, "fading")
        .when(fade_rate <= 0, "stable")
        .otherwise("unknown")
    )
    forecast_cols = {
        "remaining_days": remaining_days,
        "end_of_life_date": safe_date_add("as_of", remaining_days),
        "outlook": outlook,
    }
    return (
        units.withColumn("fade_points_per_year", annual_fade)
        .drop("drops")
        .withColumns(forecast_cols)
    )


def estimate_efficiency_losses(
    site_log: DataFrame, delta_points: float = 5.0
) -> DataFrame:
    """Estimate each site's round-trip efficiency loss due to cold, heat, season and age, in percentage points.

    The four effects are fitted jointly, so a hot summer is not mistaken for degradation. ``weather_points`` is the
    average daily loss due to cold and heat, ``season_points`` the remaining peak-to-trough seasonal variation, and
    ``age_points_per_year`` the permanent loss. The last two are null if the log is too short to separate them.

    Returns one row per site in the log. ``days`` counts all days with both a charge and a discharge, regardless of
    efficiency; the fit also requires a temperature. Huber regression caps each day's influence at that of a residual of
    ``delta_points``, which limits outliers such as days spent mostly charging or discharging.
    ``unexplained_points`` is the average daily loss not explained by the fit, for example due to a fault.
    """
    rte = 100 * try_divide("discharged_mwh", "charged_mwh")
    outdoor_temp = col("outdoor_temperature_c")
    terms = {
        "cold": greatest(COLD_THRESHOLD_C - outdoor_temp, lit(0.0)),
        "heat": greatest(outdoor_temp - WARM_THRESHOLD_C, lit(0.0)),
        **seasonal_terms(),
        "years": unix_date("op_date") / DAYS_PER_YEAR,
    }
    has_cycled = (col("charged_mwh") > 0) & (col("discharged_mwh") > 0)
    columns = when(has_cycled, rte).alias("rte"), *(
        term.alias(name) for name, term in terms.items()
    )
    daily_df = checkpoint(
        log_days(site_log, SITE_KEY).select(*SITE_KEY, outdoor_temp, *columns)
    )
    site_stats = daily_df.groupBy(*SITE_KEY).agg(
        count("rte").alias("days"), avg("rte").alias("mean_rte_percent")
    )
    clipped_df = checkpoint(
        with_clipped_target(
            daily_df.dropna(), SITE_KEY, "rte", list(terms), delta_points
        )
    )
    mean_aggs = {
        f"mean_{name}": avg(name) for name in ("rte", "pulled_in", "cold", "heat")
    }
    features = {f"per_{name}": col(name) for name in terms}
    fits = fit_least_squares(
        clipped_df, SITE_KEY, 100 - col("pulled_in"), features, mean_aggs, ridge=1.0
    )
    collinearity = fit_least_squares(
        clipped_df,
        SITE_KEY,
        col("years"),
        {name: col(name) for name in seasonal_terms()},
    )
    is_separable = col("overlap") <= MAX_SEASON_OVERLAP
    fits = fits.join(
        collinearity.select(*SITE_KEY, col("r_squared").alias("overlap")),
        list(SITE_KEY),
    )
    return site_stats.join(fits, list(SITE_KEY), "left").select(
        *site_stats.columns,
        when(col("mean_cold") > 0, col("per_cold")).alias("points_per_cold_degree"),
        when(col("mean_heat") > 0, col("per_heat")).alias("points_per_hot_degree"),
        expr("per_cold * mean_cold + per_heat * mean_heat").alias("weather_points"),
        when(is_separable, 2 * hypot("per_season_sine", "per_season_cosine")).alias(
            "season_points"
        ),
        when(is_separable, col("per_years")).alias("age_points_per_year"),
        expr("mean_pulled_in - mean_rte").alias("unexplained_points"),
        "r_squared",
    )
