"""Bias-correct the irradiance forecast using site measurements.

A fleet-wide regression learns the provider's bias and how much to blend in the clear-sky curve under cloud cover and
at long lead times. A per-site gain then corrects for shade or a tilted sensor, gaining weight as site history grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    to_date,
    try_divide,
)

from voltyard.functions.clock import decimal_hour
from voltyard.functions.numeric import clamp
from voltyard.functions.physics import ClearSkyModel
from voltyard.keys import PULL_KEY, SITE_KEY
from voltyard.operators.statistics import fit_least_squares
from voltyard.session import checkpoint

# Sample count at which a site's gain is shrunk by half.
_SHRINKAGE_SAMPLES = 500


def _build_features() -> dict[str, Column]:
    forecast = col("forecast_w_m2")
    clear_sky_gap = ClearSkyModel().irradiance(decimal_hour("ts")) - forecast
    cloud_fraction = coalesce(
        clamp(col("cloudcover_percent") / 100, 0.0, 1.0), lit(0.5)
    )
    return {
        "forecast": forecast,
        "shortfall": clear_sky_gap,
        "clouded": forecast * cloud_fraction,
        "distant_shortfall": clear_sky_gap * least(col("lead_hours") / 48, lit(1.0)),
    }


def correct_forecasts(train_df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add ``corrected_w_m2`` to ``forecasts``, fitted on ``train_df``. Without training data, use the raw forecast."""
    forecast = col("forecast_w_m2")
    measured = col("measured_w_m2")
    features = _build_features()
    fit = fit_least_squares(
        train_df, [], measured - forecast, features, ridge=5.0
    ).first()
    if not fit["samples"]:
        return forecasts.withColumn("corrected_w_m2", forecast)

    fleet_prediction = (
        forecast
        + fit["intercept"]
        + sum(fit[name] * feature for name, feature in features.items())
    )
    site_weight = count("*") / (count("*") + _SHRINKAGE_SAMPLES)
    gains_df = train_df.groupBy(*SITE_KEY).agg(
        (
            site_weight
            * try_divide(F.sum(measured - fleet_prediction), F.sum(forecast))
        ).alias("gain")
    )
    corrected = greatest(
        fleet_prediction + coalesce("gain", lit(0.0)) * forecast, lit(0.0)
    )
    return forecasts.join(gains_df, list(SITE_KEY), "left").select(
        *forecasts.columns, corrected.alias("corrected_w_m2")
    )


def backtest_last_day(outcomes: DataFrame) -> DataFrame:
    """Correct the daylight forecasts of the latest measured day, training on all earlier days."""
    daylight_df = checkpoint(outcomes.filter(col("forecast_w_m2") > 0))
    day = to_date("ts")
    last_day = lit(daylight_df.agg(F.max(day)).first()[0]).cast("date")
    corrected_df = correct_forecasts(
        daylight_df.filter(day < last_day), daylight_df.filter(day == last_day)
    )
    return corrected_df.select(
        *PULL_KEY, "ts", "forecast_w_m2", "measured_w_m2", "corrected_w_m2"
    )
