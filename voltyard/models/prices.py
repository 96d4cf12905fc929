"""Predict a day's hourly prices before they are published.

A price is modelled as the sum of a fleet-wide hour-of-day effect, a site effect and a site-hour interaction.
All three use exact medians, so they are robust to spikes, negative prices and flat days in the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, median

from voltyard.keys import SITE_KEY, SITE_TS_KEY
from voltyard.operators.joins import broadcast_if_small
from voltyard.operators.market import PRICE
from voltyard.operators.statistics import median_and_deviation
from voltyard.session import checkpoint

# Each entry is (effect name, grouping keys, sample count at which the median is shrunk by half).
_EFFECTS = (
    ("hour_effect", ("hour",), 0),
    ("site_effect", SITE_KEY, 6),
    ("habit_effect", (*SITE_KEY, "hour"), 30),
)


def predict_prices(history: DataFrame, target_hours: DataFrame) -> DataFrame:
    """Add ``predicted_eur_mwh`` to each site and hour in ``target_hours``, fitted on settled prices.

    A site or hour without history falls back to fleet-wide values. The prediction is null only if there is no history.
    """
    residuals_df = history.select(
        *SITE_KEY, hour("ts").alias("hour"), col(PRICE).alias("rest")
    )
    predictions_df = target_hours.withColumns(
        {"hour": hour("ts"), "predicted_eur_mwh": lit(0.0)}
    )
    for name, keys, shrinkage_samples in _EFFECTS:
        shrunk_median = col("median") * (
            col("readings") / (col("readings") + shrinkage_samples)
        )
        effect_df = checkpoint(
            median_and_deviation(residuals_df, keys, "rest").select(
                *keys, shrunk_median.alias(name)
            )
        )
        # Unseen hours default to the median hour effect; unseen sites and site-hour pairs default to zero.
        default_effect = (
            effect_df.agg(median(name)).scalar() if keys == ("hour",) else lit(0.0)
        )
        effect_df = broadcast_if_small(effect_df)
        residuals_df = residuals_df.join(effect_df, list(keys)).withColumn(
            "rest", col("rest") - col(name)
        )
        predictions_df = predictions_df.join(effect_df, list(keys), "left").withColumn(
            "predicted_eur_mwh",
            col("predicted_eur_mwh") + coalesce(name, default_effect),
        )
    return predictions_df.select(*target_hours.columns, "predicted_eur_mwh")


def backtest_last_day(settled_prices: DataFrame) -> DataFrame:
    """Predict the latest priced day from all earlier days, returning both predicted and actual prices."""
    settled_prices = checkpoint(settled_prices)
    last_day = lit(settled_prices.agg(F.max("op_date")).first()[0]).cast("date")
    holdout_df = settled_prices.filter(col("op_date") == last_day).select(
        *SITE_TS_KEY, col(PRICE).alias("actual_eur_mwh")
    )
    return predict_prices(settled_prices.filter(col("op_date") < last_day), holdout_df)
