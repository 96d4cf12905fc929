"""Identify the fleet's operating patterns by clustering daily power profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    transform,
    zip_with,
)

from voltyard.keys import SITE_DAY_KEY
from voltyard.operators.energy import POWER
from voltyard.session import checkpoint, run_concurrently

_HOURS = range(24)
_IDLE_THRESHOLD_MW = 1e-9
# Each k-means iteration lowers the cost, so no iteration cap is needed: run until centroids move only by rounding error.
_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-9}


def build_daily_profiles(inverter: DataFrame) -> DataFrame:
    """Return 24 hourly mean powers per active site and day, normalized by peak magnitude to factor out site size."""
    hourly_means = array(
        *(
            expr(f"coalesce(avg({POWER}) FILTER (WHERE hour = {hour}), 0)")
            for hour in _HOURS
        )
    )
    return (
        inverter.withColumn("hour", F.hour("ts"))
        .groupBy(*SITE_DAY_KEY)
        .agg(hourly_means.alias("means"))
        .withColumn("peak_mw", greatest(array_max("means"), -array_min("means")))
        .filter(col("peak_mw") > _IDLE_THRESHOLD_MW)
        .select(
            *SITE_DAY_KEY,
            "peak_mw",
            transform("means", lambda mean: mean / col("peak_mw")).alias("profile"),
        )
    )


def cluster_profiles(
    inverter: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each site's day a ``cluster_id`` and its ``distance`` from the centroid, which is large for unusual days.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is kept.
    """
    profiles_df = checkpoint(build_daily_profiles(inverter)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles_df.isEmpty():
        return profiles_df.select(
            *SITE_DAY_KEY,
            "peak_mw",
            lit(0).alias("cluster_id"),
            lit(0.0).alias("distance"),
        )

    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans_params = {
        "k": num_clusters,
        "solver": "row",
        "predictionCol": "cluster_id",
        **_CONVERGENCE_PARAMS,
    }
    estimators = (KMeans(seed=seed, **kmeans_params) for seed in range(num_runs))
    models = run_concurrently(
        inverter.sparkSession,
        *(partial(estimator.fit, profiles_df) for estimator in estimators),
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        profiles_df
    )

    centroid = array(*(expr(f"avg(profile[{hour}])") for hour in _HOURS))
    centroids_df = clustered_df.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    joined_df = clustered_df.join(
        broadcast(centroids_df), "cluster_id"
    )  # Safe to broadcast: one row per cluster.
    return joined_df.select(
        *SITE_DAY_KEY, "peak_mw", "cluster_id", distance.alias("distance")
    )
