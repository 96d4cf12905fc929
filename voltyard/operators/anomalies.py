"""Detect hot and cold spots: batteries whose temperature is an outlier within their site at the same timestamp.

The z-score is the distance from the group median in sample standard deviations. One outlier among n otherwise
equal readings scores sqrt(n), so a group needs at least ten rows to exceed three sigma.
Readings are therefore grouped by site rather than by rack.
"""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    stddev_samp,
    struct,
    to_date,
    when,
)

from voltyard.functions.numeric import all_not_null, sample_stddev
from voltyard.keys import MODULE_KEY, MODULE_TICK_KEY, SITE_KEY, SITE_TS_KEY
from voltyard.operators.joins import (
    broadcast_if_small,
    find_large_groups,
    route_by_group_size,
    union_by_name,
)
from voltyard.operators.statistics import median_and_deviation
from voltyard.operators.thermal import TEMPERATURE
from voltyard.session import checkpoint, materialize

# Pickle this module by value, so that executors can run its UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD_SIGMA = 3.0
Z_SCORE_COLUMN = "temperature_z_score"

# Group size is unbounded, as sites grow and duplicate scan rows count. Larger groups are never collected in one task.
MAX_TASK_ROWS = 100_000

# Replaces a standard deviation of 0, so that identical readings score 0.
_FALLBACK_STDDEV = 1e-6
# Round scores before comparing, so floating-point error cannot push a score of exactly 3 over the threshold.
_SCORE_DECIMALS = 9


def filter_valid_scans(
    scans: DataFrame, keys: Sequence[str] = SITE_TS_KEY
) -> DataFrame:
    """Return the scan rows with a non-null temperature and non-null grouping keys."""
    return scans.filter(all_not_null(*keys, "temperature"))


def _z_score(median: Column, stddev: Column) -> Column:
    return (
        (col("temperature") - median)
        / when(stddev == 0, _FALLBACK_STDDEV).otherwise(stddev)
    ).alias(Z_SCORE_COLUMN)


def _score_with_window(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    return rows.select(
        "*",
        _z_score(
            F.median("temperature").over(window),
            stddev_samp("temperature").over(window),
        ),
    )


def _score_with_join(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats_df = broadcast_if_small(
        checkpoint(median_and_deviation(rows, keys, "temperature"))
    )
    return rows.join(stats_df, list(keys)).select(
        *rows.columns, _z_score(col("median"), col("deviation"))
    )


def _with_z_scores(
    rows: DataFrame, keys: Sequence[str], max_task_rows: int
) -> DataFrame:
    large_groups = find_large_groups(rows, keys, max_task_rows)
    return route_by_group_size(
        rows,
        large_groups,
        partial(_score_with_window, keys=keys),
        partial(_score_with_join, keys=keys),
    )


def _is_anomalous(threshold_sigma: float) -> Column:
    abs_score = F.abs(Z_SCORE_COLUMN)
    # Decimal rounding is slow, so skip it for scores clearly below the threshold.
    return when(
        abs_score > threshold_sigma - 1e-6,
        F.round(abs_score, _SCORE_DECIMALS) > threshold_sigma,
    ).otherwise(False)


def spatial_stats(
    scans: DataFrame,
    keys: Sequence[str] = SITE_TS_KEY,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Compute the count, exact median and sample standard deviation of the temperatures at each scan timestamp."""

    def aggregate_small_groups(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            count("temperature").alias("readings"),
            F.median("temperature").alias("median"),
            sample_stddev("temperature").alias("deviation"),
        )

    keyed_df = scans.filter(all_not_null(*keys))
    aggregate_large_groups = partial(
        median_and_deviation, keys=keys, column="temperature"
    )
    stats_df = route_by_group_size(
        keyed_df,
        find_large_groups(keyed_df, keys, max_task_rows),
        aggregate_small_groups,
        aggregate_large_groups,
    )
    return stats_df.withColumnsRenamed(
        {"median": "spatial_median", "deviation": "spatial_std"}
    )


def thermal_anomalies(
    scans: DataFrame,
    keys: Sequence[str] = SITE_TS_KEY,
    threshold_sigma: float = THRESHOLD_SIGMA,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add a z-score and ``is_thermal_anomaly``. The score is null if the temperature is null or its group's only one.

    If the input has no ``temperature`` column, every row scores 0 and none is flagged.
    """
    if "temperature" not in scans.columns:
        return scans.withColumns(
            {Z_SCORE_COLUMN: lit(0.0), "is_thermal_anomaly": lit(False)}
        )
    keyed_df = scans.filter(all_not_null(*keys))
    null_key_df = scans.filter(~all_not_null(*keys))
    scored_df = _with_z_scores(keyed_df, keys, max_task_rows)
    return union_by_name(scored_df, null_key_df).withColumn(
        "is_thermal_anomaly", _is_anomalous(threshold_sigma)
    )


def detect_module_anomalies(
    readings: DataFrame,
    threshold_sigma: float = THRESHOLD_SIGMA,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return a daily summary of the modules whose temperature was an outlier within their site for at least one tick."""
    temperatures_df = readings.select(
        *MODULE_TICK_KEY, col(TEMPERATURE).alias("temperature")
    )
    anomalous_tick = when(col("anomalous"), col("tick"))
    return (
        _with_z_scores(
            materialize(temperatures_df.filter(all_not_null("temperature"))),
            [*SITE_KEY, "tick"],
            max_task_rows,
        )
        .withColumn("anomalous", _is_anomalous(threshold_sigma))
        .groupBy(*MODULE_KEY, to_date("tick").alias("op_date"))
        .agg(
            count(Z_SCORE_COLUMN).alias("scored"),
            count_if("anomalous").alias("anomalies"),
            F.min(anomalous_tick).alias("first_tick"),
            F.max(anomalous_tick).alias("last_tick"),
            F.max(F.abs(Z_SCORE_COLUMN)).alias("max_abs_score"),
        )
        .filter(col("anomalies") > 0)
    )


def detect_anomalies_iteratively(
    scans: DataFrame,
    keys: Sequence[str] = SITE_TS_KEY,
    threshold_sigma: float = THRESHOLD_SIGMA,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Sigma-clip each group repeatedly until no anomalies remain, since a large outlier can mask smaller ones.

    Returns the removed rows with ``round_no``, the iteration that removed them, and their z-score in that iteration.
    """
    rows = filter_valid_scans(scans, keys)
    return route_by_group_size(
        rows,
        find_large_groups(rows, keys, max_task_rows),
        partial(_sigma_clip_per_group, keys=keys, threshold_sigma=threshold_sigma),
        partial(_sigma_clip_distributed, keys=keys, threshold_sigma=threshold_sigma),
    )


def _sigma_clip_distributed(
    rows: DataFrame, keys: Sequence[str], threshold_sigma: float
) -> DataFrame:
    is_anomalous = _is_anomalous(threshold_sigma)
    outlier_dfs = []
    while True:
        scored_df = checkpoint(_score_with_join(rows, keys))
        outliers_df = scored_df.filter(is_anomalous)
        outlier_dfs.append(
            outliers_df.withColumn("round_no", lit(len(outlier_dfs) + 1))
        )
        if outliers_df.isEmpty():
            return union_by_name(*outlier_dfs)
        unconverged_keys_df = broadcast_if_small(outliers_df.select(*keys).distinct())
        rows = (
            scored_df.filter(~is_anomalous)
            .drop(Z_SCORE_COLUMN)
            .join(unconverged_keys_df, list(keys), "left_semi")
        )


def _sigma_clip_per_group(
    rows: DataFrame, keys: Sequence[str], threshold_sigma: float
) -> DataFrame:
    @arrow_udf("array<struct<place: int, round_no: int, score: double>>")
    def sigma_clip_udf(temperatures: pa.Array) -> pa.Array:
        return _sigma_clip_sorted_groups(temperatures, threshold_sigma)

    other_columns = [
        name for name in rows.columns if name not in (*keys, "temperature")
    ]
    return (
        rows.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("temperature", *other_columns))).alias(
                "members"
            )
        )
        .select(*keys, "members", inline(sigma_clip_udf("members.temperature")))
        .withColumn("member", col("members")[col("place")])
        .select(*keys, "member.*", "round_no", col("score").alias(Z_SCORE_COLUMN))
        .select(*rows.columns, "round_no", Z_SCORE_COLUMN)
    )


def _sigma_clip_sorted_groups(
    temperatures: pa.ListArray, threshold_sigma: float
) -> pa.ListArray:
    """Sigma-clip a batch of sorted groups. For each group, return the index, round and z-score of every outlier."""
    values = temperatures.flatten().to_numpy()
    lengths = temperatures.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    group_ids = np.repeat(np.arange(len(lengths)), lengths)
    removal_rounds = np.zeros(len(values), np.int32)
    scores = np.zeros(len(values))

    active_indices = np.arange(len(values))
    round_no = 0
    while len(active_indices):
        round_no += 1
        group_id = group_ids[active_indices]
        value = values[active_indices]
        group_sizes = np.bincount(group_id)
        size = group_sizes[group_id]
        start = (np.cumsum(group_sizes) - group_sizes)[group_id]
        residual = (
            value - (value[start + (size - 1) // 2] + value[start + size // 2]) / 2
        )
        squared_diffs = (
            residual - np.bincount(group_id, residual)[group_id] / size
        ) ** 2
        stddev = np.sqrt(
            np.bincount(group_id, squared_diffs)[group_id] / np.maximum(size - 1, 1)
        )
        scores[active_indices] = residual / np.where(
            stddev == 0, _FALLBACK_STDDEV, stddev
        )
        is_anomalous = (
            np.round(np.abs(scores[active_indices]), _SCORE_DECIMALS) > threshold_sigma
        )
        removal_rounds[active_indices[is_anomalous]] = round_no
        active_indices = active_indices[
            ~is_anomalous & (np.bincount(group_id, is_anomalous) > 0)[group_id]
        ]

    outlier_indices = np.flatnonzero(removal_rounds)
    indices_in_group = (outlier_indices - offsets[group_ids[outlier_indices]]).astype(
        np.int32
    )
    outliers = pa.StructArray.from_arrays(
        [indices_in_group, removal_rounds[outlier_indices], scores[outlier_indices]],
        ["place", "round_no", "score"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(outlier_indices, offsets).astype(np.int32), outliers
    )
