"""Rainflow counting of charge cycles (ASTM E1049), the basis of wear and warranty metrics.

A cycle that closes within a segment of a series also closes within the full series. Each module's months are
therefore counted independently, and only their residues (the few unclosed turning points) go into a second pass.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    trunc,
)

from voltyard.functions.physics import SOC_LIMITS_PERCENT
from voltyard.keys import MODULE_KEY
from voltyard.operators.electrical import SOC

# Pickle this module by value, so that executors can run its UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quantize state of charge to integer tenths of a percent, so that range comparisons are exact.
_LEVELS_PER_PERCENT = 10


def find_turning_points(levels: np.ndarray) -> np.ndarray:
    """Return the peaks and valleys of a series, including its first and last values."""
    deduplicated = levels[np.diff(levels, prepend=np.nan) != 0]
    direction = np.sign(np.diff(deduplicated, prepend=np.nan, append=np.nan))
    return deduplicated[direction[:-1] != direction[1:]]


def extract_rainflow_cycles(levels: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the depths of a series' closed cycles, and its residue.

    A range is a closed cycle when the ranges before and after it are both at least as large.
    """
    depths: list[int] = []
    residue: list[int] = []
    for point in find_turning_points(levels).tolist():
        while len(residue) >= 3:
            depth = abs(residue[-1] - residue[-2])
            if depth > abs(point - residue[-1]) or depth > abs(
                residue[-2] - residue[-3]
            ):
                break
            depths.append(depth)
            del residue[-2:]
        residue.append(point)
    return depths, residue


def _count(levels: Column, levels_per_band: int) -> Column:
    """Rainflow-count an array of levels into ``closed`` (cycle count and total depth per band) and ``residue``."""
    band_type = pa.struct(
        [("band", pa.int64()), ("cycles", pa.float64()), ("depth", pa.float64())]
    )
    result_type = pa.struct(
        [("closed", pa.list_(band_type)), ("residue", pa.list_(pa.int32()))]
    )

    def count_series_cycles(series: np.ndarray) -> tuple:
        depths, residue = extract_rainflow_cycles(series)
        bands = np.array(depths, dtype=int) // levels_per_band
        cycle_counts = np.bincount(bands)
        depth_sums = np.bincount(bands, depths)
        return [
            (band, float(cycle_counts[band]), depth_sums[band])
            for band in np.flatnonzero(cycle_counts)
        ], residue

    @arrow_udf(
        "closed array<struct<band: bigint, cycles: double, depth: double>>, residue array<int>"
    )
    def count_cycles_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                count_series_cycles(series)
                for series in batch.to_numpy(zero_copy_only=False)
            ],
            result_type,
        )

    return count_cycles_udf(levels)


def _residue_to_half_cycles(residue: Column, levels_per_band: int) -> Column:
    """Convert each range in a residue to a half cycle, with the same schema as ``closed``."""
    depths = transform(
        F.slice(residue, 2, size(residue)),
        lambda level, index: F.abs(level - residue[index]),
    )
    return transform(
        depths,
        lambda depth: struct(
            floor(depth / levels_per_band).alias("band"),
            lit(0.5).alias("cycles"),
            (depth / 2).alias("depth"),
        ),
    )


def _collect_ordered(order_column: str, value_column: str) -> Column:
    return sort_array(
        collect_list(
            struct(col(order_column).alias("order"), col(value_column).alias("value"))
        )
    )["value"]


def cycle_depth_counts(readings: DataFrame, band_percent: int = 10) -> DataFrame:
    """Count each module's cycles and equivalent full cycles per depth band over its full history."""
    levels_per_band = band_percent * _LEVELS_PER_PERCENT
    monthly_df = (
        readings.filter(col(SOC).between(*SOC_LIMITS_PERCENT))
        .withColumn("level", floor(col(SOC) * _LEVELS_PER_PERCENT + 0.5).cast("int"))
        .groupBy(*MODULE_KEY, trunc("op_date", "month").alias("month"))
        .agg(_collect_ordered("tick", "level").alias("levels"))
        .withColumn("counted", _count(col("levels"), levels_per_band))
    )
    histories_df = (
        monthly_df.groupBy(*MODULE_KEY)
        .agg(
            flatten(collect_list("counted.closed")).alias("closed_within_months"),
            flatten(_collect_ordered("month", "counted.residue")).alias("levels"),
        )
        .withColumn("counted", _count(col("levels"), levels_per_band))
    )
    cycle_counts = concat(
        "closed_within_months",
        "counted.closed",
        _residue_to_half_cycles(col("counted.residue"), levels_per_band),
    )
    return (
        histories_df.select(*MODULE_KEY, inline(cycle_counts))
        .groupBy(
            *MODULE_KEY, (col("band") * band_percent).cast("int").alias("depth_from")
        )
        .agg(
            F.sum("cycles").alias("cycles"),
            (F.sum("depth") / (100 * _LEVELS_PER_PERCENT)).alias(
                "equivalent_full_cycles"
            ),
        )
    )
