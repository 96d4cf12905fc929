"""Low-cost approximations over long histories: fixed-size mergeable sketches and deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hour,
    lit,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from voltyard.functions.clock import with_tick
from voltyard.keys import MODULE_KEY, SITE_KEY
from voltyard.operators.market import PRICE, SIGNAL_QUANTILES
from voltyard.operators.readings import filter_complete_module_ids
from voltyard.operators.thermal import TEMPERATURE


def temperature_quantiles(landed: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate module temperature quantiles per site for alarm limits. Rank error is at most ``1 / accuracy``."""
    quantiles = percentile_approx(TEMPERATURE, [0.5, 0.95, 0.99], accuracy)
    return (
        landed.filter(col(TEMPERATURE).isNotNull())
        .groupBy(*SITE_KEY)
        .agg(
            count("*").alias("samples"),
            F.min(TEMPERATURE).alias("min_temp_c"),
            F.max(TEMPERATURE).alias("max_temp_c"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_c", "p95_c", "p99_c"))
            ),
        )
    )


def fleet_price_thresholds(prices: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate fleet charge and discharge thresholds by hour of day. Rank error is at most ``1 / accuracy``."""
    low, high = SIGNAL_QUANTILES
    quantiles = percentile_approx(PRICE, [low, 0.5, high], accuracy)
    names = ("low_threshold", "median_price", "high_threshold")
    return (
        prices.filter(col(PRICE).isNotNull())
        .groupBy(hour("ts").alias("hour_of_day"))
        .agg(
            count("*").alias("samples"),
            *(quantiles[i].alias(name) for i, name in enumerate(names)),
        )
    )


def fleet_coverage(landed: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Return daily raw row counts and approximate distinct counts of modules and samples, without deduplicating.

    A theta sketch retains the smallest hashes it has seen, so duplicates and row order do not affect the estimates.
    Counts are exact up to ``2 ** log2_entries``; above that, the standard error is 0.8 percent at the default size.
    """
    daily_sketches = (
        with_tick(filter_complete_module_ids(landed))
        .withColumn("module", xxhash64(*MODULE_KEY))
        .groupBy(to_date("tick").alias("day"))
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg("module", log2_entries).alias("sketch"),
            theta_sketch_estimate(
                theta_sketch_agg(xxhash64("module", "tick"), log2_entries)
            ).alias("samples"),
        )
    )
    is_same_day = col("day") == col("op_date")
    return (
        daily_sketches.withColumn(
            "op_date", explode(sequence("day", date_add("day", 6)))
        )
        .groupBy("op_date")
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("rows_landed"),
            F.max(when(is_same_day, theta_sketch_estimate("sketch"))).alias("modules"),
            F.max(when(is_same_day, col("samples"))).alias("module_ticks"),
            theta_sketch_estimate(theta_union_agg("sketch", log2_entries)).alias(
                "week_modules"
            ),
        )
        .filter(col("rows_landed").isNotNull())
    )


def sample_readings(
    landed: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample each distinct reading with probability ``fraction``.

    Sampling uses a hash of ``reading_id``, so it is deterministic across row orders and task retries, a smaller
    fraction yields a subset of a larger one, and only the sampled rows are shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    uniform_hash = shiftrightunsigned(xxhash64("reading_id", lit(seed)), 11) / 2**53
    return landed.filter(uniform_hash < fraction).dropDuplicates(["reading_id"])
