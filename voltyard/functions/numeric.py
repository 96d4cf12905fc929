"""Numeric column expressions and aggregate helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    expr,
    floor,
    lit,
    signum,
    sqrt,
    stddev_samp,
    try_multiply,
    when,
)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. Spark sorts NaN above all numbers and propagates it in sums."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def all_not_null(*column_names: str) -> Column:
    """Check that all the given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(
        " AND ".join(["true", *(f"`{name}` IS NOT NULL" for name in column_names)])
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def strictly_between(value: Column, low: float, high: float) -> Column:
    return (value > low) & (value < high)


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round ``value`` down (towards negative infinity) to a multiple of ``width``."""
    return try_multiply(floor(value / width), lit(width))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0.0))


def value_range(value: Column | str) -> Column:
    """Return the difference between the maximum and minimum values in a group."""
    return F.max(value) - F.min(value)


def sample_stddev(value: Column | str) -> Column:
    """Return the sample standard deviation, forced to exactly 0 when all values are equal.

    Merging partial aggregates would otherwise leave floating-point error.
    """
    return stddev_samp(value) * signum(value_range(value))


def root_mean_square(value: Column) -> Column:
    return sqrt(avg(value * value))
