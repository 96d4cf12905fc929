"""Exact per-group statistics that never collect a whole group into one task."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    element_at,
    expr,
    floor,
    lit,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from voltyard.functions.numeric import sample_stddev
from voltyard.operators.joins import broadcast_if_small
from voltyard.session import checkpoint

# Relative tolerance below which variation is treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-12


def median_and_deviation(
    rows: DataFrame, keys: Sequence[str], column: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the count (``readings``), exact ``median`` and sample standard ``deviation`` per group.

    The first pass bounds the median with a mergeable quantile sketch. The second counts the values up to the lower
    bound and collects only those strictly between the bounds (a few per ``accuracy`` values), then looks up the
    middle ranks among them. Rows with a null key are skipped.
    """
    value = col(column)
    margin = 3 / accuracy
    approx_quantiles = rows.groupBy(*keys).agg(
        percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    low, high = col("_low"), col("_high")
    bounds = approx_quantiles.select(
        *keys, col("_bracket")[0].alias("_low"), col("_bracket")[1].alias("_high")
    )
    group_stats = (
        rows.join(broadcast_if_small(checkpoint(bounds)), list(keys))
        # Group by a struct: if the aggregation reused the join's partitioning, Spark would not split skewed join keys.
        .groupBy(struct(*keys).alias("_group"), low, high).agg(
            count(value).alias("readings"),
            sample_stddev(value).alias("deviation"),
            count_if(value <= low).alias("_up_to_low"),
            sort_array(collect_list(when((value > low) & (value < high), value))).alias(
                "_inside"
            ),
        )
    )

    def value_at_rank(rank: Column) -> Column:
        index = rank - col("_up_to_low")
        candidate = element_at("_inside", index.cast("int"))
        return (
            when(index <= 0, low)
            .when(index > size("_inside"), high)
            .otherwise(candidate)
        )

    middle_rank = (col("readings") + 1) / 2
    median = (value_at_rank(floor(middle_rank)) + value_at_rank(ceil(middle_rank))) / 2
    return group_stats.select(
        "_group.*", "readings", median.alias("median"), "deviation"
    )


def fit_least_squares(
    rows: DataFrame,
    keys: Sequence[str],
    target: Column,
    features: Mapping[str, Column],
    also: Mapping[str, Column] | None = None,
    ridge: float = 0.0,
) -> DataFrame:
    """Fit ``target = intercept + sum(coefficient * feature)`` per group in a single pass using mergeable moments.

    Rows with a missing target or feature are skipped. Returns the keys, ``samples``, one coefficient column named
    after each feature, ``intercept``, ``rmse``, ``r_squared`` and any extra aggregates in ``also``. The coefficients
    and error metrics are null where the solution is not unique.

    ``ridge`` applies L2 regularization, equivalent to adding that many samples in which the feature has no effect.
    The solution is then always unique, constant features get 0, and the error metrics include the penalty.
    """
    also, num_features = also or {}, len(features)
    solution = _solve_normal_equations(
        _compute_moments(rows, keys, [*features.values(), target], also),
        num_features,
        ridge,
    )
    slopes = [col(f"_slope{i}") for i in range(num_features)]
    intercept = col(f"_mean{num_features}") - sum(
        slope * col(f"_mean{i}") for i, slope in enumerate(slopes)
    )
    raw_mse = col(_covariance_column_name(num_features, num_features))
    variance = coalesce(f"_variance{num_features}", lit(0.0))
    mse = when(raw_mse <= _VARIANCE_TOLERANCE * variance, 0.0).otherwise(raw_mse)
    return solution.select(
        *keys,
        "samples",
        *(slope.alias(name) for name, slope in zip(features, slopes)),
        intercept.alias("intercept"),
        sqrt(mse).alias("rmse"),
        when(mse == 0, 1.0).otherwise(1 - try_divide(mse, variance)).alias("r_squared"),
        *also,
    )


def _covariance_column_name(row: int, column: int) -> str:
    """Return the column name for an upper-triangular entry of a group's covariance matrix."""
    return f"_cell{row}_{column}"


def _compute_moments(
    rows: DataFrame,
    keys: Sequence[str],
    terms: Sequence[Column],
    also: Mapping[str, Column],
) -> DataFrame:
    """Compute the means, variances and covariances of ``terms`` per group. A constant term has a null variance."""
    indices = range(len(terms))
    variances = (
        f"if(stddev_pop(_term{i}) > {_VARIANCE_TOLERANCE} * abs(avg(_term{i})), var_pop(_term{i}), NULL)"
        for i in indices
    )
    return (
        rows.withColumns(
            {f"_term{i}": term.cast("double") for i, term in enumerate(terms)}
        )
        .dropna(subset=[f"_term{i}" for i in indices])
        .groupBy(*keys)
        .agg(
            count("*").alias("samples"),
            *(avg(f"_term{i}").alias(f"_mean{i}") for i in indices),
            *(
                expr(variance).alias(f"_variance{i}")
                for i, variance in enumerate(variances)
            ),
            *(
                covar_pop(f"_term{i}", f"_term{j}").alias(_covariance_column_name(i, j))
                for i, j in combinations(indices, 2)
            ),
            *(aggregate.alias(name) for name, aggregate in also.items()),
        )
    )


def _solve_normal_equations(
    moments: DataFrame, num_features: int, ridge: float
) -> DataFrame:
    """Run Gaussian elimination on each group's covariance matrix, where row ``num_features`` is the target.

    Adds the slope columns and leaves the residual variance in the last diagonal entry. A feature that is constant
    or collinear with earlier features gets a null pivot, which makes every result null.
    """
    diagonal = {
        _covariance_column_name(i, i): col(f"_variance{i}") for i in range(num_features)
    }
    if ridge:
        ridge_factor = 1 + try_divide(lit(ridge), "samples")
        diagonal = {
            name: coalesce(value * ridge_factor, lit(math.inf))
            for name, value in diagonal.items()
        }
    matrix = moments.withColumns(
        {
            **diagonal,
            _covariance_column_name(num_features, num_features): coalesce(
                f"_variance{num_features}", lit(0.0)
            ),
        }
    )
    for p in range(num_features):
        pivot = f"if({_covariance_column_name(p, p)} <= {_VARIANCE_TOLERANCE} * _variance{p}, NULL, {_covariance_column_name(p, p)})"
        reduced = {
            _covariance_column_name(i, j): expr(
                f"{_covariance_column_name(i, j)} - {_covariance_column_name(p, i)} * {_covariance_column_name(p, j)} / {pivot}"
            )
            for i, j in combinations_with_replacement(range(p + 1, num_features + 1), 2)
        }
        matrix = matrix.withColumns(
            {_covariance_column_name(p, p): expr(pivot), **reduced}
        )
    for p in reversed(range(num_features)):
        solved_terms = "".join(
            f" - {_covariance_column_name(p, j)} * _slope{j}"
            for j in range(p + 1, num_features)
        )
        matrix = matrix.withColumn(
            f"_slope{p}",
            expr(
                f"({_covariance_column_name(p, num_features)}{solved_terms}) / {_covariance_column_name(p, p)}"
            ),
        )
    return matrix
