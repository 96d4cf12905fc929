"""Huber regression and a resistance fit that is robust to outliers and changes in state of charge."""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    regr_r2,
    sort_array,
    struct,
    try_divide,
)

from voltyard.functions.numeric import all_not_null, clamp
from voltyard.functions.physics import SOC_LIMITS_PERCENT
from voltyard.keys import MODULE_KEY, MODULE_DAY_KEY
from voltyard.operators.dealing import repartition_by_keys
from voltyard.operators.electrical import (
    CURRENT,
    SOC,
    VOLTAGE,
    is_valid_resistance_sample,
)
from voltyard.operators.joins import (
    broadcast_if_small,
    find_large_groups,
    route_by_group_size,
)
from voltyard.operators.statistics import fit_least_squares
from voltyard.session import checkpoint, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COEFFICIENTS = ("resistance_ohm", "empty_v", "full_rise_v")
_MAX_CORRELATION = 0.99
_CONVERGENCE_TOLERANCE = 1e-10


def huber_loss(residuals: np.ndarray, delta: float) -> float:
    abs_residuals = np.abs(residuals)
    quadratic = np.minimum(abs_residuals, delta)
    return float(quadratic @ (abs_residuals - quadratic / 2))


def _exact_line_search(
    residuals: np.ndarray, direction: np.ndarray, delta: float
) -> float:
    """Return the step size that minimizes the Huber loss of ``residuals - step * direction``.

    The derivative of the loss is linear between the breakpoints where a residual crosses ``delta``, so a binary
    search over the breakpoints followed by linear interpolation finds its root exactly.
    """

    def derivative(step: float) -> float:
        return -float(direction @ np.clip(residuals - step * direction, -delta, delta))

    nonzero = direction != 0
    breakpoints = (residuals[nonzero] + np.array([[-delta], [delta]])) / direction[
        nonzero
    ]
    breakpoints = np.concatenate([[0.0], np.sort(breakpoints[breakpoints > 0])])
    low, high = 0, len(breakpoints) - 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (
            (middle, high) if derivative(breakpoints[middle]) < 0 else (low, middle)
        )
    return float(
        np.interp(
            0.0,
            [derivative(breakpoints[low]), derivative(breakpoints[high])],
            breakpoints[[low, high]],
        )
    )


def fit_huber_regression(
    design: np.ndarray, target: np.ndarray, delta: float
) -> tuple[np.ndarray, float]:
    """Return the coefficients that minimize the total Huber loss, along with that loss.

    The loss is piecewise quadratic, so Newton's method with an exact line search converges in a few iterations.
    Outliers get a tiny nonzero curvature so that the Hessian stays invertible when there are too few inliers.
    """
    q, r = np.linalg.qr(design)
    q_coefficients = q.T @ target
    residuals = target - q @ q_coefficients
    loss = huber_loss(residuals, delta)
    while True:
        curvature = np.where(np.abs(residuals) <= delta, 1.0, 1e-9)
        direction = np.linalg.solve(
            (q.T * curvature) @ q, q.T @ np.clip(residuals, -delta, delta)
        )
        q_coefficients = (
            q_coefficients
            + _exact_line_search(residuals, q @ direction, delta) * direction
        )
        residuals = target - q @ q_coefficients
        previous_loss = loss
        loss = huber_loss(residuals, delta)
        if not loss < previous_loss:
            return np.linalg.solve(r, q_coefficients), loss


def _clip_to_huber_fit(matrix: np.ndarray, delta: float) -> np.ndarray:
    """Clip the first column to within ``delta`` of its Huber fit on the other columns, which may be collinear."""
    target = matrix[:, 0]
    features = matrix[:, 1:] - matrix[:, 1:].mean(axis=0)
    u, singular_values, _ = np.linalg.svd(
        np.column_stack([np.ones_like(target), features]), full_matrices=False
    )
    design = u[:, singular_values > _CONVERGENCE_TOLERANCE * singular_values[0]]
    fitted = design @ fit_huber_regression(design, target, delta)[0]
    return fitted + np.clip(target - fitted, -delta, delta)


def with_clipped_target(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    delta: float,
) -> DataFrame:
    """Return the keys, target and features plus ``pulled_in``, the target clipped to within ``delta`` of its key's fit.

    Least squares on ``pulled_in`` is equivalent to Huber regression on the target. Each key is fitted in a single
    task, so groups must be inherently small, such as one row per day for a site. None of the columns may be null.
    """

    @arrow_udf("array<double>")
    def clip_target_udf(groups: pa.Array) -> pa.Array:
        matrices = (
            group.values.flatten().to_numpy().reshape(len(group), -1)
            for group in groups
        )
        return pa.array(
            [_clip_to_huber_fit(matrix, delta) for matrix in matrices],
            pa.list_(pa.float64()),
        )

    columns = [target, *features]
    groups = df.groupBy(*keys).agg(
        sort_array(collect_list(array(*columns))).alias("values")
    )
    clipped = groups.withColumn("pulled_in", clip_target_udf("values"))
    clipped = clipped.select(*keys, inline(arrays_zip("values", "pulled_in")))
    return clipped.select(
        *keys,
        *(col("values")[i].alias(name) for i, name in enumerate(columns)),
        "pulled_in",
    )


def _fit_module(
    current: np.ndarray, soc: np.ndarray, voltage: np.ndarray, delta: float
) -> tuple | None:
    """Return a module's coefficients and mean loss, or None if current and SOC are collinear or either is constant."""
    if (
        np.ptp(current) == 0
        or np.ptp(soc) == 0
        or abs(np.corrcoef(current, soc)[0, 1]) >= _MAX_CORRELATION
    ):
        return None
    coefficients, loss = fit_huber_regression(
        np.column_stack([-current, np.ones_like(soc), soc / 100]), voltage, delta
    )
    return (*coefficients, loss / len(voltage))


def _fit_per_group(points: DataFrame, delta: float, min_samples: int) -> DataFrame:
    fields = (*_COEFFICIENTS, "mean_loss")
    fit_type = pa.struct([(name, pa.float64()) for name in fields])

    @arrow_udf(", ".join(f"{name} double" for name in fields))
    def fit_udf(currents: pa.Array, socs: pa.Array, voltages: pa.Array) -> pa.Array:
        modules = zip(
            *(
                series.to_numpy(zero_copy_only=False)
                for series in (currents, socs, voltages)
            )
        )
        return pa.array([_fit_module(*module, delta) for module in modules], fit_type)

    series = col("series")
    return (
        repartition_by_keys(points, MODULE_KEY)
        .groupBy(*MODULE_KEY)
        .agg(
            count("*").alias("samples"),
            collect_list(struct(CURRENT, SOC, VOLTAGE)).alias("series"),
        )
        .filter(col("samples") >= min_samples)
        .select(
            *MODULE_KEY,
            "samples",
            inline(array(fit_udf(series[CURRENT], series[SOC], series[VOLTAGE]))),
        )
        .filter(col("mean_loss").isNotNull())
    )


def _fit_distributed(points: DataFrame, delta: float, min_samples: int) -> DataFrame:
    """Run distributed Huber regression, adding the least-squares fit of the clipped residuals until convergence."""
    voltage = col(VOLTAGE)
    terms = dict(zip(_COEFFICIENTS, (-col(CURRENT), lit(1.0), col(SOC) / 100)))
    features = {
        f"{name}_step": terms[name] for name in ("resistance_ohm", "full_rise_v")
    }

    def fit_step(df: DataFrame, target: Column, **extra_aggs: Column) -> DataFrame:
        return fit_least_squares(
            df, MODULE_KEY, target, features, extra_aggs
        ).withColumnRenamed("intercept", "empty_v_step")

    fits = (
        fit_step(points, voltage, overlap=regr_r2(SOC, CURRENT))
        .filter(
            (col("samples") >= min_samples)
            & (col("overlap") < _MAX_CORRELATION**2)
            & all_not_null("rmse")
        )
        .select(*MODULE_KEY, *(col(f"{name}_step").alias(name) for name in terms))
    )
    residual = voltage - sum(col(name) * term for name, term in terms.items())
    clipped_residual = clamp(residual, -delta, delta)
    # Only inliers add curvature, so divide the step by the inlier fraction. A step size below 2 guarantees descent.
    step_size = least(
        try_divide(count("*"), count_if(clipped_residual == residual)), lit(1.9)
    )
    not_converged = (
        greatest(*(F.abs(f"{name}_step") for name in terms)) > _CONVERGENCE_TOLERANCE
    )
    while True:
        updates = fit_step(
            points.join(
                broadcast_if_small(fits.select(*MODULE_KEY, *terms)), list(MODULE_KEY)
            ),
            clipped_residual,
            stretch=step_size,
            mean_loss=avg(clipped_residual * (residual - clipped_residual / 2)),
            **{name: first(name) for name in terms},
        )
        fits = checkpoint(
            updates.withColumns(
                {name: expr(f"{name} + stretch * {name}_step") for name in terms}
            )
        )
        if fits.filter(not_converged).isEmpty():
            return fits.select(*MODULE_KEY, "samples", *terms, "mean_loss")


def fit_robust_resistance(
    readings: DataFrame,
    delta_v: float = 0.01,
    min_samples: int = 20,
    max_task_days: int = 2_000,
) -> DataFrame:
    """Fit ``voltage = empty_v + full_rise_v * soc - resistance_ohm * current`` per module using Huber regression.

    Residuals beyond ``delta_v`` are penalized linearly rather than quadratically. A module has one reading per tick,
    so modules with up to ``max_task_days`` days of data (7 MB by default) are fitted in a single task. Longer
    histories use an iterative distributed fit that gives the same result.
    """
    valid_readings = readings.filter(
        is_valid_resistance_sample() & col(SOC).between(*SOC_LIMITS_PERCENT)
    )
    points = materialize(valid_readings.select(*MODULE_DAY_KEY, CURRENT, SOC, VOLTAGE))
    return route_by_group_size(
        points,
        find_large_groups(
            points.select(*MODULE_DAY_KEY).distinct(), MODULE_KEY, max_task_days
        ),
        partial(_fit_per_group, delta=delta_v, min_samples=min_samples),
        partial(_fit_distributed, delta=delta_v, min_samples=min_samples),
    )
