"""Whitening embeddings: turning them onto their principal components and giving each of those the variance 1.

The embeddings are first made whole numbers. Their covariance is then known exactly (see ``scatter``), and is rounded
only once, just before its eigenvectors are found.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, struct, transform
from pyspark.sql.pandas.types import from_arrow_type

from voltyard.llm.arrays import to_list_array
from voltyard.llm.scatter import (
    Scatter,
    to_matrix,
    get_valid_vector_lengths,
    compute_scatter_matrix,
)
from voltyard.llm.tasks import Batches, map_batches, map_values
from voltyard.sources.folders import Folder

MAX_MAGNITUDE = 2.0**62
DECIMAL_DIGITS = 38
FIT_FILE = "whitening.json"

_RESULT_TYPE = pa.struct(
    {"whitened": pa.list_(pa.float64()), "deviation": pa.decimal128(DECIMAL_DIGITS, 0)}
)


def quantize(
    rows: DataFrame, scale: int = 1024, column: str = "embedding"
) -> DataFrame:
    """Replace each entry ``c`` of ``column`` by the long ``floor(scale * c)``.

    A row is left out if its vector is null, or has an entry that is null, not finite or too large for 62 bits.
    """
    # NaN compares as larger than any number.
    usable = rows.where(
        forall(
            column, lambda entry: F.abs(entry.cast("double")) < MAX_MAGNITUDE / scale
        )
    )
    return usable.withColumn(
        column, transform(column, lambda entry: floor(entry.cast("double") * scale))
    )


@dataclass(frozen=True)
class Whitening:
    """The leading ``axes`` of a set of integer vectors, as columns, and the ``variances`` along them, largest first.

    Each axis is a unit eigenvector of the covariance, whose divisor is the number of vectors. It points the way in
    which its largest entry is positive. Where variances tie, any basis of their space serves. A variance that is only
    rounding noise is 0.
    """

    scatter: Scatter
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, components: int | None = None, column: str = "embedding"
    ) -> "Whitening":
        """Fit up to ``components`` axes, by default all, to every vector of ``column``; repeated ones count each time.

        Vectors that are null, empty, hold a null or do not have the commonest length take no part. Without any other,
        as for an empty table, there are no axes.
        """
        return cls.of(compute_scatter_matrix(rows, column), components)

    @classmethod
    def of(cls, scatter: Scatter, components: int | None = None) -> "Whitening":
        """The fit of a known scatter. Scatters add up, so a corpus that grows is fitted without reading it again."""
        if components is not None and components < 1:
            raise ValueError("there must be at least one component")
        if not scatter.count:
            return cls(scatter, np.zeros(0), np.zeros((0, 0)))
        variances, axes = np.linalg.eigh(
            (scatter.centred / scatter.count**2).astype(float)
        )
        variances[variances <= len(variances) * np.finfo(float).eps * variances[-1]] = (
            0.0
        )
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
        return cls(
            scatter,
            variances[::-1][:components],
            np.ascontiguousarray(axes[:, ::-1][:, :components]),
        )

    @classmethod
    def load(cls, folder: Folder) -> "Whitening":
        """A saved fit, the same to the last bit, so that later vectors land in the space of the earlier ones."""
        fit = json.loads(folder.child(FIT_FILE).tail())
        size = len(fit["sums"])
        variances = np.array(fit["variances"], float)
        centred = np.array(fit["centred"], object).reshape(size, size)
        scatter = Scatter(fit["count"], np.array(fit["sums"], object), centred)
        return cls(
            scatter,
            variances,
            np.array(fit["axes"], float).reshape(size, len(variances)),
        )

    def save(self, folder: Folder) -> None:
        """Write the fit into a folder that has none yet."""
        fit = vars(self.scatter) | {"variances": self.variances, "axes": self.axes}
        folder.publish(FIT_FILE, json.dumps(fit, default=np.ndarray.tolist).encode())

    @property
    def explained(self) -> np.ndarray:
        """Each axis's share of the whole variance; 0 if all vectors are equal."""
        trace = self.scatter.centred.trace()
        return (
            self.variances / (trace / self.scatter.count**2)
            if trace
            else np.zeros_like(self.variances)
        )

    def apply(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``whitened``, one coordinate per axis, and ``deviation``; columns of those names are replaced.

        A coordinate is the distance from the mean along the axis, in standard deviations; it is 0 along an axis without
        variance. ``deviation`` is exactly ``count ** 2`` times the squared distance from the mean, or null if that has
        more than 38 digits. Both are null for a vector that could take no part in the fit. Nothing is shuffled.
        """
        count = self.scatter.count
        sums = self.scatter.sums
        scales = np.divide(
            1,
            np.sqrt(self.variances),
            out=np.zeros_like(self.variances),
            where=self.variances > 0,
        )
        projection = _Projection(
            count, sums // max(count, 1), sums % max(count, 1), self.axes * scales
        )
        result = map_values(
            col(column).cast("array<long>"), projection, from_arrow_type(_RESULT_TYPE)
        )
        both = rows.select(struct("*").alias("row"), result.alias("result"))
        row = col("row")
        for name in _RESULT_TYPE.names:
            row = row.withField(name, col("result")[name])
        return both.select(row.alias("row")).select("row.*")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the measured covariance of the ``whitened`` vectors, less the identity."""
    if not components:
        return 0.0
    vectors = whitened.select("whitened").dropna()
    about_zero = _compute_moments(vectors, np.zeros(components))
    about_mean = _compute_moments(vectors, about_zero[0, 1:] / about_zero[0, 0])
    return float(
        np.abs(about_mean[1:, 1:] / about_mean[0, 0] - np.eye(components)).max()
    )


def _compute_moments(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The summed cross-products of the vectors' distances from ``centre``, with a 1 put before each."""
    size = len(centre) + 1

    def of_task(batches: Batches) -> Batches:
        products = np.zeros((size, size))
        for batch in batches:
            rows = np.insert(to_matrix(batch["whitened"]) - centre, 0, 1, axis=1)
            products += rows.T @ rows
        yield pa.record_batch(
            {"cell": np.arange(size * size), "value": products.ravel()}
        )

    totals = (
        map_batches(vectors, of_task, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return totals.toArrow().sort_by("cell")["value"].to_numpy().reshape(size, size)


@dataclass(frozen=True)
class _Projection:
    """What a task needs of a fit. The mean is ``whole + remainder / count``, so subtracting it loses no digits."""

    count: int
    whole: np.ndarray
    remainder: np.ndarray
    matrix: np.ndarray

    def __call__(self, vectors: pa.Array) -> pa.Array:
        present = get_valid_vector_lengths(vectors) == len(self.whole)
        if not self.count or not present.any():
            return pa.nulls(len(vectors), _RESULT_TYPE)
        entries = to_matrix(vectors.filter(present))
        reach = max(
            int(entries.max()) - min(self.whole), max(self.whole) - int(entries.min())
        )
        exact = (
            np.int64
            if len(self.whole) * reach * max(reach, self.count) < 2**63
            else object
        )
        near = entries.astype(exact) - self.whole.astype(exact)

        whitened = (
            near.astype(float) - (self.remainder / self.count).astype(float)
        ) @ self.matrix
        squares = (near * near).sum(axis=1).astype(object)
        mixed = (near @ self.remainder.astype(exact)).astype(object)
        deviations = (
            self.count * (self.count * squares - 2 * mixed)
            + self.remainder @ self.remainder
        )
        columns = [
            to_list_array(
                whitened.ravel(), np.arange(len(near) + 1) * whitened.shape[1]
            ),
            pa.array(
                [own if own < 10**DECIMAL_DIGITS else None for own in deviations],
                _RESULT_TYPE["deviation"].type,
            ),
        ]
        return pa.StructArray.from_arrays(columns, type=_RESULT_TYPE).take(
            pa.array(present.cumsum() - 1, mask=~present)
        )
