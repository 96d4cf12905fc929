"""Exact scatter matrix of integer vectors, computed from bit planes.

Each dimension is shifted so that its minimum is 0. A *bit plane* packs one bit of one dimension into words of 64 rows
each. The sum of ``x * y`` over all rows is then the sum, over all planes ``a`` of ``x`` and ``b`` of ``y``, of
``2 ** (a + b)`` times the popcount of their bitwise AND. There is no rounding, so the result is independent of row and
task order, and a large mean causes no loss of precision.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from voltyard.llm.arrays import lengths_to_offsets, row_counts
from voltyard.llm.tasks import Batches, map_batches
from voltyard.session import get_shuffle_partitions

WORD_BITS = 64
BLOCK_ROWS = 4096
# Number of words processed per tile.
TILE_WORDS = 1 << 17
# Each task accumulates its sums in limbs of this many bits, which fit in 64 bits for up to 2 ** 32 rows.
LIMB_BITS = 24


@dataclass(frozen=True)
class Scatter:
    """Vector ``count``, per-dimension ``sums`` and covariance scaled by ``count ** 2``, all as Python integers."""

    count: int
    sums: np.ndarray
    centred: np.ndarray

    def __add__(self, other: "Scatter") -> "Scatter":
        """Merge two results, giving exactly the scatter of the combined set of vectors."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.sums) != len(other.sums):
            raise ValueError(
                f"vectors of {len(other.sums)} entries cannot join those of {len(self.sums)}"
            )
        count = self.count + other.count
        sums = self.sums + other.sums
        products = sum(
            (part.centred + np.outer(part.sums, part.sums)) // part.count
            for part in (self, other)
        )
        return Scatter(count, sums, count * products - np.outer(sums, sums))


def get_valid_vector_lengths(vectors: pa.Array) -> np.ndarray:
    """Return the length of each vector, or 0 if it is null or contains a null."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    return lengths * (
        row_counts(
            vectors.flatten().is_null().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )
        == 0
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors without nulls to a matrix with one vector per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def compute_scatter_matrix(rows: DataFrame, column: str) -> Scatter:
    """Compute the scatter of the null-free vectors of the most common length, breaking ties by the greatest length.

    The first pass finds the value ranges and the second computes the cross-products. Spark sums the partial results,
    and only the upper triangle is collected. Each task emits a full triangle, which for wide vectors is larger than an
    input file. The input is therefore coalesced, so that shuffle size scales with the number of cores or shuffle
    partitions rather than the row count.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    vectors = rows.select(col(column).cast("array<long>").alias("vector")).coalesce(
        num_partitions
    )
    lows, max_range = _compute_value_ranges(vectors)
    # The first dimension is a constant 1, so its cross-products give the count and the sums.
    products = np.zeros((len(lows) + 1, len(lows) + 1), object)
    if len(lows):
        kernel = partial(
            _compute_partition_products, lows=lows, bits=max(max_range.bit_length(), 1)
        )
        partial_sums = map_batches(
            vectors, kernel, "limb long, i long, j long, value long"
        )
        totals = (
            partial_sums.groupBy("limb", "i", "j")
            .agg(F.sum(col("value").cast("decimal(38, 0)")))
            .toArrow()
        )
        for batch in totals.to_batches(BLOCK_ROWS):
            for limb, i, j, value in zip(*batch.to_pydict().values()):
                products[i, j] = products[j, i] = products[i, j] + (
                    int(value) << LIMB_BITS * limb
                )
    count = products[0, 0]
    shifted_sums = products[0, 1:]
    centred = count * products[1:, 1:] - np.outer(shifted_sums, shifted_sums)
    return Scatter(count, shifted_sums + count * lows.astype(object), centred)


def to_bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Pack unsigned row vectors into bit planes indexed by bit and dimension, zero-padding the last word."""
    transposed = np.zeros(
        (values.shape[1], -(-len(values) // WORD_BITS) * WORD_BITS), np.uint64
    )
    transposed[:, : len(values)] = values.T
    return np.stack(
        [
            np.packbits(transposed & np.uint64(1 << bit) != 0, axis=1).view(np.uint64)
            for bit in range(bits)
        ]
    )


def accumulate_cross_products(limbs: np.ndarray, planes: np.ndarray) -> None:
    """Add the cross-products of all dimension pairs to ``limbs`` in place. Limb ``k`` has weight ``2 ** (24 * k)``."""
    bits, num_dims, num_words = planes.shape
    tile_size = max(1, TILE_WORDS // (num_dims * num_words))
    popcounts = np.empty((num_dims, num_dims), np.int64)
    for a, b in combinations_with_replacement(range(bits), 2):
        for start in range(0, num_dims, tile_size):
            common_bits = planes[a, start : start + tile_size, None] & planes[b]
            popcounts[start : start + tile_size] = np.bitwise_count(common_bits).sum(
                axis=2, dtype=np.uint32
            )
        limb, shift = divmod(a + b, LIMB_BITS)
        limbs[limb] += (popcounts if a == b else popcounts + popcounts.T) << shift


def _compute_value_ranges(vectors: DataFrame) -> tuple[np.ndarray, int]:
    """Return the minimum of each dimension and the largest range (max - min) of any dimension."""
    batch_ranges = map_batches(
        vectors,
        _compute_batch_ranges,
        "size long, count long, axis long, low long, high long",
    )
    bounds = struct("axis", F.min("low").alias("low"), F.max("high").alias("high"))
    by_dimension = batch_ranges.groupBy("size", "axis").agg(
        F.sum("count").alias("count"), bounds.alias("ends")
    )
    by_size = by_dimension.groupBy("size", "count").agg(
        sort_array(collect_list("ends")).alias("ends")
    )
    most_common = by_size.orderBy(desc("count"), desc("size")).first()
    ranges = most_common.ends if most_common else []
    return np.array([dim.low for dim in ranges], np.int64), max(
        (dim.high - dim.low for dim in ranges), default=0
    )


def _compute_batch_ranges(batches: Batches) -> Batches:
    for batch in batches:
        lengths = get_valid_vector_lengths(batch["vector"])
        for size in np.unique(lengths[lengths > 0]).tolist():
            matrix = to_matrix(batch["vector"].filter(lengths == size))
            columns = np.broadcast_arrays(
                size,
                len(matrix),
                np.arange(size),
                matrix.min(axis=0),
                matrix.max(axis=0),
            )
            yield pa.record_batch(
                list(map(np.ascontiguousarray, columns)),
                ["size", "count", "axis", "low", "high"],
            )


def _compute_partition_products(
    batches: Batches, lows: np.ndarray, bits: int
) -> Batches:
    limbs = np.zeros(
        (2 * (bits - 1) // LIMB_BITS + 1, len(lows) + 1, len(lows) + 1), np.int64
    )
    for batch in batches:
        vectors = batch["vector"].filter(
            get_valid_vector_lengths(batch["vector"]) == len(lows)
        )
        for start in range(0, len(vectors), BLOCK_ROWS):
            shifted = (to_matrix(vectors[start : start + BLOCK_ROWS]) - lows).view(
                np.uint64
            )
            accumulate_cross_products(
                limbs, to_bit_planes(np.insert(shifted, 0, 1, axis=1), bits)
            )
    for limb, products in enumerate(limbs):
        i, j = np.nonzero(np.triu(products))
        yield pa.record_batch(
            {"limb": np.full(len(i), limb), "i": i, "j": j, "value": products[i, j]}
        )
