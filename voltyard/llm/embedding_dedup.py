"""Near-duplicate embedding detection using sorted random-projection LSH passes (Charikar 2002).

In each pass, a vector's *signature* is the concatenated sign bits of its dot products with 64 random directions.
Vectors at a small angle usually agree on the leading bits, so sorting by signature places them close together.
Each vector is compared with a sliding window of neighbours in that order, and the pairs from all passes are unioned.
Vectors with a common direction also share signature prefixes, so a *bucket* (vectors with the same prefix) may be far
larger than a window. Such buckets use a *wide* window. Vectors whose buckets exceed that too are *dense*: they are
mean-centred to remove the common direction, then sorted again in additional passes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from voltyard.llm.arrays import to_list_array, lengths_to_offsets
from voltyard.llm.components import connected_components
from voltyard.llm.connections import UnionFind
from voltyard.llm.offsets import (
    LOCAL_OFFSET_SCHEMA,
    with_global_offsets,
    with_local_offsets,
)
from voltyard.llm.tasks import map_batches, map_groups, map_values
from voltyard.operators.joins import broadcast_if_small, union_by_name, summary_to_join
from voltyard.session import materialize

SIGNATURE_BITS = 64
# Limits shuffle size: a shuffle carries one copy of the vectors per pass.
PASSES_PER_SHUFFLE = 3
WINDOWS_PER_BLOCK = 8
# Size of the wide window as a multiple of the regular window.
WIDENING_FACTOR = 16
# Number of vectors compared with their windows in one matrix multiplication.
STRIP_ROWS = 128
# Pass planning for dense vectors excludes this fraction of them, those least likely to collide with a match.
HARDEST_FRACTION = 0.05
# Prevents floating-point rounding from dropping a pair whose cosine equals the threshold.
COSINE_TOLERANCE = 1e-15
# An angle computed from a cosine near 1 is far less precise than the cosine itself.
ANGLE_TOLERANCE = 1e-6

_BUCKET_KEY = ["space", "pass_no", "prefix"]
_PAIR_SCHEMA = (
    "vec_id long, other_id long, cosine double, copies long, other_copies long"
)


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors (``vec_id``, ``embedding``, ``label``) of equal label and dimension with cosine >= ``threshold``.

    Cosines are computed in double precision, and no link falls below the threshold. Each label gets enough passes for
    a pair exactly at the threshold to share a bucket with probability ``recall``; closer pairs have higher recall.
    For a label's dense vectors, the pass count and the mean are estimated from about ``sample_size`` of them, and all
    of them are then sorted and compared. A *large component* (``crowd_id``), one too large for the window, is compared
    with every vector that could match it, so all links of its members are found and counted.

    A vector has no links if its id or label is null, or if it is null, empty, zero or has a null or non-finite
    element. Rows with the same id are reduced to their minimum valid vector. Other columns are not read.
    Empty input produces no rows.
    """

    threshold: float = 0.93
    window: int = 256
    recall: float = 0.9999
    seed: int = 0
    sample_size: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and the window must be positive"
            )
        if self.sample_size < 64:
            raise ValueError(
                "a sample of fewer than 64 vectors cannot tell how many passes are needed"
            )

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each row."""
        id_mapping, vectors = _deduplicate_exact_vectors(embeddings)
        ranks = self._ranks(vectors, self._plans_by_size(vectors))
        pairs = materialize(self._pairs(vectors, ranks, self.window, thin_crowds=True))
        components = connected_components(pairs.select("vec_id", "other_id")).toDF(
            "vec_id", "component_id"
        )
        large_members = materialize(self._crowd_members(components))
        remaining = vectors
        extra_edges = []
        count_dfs = []
        if not large_members.isEmpty():
            large_members = broadcast_if_small(large_members)
            exact_counts = materialize(
                self._count_with_crowds(vectors.join(large_members, "vec_id", "left"))
            )
            extra_edges.append(
                exact_counts.filter("guest").select(
                    "vec_id", col("crowd_id").alias("component_id")
                )
            )
            count_dfs.append(exact_counts.select("vec_id", "partners"))
            pairs, remaining = (
                df.join(large_members, "vec_id", "left_anti") for df in (pairs, vectors)
            )
        large_buckets = materialize(
            ranks.groupBy(*_BUCKET_KEY).count().filter(col("count") > self.window + 1)
        )
        if not large_buckets.isEmpty():
            new_pairs = materialize(
                self._pairs_in_runs(remaining, ranks, large_buckets).join(
                    pairs, ["vec_id", "other_id"], "left_anti"
                )
            )
            extra_edges.append(
                new_pairs.select("other_id", "vec_id").toDF("vec_id", "component_id")
            )
            pairs = union_by_name(pairs, new_pairs)
        if extra_edges and not union_by_name(*extra_edges).isEmpty():
            components = connected_components(
                union_by_name(components, *extra_edges)
            ).toDF("vec_id", "component_id")

        endpoints = pairs.select("vec_id", col("other_copies").alias("partners")).union(
            pairs.select("other_id", "copies")
        )
        link_counts = (
            union_by_name(endpoints, *count_dfs)
            .groupBy("vec_id")
            .agg(F.sum("partners").alias("partners"))
        )
        n_links = coalesce("partners", lit(0)) + col("copies") - 1
        assignments = vectors.join(components, "vec_id", "left").join(
            link_counts, "vec_id", "left"
        )
        assignments = assignments.withColumn(
            "component_id", coalesce("component_id", "vec_id")
        )
        assignments = materialize(
            assignments.select(
                col("vec_id").alias("first_id"),
                n_links.alias("n_links"),
                "component_id",
            )
        )
        result = embeddings.select(col("vec_id").cast("long")).join(
            id_mapping.join(assignments, "first_id"), "vec_id", "left"
        )
        component_id = coalesce("component_id", "vec_id")
        return result.select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    def pairs(self, embeddings: DataFrame) -> DataFrame:
        """Return the matching pairs that share a window: ``vec_id`` < ``other_id``, and ``cosine``.

        Exact duplicates are represented by their smallest id. The number of pairs is bounded, so some links in large
        components and oversized buckets are omitted. ``groups`` counts those too.
        """
        _, vectors = _deduplicate_exact_vectors(embeddings)
        pairs = self._pairs(
            vectors, self._ranks(vectors, self._plans_by_size(vectors)), self.window
        )
        return pairs.select("vec_id", "other_id", "cosine")

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes required for a label with ``num_vectors`` vectors."""
        bit_collision_prob = 1 - math.acos(self.threshold) / math.pi
        return self._passes_to_meet(
            bit_collision_prob ** self._prefix_bits(num_vectors)
        )

    @property
    def _crowd_size(self) -> int:
        return self.window // 4 + 2

    @property
    def _wide_window(self) -> int:
        return self.window * WIDENING_FACTOR

    def _passes_to_meet(self, collision_prob: float) -> int:
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
        )

    def _prefix_bits(self, num_vectors: int) -> int:
        """Return the prefix length at which a bucket of uniformly distributed vectors fits in one window."""
        return math.ceil(math.log2(max(num_vectors / self.window, 1)))

    def _plans_by_size(self, vectors: DataFrame) -> DataFrame:
        """Plan ``passes`` and prefix ``bits`` for each ``space`` from its row count, leaving ``centre`` null."""

        def build_plans(sizes: pa.Array) -> pa.Array:
            plans = [
                (self.passes(size), self._prefix_bits(size))
                for size in sizes.to_pylist()
            ]
            return pa.array(
                plans, pa.struct({"passes": pa.int32(), "bits": pa.int32()})
            )

        sizes = vectors.groupBy("space").count()
        plans = sizes.select(
            "space",
            map_values(col("count"), build_plans, "passes int, bits int").alias("plan"),
        )
        return plans.selectExpr(
            "space", "plan.*", "CAST(NULL AS array<double>) AS centre"
        )

    def _plans_by_sample(self, dense_vectors: DataFrame) -> DataFrame:
        """Plan each ``space`` of dense vectors from a sample, including the ``centre`` to subtract before hashing."""
        with_counts = dense_vectors.join(
            broadcast_if_small(materialize(dense_vectors.groupBy("space").count())),
            "space",
        )
        sample = with_counts.filter(
            pmod(xxhash64(lit(self.seed), "vec_id"), "count") < self.sample_size
        )
        return map_groups(
            sample,
            ["space"],
            self._plan,
            "space string, passes long, bits long, centre array<double>",
        )

    def _plan(self, sample: pa.Table) -> pa.Table:
        """Estimate the prefix length at which a vector's non-matching collisions fit in the windows on its two sides.

        The pass count follows from the probability that a match at the threshold shares a prefix of that length.
        """
        normalized = _normalize_rows(
            sample.sort_by("vec_id")["embedding"].combine_chunks()
        )
        num_vectors = sample["count"][0].as_py()
        centroid = normalized.mean(axis=0)
        distances = np.linalg.norm(normalized - centroid, axis=1).clip(COSINE_TOLERANCE)
        directions = (normalized - centroid) / distances[:, None]
        bit_collision_probs = (
            1 - np.arccos((directions @ directions.T).clip(-1, 1)) / math.pi
        )
        false_positive_probs = (
            normalized @ normalized.T < self.threshold - COSINE_TOLERANCE
        ).astype(float)
        bits = np.zeros(len(normalized), int)
        for _ in range(SIGNATURE_BITS):
            bits += (
                num_vectors * false_positive_probs.mean(axis=1) > 2 * self._wide_window
            )
            false_positive_probs *= bit_collision_probs
        bits = np.maximum(bits, num_vectors > self._wide_window + 1)
        # Centring widens the angle to a match. Cap it at a right angle, where bits agree only by chance.
        match_angles = np.arccos((1 - (1 - self.threshold) / distances**2).clip(0))
        passes = self._passes_to_meet(
            np.quantile((1 - match_angles / math.pi) ** bits, HARDEST_FRACTION)
        )
        return pa.table(
            {
                "space": sample["space"][:1],
                "passes": [passes],
                "bits": [bits.max()],
                "centre": [centroid],
            }
        )

    def _pairs(
        self,
        vectors: DataFrame,
        ranks: DataFrame,
        window: int,
        thin_crowds: bool = False,
    ) -> DataFrame:
        block_rows = window * WINDOWS_PER_BLOCK
        block = expr(f"position DIV {block_rows:d}")
        # Blocks overlap: the first window of each block is replicated to the end of the previous block.
        blocks = when(col("position") % block_rows < window, array(block, block - 1))
        compare = partial(self._compare, window=window, thin_crowds=thin_crowds)
        pair_dfs = []
        for first_pass in range(
            0, (ranks.agg(F.max("pass_no")).first()[0] or 0) + 1, PASSES_PER_SHUFFLE
        ):
            pass_ranks = ranks.filter(
                col("pass_no").between(first_pass, first_pass + PASSES_PER_SHUFFLE - 1)
            )
            rows = vectors.join(
                pass_ranks.select("vec_id", "pass_no", "position"), "vec_id"
            )
            rows = rows.select(
                "*",
                posexplode(blocks.otherwise(array(block))).alias("borrowed", "block"),
            )
            pair_dfs.append(
                materialize(
                    map_groups(
                        rows, ["block", "pass_no", "space"], compare, _PAIR_SCHEMA
                    )
                )
            )
        grouped_pairs = union_by_name(*pair_dfs).groupBy(
            "vec_id", "other_id", "copies", "other_copies"
        )
        return grouped_pairs.agg(F.max("cosine").alias("cosine"))

    def _ranks(self, vectors: DataFrame, plans: DataFrame) -> DataFrame:
        """Return each vector's ``position`` and ``prefix`` per pass. Only signatures are sorted; ids break ties."""
        plans = materialize(plans)
        plans_size = plans.agg(
            count("*") + zeroifnull(F.sum(array_size("centre")))
        ).first()[0]
        signatures = map_values(
            struct("embedding", "centre", "passes"), self._sign, "array<long>"
        )
        keys = vectors.join(broadcast_if_small(plans, plans_size), "space").withColumn(
            "signatures", signatures
        )
        keys = keys.select(
            "space",
            "vec_id",
            "bits",
            posexplode("signatures").alias("pass_no", "signature"),
        )
        sort_cols = ["pass_no", "space", "signature", "vec_id"]
        prefix = expr(
            f"if(bits = 0, 0, shiftright(signature, CAST({SIGNATURE_BITS} - bits AS int)))"
        )
        sorted_keys = keys.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        sorted_keys = sorted_keys.withColumn("prefix", prefix).selectExpr(
            "vec_id", *_BUCKET_KEY, "1 one"
        )
        schema = f"vec_id long, space string, pass_no int, prefix long, one int, {LOCAL_OFFSET_SCHEMA}"
        return with_global_offsets(
            map_batches(sorted_keys, partial(with_local_offsets, size="one"), schema),
            "one",
        )

    def _sign(self, structs: pa.Array) -> pa.Array:
        embeddings, centroids, passes = structs.flatten()
        dims = pc.list_value_length(embeddings).to_numpy()
        passes = passes.to_numpy()
        offsets = lengths_to_offsets(passes)
        signatures = np.empty(offsets[-1], np.int64)
        for dim, num_passes in set(zip(dims.tolist(), passes.tolist())):
            indices = np.flatnonzero((dims == dim) & (passes == num_passes))
            points = _normalize_rows(embeddings.take(indices))
            if not centroids.null_count:
                points -= (
                    centroids.take(indices).flatten().to_numpy().reshape(points.shape)
                )
            for pass_no in range(num_passes):
                directions = np.random.default_rng(
                    [self.seed, pass_no]
                ).standard_normal((dim, SIGNATURE_BITS))
                signatures[offsets[indices] + pass_no] = np.packbits(
                    points @ directions > 0
                ).view(">i8")
        return to_list_array(signatures, offsets)

    def _compare(
        self, block: pa.Table, window: int, thin_crowds: bool = False
    ) -> pa.Table:
        """Return the verified pairs between each non-replicated vector in a block and the window that follows it.

        With ``thin_crowds``, a large component emits only a spanning tree, keeping it connected until it is counted.
        """
        block = block.sort_by("position")
        normalized = _normalize_rows(block["embedding"].combine_chunks())
        num_owned = block.num_rows - pc.sum(block["borrowed"]).as_py()
        # Prefilter in single precision, which is twice as fast. The tolerance ensures that no match is discarded.
        normalized_f32 = normalized.astype(np.float32)
        tolerance = (normalized.shape[1] + 4) * np.finfo(np.float32).eps
        edges = [np.empty((0, 2), int)]
        cosines = [np.empty(0)]
        for start in range(0, num_owned, STRIP_ROWS):
            neighbours = slice(start, start + STRIP_ROWS + window)
            approx_scores = (
                normalized_f32[start : min(start + STRIP_ROWS, num_owned)]
                @ normalized_f32[neighbours].T
            )
            np.fill_diagonal(approx_scores, -1)
            candidates = start + np.flatnonzero(
                approx_scores.max(axis=1) >= self.threshold - tolerance
            )
            if len(candidates):
                scores = normalized[candidates] @ normalized[neighbours].T
                row, column = np.nonzero(scores >= self.threshold - COSINE_TOLERANCE)
                left, right = candidates[row], start + column
                in_window = (left < right) & (right <= left + window)
                edges.append(np.column_stack([left, right])[in_window])
                cosines.append(scores[row, column][in_window])
        edges = np.concatenate(edges)
        cosines = np.concatenate(cosines)
        if thin_crowds:
            edges = self._thinned(edges, block.num_rows)
            cosines = pa.nulls(len(edges), pa.float64())
        ids = block["vec_id"].to_numpy()
        copies = block["copies"].to_numpy()
        left, right = np.take_along_axis(edges, ids[edges].argsort(axis=1), axis=1).T
        columns = [ids[left], ids[right], cosines, copies[left], copies[right]]
        return pa.table(
            columns, ["vec_id", "other_id", "cosine", "copies", "other_copies"]
        )

    def _thinned(self, edges: np.ndarray, num_nodes: int) -> np.ndarray:
        union_find = UnionFind(num_nodes)
        union_find.add(edges)
        roots = union_find.roots(np.arange(num_nodes))
        forest = union_find.forest()
        in_large_component = np.bincount(roots)[roots] >= self._crowd_size
        return np.concatenate(
            [
                edges[~in_large_component[edges[:, 0]]],
                forest[in_large_component[forest[:, 0]]],
            ]
        )

    def _pairs_in_runs(
        self, vectors: DataFrame, ranks: DataFrame, large_buckets: DataFrame
    ) -> DataFrame:
        """Find links among ``vectors`` (those outside large components) that share one of the ``large_buckets``.

        A bucket that fits the wide window needs no second sort. It is skipped if all its vectors are dense, since the
        dense passes already cover those pairs.
        """
        bucket_ranks = ranks.select("vec_id", "position", *_BUCKET_KEY).join(
            broadcast_if_small(large_buckets), _BUCKET_KEY
        )
        fits_window = col("count") <= self._wide_window + 1
        pair_dfs = []
        wide_ranks = bucket_ranks.filter(fits_window)
        if not large_buckets.filter(~fits_window).isEmpty():
            dense = materialize(
                vectors.join(
                    bucket_ranks.filter(~fits_window).select("vec_id").distinct(),
                    "vec_id",
                )
            )
            pair_dfs.append(
                self._pairs(
                    dense,
                    self._ranks(dense, self._plans_by_sample(dense)),
                    self._wide_window,
                )
            )
            non_dense_ids = vectors.select("vec_id").join(dense, "vec_id", "left_anti")
            wide_ranks = wide_ranks.join(
                wide_ranks.join(non_dense_ids, "vec_id")
                .select(*_BUCKET_KEY)
                .distinct(),
                _BUCKET_KEY,
            )
        rows = vectors.join(wide_ranks.drop("space"), "vec_id").withColumn(
            "borrowed", lit(0)
        )
        pair_dfs.append(
            map_groups(
                rows,
                _BUCKET_KEY,
                partial(self._compare, window=self._wide_window),
                _PAIR_SCHEMA,
            )
        )
        return union_by_name(*pair_dfs).drop("cosine").distinct()

    def _crowd_members(self, components: DataFrame) -> DataFrame:
        """Return ``vec_id`` and ``crowd_id`` for each vector in a large component."""
        sizes = components.groupBy("component_id").count()
        large_components = sizes.filter(col("count") + 1 >= self._crowd_size).select(
            "component_id"
        )
        non_roots = components.join(
            broadcast_if_small(large_components), "component_id"
        ).select("vec_id", "component_id")
        return non_roots.union(
            large_components.select("component_id", "component_id")
        ).toDF("vec_id", "crowd_id")

    def _count_with_crowds(self, vectors: DataFrame) -> DataFrame:
        """Return partial link counts (``partners``) for links touching a large component, without generating pairs.

        Vectors within half the threshold angle of the component's centroid are all linked to each other, so a sum is
        enough for this *core*. The other members and nearby non-members are compared with all members in tiles, which
        return only counts. A row with ``guest`` set marks a non-member linked to the component ``crowd_id``.
        """
        members = vectors.filter("crowd_id IS NOT NULL")
        values = members.select(
            "space", "crowd_id", posexplode("embedding").alias("axis", "value")
        )
        means = values.groupBy("space", "crowd_id", "axis").agg(
            avg("value").alias("value")
        )
        centroid = sort_array(collect_list(struct("axis", "value")))["value"]
        centroids = materialize(
            means.groupBy("space", "crowd_id").agg(centroid.alias("centre"))
        )
        angle = map_values(struct("embedding", "centre"), _compute_angles, "double")
        core = col("angle") <= math.acos(self.threshold) / 2 - ANGLE_TOLERANCE
        members = (
            members.join(centroids, ["space", "crowd_id"])
            .withColumn("angle", angle)
            .drop("space", "centre")
        )
        members = materialize(members.withColumns({"core": core, "guest": lit(False)}))

        core = members.filter("core")
        core_counts = core.join(
            summary_to_join(core, ["crowd_id"], F.sum("copies").alias("core_copies")),
            "crowd_id",
        )
        core_counts = core_counts.selectExpr(
            "vec_id", "crowd_id", "guest", "core_copies - copies AS partners"
        )
        component_bounds = centroids.join(
            members.groupBy("crowd_id").agg(F.max("angle").alias("radius")), "crowd_id"
        )
        candidates = self._guests(vectors, component_bounds).withColumns(
            {"core": lit(False), "guest": lit(True)}
        )
        members = members.drop("angle")
        non_core = union_by_name(members.filter("NOT core"), candidates)
        schema = "vec_id long, crowd_id long, guest boolean, partners long"
        return union_by_name(
            core_counts,
            self._in_tiles(non_core, members, "crowd_id", self._count_in_tile, schema),
        )

    def _guests(self, vectors: DataFrame, component_bounds: DataFrame) -> DataFrame:
        """Return the vectors outside the component ``crowd_id`` that are close enough to match one of its members.

        By the triangle inequality, such a vector lies within ``radius`` plus the threshold angle of the component's
        ``centre``. Between two large components, only the higher id probes the lower, so no link is counted twice.
        """
        centroids = component_bounds.withColumnRenamed("centre", "embedding")
        candidates = self._in_tiles(
            vectors.drop("copies"),
            centroids,
            "space",
            self._near,
            "vec_id long, crowd_id long",
        )
        return vectors.drop("space", "crowd_id").join(materialize(candidates), "vec_id")

    def _in_tiles(
        self,
        row_df: DataFrame,
        column_df: DataFrame,
        key: str,
        kernel: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` on bounded tiles that pair each row (``as_row``) once with each column of the same ``key``."""
        combined = union_by_name(
            row_df.withColumn("as_row", lit(True)),
            column_df.withColumn("as_row", lit(False)),
        )
        sides = {"row": col("as_row"), "column": ~col("as_row")}
        tile_rows = self.window * WINDOWS_PER_BLOCK
        tile_counts = (
            ceil(count_if(on_side) / tile_rows).alias(side)
            for side, on_side in sides.items()
        )
        combined = combined.join(
            summary_to_join(combined, [key], *tile_counts).filter(least(*sides) > 0),
            key,
        )
        for side, on_side in sides.items():
            hashed_tile = array(pmod(xxhash64("vec_id", "crowd_id"), side))
            all_tiles = sequence(lit(0), col(side) - 1)
            combined = combined.withColumn(
                side, explode(when(on_side, hashed_tile).otherwise(all_tiles))
            )
        return map_groups(combined, [key, *sides], kernel, schema)

    def _near(self, tile: pa.Table) -> pa.Table:
        is_row = tile["as_row"].to_numpy()
        normalized = _normalize_rows(tile["embedding"].combine_chunks())
        vectors = tile.filter(is_row)
        centroids = tile.filter(~is_row)
        max_angles = (
            centroids["radius"].to_numpy() + math.acos(self.threshold) + ANGLE_TOLERANCE
        )
        vector_idx, centroid_idx = np.nonzero(
            (normalized[is_row] @ normalized[~is_row].T >= np.cos(max_angles))
            | (max_angles >= math.pi)
        )
        candidates = pa.table(
            {
                "vec_id": vectors["vec_id"].take(vector_idx),
                "crowd_id": centroids["crowd_id"].take(centroid_idx),
            }
        )
        return candidates.filter(
            pc.greater(
                vectors["crowd_id"].take(vector_idx), candidates["crowd_id"]
            ).fill_null(True)
        )

    def _count_in_tile(self, tile: pa.Table) -> pa.Table:
        column_names = ("vec_id", "copies", "core", "guest", "as_row")
        ids, copies, is_core, is_external, is_row = (
            tile[name].to_numpy() for name in column_names
        )
        normalized = _normalize_rows(tile["embedding"].combine_chunks())
        linked = (
            normalized[is_row] @ normalized[~is_row].T
            >= self.threshold - COSINE_TOLERANCE
        ) & (ids[is_row, None] != ids[~is_row])
        link_counts = np.empty(len(ids), np.int64)
        link_counts[is_row] = linked @ copies[~is_row]
        # Avoid double counting: a non-core member already counts its links to other members on the row side.
        link_counts[~is_row] = copies[is_row] @ (
            linked & (is_external[is_row, None] | is_core[~is_row])
        )
        result = tile.select(["vec_id", "crowd_id", "guest"]).append_column(
            "partners", pa.array(link_counts)
        )
        return result.filter(link_counts > 0)


def _deduplicate_exact_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from each valid ``vec_id`` to its canonical ``first_id``, and the distinct vectors with counts.

    A ``space`` combines a label and a dimension. Only vectors in the same space are compared.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    valid_df = embeddings.dropna(subset=["vec_id", "label"]).filter(
        is_finite & exists(embedding, lambda value: value != 0)
    )
    vector = struct(
        concat_ws(" ", F.size(embedding), col("label").cast("string")).alias("space"),
        embedding,
    )
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )
    by_id = materialize(
        by_id.withColumn(
            "print", struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
        )
    )
    canonical_ids = summary_to_join(
        by_id, ["print"], F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    vectors = by_id.join(
        canonical_ids.select(col("first_id").alias("vec_id"), "copies"), "vec_id"
    )
    id_mapping = by_id.join(canonical_ids, "print").select("vec_id", "first_id")
    return id_mapping, materialize(vectors.select("vec_id", "vector.*", "copies"))


def _compute_angles(pairs: pa.Array) -> pa.Array:
    """Return the angle between the two vectors of each struct. A zero vector gets the maximum angle, pi."""
    left, right = pairs.flatten()
    dims = pc.list_value_length(left).to_numpy()
    cosines = np.empty(len(pairs))
    for dim in np.unique(dims):
        mask = dims == dim
        cosines[mask] = (
            _normalize_rows(left.filter(mask)) * _normalize_rows(right.filter(mask))
        ).sum(axis=1)
    return pa.array(np.arccos(np.nan_to_num(cosines, nan=-1).clip(-1, 1)))


def _normalize_rows(embeddings: pa.Array) -> np.ndarray:
    rows = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    # Scale first so that squaring very large or very small elements does not overflow or underflow.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
