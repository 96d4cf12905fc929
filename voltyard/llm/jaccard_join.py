"""An exact similarity join on word shingles, implemented as a metric-space join on the Jaccard distance.

Each candidate group (see ``find_candidate_groups``) starts as one region. Pivots partition a region into Voronoi cells,
and each cell becomes a new region (see ``voronoi``; Jacox and Samet 2008). A cell's own documents are its *hosts*;
documents near a boundary are replicated to the neighbouring cell as *guests*. Large regions are partitioned across
many tasks, while a region that fits in a single task is joined locally.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from voltyard.llm.arrays import run_offsets, mix64, rebatch_by_text_size
from voltyard.llm.components import connected_components
from voltyard.llm.connections import UnionFind
from voltyard.llm.families import find_candidate_groups, count_shingles
from voltyard.llm.tasks import Batches, map_batches, map_groups
from voltyard.llm.text import compute_shingle_sets, sanitize_text
from voltyard.llm.voronoi import (
    PIVOTS,
    Region,
    Sets,
    all_links,
    compare_to_pivots,
    spanning_links,
    split,
)
from voltyard.operators.joins import broadcast_if_small, union_by_name
from voltyard.session import materialize

EDGE_SCHEMA = "doc_id long, other_id long"
SPLIT_SCHEMA = "region long, cell long, doc_id long, text string, weight long, host boolean, core boolean, other_id long"
# Per-row overhead added to the text size, which limits the number of very short texts in one task.
ROW_BYTES = 4096
# Tiling replicates a region once per host block. Up to this many blocks, that is cheaper than the boundary
# replication of a split.
MAX_TILE_ROWS = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a single
    shingle. Null texts, texts without words and rows with a null ``doc_id`` never match. Rows that share a ``doc_id``
    are treated as one document with the matches of all its texts. Only ``doc_id`` and ``text`` are read. Texts are
    never truncated, and shingles are compared by their 64-bit hashes. Empty input produces empty output.

    Each task processes ``task_bytes`` of a region. Once few hosts remain, or after ``max_depth`` distributed splits, a
    larger region is divided into tiles that are joined locally. These settings affect the plan but never the result.
    """

    width: int = 5
    similarity: float = 0.75
    task_bytes: int = 2 << 20
    max_depth: int = 4

    def __post_init__(self):
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "width must be positive, and similarity above 0 and at most 1"
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return each similar pair once, with ``doc_id`` < ``other_id``.

        A group of n duplicates produces about n^2 / 2 pairs; use ``groups`` to avoid enumerating them.
        """
        _, edges = self._links(docs, spanning=False)
        ordered_ids = [
            least(*edges.columns).alias("doc_id"),
            greatest(*edges.columns).alias("other_id"),
        ]
        return edges.filter("doc_id != other_id").select(*ordered_ids).distinct()

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the document's connected component, or its own id if it has no match.
        """
        shingle_counts, edges = self._links(docs, spanning=True)
        components = connected_components(edges).toDF("doc_id", "component_id")
        return shingle_counts.join(components, "doc_id", "left").withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, returning one row per id with all input columns."""
        _, edges = self._links(docs, spanning=True)
        near_duplicate_ids = connected_components(edges).select(
            col("node").alias("doc_id")
        )
        deduplicated = docs.join(
            broadcast_if_small(near_duplicate_ids), "doc_id", "left_anti"
        )
        repeated_ids = (
            docs.groupBy("doc_id")
            .count()
            .filter("count > 1 AND doc_id IS NOT NULL")
            .select("doc_id")
        )
        if not repeated_ids.isEmpty():
            repeated_ids = broadcast_if_small(repeated_ids)
            rows_by_id = deduplicated.join(repeated_ids, "doc_id", "left_semi").groupBy(
                "doc_id"
            )
            canonical_rows = rows_by_id.agg(
                min_by(struct("*"), sanitize_text()).alias("row")
            ).select("row.*")
            deduplicated = deduplicated.join(
                repeated_ids, "doc_id", "left_anti"
            ).unionByName(canonical_rows)
        return deduplicated.select(*(f"`{name}`" for name in docs.columns))

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def _links(self, docs: DataFrame, spanning: bool) -> tuple[DataFrame, DataFrame]:
        """Return the size of each shingle set and the edges between similar documents.

        With ``spanning``, return only enough edges to preserve the connected components.
        """
        docs = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        shingle_counts, common_shingles = count_shingles(docs, self.width)
        docs = docs.filter(col("doc_id").isNotNull())
        candidates = broadcast_if_small(
            find_candidate_groups(
                docs, shingle_counts, common_shingles, self.width, self._threshold
            )
        )
        members = materialize(
            docs.join(candidates, "doc_id").select(
                col("family").alias("region"),
                "doc_id",
                "text",
                (octet_length("text").cast("long") + ROW_BYTES).alias("weight"),
                lit(True).alias("host"),
                lit(False).alias("core"),
            )
        )
        edge_dfs = []
        tile_dfs = []
        should_split = col("host_blocks") > MAX_TILE_ROWS
        for depth in range(self.max_depth + 1):
            region_stats = materialize(self._measure(members, spanning))
            is_host = when(col("by_rim"), ~col("core")).otherwise(col("host"))
            members = members.join(
                broadcast_if_small(region_stats), "region"
            ).withColumn("host", is_host)
            if depth == self.max_depth or region_stats.filter(should_split).isEmpty():
                tile_dfs.append(_split_into_tiles(members))
                break
            tile_dfs.append(_split_into_tiles(members.filter(~should_split)))
            split_result = materialize(
                self._split_in_blocks(members.filter(should_split), spanning)
            )
            edge_dfs.append(
                split_result.filter("other_id IS NOT NULL").select("doc_id", "other_id")
            )
            members = split_result.filter("other_id IS NULL").drop("other_id")
        tiles = (
            union_by_name(*tile_dfs)
            .repartition("region")
            .sortWithinPartitions("region")
        )
        edge_dfs.append(
            map_batches(tiles, partial(self._finish, spanning=spanning), EDGE_SCHEMA)
        )
        return shingle_counts, materialize(union_by_name(*edge_dfs))

    def _measure(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Return the regions that may still produce edges, with their choice of hosts and task-sized block counts."""
        weight = col("weight")
        is_host = col("host")
        is_rim = ~col("core")
        totals = members.groupBy("region").agg(
            count("*").alias("members"),
            F.sum(weight).alias("weight"),
            F.sum(when(is_host, weight).otherwise(0)).alias("hosts"),
            F.sum(when(is_rim, weight).otherwise(0)).alias("rim"),
        )
        use_rim_as_hosts = lit(spanning) & (col("rim") < col("hosts"))
        host_bytes = when(use_rim_as_hosts, col("rim")).otherwise(col("hosts"))

        def count_blocks(total_bytes: Column) -> Column:
            return least(ceil(total_bytes / self.task_bytes), ceil(col("members") / 2))

        return totals.filter((host_bytes > 0) & (col("members") > 1)).select(
            "region",
            use_rim_as_hosts.alias("by_rim"),
            count_blocks(weight).alias("blocks"),
            count_blocks(host_bytes).alias("host_blocks"),
        )

    def _split_in_blocks(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Partition large regions into cells, replicating the pivots to every block so that assignments are consistent.

        The result contains the cell members and the pivots' edges, which are the rows with a non-null ``other_id``.
        With ``spanning``, ``core`` flags the members known to be connected to the cell's pivot. Edges within the core
        are redundant, so the remaining members (the *rim*) become the hosts if they are smaller in total size.
        """
        members = members.withColumn("draw", _member_hash())
        pivots = (
            members.filter("host")
            .groupBy("region", "blocks", pmod("draw", lit(PIVOTS)).alias("seat"))
            .agg(
                min_by(
                    struct("draw", "doc_id", "text", "weight", "host"), "draw"
                ).alias("pivot")
            )
            .select("region", _each("blocks").alias("block"), "seat", "pivot.*")
        )
        block_members = members.select(
            "region",
            _assign_random_block("blocks").alias("block"),
            "draw",
            "doc_id",
            "text",
            "weight",
            "host",
        )
        split_block = partial(self._split_block, spanning=spanning)
        split_result = map_groups(
            union_by_name(pivots, block_members),
            ["region", "block"],
            split_block,
            SPLIT_SCHEMA,
        )
        return split_result.withColumn("region", xxhash64("region", "cell")).drop(
            "cell"
        )

    def _split_block(self, block: pa.Table, spanning: bool) -> pa.Table:
        block = block.sort_by("seat")
        num_pivots = block.num_rows - block["seat"].null_count
        hashes = block["draw"].to_numpy()
        block = block.filter(
            (np.arange(len(hashes)) < num_pivots)
            | ~np.isin(hashes, hashes[:num_pivots])
        )
        shingle_sets = Sets(
            *compute_shingle_sets(block["text"].combine_chunks(), self.width)
        )
        edges, distances = compare_to_pivots(
            shingle_sets, np.arange(num_pivots), self._threshold
        )
        cells = split(
            distances,
            block["host"].to_numpy(),
            np.arange(num_pivots),
            self._threshold,
            spanning,
        )
        core_masks = [np.zeros_like(cell.hosts) for cell in cells]
        if spanning:
            union_find = UnionFind(block.num_rows)
            union_find.add(edges)
            edges = union_find.forest()
            roots = union_find.roots(np.arange(block.num_rows))
            # The outer cell has no pivot of its own, so it uses the first pivot's component as its core.
            core_masks = [
                roots[cell.members] == roots[max(cell.number, 0)] for cell in cells
            ]
        id_pairs = block["doc_id"].to_numpy()[edges]
        tables = [pa.table({"doc_id": id_pairs[:, 0], "other_id": id_pairs[:, 1]})]
        for cell, core_mask in zip(cells, core_masks):
            passthrough_columns = {
                name: block[name].take(cell.members)
                for name in ("region", "doc_id", "text", "weight")
            }
            cell_ids = np.full(len(cell.members), cell.number)
            tables.append(
                pa.table(
                    {
                        **passthrough_columns,
                        "host": cell.hosts,
                        "core": core_mask,
                        "cell": cell_ids,
                    }
                )
            )
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    def _finish(self, batches: Batches, spanning: bool) -> Batches:
        find_edges = spanning_links if spanning else all_links
        threshold = self._threshold
        for batch in _rebatch_by_region(batches):
            doc_ids, is_host = batch["doc_id"].to_numpy(), batch["host"].to_numpy(
                zero_copy_only=False
            )
            region_ids = batch["region"].to_numpy()
            shuffled_indices = np.split(
                np.lexsort((mix64(doc_ids.view(np.uint64)), region_ids)),
                run_offsets(region_ids)[1:-1],
            )
            regions = [
                Region(members, is_host[members]) for members in shuffled_indices
            ]
            id_pairs = doc_ids[
                find_edges(
                    Sets(*compute_shingle_sets(batch["text"], self.width)),
                    regions,
                    threshold,
                )
            ]
            yield pa.record_batch(
                {"doc_id": id_pairs[:, 0], "other_id": id_pairs[:, 1]}
            )


def _member_hash() -> Column:
    """Return a deterministic pseudorandom hash for each member of a region."""
    return xxhash64("region", "doc_id", "text")


def _assign_random_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("draw"), col(num_blocks_col))


def _each(num_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(num_blocks_col) - 1))


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Split regions into task-sized tiles.

    Small regions pass through unchanged. Large ones become the cross product of their host blocks and member blocks.
    """
    small_regions = members.filter("blocks = 1").select(
        "region", "doc_id", "text", "host"
    )
    large_regions = members.filter("blocks > 1").withColumn("draw", _member_hash())
    hosts = large_regions.filter("host").withColumns(
        {"row": _assign_random_block("host_blocks"), "column": _each("blocks")}
    )
    guests = large_regions.withColumns(
        {
            "row": _each("host_blocks"),
            "column": _assign_random_block("blocks"),
            "host": lit(False),
        }
    )
    tiles = hosts.unionByName(guests).withColumn(
        "region", xxhash64("region", "row", "column")
    )
    return small_regions.unionByName(tiles.select(*small_regions.columns))


def _rebatch_by_region(batches: Batches) -> Batches:
    """Regroup rows sorted by region into small batches, without splitting any region across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_text_size(batches):
        combined = pa.concat_batches([*pending, batch])
        last_region_start = run_offsets(combined["region"].to_numpy())[-2]
        if last_region_start:
            yield combined[:last_region_start]
        pending = [combined[last_region_start:]]
    yield from pending
