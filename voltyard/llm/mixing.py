"""Block-level sampling of sources to match target mixture weights.

Each source's documents are concatenated in pseudorandom order and split into blocks with a fixed number of words.
The output is a series of shards with a fixed number of slots. A multinomial sample sets each source's slot count per
shard, a permutation of the source's block numbers assigns blocks to those slots, and a join on the block number
attaches the documents. The result is deterministic for a given seed and independent of partitioning.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from voltyard.llm.arrays import GOLDEN_RATIO_64, concat_ranges, mix64
from voltyard.llm.tasks import Batches, map_batches
from voltyard.llm.text import TextBytes, map_text_batches
from voltyard.session import materialize, get_shuffle_partitions

FEISTEL_ROUNDS = 6
# One task samples all shards in a cycle. Together, those shards contain each source's exact share.
SHARDS_PER_CYCLE = 16

Source = str | None


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = sorted(
        (name for name in sizes if weights.get(name, 0) > 0),
        key=lambda name: sizes[name] / weights[name],
    )
    remaining_weight = sum(weights[name] for name in active_sources)
    for name in active_sources:
        targets[name] = float(
            min(total * weights[name] / remaining_weight, max_epochs * sizes[name])
        )
        total = total - targets[name]
        remaining_weight = remaining_weight - weights[name]
    return targets


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` defined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range. Any task can
    therefore evaluate any position without materializing the permutation.
    """
    positions = indices.astype(np.uint64)
    counts = counts.astype(np.uint64)
    half_bits = ((np.frexp(counts.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = positions[pending] >> bits
        right = positions[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = key + GOLDEN_RATIO_64
            left, right = right, left ^ (mix64(right + key) & mask)
        positions[pending] = left << bits | right
        pending = pending[positions[pending] >= counts[pending]]
    return positions.astype(np.int64)


def sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample ``num_slots`` from a multinomial weighted by ``capacities``, resampling any draws over capacity."""
    counts = np.zeros_like(capacities)
    while shortfall := min(num_slots, capacities.sum()) - counts.sum():
        available = capacities - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts


@dataclass(frozen=True)
class BlockSchedule:
    """Assignment of blocks to slots. ``sizes`` and ``quotas`` are the available and target word counts per source."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    SLOTS = "shard long, slot long, source_no long, epoch long, block long, words long"

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def slots(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_words)

    @property
    def cycles(self) -> int:
        return -(-int(self.slots.sum()) // (self.shard_blocks * SHARDS_PER_CYCLE))

    def shards(self, cycle: int) -> Batches:
        """Yield one batch of slot assignments per shard in a cycle. Only the final shard of the mix may be partial."""
        rng = np.random.default_rng([self.seed, cycle])
        used = self._used_before(cycle)
        cycle_end = self._used_before(cycle + 1)
        for shard in range(cycle * SHARDS_PER_CYCLE, (cycle + 1) * SHARDS_PER_CYCLE):
            counts = sample_capped_multinomial(rng, self.shard_blocks, cycle_end - used)
            sources = np.repeat(np.arange(len(counts)), counts)
            slot_columns = {
                "shard": np.full(len(sources), shard),
                "slot": rng.permutation(len(sources)),
            }
            yield pa.record_batch(
                {
                    **slot_columns,
                    **self._blocks_of(sources, concat_ranges(used, counts)),
                }
            )
            used = used + counts

    def _used_before(self, cycle: int) -> np.ndarray:
        """Return the number of slots each source has filled at the start of a cycle.

        Recursively bisects the sources and splits the filled slots proportionally between the halves. Unlike rounding
        each share independently, this sums to the exact total and never decreases a count in a later cycle.
        """
        cumulative = [0, *np.cumsum(self.slots).tolist()]
        used = np.zeros(len(self.sizes), np.int64)
        stack = [
            (
                0,
                len(used),
                min(cycle * self.shard_blocks * SHARDS_PER_CYCLE, cumulative[-1]),
            )
        ]
        while stack:
            low, high, num_slots = stack.pop()
            if high - low == 1:
                used[low] = num_slots
            elif num_slots:
                middle = (low + high) // 2
                left_slots = (
                    num_slots
                    * (cumulative[middle] - cumulative[low])
                    // (cumulative[high] - cumulative[low])
                )
                stack += [
                    (low, middle, left_slots),
                    (middle, high, num_slots - left_slots),
                ]
        return used

    def _blocks_of(
        self, sources: np.ndarray, draw_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the block selected by the n-th draw from each source.

        Each epoch uses its own permutation of the full blocks and ends with the partial block. A source's final block
        is truncated to meet its quota.
        """
        sizes = self.sizes[sources]
        epoch, position = np.divmod(draw_indices, self.blocks[sources])
        full_blocks = sizes // self.block_words
        keys = mix64(
            mix64(sources.astype(np.uint64) * GOLDEN_RATIO_64 + np.uint64(self.seed))
            + epoch.astype(np.uint64)
        )
        block = position.copy()
        is_full = position < full_blocks
        block[is_full] = permute(position[is_full], full_blocks[is_full], keys[is_full])
        remaining = (
            np.minimum(self.quotas[sources] - epoch * sizes, sizes)
            - position * self.block_words
        )
        return {
            "source_no": sources,
            "epoch": epoch,
            "block": block,
            "words": np.minimum(remaining, self.block_words),
        }


class SizedCorpus:
    """Documents (``doc_id``, ``source``, ``text``) with word counts; ``sizes`` holds the total per source.

    Null is a valid source and sorts last in ``sizes``; other sources are sorted by code point. Null text has zero
    words, and long text is not truncated. Duplicate rows are counted. An empty table has no sources and produces an
    empty mix. Weights are specified per source, so the sources are collected to the driver; more than ``max_sources``
    raises ``ValueError``.
    """

    def __init__(self, docs: DataFrame, max_sources: int = 100_000):
        self.docs = docs
        word_count = map_text_batches(
            lambda texts: pa.array(np.diff(TextBytes(texts).words().offsets)), "long"
        )
        self.rows = materialize(
            docs.select(
                "doc_id",
                "source",
                _row_fingerprint().alias("print"),
                word_count.alias("size"),
            )
        )
        totals_df = self.rows.groupBy("source").agg(F.sum("size"))
        self.sizes: dict[Source, int] = dict(
            totals_df.orderBy(asc_nulls_last("source")).take(max_sources + 1)
        )
        if len(self.sizes) > max_sources:
            raise ValueError(
                f"there are more than {max_sources} sources; group them first, or raise max_sources"
            )


class CorpusMix:
    """A mix of ``total`` words (default: the corpus size), allocated across sources according to ``weights``.

    No word is sampled more than ``max_epochs`` times, and sources without a weight are excluded. Each source
    contributes its target, rounded to a whole word, and is fully consumed before any of its words are repeated.
    """

    def __init__(
        self,
        corpus: SizedCorpus,
        weights: Mapping[Source, float],
        total: float | None = None,
        max_epochs: int = 3,
        block_words: int = 2048,
        shard_blocks: int = 1024,
        seed: int = 0,
    ):
        if (
            min(max_epochs, block_words, shard_blocks) < 1
            or min([seed, total or 0, *weights.values()]) < 0
        ):
            raise ValueError(
                "sizes and epochs must be positive; weights, total and seed must not be negative"
            )
        self._corpus = corpus
        self._spark = corpus.docs.sparkSession
        sizes = np.array(list(corpus.sizes.values()), np.int64)
        self.targets = compute_capped_targets(
            corpus.sizes, weights, sizes.sum() if total is None else total, max_epochs
        )
        targets = np.array(list(self.targets.values()), float)
        self._schedule = BlockSchedule(
            sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
        )
        source_columns = {
            "source": pa.array(list(corpus.sizes), pa.string()),
            "source_no": np.arange(len(sizes)),
            "source_size": sizes,
            "target": targets,
        }
        self._layout = materialize(
            self._lay_out(self._spark.createDataFrame(pa.table(source_columns)))
        )

    def slots(self) -> DataFrame:
        """Return one row per shard slot, with its source number, ``epoch``, ``block`` and count of sampled ``words``."""
        schedule = self._schedule

        def generate_slots(batches: Batches) -> Batches:
            for batch in batches:
                for cycle in batch["id"].to_pylist():
                    yield from schedule.shards(cycle)

        num_partitions = max(
            1, min(schedule.cycles, get_shuffle_partitions(self._spark))
        )
        return map_batches(
            self._spark.range(0, schedule.cycles, 1, num_partitions),
            generate_slots,
            BlockSchedule.SLOTS,
        )

    def pieces(self) -> DataFrame:
        """Return the spans in each ``shard`` and ``slot``: ``length`` words of ``doc_id`` from word offset ``start``."""
        return self._pieces().select(
            "shard", "slot", "source", "epoch", "doc_id", "start", "length"
        )

    def report(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        sampled_df = (
            self._pieces()
            .groupBy("source_no", "position", "size")
            .agg(F.sum("length").alias("taken"))
        )
        report_df = self._layout.join(
            sampled_df, ["source_no", "position", "size"], "left"
        ).fillna({"taken": 0})
        return report_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix in the corpus schema, with one row per document for each epoch in which it is sampled.

        If the last epoch samples only some of a document's blocks, ``text`` contains just those words, each with its
        trailing whitespace. All other columns are unchanged. Rows are ordered by the shard and slot of their first
        word, which spreads out repeats of the same document.
        """
        spans = sort_array(
            collect_list(
                struct("start", "length").cast("struct<start: int, length: int>")
            )
        )
        samples = self._pieces().groupBy(
            "source_no", "position", "print", "size", "epoch"
        )
        slot = min_by(
            col("shard") * self._schedule.shard_blocks + col("slot"), "start"
        ).alias("slot")
        samples = samples.agg(
            slot, when(F.sum("length") < col("size"), spans).alias("spans")
        )
        samples = samples.select("print", "slot", "position", "spans")
        docs = self._corpus.docs
        df = docs.select(_row_fingerprint().alias("print"), struct("*").alias("row"))
        # Deduplicate before the join: duplicate rows each have their own samples, so one copy can supply the text.
        row_number = F.row_number().over(Window.partitionBy("print").orderBy("print"))
        df = df.withColumn("copy", row_number).filter("copy = 1").join(samples, "print")
        # Slots are evenly filled, so equal-width slot ranges give a balanced sort without a sampling pass.
        num_partitions = get_shuffle_partitions(self._spark)
        num_slots = max(int(self._schedule.slots.sum()), 1)
        df = df.repartitionById(
            num_partitions,
            expr(f"CAST(slot * {num_partitions:d} DIV {num_slots:d} AS int)"),
        )
        df = df.sortWithinPartitions("slot", "position")
        is_partial = col("spans").isNotNull()
        words = when(is_partial, regexp_extract_all("row.text", lit(r"\S+\s*"), 0))
        # The explode prevents Spark from re-evaluating the regex for each span.
        df = df.select("row", "spans", explode(array(words)).alias("words"))
        sampled_words = transform(
            "spans", lambda span: F.slice("words", span.start + 1, span.length)
        )
        text = when(is_partial, array_join(flatten(sampled_words), "")).otherwise(
            col("row.text")
        )
        return df.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def _lay_out(self, sources_df: DataFrame) -> DataFrame:
        """Add ``position``, each row's word offset within its source.

        The sort key is split into ranges that are summed independently, so no task processes an entire source. The
        number of ranges does not affect the positions.
        """
        df = self._corpus.rows
        df = df.join(
            broadcast(sources_df), df.source.eqNullSafe(sources_df.source)
        ).drop(sources_df.source)
        range_bits = (4 * get_shuffle_partitions(self._spark)).bit_length()
        df = df.withColumn("order", xxhash64(lit(self._schedule.seed), "print"))
        df = df.withColumn("range", shiftright("order", 64 - range_bits))

        def sum_preceding(*partition_cols: str, order_by: list[str]) -> Column:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return F.sum("size").over(window) - col("size")

        totals_df = df.groupBy("source_no", "range").agg(F.sum("size").alias("size"))
        offsets_df = totals_df.select(
            "source_no",
            "range",
            sum_preceding("source_no", order_by=["range"]).alias("before"),
        )
        position = col("before") + sum_preceding(
            "source_no", "range", order_by=["order", "print"]
        )
        positioned_df = df.join(offsets_df, ["source_no", "range"]).withColumn(
            "position", position
        )
        return positioned_df.drop("order", "range", "before")

    def _pieces(self) -> DataFrame:
        block_words = self._schedule.block_words
        block_ids = expr(
            f"sequence(position DIV {block_words:d}, (position + size - 1) DIV {block_words:d})"
        )
        doc_blocks_df = self._layout.filter("size > 0").withColumn(
            "block", explode(block_ids)
        )
        doc_start = col("position")
        block_start = col("block") * block_words
        start = greatest(doc_start, block_start)
        end = least(doc_start + col("size"), block_start + col("words"))
        joined_df = doc_blocks_df.join(self.slots(), ["source_no", "block"])
        return joined_df.withColumns(
            {"start": start - doc_start, "length": end - start}
        ).filter("length > 0")


def _row_fingerprint() -> Column:
    """Build a row key from ``doc_id`` and a hash of source and text, which distinguishes rows with the same id."""
    content_hash = xxhash64(isnull("source"), "source", isnull("text"), "text")
    return concat_ws(" ", "doc_id", content_hash)
