"""Cutting a corpus into shards that all have its mixture of sources, by proportional stratified interleaving.

Each source's rows are shuffled by a seeded hash and ranked. Row ``r`` of ``n`` gets the fractional rank
``(r + 1/2) / n``, which spaces every source evenly between 0 and 1. Sorted by that fraction, any stretch of the corpus
holds the sources in proportion: so does each shard, and each part of a shard that a reader has seen so far.

Only built-in functions are used. Both sorts run across tasks and move a few numbers per row, not the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from voltyard.llm.ranking import with_rank
from voltyard.operators.joins import summary_to_join
from voltyard.session import materialize

_SHUFFLE_ORDER_COLUMNS = ["draw", "content", "copy"]


def assign_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    key: str = "doc_id",
    stratum: str = "source",
) -> DataFrame:
    """The rows with their ``shard``, from 0, and their ``slot`` in it, gapless from 0.

    The shards' row counts are at most one apart; with fewer rows than shards some have none, and an empty table gives
    no rows. In any shard, a stratum with the share ``p`` of ``k`` strata is less than ``1 + p * k`` rows from its
    share. The places follow from the seed and the rows, whatever their order and partitioning.

    Null is a stratum and a key like any other. Rows with the same key are ordered by a hash of all their columns, and
    a repeated row gets a slot for each copy. No text is cut or needed. Columns named ``shard`` or ``slot`` are
    replaced, and all others are passed on.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    stored = materialize(
        rows.select(
            col(stratum).alias("stratum"),
            _seeded_hash(col(key), seed).alias("draw"),
            xxhash64(struct("*").cast("string")).alias("content"),
            monotonically_increasing_id().alias("copy"),
            struct("*").alias("row"),
        )
    )
    in_strata = with_rank(stored.drop("row"), ["stratum"], _SHUFFLE_ORDER_COLUMNS)
    spaced = in_strata.select(
        ((col("rank") + 0.5) / col("group_size")).alias("fraction"),
        *_SHUFFLE_ORDER_COLUMNS,
    )
    interleaved = with_rank(spaced, [], ["fraction", *_SHUFFLE_ORDER_COLUMNS])

    cut = interleaved.withColumn(
        "shard", expr(f"CAST(rank * {shards:d} DIV group_size AS int)")
    )
    first_of_shard = expr(f"(shard * group_size + {shards - 1:d}) DIV {shards:d}")
    places = cut.select("copy", "shard", (col("rank") - first_of_shard).alias("slot"))
    placed = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return stored.join(places, "copy").select(placed.alias("row")).select("row.*")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=N`` of the new folder ``path``.

    A large shard is written by many tasks. Read in the order of their names, its files give the rows by ``slot``.
    """
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def build_mixture_report(placed: DataFrame, stratum: str = "source") -> DataFrame:
    """Per ``shard`` and ``stratum`` in it: its ``rows``, and the ``expected_rows`` by its share of the whole corpus.

    It needs just those two columns, so it also audits written shards cheaply. Null is a stratum, repeated rows each
    count, and an empty table gives no rows.
    """
    # As a struct, the null stratum joins like any other.
    own = struct(col(stratum).alias("stratum")).alias("own")
    counts = materialize(placed.groupBy("shard", own).agg(count("*").alias("rows")))
    in_shard = summary_to_join(counts, ["shard"], F.sum("rows").alias("in_shard"))
    in_stratum = summary_to_join(counts, ["own"], F.sum("rows").alias("in_stratum"))
    expected = col("in_stratum") / counts.agg(F.sum("rows")).scalar() * col("in_shard")
    both = counts.join(in_shard, "shard").join(in_stratum, "own")
    return both.select("shard", "own.stratum", "rows", expected.alias("expected_rows"))


def _seeded_hash(key: Column, seed: int) -> Column:
    """60 bits of the MD5 of ``seed:key``, which any other tool can reproduce."""
    digest = md5(concat_ws(":", lit(str(seed)), key.cast("string")))
    return conv(substring(digest, 1, 15), 16, 10).cast("long")
