"""Subtree aggregation over an arbitrary forest using parallel tree contraction (Miller and Reif 1985).

Two steps alternate until no nodes remain. *Rake* removes all leaves and adds their totals to their parents. *Compress*
splices non-adjacent nodes out of single-child chains. Together they remove a constant fraction of the nodes, so the
number of rounds is logarithmic in the node count regardless of depth, and the total cost is a small multiple of the
first round. The spliced nodes are then restored in reverse order, each deriving its total from its only child.

Each step is one join between the nodes and the messages sent to them. Messages are aggregated per node before the
shuffle, and no lookup is keyed by parent, so a node may have any number of children.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    getbit,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from voltyard.operators.joins import union_by_name
from voltyard.session import materialize

# For this many rounds, a node's coin flip is one bit of its ID, which exactly halves a sequentially numbered chain.
COUNTING_ROUNDS = 12


def compute_subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``n_children``, plus ``n_leaves`` and weight sums over its subtree (inclusive).

    ``nodes`` has one row per ``node`` (a long), with its ``parent`` and integer ``weights``; null weights count as 0.
    A node whose parent is null or missing is a root. Raises ``ValueError`` if the parent links form a cycle.
    """
    sums = ["n_leaves", *weights]
    live = _with_child_stats(nodes, weights)
    rounds = []
    for number in count():
        leaves = live.filter("children = 0")
        if leaves.isEmpty():
            break
        live = _rake(live, sums)
        rounds.append((leaves, live.filter(_is_spliced(number))))
        live = _compress(live, _is_spliced(number), sums)
    if not live.isEmpty():
        raise ValueError("the nodes' parents form a cycle")

    known = live.select("node", "n_children", *sums)
    for leaves, spliced in reversed(rounds):
        known = union_by_name(
            known, _expand(spliced, known, sums), leaves.select(*known.columns)
        )
    return known


def _with_child_stats(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add each node's child count (``children``) and XOR of child IDs (``heir``), which identifies an only child."""
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(
        F.count("*").alias("children"), bit_xor("node").alias("heir")
    )
    joined = nodes.select("node", "parent", *weights).join(child_stats, "node", "left")
    joined = joined.fillna(0, ["children", "heir", *weights])
    child_count = col("children")
    return materialize(
        joined.withColumns(
            {"n_children": child_count, "n_leaves": (child_count == 0).cast("long")}
        )
    )


def _rake(live: DataFrame, sums: Sequence[str]) -> DataFrame:
    messages = live.filter("children = 0").selectExpr(
        "parent AS node",
        "CAST(NULL AS long) AS parent",
        "-1L AS children",
        "node AS heir",
        *map(_quote_identifier, sums),
    )
    return _apply_messages(messages, live.filter("children > 0"), sums)


def _compress(live: DataFrame, is_spliced: Column, sums: Sequence[str]) -> DataFrame:
    """Remove the spliced nodes, adding each one's totals to its parent and reattaching its child to that parent."""
    spliced = live.filter(is_spliced)
    to_parent = spliced.selectExpr(
        "parent AS node",
        "node ^ heir AS heir",
        "0L AS children",
        *map(_quote_identifier, sums),
    )
    to_child = spliced.selectExpr("heir AS node", "parent")
    return _apply_messages(
        union_by_name(to_parent, to_child), live.filter(~is_spliced), sums
    )


def _is_spliced(number: int) -> Column:
    """Match non-root nodes with one child where, in this round, the node flips heads and its child flips tails."""

    def is_heads(id_col: str) -> Column:
        if number < COUNTING_ROUNDS:
            return getbit(id_col, lit(number)) == 1
        return xxhash64(lit(number), id_col) < 0

    return (
        (col("children") == 1)
        & col("parent").isNotNull()
        & is_heads("node")
        & ~is_heads("heir")
    )


def _apply_messages(
    messages: DataFrame, remaining: DataFrame, sums: Sequence[str]
) -> DataFrame:
    additive_cols = ["children", *sums]
    aggs = [
        F.max("parent").alias("parent"),
        bit_xor("heir").alias("heir"),
        *(F.sum(n).alias(n) for n in additive_cols),
    ]
    message = col("_note")
    updates = {
        "parent": coalesce(message["parent"], "parent"),
        "heir": col("heir").bitwiseXOR(zeroifnull(message["heir"])),
        **{name: col(name) + zeroifnull(message[name]) for name in additive_cols},
    }
    joined = remaining.join(
        messages.groupBy("node").agg(struct(*aggs).alias("_note")), "node", "left"
    )
    return materialize(joined.withColumns(updates).drop("_note"))


def _expand(spliced: DataFrame, known: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Restore spliced nodes, adding the subtree totals of each one's remaining child to its partial sums."""
    child_totals = known.select(
        col("node").alias("heir"), struct(*sums).alias("_below")
    )
    totals = ((col(name) + col("_below")[name]).alias(name) for name in sums)
    return materialize(
        spliced.join(child_totals, "heir").select("node", "n_children", *totals)
    )


def _quote_identifier(name: str) -> str:
    return f"`{name}`"
