"""A conversation trie for finding shared prefixes and measuring the savings from storing or computing them once.

Each node is a distinct prefix of turns. Its 128-bit id is the XOR of the hashes of each turn and its depth, so even a
single very long conversation is hashed in parallel. Texts are read once and never shuffled. Subtree totals are
computed by tree contraction, whose number of rounds does not grow with conversation length.
"""

import hashlib
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from voltyard.llm.contraction import compute_subtree_totals
from voltyard.llm.ranking import with_rank
from voltyard.llm.tasks import Batches, map_batches
from voltyard.llm.text import TextBytes, map_text_batches, sanitize_text
from voltyard.operators.joins import union_by_name
from voltyard.operators.sequences import with_running_aggregate
from voltyard.session import materialize

# A task hashes 2 ** BLOCK_BITS turns of a conversation, and serializes 2 ** CHUNK_BITS consecutive ids into one row.
BLOCK_BITS, CHUNK_BITS = 12, 8
# Hot nodes are broadcast for the join to their children: at most MAX_POPULAR, each with POPULAR_FROM members or more.
MAX_POPULAR, POPULAR_FROM = 100_000, 64
DIGESTS_PER_BATCH = 10_000

_HALVES = ("high", "low")


class PrefixTrie:
    """A prefix trie of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``); other columns are ignored.

    ``nodes`` has one row per ``node``, with its ``parent``, ``depth``, and the ``turn_id`` and ``words`` of its last
    turn. The root has depth 0 and no turn. A node's members are the conversations with that prefix: ``n_convs`` counts
    them, and ``conv_id`` and ``parent_conv_id`` are the minimum member ids of the node and its parent. ``n_children``
    counts direct children. ``n_leaves`` and ``saved_tokens`` (the words duplicated by all but one member) are summed
    over the subtree. ``ends`` maps each ``conv_id`` to its terminal ``node`` and ``depth``.

    A null role or text is treated as empty, and texts are compared without truncation. Turns are ordered by turn
    number, nulls first, with ties broken by ``turn_id``; duplicate rows count as separate turns. Rows with a null
    ``conv_id`` form one conversation. ``conv_ids`` may list additional conversations, which have no turns and end at
    the root. If there are no conversations, the trie has no nodes.
    """

    def __init__(self, conversations: DataFrame, conv_ids: DataFrame | None = None):
        self._conversations = conversations
        edges_df = materialize(_build_trie_edges(_rank_turns(conversations, conv_ids)))
        self.ends = edges_df.filter("is_last").select("conv_id", "node", "depth")

        # Number each node by its first row, so nodes along a conversation's unshared turns have increasing numbers.
        member_aggs = [
            F.min("row_no").alias("number"),
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
        ]
        nodes_df = materialize(
            edges_df.groupBy("node", "parent", "depth", "turn_id", "words").agg(
                *member_aggs
            )
        )
        links_df = materialize(
            _links(nodes_df, max(POPULAR_FROM, -(-edges_df.count() // MAX_POPULAR)))
        )
        forest_df = links_df.select(
            col("number").alias("node"),
            col("parent_number").alias("parent"),
            "saved_tokens",
        )
        totals_df = compute_subtree_totals(
            forest_df, ["saved_tokens"]
        ).withColumnRenamed("node", "number")
        with_parents_df = nodes_df.join(
            links_df.select("number", "parent_conv_id"), "number"
        )
        self.nodes = with_parents_df.join(totals_df, "number").drop("number")

    def turns(self) -> DataFrame:
        """Return ``role`` and ``text`` per ``turn_id``. With ``nodes`` and ``ends``, this can rebuild all conversations."""
        text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
        return self._conversations.select(
            _hash_turn().alias("turn_id"), *text_cols
        ).distinct()

    def branches(self) -> DataFrame:
        """Return what each ``conv_id`` adds beyond the conversations with smaller ids, with null ids ordered last.

        Of its ``n_turns``, the first ``shared_turns`` are a prefix of one of those conversations, and the rest contain
        ``own_words`` words. Masking the shared turns therefore trains on every node once. A conversation
        ``is_redundant`` if it duplicates one with a smaller id or is a prefix of any longer one; dropping redundant
        conversations yields the same trie.
        """
        node_cols = [col("depth") > 0, col("words"), col("n_children") == 0]
        owned_nodes_df = self.nodes.select("conv_id", *node_cols).toDF(
            "conv_id", "is_turn", "words", "is_leaf"
        )
        n_turns = F.max("depth")
        aggs = [
            n_turns.alias("n_turns"),
            (n_turns - count_if("is_turn")).alias("shared_turns"),
            zeroifnull(F.sum("words")).alias("own_words"),
            (count_if("is_leaf") == 0).alias("is_redundant"),
        ]
        return (
            union_by_name(self.ends.select("conv_id", "depth"), owned_nodes_df)
            .groupBy("conv_id")
            .agg(*aggs)
        )


def compute_terminal_digests(ends: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the sorted, comma-separated, non-null conversation ids for each ``node`` in ``ends``.

    The ids are serialized in chunks in parallel. Hashing is inherently sequential, so a single task then streams each
    node's chunks without buffering them.
    """

    def hash_partition(batches: Batches) -> Batches:
        def iter_node_digests():
            chunks = (
                chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
            )
            for node, node_chunks in groupby(chunks, itemgetter(0)):
                hasher = hashlib.sha256(next(node_chunks)[1])
                for _, ids in node_chunks:
                    hasher.update(b"," + ids)
                yield {"node": node, "ends_sha256": hasher.hexdigest()}

        digests = iter_node_digests()
        while records := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records)

    serialized_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunk = shiftright("conv_id", CHUNK_BITS).alias("chunk")
    chunks_df = (
        ends.filter("conv_id IS NOT NULL")
        .groupBy("node", chunk)
        .agg(serialized_ids.alias("ids"))
    )
    sorted_df = (
        chunks_df.repartition("node")
        .sortWithinPartitions("node", "chunk")
        .select("node", "ids")
    )
    return map_batches(sorted_df, hash_partition, "node binary, ends_sha256 string")


def _hash_turn() -> Column:
    role = sanitize_text("role")
    length_prefixed = concat(
        octet_length(role).cast("string"), lit(":"), role, sanitize_text()
    )
    return unhex(substring(sha2(length_prefixed, 256), 1, 32))


def _rank_turns(conversations: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return a root row with rank 0 for each conversation, plus one ranked row per turn."""
    conv_id = col("conv_id").cast("long")
    word_count = map_text_batches(
        lambda texts: pa.array(np.diff(TextBytes(texts).words().offsets)), "long"
    )
    turn_cols = [
        _hash_turn().alias("turn_id"),
        word_count.alias("words"),
        monotonically_increasing_id().alias("copy"),
    ]
    turns_df = materialize(conversations.select(conv_id, "turn", *turn_cols))
    roots_df = union_by_name(
        *(df.select(conv_id) for df in (turns_df, conv_ids) if df is not None)
    ).distinct()
    roots_df = roots_df.withColumns({"is_turn": lit(False), "words": lit(0)})
    combined_df = union_by_name(turns_df.withColumn("is_turn", lit(True)), roots_df)
    return with_rank(combined_df, ["conv_id"], ["is_turn", "turn", "turn_id", "copy"])


def _build_trie_edges(turns_df: DataFrame) -> DataFrame:
    """Return one edge per row: the ``node`` for the conversation prefix ending at that row, and its ``parent``."""

    def to_node_id(halves: list[Column]) -> Column:
        return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))

    depth = col("rank")
    turn_hashes = {half: xxhash64(lit(half), depth, "turn_id") for half in _HALVES}
    block = shiftright(depth, BLOCK_BITS)
    prefixes_df = with_running_aggregate(
        turns_df.withColumns(turn_hashes), ["conv_id"], block, [depth], _HALVES, bit_xor
    )
    return prefixes_df.select(
        "conv_id",
        "row_no",
        "turn_id",
        "words",
        depth.alias("depth"),
        (depth == col("group_size") - 1).alias("is_last"),
        to_node_id([col(half) for half in _HALVES]).alias("node"),
        when(
            depth > 0,
            to_node_id([turn_hashes[half].bitwiseXOR(col(half)) for half in _HALVES]),
        ).alias("parent"),
    )


def _links(nodes: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Return, per node ``number``, the words saved at that node and its parent's number and minimum member id.

    A node has no more children than members, so only nodes with many members can skew the join; those are broadcast.
    Member counts across all nodes sum to the number of edge rows, which bounds the size of the broadcast.
    """
    is_hot = col("n_convs") >= hot_key_threshold
    parent_exprs = [
        "node AS parent",
        "number AS parent_number",
        "conv_id AS parent_conv_id",
    ]
    hot_parents_df = broadcast(nodes.filter(is_hot).selectExpr(*parent_exprs))
    cold_parents_df = nodes.filter(~is_hot).selectExpr(*parent_exprs)
    children_df = nodes.select(
        "number", "parent", ((col("n_convs") - 1) * col("words")).alias("saved_tokens")
    )
    cold_links_df = children_df.join(hot_parents_df, "parent", "left_anti").join(
        cold_parents_df, "parent", "left"
    )
    return union_by_name(
        children_df.join(hot_parents_df, "parent"), cold_links_df
    ).drop("parent")
