"""Tests for the conversation trie and tree contraction against pure-Python references. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    words_of,
)
from voltyard.llm import contraction, prefix_trie
from voltyard.llm.contraction import compute_subtree_totals
from voltyard.llm.prefix_trie import PrefixTrie
from voltyard.llm.queries import (
    CONVERSATION_TRIE_SQL,
    conversation_trie,
    build_trie_report,
)

SCHEMA = "conv_id long, turn long, role string, text string"
FOREST_SCHEMA = "node long, parent long, weight long"


def brute_force_subtree_totals(rows):
    """Return (node, child count, leaf count, subtree weight) per node. Rows must list parents before children."""
    child_counts = Counter(parent for _, parent, _ in rows)
    totals = {
        node: [child_counts[node], int(not child_counts[node]), weight or 0]
        for node, _, weight in rows
    }
    for node, parent, _ in reversed(rows):
        if parent in totals:
            totals[parent][1] += totals[node][1]
            totals[parent][2] += totals[node][2]
    return sorted((node, *metrics) for node, metrics in totals.items())


def collect_subtree_totals(spark, rows):
    totals = compute_subtree_totals(make_df(spark, FOREST_SCHEMA, rows), ["weight"])
    return sorted(
        map(tuple, totals.select("node", "n_children", "n_leaves", "weight").collect())
    )


def group_ordered_turns(rows, turnless=()):
    def sort_key(row):
        _, turn, role, text = row
        return (
            turn is not None,
            turn,
            hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest(),
        )

    conversations = defaultdict(tuple, dict.fromkeys(turnless, ()))
    for conv_id, _, role, text in sorted(
        ((c, n, role or "", text or "") for c, n, role, text in rows), key=sort_key
    ):
        conversations[conv_id] += ((role, text),)
    return conversations


def brute_force_report(conversations):
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    non_null_ids = {
        node: sorted(conv_id for conv_id in ids if conv_id is not None)
        for node, ids in conv_ids_by_node.items()
    }
    report = Counter()
    for node in conv_ids_by_node:
        subtree = [other for other in conv_ids_by_node if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in non_null_ids[node]
            if conversations[conv_id] == node
        )
        report_row = (
            min(non_null_ids[node], default=None),
            len(node),
            min(non_null_ids[node[:-1]], default=None) if node else None,
            len(conv_ids_by_node[node]),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(conv_ids_by_node[other]) - 1) * len(words_of(other[-1][1]))
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        report[report_row] += 1
    return report


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    texts = ["hello there", "hello  there", "yes", "one two three"]
    rows = [
        (conv_id, 10 * turn - 5, ("user", "assistant")[turn % 2], rng.choice(texts))
        for conv_id in range(-40, 900, 7)
        for turn in range(rng.randint(1, 6))
    ]
    rows += [
        (conv_id, 0, "user", "the same whole conversation")
        for conv_id in range(1000, 1700)
    ]
    rows += [
        (2000 + i, turn, "user", text)
        for i in range(2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2002, turn, "user", text and text + "b" * (turn == 6))
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2003, None, None, "no number"),
        (2003, -9, "", None),
        (2003, 1, "user", "a"),
        (2003, 1, "user", "b"),
    ]
    rows += [(2004, 0, "user", "twice")] * 2 + [
        (2005, 0, "ab", "c"),
        (2006, 0, "a", "bc"),
    ]
    rows += [(None, 0, "user", "yes"), (None, 1, "user", "of nobody")]
    rows += [
        (3000 + length, turn, "user", "on and on")
        for length in (70, 37)
        for turn in range(length)
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def odd_trie(spark, odd_rows):
    turns_df = with_conflicting_columns(
        make_df(spark, SCHEMA, odd_rows),
        "node",
        "parent",
        "rank",
        "words",
        "copy",
        "turn_id",
        "high",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_trie, "BLOCK_BITS", 3)
        return PrefixTrie(
            turns_df,
            conv_ids=make_df(
                spark, "conv_id long", [(-99,), (5000,), (2004,), (5000,)]
            ),
        )


def test_nodes_match_brute_force_trie(odd_trie, odd_rows):
    expected = brute_force_report(group_ordered_turns(odd_rows, turnless=[-99, 5000]))
    assert Counter(map(tuple, build_trie_report(odd_trie).collect())) == expected


def test_conversations_can_be_reconstructed_from_trie(odd_trie, odd_rows):
    nodes = {bytes(row.node): row for row in odd_trie.nodes.collect()}
    turns = {
        bytes(row.turn_id): (row.role, row.text) for row in odd_trie.turns().collect()
    }

    def reconstruct_turns(node):
        row = nodes[bytes(node)]
        return (
            (*reconstruct_turns(row.parent), turns[bytes(row.turn_id)])
            if row.depth
            else ()
        )

    assert {
        end.conv_id: reconstruct_turns(end.node) for end in odd_trie.ends.collect()
    } == group_ordered_turns(odd_rows, [-99, 5000])


def test_branches_match_brute_force_prefix_comparison(odd_trie, odd_rows):
    conversations = group_ordered_turns(odd_rows, [-99, 5000])
    seen_prefixes = set()
    expected = {}
    proper_prefixes = {
        turns[:depth] for turns in conversations.values() for depth in range(len(turns))
    }
    for conv_id in sorted(conversations, key=lambda cid: (cid is None, cid)):
        turns = conversations[conv_id]
        shared_depth = sum(
            turns[:depth] in seen_prefixes for depth in range(1, len(turns) + 1)
        )
        new_word_count = sum(len(words_of(text)) for _, text in turns[shared_depth:])
        expected[conv_id] = (
            len(turns),
            shared_depth,
            new_word_count,
            turns in seen_prefixes or turns in proper_prefixes,
        )
        seen_prefixes.update(turns[:depth] for depth in range(len(turns) + 1))
    assert {row.conv_id: row[1:] for row in odd_trie.branches().collect()} == expected


def test_small_trie_matches_hand_computed_report(spark):
    rows = [(conv_id, 0, "user", "good morning to you") for conv_id in (10, 9, 3, 4)]
    rows += [(3, 1, "assistant", "hi"), (4, 1, "assistant", "hello")]
    hash_empty, hash_9_10, hash_3, hash_4 = (
        hashlib.sha256(ids).hexdigest() for ids in (b"", b"9,10", b"3", b"4")
    )
    assert sorted(
        map(
            tuple, build_trie_report(PrefixTrie(make_df(spark, SCHEMA, rows))).collect()
        )
    ) == [
        (3, 0, None, 4, 1, 2, 12, hash_empty),
        (3, 1, 3, 4, 2, 2, 12, hash_9_10),
        (3, 2, 3, 1, 0, 1, 0, hash_3),
        (4, 2, 3, 1, 0, 1, 0, hash_4),
    ]


def test_empty_input_produces_no_nodes(spark):
    trie = PrefixTrie(make_df(spark, SCHEMA, []))
    assert build_trie_report(trie).collect() == trie.branches().collect() == []


def test_query_matches_reference_sql(spark, small_corpus):
    assert_same_rows(
        conversation_trie(spark, small_corpus).toArrow(),
        run_duckdb_query(CONVERSATION_TRIE_SQL, small_corpus),
    )


def test_contraction_matches_brute_force_on_stars_chains_and_random_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(contraction, "COUNTING_ROUNDS", 2)
    rng = random.Random(2)
    parent_fns = [
        lambda n: 0,
        lambda n: max(n - 3, 0),
        lambda n: (n - 1) // 2,
        lambda n: rng.randrange(max(n - 9, 0), n),
    ]
    rows = []
    for parent_fn, root_parent in zip(parent_fns, [None, None, 123, None]):
        ids = [rng.randrange(-(2**63), 2**63) for _ in range(100)]
        rows.append((ids[0], root_parent, None))
        rows += [
            (ids[n], ids[parent_fn(n)], rng.randint(-9, 99)) for n in range(1, 100)
        ]
    assert collect_subtree_totals(spark, rows) == brute_force_subtree_totals(rows)


def test_long_chain_contracts_in_logarithmic_rounds(spark, monkeypatch):
    rake_calls, original_rake = [], contraction._rake
    monkeypatch.setattr(
        contraction, "_rake", lambda *args: rake_calls.append(1) or original_rake(*args)
    )
    rows = [(node, node - 1 if node else None, 1) for node in range(1000)]
    assert collect_subtree_totals(spark, rows) == brute_force_subtree_totals(rows)
    assert len(rake_calls) <= 11


def test_cycle_raises_value_error(spark):
    with pytest.raises(ValueError, match="cycle"):
        collect_subtree_totals(spark, [(1, 2, 0), (2, 1, 0), (3, 1, 0)])
