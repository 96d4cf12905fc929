"""Tests for the metric-space Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    make_df,
    generate_words,
    with_conflicting_columns,
)
from voltyard.llm import families, voronoi
from voltyard.llm.arrays import lengths_to_offsets
from voltyard.llm.jaccard_join import JaccardJoin
from voltyard.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from voltyard.llm.voronoi import Region, Sets, compare_to_pivots, spanning_links, split
from voltyard.operators import joins


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, similarity=Fraction(3, 4)):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if (overlap := len(a & b)) and overlap >= similarity * len(a | b)
    }


def flatten_sets(sets):
    return Sets(
        np.array([value for s in sets for value in s], np.uint64),
        lengths_to_offsets(list(map(len, sets))),
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.random()}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Duplicates, a loose cluster, a revision chain, texts with shared passages, borderline pairs and edge cases."""
    rng = random.Random(3)
    original = generate_words(rng, 100)
    revision = generate_words(rng, 100)
    corpus = [original] * 12 + [
        apply_random_edits(rng, original, rng.randrange(1, 5)) for _ in range(70)
    ]
    for _ in range(50):
        corpus.append(
            revision := apply_random_edits(rng, revision, rng.choice([1, 2, 2, 4]))
        )
    passages = [generate_words(rng, 40) for _ in range(6)]
    corpus += [sum(rng.sample(passages, 3), []) for _ in range(50)]
    for shared_shingles in (29, 30):
        words = generate_words(rng, 44)
        corpus += [words, words[: shared_shingles + 4]]
    corpus = [
        " ".join(words)
        for words in corpus + [generate_words(rng, 30) for _ in range(20)]
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three  four",
        "one two three four five",
        "É",
        "é",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity", [Fraction(1, 4), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("seed", range(4))
def test_recursive_partitioning_finds_all_pairs_involving_a_host(
    monkeypatch, similarity, seed
):
    monkeypatch.setattr(voronoi, "PIVOTS", 3)
    rng = random.Random(seed)
    sets = [
        set(range(start, start + rng.randint(12, 20)))
        for start in rng.choices(range(90), k=150)
    ]
    is_host = np.array([rng.random() < 0.7 for _ in sets])

    def find_pairs(join_fn, is_host):
        return set(
            map(
                tuple,
                np.sort(
                    join_fn(
                        flatten_sets(sets),
                        [Region(np.arange(len(sets)), is_host)],
                        similarity,
                    )
                ).tolist(),
            )
        )

    expected = brute_force_similar_pairs(sets, similarity)
    assert find_pairs(voronoi.all_links, is_host) == {
        (i, j) for i, j in expected if is_host[i] or is_host[j]
    }
    spanning_edges = find_pairs(spanning_links, np.ones_like(is_host))
    assert len(spanning_edges) < len(sets)
    assert brute_force_components(range(150), spanning_edges) == brute_force_components(
        range(150), expected
    )


def test_split_separates_distant_sets_and_replicates_only_boundary_sets():
    left, right = set(range(100)), set(range(60, 160))
    sets = [
        left,
        right,
        left - {0},
        right - {60},
        set(range(28, 128)),
        set(range(500, 600)),
    ]
    edges, distances = compare_to_pivots(
        flatten_sets(sets), np.arange(2), Fraction(9, 10)
    )
    assert edges.tolist() == [[2, 0], [3, 1]]
    cells = split(
        distances, np.ones(6, bool), np.arange(2), Fraction(9, 10), spanning=False
    )
    assert [cell.members.tolist() for cell in cells] == [[2], [3], [4, 5]]
    cells = split(
        distances, np.ones(6, bool), np.arange(2), Fraction(3, 4), spanning=False
    )
    assert [cell.members.tolist() for cell in cells] == [[2, 4], [3, 4], [4, 5]]
    assert [cell.members[cell.hosts].tolist() for cell in cells] == [[2, 4], [3], [5]]


def test_partition_without_hosts_keeps_replicas_but_drops_pivot_duplicates():
    pivot, threshold = np.arange(1), Fraction(3, 4)
    _, distances = compare_to_pivots(
        flatten_sets([range(100), range(100), range(5, 105)]), pivot, threshold
    )
    cell, _ = split(
        distances, np.array([True, False, False]), pivot, threshold, spanning=True
    )
    assert (cell.members.tolist(), cell.hosts.tolist()) == ([2], [False])


def test_near_duplicate_cluster_yields_spanning_tree_in_one_split(monkeypatch):
    split_calls = []
    monkeypatch.setattr(
        voronoi, "split", lambda *args: split_calls.append(1) or split(*args)
    )
    sets = flatten_sets([{*range(50), 1000 + i} for i in range(2000)])
    assert (
        len(
            spanning_links(
                sets, [Region(np.arange(2000), np.ones(2000, bool))], Fraction(3, 4)
            )
        )
        == 1999
    )
    assert len(split_calls) == 1


@pytest.mark.parametrize(
    "task_bytes",
    [2 << 20, 40_000],
    ids=["within tasks", "split across tasks, then tiles"],
)
def test_groups_match_brute_force(spark, texts, monkeypatch, task_bytes):
    if task_bytes == 40_000:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    sets = list(map(shingles, texts))
    components = brute_force_components(
        range(len(texts)), brute_force_similar_pairs(sets)
    )
    docs = with_conflicting_columns(
        documents(spark, texts), "region", "n_shingles", "component_id", "host"
    )
    actual = JaccardJoin(task_bytes=task_bytes, max_depth=2).groups(docs)
    assert sorted(actual.collect()) == [
        (i, len(shingle_set), components[i]) for i, shingle_set in enumerate(sets)
    ]


def test_pairs_match_brute_force_with_custom_width_and_similarity(spark, texts):
    join = JaccardJoin(width=3, similarity=0.6, task_bytes=60_000, max_depth=1)
    expected = brute_force_similar_pairs(
        [shingles(text, 3) for text in texts], Fraction(3, 5)
    )
    assert sorted(
        join.pairs(documents(spark, texts, partitions=5)).collect()
    ) == sorted(expected)


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(generate_words(random.Random(4), 60_000))
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (None, "a b"),
        (7, None),
        (8, ""),
    ]
    rows += [(9, "c"), (9, "a b"), (1, long_text), (2, long_text + " more")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "row", "count", "node"
    )
    deduped_df = JaccardJoin().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, None, 1, 3, 7, 8)
    ]


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_reference_sql(spark, medium_corpus):
    actual = near_duplicate_groups(spark, medium_corpus).toArrow()
    assert len(actual["component_id"].unique()) < actual.num_rows
    assert_same_rows(actual, run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, medium_corpus))


def test_groups_match_brute_force_with_multi_stage_packet_shuffle(
    spark, texts, monkeypatch
):
    sets = list(map(shingles, texts))
    monkeypatch.setattr(families, "FAN_OUT", 3)
    monkeypatch.setattr(families, "SHINGLES_PER_BUCKET", sum(map(len, sets)) // 22)
    actual = (
        JaccardJoin()
        .groups(documents(spark, texts, partitions=5))
        .select("doc_id", "component_id")
    )
    assert dict(actual.collect()) == brute_force_components(
        range(len(texts)), brute_force_similar_pairs(sets)
    )


@pytest.mark.parametrize("buckets", [40, 800_000, 20_000_000])
def test_packets_per_batch_are_bounded_regardless_of_bucket_count(buckets):
    hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    bucket_ids = families._hash_to_bucket(hashes, buckets)
    bucket_span = families._plan_bucket_spans(buckets)[0]
    packets = families._encode_shingle_packets(
        hashes, np.arange(len(hashes)), bucket_ids, buckets, bucket_span
    )
    fingerprints, doc_ids = families._decode_shingle_packets(packets)
    assert (
        len(packets) <= families.FAN_OUT
        and (fingerprints[doc_ids.argsort()] == hashes.astype(np.uint32)).all()
    )
