"""Tests for sorted-projection embedding deduplication, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import values
from tests.llm.corpus import brute_force_components, make_df, with_conflicting_columns
from voltyard.llm.embedding_dedup import EmbeddingDeduplicator
from voltyard.llm.queries import EMBEDDING_GROUPS_SQL, embedding_groups

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, pairs on both sides of the threshold, exact duplicates, and a cluster with a dense core."""
    rng = np.random.default_rng(5)
    samples = list(rng.standard_normal((1500, 32)))
    samples += [
        make_vector_at_cosine(rng, samples[i], 0.931 if i % 2 else 0.929)
        for i in range(200)
    ]
    samples += [
        make_vector_at_cosine(rng, samples[300], cosine)
        for cosine in rng.uniform(0.94, 0.999, 400)
    ]
    samples += [samples[1]] * 3 + [samples[-1]] * 40
    return rng.permutation(samples).astype(np.float32)


def build_adjacency_matrix(vectors):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (normalized @ normalized.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)


def test_small_window_finds_all_edges_and_exact_neighbor_counts(spark, vectors):
    adjacency = build_adjacency_matrix(vectors)
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = make_df(spark, SCHEMA, [(i, vector, 7) for i, vector in enumerate(vectors)])
    actual = EmbeddingDeduplicator(window=16).groups(
        with_conflicting_columns(df, "space", "copies", "kept", "n_links")
    )
    assert sorted(actual.collect()) == [
        (i, adjacency[i].sum(), root, root == i) for i, root in components.items()
    ]


def assert_groups_match_brute_force(spark, dedup, *vectors_by_label):
    rows, expected = [], []
    for label, vectors in enumerate(vectors_by_label):
        vectors, offset = np.array(vectors, np.float32), len(rows)
        adjacency = build_adjacency_matrix(vectors)
        rows += [(offset + i, vector, label) for i, vector in enumerate(vectors)]
        components = brute_force_components(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        )
        expected += [
            (offset + i, adjacency[i].sum(), offset + root, root == i)
            for i, root in components.items()
        ]
    assert sorted(dedup.groups(make_df(spark, SCHEMA, rows)).collect()) == expected


def test_fully_recovers_star_clusters_much_larger_than_window(spark):
    rng = np.random.default_rng(6)
    original = rng.standard_normal(64)
    hubs = [original, make_vector_at_cosine(rng, original, 0.931)]
    leaves = [
        make_vector_at_cosine(rng, hub, cosine)
        for hub in hubs
        for cosine in rng.uniform(0.931, 0.94, 600)
    ]
    vectors = rng.permutation(
        [*hubs, original, *leaves, *leaves[::7], *rng.standard_normal((500, 64))]
    )
    assert_groups_match_brute_force(
        spark, EmbeddingDeduplicator(window=16), vectors, leaves[:5]
    )


def test_fully_recovers_cluster_with_zero_centroid(spark):
    semicircle = np.array(
        [(math.cos(angle), math.sin(angle)) for angle in np.arange(0, math.pi, 0.1)]
    )
    assert_groups_match_brute_force(
        spark, EmbeddingDeduplicator(window=16), [*semicircle, *-semicircle]
    )


@pytest.mark.parametrize("spread_evenly", [0, 3000])
def test_finds_pairs_among_vectors_with_common_direction(spark, spread_evenly):
    rng = np.random.default_rng(7)
    direction = rng.standard_normal(256)
    correlated = [
        make_vector_at_cosine(rng, direction, math.sqrt(0.88)) for _ in range(1200)
    ]
    for vector in correlated[:150]:
        projection = vector @ direction / (direction @ direction) * direction
        orthogonal = make_vector_at_cosine(rng, vector - projection, 0.45)
        orthogonal -= orthogonal @ direction / (direction @ direction) * direction
        correlated.append(
            projection + math.sqrt(0.12) * orthogonal / np.linalg.norm(orthogonal)
        )
    assert build_adjacency_matrix(np.array(correlated)).sum() == 2 * 150
    vectors = rng.permutation(
        [*correlated, *correlated[:10], *rng.standard_normal((spread_evenly, 256))]
    )
    assert_groups_match_brute_force(
        spark, EmbeddingDeduplicator(window=16), vectors, correlated[:5]
    )


@pytest.fixture
def sweeps(monkeypatch):
    """Record the window size and the number of passes per ``space`` for each call to ``_pairs``."""
    calls = []
    original_pairs = EmbeddingDeduplicator._pairs

    def spy_pairs(dedup, vectors, ranks, window, **kwargs):
        calls.append(
            (
                window,
                dict(
                    ranks.select("space", "pass_no")
                    .distinct()
                    .groupBy("space")
                    .count()
                    .collect()
                ),
            )
        )
        return original_pairs(dedup, vectors, ranks, window, **kwargs)

    monkeypatch.setattr(EmbeddingDeduplicator, "_pairs", spy_pairs)
    return calls


@pytest.mark.parametrize("clusters", [1, 3])
def test_dense_labels_reach_target_recall_without_comparing_all_pairs(
    spark, sweeps, clusters
):
    rng = np.random.default_rng(8)
    directions = rng.standard_normal((clusters, 64))
    clustered = [
        make_vector_at_cosine(rng, directions[i % clusters], math.sqrt(0.8))
        for i in range(6000)
    ]
    vectors = np.array(
        [
            *clustered,
            *(make_vector_at_cosine(rng, vector, 0.931) for vector in clustered[:400]),
        ],
        np.float32,
    )
    df = make_df(spark, SCHEMA, [(i, vector, 7) for i, vector in enumerate(vectors)])
    actual = (
        EmbeddingDeduplicator(window=8, recall=0.9)
        .groups(df)
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.9 * expected.sum()
    assert (
        len(sweeps) == 2
        and sum(window * passes["64 7"] for window, passes in sweeps)
        < 0.6 * len(vectors) / 2
    )


def test_pass_count_depends_on_label_size(spark, sweeps, vectors):
    dedup = EmbeddingDeduplicator(window=16, recall=0.9)
    dedup.pairs(
        make_df(spark, SCHEMA, [(i, vectors[i], int(i < 10)) for i in range(1000)])
    )
    assert sweeps == [(16, {"32 0": dedup.passes(990), "32 1": 1})]


def test_pairs_are_verified_and_bounded_by_window_size(spark, vectors):
    dedup = EmbeddingDeduplicator(window=2, recall=0.3)
    pairs = dedup.pairs(
        make_df(spark, SCHEMA, [(i, vector, 7) for i, vector in enumerate(vectors)])
    ).toPandas()
    assert 0 < len(pairs) <= dedup.passes(len(vectors)) * dedup.window * len(vectors)
    assert build_adjacency_matrix(vectors)[pairs.vec_id, pairs.other_id].all()
    assert (pairs.vec_id < pairs.other_id).all() and not pairs.duplicated(
        ["vec_id", "other_id"]
    ).any()


def test_pass_count_grows_with_vector_count():
    passes = [
        EmbeddingDeduplicator().passes(num_vectors)
        for num_vectors in (0, 256, 5_000, 10**6, 10**9)
    ]
    assert passes[:2] == [1, 1] and passes == sorted(passes) and passes[-1] < 200


def test_edge_case_vectors_match_reference_sql(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2]
    rows += [
        ([1.0, 0.0], 1),
        ([3e38, 1e37], 1),
        ([1e-40, 0.0], 1),
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
    ]
    rows += [
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([-1.0, 0.0], 1),
        ([1.0, 0.42], 1),
        ([1.0, 0.9], 1),
    ]
    df = make_df(spark, SCHEMA, [(i - 5, *row) for i, row in enumerate(rows)])
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = embedding_groups(spark, str(tmp_path)).toArrow()
    assert sum(actual["n_links"].to_pylist()) == 10
    assert_same_rows(actual, run_duckdb_query(EMBEDDING_GROUPS_SQL, str(tmp_path)))


def test_handles_duplicate_and_null_ids(spark):
    rows = [(2, [1.0], 1), (2, [1.0], 1), (1, [2.0], 1), (None, [1.0], 1)]
    actual = EmbeddingDeduplicator().groups(make_df(spark, SCHEMA, rows))
    assert values(actual, *actual.columns) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        *[(2, 1, 1, False)] * 2,
    ]


def test_empty_input_returns_no_groups(spark):
    assert EmbeddingDeduplicator().groups(make_df(spark, SCHEMA, [])).collect() == []
