"""Tests for whitening and the exact scatter matrix, compared with integer arithmetic and NumPy."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_df, with_conflicting_columns
from voltyard.llm import scatter
from voltyard.llm.queries import whitened_embeddings, build_whitening_report
from voltyard.llm.whitening import Whitening, identity_error, quantize
from voltyard.sources.folders import Folder

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def make_embeddings_df(spark, vectors, num_partitions=3):
    return make_df(spark, INTEGER_EMBEDDING_SCHEMA, enumerate(vectors)).repartition(
        num_partitions
    )


@pytest.mark.parametrize("rows", [1, 63, 64, 65, 1000])
@pytest.mark.parametrize("bits", [1, 11, 64])
def test_bit_plane_popcounts_match_cross_products(rows, bits, monkeypatch):
    monkeypatch.setattr(scatter, "TILE_WORDS", 10)
    values = np.random.default_rng(rows).integers(0, 2**bits, (rows, 5), np.uint64)
    limbs = np.zeros((6, 5, 5), np.int64)
    scatter.accumulate_cross_products(limbs, scatter.to_bit_planes(values, bits))
    total = sum(
        limb.astype(object) << scatter.LIMB_BITS * index
        for index, limb in enumerate(limbs)
    )
    assert (total == values.astype(object).T @ values.astype(object)).all()


@pytest.mark.parametrize(
    ("low", "high", "count"),
    [(-500, 500, 9000), (10**15, 10**15 + 9, 70), (-(2**63), 2**63, 70)],
)
def test_scatter_matrix_is_exact_for_any_range_and_partitioning(
    spark, low, high, count
):
    rng = random.Random(3)
    vectors = [[rng.randrange(low, high) for _ in range(3)] + [7] for _ in range(count)]
    exact_matrix = np.array(vectors, object)
    scaled_deviations = count * exact_matrix - exact_matrix.sum(axis=0)
    for num_partitions in (1, 5):
        actual = scatter.compute_scatter_matrix(
            make_embeddings_df(spark, vectors, num_partitions), "embedding"
        )
        assert (actual.count, actual.sums.tolist()) == (
            count,
            exact_matrix.sum(axis=0).tolist(),
        )
        assert (count * actual.centred == scaled_deviations.T @ scaled_deviations).all()


def test_partial_matrix_count_is_capped_by_session_parallelism(spark, monkeypatch):
    partial_dfs = []
    original_map_batches = scatter.map_batches
    monkeypatch.setattr(
        scatter,
        "map_batches",
        lambda *args: partial_dfs.append(original_map_batches(*args))
        or partial_dfs[-1],
    )
    actual = scatter.compute_scatter_matrix(
        spark.range(0, 1000, 1, 500).selectExpr("array(id, 1) AS embedding"),
        "embedding",
    )
    assert (actual.count, actual.sums.tolist()) == (1000, [499_500, 1000])
    assert partial_dfs[-1].where("i = 0 AND j = 0").count() == max(
        spark.sparkContext.defaultParallelism, 8
    )


def test_report_matches_hand_computed_values(spark):
    offset = 10**12
    points_df = make_embeddings_df(
        spark,
        [[offset + x, offset + y] for x, y in ((3, 1), (3, -1), (-3, 1), (-3, -1))],
    )
    report = build_whitening_report(points_df).orderBy("vec_id", "component").collect()
    assert [row.whitened for row in report] == pytest.approx(
        [1, 1, 1, -1, -1, 1, -1, -1], abs=1e-12
    )
    assert {(row.component, row.n, row.deviation, row.explained) for row in report} == {
        (1, 4, 160, 0.9),
        (2, 4, 160, 0.1),
    }
    assert report[0].identity_error < 1e-12


def test_query_matches_numpy_svd(spark, small_corpus):
    table = pq.read_table(f"{small_corpus}/embeddings.parquet").sort_by("vec_id")
    quantized = np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(
        np.int64
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        quantized - quantized.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :8] * math.sqrt(len(quantized))

    report = (
        whitened_embeddings(spark, small_corpus)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    actual = report["whitened"].to_numpy().reshape(-1, 8)
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-8
    )
    assert report["explained"][:8].tolist() == pytest.approx(
        singular_values[:8] ** 2 / (singular_values**2).sum()
    )
    assert (
        report["deviation"][::8].tolist()
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    assert (
        report["identity_error"].nunique() == 1 and report["identity_error"][0] < 1e-10
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [3e38, 1.0],
    ]
    quantized_df = quantize(
        make_df(spark, "vec_id long, embedding array<float>", enumerate(embeddings))
    )
    assert sorted(map(tuple, quantized_df.collect())) == [(0, [512, -1]), (1, [])]


def test_fit_ignores_invalid_vectors_and_counts_duplicates(spark):
    rows = [
        (1, [0, 5]),
        (1, [0, 5]),
        (1, [0, 5]),
        (None, [4, 5]),
        (2, None),
        (3, []),
        (4, [1, None]),
        (5, [1, 2, 3]),
    ]
    df = with_conflicting_columns(
        make_df(spark, INTEGER_EMBEDDING_SCHEMA, rows, 1),
        "whitened",
        "vector",
        "row",
        "result",
        "size",
    )
    model = Whitening.fit(df)
    assert (
        model.scatter.count,
        model.variances.tolist(),
        model.explained.tolist(),
    ) == (4, [3, 0], [1, 0])
    whitened_df = model.apply(df)
    assert whitened_df.columns == [*df.columns, "deviation"]
    actual = {
        row.vec_id: (row.whitened, row.deviation, row.vector)
        for row in whitened_df.collect()
    }
    assert actual.pop(1) == (pytest.approx([-1 / math.sqrt(3), 0]), 16, "extra")
    assert actual.pop(None) == (pytest.approx([math.sqrt(3), 0]), 144, "extra")
    assert actual == dict.fromkeys([2, 3, 4, 5], (None, None, "extra"))


def test_whitens_tied_variances_and_measures_identity_error(spark):
    isotropic_df = make_embeddings_df(spark, [[2, 0], [-2, 0], [0, 2], [0, -2]])
    model = Whitening.fit(isotropic_df)
    assert identity_error(model.apply(isotropic_df), 2) < 1e-12
    assert identity_error(
        model.apply(make_embeddings_df(spark, [[4, 0], [-4, 0], [0, 4], [0, -4]])), 2
    ) == pytest.approx(3)


def test_deviation_overflowing_long_is_stored_as_decimal(spark):
    report = build_whitening_report(
        make_embeddings_df(spark, [[0], [2**40 + 1]])
    ).collect()
    assert {
        (row.deviation, row.wide_deviation, round(abs(row.whitened), 9))
        for row in report
    } == {(None, (2**40 + 1) ** 2, 1)}


def test_empty_input_returns_no_rows_and_single_vector_returns_zeros(spark):
    assert build_whitening_report(make_embeddings_df(spark, [])).collect() == []
    report = build_whitening_report(make_embeddings_df(spark, [[5, 6]])).collect()
    assert [
        (row.whitened, row.explained, row.deviation, row.identity_error)
        for row in report
    ] == [(0, 0, 0, 1)] * 2


def test_incrementally_updated_saved_model_matches_full_fit(spark, tmp_path):
    vectors = (
        np.random.default_rng(3).integers(-(2**40), 2**40, (90, 5)) + 2**50
    ).tolist()
    batches = (vectors[:60], vectors[60:], vectors, [], [[1, 2]])
    first_model, second_model, full_model, empty_model, wrong_dim_model = (
        Whitening.fit(make_df(spark, "embedding array<long>", zip(batch)))
        for batch in batches
    )

    def save_and_load(model, name):
        folder = Folder(spark, str(tmp_path / name))
        model.save(folder)
        return Whitening.load(folder)

    merged_scatter = (
        save_and_load(empty_model, "empty").scatter
        + save_and_load(first_model, "earlier").scatter
        + second_model.scatter
    )
    assert (
        merged_scatter.count == 90
        and merged_scatter.centred.tolist() == full_model.scatter.centred.tolist()
    )
    df = make_df(spark, "embedding array<long>", zip(vectors))
    assert (
        save_and_load(Whitening.of(merged_scatter), "grown").apply(df).collect()
        == full_model.apply(df).collect()
    )
    with pytest.raises(FileExistsError):
        save_and_load(second_model, "earlier")
    with pytest.raises(ValueError, match="cannot join"):
        Whitening.of(merged_scatter + wrong_dim_model.scatter)
