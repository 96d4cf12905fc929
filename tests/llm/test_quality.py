"""Tests for both quality filters: statistics against pure-Python references, and models on held-out rows."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    junk,
    generate_words,
    prose,
    with_conflicting_columns,
    words_of,
)
from voltyard.llm import queries
from voltyard.llm.boosting import Booster
from voltyard.llm.compression_classifier import (
    PASSAGE_BYTES,
    CompressionClassifier,
    fit_isotonic_curve,
)
from voltyard.llm.quality_rules import (
    REPORTED_COLUMNS,
    QualityRules,
    compute_text_statistics,
)
from voltyard.llm.training import held_out, sample_labelled_docs

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(11)
    texts = [
        (prose if doc_id % 3 else junk)(rng, rng.randint(60, 300))
        for doc_id in range(300)
    ]
    return documents(spark, texts), make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return CompressionClassifier.fit(*labelled)


@pytest.fixture(scope="module")
def rules(labelled):
    return QualityRules.fit(*labelled)


def test_training_sample_is_bounded_and_excludes_held_out_and_invalid_labels(
    spark, labelled
):
    docs, labels = labelled
    noisy_labels = make_df(
        spark, LABEL_SCHEMA, [(1, 0), (2, 1), (4, None), (4, 7), (None, 1), (999, 1)]
    )
    sampled_ids = values(
        sample_labelled_docs(docs.union(docs), labels.union(noisy_labels), 1000),
        "doc_id",
    )
    assert sampled_ids == [
        doc_id
        for doc_id in range(300)
        if zlib.crc32(b"%d" % doc_id) % 5 and doc_id != 1
    ]
    assert sample_labelled_docs(docs, labels, 20).count() == 20


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(
    spark, medium_corpus
):
    result = queries.quality_scores(spark, medium_corpus).toPandas()
    assert len(result) == queries.read_table(spark, medium_corpus, "documents").count()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    assert list(result.predicted) == list(result.score >= 0.3)
    test_set = result[result.held_out].merge(
        queries.read_table(spark, medium_corpus, "labels").toPandas()
    )
    assert (test_set.predicted == test_set.quality).mean() >= 0.95
    assert (
        (test_set.score - test_set.quality) ** 2
    ).mean() < 0.3 * test_set.quality.var()


def test_classifier_is_independent_of_held_out_labels_and_row_order(
    labelled, classifier
):
    docs, labels = labelled
    flipped_labels = labels.withColumn(
        "quality", when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    assert CompressionClassifier.fit(docs.repartition(5), flipped_labels) == classifier


def test_scores_match_reference_per_passage_compression(spark, classifier):
    def compressed_size(text, dictionary):
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return sum(
            len(compressor.compress(text[start : start + 512]))
            for start in range(0, len(text), 512)
        )

    rng = random.Random(12)
    texts = [
        prose(rng, 3),
        prose(rng, 900),
        junk(rng, 200),
        prose(rng, 80) + junk(rng, 80),
    ]
    for row in classifier.score(documents(spark, texts)).collect():
        text = row.text.encode()
        bytes_saved = compressed_size(text, classifier.bad) - compressed_size(
            text, classifier.good
        )
        advantage = (bytes_saved + 128 * classifier.typical) / (len(text) + 128)
        expected = advantage, np.interp(
            advantage, classifier.advantages, classifier.scores
        )
        assert (row.advantage, row.score) == pytest.approx(expected)


def test_majority_class_dictionary_is_trained_when_minority_class_has_little_text(
    labelled,
):
    docs, labels = labelled
    model = CompressionClassifier.fit(docs, labels.where("quality = 1 OR doc_id < 30"))
    is_trained = [
        zstandard.ZstdCompressionDict(dictionary).dict_id() > 0
        for dictionary in (model.good, model.bad)
    ]
    assert is_trained == [True, False] and len(model.good) == pytest.approx(
        len(model.bad), rel=0.05
    )
    assert values(model.keep_good(docs), "doc_id") == [
        doc_id for doc_id in range(300) if doc_id % 3
    ]


def test_passage_sample_is_bounded_and_covers_all_text_positions(spark):
    # Synthetic texts: each passage repeats one letter, which identifies its position in the text.
    texts = [
        "".join(letter * PASSAGE_BYTES for letter in letters)
        for letters in ("abc", "xyz")
    ] * 100
    labels = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(200)]
    )
    model = CompressionClassifier.fit(documents(spark, texts), labels, max_passages=15)
    assert len(model.good) == len(model.bad) == 15 * PASSAGE_BYTES
    assert (set(model.bad), set(model.good)) == (set(b"abc"), set(b"xyz"))


def test_classifier_scores_full_text_and_handles_edge_cases(spark, classifier):
    rng = random.Random(12)
    texts = [
        prose(rng, 500) + junk(rng, 40_000),
        junk(rng, 500) + prose(rng, 40_000),
        *EDGE_CASE_TEXTS,
        "x",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "advantage")
    scores = values(classifier.score(docs), "score", by=["doc_id"])
    assert (
        scores[0] < 0.1
        and scores[1] > 0.9
        and scores[2:4] == [0, 0]
        and scores[5] == scores[-1]
    )
    assert all(0 <= score <= 1 for score in scores)
    kept_rows = values(classifier.keep_good(docs), "doc_id", "score")
    assert kept_rows == [
        (doc_id, "extra") for doc_id, score in enumerate(scores) if score >= 0.3
    ]


@pytest.mark.parametrize(
    ("labels", "at_least"), [([], 0.5), ([1] * 30, 0.9), ([1, 1, 1, 0] * 8, 0.0)]
)
def test_fit_handles_few_or_single_class_labels(spark, labels, at_least):
    docs = documents(spark, [prose(random.Random(seed), 60) for seed in range(32)])
    labels = make_df(spark, LABEL_SCHEMA, enumerate(labels))
    assert all(
        at_least <= score <= 1
        for score in values(
            CompressionClassifier.fit(docs, labels).score(docs), "score"
        )
    )
    assert all(
        at_least <= score <= 1
        for score in values(QualityRules.fit(docs, labels).judge(docs), "rule_score")
    )


def test_empty_input_produces_no_predictions(spark, classifier, rules):
    assert (
        classifier.score(documents(spark, [])).collect()
        == rules.judge(documents(spark, [])).collect()
        == []
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        np.repeat([1.0, 2, 3, 4, 5], 200), np.repeat([0, 1, 0, 0, 1], 200)
    )
    assert knots == [1, 2, 4, 5]
    assert probabilities == pytest.approx([0, 1 / 3, 1 / 3, 1], abs=0.001)
    assert (
        0
        < probabilities[0]
        < probabilities[1]
        < probabilities[2]
        < probabilities[3]
        < 1
    )


@given(
    st.lists(
        st.lists(st.sampled_from([*"ab#|é😀 \r\n\n   "])).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_text_statistics_match_reference_implementation(texts):
    def reference_statistics(text):
        words = words_of(text)
        lines = [line for line in text.split("\n") if words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        symbol_count = sum(map(text.count, "#*$%&|<>"))
        return (
            len(words),
            len("".join(words)),
            symbol_count,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    texts = [*texts, " ".join(texts * 2)]
    actual = compute_text_statistics(pa.array(texts))
    assert list(zip(*(actual[name] for name in REPORTED_COLUMNS))) == list(
        map(reference_statistics, texts)
    )


def test_quality_rules_are_accurate_on_held_out_documents(spark, medium_corpus):
    labels = queries.read_table(spark, medium_corpus, "labels")
    result = queries.quality_verdicts(spark, medium_corpus).join(labels, "doc_id")
    test_set = result.where(held_out() & ~col("base_failed")).toPandas()
    assert 0 < test_set.quality.mean() < 1
    assert (test_set.kept == test_set.quality).mean() >= 0.98


def test_sample_corpus_statistics_match_reference_sql(spark, small_corpus):
    expected = run_duckdb_query(queries.TEXT_STATISTICS_SQL, small_corpus)
    assert_same_rows(
        queries.quality_verdicts(spark, small_corpus)
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


def test_base_rule_thresholds_and_learned_rule_filtering(spark, rules):
    rng = random.Random(13)
    words = [
        f"{word}{chr(97 + i % 26)}" for i, word in enumerate(generate_words(rng, 75))
    ]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words[:49],
            words[:50],
            words + words[:25],
            words[:74] + words[:25],
        )
    ]
    texts += [junk(rng, 100), prose(rng, 100), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "n_words")
    base_failed, kept = zip(
        *values(rules.judge(docs), "base_failed", "kept", by=["doc_id"])
    )
    assert list(base_failed) == [True, False, False, True, False, False] + [True] * len(
        EDGE_CASE_TEXTS
    )
    assert kept[4:6] == (False, True) and not any(np.array(base_failed) & kept)
    assert values(rules.keep_good(docs.union(docs)), "kept") == ["extra"] * 2 * sum(
        kept
    )


def test_booster_learns_feature_interaction():
    rng = np.random.default_rng(14)
    features = rng.uniform(-1, 1, (4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (np.abs(features[:, 1]) < 0.4)).astype(int)
    model = Booster().fit(features[:3000], labels[:3000], [0, 0, 0])
    assert ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(15)
    features = rng.uniform(0, 1, (3000, 3))
    signal = (
        features[:, 0]
        - features[:, 1]
        + np.sin(12 * features[:, :2].sum(axis=1)) * features[:, 2]
    )
    labels = (signal > rng.normal(0, 0.1, 3000)).astype(int)
    unconstrained, constrained = (
        Booster().fit(features, labels, constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    for step in ([0.05, 0, 0], [0, -0.05, 0]):
        assert (
            unconstrained.margin(features + step) < unconstrained.margin(features) - 0.1
        ).any()
        assert (
            constrained.margin(features + step) >= constrained.margin(features) - 1e-12
        ).all()
    assert ((constrained.probability(features) > 0.5) == labels).mean() > 0.7


def test_vectorized_scoring_matches_recursive_tree_traversal():
    rng = np.random.default_rng(16)
    features = rng.normal(size=(200, 2))
    model = Booster(trees=5).fit(
        features, (features.sum(axis=1) > 0).astype(int), [1, 0]
    )

    def traverse(row, node):
        if model.left[node] == node:
            return model.value[node]
        return traverse(
            row,
            model.left[node] + int(row[model.feature[node]] > model.threshold[node]),
        )

    expected = [
        model.prior + sum(traverse(row, root) for root in model.roots)
        for row in features
    ]
    assert model.margin(features) == pytest.approx(expected)
