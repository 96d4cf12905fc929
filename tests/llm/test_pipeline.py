"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_df, with_conflicting_columns, words_of
from voltyard.llm.queries import read_table
from voltyard.session import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_processes_previous_stage_output(spark, medium_corpus):
    docs = read_table(spark, medium_corpus, "documents")
    labels = dict(
        read_table(spark, medium_corpus, "labels").select("doc_id", "quality").collect()
    )
    good_docs = {
        row.doc_id: row
        for row in docs.collect()
        if labels.get(row.doc_id) and len(words_of(row.text)) >= 50
    }
    original = max(good_docs.values(), key=lambda row: len(row.text))
    # Synthetic rows: exact and near duplicates of a high-quality document, and rows with null or empty text.
    extra_rows = [
        original,
        (5000, original.text),
        (5001, f"Also. {original.text}"),
        (5002, None),
        (5003, ""),
        (None,),
    ]
    docs = with_conflicting_columns(
        docs.union(make_df(spark, DOCUMENT_SCHEMA, extra_rows)),
        "score",
        "kept",
        "component_id",
        "size",
        "offset",
    )
    *filtered, mixed, pieces = run_stages(spark, docs, medium_corpus)
    input_ids, after_classifier, after_rules, after_dedup = (
        Counter(row.doc_id for row in rows) for rows in filtered
    )

    assert input_ids > after_classifier > after_rules > after_dedup
    assert len(good_docs.keys() & after_rules) >= 0.98 * len(good_docs)
    assert not any(labels.get(doc_id) == 0 for doc_id in after_rules)
    assert {5000, 5001} <= after_rules.keys() and not {
        5000,
        5001,
        5002,
        5003,
        None,
    } & after_dedup.keys()
    assert (
        len({row.text for row in filtered[-1]}) == len(filtered[-1]) == len(after_dedup)
    )

    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        copy_counts.keys() < after_dedup.keys() and 1 < max(copy_counts.values()) <= 3
    )
    assert all(row.n_chars == len(row.text) and row.kept == "extra" for row in mixed)
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (filtered[-1], mixed)
    )
    assert words_after == pytest.approx(words_before, abs=10)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copy_counts
    packed_ids = [
        piece.doc_id
        for piece in sorted(pieces, key=lambda piece: piece.doc_position)
        if piece.start == 0
    ]
    assert (
        sum(prev_id == next_id for prev_id, next_id in pairwise(packed_ids))
        <= 2
        < len(packed_ids) - len(copy_counts)
    )


def test_long_document_passes_all_stages_without_truncation(spark, medium_corpus):
    good_labels = read_table(spark, medium_corpus, "labels").filter("quality = 1")
    texts = (
        read_table(spark, medium_corpus, "documents")
        .join(good_labels, "doc_id")
        .sort("doc_id")
        .select("text")
        .collect()
    )
    text = "\n".join(
        dict.fromkeys(line for row in texts for line in row.text.splitlines())
    )
    *_, mixed, pieces = run_stages(
        spark,
        make_df(spark, DOCUMENT_SCHEMA, [(1, text, "en", "web", 0)]),
        medium_corpus,
    )
    assert len(text) > 200_000 and [row.text for row in mixed] == [text]
    assert sum(piece.length for piece in pieces) == pieces[0].doc_tokens > 10 * 4096


def test_all_stages_handle_empty_input(spark, small_corpus):
    assert not any(run_stages(spark, make_df(spark, DOCUMENT_SCHEMA, []), small_corpus))


def test_end_to_end_run_produces_full_length_sequences(spark, small_corpus):
    sequence_lengths = (
        corpus_pipeline.run(spark, small_corpus)
        .groupBy("sequence_id")
        .agg(F.sum("length"))
        .sort("sequence_id")
    )
    *full_sequences, _ = sequence_lengths.collect()
    assert (
        full_sequences
        == [(sequence_id, 4096) for sequence_id in range(len(full_sequences))]
        != []
    )
