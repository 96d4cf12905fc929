"""Tests that corpus mixing meets its per-source targets, upsamples evenly and is deterministic."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.landing import values
from tests.llm.corpus import make_df, with_conflicting_columns, words_of
from voltyard.llm.mixing import (
    CorpusMix,
    BlockSchedule,
    SizedCorpus,
    compute_capped_targets,
    permute,
)
from voltyard.llm.queries import source_mix, build_default_mix

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"hot": 1, "mid": 2, "tiny": 3, None: 1, "blank": 2}


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which every word is unique, so that each word can be traced through the mix."""
    rng = random.Random(22)
    sources = ["hot"] * 90 + ["mid"] * 25 + ["tiny", "unwanted"] + [None] * 20
    sizes = [3000] + [rng.randrange(1, 80) for _ in sources[1:]]
    separators = [" ", "\n", " \x0b"]
    texts = [
        " " + "".join(f"w{n}.{pos}é{rng.choice(separators)}" for pos in range(size))
        for n, size in enumerate(sizes)
    ]
    return [
        *zip(range(len(texts)), sources, texts),
        (900, "blank", None),
        (901, "hot", ""),
        (None, "mid", "no id"),
    ]


def make_mix(docs):
    return CorpusMix(SizedCorpus(docs), WEIGHTS, block_words=64, shard_blocks=4)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 900, "b": 90, "c": 10, "d": 0, "e": 50}
    weights = {"a": 1, "b": 1, "c": 3, "d": 1}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 700,
        "b": 270,
        "c": 30,
        "d": 0,
        "e": 0,
    }


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_different_keys_give_uncorrelated_permutations(count):
    permutations = [
        permute(np.arange(count), np.full(count, count), np.full(count, key, np.uint64))
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(count))
    assert (
        count < 1000
        or np.abs(
            np.corrcoef([np.arange(count), *permutations])[np.triu_indices(3, 1)]
        ).max()
        < 0.15
    )


@given(
    st.lists(st.tuples(st.integers(0, 400), st.floats(0, 3)), min_size=1, max_size=7),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=60)
def test_schedule_fills_each_slot_once_and_meets_quotas(sources, block_words):
    sizes = np.array([size for size, _ in sources])
    quotas = np.array([int(size * epochs) for size, epochs in sources])
    schedule = BlockSchedule(sizes, quotas, block_words, shard_blocks=5, seed=1)
    if not schedule.cycles:
        assert not quotas.any()
        return
    slots = pa.Table.from_batches(
        shard for cycle in range(schedule.cycles) for shard in schedule.shards(cycle)
    )
    slots = slots.to_pandas()
    assert sorted(slots.shard * 5 + slots.slot) == list(range(len(slots)))
    assert list(np.bincount(slots.source_no, slots.words, len(sizes))) == list(quotas)
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    assert (slots.words > 0).all() and (
        slots.block * block_words + slots.words <= sizes[slots.source_no]
    ).all()


def test_per_shard_source_counts_have_multinomial_mean_and_variance():
    schedule = BlockSchedule(
        np.array([10**6] * 2),
        np.array([8_000, 24_000]),
        block_words=1,
        shard_blocks=100,
        seed=0,
    )
    counts = [
        shard["source_no"].to_pylist().count(0)
        for cycle in range(20)
        for shard in schedule.shards(cycle)
    ]
    assert np.mean(counts) == 25
    assert np.var(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.35)


def test_report_pieces_and_documents_are_consistent_and_meet_targets(spark, rows):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "size", "print", "spans", "row", "words"
    )
    mix = make_mix(docs)
    report = mix.report().collect()
    sizes = {doc_id: len(words_of(text)) for doc_id, _, text in rows}
    assert {row.doc_id: row.size for row in report} == sizes and len(report) == len(
        rows
    )
    assert sum(mix.targets.values()) == pytest.approx(sum(sizes.values()))
    assert (mix.targets["tiny"], mix.targets["unwanted"], mix.targets["blank"]) == (
        3 * sizes[115],
        0,
        0,
    )
    for source, target in mix.targets.items():
        assert sum(row.taken for row in report if row.source == source) == round(target)

    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    word_counts = Counter(
        (row.doc_id, word) for row in mixed_df.collect() for word in words_of(row.text)
    )
    words_by_doc = {doc_id: words_of(text) for doc_id, _, text in rows}
    pieces = mix.pieces().collect()
    assert word_counts == Counter(
        (p.doc_id, word)
        for p in pieces
        for word in words_by_doc[p.doc_id][p.start :][: p.length]
    )
    for row in report:
        repeat_counts = [
            word_counts[row.doc_id, word] for word in words_by_doc[row.doc_id]
        ]
        assert sum(repeat_counts) == row.taken
        assert all(
            abs(count - row.target / row.source_size) < 1 for count in repeat_counts
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, rows):
    expected = Counter(
        make_mix(make_df(spark, DOCUMENT_SCHEMA, rows)).pieces().collect()
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        Counter(
            make_mix(make_df(other_session, DOCUMENT_SCHEMA, rows[::-1], partitions=5))
            .pieces()
            .collect()
        )
        == expected
    )


def test_joining_texts_to_sampled_spans_shuffles_each_side_once(spark, rows, capsys):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    make_mix(make_df(no_broadcast_session, DOCUMENT_SCHEMA, rows)).documents().explain()
    # One exchange for the texts and one for the spans sampled from them.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(print") == 2


def test_slot_contents_match_slices_of_source_word_streams(spark, rows):
    mix = make_mix(make_df(spark, DOCUMENT_SCHEMA, rows))
    words_by_doc = {doc_id: words_of(text) for doc_id, _, text in rows}
    streams = defaultdict(list)
    for row in mix._layout.sort("position").collect():
        streams[row.source_no] += words_by_doc[row.doc_id]
    slots = mix.slots().collect()
    expected = {
        (slot.shard, slot.slot): sorted(
            streams[slot.source_no][64 * slot.block :][: slot.words]
        )
        for slot in slots
    }
    actual = defaultdict(list)
    for piece in mix.pieces().collect():
        actual[piece.shard, piece.slot] += words_by_doc[piece.doc_id][piece.start :][
            : piece.length
        ]
    assert {key: sorted(words) for key, words in actual.items()} == expected


def test_order_is_deterministic_and_adjacent_repeats_do_not_exceed_chance(spark):
    rows = [(doc_id, "a", "some words " * 10) for doc_id in range(400)]
    first_run, second_run = (
        [
            row.doc_id
            for row in CorpusMix(
                corpus, {"a": 1}, 3 * 8000, block_words=64, shard_blocks=4
            )
            .documents()
            .collect()
        ]
        for corpus in (
            SizedCorpus(make_df(spark, DOCUMENT_SCHEMA, input_rows))
            for input_rows in (rows, rows[::-1])
        )
    )
    assert first_run == second_run and len(first_run) == 1200
    # In a random order, two of the 1199 adjacent pairs would be repeats on average.
    assert sum(prev_id == next_id for prev_id, next_id in pairwise(first_run)) <= 2


def test_long_text_is_not_truncated_and_max_sources_is_enforced(spark):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(1, "a", "word " * 300_000)])
    assert values(build_default_mix(docs).documents(), "text") == ["word " * 300_000]
    with pytest.raises(ValueError, match="max_sources"):
        SizedCorpus(docs, max_sources=0)


def test_duplicate_rows_are_counted_separately(spark):
    mix = build_default_mix(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(1, "a", "x y"), (1, "a", "x y"), (1, "a", "z"), (1, "a", None)],
        )
    )
    assert values(mix.report(), "size", "source_size", "taken") == [
        (0, 5, 0),
        (1, 5, 1),
        (2, 5, 2),
        (2, 5, 2),
    ]
    assert values(mix.documents(), "text") == ["x y", "x y", "z"]


def test_empty_input_produces_empty_mix(spark):
    mix = build_default_mix(make_df(spark, DOCUMENT_SCHEMA, []))
    assert mix.report().collect() == mix.documents().collect() == []


def test_default_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["é", None, "b", "Z", "src10", "src2"]
    mix = build_default_mix(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, source, "x y") for doc_id, source in enumerate(sources)],
        )
    )
    assert mix.targets == {"Z": 1, "b": 2, "src10": 3, "src2": 1, "é": 2, None: 3}


def test_sample_corpus_mix_meets_targets(spark, small_corpus):
    report = source_mix(spark, small_corpus).toPandas()
    source_totals = report.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert (report.taken <= 3 * report["size"]).all()
