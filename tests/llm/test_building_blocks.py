"""Tests for helpers shared by several operators, checked against plain Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, brute_force_components, make_df, words_of
from voltyard.llm.arrays import slice_by_bytes
from voltyard.llm.components import connected_components
from voltyard.llm.encoding import TextEncoder, get_tokenizer_path
from voltyard.llm.memo import WordCache
from voltyard.llm.text import TextBytes, compute_shingle_sets

batches = st.lists(st.text("aAbÉé\x00 \n\t ", max_size=40), min_size=1, max_size=6)


def rows_of(values, offsets):
    return [values[start:end].tolist() for start, end in zip(offsets[:-1], offsets[1:])]


@given(batches)
@settings(deadline=None)
def test_splits_words_and_hashes_them_without_collisions(texts):
    text = TextBytes(pa.array(["cut off", *texts])[1:])
    words = text.words()
    actual = text.strings(words.starts, words.ends)
    assert rows_of(np.array(actual, object), words.offsets) == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(actual, text.hashes(words))))
        == len(set(actual))
        == len(set(text.hashes(words)))
    )


@given(batches, st.integers(1, 5))
@settings(deadline=None)
def test_hashed_shingle_sets_preserve_set_and_intersection_sizes(texts, width):
    word_lists = [text.encode().lower().split() for text in texts]
    expected = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in word_lists
    ]
    actual = rows_of(*compute_shingle_sets(pa.array(texts), width))
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slice_by_bytes_covers_all_texts_without_splitting_any():
    texts = pa.array(["a" * 4, "", "b" * 25, "c", None, "d" * 9, "e"])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 7),
    ]


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def to_code_points(words):
        cache_misses.extend(words)
        return [list(map(ord, word)) for word in words]

    cache = WordCache(to_code_points, max_bytes=100)
    for texts in (["ab c ab", "", "c"], ["c ab d"], ["e f g h i"], ["ab"]):
        text = TextBytes(pa.array(texts))
        assert rows_of(*cache.look_up(text, text.words())) == [
            [*map(ord, doc.replace(" ", ""))] for doc in texts
        ]
    assert sorted(cache_misses) == ["ab", "ab", *"cdefghi"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    rng = random.Random(1)
    parts = [
        *"abzAJ19.,'!< \n\t\x0b\x1c\x85 ́̌Σİ梦😀",
        "'s",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(str(get_tokenizer_path(name))).encode_batch(
        texts, add_special_tokens=False
    )
    assert rows_of(*TextEncoder(get_tokenizer_path(name)).encode(pa.array(texts))) == [
        enc.ids for enc in expected
    ]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (1000, 1000),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df(spark, "a long, b long", [*edges, *edges[:9], (None, 5)])
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
