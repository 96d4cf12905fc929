"""Tests for trie-based token counts, compared with an exhaustive search over word segmentations."""

import random
import re
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.landing import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from voltyard.llm.encoding import get_tokenizer_path
from voltyard.llm.queries import COUNTING_TOKENIZER, read_table, token_counts
from voltyard.llm.token_counts import Trie, UnigramModel, count_tokens


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(get_tokenizer_path(COUNTING_TOKENIZER))


def count_word_tokens(model, word):
    @cache
    def score_suffix(suffix):
        if not suffix:
            return 0, 0
        candidates = [
            (model.scores[suffix[:end]], 1, end)
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in model.scores
        ]
        if suffix[0] not in model.scores:
            candidates.append(
                (
                    model.unknown_score,
                    len(suffix[0].encode()) if model.byte_fallback else 1,
                    1,
                )
            )
        return max(
            (
                score + score_suffix(suffix[end:])[0],
                score_suffix(suffix[end:])[1] - num_tokens,
            )
            for score, num_tokens, end in candidates
        )

    return -score_suffix(word)[1]


def pre_tokenize(text):
    return re.findall(r"[\t-\r]| *[^\t-\r ]+| +", f" {text}" if text else "")


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), max_size=15
    ),
    st.lists(st.text("abé梦", min_size=1, max_size=9), max_size=25),
    st.booleans(),
)
@settings(deadline=None)
def test_shared_prefix_scores_give_optimal_segmentation_per_word(
    pieces, words, byte_fallback
):
    model = UnigramModel(pieces, byte_fallback)
    trie = Trie(words)
    model.store_counts(trie)
    assert trie.terminal_counts == {
        word: count_word_tokens(model, word) for word in words
    }


def test_trie_stores_each_prefix_once():
    trie = Trie(["tent", "ten", "tea", "to", "ten"])
    assert list(trie.branches()) == [(0, "tea"), (2, "ten"), (3, "tent"), (1, "to")]


def test_prefers_most_likely_segmentation_over_shortest():
    model = UnigramModel({" ": -1, "a": -1, "b": -1, "ab": -3, "ba": -2})
    assert [
        row["n_tokens"] for row in model.count(pa.array(["ab", "ba", "é"])).to_pylist()
    ] == [3, 2, 3]


def test_counts_long_edge_case_and_duplicate_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "x",
        "  two  spaces \n\n next",
        prose(random.Random(6), 20_000),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens", "other"), model
    )
    expected = [
        (
            sum(count_word_tokens(model, word) for word in pre_tokenize(text)),
            len(pre_tokenize(text)),
        )
        for text in texts
    ]
    assert values(counts_df, "n_tokens", "n_pre_tokens", by=["doc_id"]) == expected
    assert counts_df.columns == ["doc_id", "text", "n_tokens", "other", "n_pre_tokens"]


def test_very_long_word_is_not_truncated():
    assert (
        UnigramModel({" ": -1, "aa": -1})
        .count(pa.array(["a" * 200_000]))[0]["n_tokens"]
        .as_py()
        == 100_001
    )


def test_empty_input_returns_no_rows(spark, model):
    assert count_tokens(documents(spark, []), model).collect() == []


def test_counts_approximate_sentencepiece_tokenizer(spark, small_corpus):
    texts = values(read_table(spark, small_corpus, "documents"), "text", by=["doc_id"])
    expected = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(COUNTING_TOKENIZER))
    ).encode(texts)
    actual = values(token_counts(spark, small_corpus), "n_tokens", by=["doc_id"])
    assert len(actual) == len(texts)
    assert sum(actual) == pytest.approx(sum(map(len, expected)), rel=0.03)


def test_unigram_model_file_uses_stored_scores_and_matches_sentencepiece(tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    # Build a synthetic model file with random scores. Piece type 2 marks the unknown token.
    rng = random.Random(27)
    space = "\N{LOWER ONE EIGHTH BLOCK}"
    pieces = {
        space,
        *"abc",
        *(
            rng.choice([space, ""]) + "".join(rng.choices("abc", k=3))
            for _ in range(25)
        ),
    }
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(
            serialize_piece(piece, -rng.uniform(1, 9)) for piece in sorted(pieces)
        )
    )
    texts = [
        " ".join("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(5))
        for _ in range(50)
    ]
    counts = (
        UnigramModel.from_sentencepiece(model_path)
        .count(pa.array(texts))
        .field("n_tokens")
        .to_pylist()
    )
    assert counts == list(
        map(len, SentencePieceProcessor(model_file=str(model_path)).encode(texts))
    )
