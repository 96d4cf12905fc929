"""Tests that packed sequences contain every token exactly once, have no gaps and unpack to the input documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.landing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)
from voltyard.llm.encoding import get_tokenizer_path
from voltyard.llm.packing import pack_documents, assemble_sequences
from voltyard.llm.queries import TRAINING_TOKENIZER, packed_pieces, read_table

END, PAD = 2, 0


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TRAINING_TOKENIZER)))
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    )


def pack_with_training_tokenizer(docs, sequence_length):
    return pack_documents(
        docs, get_tokenizer_path(TRAINING_TOKENIZER), END, sequence_length
    )


def test_packing_round_trips_every_row(spark, ids_of):
    rng = random.Random(21)
    rows = list(
        enumerate(
            [prose(rng, rng.randrange(60)) for _ in range(80)]
            + [prose(rng, 9_000), *EDGE_CASE_TEXTS]
        )
    )
    rows += [rows[0], rows[0], (None, "no id")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "position", "ids", "offset"
    ).repartition(7)
    sequences = (
        assemble_sequences(pack_with_training_tokenizer(docs, 50), PAD, 50)
        .sort("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert (
        {len(row.input_ids) for row in sequences[:-1]}
        == {row.n_tokens for row in sequences[:-1]}
        == {50}
    )
    unpacked = []
    for row in sequences:
        assert [piece.offset for piece in row.boundaries] == [
            0,
            *np.cumsum([p.length for p in row.boundaries])[:-1],
        ]
        for piece in row.boundaries:
            if piece.start == 0:
                unpacked.append((piece.doc_id, []))
            assert (piece.doc_id, piece.start) == (
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(
                row.input_ids[piece.offset : piece.offset + piece.length]
            )
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in unpacked) == Counter(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("words", "last"),
    [(15, []), (18, [320, 320, END, *[PAD] * 13]), (19, [320, 320, 320, END])],
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    input_ids = values(
        assemble_sequences(
            pack_with_training_tokenizer(documents(spark, ["a " * words]), 16), PAD, 16
        ),
        "input_ids",
        by=["sequence_id"],
    )
    assert input_ids[1:] == ([last] if last else [])


def test_empty_input_produces_no_pieces(spark):
    assert pack_with_training_tokenizer(documents(spark, []), 16).collect() == []


def test_sample_corpus_pieces_match_tokenizer_output(
    spark, small_corpus, ids_of, capsys
):
    expected = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, small_corpus, "documents").collect()
    }
    result = packed_pieces(spark, small_corpus)
    pieces = result.toPandas()
    for piece in pieces.itertuples():
        ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    assert set(pieces.groupby("sequence_id").length.sum().iloc[:-1]) == {4096}
    result.explain()
    assert "ShuffleQueryStage" not in capsys.readouterr().out
