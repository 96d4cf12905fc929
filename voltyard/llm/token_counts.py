"""Token counting with a unigram model, using a trie to share Viterbi computation between words.

A unigram tokenizer segments a text into the pieces with the highest total log probability. The best score at a
position depends only on the preceding characters, so words with a common prefix share those *forward scores*.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from voltyard.llm.arrays import row_sums
from voltyard.llm.memo import WordCache
from voltyard.llm.text import TextBytes, map_text_batches

# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
# Scores are stored as fixed-point multiples of this unit, so that ties do not depend on summation order.
SCORE_UNIT = 2.0**-20


class Trie:
    """A trie of distinct words, stored in depth-first order.

    Words are inserted in sorted order, so each shares a prefix with the previous word and adds one node per remaining
    character. ``terminal_counts`` holds the count stored at each word's terminal node.
    """

    def __init__(self, words: Iterable[str]):
        self.terminal_counts = dict.fromkeys(sorted(words), 0)

    def branches(self) -> Iterator[tuple[int, str]]:
        """Yield ``(length of the prefix shared with the previous word, word)``, visiting every node once."""
        previous_word = ""
        for word in self.terminal_counts:
            prefix_len = 0
            max_prefix_len = min(len(previous_word), len(word))
            while (
                prefix_len < max_prefix_len
                and previous_word[prefix_len] == word[prefix_len]
            ):
                prefix_len += 1
            yield prefix_len, word
            previous_word = word


class UnigramModel:
    """A vocabulary of pieces and their log probabilities. A space is part of the piece that follows it.

    An out-of-vocabulary character counts as one token per UTF-8 byte with ``byte_fallback``, otherwise as one token.
    Ties between segmentations are broken in favour of fewer tokens.
    """

    def __init__(
        self, log_probabilities: Mapping[str, float], byte_fallback: bool = True
    ):
        self.scores = {
            piece: round(score / SCORE_UNIT)
            for piece, score in log_probabilities.items()
        }
        self.unknown_score = min(self.scores.values(), default=0) - round(
            UNKNOWN_PENALTY / SCORE_UNIT
        )
        self.byte_fallback = byte_fallback
        # Index all piece suffixes, so that the backward scan from a node can stop as soon as no piece can match.
        suffixes = {
            piece[start:]: None
            for piece in self.scores
            for start in range(1, len(piece))
        }
        self._ends: dict[str, int | None] = suffixes | self.scores
        self._memo = WordCache(self._counts_in_order)

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file. Its text normalisation rules are not applied.

        A byte-pair encoding (BPE) model stores merge ranks instead of probabilities. These are converted to
        probabilities using Zipf's law, so the counts only approximate those of the original tokenizer.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        ids = range(processor.get_piece_size())
        normal_ids = [
            i
            for i in ids
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        ]
        scores = [processor.get_score(piece_id) for piece_id in normal_ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = [
                -math.log(rank * harmonic_sum) for rank in range(1, len(scores) + 1)
            ]
        pieces = (
            processor.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            for piece_id in normal_ids
        )
        return cls(dict(zip(pieces, scores)), any(map(processor.is_byte, ids)))

    def store_counts(self, trie: Trie) -> None:
        """Compute each node's forward score once and store the token count of each word's best segmentation."""
        suffixes, scores = self._ends, self.scores
        # Forward score and token count of each node on the current path.
        forward_scores, token_counts = [0], [0]
        for prefix_len, word in trie.branches():
            del forward_scores[prefix_len + 1 :], token_counts[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                start = end - 1
                best_score = forward_scores[start] + scores.get(
                    word[start], self.unknown_score
                )
                best_count = token_counts[start] + 1
                if self.byte_fallback and word[start] not in scores:
                    best_count = token_counts[start] + len(word[start].encode())
                while start and (piece := word[start - 1 : end]) in suffixes:
                    start -= 1
                    if (score := suffixes[piece]) is not None:
                        score += forward_scores[start]
                        if (
                            score > best_score
                            or score == best_score
                            and token_counts[start] < best_count
                        ):
                            best_score = score
                            best_count = token_counts[start] + 1
                forward_scores.append(best_score)
                token_counts.append(best_count)
            trie.terminal_counts[word] = token_counts[-1]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_tokens`` and ``n_pre_tokens`` for each text."""
        text_bytes = TextBytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        )
        is_space = text_bytes.among(" ")
        is_control = text_bytes.between("\t", "\r")
        is_boundary = is_space | is_control
        is_boundary[1:] = (
            is_boundary[1:] & ~(is_space[1:] & is_space[:-1]) | is_control[:-1]
        )
        pre_tokens = text_bytes.runs(np.ones_like(is_boundary), cut_before=is_boundary)
        counts, offsets = self._memo.look_up(text_bytes, pre_tokens)
        totals = [row_sums(counts, offsets), np.diff(offsets)]
        return pa.StructArray.from_arrays(totals, ["n_tokens", "n_pre_tokens"])

    def _counts_in_order(self, words: list[str]) -> list[tuple[int]]:
        trie = Trie(words)
        self.store_counts(trie)
        return [(trie.terminal_counts[word],) for word in words]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace ``n_tokens`` and ``n_pre_tokens`` for the full ``text``; both are 0 if it is null or empty.

    A space is prepended to the text. A *pre-token* is a word with its leading spaces, or a single other whitespace
    character; pieces never cross pre-token boundaries. Each worker builds a trie of unseen pre-tokens and caches
    their counts, so no shuffle is needed. Rows are counted independently; empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    counts = map_text_batches(
        lambda texts: broadcast_model.value.count(texts),
        "n_tokens long, n_pre_tokens long",
    )
    counted_df = docs.withColumn("n_tokens", counts)
    return counted_df.withColumns(
        {name: col("n_tokens")[name] for name in ("n_tokens", "n_pre_tokens")}
    )
