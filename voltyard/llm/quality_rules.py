"""Document quality filter: two fixed base rules plus boosted trees trained on text statistics."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from voltyard.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    row_counts,
    offsets_to_row_indices,
)
from voltyard.llm.boosting import Booster, TreeEnsemble
from voltyard.llm.text import TextBytes, map_text_batches, compute_rolling_hashes
from voltyard.llm.training import sample_labelled_docs

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
VERDICT_FIELDS = {
    **dict.fromkeys(REPORTED_COLUMNS, "long"),
    "base_failed": "boolean",
    "kept": "boolean",
    "rule_score": "double",
}

# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher value never raises the score.
FEATURES = {
    "length": ("n_words", None, 0),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "sentence_marks": ("n_stops", "n_words", 0),
    "symbols": ("n_symbols", "word_chars", -1),
    "capitals": ("n_capitals", "word_chars", -1),
    "digits": ("n_digits", "word_chars", -1),
    "exclamations": ("n_exclamations", "n_words", -1),
    "repeated_lines": ("n_dup_lines", "n_lines", -1),
    "repeated_phrases": ("n_repeat_words", "n_words", -1),
    "stutter": ("n_stutters", "n_words", -1),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the base rules and the model features."""
    text = TextBytes(texts)
    words, lines = text.words(), text.lines()
    # Salt each hash with its row index so that duplicates only match within the same text.
    word_rows = offsets_to_row_indices(words.offsets)
    line_rows = offsets_to_row_indices(lines.offsets)
    word_hashes = text.hashes(words) + word_rows.view(np.uint64) * GOLDEN_RATIO_64
    line_hashes = text.hashes(lines) + line_rows.view(np.uint64) * GOLDEN_RATIO_64
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )

    ngram_hashes = compute_rolling_hashes(word_hashes, REPEAT_WINDOW)
    valid_starts = np.flatnonzero(
        word_rows[: len(ngram_hashes)] == word_rows[REPEAT_WINDOW - 1 :]
    )
    repeated_starts = valid_starts[
        pd.Index(ngram_hashes[valid_starts]).duplicated(keep=False)
    ]
    in_repeated_ngram = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + offset] = True

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return row_counts(mask, text.bounds)

    is_continuation_byte = text.data >> 6 == 0b10
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(text.bounds)
        - count_bytes(is_continuation_byte | ~text.in_words()),
        "n_symbols": count_bytes(text.among(SYMBOLS)),
        "n_capitals": count_bytes(text.between("A", "Z")),
        "n_digits": count_bytes(text.between("0", "9")),
        "n_stops": count_bytes(text.among(".,")),
        "n_exclamations": count_bytes(text.among("!")),
        "n_lines": row_counts(has_word, lines.offsets),
        "n_dup_lines": row_counts(
            has_word & pd.Index(line_hashes).duplicated(), lines.offsets
        ),
        "n_repeat_words": row_counts(in_repeated_ngram, words.offsets),
        "n_stutters": row_counts(word_hashes[1:] == word_hashes[:-1], words.offsets),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numer] / (np.maximum(counts[denom], 1) if denom else 1)
            for numer, denom, _ in FEATURES.values()
        ]
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that keeps texts passing the base rules with a predicted probability of at least ``keep_from``.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of its
    words are in repeated word trigrams. Null text is treated as empty and fails. Rows are evaluated independently,
    so duplicates are preserved, and empty input returns no rows.
    """

    forest: TreeEnsemble
    min_words: int = 50
    max_repeat_percent: int = 50
    keep_from: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        booster: Booster = Booster(),
    ) -> "QualityRules":
        """Train on ``labels`` (``doc_id``, ``quality``) for up to ``max_rows`` documents outside the holdout set.

        If there are no labels, only the base rules reject documents.
        """
        sample = sample_labelled_docs(docs, labels, max_rows)
        train_data = sample.select(
            "doc_id",
            "quality",
            map_text_batches(_compute_feature_vectors, "array<double>").alias(
                "features"
            ),
        )
        train_data = train_data.toArrow().sort_by("doc_id")
        features = (
            train_data["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        monotonic_constraints = [constraint for _, _, constraint in FEATURES.values()]
        return cls(
            booster.fit(
                features, train_data["quality"].to_numpy(), monotonic_constraints
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``REPORTED_COLUMNS``, ``base_failed``, ``kept`` and ``rule_score``, using the full ``text``.

        ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
        line, and ``n_repeat_words`` counts words in repeated trigrams, including the first occurrence.
        """
        scored_df = docs.withColumn("kept", self._verdict())
        return scored_df.withColumns(
            {name: col("kept")[name] for name in VERDICT_FIELDS}
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality filter, unchanged."""
        return docs.where(self._verdict()["kept"])

    def _verdict(self) -> Column:
        return map_text_batches(
            self._judge,
            ", ".join(f"{name} {dtype}" for name, dtype in VERDICT_FIELDS.items()),
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        n_words = counts["n_words"]
        failed = (n_words < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        score = self.forest.probability(build_feature_matrix(counts))
        columns = [
            *(counts[name] for name in REPORTED_COLUMNS),
            failed,
            ~failed & (score >= self.keep_from),
            score,
        ]
        return pa.StructArray.from_arrays(columns, list(VERDICT_FIELDS))


def _compute_feature_vectors(texts: pa.Array) -> pa.Array:
    return to_list_array(
        build_feature_matrix(compute_text_statistics(texts)).ravel(),
        np.arange(len(texts) + 1) * len(FEATURES),
    )
