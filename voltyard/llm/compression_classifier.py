"""A quality classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on good text and one on bad. A text's *advantage* is the number of bytes the good dictionary
saves over the bad one, per byte of text. Isotonic regression on separate labelled rows calibrates it to a probability.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from voltyard.llm.text import map_text_batches
from voltyard.llm.training import sample_labelled_docs
from voltyard.session import materialize

# Compress texts in passages: compressed whole, a long text would act as its own dictionary and mask the difference.
PASSAGE_BYTES = 512
DICTIONARY_BYTES = 32 * 1024
# Train dictionaries with word-sized and phrase-sized segments, and keep the pair that separates the classes better.
SEGMENT_BYTES = (16, 256)
LEVEL = 3
# Short texts give noisy estimates, so smooth every advantage with a prior worth this many bytes of typical text.
PRIOR_BYTES = 128
ACCEPT_THRESHOLD = 0.3

# Fewer passages than this are too few to train on, so they are used directly as the dictionary.
_MIN_PASSAGES = 16
# In a smaller trained dictionary, the entropy tables would leave little room for text.
_MIN_TRAINED_BYTES = 1024
_SCORE_SCHEMA = "saved long, size long, advantage double, score double"


@dataclass(frozen=True)
class CompressionClassifier:
    """Holds both dictionaries, the median advantage (``typical``), and the monotonic advantage-to-score curve."""

    good: bytes
    bad: bytes
    typical: float = 0.0
    advantages: tuple[float, ...] = (0.0,)
    scores: tuple[float, ...] = (0.5,)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_passages: int = 8_000,
    ) -> "CompressionClassifier":
        """Fit on ``labels`` (``doc_id``, ``quality``) for at most ``max_rows`` documents outside the holdout set.

        Half of the sample trains the dictionaries, each on at most ``max_passages`` passages; the other half is used
        for calibration. If either class has no text, scores fall back to the positive rate, or 0.5 if unavailable.
        """
        sample = materialize(
            sample_labelled_docs(docs, labels, max_rows).filter("text != ''")
        )
        is_calibration = pmod(F.hash("doc_id"), lit(2)) == 0
        good, bad = (
            _sample_passages(
                sample.filter(~is_calibration).filter(f"quality = {label}"),
                max_passages,
            )
            for label in (1, 0)
        )
        candidates = (
            cls(*_train_dictionaries(good, bad, segment_bytes))
            for segment_bytes in SEGMENT_BYTES
        )
        return min(
            (model._calibrated(sample.filter(is_calibration)) for model in candidates),
            key=lambda result: result[1],
        )[0]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``advantage`` and ``score``, the probability that the whole ``text`` is good.

        A null or empty text scores 0. Rows are scored independently, so duplicates are preserved, and empty input
        returns no rows.
        """
        scored = docs.withColumn("score", self._judgement())
        return scored.withColumns(
            {"advantage": col("score.advantage"), "score": col("score.score")}
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._judgement()["score"] >= threshold)

    def _calibrated(self, sample: DataFrame) -> tuple["CompressionClassifier", float]:
        """Return a copy of the model calibrated on the labelled sample, and its mean squared error on that sample."""
        scored = (
            sample.select("quality", self._judgement().alias("judged"))
            .select("quality", "judged.*")
            .toArrow()
        )
        if not scored.num_rows:
            return self, 0.0
        bytes_saved, size, labels = (
            scored[name].to_numpy() for name in ("saved", "size", "quality")
        )
        model = replace(self, typical=float(np.median(bytes_saved / size)))
        observed = model._advantage(bytes_saved, size)
        advantages, scores = fit_isotonic_curve(observed, labels)
        # Add endpoints to preserve the ranking of texts outside the observed range.
        advantages = (advantages[0] - 1, *advantages, advantages[-1] + 1)
        scores = (0.0, *scores, 1.0)
        mse = np.sort((np.interp(observed, advantages, scores) - labels) ** 2).mean()
        return replace(model, advantages=advantages, scores=scores), mse

    def _advantage(self, bytes_saved: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (bytes_saved + self.typical * PRIOR_BYTES) / (size + PRIOR_BYTES)

    def _judgement(self) -> Column:
        return map_text_batches(self._judge, _SCORE_SCHEMA)

    def _judge(self, texts: pa.Array) -> pa.Array:
        compress_good = _make_compressor(self.good).compress
        compress_bad = _make_compressor(self.bad).compress
        bytes_saved, size = np.zeros((2, len(texts)), np.int64)
        for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            passages = (
                text[start : start + PASSAGE_BYTES]
                for start in range(0, len(text), PASSAGE_BYTES)
            )
            bytes_saved[i] = sum(
                len(compress_bad(passage)) - len(compress_good(passage))
                for passage in passages
            )
            size[i] = len(text)
        advantage = self._advantage(bytes_saved, size)
        score = np.interp(advantage, self.advantages, self.scores) * (size > 0)
        return pa.StructArray.from_arrays(
            [bytes_saved, size, advantage, score],
            ["saved", "size", "advantage", "score"],
        )


def fit_isotonic_curve(
    values: np.ndarray, labels: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit binary labels by isotonic regression (pool adjacent violators); return pool endpoints and positive rates.

    A linear ramp with the weight of one row is blended in, so the curve rises within each pool and never hits 0 or 1.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    for last, count, positives in zip(
        unique_values.tolist(),
        np.bincount(inverse).tolist(),
        np.bincount(inverse, labels).tolist(),
    ):
        first = last
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            first, _, prev_count, prev_positives = pools.pop()
            count, positives = count + prev_count, positives + prev_positives
        pools.append((first, last, count, positives))
    rates = {
        endpoint: positives / count
        for first, last, count, positives in pools
        for endpoint in (first, last)
    }
    ramp = np.linspace(0, 1, len(rates) + 2)[1:-1]
    return (
        list(rates),
        (
            (np.array(list(rates.values())) * len(values) + ramp) / (len(values) + 1)
        ).tolist(),
    )


def _sample_passages(sample: DataFrame, max_passages: int) -> list[bytes]:
    """Sample passages by hash from anywhere in each text, round-robin across documents."""
    content = col("text").cast("binary")
    starts = sequence(lit(1), length(content), lit(PASSAGE_BYTES))
    hashed_starts = transform(
        starts,
        lambda start: struct(
            xxhash64("doc_id", start).alias("draw"), start.alias("start")
        ),
    )
    passages = sample.select(
        "doc_id",
        "text",
        posexplode(sort_array(hashed_starts)["start"]).alias("turn", "start"),
    )
    passages = passages.select(
        "turn",
        "doc_id",
        substring(content, col("start"), PASSAGE_BYTES).alias("passage"),
    )
    return [
        bytes(row.passage)
        for row in passages.orderBy("turn", xxhash64("doc_id")).take(max_passages)
    ]


def _train_dictionaries(
    good: list[bytes], bad: list[bytes], segment_bytes: int
) -> list[bytes]:
    """Train two dictionaries of equal size, since a larger one would compress better regardless of class.

    A class with too little text to train on uses its raw text as the dictionary. The other is still trained.
    """
    available_bytes = min(sum(map(len, passages)) for passages in (good, bad))
    required_bytes = _MIN_PASSAGES * PASSAGE_BYTES
    size = (
        available_bytes
        if available_bytes < required_bytes
        else min(DICTIONARY_BYTES, available_bytes // 2)
    )

    def build_dictionary(passages: list[bytes]) -> bytes:
        if sum(map(len, passages)) < required_bytes or size < _MIN_TRAINED_BYTES:
            return b"".join(passages)[:size]
        return zstandard.train_dictionary(
            size, passages, k=min(segment_bytes, size), d=6, level=LEVEL
        ).as_bytes()

    return [build_dictionary(good), build_dictionary(bad)]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
