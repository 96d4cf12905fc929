"""Vectorized extraction of words, lines and word n-grams from the UTF-8 bytes of a batch of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

from voltyard.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    mix64,
    slice_by_bytes,
)
from voltyard.llm.tasks import map_values


def sanitize_text(column: str = "text") -> Column:
    """Sanitize a text column for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def map_text_batches(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    column: str = "text",
) -> Column:
    """Return a column that applies ``kernel`` to the sanitized texts in chunks of a few megabytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    return map_values(sanitize_text(column), apply_in_chunks, result_type)


class Spans(NamedTuple):
    """Non-empty byte ranges in text order. Text ``i`` has the spans from ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBytes:
    """The concatenated bytes of a batch of non-null texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.bounds = bounds - bounds[0]
        self._padded = np.zeros(self.bounds[-1] + 8, np.uint8)
        self.data = self._padded[:-8]
        self.data[:] = np.frombuffer(data_buffer or b"", np.uint8)[
            bounds[0] : bounds[-1]
        ]

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
        return self.data - ord(first) <= ord(last) - ord(first)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return np.logical_or.reduce(
            [self.data == ord(character) for character in characters]
        )

    def in_words(self) -> np.ndarray:
        """Return a mask of the word bytes, i.e. everything except ASCII whitespace."""
        return ~(self.among(" ") | self.between("\t", "\r"))

    def runs(self, mask: np.ndarray, cut_before: np.ndarray | None = None) -> Spans:
        """Return the contiguous runs in ``mask``, split at text boundaries and before bytes set in ``cut_before``."""
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = ~(mask[1:] & mask[:-1])
        is_boundary[self.bounds] = True
        if cut_before is not None:
            is_boundary[:-1] |= cut_before
        starts = np.flatnonzero(mask & is_boundary[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask & is_boundary[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> Spans:
        return self.runs(self.in_words())

    def lines(self) -> Spans:
        return self.runs(~self.among("\n"))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        block_counts = (spans.ends - spans.starts + 7) >> 3
        block_starts = concat_ranges(spans.starts, block_counts, step=8)
        remaining_bytes = (np.repeat(spans.ends, block_counts) - block_starts).view(
            np.uint64
        )
        blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return row_sums(
            mix64(blocks + remaining_bytes * GOLDEN_RATIO_64),
            lengths_to_offsets(block_counts),
        )

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        content = self.data.tobytes()
        return [
            content[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingle hashes as flat values and offsets, after lowercasing ASCII letters.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    text_bytes = TextBytes(texts)
    text_bytes.data |= text_bytes.between("A", "Z").view(np.uint8) << 5
    words = text_bytes.words()
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than the shingle width still fills a single window.
    padded = np.zeros(len(words.starts) + len(texts) * (width - 1), np.uint64)
    padded[
        np.arange(len(words.starts))
        + offsets_to_row_indices(words.offsets) * (width - 1)
    ] = text_bytes.hashes(words)
    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = compute_rolling_hashes(padded, width)[
        concat_ranges(lengths_to_offsets(word_counts + width - 1)[:-1], window_counts)
    ]
    offsets = lengths_to_offsets(window_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return shingles[is_distinct[:-1]], lengths_to_offsets(
        row_sums(is_distinct[:-1], offsets)
    )
