"""A size-bounded cache of per-word results, which avoids recomputing words that repeat throughout a corpus."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pandas as pd

from voltyard.llm.arrays import lengths_to_offsets, concat_ranges
from voltyard.llm.text import Spans, TextBytes

WORD_BATCH_SIZE = 20_000


class WordCache:
    """Caches the integers that ``compute`` returns for each word, keyed by the word's 64-bit hash.

    The cache is cleared once it exceeds ``max_bytes``. Store it in a broadcast variable so that each Python worker
    reuses it across tasks.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 64 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def look_up(self, text: TextBytes, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all words, and the offset at which each text's values start."""
        if (
            self._hashes.nbytes + self._places.nbytes + self._numbers.nbytes
            > self._max_bytes
        ):
            self._forget()
        codes, hashes = pd.factorize(text.hashes(words), sort=True)
        slots = np.searchsorted(self._hashes, hashes)
        is_miss = self._hashes[slots] != hashes
        if is_miss.any():
            word_indices = np.empty(len(hashes), np.int64)
            word_indices[codes] = np.arange(len(codes))
            self._learn(
                text.strings(
                    words.starts[word_indices[is_miss]],
                    words.ends[word_indices[is_miss]],
                ),
                hashes[is_miss],
                slots[is_miss],
            )
            slots += np.cumsum(is_miss) - is_miss
        packed_ranges = self._places[slots][codes]
        starts = packed_ranges >> 32
        counts = packed_ranges & 0xFFFFFFFF
        return (
            self._numbers[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.offsets],
        )

    def _learn(self, words: list[str], hashes: np.ndarray, slots: np.ndarray) -> None:
        counts, value_chunks = [], [self._numbers]
        for batch_start in range(0, len(words), WORD_BATCH_SIZE):
            results = self._compute(words[batch_start : batch_start + WORD_BATCH_SIZE])
            counts.extend(map(len, results))
            value_chunks.append(np.fromiter(chain.from_iterable(results), np.uint32))
        starts = len(self._numbers) + lengths_to_offsets(counts)[:-1]
        self._hashes = np.insert(self._hashes, slots, hashes)
        self._places = np.insert(self._places, slots, starts << 32 | np.array(counts))
        self._numbers = np.concatenate(value_chunks)

    def _forget(self) -> None:
        # Sorted hashes, ending with a max-value sentinel. For each, ``_places`` packs the start and count of its values.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._places = np.zeros(1, np.int64)
        self._numbers = np.empty(0, np.uint32)
