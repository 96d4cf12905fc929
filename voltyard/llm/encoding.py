"""Encode texts as token ids using a ``tokenizers`` definition file."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from voltyard.llm.arrays import lengths_to_offsets
from voltyard.llm.memo import WordCache
from voltyard.llm.text import TextBytes

# A probe text covering every kind of split used for the word cache, and the words those splits produce.
_PROBE_TEXT = "One two,three.  Four...\n\tfive\x0b6\x0c\r\nÉté, it's "
_PROBE_WORDS = ["One", "two", ",three", ".", "Four", "...", "five", "6", "Été,", "it's"]


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts without adding special tokens. It holds the tokenizer file's contents, so broadcast it to tasks.

    Many tokenizers drop whitespace and end a token between a letter and a full stop or comma. For those, texts are
    split at these boundaries and each distinct word is encoded only once. Other tokenizers encode the full texts.
    """

    def __init__(self, path: Path | str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        self._memo: WordCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets at which each text starts."""
        if self._tokenizer is None:
            self._load()
        if self._memo is None:
            ids_per_text = self._ids(texts.to_pylist())
            return np.fromiter(
                chain.from_iterable(ids_per_text), np.uint32
            ), lengths_to_offsets([len(ids) for ids in ids_per_text])
        text_bytes = TextBytes(texts)
        split_mask = text_bytes.among(".,")
        split_mask[1:] &= text_bytes.between("a", "z")[:-1]
        return self._memo.look_up(
            text_bytes, text_bytes.runs(text_bytes.in_words(), cut_before=split_mask)
        )

    def _load(self) -> None:
        # Spark already runs one task per core, so extra tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._ids([_PROBE_TEXT, *_PROBE_WORDS])
        if text_ids == list(chain.from_iterable(word_ids)):
            self._memo = WordCache(self._ids)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
