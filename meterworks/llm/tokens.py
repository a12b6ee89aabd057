"""Token encoding with the ``tokenizers`` library, cached per distinct word where that gives identical ids."""

import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from meterworks.llm.arrays import to_list_array
from meterworks.llm.words import build_buffer, hash_byte_ranges

_MAX_CACHED_WORDS = 2_000_000
_WORD_BATCH_SIZE = 128
_BLANK, _ALPHANUMERIC, _OTHER_ASCII, _WIDE = range(4)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte.isspace()
        else (
            _ALPHANUMERIC
            if byte.isalnum()
            else _OTHER_ASCII if byte.isascii() else _WIDE
        )
    )
    for byte in (bytes([value]) for value in range(256))
)
_FIRST_COMBINING_BYTE = 0xCC


@dataclass(frozen=True)
class Vocabulary:
    """A serialised ``tokenizers`` definition and its end-of-document token id.

    Set ``by_word`` only for a tokenizer that lowercases, drops whitespace and ends a token where punctuation
    follows a letter or digit. It produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Self:
        """Read the definition on the driver. It is serialised with the job, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]
        self._by_word = vocabulary.by_word
        self._forget()

    def _forget(self) -> None:
        """Reset the cache. ``_hashes`` is sorted and ends in a max-value sentinel; ``_places`` maps it to ``_ids`` indices."""
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            encoded = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            )
            ids = pa.array(encoded, self._ids.type)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        data, text_offsets = build_buffer(texts)
        data, starts, ends = self._split(data)
        cache_indices = self._learn(data, starts, ends)
        ids = self._ids.take(cache_indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[starts.searchsorted(text_offsets)],
        )

    def _split(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split on whitespace. Unless a special token may be present, also split off punctuation and lowercase A-Z."""
        raw_bytes = data.tobytes()
        byte_classes = np.frombuffer(raw_bytes.translate(_BYTE_CLASSES), np.uint8)
        lowercased = raw_bytes.lower()
        is_whitespace = byte_classes == _BLANK
        is_boundary = is_whitespace[1:] != is_whitespace[:-1]
        if not any(token in lowercased for token in self._special):
            is_boundary |= (byte_classes[:-1] == _ALPHANUMERIC) & (
                byte_classes[1:] == _OTHER_ASCII
            )
            # Preserve case before a combining mark: uppercase and lowercase letters may compose differently with it.
            data = np.where(
                np.roll(data, -1) < _FIRST_COMBINING_BYTE,
                np.frombuffer(lowercased, np.uint8),
                data,
            )
        boundaries = np.flatnonzero(is_boundary) + 1
        start_indices = np.flatnonzero(~is_whitespace[boundaries])
        return data, boundaries[start_indices], boundaries[start_indices + 1]

    def _learn(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode and cache any uncached words, then return every word's index in ``_ids``."""
        if len(self._ids) > _MAX_CACHED_WORDS:
            self._forget()
        codes, hashes = pd.factorize(
            hash_byte_ranges(data, starts, ends - starts), sort=True
        )
        slots = self._hashes.searchsorted(hashes)
        cache_indices = self._places[slots]
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        word_indices = np.empty(len(hashes), np.intp)
        word_indices[codes] = np.arange(len(codes))
        raw_bytes, word_indices = data.tobytes(), word_indices[misses]
        words = [
            raw_bytes[start:end].decode()
            for start, end in zip(
                starts[word_indices].tolist(), ends[word_indices].tolist()
            )
        ]
        encoded = (
            self._encode_words(words[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(words), _WORD_BATCH_SIZE)
        )
        self._ids, self._hashes, self._places = (
            pa.concat_arrays([self._ids, *encoded]),
            np.insert(self._hashes, slots[misses], hashes[misses]),
            np.insert(self._places, slots[misses], cache_indices[misses]),
        )
        return cache_indices[codes]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_list_array(np.array(encoding.ids, np.int32), offsets)
