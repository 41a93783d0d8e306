"""Tokenization with the ``tokenizers`` library, caching token ids per word to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadlens.llm.arrays import (
    ASCII_SPACE,
    TextBuffer,
    to_list_array,
    counts_to_offsets,
)

_MAX_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 128

_IS_SPACE = np.isin(np.arange(256), ASCII_SPACE)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Control characters, space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a ``tokenizer.json`` definition, cached across tasks in each Python worker."""
    return (
        WordEncoder(definition)
        if _splits_like_byte_level(json.loads(definition))
        else Encoder(definition)
    )


class Encoder:
    """Encodes whole texts without padding, truncation or special tokens. Special token strings are plain text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = pa.array(
            [self._ids(text or "") for text in texts.to_pylist()], pa.list_(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ids(self, text: str | list[str]) -> list[int]:
        pretokenized = isinstance(text, list)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=pretokenized, add_special_tokens=False
        )[0].ids


class WordEncoder(Encoder):
    """Produces the same ids several times faster by caching words, split at guaranteed byte-level token boundaries."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level token strings use one character per byte.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text = TextBuffer.of(texts)
        data = text.data
        # Split after a run of letters, and before the last character of a run of whitespace.
        split_after = _IS_LETTER[data[:-1]] & ~_IS_LETTER[data[1:]] & (data[1:] < 0x80)
        split_after[:-1] |= _IS_SPACE[data[1:-1]] & ~_MAY_START_SPACE[data[2:]]
        boundaries = text.edges(split_after)
        words = text.pieces(boundaries).dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        ids = self._known_ids.take(cache_indices[words.indices.to_numpy()])
        self._forget_surplus()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text.offsets)],
        )

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._known_words) + np.arange(
                len(cache_misses)
            )
            self._learn(words.take(cache_misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        strings = words.cast(pa.large_string())
        batches = (
            strings.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [np.array(self._ids(batch), np.uint32) for batch in batches]
        )
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), TextBuffer.of(words).offsets
        )
        self._known_words = pa.concat_arrays([self._known_words, words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, to_list_array(offsets, ids)]
        )

    def _forget_surplus(self) -> None:
        """Enforce the cache size limit, evicting the newest entries because common words tend to be cached early."""
        while self._known_words.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            new_size = len(self._known_words) * 3 // 4
            self._known_words, self._known_ids = (
                self._known_words[:new_size],
                self._known_ids[:new_size],
            )


def _splits_like_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
        and "merges" in model
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )
