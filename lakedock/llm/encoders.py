"""Encoders that tokenize a batch of texts into a flat array of token ids and per-text offsets."""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakedock.llm.arrays import flatten_column

# Limits the cache to about 50 MB per worker.
MAX_CACHED_WORDS = 340_000
MAX_CACHED_WORD_LENGTH = 40

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = f"One  two,\tit's 3\n\nfour. {_LETTERS} " + " ".join(
    f"Word{char}{_PUNCTUATION}" for char in _PUNCTUATION
)


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_column(
            pa.array(map(self._ids, texts.to_pylist()), pa.large_binary()), np.uint32
        )

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster, for tokenizers that drop whitespace and split on punctuation.

    Token ids are memoized per word in ``cache``. The tokenizer spends most of its time tracking offsets during
    normalization, so each Latin-1 letter is normalized once, and words made of those letters go directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]):
        super().__init__(tokenizer)
        self._cache, self._model = cache, tokenizer.model
        self._spelling = {
            ord(letter): self._as_seen_by_model(letter) for letter in _LETTERS
        }
        if self._ids(_PROBE_TEXT) != b"".join(map(self._new_word, _PROBE_TEXT.split())):
            raise ValueError(
                "this tokenizer encodes white space or joins letters and signs, so it cannot go by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        cache_get = self._cache.get
        word_ids = [
            cache_get(word) or self._new_word(word)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, word_offsets = flatten_column(
            pa.array(word_ids, pa.large_binary()).take(encoded.indices), np.uint32
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _new_word(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            ids = self._ids(word)
        elif match[2]:
            ids = b"".join(
                [
                    self._cache.get(part) or self._new_word(part)
                    for part in match.groups()
                ]
            )
        else:
            ids = array(
                "I",
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ],
            ).tobytes()
        if len(self._cache) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self._cache[word] = ids
        return ids

    def _as_seen_by_model(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in splitter.pre_tokenize_str(letter))
            if splitter is not None
            else letter
        )
