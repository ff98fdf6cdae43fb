"""BPE encoding from a ``tokenizers`` definition, calling the library only for uncached words."""

import json
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ratewake.llm.arrays import (
    get_byte_buffers,
    lengths_to_offsets,
    pack_binary,
    ranges,
)
from ratewake.llm.words import Words, byte_class, in_class

# UTF-8 lead bytes that never start a whitespace character. The four excluded bytes start
# U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_VISIBLE = byte_class(bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3}))
_LETTERS = byte_class(string.ascii_letters.encode())
_STOPS = byte_class(b".,")
_WORDS_PER_CALL = 256


class BytePairEncoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always starts a new token at a space before a non-whitespace character,
    and at a period or comma after a letter. Texts are split into words at these boundaries, and
    each process caches the token ids of up to ``cache_words`` words. Other tokenizer types bypass
    the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_words: int = 1 << 22):
        self._definition = tokenizer_json
        self._cache_words = 1 << (cache_words - 1).bit_length()
        spec = json.loads(tokenizer_json)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
            and not spec["model"].get("dropout")
            and not any(
                set(" .,") & set(token["content"]) or token["lstrip"] or token["rstrip"]
                for token in spec["added_tokens"]
            )
        )
        self.vocabulary_size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
        self.id_type = np.uint16 if self.vocabulary_size <= 1 << 16 else np.uint32
        self._ids = np.zeros(0, self.id_type)
        self._used = 0

    def _forget(self, room: int) -> None:
        """Reset the cache. Each slot holds a word's hash and the span of its ids in ``_ids``."""
        self._slots = np.zeros((self._cache_words, 2), np.int64)
        self._ids = np.empty(room + 4 * self._cache_words, self.id_type)
        self._used = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(self.vocabulary_size, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            sizes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text or ""], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets(np.array([len(row) for row in ids], np.int64))
        return np.fromiter(chain.from_iterable(ids), self.id_type, offsets[-1]), offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            return self._ask_library(texts)
        data, byte_offsets = get_byte_buffers(texts)
        words = Words.cut(
            data, byte_offsets, _guaranteed_token_boundaries(data, byte_offsets)
        )
        if self._used + len(data) >= len(self._ids):
            self._forget(room=len(data))
        hashes = words.hashes.view(np.int64)
        slots = hashes & (self._cache_words - 1)
        cached_hashes, spans = self._slots.take(slots, axis=0).T.copy()
        cache_misses = np.flatnonzero((cached_hashes != hashes) | (spans == 0))
        codes, distinct_indices = words.distinct(cache_misses)
        new_spans = self._remember(words.strings(distinct_indices))
        spans[cache_misses] = new_spans[codes]
        self._slots[slots[distinct_indices]] = np.column_stack(
            [hashes[distinct_indices], new_spans]
        )
        counts = spans & 0xFFFFFFFF
        return (
            self._ids.take(ranges(spans >> 32, counts)),
            lengths_to_offsets(counts)[words.offsets],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Batch-encode new words into ``_ids`` and return ``offset << 32 | count`` for each."""
        data, byte_offsets = get_byte_buffers(words)
        joins_previous = _guaranteed_token_boundaries(data, byte_offsets)[
            byte_offsets[:-1]
        ]
        joins_previous[::_WORDS_PER_CALL] = False
        chunks = pack_binary(
            data, np.append(byte_offsets[:-1][~joins_previous], byte_offsets[-1])
        ).view(pa.string())
        ids, _ = self._ask_library(chunks)
        offsets = self._used + np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        self._ids[self._used : offsets[-1]], self._used = ids, offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets)


def _guaranteed_token_boundaries(
    data: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a new token regardless of the wider context."""
    before_visible = np.roll(in_class(data, _VISIBLE), -1)
    before_visible[byte_offsets[byte_offsets > 0] - 1] = False
    after_letter = np.roll(in_class(data, _LETTERS), 1)
    return (data == ord(" ")) & before_visible | in_class(data, _STOPS) & after_letter
