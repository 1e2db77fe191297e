"""Encode batches of text with the ``tokenizers`` library, caching token ids per word."""

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scoreloom.llm.arrays import (
    byte_view,
    build_list_array,
    lengths_to_offsets,
    gather_and_concat_lists,
)
from scoreloom.llm.frames import WHITE_SPACE

_WORD_BATCH_SIZE = 2048
_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Encode full texts with a tokenizer loaded from a JSON file, without adding special tokens.

    A word tokenizer discards whitespace, lowercases, and splits letters from punctuation. A text's
    ids are then the concatenation of its words' ids, so each Python worker caches about
    ``memo_bytes`` of words and their ids. Any other tokenizer receives the texts unchanged.
    """

    def __init__(self, path: str, memo_bytes: int = 64 << 20):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id: int = max(self._tokenizer.get_vocab().values())
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = _to_list_array([])

        punctuation_ids, *probe_ids = self._ids(
            [_PUNCTUATION, *(f"Is{_PUNCTUATION}{sep}THIS" for sep in WHITE_SPACE)]
        )
        expected_ids = self._model_ids("is") + punctuation_ids + self._model_ids("this")
        self._is_word_tokenizer = all(ids == expected_ids for ids in probe_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null text yields an empty list."""
        texts = texts.fill_null("")
        if not self._is_word_tokenizer:
            return _to_list_array(self._ids(texts.to_pylist()))
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        pair_offsets = np.arange(0, len(parts) + 1, 2)
        word_ids = gather_and_concat_lists(
            self._look_up(parts.dictionary), parts.indices, pair_offsets
        )
        return gather_and_concat_lists(
            word_ids, words.indices, lengths_to_offsets(word_lists.value_lengths())
        )

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words from the cache, tokenizing any cache misses."""
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batch_starts = range(0, len(misses), _WORD_BATCH_SIZE)
        encoded = [
            self._encode_words(misses.slice(start, _WORD_BATCH_SIZE))
            for start in batch_starts
        ]
        word_ids = pa.concat_arrays([self._word_ids, *encoded])
        if self._words.nbytes + self._word_ids.nbytes < self._memo_bytes:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, misses]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Those with only a-z need no normalization and go directly to the model."""
        strings = words.to_numpy(False)
        is_normalized = pc.and_(
            pc.ascii_is_alpha(words), pc.ascii_is_lower(words)
        ).to_numpy(False)
        fallback_ids = iter(self._ids(strings[~is_normalized].tolist()))
        flagged_words = zip(strings.tolist(), is_normalized.tolist())
        return _to_list_array(
            [
                self._model_ids(word) if normalized else next(fallback_ids)
                for word, normalized in flagged_words
            ]
        )

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self._tokenizer.model.tokenize(word)]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings so that ``End.`` and ``end`` share a cache entry.

    Alphabetic words are ASCII-lowercased and split from their trailing punctuation. Any other word
    is left unchanged and followed by an empty string.
    """
    data, offsets = byte_view(words)
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stripped).to_numpy(False)
    split_offsets = np.repeat(offsets, 2)[1:]
    split_offsets[1::2][is_alpha] = (
        offsets[:-1] + pc.binary_length(stripped).to_numpy()
    )[is_alpha]
    parts = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return pc.if_else(np.repeat(is_alpha, 2), pc.ascii_lower(parts), parts)


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
    return build_list_array(flat_ids, lengths_to_offsets(list(map(len, ids))))
