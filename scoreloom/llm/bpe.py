"""Byte-level BPE encoding and decoding, vectorised over blocks of texts.

Each task flattens the distinct words in its block into a byte array and indexes every adjacent
pair by merge rank. It then applies the merges in rank order, each at all of its positions in one
step, and reindexes only the neighbouring pairs. No text is shuffled.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from scoreloom.llm.arrays import (
    byte_view,
    search_sorted_keys,
    build_list_array,
    lengths_to_offsets,
    gather_and_concat_lists,
    iter_text_blocks,
)
from scoreloom.llm.frames import share

# Pre-tokenization pattern for GPT-2 style vocabularies. Tokens never cross a match boundary.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BLOCK_BYTES = 2 << 20
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_NO_MERGE = np.iinfo(np.int32).max
# Sentinel that separates words and replaces a token that was merged into its left neighbour.
_NO_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(token_id) for token_id in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._ranks = np.array(
            [(_NO_TOKEN, _NO_MERGE), *merges], np.int64
        ).T.copy()

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE`` if it cannot be merged."""
        indices, found = search_sorted_keys(
            self._pairs, left.astype(np.int64) << 32 | right
        )
        return np.where(found, self._ranks[indices], _NO_MERGE)


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Encode each row's full ``text`` without special tokens, returning ``doc_id`` and ``ids``.

    If ``decode`` is set, the same task also adds the ``decoded`` column (see ``decode_ids``). Null
    or empty text produces no tokens. Duplicate rows and null ids are preserved, and other columns
    are ignored.
    """
    vocab_broadcast = share(docs_df.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            token_ids = _encode_block(
                block["text"].fill_null(""), vocab_broadcast.value
            )
            encoded = pa.record_batch({"doc_id": block["doc_id"], "ids": token_ids})
            yield (
                _append_decoded_column(encoded, vocab_broadcast.value.tokens)
                if decode
                else encoded
            )

    texts_df = docs_df.selectExpr("CAST(doc_id AS long)", "text")
    return texts_df.mapInArrow(
        encode_batches,
        f"{_ENCODED_SCHEMA}, decoded binary" if decode else _ENCODED_SCHEMA,
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded`` for each row.

    A null or empty list decodes to empty bytes. A null or out-of-vocabulary id raises an error.
    """
    tokens_broadcast = share(encoded_df.sparkSession, vocabulary.tokens)
    return encoded_df.selectExpr(
        "CAST(doc_id AS long)", "CAST(ids AS array<int>)"
    ).mapInArrow(
        lambda batches: (
            _append_decoded_column(batch, tokens_broadcast.value) for batch in batches
        ),
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


def _append_decoded_column(batch: pa.RecordBatch, tokens: pa.Array) -> pa.RecordBatch:
    token_bytes = tokens.take(batch["ids"].flatten())
    if token_bytes.null_count:
        raise ValueError("An id is not in the vocabulary.")
    row_tokens = build_list_array(
        token_bytes, lengths_to_offsets(batch["ids"].value_lengths().fill_null(0))
    )
    return batch.append_column("decoded", pc.binary_join(row_tokens, b""))


def _encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each distinct word in a block once, then assemble the token ids for each text."""
    segments, text_offsets = _split_at_word_boundaries(texts)
    segments = segments.dictionary_encode()
    matches = map(
        regex.compile(WORD_PATTERN).findall, segments.dictionary.to_numpy(False)
    )
    matches = pa.array(matches, pa.list_(pa.binary()), size=len(segments.dictionary))
    words = matches.flatten().dictionary_encode()
    word_token_ids = _BpeMerger(words.dictionary, vocabulary).run()
    segment_token_ids = gather_and_concat_lists(
        word_token_ids, words.indices, matches.offsets.to_numpy()
    )
    return gather_and_concat_lists(segment_token_ids, segments.indices, text_offsets)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries: spaces adjacent to a visible ASCII character.

    Segments repeat often, so deduplicating them greatly reduces the regex work.
    """
    data, offsets = byte_view(texts)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, boundaries.searchsorted(offsets)


class _BpeMerger:
    """Apply BPE merges to a linked list of tokens, with an inverted index of rank to positions."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = byte_view(words)
        self.merge_rank = vocabulary.merge_rank
        tokens = vocabulary.byte_ids[data]
        lengths = np.diff(offsets)

        # An in-vocabulary word is a single token, even if no sequence of merges produces it.
        vocab_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        in_vocab = vocab_ids != _NO_TOKEN
        keep_mask = ~np.repeat(in_vocab, lengths)
        keep_mask[offsets[:-1]] = True
        tokens[offsets[:-1][in_vocab]] = vocab_ids[in_vocab]
        offsets = lengths_to_offsets(np.where(in_vocab, 1, lengths))

        self.token = np.insert(tokens[keep_mask], offsets, _NO_TOKEN)
        self.gaps = offsets + np.arange(len(offsets))
        self.word = np.cumsum(self.token == _NO_TOKEN, dtype=np.int32)
        positions = np.arange(len(self.token), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pending = np.full(len(positions), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        for chunk in np.array_split(positions[:-1], 8):
            self._index_pairs(chunk)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self.queue:
            rank = heapq.heappop(self.queue)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.pending[positions] == rank]
            if len(positions):
                self._merge(np.sort(positions), rank)
        is_token = self.token != _NO_TOKEN
        return build_list_array(
            self.token[is_token], np.cumsum(is_token, dtype=np.int32)[self.gaps]
        )

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        deferred = positions[:0]
        word_ids = self.word[positions]
        if (same_word := word_ids[1:] == word_ids[:-1]).any():
            may_conflict = np.append(same_word, False) | np.append(False, same_word)
            candidates = np.unique(positions[may_conflict])
            is_ready = self._ready(candidates, rank)
            positions = np.append(positions[~may_conflict], candidates[is_ready])
            deferred = candidates[~is_ready]
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.token[positions] = rank
        self.token[right_positions], self.pending[right_positions] = (
            _NO_TOKEN,
            _NO_MERGE,
        )
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._index_pairs(np.concatenate([self.before[positions], positions, deferred]))

    def _ready(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return a mask of positions that can merge in one step and match left-to-right merging.

        Among overlapping pairs, as in ``aaaa``, every other pair merges. If a new token could
        enable a lower-rank merge, later positions in the same word are deferred until after it.
        """
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        is_even_offset = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0

        new_tokens = np.full(len(positions), rank)
        left_positions = self.before[positions]
        merged_left = np.where(
            self.pending[self.before[left_positions]] == rank, rank, _NO_TOKEN
        )
        right_tokens = self.token[self.after[self.after[positions]]]
        pairs = [
            (self.token[left_positions], new_tokens),
            (merged_left, new_tokens),
            (new_tokens, right_tokens),
        ]
        enables_lower_rank = (
            np.min([self.merge_rank(*pair) for pair in pairs], axis=0) < rank
        )
        blocked_word_ids = np.maximum.accumulate(
            np.where(enables_lower_rank, self.word[positions], 0)
        )
        return is_even_offset & (
            np.append(0, blocked_word_ids[:-1]) != self.word[positions]
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by rank, invalidating their older entries."""
        ranks = self.merge_rank(
            self.token[positions], self.token[self.after[positions]]
        )
        self.pending[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NO_MERGE])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(positions)])
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.queue, rank)
            self.index[rank].append(positions[start:end])
