"""Convert texts to sets of hashed word shingles and compute set intersections within a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scoreloom.llm.arrays import build_list_array, lengths_to_offsets, splitmix64_mix

_HASH_BITS = 57
_LONGEST = 63
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUE_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 8192


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct ``width``-word shingles as sorted, non-negative 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields one shingle; a null text or one with no words yields none. The high bits of a hash
    decrease with shingle length, so longer shingles, which tend to be rarer, sort first.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    word_lengths = pc.binary_length(words).to_numpy()
    is_word = word_lengths > 0
    word_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths())
    ]
    words = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )

    # Pad each text with empty words so that a short text still forms one full shingle.
    pad_indices = np.repeat(word_offsets[1:], width - 1)
    hashes = np.insert(hashes[words.indices.to_numpy()[is_word]], pad_indices, 0)
    byte_offsets = lengths_to_offsets(np.insert(word_lengths[is_word], pad_indices, 0))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    text_starts = word_offsets[:-1] + (width - 1) * np.arange(len(shingle_counts))
    starts = np.arange(offsets[-1]) + np.repeat(
        text_starts - offsets[:-1], shingle_counts
    )

    combined_hashes = hashes[starts]
    for step in range(1, width):
        combined_hashes = combined_hashes * _HASH_MULTIPLIER + hashes[step:][starts]
    length_rank = _LONGEST - np.minimum(
        byte_offsets[width:][starts] - byte_offsets[starts], _LONGEST
    )
    shingles = length_rank << _HASH_BITS | (
        splitmix64_mix(combined_hashes) >> (64 - _HASH_BITS)
    ).view(np.int64)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.diff(shingles, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return build_list_array(
        shingles[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


def intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets indexed by ``left`` and ``right``.

    Values that occur in only one set are skipped. The rest are packed into bitsets in batches of
    bounded size.
    """
    sizes = np.zeros(len(left), np.int64)
    if not len(left) or not len(values := sets.flatten()):
        return sizes
    codes = values.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths())[
        is_shared[codes]
    ]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    for first_bit in range(0, num_shared := int(is_shared.sum()), _VALUE_BATCH_SIZE):
        in_batch = (bit_indices >= first_bit) & (
            bit_indices < first_bit + _VALUE_BATCH_SIZE
        )
        membership = np.zeros(
            (len(sets), -(-min(num_shared - first_bit, _VALUE_BATCH_SIZE) // 64) * 64),
            bool,
        )
        membership[set_indices[in_batch], bit_indices[in_batch] - first_bit] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        has_any = membership.any(axis=1)
        candidate_pairs = np.flatnonzero(has_any[left] & has_any[right])
        for start in range(0, len(candidate_pairs), _PAIR_BATCH_SIZE):
            pairs = candidate_pairs[start : start + _PAIR_BATCH_SIZE]
            sizes[pairs] += np.bitwise_count(
                bitsets[left[pairs]] & bitsets[right[pairs]]
            ).sum(1, np.int64)
    return sizes
