"""An R-tree over set count vectors that generates candidate pairs for a similarity join.

Each set's elements are hashed into buckets, and the per-bucket counts form a vector. The sum of
two vectors' element-wise minima is an upper bound on the sets' intersection size, and the upper
corners of two bounding boxes bound that sum for all vectors they contain. Based on Zhang, Wu,
Wang and Xing, "A Transformation-Based Framework for KNN Set Similarity Search" (2020).
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NUM_HASH_BUCKETS = 256

_FANOUT = 8
_NODE_PAIR_BATCH_SIZE = 128
_CHILD_PAIRS = np.indices((_FANOUT, _FANOUT)).reshape(2, -1)


class _Boxes(NamedTuple):
    """Bounding boxes for one tree level. ``excess`` bounds the overflow from the uint8 counts."""

    corner: np.ndarray
    excess: np.ndarray
    largest: np.ndarray
    smallest: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.corner), _FANOUT)
        maxima = (np.maximum.reduceat(values, starts) for values in self[:-1])
        return _Boxes(*maxima, np.minimum.reduceat(self.smallest, starts))


def build_count_vectors(hash_sets: pa.ListArray) -> np.ndarray:
    """Build a vector of ``NUM_HASH_BUCKETS`` uint8 counts, capped at 255, per set of hashes."""
    row_offsets = np.repeat(
        np.arange(len(hash_sets)) * NUM_HASH_BUCKETS, hash_sets.value_lengths()
    )
    counts = np.bincount(
        row_offsets + hash_sets.flatten().to_numpy() % NUM_HASH_BUCKETS,
        minlength=len(hash_sets) * NUM_HASH_BUCKETS,
    )
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, NUM_HASH_BUCKETS)


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether sets with the given overlap meet a Jaccard threshold, in exact arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def find_candidate_pairs(
    counts: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return unique pairs whose similarity bound meets the threshold, as a (2, n) index array."""
    order = _packing_order(counts, sizes)
    counts, sizes = counts[order], sizes[order]
    levels = [_Boxes(counts, sizes - counts.sum(1, np.int64), sizes, sizes)]
    while len(levels[-1].corner) > _FANOUT:
        levels.append(levels[-1].parents())

    def traverse(parent_pairs: np.ndarray, level: int) -> Iterator[np.ndarray]:
        boxes = levels[level]
        pairs = (parent_pairs[:, :, None] * _FANOUT + _CHILD_PAIRS[:, None, :]).reshape(
            2, -1
        )
        a, b = pairs
        a, b = pairs = pairs[:, (a <= b if level else a < b) & (b < len(boxes.corner))]
        max_overlap = np.minimum(boxes.corner[a], boxes.corner[b]).sum(1, np.uint16)
        max_overlap = max_overlap + np.minimum(boxes.excess[a], boxes.excess[b])
        max_overlap = np.minimum(
            max_overlap, np.minimum(boxes.largest[a], boxes.largest[b])
        )
        pairs = pairs[
            :,
            meets_jaccard_threshold(
                max_overlap, boxes.smallest[a] + boxes.smallest[b], threshold
            ),
        ]
        if level == 0 or not pairs.size:
            yield pairs
            return
        for start in range(0, pairs.shape[1], _NODE_PAIR_BATCH_SIZE):
            yield from traverse(
                pairs[:, start : start + _NODE_PAIR_BATCH_SIZE], level - 1
            )

    root_pair = np.zeros((2, 1), np.int64)
    return order[np.concatenate(list(traverse(root_pair, len(levels) - 1)), axis=1)]


def _packing_order(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sort-tile order: slabs by set size, each sorted on the widest-range dimension."""
    size_order = np.argsort(sizes)
    if len(sizes) <= _FANOUT:
        return size_order
    slab_ids = np.arange(len(sizes)) // (_FANOUT * math.isqrt(len(sizes) // _FANOUT))
    return size_order[
        np.lexsort((counts[size_order, np.ptp(counts, axis=0).argmax()], slab_ids))
    ]
