"""Arrow and NumPy helpers for the work that a task does on its block of texts."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for beside its text, so that a block of empty texts is bounded too.
_ROW_BYTES = 256


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into blocks with about ``block_bytes`` of ``text``. No text is divided."""

    def numbered_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        seen = 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
            *starts, seen = seen + lengths_to_offsets(sizes)
            numbers, firsts = np.unique(
                np.array(starts) // block_bytes, return_index=True
            )
            for no, (first, end) in zip(numbers, pairwise([*firsts, batch.num_rows])):
                yield no, batch.slice(first, end - first)

    for _, slices in groupby(numbered_slices(), key=itemgetter(0)):
        yield pa.concat_batches([part for _, part in slices])
    # A worker outlives its task, and both allocators would keep the most that they ever needed.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | pa.Array | list[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and the texts' offsets in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Cut values into lists at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_and_concat_lists(
    lists: pa.ListArray, picks: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """For each run of ``picks`` between two offsets, the picked lists joined into one."""
    picked = lists.take(picks)
    return build_list_array(picked.values, picked.offsets.to_numpy()[offsets])


def search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A place in the sorted, non-empty ``keys`` for each wanted value, and whether it is there."""
    places = np.minimum(keys.searchsorted(wanted), len(keys) - 1)
    return places, keys[places] == wanted


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers, by the finalizer of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
