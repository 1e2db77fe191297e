"""Token id file format based on a wavelet matrix (Claude, Navarro and Ordóñez, 2015).

The first bit-plane holds each token's most significant bit. The tokens are then stably partitioned
by that bit, zeros first, and the next plane holds their next bit. Rank and select queries map a
position to its token and a token to its positions, so the file is its own search index.

Layout, little-endian: the header; each plane's cumulative count of set bits at every block boundary
(int64); the file offset of every block boundary (int64); the blocks, each a Zstandard frame; and
the shard's documents as an Arrow stream. A lookup reads only the blocks it touches.
"""

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from scoreloom.llm.arrays import lengths_to_offsets

# Magic number, plane count, bits per block, token count, document table size in bytes.
_HEADER_FORMAT = "<4sIQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"WVM1"
_CODEC = "zstd"


def serialize_wavelet_matrix(
    tokens: np.ndarray, documents: pa.Table, block_bits: int = 1 << 17
) -> bytes:
    """Serialize unsigned token ids and their document table to the wavelet matrix file format."""
    length, block_ranks, blocks = len(tokens), [], []
    for bit in reversed(range(max(int(tokens.max(initial=0)).bit_length(), 1))):
        plane = tokens & (1 << bit) != 0
        chunks = [
            plane[start : start + block_bits] for start in range(0, length, block_bits)
        ]
        block_ranks.append(
            lengths_to_offsets([np.count_nonzero(chunk) for chunk in chunks])
        )
        blocks += [
            pa.compress(np.packbits(chunk), _CODEC, asbytes=True) for chunk in chunks
        ]
        tokens = np.concatenate([tokens.compress(~plane), tokens.compress(plane)])

    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=_CODEC)
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_table(documents)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(block_ranks), block_bits, length, sink.tell()
    )
    rank_bytes = np.array(block_ranks, "<i8").tobytes()
    data_offset = len(header) + len(rank_bytes) + 8 * (len(blocks) + 1)
    offsets = (
        data_offset + lengths_to_offsets([len(block) for block in blocks])
    ).astype("<i8")
    return b"".join([header, rank_bytes, offsets.tobytes(), *blocks, sink.getvalue()])


class WaveletMatrix:
    """Reader for a wavelet matrix file, backed by a ``read(offset, length)`` callback."""

    def __init__(self, read: Callable[[int, int], bytes]):
        header = struct.unpack(_HEADER_FORMAT, read(0, _HEADER_BYTES))
        magic, self.planes, self._block_bits, self.length, self._table_bytes = header
        if magic != _MAGIC:
            raise ValueError("This is not a file of token ids.")
        self._read, self._blocks = read, -(-self.length // self._block_bits)
        num_ranks = self.planes * (self._blocks + 1)
        directory = read(
            _HEADER_BYTES, 8 * (num_ranks + self.planes * self._blocks + 1)
        )
        block_ranks, self._offsets = np.split(
            np.frombuffer(directory, "<i8"), [num_ranks]
        )
        block_ranks = block_ranks.reshape(self.planes, -1)
        bit_offsets = np.minimum(
            np.arange(self._blocks + 1) * self._block_bits, self.length
        )
        # Cumulative bit counts before each block, indexed by [bit value, plane, block].
        self._before = np.stack([bit_offsets - block_ranks, block_ranks])
        self._zeros = self._before[0, :, -1]

    def documents(self) -> pa.Table:
        """Read the document table stored with the tokens."""
        return pa.ipc.open_stream(
            self._read(self._offsets[-1], self._table_bytes)
        ).read_all()

    def tokens(self) -> np.ndarray:
        """Decode all tokens in order by inverting each stable partition, last plane first."""
        tokens = np.zeros(self.length, np.min_scalar_type((1 << self.planes) - 1))
        for bit, plane in enumerate(reversed(range(self.planes))):
            tokens[self._zeros[plane] :] |= 1 << bit
            partitions = np.split(tokens, [self._zeros[plane]])
            tokens = np.empty_like(tokens)
            for block_idx in range(self._blocks):
                block = self._block(plane, block_idx)
                target = tokens[block_idx * self._block_bits :]
                for bit_value, mask in enumerate([~block, block]):
                    start, end = self._before[
                        bit_value, plane, block_idx : block_idx + 2
                    ]
                    target[np.flatnonzero(mask)] = partitions[bit_value][start:end]
        return tokens

    def access(self, positions: ArrayLike) -> np.ndarray:
        """Return the tokens at the given positions."""
        positions = np.array(positions, np.int64, ndmin=1)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"The file has the positions 0 to {self.length - 1}.")
        tokens = np.zeros_like(positions)
        for plane in range(self.planes):
            ranks, next_ranks = self._ones(
                plane, np.append(positions, positions + 1)
            ).reshape(2, -1)
            tokens = tokens << 1 | (next_ranks - ranks)
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return tokens

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, end)`` (a rank query)."""
        lower, upper = self._descend(token, start, self.length if end is None else end)
        return max(upper - lower, 0)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._descend(token, 0, self.length))
        for bit, plane in enumerate(reversed(range(self.planes))):
            bit_value = token >> bit & 1
            positions = self._select(
                plane, bit_value, positions - bit_value * self._zeros[plane]
            )
        return positions

    def _descend(self, token: int, start: int, end: int) -> list[int]:
        """Map a token's occurrences in ``[start, end)`` to their range after the last partition."""
        if not 0 <= token < 1 << self.planes:
            return [0, 0]
        bounds = np.clip([start, end], 0, self.length)
        for plane in range(self.planes):
            ranks = self._ones(plane, bounds)
            is_set = token >> (self.planes - 1 - plane) & 1
            bounds = self._zeros[plane] + ranks if is_set else bounds - ranks
        return bounds.tolist()

    def _ones(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Rank query: count the set bits before each position in a plane."""
        block_indices, bit_offsets = np.divmod(positions, self._block_bits)
        ranks = self._before[1, plane, block_indices]
        for block_idx, indices in _group_indices_by_key(block_indices):
            if block_idx < self._blocks:
                set_bit_offsets = np.flatnonzero(self._block(plane, block_idx))
                ranks[indices] += set_bit_offsets.searchsorted(bit_offsets[indices])
        return ranks

    def _select(self, plane: int, bit_value: int, ranks: np.ndarray) -> np.ndarray:
        """Select query: locate the occurrences of ``bit_value`` in a plane by zero-based rank."""
        block_ranks = self._before[bit_value, plane]
        positions = np.empty_like(ranks)
        for block_idx, indices in _group_indices_by_key(
            block_ranks.searchsorted(ranks, "right") - 1
        ):
            offsets = np.flatnonzero(self._block(plane, block_idx) == bit_value)
            positions[indices] = (
                block_idx * self._block_bits
                + offsets[ranks[indices] - block_ranks[block_idx]]
            )
        return positions

    def _block(self, plane: int, block_idx: int) -> np.ndarray:
        start, end = self._offsets[plane * self._blocks + block_idx :][:2]
        num_bits = min(self._block_bits, self.length - block_idx * self._block_bits)
        packed = pa.decompress(
            self._read(start, end - start), -(-num_bits // 8), _CODEC
        )
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=num_bits).view(bool)


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
