"""Shuffle a corpus deterministically and split it into shards of equal row counts.

Rows are numbered and the numbers are permuted by a keyed Feistel network. A row's shard and slot
can therefore be computed from its row number, and vice versa, without storing the permutation.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from scoreloom.llm.arrays import splitmix64_mix
from scoreloom.llm.frames import stage
from scoreloom.operators.ordered import number_stored_rows

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers in ``[0, size)``, determined by ``seed``."""

    size: int
    seed: int = 0

    def position(self, row_numbers: ArrayLike) -> np.ndarray:
        """Map row numbers to their positions in the shuffled order."""
        return self._walk(row_numbers, self._keys())

    def row_number(self, positions: ArrayLike) -> np.ndarray:
        """Map positions in the shuffled order back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        digest = hashlib.shake_128(str(self.seed).encode()).digest(8 * _FEISTEL_ROUNDS)
        return np.frombuffer(digest, "<u8")

    def _walk(self, values: ArrayLike, round_keys: np.ndarray) -> np.ndarray:
        """Encrypt each value repeatedly until it is back in range (cycle walking).

        The network's domain is at most four times ``size``, so few iterations are needed.
        """
        values = np.array(values, ndmin=1).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are shuffled.")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64_mix(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot`` to every row, replacing any columns with those names.

    ``row_no`` is zero-based and ordered by ``doc_id``, so it is independent of input partitioning.
    The row at position ``p`` of ``FeistelPermutation(row_count, seed)`` gets shard ``p % shards``
    and slot ``p // shards``, so slots are contiguous and shard sizes differ by at most one row.
    Null ids sort first, and ties on id are broken by a hash of the text. Duplicate rows and rows
    with null text are assigned a slot like any other.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_keys = ["doc_id", "text_hash"]
    packed = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(*) AS row"
    )
    numbered, row_count = number_stored_rows(
        stage(packed.orderBy(*sort_keys)), sort_keys
    )
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position(row_numbers.to_numpy()))

    row_no = col("row_no") - 1
    row = (
        col("row")
        .withField("row_no", row_no)
        .withField("shard", (col("position") % shards).cast("int"))
        .withField("slot", expr(f"position div {shards:d}"))
    )
    shuffled = numbered.withColumn("position", permute(row_no))
    return shuffled.select(row.alias("row")).select("row.*")


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write sharded rows to the new directory ``path`` and read them back.

    Each shard is a ``shard=<n>`` partition whose Parquet files, sorted by name, are in slot order.
    Multiple tasks can write to one shard, so shard size is not limited.
    """
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
