"""Item sets (baskets) per owner, such as a user's interests, and item co-occurrence counts.

A self-join on the owner would produce a row count quadratic in basket size. Instead, baskets become
rows of a binary incidence matrix, tasks multiply their slices of it, and Spark sums the products.
To bound both basket and matrix sizes, items are hash-partitioned into tiles of limited size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from scoreloom.runtime import materialize, materialize_with_count, run_concurrently

TILE_ITEMS = 1_000

# Sentinel item added for every owner. Its pairs give the per-item and total owner counts.
_ANY_ITEM = -1


@dataclass(frozen=True)
class Vocabulary:
    """The distinct items of a table, each assigned a numeric ``item`` id and a tile."""

    items: DataFrame
    columns: list[str]
    tiles: int

    @classmethod
    def of(cls, items: DataFrame, tile_items: int = TILE_ITEMS) -> "Vocabulary":
        """Build a vocabulary from the rows of ``items``, whose columns must be non-null."""
        indexed, num_items = materialize_with_count(
            items.distinct().withColumn("item", monotonically_increasing_id())
        )
        return cls(indexed, items.columns, max(1, math.ceil(num_items / tile_items)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the item columns with the ``item`` id."""
        return df.join(self.items, self.columns).drop(*self.columns)

    def decode(
        self, df: DataFrame, item_col: str = "item", prefix: str = ""
    ) -> DataFrame:
        """Replace an item id column with the original item columns, optionally prefixed."""
        lookup = self.items.toDF(
            *(prefix + column for column in self.columns), item_col
        )
        return df.join(lookup, item_col).drop(item_col)

    @property
    def tile(self) -> Column:
        """The tile id of an encoded row."""
        bucket = pmod(xxhash64("item"), lit(self.tiles))
        return (bucket if self.tiles > 1 else lit(0).cast("long")).alias("tile")

    def baskets(self, encoded: DataFrame, owner_col: str) -> DataFrame:
        """Collect the distinct ``items`` per owner and ``tile``."""
        return encoded.groupBy(owner_col, self.tile).agg(
            collect_set("item").alias("items")
        )


def build_tile_pairs(
    left: DataFrame, right: DataFrame, owner_col: str, num_tiles: int
) -> DataFrame:
    """Join the ``left`` and ``right`` lists on the owner, clustering the rows by ``tile_pair``.

    Both inputs have owner, tile and list columns. ``num_tiles`` is the larger of their tile counts.
    """
    left = left.toDF(owner_col, "left_tile", "left")
    right = right.toDF(owner_col, "right_tile", "right")
    tile_pair = (col("left_tile") * num_tiles + col("right_tile")).alias("tile_pair")
    pairs = left.join(right, owner_col).select(tile_pair, "left", "right")
    if num_tiles == 1:
        return pairs
    return pairs.hint("rebalance", "tile_pair").sortWithinPartitions("tile_pair")


def split_by_tile_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches from ``build_tile_pairs`` so that each holds a single tile pair."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["tile_pair"].to_numpy(), prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def count_co_occurrences(
    left: DataFrame, right: DataFrame, owner_col: str, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Count the owners shared by each pair of ``left`` and ``right`` items.

    An item is a row's columns other than ``owner_col``; duplicate rows count once. For each pair
    that shares an owner, returns both items' columns, the pair count ``together``, the marginals
    ``left_owners`` and ``right_owners``, and the total ``owners``. All counts include only owners
    present in both inputs.
    """
    left_vocab, right_vocab = run_concurrently(
        left.sparkSession,
        lambda: Vocabulary.of(left.drop(owner_col), tile_items),
        lambda: Vocabulary.of(right.drop(owner_col), tile_items),
    )
    pairs = build_tile_pairs(
        _baskets_with_sentinel(left, owner_col, left_vocab),
        _baskets_with_sentinel(right, owner_col, right_vocab),
        owner_col,
        max(left_vocab.tiles, right_vocab.tiles),
    )
    return right_vocab.decode(
        left_vocab.decode(_count_with_marginals(pairs), "left"), "right"
    )


def count_self_co_occurrences(
    df: DataFrame, owner_col: str, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Count co-occurrences within one table, in both orders. The second item is ``other_*``."""
    vocab = Vocabulary.of(df.drop(owner_col), tile_items)
    baskets = _baskets_with_sentinel(df, owner_col, vocab)
    counts = _count_with_marginals(
        build_tile_pairs(baskets, baskets, owner_col, vocab.tiles)
    )
    return vocab.decode(
        vocab.decode(counts.filter("left <> right"), "left"), "right", "other_"
    )


def _baskets_with_sentinel(
    df: DataFrame, owner_col: str, vocab: Vocabulary
) -> DataFrame:
    item_and_sentinel = explode(array("item", lit(_ANY_ITEM)))
    return vocab.baskets(
        vocab.encode(df).withColumn("item", item_and_sentinel), owner_col
    )


def _count_with_marginals(pairs: DataFrame) -> DataFrame:
    counts = materialize(
        pairs.mapInArrow(
            _multiply_incidence_matrices, "left long, right long, together long"
        )
        .groupBy("left", "right")
        .agg(F.sum("together").alias("together"))
    )
    left_is_sentinel = col("left") == _ANY_ITEM
    right_is_sentinel = col("right") == _ANY_ITEM
    return (
        counts.filter(~left_is_sentinel & ~right_is_sentinel)
        .join(
            counts.filter(right_is_sentinel).selectExpr(
                "left", "together AS left_owners"
            ),
            "left",
        )
        .join(
            counts.filter(left_is_sentinel).selectExpr(
                "right", "together AS right_owners"
            ),
            "right",
        )
        .withColumn(
            "owners",
            counts.filter(left_is_sentinel & right_is_sentinel)
            .select("together")
            .scalar(),
        )
    )


def _multiply_incidence_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_tile_pair(batches):
        left_items, left_matrix = _incidence_matrix(batch["left"])
        right_items, right_matrix = _incidence_matrix(batch["right"])
        co_occurrences = left_matrix.T @ right_matrix
        row_idx, col_idx = np.nonzero(co_occurrences)
        counts = co_occurrences[row_idx, col_idx].astype(np.int64)
        yield pa.record_batch(
            {
                "left": left_items[row_idx],
                "right": right_items[col_idx],
                "together": counts,
            }
        )


def _incidence_matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct items and a binary matrix with a row per list and a column per item."""
    items, col_idx = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(lists), len(items)))
    matrix[list_parent_indices(lists), col_idx] = 1
    return items, matrix
