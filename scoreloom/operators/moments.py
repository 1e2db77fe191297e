"""Correlations and matrix products of sparse rows, aggregated from per-task partial sums."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    lit,
    signum,
    struct,
    try_divide,
    when,
)

from scoreloom.operators.baskets import (
    TILE_ITEMS,
    Vocabulary,
    split_by_tile_pair,
    list_parent_indices,
    build_tile_pairs,
)
from scoreloom.runtime import run_concurrently

_MOMENTS = ["n", "x", "y", "xx", "yy", "xy", "min_x", "max_x", "min_y", "max_y"]


def compute_correlations(
    left: DataFrame, right: DataFrame, owner_col: str, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each left/right item pair over its shared ``owners``.

    Both inputs have one ``value`` per owner and item; the remaining columns identify the item. The
    correlation is null if either value is constant across the shared owners.
    """
    left_vocab, right_vocab = run_concurrently(
        left.sparkSession,
        *(
            partial(Vocabulary.of, df.drop(owner_col, "value"), tile_items)
            for df in (left, right)
        ),
    )
    item_lists = (
        vocab.encode(df)
        .groupBy(owner_col, vocab.tile)
        .agg(collect_list(struct("item", "value")))
        for df, vocab in ((left, left_vocab), (right, right_vocab))
    )
    schema = ", ".join(
        ["left long", "right long", *(f"{name} double" for name in _MOMENTS)]
    )
    tile_pairs = build_tile_pairs(
        *item_lists, owner_col, max(left_vocab.tiles, right_vocab.tiles)
    )
    partial_moments = tile_pairs.mapInArrow(_centred_moments, schema)

    # Partial moments are centred on their own means. Merging them around the overall means, rather
    # than summing raw squares, avoids catastrophic cancellation when the variance is small.
    pair_window = Window.partitionBy("left", "right")
    n = col("n")
    mean_deltas = {
        f"d{mean_col}": col(mean_col)
        - F.sum(n * col(mean_col)).over(pair_window) / F.sum(n).over(pair_window)
        for mean_col in ("x", "y")
    }
    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    pearson = try_divide(
        expr("sum(xy + n * dx * dy)"),
        expr("sqrt(sum(xx + n * dx * dx)) * sqrt(sum(yy + n * dy * dy))"),
    )
    clamped = signum(pearson) * least(F.abs(pearson), lit(1.0))
    correlations = (
        partial_moments.withColumns(mean_deltas)
        .groupBy("left", "right")
        .agg(
            F.sum(n).cast("long").alias("owners"),
            when(has_variance, clamped).alias("correlation"),
        )
    )
    return right_vocab.decode(left_vocab.decode(correlations, "left"), "right")


def to_dense(cells: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Convert sparse (position, value) lists to a zero-filled matrix and a 0/1 presence mask."""
    flat_cells = cells.flatten()
    indices = list_parent_indices(cells), flat_cells.field("position").to_numpy()
    values = np.zeros((len(cells), width))
    mask = np.zeros((len(cells), width))
    values[indices], mask[indices] = flat_cells.field("value").to_numpy(), 1
    return values, mask


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def sum_rows_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum the rows of a matrix by zero-based group id."""
    return np.stack(
        [np.bincount(group_ids, column, group_count) for column in matrix.T], axis=1
    )


def sum_arrays_elementwise(column: str) -> Column:
    """Aggregate equal-length numeric arrays into their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(column))))


def sum_batch_matrices(df: DataFrame, matrix_fn, shape: tuple[int, int]) -> np.ndarray:
    """Sum ``matrix_fn(batch)`` over all Arrow batches of ``df``.

    Each task keeps one partial sum, and these are aggregated by matrix row across the cluster,
    so only the final matrix of the given shape is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix_fn(batch) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "sums": to_lists(total)}
            )

    summed = (
        df.mapInArrow(sum_partition, "row long, sums array<double>")
        .groupBy("row")
        .agg(sum_arrays_elementwise("sums").alias("sums"))
        .toArrow()
    )
    matrix = np.zeros(shape)
    sums = summed["sums"].combine_chunks().flatten().to_numpy()
    matrix[summed["row"].to_numpy()] = sums.reshape(summed.num_rows, shape[1])
    return matrix


def _centred_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_tile_pair(batches):
        left = batch["left"].flatten()
        right = batch["right"].flatten()
        left_items, columns = np.unique(
            left.field("item").to_numpy(), return_inverse=True
        )
        left_values = np.full((batch.num_rows, len(left_items)), np.nan)
        left_values[list_parent_indices(batch["left"]), columns] = left.field(
            "value"
        ).to_numpy()

        order = np.argsort(right.field("item").to_numpy(), kind="stable")
        right_items, starts = np.unique(
            right.field("item").to_numpy()[order], return_index=True
        )
        owner_indices = np.split(list_parent_indices(batch["right"])[order], starts[1:])
        right_values = np.split(right.field("value").to_numpy()[order], starts[1:])

        moments = np.hstack(
            [
                _column_moments(left_values[indices], y)
                for indices, y in zip(owner_indices, right_values)
            ]
        )
        items = [
            np.tile(left_items, len(right_items)),
            np.repeat(right_items, len(left_items)),
        ]
        has_shared_owners = moments[0] > 0
        columns = [column[has_shared_owners] for column in (*items, *moments)]
        yield pa.record_batch(columns, ["left", "right", *_MOMENTS])


def _column_moments(xs: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the moments of each column of ``xs`` with ``y``, skipping that column's NaN rows."""
    ys = np.where(np.isnan(xs), np.nan, y[:, None])
    n = np.count_nonzero(~np.isnan(xs), axis=0)
    mean_x, mean_y = (
        np.nansum(values, axis=0) / np.maximum(n, 1) for values in (xs, ys)
    )
    dx = np.nan_to_num(xs - mean_x)
    dy = np.nan_to_num(ys - mean_y)
    products = [np.einsum("ij,ij->j", a, b) for a, b in ((dx, dx), (dy, dy), (dx, dy))]
    extrema = [
        ufunc.reduce(values) for values in (xs, ys) for ufunc in (np.fmin, np.fmax)
    ]
    return np.array([n, mean_x, mean_y, *products, *extrema])
