"""Operators for merging a batch of changes into a table. Keys must be non-null."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, explode, least, lit, sequence

from scoreloom.operators.joins import prepare_for_skew_join
from scoreloom.operators.partitions import Sizes, in_ranges

_COPIES_PER_BLOCK = 10_000


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df``, prepared for a skew join."""
    return prepare_for_skew_join(df.select(*keys).distinct())


def keep_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target`` whose key is in ``source`` (left semi join)."""
    return target.join(distinct_keys(source, keys), list(keys), "left_semi").select(
        target["*"]
    )


def delete_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target`` whose key is not in ``source`` (left anti join)."""
    return target.join(distinct_keys(source, keys), list(keys), "left_anti").select(
        target["*"]
    )


def replace_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates``, first removing all target rows with a key in ``updates`` or ``deletes``."""
    keys_to_delete = updates.select(*keys)
    if deletes is not None:
        keys_to_delete = keys_to_delete.unionByName(deletes.select(*keys))
    return delete_matching(target, keys_to_delete, keys).unionByName(updates)


def find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    along: Sequence[str] = (),
    sizes: Sizes | None = None,
) -> DataFrame:
    """Return the distinct incoming rows not in ``existing``, by null-safe equality on all columns.

    Both inputs are shuffled once, range-partitioned by the ``along`` columns if any are given. If
    ``sizes`` describes the first of those columns across both inputs, they are also read only once.
    """
    flagged_existing = existing.select(*incoming.columns, lit(False).alias("_is_new"))
    combined = incoming.withColumn("_is_new", lit(True)).unionByName(flagged_existing)
    if along:
        combined = in_ranges(combined, along, sizes=sizes)
    grouped = combined.groupBy(
        *(name for name in combined.columns if name != "_is_new")
    )
    deduplicated = grouped.agg(bool_and("_is_new").alias("_is_new"))
    return deduplicated.filter("_is_new").select(*incoming.columns)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times in ``count_col``, spreading large counts across tasks."""
    block_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_BLOCK))
    blocks = df.filter(col(count_col) > 0).withColumn("_start", explode(block_starts))
    block_size = least(col(count_col) - col("_start"), lit(_COPIES_PER_BLOCK))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(num_partitions, *blocks.columns)
        .withColumn("_copy", explode(sequence(lit(1), block_size)))
        .drop(count_col, "_start", "_copy")
    )
