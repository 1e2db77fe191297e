"""Skew-aware joins for data where one duplicate group or token accounts for many of the rows.

Spark detects skew from compressed sizes, and duplicates compress too well to be detected. Corpus
operators already count their groups, so those exact counts decide which rows bypass the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# Groups up to this many rows fit easily in one task, so they are never treated as skewed.
_HARMLESS_ROWS = 5_000
# Maximum number of 64-bit cells in a key bitmap, regardless of the number of keys.
_BITMAP_CELLS = 1 << 21


def find_skewed_groups(groups: DataFrame, size_col: str) -> DataFrame | None:
    """Return the materialized groups whose ``size_col`` exceeds the mean shuffle partition size.

    There are fewer such groups than partitions, so the result has a broadcast hint. Groups with a
    null size are not considered skewed. Returns None if no group is skewed.
    """
    num_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_size, max_size = groups.agg(F.sum(size_col), F.max(size_col)).first()
    threshold = max((total_size or 0) / num_partitions, _HARMLESS_ROWS)
    return (
        broadcast(groups.filter(col(size_col) > threshold))
        if (max_size or 0) > threshold
        else None
    )


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to materialized ``groups`` with unique join keys; ``how`` is inner or left.

    ``size_col`` holds each group's row count in ``df``. Rows in skewed groups use a broadcast join
    to avoid the shuffle. The result is the same as a regular join.
    """
    join_keys = list(join_keys)
    skewed_groups = find_skewed_groups(groups, size_col)
    if skewed_groups is None:
        return df.join(groups, join_keys, how)
    non_skewed = df.join(skewed_groups, join_keys, "left_anti").join(
        groups, join_keys, how
    )
    return non_skewed.unionByName(df.join(skewed_groups, join_keys))


def prefilter_by_bitmap(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Keep rows whose 64-bit ``key_hash`` occurs in ``build_df``, plus a few false positives.

    Broadcasts a bitmap of bounded size. Applied before a join with a table that is too large to
    broadcast, this keeps nearly all unmatched rows out of the shuffle.
    """
    cell = pmod(shiftright(key_hash, 6), lit(_BITMAP_CELLS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        build_df.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    )
    is_set = (cell == col("cell")) & (mask.bitwiseAND(col("bits")) != 0)
    return probe_df.join(bitmap, is_set, "left_semi")
