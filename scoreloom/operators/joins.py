"""Joins for skewed data, where a single key may account for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, grouping_id

from scoreloom.runtime import is_broadcastable, materialize, materialize_with_count

_PARTITION_COUNT_UPPER_BOUND = 2**24

# Hot keys are detected from a sample. Sampling affects only the join strategy, never the result.
_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_ROWS = 5_000


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Enable skew join optimization for an input that was just grouped or joined on the join key.

    Adaptive query execution splits a hot key across tasks only if both inputs come directly from
    the join's own shuffles. A pre-partitioned input would skip its shuffle, leaving the other
    side's hot key in one task. Coalescing to more partitions than exist moves no data, but clears
    the input's partitioning metadata. The input is still broadcast if it turns out to be small.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys; ``how`` is inner, left or left_semi.

    Spark detects skew by size in bytes, so it misses keys with many highly compressible rows. Here
    a key is hot if it has more rows than an average shuffle partition. Rows with hot keys are
    broadcast-joined to their lookup rows, so they are never shuffled. Key frequencies are estimated
    from ``df``, or from ``counted_in``, an optional input with the same keys that is cheaper to scan.
    """
    keys = list(keys)
    key_source = df if counted_in is None else counted_in
    if is_broadcastable(lookup) or is_broadcastable(key_source):
        return df.join(prepare_for_skew_join(lookup), keys, how)
    hot_keys, hot_key_count = materialize_with_count(_find_hot_keys(key_source, keys))
    if not hot_key_count:
        return df.join(prepare_for_skew_join(lookup), keys, how)
    hot_keys = broadcast(hot_keys)
    lookup = materialize(lookup)
    hot_lookup = broadcast(lookup.join(hot_keys, keys, "left_semi"))
    hot_joined = df.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how)
    return (
        df.join(hot_keys, keys, "left_anti").join(lookup, keys, how).union(hot_joined)
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than an average partition; always fewer keys than partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    top_counts = (
        sample.groupingSets([keys, []], *keys)
        .agg(count("*").alias("_rows"), (grouping_id() > 0).alias("_is_total"))
        .filter(col("_rows") > _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("_rows"))
        .limit(num_partitions)
        # The highest count is the grand total.
        .withColumn(
            "_share", F.max("_rows").over(Window.partitionBy()) / num_partitions
        )
    )
    return top_counts.filter("NOT _is_total AND _rows > _share").select(*keys)
