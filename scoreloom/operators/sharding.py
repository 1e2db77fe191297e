"""Split numbered rows into equal-sized shards and name each shard by its time range."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, least, lit, when

from scoreloom.functions.file_names import coded_name, wide_shard_name
from scoreloom.functions.times import floor_div, range_stamps
from scoreloom.settings import Settings


@dataclass(frozen=True)
class ShardPlan:
    """The shard count and consecutive rows per shard. The last shard also gets the remainder."""

    shards: int
    size: int


def plan_shards(row_count: int, target_rows: int) -> ShardPlan:
    """Plan ``row_count / target_rows`` shards, rounded to the nearest integer and at least one."""
    num_shards = max(1, (2 * row_count + target_rows) // (2 * target_rows))
    return ShardPlan(num_shards, max(1, row_count // num_shards))


def with_shard_no(numbered_df: DataFrame, plan: ShardPlan) -> DataFrame:
    """Add a one-based ``shard_no`` derived from the one-based ``row_no``."""
    shard_no = floor_div(col("row_no") - 1, plan.size) + 1
    return numbered_df.withColumn("shard_no", least(shard_no, lit(plan.shards)))


def compute_shard_bounds(sharded_df: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` timestamps spanning each shard's ``last_update`` strings."""
    start, end = range_stamps(F.min("last_update"), F.max("last_update"))
    return sharded_df.groupBy("shard_no").agg(start.alias("start"), end.alias("end"))


def compute_batch_bounds(bounds: DataFrame) -> DataFrame:
    """Return the earliest ``start`` and latest ``end`` as one row, or no rows if there are no files."""
    return bounds.agg(F.min("start").alias("start"), F.max("end").alias("end")).dropna()


def with_shard_file_names(bounds: DataFrame, settings: Settings) -> DataFrame:
    """Add each shard's ``file_name`` and ``coded_name``.

    When shards share a time range, all but the first get a shard number suffix to keep names unique.
    """
    first_shards = bounds.groupBy("start", "end").agg(
        F.min("shard_no").alias("first_no")
    )
    is_first = col("shard_no") == col("first_no")
    suffix = when(is_first, "").otherwise(format_string("-%d", "shard_no"))
    name_args = (col("start"), col("end"), suffix, settings)
    return (
        bounds.join(first_shards, ["start", "end"], "left")
        .withColumns(
            {
                "file_name": wide_shard_name(*name_args),
                "coded_name": coded_name(*name_args),
            }
        )
        .drop("first_no")
    )
