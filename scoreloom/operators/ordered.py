"""Window computations that stay parallel on heavily skewed groups.

A plain window sorts each group in a single task. Here each group is split into blocks of
consecutive rows that are processed independently, and only one or two rows per block are combined
to propagate results across block boundaries. Timestamps are bucketed by hour: as they are unique
milliseconds within a group, a block never exceeds 3.6 million rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from scoreloom.functions.times import HOUR_MS, floor_div
from scoreloom.runtime import materialize


def hour_bucket(time_col: str) -> Column:
    """Return the hour bucket of an epoch-millisecond column, for use as a block id."""
    return floor_div(col(time_col), HOUR_MS)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based row number in ``place``.

    Spark pushes a small limit down to each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Return the top row of each group by ``order``, with later sort columns breaking ties."""
    return top_n_per_group(df, keys, order, 1).drop("place")


def keep_group_max(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Keep all rows that have their group's maximum value. All-null groups are dropped."""
    group_max = df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    return df.join(group_max, [*keys, value_col], "left_semi").select(*df.columns)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block: str | None = None,
) -> DataFrame:
    """Add the lagged value as ``previous_<value_col>``. Timestamps must be unique within a group.

    ``block`` optionally names a column with a precomputed ``hour_bucket``. Input that is already
    partitioned by the keys and that column avoids a shuffle.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    lagged = df.withColumn(
        "_block", col(block) if block else hour_bucket(time_col)
    ).withColumns(
        {
            "_before": lag(struct(value_col)).over(block_window),
            "_next": lead(time_col).over(block_window),
        }
    )
    is_boundary = col("_before").isNull() | col("_next").isNull()
    boundary_window = Window.partitionBy(*keys, _lane(is_boundary)).orderBy(time_col)
    previous = coalesce("_before", lag(struct(value_col)).over(boundary_window))[
        value_col
    ]
    return lagged.select(*df.columns, previous.alias(f"previous_{value_col}"))


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Merge each group's consecutive equal values into validity periods, using null-safe equality.

    Timestamps must be unique within a group. Returns the keys, ``valid_from``, ``valid_to`` (the
    start of the next period, or null for the last), the value, and ``merged``, the row count.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumn("_block", hour_bucket(time_col)).withColumns(
        {
            "_no": F.row_number().over(block_window),
            "_rows": count("*").over(full_block_window),
            "_same": col(value_col).eqNullSafe(lag(value_col).over(block_window)),
        }
    )
    runs = numbered.filter((col("_no") == 1) | ~col("_same")).withColumns(
        {
            "_next": lead(time_col).over(block_window),
            "merged": coalesce(lead("_no").over(block_window), col("_rows") + 1)
            - col("_no"),
        }
    )

    # A block's first run may continue the last run of the previous block.
    is_boundary = (col("_no") == 1) | col("_next").isNull()
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(time_col)
    is_continuation = (col("_no") == 1) & col(value_col).eqNullSafe(
        lag(value_col).over(boundary_window)
    )
    linked_runs = runs.withColumn("_lane", _lane(is_boundary)).withColumns(
        {
            "_opens": ~is_continuation,
            "valid_to": coalesce("_next", lead(time_col).over(boundary_window)),
        }
    )
    return (
        linked_runs.withColumn("_period", count_if("_opens").over(boundary_window))
        .groupBy(*keys, "_lane", "_period", value_col)
        .agg(
            F.min(time_col).alias("valid_from"),
            max_by("valid_to", time_col).alias("valid_to"),
            F.sum("merged").alias("merged"),
        )
        .select(*keys, "valid_from", "valid_to", value_col, "merged")
    )


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sums or running maxima within each group.

    Rows are ordered by ``block``, then by ``order`` within a block. Keys must be non-null.
    """
    bucketed = df.withColumn("_block", block)
    agg_fns = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        bucketed.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            *keys,
            "_block",
            *(
                agg_fn(name).over(prior_blocks_window).alias(f"_carried_{name}")
                for name, agg_fn in agg_fns.items()
            ),
        )
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(order)
    running_sums = {
        name: F.sum(name).over(running_window) + coalesce(f"_carried_{name}", lit(0))
        for name in sums
    }
    running_maxima = {
        name: greatest(F.max(name).over(running_window), f"_carried_{name}")
        for name in maxima
    }
    joined = bucketed.join(prefix_aggs, [*keys, "_block"])
    return joined.withColumns(running_sums | running_maxima).select(*df.columns)


def number_stored_rows(
    parquet_df: DataFrame, sorted_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Add a one-based ``row_no`` to the rows of a Parquet table without shuffling them.

    The row number is the row's position in its file plus the row count of all preceding files, so
    it is stable across reads. Files are ordered by name, or by ``sorted_by`` if range-partitioned
    on those columns. ``parquet_df`` must be unfiltered. Also returns the row count.
    """
    with_metadata = parquet_df.withColumns(
        {"_file": col("_metadata.file_path"), "_place": col("_metadata.row_index")}
    )
    file_stats = with_metadata.groupBy("_file").agg(
        count("*").alias("rows"), F.min(struct(*sorted_by, "_file")).alias("start")
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("start"))
    file_offsets = materialize(
        file_stats.select("_file", (cumulative_rows - col("rows")).alias("_before"))
    )
    numbered = with_metadata.join(file_offsets, "_file").withColumn(
        "row_no", expr("_before + _place + 1")
    )
    return numbered.drop("_file", "_place", "_before"), parquet_df.count()


def number_rows(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a one-based ``row_no`` by ``order`` using a distributed sort. Also returns the row count."""
    return number_stored_rows(materialize(df.orderBy(*order)), order)


def _lane(is_boundary: Column) -> Column:
    """Return a partition key: null for boundary rows, to group them together; else the block id."""
    return when(~is_boundary, col("_block"))
