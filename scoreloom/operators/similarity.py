"""Set similarity join: for each owner of an item set, find another owner with a similar set.

The search is exact at any scale. Identical sets are deduplicated by fingerprint. Each distinct set
is first compared with the representatives of a few MinHash buckets (Broder, 1997), which resolves
large clusters of near-duplicates at linear cost. Unmatched sets fall back to prefix filtering: each
is compared, in blocks of bounded size, with similarly sized sets sharing one of its rarest items.
"""

from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scoreloom.operators.baskets import Vocabulary, list_parent_indices
from scoreloom.operators.joins import prepare_for_skew_join
from scoreloom.operators.merge import delete_matching
from scoreloom.operators.ordered import first_per_group
from scoreloom.operators.partitions import clustered
from scoreloom.runtime import is_broadcastable, materialize

_BANDS, _HASHES_PER_BAND = 4, 3
_SETS_AT_ONCE, _ITEMS_AT_ONCE = 1_500, 2_048
# A block holds fewer sets than usual if they average more items than this.
_TYPICAL_SET_SIZE = 25
# Number of set items that use roughly as much memory as a typical row.
_ITEMS_PER_ROW = 16
_BLOCKING_KEYS = ["item", "size_class", "seeker_is_smaller"]
_OTHER_OWNER_EXPR = "IF(owner = first, last, first) AS other"


def find_similar_owners(
    df: DataFrame,
    owner_col: str,
    min_items: int,
    threshold: Fraction,
    block_sets: int = 30_000,
) -> DataFrame:
    """Match each owner to one ``other``, if any, with Jaccard similarity of at least ``threshold``.

    An item consists of all columns except ``owner_col``. Sets smaller than ``min_items`` are ignored.
    Returns the owner column, ``other``, the number of ``shared`` items and ``jaccard``.
    """
    encoded_df = Vocabulary.of(df.drop(owner_col)).encode(df)
    baskets = encoded_df.groupBy(col(owner_col).alias("owner")).agg(
        sort_array(collect_set("item"))
    )
    baskets = baskets.toDF("owner", "items").filter(F.size("items") >= min_items)
    fingerprint = array(*(xxhash64(lit(seed), "items") for seed in (0, 1)))
    owners = materialize(baskets.withColumn("fingerprint", fingerprint))
    representatives = prepare_for_skew_join(_min_max_owners(owners, "fingerprint"))
    owners = materialize(
        owners.join(representatives, "fingerprint").drop("fingerprint")
    )

    exact_matches = owners.filter("first <> last").selectExpr(
        "owner", _OTHER_OWNER_EXPR, "bigint(size(items)) AS shared", "1D AS jaccard"
    )
    sets = owners.filter("owner = first").selectExpr(
        "owner", "items", "first = last AS is_alone"
    )
    bucket_matches = materialize(_match_bucket_representatives(sets, threshold))
    unmatched_sets = delete_matching(sets.filter("is_alone"), bucket_matches, ["owner"])
    block_matches = _search_block_pairs(unmatched_sets, sets, threshold, block_sets)
    near_matches = first_per_group(
        bucket_matches.union(block_matches), ["owner"], [desc("jaccard"), "other"]
    )
    return exact_matches.union(near_matches).withColumnRenamed("owner", owner_col)


def _min_max_owners(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )


def _match_bucket_representatives(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Match sets that have no exact duplicate against the first or last set of their buckets."""

    def min_hash(seed: int) -> Column:
        return array_min(transform("items", lambda item: xxhash64(lit(seed), item)))

    seeds = np.arange(_BANDS * _HASHES_PER_BAND).reshape(_BANDS, -1).tolist()
    buckets = explode(array(*(xxhash64(*map(min_hash, band)) for band in seeds)))
    members = materialize(sets.select("owner", "is_alone", buckets.alias("bucket")))
    representatives = _min_max_owners(members, "bucket")
    intersection_size = F.size(array_intersect("items", "other_items")).cast("long")
    union_size = F.size("items") + F.size("other_items") - col("shared")
    return (
        members.filter("is_alone")
        .join(prepare_for_skew_join(representatives.filter("first <> last")), "bucket")
        .selectExpr("owner", _OTHER_OWNER_EXPR)
        .distinct()
        .join(sets, "owner")
        .join(sets.selectExpr("owner AS other", "items AS other_items"), "other")
        .withColumn("shared", intersection_size)
        .filter(
            col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            "owner", "other", "shared", (col("shared") / union_size).alias("jaccard")
        )
    )


def _search_block_pairs(
    query_sets: DataFrame, sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Find each query set's best match per block pair. Large groups are split, never truncated.

    A set's replication factor grows with the size of its groups, so the partition counts for both
    replication and comparison are derived from the total size of all block pairs.
    """
    query_owners = query_sets.select("owner", lit(True).alias("seeks"))
    sorted_sets = materialize(
        _sort_items_by_frequency(sets).join(query_owners, "owner", "left")
    )

    def explode_join_sides(df: DataFrame) -> DataFrame:
        roles = explode(expr("IF(seeks, array(true, false), array(false))"))
        prefix_df = _select_prefix_items(df, threshold).withColumn("is_seeker", roles)
        return prefix_df.withColumn("seeker_is_smaller", expr("as_smaller = is_seeker"))

    block_fraction = greatest(col("size") / _TYPICAL_SET_SIZE, lit(1)) / block_sets
    row_weight = 1 + col("size") / _ITEMS_PER_ROW
    block_stats = (
        explode_join_sides(sorted_sets)
        .groupBy(*_BLOCKING_KEYS)
        .agg(
            ceil(F.sum(when(col("is_seeker"), block_fraction))).alias("seeker_blocks"),
            ceil(F.sum(when(~col("is_seeker"), block_fraction))).alias("other_blocks"),
            F.sum(when(col("is_seeker"), row_weight)).alias("seeker_rows"),
            F.sum(when(~col("is_seeker"), row_weight)).alias("other_rows"),
        )
    )
    block_stats = materialize(block_stats.dropna())
    shuffle_rows_expr = expr(
        "ceil(sum(seeker_rows * other_blocks + other_rows * seeker_blocks))"
    )
    shuffle_rows = block_stats.agg(shuffle_rows_expr).first()[0] or 0
    exploded_df = explode_join_sides(clustered(sorted_sets, ["owner"], shuffle_rows))
    if is_broadcastable(block_stats):
        joined_df = exploded_df.join(broadcast(block_stats), _BLOCKING_KEYS)
    else:
        # The sort-merge join colocates each group's sets, so repartition before replicating them.
        joined_df = clustered(
            exploded_df.join(block_stats.hint("merge"), _BLOCKING_KEYS),
            ["owner"],
            shuffle_rows,
        )
    block_id = expr("pmod(xxhash64(owner), IF(is_seeker, seeker_blocks, other_blocks))")
    opposite_block_id = explode(
        expr("sequence(0, IF(is_seeker, other_blocks, seeker_blocks) - 1)")
    )
    paired_df = (
        joined_df.withColumns({"own": block_id, "facing": opposite_block_id})
        .withColumn(
            "pair", expr("IF(is_seeker, array(own, facing), array(facing, own))")
        )
        .select(*_BLOCKING_KEYS, "pair", "owner", "is_seeker", "items")
    )
    return (
        clustered(paired_df, [*_BLOCKING_KEYS, "pair"], shuffle_rows)
        .groupBy(*_BLOCKING_KEYS, "pair")
        .applyInArrow(
            lambda block: _find_best_matches(block, threshold),
            "owner string, other string, shared long, jaccard double",
        )
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its ``items`` sorted by ascending frequency."""
    owner_items = sets.select("owner", explode("items").alias("item"))
    item_counts = materialize(owner_items.groupBy("item").count())
    (row_count,) = item_counts.agg(F.sum("count")).first()
    joined_df = clustered(
        owner_items.join(item_counts, "item"), ["owner"], row_count or 0
    )
    sorted_items = sort_array(collect_list(struct("count", "item"))).item
    return joined_df.groupBy("owner").agg(
        count("*").alias("size"), sorted_items.alias("items")
    )


def _select_prefix_items(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set's prefix of rarest items, long enough to overlap the prefix of any match.

    The smaller set of a pair needs a shorter prefix (Xiao et al., 2008), so each set is emitted
    with ``as_smaller`` both true and false. ``size_class`` is a possible class of the smaller set.
    """

    def ceil_scaled_size(ratio: Fraction) -> Column:
        return expr(f"(size * {ratio.numerator} - 1) div {ratio.denominator} + 1")

    def get_size_class(size: Column) -> Column:
        return floor(2 * log2(size))

    as_smaller = col("as_smaller")
    size = col("size")
    min_overlap = when(
        as_smaller, ceil_scaled_size(2 * threshold / (1 + threshold))
    ).otherwise(ceil_scaled_size(threshold))
    min_size = when(as_smaller, size).otherwise(ceil_scaled_size(threshold))
    return (
        sorted_sets.withColumn("as_smaller", explode(lit([False, True])))
        .withColumn(
            "item", explode(F.slice("items", 1, (size - min_overlap + 1).cast("int")))
        )
        .withColumn(
            "size_class",
            explode(sequence(get_size_class(min_size), get_size_class(size))),
        )
    )


def _find_best_matches(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Find each query set's most similar candidate in a block, breaking ties by lowest owner name."""

    def split_batches(indices: np.ndarray) -> list[np.ndarray]:
        return np.split(indices, range(_SETS_AT_ONCE, len(indices), _SETS_AT_ONCE))

    block = block.select(["owner", "is_seeker", "items"]).sort_by("owner")
    item_lists = block["items"].combine_chunks()
    owners = block["owner"].combine_chunks()
    is_query = block["is_seeker"].to_numpy()
    owner_ids = owners.dictionary_encode().indices.to_numpy()
    best_match, best_overlap = np.zeros((2, len(block)), np.int64)
    best_jaccard = np.full(len(block), -1.0)
    for left, right in product(
        *(split_batches(np.flatnonzero(mask)) for mask in (is_query, ~is_query))
    ):
        left_idx, right_idx, overlap, jaccard = _find_matching_pairs(
            item_lists.take(left), item_lists.take(right), threshold
        )
        left_idx = left[left_idx]
        right_idx = right[right_idx]
        improved = np.flatnonzero(
            (owner_ids[left_idx] != owner_ids[right_idx])
            & (jaccard > best_jaccard[left_idx])
        )
        improved = improved[np.argsort(-jaccard[improved], kind="stable")]
        matched, first_idx = np.unique(left_idx[improved], return_index=True)
        best = improved[first_idx]
        best_match[matched], best_overlap[matched], best_jaccard[matched] = (
            right_idx[best],
            overlap[best],
            jaccard[best],
        )
    matched = np.flatnonzero(best_jaccard >= 0)
    columns = [
        owners.take(matched),
        owners.take(best_match[matched]),
        best_overlap[matched],
        best_jaccard[matched],
    ]
    return pa.table(columns, ["owner", "other", "shared", "jaccard"])


def _find_matching_pairs(
    left: pa.ListArray, right: pa.ListArray, threshold: Fraction
) -> list[np.ndarray]:
    """Return the indices, overlap and Jaccard similarity of each matching pair, ordered by index.

    Overlaps are computed as a product of binary matrices. A loose prefilter precedes the exact check.
    """
    item_lists = pa.concat_arrays([left, right])
    row_idx = list_parent_indices(item_lists)
    sizes = item_lists.value_lengths().to_numpy()
    items, col_idx = np.unique(item_lists.flatten().to_numpy(), return_inverse=True)
    overlaps = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(items), _ITEMS_AT_ONCE):
        incidence = np.zeros(
            (len(item_lists), min(len(items) - start, _ITEMS_AT_ONCE)), np.float32
        )
        in_batch = (col_idx >= start) & (col_idx < start + _ITEMS_AT_ONCE)
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        overlaps += incidence[: len(left)] @ incidence[len(left) :].T

    scaled_sizes = (0.999 * float(threshold / (1 + threshold)) * sizes).astype(
        np.float32
    )
    candidates = np.flatnonzero(
        overlaps >= scaled_sizes[: len(left), None] + scaled_sizes[len(left) :]
    )
    left_idx, right_idx = np.unravel_index(candidates, overlaps.shape)
    intersection_size = overlaps[left_idx, right_idx].astype(np.int64)
    union_size = sizes[left_idx] + sizes[len(left) + right_idx] - intersection_size
    is_match = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return [
        column[is_match]
        for column in (
            left_idx,
            right_idx,
            intersection_size,
            intersection_size / union_size,
        )
    ]
