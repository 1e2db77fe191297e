"""Shared similarity join utilities: bounded-size comparison tiles and connected components.

Pairs are never shuffled. Each tile emits a local link count and a component root per ``node``,
which is enough to compute the global link counts and components.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from scoreloom.llm.frames import stage
from scoreloom.llm.skew import skew_join_groups
from scoreloom.operators.graph import connected_components, local_connected_components

TILE_KEYS = ["low_part", "high_part"]
LINK_SUMMARY_SCHEMA = "node long, links long, root long"


def replicate_to_tiles(
    staged_df: DataFrame, keys: Sequence[str], row_weight: Column
) -> DataFrame:
    """Replicate rows so that each pair with equal keys is assigned to exactly one tile.

    Each group is hash-partitioned by ``node`` so that ``row_weight`` sums to about 1 per partition,
    and each pair of partitions forms a tile. Most groups fit in one partition and are not
    replicated; skewed groups are spread over many tasks. Adds ``part`` and the ``TILE_KEYS``
    columns.
    """
    num_parts = ceil(F.sum(row_weight)).cast("int").alias("parts")
    large_groups = stage(
        staged_df.groupBy(*keys).agg(num_parts, _group_row_count()).filter("parts > 1")
    )
    sized_df = skew_join_groups(
        staged_df, large_groups, keys, "group_rows", "left"
    ).fillna({"parts": 1})
    return (
        sized_df.withColumn("part", pmod(xxhash64("node"), "parts").cast("int"))
        .withColumn("other", explode(expr("sequence(0, parts - 1)")))
        .withColumns(
            dict(zip(TILE_KEYS, [least("part", "other"), greatest("part", "other")]))
        )
        .drop("parts", "group_rows", "other")
    )


def tile_owns_pairs(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask of the row pairs assigned to this tile.

    Pairs within a single partition belong to that partition's diagonal tile.
    """
    part_ids = tile["part"].to_numpy()
    return (part_ids[a] != part_ids[b]) | tile["low_part"][0].equals(
        tile["high_part"][0]
    )


def summarise_links(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Aggregate linked pairs into ``LINK_SUMMARY_SCHEMA`` rows, weighting nodes by ``copies``."""
    nodes = tile["node"].to_numpy()
    weights = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, a, weights[b])
    np.add.at(link_counts, b, weights[a])
    roots = nodes[local_connected_components(a, b, len(nodes))]
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "links": link_counts[is_linked],
            "root": roots[is_linked],
        }
    )


def assign_components(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest node in the connected component.

    A member's ``node`` is the smallest id in its group of ``copies`` exact duplicates, which all
    count as linked to each other.
    """
    summaries = stage(summaries)
    edges = summaries.filter("node <> root").selectExpr("node AS a", "root AS b")
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = stage(connected_components(edges).join(link_counts, "node"))
    min_nodes = linked_nodes.groupBy("component").agg(
        F.min("node").alias("smallest"), _group_row_count()
    )
    components = skew_join_groups(
        linked_nodes, stage(min_nodes), ["component"], "group_rows"
    )
    duplicate_counts = (
        members.filter("copies > 1").groupBy("node").agg(_group_row_count())
    )
    nodes = stage(
        components.select("node", "links", "smallest").join(
            duplicate_counts, "node", "full"
        )
    )
    return skew_join_groups(members, nodes, ["node"], "group_rows", "left").select(
        *members.columns,
        expr("copies - 1 + coalesce(links, 0) AS n_links"),
        coalesce("smallest", "node").alias("component_id"),
    )


def _group_row_count() -> Column:
    return count("*").alias("group_rows")
