"""Connected components and shortest paths over an undirected edge list with columns ``a``, ``b``.

Traversing one hop per Spark job would take as many jobs as the graph's diameter. Instead, each
task fully solves a bounded block of edges, and Spark only reconciles the nodes shared between
blocks. High-degree nodes need no special handling: their edges are spread across blocks too.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, struct, xxhash64

from scoreloom.operators.joins import prepare_for_skew_join
from scoreloom.operators.merge import delete_matching, union_all
from scoreloom.runtime import materialize, materialize_with_count

BLOCK_EDGES = 1_000_000

_UNREACHED = np.iinfo(np.int64).max


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` in the edge list with the representative node of its ``component``.

    Each iteration contracts every local component of a block to a single root. The roots assigned
    to a node in different blocks are connected, and form a much smaller graph for the next
    iteration. Roots are chosen by a hash salted per iteration, so no id ordering slows convergence.
    """
    levels, node_type = [], dict(edges.dtypes)["a"]
    for iteration in count():
        ranked_edges = edges.select(
            "a", "b", *(xxhash64(endpoint, lit(iteration)) for endpoint in "ab")
        )
        roots = materialize(
            ranked_edges.toDF("a", "b", "rank_a", "rank_b").mapInArrow(
                lambda batches: map(_contract_block, _blocks(batches, block_edges)),
                f"node {node_type}, root {node_type}, rank long",
            )
        )
        labels = roots.groupBy("node").agg(
            F.min(struct("rank", "root")).root.alias("component")
        )
        levels.append(labels)
        conflicting_roots = roots.join(labels, "node").filter("root <> component")
        edges, edge_count = materialize_with_count(
            conflicting_roots.selectExpr("root AS a", "component AS b").distinct()
        )
        if edge_count == 0:
            break

    components = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            prepare_for_skew_join(components.toDF("component", "merged")),
            "component",
            "left",
        )
        components = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def nearest_sources(
    edges: DataFrame, seeds: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each reachable ``node``.

    ``seeds`` has the same columns, with one row per starting node. Edges have unit weight, and
    ties go to the lowest source. A component that fits in one block is solved in one iteration;
    larger ones are split across blocks and iterated until no distance improves.
    """
    edges, edge_count = materialize_with_count(edges.select("a", "b"))
    components = connected_components(edges, block_edges).withColumnRenamed("node", "a")
    assigned_edges = materialize(edges.join(prepare_for_skew_join(components), "a"))
    split_counts = assigned_edges.groupBy("component").agg(
        ceil(F.count("*") / block_edges).alias("parts")
    )
    num_blocks = max(
        math.ceil(edge_count / block_edges),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    salt = pmod(xxhash64("a", "b"), "parts")
    assigned_edges = assigned_edges.join(
        prepare_for_skew_join(split_counts), "component"
    ).withColumn("block", pmod(xxhash64("component", salt), lit(num_blocks)))

    seeds = materialize(seeds.select("node", "distance", "source"))
    single_block_paths = _find_improved_paths(assigned_edges.filter("parts = 1"), seeds)
    return _select_shortest_paths(
        union_all(
            [
                seeds,
                single_block_paths,
                *_propagate_across_blocks(assigned_edges.filter("parts > 1"), seeds),
            ]
        )
    )


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-based node with the lowest node in its component, within a single task."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _propagate_across_blocks(edges: DataFrame, paths: DataFrame) -> Iterator[DataFrame]:
    """Yield the paths improved by each iteration, pruning edges as nodes are finalized.

    A node is final once its distance is below that of every path improved in an iteration. Its
    edges have already been relaxed, so the node and its edges are removed from the search.
    """
    while True:
        edges, edge_count = materialize_with_count(edges.select("block", "a", "b"))
        if edge_count == 0:
            return
        improved = materialize(_find_improved_paths(edges, paths))
        (min_distance,) = improved.agg(F.min("distance")).first()
        if min_distance is None:
            return
        yield improved
        finalized = paths.filter(col("distance") < min_distance)
        for endpoint in "ab":
            edges = delete_matching(
                edges, finalized.withColumnRenamed("node", endpoint), [endpoint]
            )
        paths = materialize(
            _select_shortest_paths(
                paths.filter(col("distance") >= min_distance).union(improved)
            )
        )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(struct("distance", "source")).alias("path")
    return paths.groupBy("node").agg(shortest).select("node", "path.*")


def _find_improved_paths(edges: DataFrame, best_paths: DataFrame) -> DataFrame:
    edges_with_paths = edges.select("block", "a", "b")
    for endpoint in "ab":
        edges_with_paths = edges_with_paths.join(
            best_paths.toDF(endpoint, f"distance_{endpoint}", f"source_{endpoint}"),
            endpoint,
            "left",
        )
    return edges_with_paths.groupBy("block").applyInArrow(
        _relax_block_edges, "node string, distance long, source string"
    )


def _blocks(batches: Iterator[pa.RecordBatch], block_edges: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``block_edges`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= block_edges:
            yield buffer.slice(0, block_edges)
            buffer = buffer.slice(block_edges)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _concat_endpoints(block: pa.Table, prefix: str = "") -> pa.Array:
    """Concatenate the ``<prefix>a`` and ``<prefix>b`` columns, in that order."""
    return pa.concat_arrays(block[f"{prefix}a"].chunks + block[f"{prefix}b"].chunks)


def _contract_block(block: pa.Table) -> pa.RecordBatch:
    """Map each node in a block to the lowest-ranked node of its block-local component."""
    endpoints = _concat_endpoints(block).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices.to_numpy()] = _concat_endpoints(block, "rank_").to_numpy()
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    root = local_connected_components(a, b, len(ranks))
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(root), "rank": ranks[rank_order][root]}
    )


def _relax_block_edges(block: pa.Table) -> pa.Table:
    """Relax a block's edges until convergence and return the nodes whose paths improved."""
    endpoints = _concat_endpoints(block).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    order = np.argsort(node_indices)
    neighbours = np.roll(node_indices, block.num_rows)[order]
    neighbour_offsets = np.searchsorted(
        node_indices[order], np.arange(len(endpoints.dictionary) + 1)
    )

    # Encode each path as distance * stride + source rank, so that a lower value is always better.
    endpoint_sources = _concat_endpoints(block, "source_")
    sources = endpoint_sources.drop_null().unique().sort()
    stride = max(len(sources), 1)
    paths = np.full(len(endpoints.dictionary), _UNREACHED)
    frontier = node_indices[endpoint_sources.is_valid().to_numpy(zero_copy_only=False)]
    distances = (
        _concat_endpoints(block, "distance_").drop_null().to_numpy().astype(np.int64)
    )
    paths[frontier] = (
        distances * stride
        + pc.index_in(endpoint_sources.drop_null(), sources).to_numpy()
    )
    initial_paths = paths.copy()

    while len(frontier := np.unique(frontier)):
        degrees = neighbour_offsets[frontier + 1] - neighbour_offsets[frontier]
        shifts = np.repeat(
            neighbour_offsets[frontier + 1] - np.cumsum(degrees), degrees
        )
        reached = neighbours[shifts + np.arange(len(shifts))]
        candidate_paths = np.repeat(paths[frontier] + stride, degrees)
        frontier = reached[candidate_paths < paths[reached]]
        np.minimum.at(paths, reached, candidate_paths)

    improved = np.flatnonzero(paths < initial_paths)
    distance, source_rank = np.divmod(paths[improved], stride)
    return pa.table(
        {
            "node": endpoints.dictionary.take(improved),
            "distance": distance,
            "source": sources.take(source_rank),
        }
    )
