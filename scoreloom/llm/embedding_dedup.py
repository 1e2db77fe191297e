"""Cluster near-duplicate embeddings by cosine similarity, using a product-quantised (IVF-PQ) index.

Each distinct vector is encoded into an inverted list and probes the lists that may contain its
neighbours. Distances to the codes come from lookup tables. Each code stores its quantisation error,
so pruning never discards a true neighbour. The few remaining pairs are verified by exact cosine.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
    when,
)

from scoreloom.llm.arrays import build_list_array, lengths_to_offsets
from scoreloom.llm.frames import bounded_sample, deduplicate_by_id, share, stage
from scoreloom.llm.links import (
    LINK_SUMMARY_SCHEMA,
    TILE_KEYS,
    tile_owns_pairs,
    replicate_to_tiles,
    summarise_links,
    assign_components,
)
from scoreloom.llm.quantiser import Quantiser
from scoreloom.llm.skew import skew_join_groups

_ROW_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096
_SAMPLE_ROWS_PER_LIST = 8
# Vectors probing a list are not compared with each other, so they add less load than its members.
_PROBE_LOAD_WEIGHT = 1 / 8
_ROUNDING_SLACK = 1e-6


def cluster_by_cosine_similarity(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    probe_sigmas: float = 4.0,
    sample_rows: int = 16_384,
    part_rows: int = 1024,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine is at least ``threshold``.

    Returns each ``vec_id`` with ``n_links`` (the number of other vectors directly linked to it),
    ``component_id`` (the smallest id in its connected component, including its own) and ``kept``
    (whether the row has that smallest id).

    The index is trained on a hash-based sample of at most ``sample_rows`` vectors and contains all
    vectors. A link is missed only if the neighbour is in a list that was not probed. A neighbour in
    a random direction is offset towards a list boundary by about ``distance / sqrt(dimension)``;
    lists within ``probe_sigmas`` times that offset are probed. Use ``math.inf`` for full recall.

    A row is never linked if its label or id is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are not compared. Rows are
    deduplicated by id, keeping the smallest label and vector. Other columns are ignored. Each task
    holds about twice ``part_rows`` members of a list at a time.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    value_cols = ["label", "embedding"]
    deduped_df = deduplicate_by_id(
        vectors_df.selectExpr("CAST(vec_id AS long)", *value_cols), "vec_id", value_cols
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    has_id_and_label = expr("vec_id IS NOT NULL AND label IS NOT NULL")
    is_valid = coalesce(has_id_and_label & is_finite & is_nonzero, lit(False))

    distinct_vectors = deduped_df.filter(is_valid).groupBy(*value_cols)
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    nodes_df = stage(distinct_vectors.withColumn("width", size("embedding")))
    quantiser_broadcast = share(
        vectors_df.sparkSession, _fit_quantiser(nodes_df, sample_rows)
    )
    radius = math.sqrt(2 - 2 * threshold) + _ROUNDING_SLACK

    def summarise_tile_links(tile: pa.Table) -> pa.Table:
        return summarise_links(
            tile,
            *_find_similar_pairs(tile, quantiser_broadcast.value, radius, threshold),
        )

    index_df = stage(_encode(nodes_df, quantiser_broadcast, radius, probe_sigmas))
    # For neighbours in different lists, only the one in the lower-numbered list probes the other.
    probes_df = (
        index_df.withColumn("list", explode("probes"))
        .filter("list >= home")
        .drop("probes")
    )
    row_weight = (
        when(col("list") == col("home"), 1).otherwise(_PROBE_LOAD_WEIGHT) / part_rows
    )
    group_cols = ["label", "width", "list"]
    tiles_df = replicate_to_tiles(probes_df, group_cols, row_weight)
    summaries_df = tiles_df.groupBy(*group_cols, *TILE_KEYS).applyInArrow(
        summarise_tile_links, LINK_SUMMARY_SCHEMA
    )

    members_df = skew_join_groups(
        deduped_df.filter(is_valid), nodes_df, value_cols, "copies"
    )["vec_id", "node", "copies"]
    members_df = members_df.union(
        deduped_df.filter(~is_valid).select("vec_id", "vec_id", lit(1))
    )
    components_df = assign_components(stage(members_df), summaries_df)
    return components_df.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def _fit_quantiser(nodes_df: DataFrame, sample_rows: int) -> Quantiser | None:
    """Fit a quantiser for the largest group's dimension. The list count grows with group size."""
    largest_group = (
        nodes_df.groupBy("label", "width")
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if largest_group is None:
        return None
    sample_df = bounded_sample(
        nodes_df.filter(col("width") == largest_group.width), ["node"], sample_rows
    )
    num_lists = min(
        math.isqrt(largest_group["count"]), sample_rows // _SAMPLE_ROWS_PER_LIST
    )
    return Quantiser.fit(
        _l2_normalize(_to_scaled_matrix(sample_df.select("embedding").toArrow())),
        max(num_lists, 1),
    )


def _encode(
    nodes_df: DataFrame,
    quantiser_broadcast: Broadcast,
    radius: float,
    probe_sigmas: float,
) -> DataFrame:
    """Add each vector's assigned list (``home``), PQ ``codes``, their ``error`` and ``probes``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches):
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch))
            list_ids, codes, errors = quantiser_broadcast.value.encode(unit_vectors)
            margin = radius * min(probe_sigmas / math.sqrt(unit_vectors.shape[1]), 1)
            probe_mask = quantiser_broadcast.value.probes(
                unit_vectors, list_ids, margin
            )
            probes = build_list_array(
                probe_mask.nonzero()[1], lengths_to_offsets(probe_mask.sum(axis=1))
            )
            index_arrays = [list_ids, [row.tobytes() for row in codes], errors, probes]
            col_names = [*batch.schema.names, "home", "codes", "error", "probes"]
            yield pa.record_batch([*batch.columns, *index_arrays], col_names)

    index_schema = "home long, codes binary, error double, probes array<long>"
    return nodes_df.mapInArrow(
        encode_batches, f"{nodes_df.schema.toDDL()}, {index_schema}"
    )


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension in batch["width"].unique():
            filtered_batch = batch.filter(pc.equal(batch["width"], dimension))
            for start in range(0, filtered_batch.num_rows, _ROW_BATCH_SIZE):
                yield filtered_batch.slice(start, _ROW_BATCH_SIZE)


def _find_similar_pairs(
    tile: pa.Table, quantiser: Quantiser, radius: float, threshold: float
) -> np.ndarray:
    """Find similar pairs between list members and either probing vectors or other members."""
    list_id = tile["list"][0].as_py()
    node_ids = tile["node"].to_numpy()
    is_probe = tile["home"].to_numpy() != list_id
    member_rows = np.flatnonzero(~is_probe)
    codes = np.frombuffer(b"".join(tile["codes"].to_numpy()), np.uint8).reshape(
        len(tile), -1
    )
    max_distances = radius + tile["error"].to_numpy()[member_rows, None]
    vectors = _to_scaled_matrix(tile)
    unit_vectors = _l2_normalize(vectors)
    squared_norms = (vectors**2).sum(axis=1)

    similar_pairs = [np.empty((2, 0), np.int64)]
    for query_start in range(0, len(tile), _ROW_BATCH_SIZE):
        queries = unit_vectors[query_start : query_start + _ROW_BATCH_SIZE]
        member_indices, query_indices = (
            quantiser.distances(queries, list_id, codes[member_rows]) <= max_distances
        ).nonzero()
        a, b = candidates = np.stack(
            [query_indices + query_start, member_rows[member_indices]]
        )
        candidates = candidates[
            :, (is_probe[a] | (node_ids[a] < node_ids[b])) & tile_owns_pairs(tile, a, b)
        ]
        for pair_start in range(0, candidates.shape[1], _PAIR_BATCH_SIZE):
            a, b = pairs = candidates[:, pair_start : pair_start + _PAIR_BATCH_SIZE]
            dot_products = np.einsum("ij,ij->i", vectors[a], vectors[b])
            similar_pairs.append(
                pairs[
                    :,
                    dot_products / np.sqrt(squared_norms[a] * squared_norms[b])
                    >= threshold,
                ]
            )
    return np.concatenate(similar_pairs, axis=1)


def _to_scaled_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack same-dimension vectors as float64, scaled by powers of two so squares stay finite."""
    vectors = np.asarray(pc.list_flatten(batch["embedding"]), np.float64).reshape(
        len(batch), -1
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
