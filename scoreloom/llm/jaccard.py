"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Each distinct shingle set becomes a count vector; duplicates collapse into one ``node``.
2. A single R-tree cannot index a corpus, so vectors are blocked by prefix filtering. Similar sets
   must share one of their rarest shingles, and all sets with that shingle go into the same block.
3. Each block's R-tree prunes pairs whose overlap upper bound (from the count vectors) is too low.
4. Texts are fetched only for the remaining candidate pairs, and their exact overlap is computed.

Boilerplate shingles are frequent, so they do not put documents in the same block. A large cluster
of near-duplicates does produce a skewed block, which is split into tiles of bounded size.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
)

from scoreloom.llm.arrays import search_sorted_keys, iter_text_blocks
from scoreloom.llm.count_tree import (
    NUM_HASH_BUCKETS,
    build_count_vectors,
    find_candidate_pairs,
    meets_jaccard_threshold,
)
from scoreloom.llm.frames import (
    stage_lookup,
    approx_top_k,
    deduplicate_by_id,
    share,
    stage,
)
from scoreloom.llm.links import (
    LINK_SUMMARY_SCHEMA,
    TILE_KEYS,
    tile_owns_pairs,
    replicate_to_tiles,
    summarise_links,
    assign_components,
)
from scoreloom.llm.shingles import intersection_sizes, build_shingle_sets
from scoreloom.llm.skew import skew_join_groups

_BLOCK_BYTES = 2 << 20
# Maximum number of frequent shingles to broadcast. Affects performance only, not the result.
_MAX_COMMON_SHINGLES = 500_000
_SHINGLES_PER_PART = 1 << 20


def cluster_by_jaccard_similarity(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, part_rows: int = 1024
) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least ``threshold``.

    Returns each ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of directly linked documents). ``build_shingle_sets``
    computes ``width``-word shingles over the full text. Texts that are null or have no words are
    never linked. Rows are deduplicated by id, keeping the text that sorts first. Rows with a null
    id are never linked and have a null component. Other columns are ignored.

    A task compares about twice ``part_rows`` documents at a time, or fewer if they are long.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    cutoff = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(
        docs.selectExpr("CAST(doc_id AS long)", "text"), "doc_id", ["text"]
    )
    sketches = stage(_build_sketches(texts, width, cutoff))

    is_comparable = expr("size > 0 AND doc_id IS NOT NULL")
    by_fingerprint = sketches.filter(is_comparable).groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    )
    duplicate_nodes = stage(nodes.filter("copies > 1"))
    duplicates = skew_join_groups(
        sketches.filter(is_comparable), duplicate_nodes, ["fingerprint"], "copies"
    )
    duplicates = stage_lookup(duplicates.select("doc_id", "node", "copies"))
    members = sketches.join(duplicates, "doc_id", "left").withColumns(
        {"node": coalesce("node", "doc_id"), "copies": coalesce("copies", lit(1))}
    )
    representatives = members.filter(is_comparable & (col("doc_id") == col("node")))

    row_weight = greatest(col("size") / _SHINGLES_PER_PART, lit(1 / part_rows))
    tiles = replicate_to_tiles(stage(_blocks(representatives)), ["block"], row_weight)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(
            np.bincount(_find_tile_candidates(tile, cutoff).ravel(), None, len(tile))
            > 0
        )

    def verify_pairs(tile: pa.Table) -> pa.Table:
        a, b = _find_tile_candidates(tile, cutoff)
        blocks = iter_text_blocks(tile.to_batches(), _BLOCK_BYTES)
        sets = pa.concat_arrays(
            [build_shingle_sets(block["text"], width) for block in blocks]
        )
        sizes = tile["size"].to_numpy()
        is_similar = meets_jaccard_threshold(
            intersection_sizes(sets, a, b), sizes[a] + sizes[b], cutoff
        )
        return summarise_links(tile, a[is_similar], b[is_similar])

    candidates = stage(
        tiles.groupBy("block", *TILE_KEYS).applyInArrow(filter_candidates, tiles.schema)
    )
    candidate_ids = stage_lookup(candidates.select("node").distinct())
    candidate_texts = (
        texts.toDF("node", "text")
        .join(candidate_ids, "node", "left_semi")
        .join(candidates, "node")
    )
    summaries = candidate_texts.groupBy("block", *TILE_KEYS).applyInArrow(
        verify_pairs, LINK_SUMMARY_SCHEMA
    )
    clusters = assign_components(
        members.select("doc_id", "size", "node", "copies"), summaries
    )
    return clusters.selectExpr(
        "doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, unchanged.

    Clusters come from ``cluster_by_jaccard_similarity``. Rows are deduplicated by id, keeping the
    text that sorts first. Rows with a null id are all kept.
    """
    clusters = cluster_by_jaccard_similarity(docs, width, threshold)
    duplicates = stage_lookup(
        clusters.filter("doc_id <> component_id").select("doc_id")
    )
    rows = deduplicate_by_id(docs, "doc_id", ["text"]).select(
        "doc_id", struct("*").alias("row")
    )
    return rows.join(duplicates, "doc_id", "left_anti").select("row.*")


def _count_common_shingles(texts: DataFrame, width: int) -> list[np.ndarray]:
    """Return the sorted frequent shingles and their approximate document frequencies.

    A shingle is counted only in text blocks where it occurs in more than one distinct text.
    """

    def count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            shingles = (
                build_shingle_sets(block["text"].unique(), width).flatten().to_numpy()
            )
            shingles, freqs = np.unique(shingles, return_counts=True)
            yield pa.record_batch(
                {"shingle": shingles[freqs > 1], "uses": freqs[freqs > 1]}
            )

    partial_counts = texts.mapInArrow(count_repeated, "shingle long, uses long")
    totals = stage(partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses")))
    common = (
        approx_top_k(totals, col("uses"), _MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    # Shingle hashes are non-negative. The -1 sentinel ensures lookups never see an empty array.
    return [np.append(-1, column.to_numpy()) for column in common.columns]


def _build_sketches(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each shingle set's ``size``, ``fingerprint``, ``counts`` and prefix ``keys``."""
    common_broadcast = share(texts.sparkSession, _count_common_shingles(texts, width))

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_shingles, common_freqs = common_broadcast.value
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            sets = build_shingle_sets(block["text"], width)
            shingles = sets.flatten().to_numpy()
            indices, is_common = search_sorted_keys(common_shingles, shingles)
            freqs = common_freqs[indices] * is_common
            spans = [slice(*span) for span in pairwise(sets.offsets.to_pylist())]
            columns = {
                "doc_id": block["doc_id"],
                "size": sets.value_lengths().cast(pa.int64()),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles[span]) for span in spans
                ],
                "counts": [vector.tobytes() for vector in build_count_vectors(sets)],
                "keys": [
                    _prefix_filter_keys(shingles[span], freqs[span], threshold)
                    for span in spans
                ],
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, size long, fingerprint binary, counts binary, keys array<long>"
    )
    return texts.mapInArrow(sketch_partition, schema)


def _prefix_filter_keys(
    shingles: np.ndarray, freqs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return blocking keys such that any two similar sets share at least one.

    The prefix is the set's rarest shingles, one more than a matching set can be missing. Each is
    tagged with every size class (a power of four) that the smaller set of the pair could have.
    """
    size = len(shingles)
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    prefix = shingles[np.argsort(freqs, kind="stable")[: size - min_overlap + 1]]
    size_classes = np.arange(min_overlap.bit_length() // 2, size.bit_length() // 2 + 1)
    return (prefix ^ size_classes[:, None]).ravel()


def _blocks(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``block``, with the node's lower block ids in ``earlier``.

    A key's block id is the smallest node with that key. Near-duplicates share many keys, but these
    map to few distinct block ids, so each node belongs to only a few blocks.
    """
    node_keys = nodes.select("node", explode("keys").alias("key"))
    key_blocks = node_keys.groupBy("key").agg(
        F.min("node").alias("block"), count("*").alias("nodes")
    )
    shared_keys = stage(key_blocks.filter("nodes > 1"))
    blocks = array_sort(collect_set("block")).alias("blocks")
    columns = ["node", "copies", "size", "counts"]
    return (
        skew_join_groups(node_keys, shared_keys, ["key"], "nodes")
        .groupBy("node")
        .agg(blocks)
        .join(nodes, "node")
        .select(*columns, "blocks", posexplode("blocks").alias("no", "block"))
        .select("block", *columns, F.slice("blocks", 1, col("no")).alias("earlier"))
    )


def _find_tile_candidates(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return the tile's R-tree candidate pairs, excluding those assigned to another tile."""
    counts = np.frombuffer(b"".join(tile["counts"].to_numpy()), np.uint8).reshape(
        -1, NUM_HASH_BUCKETS
    )
    pairs = find_candidate_pairs(counts, tile["size"].to_numpy(), threshold)
    pairs = pairs[:, tile_owns_pairs(tile, *pairs)]
    return pairs[:, intersection_sizes(tile["earlier"].combine_chunks(), *pairs) == 0]
