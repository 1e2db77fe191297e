"""Tests for product-quantised similarity search against a brute-force baseline."""

import math
from collections import Counter

import numpy as np
import pytest

from scoreloom.llm.embedding_dedup import cluster_by_cosine_similarity
from scoreloom.llm.quantiser import Quantiser
from scoreloom.llm.queries import similar_embeddings
from tests.llm.support import (
    collect_multiset,
    run_reference_query,
    documents,
    brute_force_components,
)
from tests.support import assert_results_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def crowd():
    """Return rows with near-threshold similarities, a third in one cluster, and expected components."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 48))[np.maximum(np.arange(900) // 4 - 75, 0)]
    vectors = centroids + 0.27 * rng.normal(size=centroids.shape)
    vectors[::50] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(900) % 7 == 0
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    rows = list(zip(range(900), vectors.tolist(), labels.astype(int).tolist()))
    return rows, brute_force_components(range(900), lambda a, b: adjacency[a, b])


def test_similar_embeddings_matches_reference_query(spark, small_dir):
    assert_results_equal(
        similar_embeddings(spark, small_dir),
        run_reference_query("exact_embedding_groups", small_dir),
    )


def test_unlimited_probes_are_exact_with_small_partitions_and_sample(spark, crowd):
    rows, expected = crowd
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    clusters_df = cluster_by_cosine_similarity(
        vectors_df, probe_sigmas=math.inf, sample_rows=300, part_rows=150
    )
    assert {
        row.vec_id: (row.component_id, row.n_links) for row in clusters_df.collect()
    } == expected


def test_default_probes_have_high_recall_and_no_false_positives(spark, crowd):
    rows, expected = crowd
    actual = cluster_by_cosine_similarity(
        documents(spark, rows, VECTOR_SCHEMA)
    ).collect()
    assert all(row.n_links <= expected[row.vec_id][1] for row in actual)
    for subset in (actual, [row for row in actual if expected[row.vec_id][1] < 4]):
        expected_links = sum(expected[row.vec_id][1] for row in subset)
        assert sum(row.n_links for row in subset) >= 0.99 * expected_links > 0


def test_lookup_table_distances_are_within_quantisation_error():
    vectors = np.random.default_rng(1).normal(size=(3000, 30)) / math.sqrt(30)
    quantiser = Quantiser.fit(vectors[:2000], lists=8)
    list_ids, codes, errors = quantiser.encode(vectors)
    list_mask = list_ids == 3
    exact_distances = np.linalg.norm(vectors[list_mask, None] - vectors[:50], axis=2)
    approx_distances = quantiser.distances(vectors[:50], 3, codes[list_mask])
    assert (
        np.abs(approx_distances - exact_distances) <= errors[list_mask, None] + 1e-7
    ).all()
    assert errors.mean() < 0.35


def test_handles_edge_case_vectors_ids_and_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singleton_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 20)
    ]
    singleton_rows += [
        (10, [1.0, 0.0], None),
        (11, [1.0, 0.0], None),
        (12, [1.0, 0.0], 2),
    ]
    cluster_rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 1),
        (3, [1e300, 1e299], 1),
        (4, [1e-300, 0.0], 1),
    ]
    higher_dim_rows = [(5, [1.0, 0, 0, 0, 0, 9.0], 1), (6, [1.0, 0, 0, 0, 0, 8.0], 1)]
    rows = [
        *singleton_rows,
        *cluster_rows,
        *higher_dim_rows,
        cluster_rows[0],
        (1, [1.0, 5.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows] + [
        (None, 0, None, True)
    ]
    expected += [(vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in cluster_rows] + [
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert collect_multiset(
        cluster_by_cosine_similarity(documents(spark, rows, VECTOR_SCHEMA))
    ) == Counter(expected)


def test_empty_input_produces_no_clusters(spark):
    assert (
        cluster_by_cosine_similarity(documents(spark, [], VECTOR_SCHEMA)).count() == 0
    )
