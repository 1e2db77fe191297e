"""Tests that the count-vector Jaccard similarity join exactly matches a brute-force baseline."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from scoreloom.llm.count_tree import NUM_HASH_BUCKETS, find_candidate_pairs
from scoreloom.llm.jaccard import drop_near_duplicates, cluster_by_jaccard_similarity
from scoreloom.llm.queries import similar_documents
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    run_reference_query,
    documents,
    brute_force_components,
    make_random_text,
)
from tests.support import assert_results_equal


def brute_force_clusters(
    texts: dict[int, str], width: int, threshold: Fraction
) -> Counter:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}

    def is_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap > 0 and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    return Counter(
        (doc_id, len(shingles[doc_id]), *cluster_info)
        for doc_id, cluster_info in brute_force_components(shingles, is_similar).items()
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = make_random_text(
            rng.random(), rng.randrange(3)
        ).split()
    return " ".join(words)


def test_similar_documents_matches_reference_query(spark, small_dir):
    assert_results_equal(
        similar_documents(spark, small_dir),
        run_reference_query("similar_documents", small_dir),
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_near_duplicates_chains_and_edge_cases_match_brute_force(
    spark, width, threshold
):
    rng = random.Random(width)
    base_text = make_random_text(1, 130)
    long_text = make_random_text(2, 70_000)
    near_duplicates = [
        apply_random_edits(base_text, rng, rng.randrange(5)) for _ in range(120)
    ]
    sliding_windows = [
        " ".join(make_random_text(3, 300).split()[start : start + 60])
        for start in range(0, 90, 2)
    ]
    prefixes = [make_random_text(4, num_words) for num_words in range(1, 45)]
    boilerplate = [
        f"{make_random_text(5, 60)} {make_random_text(seed, seed % 9)}"
        for seed in range(10, 60)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a b a b a b a",
        "b a b a b a",
        "é",
        "É",
        "a\xa0b",
    ]
    texts = [
        *near_duplicates,
        *sliding_windows,
        *prefixes,
        *boilerplate,
        *edge_cases,
        long_text,
        apply_random_edits(long_text, rng, 50),
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = cluster_by_jaccard_similarity(
        documents(spark, texts_by_id.items()), width, float(threshold), part_rows=40
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(
        texts_by_id, width, Fraction(threshold)
    )


def test_count_tree_returns_exactly_the_pairs_satisfying_the_jaccard_bound():
    rng = np.random.default_rng(0)
    centroids = rng.poisson(rng.uniform(0.05, 3, (30, 1)), (30, NUM_HASH_BUCKETS))
    counts = np.repeat(centroids, 10, axis=0) + (
        rng.random((300, NUM_HASH_BUCKETS)) < 0.05
    )
    sizes = counts.sum(axis=1)
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if 19 * np.minimum(counts[a], counts[b]).sum() >= 9 * (sizes[a] + sizes[b])
    ]
    candidate_pairs = find_candidate_pairs(
        counts.astype(np.uint8), sizes, Fraction(9, 10)
    )
    assert (
        sorted(tuple(sorted(pair)) for pair in candidate_pairs.T.tolist())
        == expected_pairs
    )
    assert 0 < len(expected_pairs) <= 30 * 45


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = make_random_text(7, 100)
    expected_rows = [(1, text), (3, "a"), (4, None), (5, ""), (6, ""), (None, text)]
    docs_df = documents(
        spark, [*expected_rows, (1, text), (2, text + " more"), (3, "b")]
    )
    assert collect_multiset(drop_near_duplicates(docs_df)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_jaccard_similarity(documents(spark, [])).count() == 0
