"""Check identity clusters, inherited labels and similar users against brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from scoreloom.audiences.households import (
    identity_clusters,
    inherit_age_labels,
    similar_users,
)
from scoreloom.operators.graph import connected_components, nearest_sources
from scoreloom.operators.similarity import find_similar_owners
from scoreloom.runtime import create_local_df
from tests.odd_tables import FOREIGN_KEYS, write_tables
from tests.support import run_reference_query, to_sorted_rows, sample_dir


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def shortest_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Build a graph with a long chain, a star and random edges, where key and profile IDs overlap."""
    rng = random.Random(2)
    ids = [f"shared-spelling-{i:03d}" for i in range(400)] + FOREIGN_KEYS[6:8]
    links = [(ids[i], ids[i + offset]) for i in range(150) for offset in (0, 1)]
    links += [(ids[200], profile) for profile in ids[201:260]]
    links += [(rng.choice(ids[240:]), rng.choice(ids[240:])) for _ in range(130)]
    links += [(key, "between odd letters") for key in (*FOREIGN_KEYS[6:8], ids[170])]
    ages = {
        key: key[-2:] for key in (ids[0], ids[100], *ids[300::7], *FOREIGN_KEYS[6:8])
    }
    invalid_links = [
        (ids[0], ids[399], "20171108"),
        (None, ids[0], "20200101"),
        ("short", "p", "20200101"),
    ]
    tables = {
        "foreign_keys": [(*link, "20200101") for link in links + links[:9]]
        + invalid_links,
        "user_demographics": [(key, "age", age) for key, age in ages.items()]
        + [(ids[50], "age", None), (ids[51], "gender", "man")],
    }
    neighbours = build_adjacency(
        (("key", key), ("profile", profile)) for key, profile in links
    )
    return write_tables(tmp_path_factory.mktemp("network"), tables), neighbours, ages


def test_identity_clusters_follow_transitive_links(spark, network):
    data_dir, neighbours, _ = network
    expected = []
    for node_type, node_id in neighbours:
        if node_type == "profile":
            cluster = shortest_distances((node_type, node_id), neighbours)
            profiles = [
                member_id
                for member_type, member_id in cluster
                if member_type == "profile"
            ]
            expected.append(
                (node_id, min(profiles), len(profiles), len(cluster) - len(profiles))
            )
    assert to_sorted_rows(identity_clusters(spark, data_dir)) == sorted(expected)


def test_inherits_age_from_nearest_labelled_key_breaking_ties_by_lowest_key(
    spark, network
):
    data_dir, neighbours, ages = network
    expected = []
    for node_type, node_id in sorted(neighbours):
        if node_type == "key" and node_id not in ages:
            distances = shortest_distances((node_type, node_id), neighbours)
            sources = [
                (distances["key", key] // 2, key)
                for key in ages
                if ("key", key) in distances
            ]
            hops, source = min(sources, default=(None, None))
            expected.append((node_id, source, hops, ages.get(source)))
    assert to_sorted_rows(inherit_age_labels(spark, data_dir)) == expected


def test_connected_components_across_multiple_blocks(spark):
    rng = random.Random(3)
    edges = [(f"{rng.randrange(300)}", f"{rng.randrange(300)}") for _ in range(220)]
    neighbours = build_adjacency(edges)
    nodes_by_component = defaultdict(set)
    for row in connected_components(
        create_local_df(spark, edges, "a string, b string"), 25
    ).collect():
        nodes_by_component[row.component].add(row.node)
    expected = {frozenset(shortest_distances(node, neighbours)) for node in neighbours}
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_nearest_sources_across_multiple_blocks(spark):
    rng = random.Random(4)
    edges = [("hub", f"spoke-{i}") for i in range(40)] + [("apart", "alone")]
    edges += [(f"spoke-{i}", f"tip-{i}") for i in range(12)]
    edges += [
        (f"tip-{rng.randrange(60)}", f"tip-{rng.randrange(60)}") for _ in range(70)
    ]
    seeds = [
        ("tip-7", 0, "b"),
        ("spoke-9", 1, "a"),
        ("tip-9", 5, "c"),
        ("tip-40", 3, "a"),
    ]
    neighbours = build_adjacency(edges)
    candidate_paths = defaultdict(list)
    for start, initial_distance, source in seeds:
        for node, distance in shortest_distances(start, neighbours).items():
            candidate_paths[node].append((initial_distance + distance, source))
    nearest_df = nearest_sources(
        create_local_df(spark, edges, "a string, b string"),
        create_local_df(spark, seeds, "node string, distance int, source string"),
        block_edges=30,
    )
    assert to_sorted_rows(nearest_df) == sorted(
        (node, *min(paths)) for node, paths in candidate_paths.items()
    )


def check_matches(matches, item_sets):
    """Assert that there are no false positives and every owner with a match appears exactly once."""
    item_sets = {owner: items for owner, items in item_sets.items() if len(items) >= 5}
    for owner, other, intersection_size, jaccard in matches:
        assert owner != other and intersection_size == len(
            item_sets[owner] & item_sets[other]
        )
        assert (
            jaccard
            == intersection_size / len(item_sets[owner] | item_sets[other])
            >= 0.7
        )

    vocabulary = list(set().union(*item_sets.values()))
    item_matrix = np.array(
        [[item in items for item in vocabulary] for items in item_sets.values()],
        np.float32,
    )
    sizes = item_matrix.sum(axis=1)
    expected_owners = set()
    exact_match_owners = set()
    for i, owner in enumerate(item_sets):
        intersection_size = item_matrix @ item_matrix[i]
        union_size = sizes + sizes[i] - intersection_size
        if np.sum(10 * intersection_size >= 7 * union_size) > 1:
            expected_owners.add(owner)
        if np.sum(intersection_size == union_size) > 1:
            exact_match_owners.add(owner)
    actual_owners = {match[0] for match in matches}
    assert exact_match_owners < actual_owners == expected_owners and len(
        matches
    ) == len(actual_owners)


def test_similar_users_has_no_false_positives_or_negatives(spark):
    interests_by_user = defaultdict(set)
    for user, interest in to_sorted_rows(
        run_reference_query("user_interests", sample_dir("sf0.1"))
    ):
        interests_by_user[user].add(interest)
    check_matches(
        to_sorted_rows(similar_users(spark, sample_dir("sf0.1"))), interests_by_user
    )


def test_similarity_handles_many_duplicates_near_misses_and_threshold_matches(spark):
    rng = random.Random(5)
    item_sets = {f"copy-{i}": set(range(6)) for i in range(300)}
    item_sets |= {f"near-{i}": {*range(10, 20), 100 + i} for i in range(300)}
    item_sets |= {
        f"miss-{i}": {*range(500, 508), 1_000 + i, 2_000 + i} for i in range(300)
    }
    item_sets |= {
        f"hidden-{i}": item_sets[f"miss-{i}"] | {3_000 + i, 4_000 + i}
        for i in range(60)
    }
    item_sets |= {f"small-{i}": {1, 2, 3, 4} for i in range(2)}
    for i in range(100):
        items = rng.sample(range(20, 100), 10)
        item_sets |= {f"whole-{i}": set(items), f"part-{i}": set(items[:7])}
    rows = [(owner, item) for owner, items in item_sets.items() for item in items]
    owner_items_df = create_local_df(spark, rows + rows[:50], "owner string, topic int")
    check_matches(
        to_sorted_rows(
            find_similar_owners(
                owner_items_df, "owner", 5, Fraction(7, 10), block_sets=100
            )
        ),
        item_sets,
    )
