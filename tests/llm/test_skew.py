"""Tests for correct results and balanced partitions when one key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from scoreloom.llm import frames
from scoreloom.llm.embedding_dedup import cluster_by_cosine_similarity
from scoreloom.llm.jaccard import cluster_by_jaccard_similarity
from scoreloom.llm.skew import find_skewed_groups, skew_join_groups, prefilter_by_bitmap
from scoreloom.llm.url_filter import join_candidate_rules
from scoreloom.runtime import create_local_df
from tests.llm.support import collect_multiset, documents, make_random_text

ROWS, INPUT_TASKS = 18_000, 6


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def small_groups_are_hot(monkeypatch):
    monkeypatch.setattr("scoreloom.llm.skew._HARMLESS_ROWS", 1)


def collect_with_max_partition_size(df, *columns) -> tuple[Counter, int]:
    rows = df.select(spark_partition_id(), *columns).collect()
    return Counter(row[1:] for row in rows), max(
        Counter(row[0] for row in rows).values()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_does_not_shuffle_hot_key(cluster, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END AS key"
    df = cluster.range(0, ROWS, 1, INPUT_TASKS).selectExpr("id", key_expr)
    groups = frames.stage(df.filter("key % 2 = 0").groupBy("key").count())
    columns = ["id", "key", "count"]
    expected, baseline_max_size = collect_with_max_partition_size(
        df.join(groups, "key", how), *columns
    )
    actual, max_size = collect_with_max_partition_size(
        skew_join_groups(df, groups, ["key"], "count", how), *columns
    )
    assert actual == expected
    assert max_size <= ROWS / 3 / INPUT_TASKS and baseline_max_size >= ROWS / 3


def test_no_skew_detected_for_small_groups_or_empty_input(spark):
    groups = create_local_df(spark, [(1, 3), (2, None)], "key long, size long")
    assert find_skewed_groups(groups, "size") is None
    assert find_skewed_groups(groups.limit(0), "size") is None


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_rows = prefilter_by_bitmap(
        spark.range(ROWS), spark.range(0, ROWS, 9), xxhash64("id")
    ).collect()
    assert {row.id for row in filtered_rows} >= set(range(0, ROWS, 9))
    assert len(filtered_rows) < ROWS / 8


def test_hot_token_is_not_shuffled_when_rules_exceed_broadcast_threshold(
    cluster, monkeypatch
):
    monkeypatch.setattr(frames, "_BROADCAST_BYTES", 10_000)
    token_expr = "IF(id % 3 = 0, 'com', concat('site', id))"
    tokens = cluster.range(0, ROWS, 1, INPUT_TASKS).selectExpr(
        "id", f"{token_expr} AS token"
    )
    hosts = cluster.range(0, ROWS, 2).selectExpr(f"{token_expr} AS host")
    rules = hosts.withColumns({"verdict": lit("block"), "path": lit("/")})
    actual, max_size = collect_with_max_partition_size(
        join_candidate_rules(tokens, rules), "id", "rule"
    )
    expected = [(i, "com/") for i in range(0, ROWS, 3)]
    expected += [(i, f"site{i}/") for i in range(0, ROWS, 2) if i % 3]
    assert actual == Counter(expected)
    assert max_size <= ROWS / 3 / INPUT_TASKS


def test_jaccard_clustering_preserves_all_links_under_skew(spark, small_groups_are_hot):
    duplicates = [(i, make_random_text(1, 60)) for i in range(20)]
    near_duplicates = [
        (i, f"{make_random_text(2, 25)} end{min(i, 35)}") for i in range(20, 40)
    ]
    singletons = [(i, make_random_text(i, 60)) for i in range(40, 60)]
    clusters_df = cluster_by_jaccard_similarity(
        documents(spark, duplicates + near_duplicates + singletons), part_rows=4
    )
    assert collect_multiset(
        clusters_df, "doc_id", "component_id", "n_links"
    ) == Counter((i, i // 20 * 20, 19) if i < 40 else (i, i, 0) for i in range(60))


def test_cosine_clustering_preserves_all_links_under_skew(spark, small_groups_are_hot):
    duplicates = [(i, 1, [1.0, 0.0, 0.0, 0.0]) for i in range(20)]
    near_duplicates = [
        (i, 1, [0.0, 1.0, min(i, 35) / 1000, 0.0]) for i in range(20, 40)
    ]
    singletons = [(i, i, [1.0, 0.0, 0.0, 0.0]) for i in range(40, 60)]
    schema = "vec_id long, label int, embedding array<double>"
    clusters_df = cluster_by_cosine_similarity(
        documents(spark, duplicates + near_duplicates + singletons, schema), part_rows=4
    )
    assert collect_multiset(
        clusters_df, "vec_id", "component_id", "n_links"
    ) == Counter((i, i // 20 * 20, 19) if i < 40 else (i, i, 0) for i in range(60))
