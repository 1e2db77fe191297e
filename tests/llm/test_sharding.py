"""Tests for shuffling rows into shards with a Feistel permutation."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from scoreloom.llm.queries import shuffled_shards
from scoreloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import collect_multiset, documents, make_edge_case_texts


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_shuffle_is_an_invertible_permutation(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.position(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.row_number(positions).tolist() == list(range(size))


def test_shuffle_is_uncorrelated_seed_dependent_and_needs_no_lookup_table():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).position(indices) for seed in (0, 1)
    )
    assert (
        np.abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(10**15)
    assert large_permutation.row_number(
        large_permutation.position(10**15 - 1)
    ).tolist() == [10**15 - 1]
    with pytest.raises(ValueError):
        large_permutation.position(-1)


def test_edge_case_rows_get_deterministic_slots_regardless_of_partitioning(spark):
    docs = documents(spark, make_edge_case_texts())
    sharded_df = assign_shards(docs, shards=3, seed=5)
    rows = collect_multiset(sharded_df)
    assert rows == collect_multiset(
        assign_shards(docs.repartition(5, "text"), shards=3, seed=5)
    )
    assert Counter(row[:-3] for row in rows) == collect_multiset(docs)
    positions = FeistelPermutation(len(rows), 5).position(range(len(rows))).tolist()
    assert {row[-3:] for row in rows} == {
        (i, pos % 3, pos // 3) for i, pos in enumerate(positions)
    }


def test_shard_files_contain_all_documents_in_slot_order(spark, small_dir, tmp_path):
    report = shuffled_shards(spark, small_dir, str(tmp_path / "out")).collect()
    source = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert {(row.doc_id, row.size) for row in report} == {
        (doc["doc_id"], len(doc["text"].encode()) + 8) for doc in source
    }
    sizes = Counter(row.shard for row in report)
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    for shard, size in sizes.items():
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), shards=4)
    assert write_shards(sharded_df, str(tmp_path / "out")).count() == 0
