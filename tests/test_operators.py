"""Tests comparing operators that partition large groups against naive implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from scoreloom.audiences.campaigns import greedy_max_coverage
from scoreloom.audiences.users import get_user_interests
from scoreloom.functions.times import HOUR_MS
from scoreloom.operators.baskets import count_co_occurrences, count_self_co_occurrences
from scoreloom.operators.merge import repeat_rows
from scoreloom.operators.moments import compute_correlations
from scoreloom.operators.ordered import (
    hour_bucket,
    build_validity_periods,
    number_rows,
    compute_running_aggregates,
    with_previous_value,
)
from scoreloom.runtime import create_local_df, session_setting
from scoreloom.sources.tables import ParquetTables
from tests.support import assert_results_equal, run_reference_query, to_sorted_rows

EVENT_SCHEMA = "key string, time bigint, value bigint"


@pytest.fixture(scope="module")
def histories():
    """Return sorted (time, value) events per key, ranging from one event to dozens per hour."""
    rng = random.Random(1)
    return {
        f"key-{size}": [
            (time, rng.choice([1, 1, 1, 1, 2, None, None]))
            for time in sorted(rng.sample(range(-10 * HOUR_MS, 10 * HOUR_MS), size))
        ]
        for size in (1, 2, 15, 40, 80, 900)
    }


@pytest.fixture(scope="module")
def events(spark, histories):
    return create_local_df(
        spark,
        [(key, *event) for key in histories for event in histories[key]],
        EVENT_SCHEMA,
    )


def make_random_sets(seed, owners, items):
    rng = random.Random(seed)
    return {
        owner: set(rng.sample(items, rng.choice([1, 2, 5, len(items)])))
        for owner in owners
    }


def make_owner_items_df(spark, item_sets, schema):
    return create_local_df(
        spark,
        [(owner, item) for owner in item_sets for item in item_sets[owner]] * 2,
        schema,
    )


def test_previous_value_carries_across_buckets(events, histories):
    result_df = with_previous_value(events, ["key"], "time", "value")
    assert to_sorted_rows(result_df) == [
        (key, *event, previous[1])
        for key, history in sorted(histories.items())
        for previous, event in zip([(None, None), *history], history)
    ]


def test_validity_periods_merge_across_buckets(events, histories):
    expected = []
    for key, history in sorted(histories.items()):
        runs = [list(run) for _, run in groupby(history, lambda event: event[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][0], end, run[0][1], len(run))
            for run, end in zip(runs, end_times)
        ]
    assert (
        to_sorted_rows(build_validity_periods(events, ["key"], "time", "value"))
        == expected
    )


def test_running_aggregates_carry_across_buckets(events, histories):
    expected = []
    for key, history in sorted(histories.items()):
        times, values = zip(*((time, value or 0) for time, value in history))
        expected += zip(
            [key] * len(times), times, accumulate(values), accumulate(values, max)
        )
    filled_df = events.fillna(0).withColumn("peak", col("value"))
    result_df = compute_running_aggregates(
        filled_df, ["key"], "time", hour_bucket("time"), ["value"], ["peak"]
    )
    assert to_sorted_rows(result_df) == expected


def test_rows_are_numbered_in_order_across_files(spark, events):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df, count = number_rows(events, ["key", "time"])
    assert len(numbered_df.inputFiles()) > 1
    assert [row[-1] for row in to_sorted_rows(numbered_df)] == list(range(1, count + 1))


def test_repeat_rows_produces_exact_counts(spark):
    repeat_counts = {"none": 0, "one": 1, "block": 10_000, "many": 25_001}
    repeated_df = repeat_rows(
        create_local_df(spark, list(repeat_counts.items()), "name string, n bigint"),
        "n",
    )
    assert Counter(row.name for row in repeated_df.collect()) == Counter(repeat_counts)


def test_co_occurrences_across_multiple_tiles(spark):
    left = make_random_sets(1, range(60), "abcdefghij")
    right = make_random_sets(2, range(20, 90), range(7))
    common_owners = left.keys() & right.keys()
    pair_counts = Counter(
        pair for owner in common_owners for pair in product(left[owner], right[owner])
    )
    item_counts = Counter(
        item for owner in common_owners for item in left[owner] | right[owner]
    )
    counts_df = count_co_occurrences(
        make_owner_items_df(spark, left, "owner int, a string"),
        make_owner_items_df(spark, right, "owner int, b int"),
        "owner",
        tile_items=3,
    )
    columns = ["a", "b", "together", "left_owners", "right_owners", "owners"]
    assert to_sorted_rows(counts_df.select(columns)) == [
        (a, b, count, item_counts[a], item_counts[b], len(common_owners))
        for (a, b), count in sorted(pair_counts.items())
    ]


def test_self_co_occurrences_across_multiple_tiles(spark):
    item_sets = make_random_sets(3, range(60), "abcdefghij")
    pair_counts = Counter(
        pair for items in item_sets.values() for pair in permutations(items, 2)
    )
    counts_df = count_self_co_occurrences(
        make_owner_items_df(spark, item_sets, "owner int, a string"),
        "owner",
        tile_items=4,
    )
    assert {
        (row.a, row.other_a): row.together for row in counts_df.collect()
    } == pair_counts


def test_greedy_max_coverage_matches_reference_across_multiple_tiles(spark, odd_dir):
    interests_df = get_user_interests(ParquetTables(spark, odd_dir)["user_categories"])
    assert_results_equal(
        greedy_max_coverage(interests_df, 10, tile_items=3),
        run_reference_query("greedy_reach_plan", odd_dir),
    )


def test_correlations_are_numerically_stable_with_large_mean_and_small_variance(spark):
    rng = random.Random(4)
    left, right = (
        {
            (owner, item): 1e6 + rng.random()
            for owner, items in item_sets.items()
            for item in sorted(items)
        }
        for item_sets in (
            make_random_sets(5, range(200), "abcde"),
            make_random_sets(6, range(200), "vwxyz"),
        )
    )
    left |= {(owner, "constant"): 0.1 for owner in range(200)}
    samples = defaultdict(list)
    for ((left_owner, a), x), ((right_owner, b), y) in product(
        left.items(), right.items()
    ):
        if left_owner == right_owner:
            samples[a, b].append((x, y))

    input_dfs = (
        create_local_df(spark, [(*key, value) for key, value in side.items()], schema)
        for side, schema in (
            (left, "owner int, a string, value double"),
            (right, "owner int, b string, value double"),
        )
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"):
        result = compute_correlations(*input_dfs, "owner", tile_items=3).collect()
    assert {(row.a, row.b): row.owners for row in result} == {
        k: len(v) for k, v in samples.items()
    }
    for row in result:
        if row.a == "constant":
            assert row.correlation is None
        else:
            expected = np.corrcoef(samples[row.a, row.b], rowvar=False)[0, 1]
            assert row.correlation == pytest.approx(expected, abs=1e-8)
