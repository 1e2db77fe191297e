"""Approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from scoreloom.audiences.campaigns import reweight_daily_audience
from scoreloom.audiences.sizing import (
    approx_attribute_reach,
    approx_audience_overlap,
    estimate_sketch_overlaps,
    build_user_sketches,
)
from scoreloom.operators.frequent import find_heavy_hitters
from scoreloom.reports.profiles import (
    JOIN_KEYS,
    approx_heavy_keys,
    flag_shared_profiles,
)
from scoreloom.reports.scores import PERCENTS, approx_score_quantiles
from tests.support import (
    run_reference_query,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
    sample_dir,
)


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def group_values_by_key(rows):
    """Group the last column's values, using the preceding columns as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def test_daily_and_weekly_reach_are_within_tolerance(spark, data_dir):
    keys_by_profile = group_values_by_key(
        to_sorted_rows(
            run_reference_query("valid_links", data_dir).select(
                ["profile_id", "foreign_key"]
            )
        )
    )
    reached_keys = defaultdict(set)
    for score in run_reference_query("named_scores", data_dir).to_pylist():
        if score["value"] >= 0.1 and (score["profile_id"],) in keys_by_profile:
            day = date.fromisoformat(score["cohort"])
            reached_keys[day, score["attribute"]].update(
                keys_by_profile[(score["profile_id"],)]
            )

    estimates = to_sorted_rows(approx_attribute_reach(spark, data_dir))
    assert [(date.fromisoformat(row[0]), row[1]) for row in estimates] == sorted(
        reached_keys
    )
    for cohort, attribute, daily_reach, weekly_reach in estimates:
        daily_key_sets = [
            reached_keys[date.fromisoformat(cohort) - timedelta(days_ago), attribute]
            for days_ago in range(7)
        ]
        assert daily_reach == pytest.approx(len(daily_key_sets[0]), rel=0.05, abs=2)
        assert weekly_reach == pytest.approx(
            len(set().union(*daily_key_sets)), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values_by_attribute = group_values_by_key(
        to_sorted_rows(
            run_reference_query("named_scores", data_dir).select(["attribute", "value"])
        )
    )
    estimates = to_sorted_rows(approx_score_quantiles(spark, data_dir))
    assert len(estimates) == len(values_by_attribute) * len(PERCENTS)
    for attribute, percent, count, estimate in estimates:
        values = values_by_attribute[(attribute,)]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percent + 1) / 100 * count + 1
        assert bisect_right(values, estimate) >= (percent - 1) / 100 * count - 1


def check_heavy_keys(heavy_hitters, exact_counts):
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count > 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for key, estimate, total_rows in heavy_hitters:
        assert total_rows == total and exact_counts[key] >= 0.001 * total
        assert estimate == pytest.approx(exact_counts[key], abs=0.001 * total)


def test_finds_heavy_keys_in_each_table(spark, data_dir):
    heavy_hitters = to_sorted_rows(approx_heavy_keys(spark, data_dir))
    for table, key in JOIN_KEYS.items():
        exact_counts = Counter(
            run_sql(f"SELECT {key} FROM {table}", data_dir)[key].drop_null().to_pylist()
        )
        check_heavy_keys(
            [row[1:] for row in heavy_hitters if row[0] == table], exact_counts
        )


def test_finds_heavy_keys_when_cardinality_far_exceeds_counters(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 331 = 1 THEN 'just' ELSE string(id) END AS key"
    df = spark.range(300_000).selectExpr(key_expr)
    heavy_hitters = to_sorted_rows(find_heavy_hitters(df, "key", 0.002))
    assert len(heavy_hitters) == 2
    assert not any(
        operator in get_physical_plan(find_heavy_hitters(df, "key", 0.002))
        for operator in ("Python", "Arrow")
    )
    check_heavy_keys(heavy_hitters, Counter(df.toArrow()["key"].to_pylist()))


def check_overlap(estimate, group_users, interest_users):
    tolerance = max(3, 0.04 * len(group_users | interest_users))
    assert estimate == pytest.approx(
        (len(group_users | interest_users), len(group_users & interest_users)),
        abs=tolerance,
    )
    assert 0 <= estimate[1] <= estimate[0]


def test_estimates_overlap_for_every_group_interest_pair(spark, data_dir):
    members = run_sql(
        "SELECT category, subcategory, user_id FROM user_demographics", data_dir
    )
    groups = group_values_by_key(to_sorted_rows(members.drop_null()))
    interests = group_values_by_key(
        to_sorted_rows(run_reference_query("user_interests", data_dir).select([1, 0]))
    )
    estimates = to_sorted_rows(approx_audience_overlap(spark, data_dir))
    assert [row[:3] for row in estimates] == [g + i for g in groups for i in interests]
    for row in estimates:
        check_overlap(row[3:], set(groups[row[:2]]), set(interests[row[2:3]]))


def test_estimates_overlap_when_audiences_far_exceed_sketch_size(spark):
    group_df = spark.range(400_000).selectExpr(
        "id AS user_id", "'a' AS category", "'b' AS subcategory"
    )
    interest_df = spark.range(300_000, 500_000).selectExpr(
        "id AS user_id", "'c' AS interest"
    )
    (row,) = to_sorted_rows(
        estimate_sketch_overlaps(
            build_user_sketches(group_df), build_user_sketches(interest_df)
        )
    )
    check_overlap(row[3:], set(range(400_000)), set(range(300_000, 500_000)))


def test_weights_match_per_user_raking(spark, data_dir):
    population = [
        user
        for user in to_sorted_rows(run_reference_query("user_strata", data_dir))
        if None not in user
    ]
    changed_keys = set(
        run_reference_query("changed_keys", data_dir)["foreign_key"].to_pylist()
    )
    weights = {user: 1.0 for user in population if user[0] in changed_keys}
    for dimension in (1, 2) * 50:
        targets = Counter(user[dimension] for user in population)
        weight_sums = Counter()
        for user, weight in weights.items():
            weight_sums[user[dimension]] += weight
        for user in weights:
            weights[user] *= targets[user[dimension]] / weight_sums[user[dimension]]
    expected = [(*user, pytest.approx(weight)) for user, weight in weights.items()]
    assert to_sorted_rows(reweight_daily_audience(spark, data_dir)) == expected != []


def test_flags_shop_demo_profile_as_shared_with_low_flag_rate(spark):
    data_dir = sample_dir("sf0.01")
    ((demo_profile_id,),) = to_sorted_rows(
        run_sql("SELECT mode(profile_id) FROM profile_scores", data_dir)
    )
    flags = dict(
        flag_shared_profiles(spark, data_dir)
        .select("profile_id", "is_shared")
        .collect()
    )
    assert flags[demo_profile_id]
    assert sum(flags.values()) < 0.01 * len(flags)
