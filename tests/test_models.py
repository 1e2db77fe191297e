"""Tests that validate models on held-out data or against exact reference computations."""

import numpy as np
import pandas as pd
import pytest

from scoreloom.models.classifiers import (
    TraitClassifier,
    fit_predict_probabilities,
    lookalike_audience,
    predict_missing_gender,
)
from scoreloom.models.scores import assign_segments, score_components, segment_profiles
from scoreloom.models.votes import predict_brand_votes, recommend_brands
from scoreloom.reports.scores import current_scores
from scoreloom.sources.stored import StoredTable
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import run_reference_query, to_sorted_rows, run_sql, sample_dir

VOTE_KEYS = ["profile_id", "brand_id"]


@pytest.fixture(scope="module")
def large_dir():
    return sample_dir("sf0.1")


def train_test_split_votes(data_dir):
    votes = run_reference_query("standing_votes", data_dir).to_pandas()
    return votes[votes.update_id % 5 != 0], votes[votes.update_id % 5 == 0]


def build_score_matrix(data_dir, is_feature):
    scores = run_reference_query("current_scores", data_dir).to_pandas()
    features = scores[is_feature(scores.attribute)]
    return features.pivot(
        index="profile_id", columns="attribute", values="value"
    ).fillna(0)


def squared_distances(points, centroids):
    return (
        (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)
    )


def k_means_cost(points, seed):
    centroids, assignments = (
        np.random.default_rng(seed).choice(points, 8, replace=False),
        None,
    )
    while not np.array_equal(
        assignments, assignments := squared_distances(points, centroids).argmin(1)
    ):
        centroids = np.array(
            [
                points[assignments == cluster].mean(0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(1).sum()


def test_vote_predictions_outperform_brand_mean_baseline(spark, large_dir):
    training, held_out = train_test_split_votes(large_dir)
    result = predict_brand_votes(spark, large_dir).toPandas()
    assert (
        len(result.merge(held_out, on=VOTE_KEYS).query("actual == vote"))
        == len(held_out)
        == len(result)
    )
    baseline = result.brand_id.map(training.groupby("brand_id").vote.mean())
    errors = [
        np.linalg.norm(result.actual - predicted)
        for predicted in (result.predicted, baseline)
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_held_out_votes_do_not_leak_into_training(spark, tmp_path):
    tables, predictions = make_edge_case_tables(), []
    for shift in (0, 7):
        votes = [
            (
                (*row[:3], row[3] + shift)
                if row[2] % 5 == 0 and row[3] is not None
                else row
            )
            for row in [*tables["brand_votes"], ("newcomer", 9, 5, 1.0)]
        ]
        data_dir = write_tables(tmp_path / str(shift), tables | {"brand_votes": votes})
        predictions.append(
            predict_brand_votes(spark, data_dir).toPandas().sort_values(VOTE_KEYS)
        )
    assert "newcomer" in set(predictions[0].profile_id)
    assert np.allclose(predictions[0].predicted, predictions[1].predicted)


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    training, held_out = train_test_split_votes(large_dir)
    ranking = (
        training.groupby("brand_id").vote.mean().sort_values(ascending=False).index
    )
    popular = [
        (profile, brand)
        for profile, voted_brands in training.groupby("profile_id")
        .brand_id.agg(set)
        .items()
        for brand in [brand for brand in ranking if brand not in voted_brands][:10]
    ]
    recommendations = recommend_brands(spark, large_dir).toPandas(), pd.DataFrame(
        popular, columns=VOTE_KEYS
    )
    hits, popular_hits = (
        brands.merge(held_out, on=VOTE_KEYS).vote for brands in recommendations
    )
    assert len(recommendations[0]) == len(recommendations[1]) and len(hits) >= 100
    assert (hits > 0).mean() >= (popular_hits > 0).mean() + 0.1


def test_recommendations_exclude_voted_brands_and_rank_by_score(spark, odd_dir):
    training, _ = train_test_split_votes(odd_dir)
    result = recommend_brands(spark, odd_dir).toPandas().sort_values("place")
    for profile, voted_brands in training.groupby("profile_id").brand_id:
        recommended = result[result.profile_id == profile]
        assert sorted(recommended.brand_id) == sorted(
            set(training.brand_id) - set(voted_brands)
        )
        assert list(recommended.place) == list(range(1, len(recommended) + 1))
        assert recommended.score.is_monotonic_decreasing


def test_gender_predictions_outperform_majority_class_baseline(
    spark, large_dir, folder
):
    users = predict_missing_gender(spark, large_dir, out_dir=folder.path).toPandas()
    test_set = users[users.held_out & users.actual.notna()]
    assert users.user_id.is_unique and users.probability.between(0, 1).all()
    baseline_accuracy = test_set.actual.value_counts(normalize=True).max()
    assert (test_set.predicted == test_set.actual).mean() >= baseline_accuracy + 0.15
    assert len(TraitClassifier.load(folder / "model-1").labels) == 3


def test_classifier_tolerates_rare_labels_and_scores_identically_after_reload(
    spark, folder
):
    users_df = spark.range(1_200).selectExpr(
        "id",
        "array(id % 2, 10 + id % 7) AS traits",
        "IF(id < 101, concat('stray ', id), IF(id % 2 = 0, 'even', 'odd')) AS kind",
        "false AS held_out",
    )
    scored_df, labels = fit_predict_probabilities(users_df, "kind", folder)
    assert to_sorted_rows(
        TraitClassifier.load(folder / "model-1").with_chances(users_df)
    ) == to_sorted_rows(scored_df)
    for user in scored_df.collect():
        assert labels[np.argmax(user.chances)] == ["even", "odd"][user.id % 2]


@pytest.mark.parametrize("label", [None, "only"])
def test_gender_with_fewer_than_two_labels(spark, tmp_path, label):
    tables = make_edge_case_tables()
    tables["user_demographics"] = [
        (*row[:2], label) for row in tables["user_demographics"]
    ]
    users = predict_missing_gender(spark, write_tables(tmp_path, tables)).collect()
    assert {(user.predicted, user.probability) for user in users} == {
        (label, label and 1.0)
    }


def test_lookalike_scores_rank_members_above_non_members(spark, large_dir):
    users = lookalike_audience(spark, large_dir).toPandas()
    test_set = users[users.held_out & users.is_member.notna()]
    members, non_members = (
        test_set.score[test_set.is_member == flag].to_numpy() for flag in (True, False)
    )
    assert 0.65 <= (members[:, None] > non_members).mean() < 0.99


def test_lookalike_scores_include_users_from_both_tables(spark, odd_dir):
    tables = make_edge_case_tables()
    expected = {user: None for user, _, _ in tables["user_demographics"]}
    for user, category, _ in tables["user_categories"]:
        expected[user] = expected.get(user) or category == "nights out"
    users = lookalike_audience(spark, odd_dir, target="nights out").collect()
    assert {user.user_id: user.is_member for user in users} == expected
    assert all(0 <= user.score <= 1 for user in users)


def test_segmentation_is_exact_with_fewer_distinct_profiles_than_segments(
    spark, tmp_path
):
    topics = [
        ("a", "x", 1.0),
        ("a", "x", 1.0),
        ("b", "x", 1.0),
        ("b", "y", 0.0),
        ("c", "y", -2.0),
    ]
    topics += [("c", None, 1.0), ("deep", "x:y", 1.0), ("blank", "x", None)]
    scores = [(profile, 1, "20240115", "tags", *score) for profile, *score in topics]
    scores += [
        (profile, 1, "20240115", "demographics", None, None) for profile, _, _ in topics
    ]
    data_dir = write_tables(tmp_path, {"profile_scores": scores})
    a, b, c = segment_profiles(spark, data_dir).orderBy("profile_id").collect()
    assert a.segment == b.segment != c.segment
    assert [(row.topic_count, row.distance) for row in (a, b, c)] == [
        (1, 0),
        (2, 0),
        (1, 0),
    ]


def test_segmentation_converges_to_near_optimal_cost(spark, folder):
    data_dir = sample_dir("sf0.01")
    points = build_score_matrix(
        data_dir, lambda names: names.str.fullmatch("tags:[^:]*")
    )
    result = (
        segment_profiles(spark, data_dir, out_dir=folder.path)
        .toPandas()
        .set_index("profile_id")
    )
    result = result.loc[points.index]
    centroids = points.groupby(result.segment).mean()
    distances = squared_distances(points.to_numpy(), centroids.to_numpy())

    assert np.allclose(
        result.distance, distances[np.arange(len(points)), result.segment]
    )
    assert (distances.argmin(1) == result.segment).mean() >= 0.95
    assert result.distance.sum() <= 1.1 * min(
        k_means_cost(points.to_numpy(), seed) for seed in range(10)
    )
    stored = StoredTable(folder).read().toPandas()
    assert np.allclose(
        stored.pivot(index="segment", columns="attribute", values="mean"), centroids
    )

    assignments_df = assign_segments(
        current_scores(spark, data_dir), StoredTable(folder).read()
    )
    assert dict(assignments_df.collect()) == dict(
        zip(points.index, distances.argmin(1))
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_principal_components_match_covariance_eigenvectors(
    request, spark, folder, tables
):
    data_dir = request.getfixturevalue(tables)
    feature_names = run_sql("SELECT column_name FROM extract_columns", data_dir)[
        0
    ].to_pylist()
    points = build_score_matrix(data_dir, lambda names: names.isin(feature_names))
    covariance = points.cov().to_numpy()
    result = score_components(spark, data_dir, out_dir=folder.path).toPandas()
    loadings = result.pivot(
        index="attribute", columns="component", values="loading"
    ).to_numpy()
    variances, variance_ratios = (
        result.groupby("component")[["variance", "variance_share"]].first().T.to_numpy()
    )

    assert np.allclose(variances, np.linalg.eigvalsh(covariance)[::-1][:5])
    assert np.allclose(variance_ratios, variances / np.trace(covariance))
    assert np.allclose(covariance @ loadings, loadings * variances)
    assert np.allclose(loadings.T @ loadings, np.eye(5))
    stored = (
        StoredTable(folder).read().toPandas().set_index("profile_id").loc[points.index]
    )
    assert np.allclose(stored, (points - points.mean()).to_numpy() @ loadings)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a dataset of eight profile clusters spanning 5,000 topics and 5,000 brands."""
    rng, scores, votes = np.random.default_rng(0), [], []
    preferences = rng.choice([-1.0, 1.0], size=(5_000, 2))
    for i in range(2_500):
        profile, cluster, rare_ids = f"p{i}", i % 8, [i, 2_500 + i]
        scores += [(profile, 1, "20240115", "demographics", None, None)]
        scores += [(profile, 1, "20240115", "tags", f"main {cluster}", 1.0 + cluster)]
        scores += [
            (profile, 1, "20240115", "tags", f"rare {topic}", 0.1) for topic in rare_ids
        ]
        for brand in {*rare_ids, *rng.integers(60, size=20).tolist()}:
            update_id = 1 if brand in rare_ids else int(rng.integers(5))
            votes.append((profile, brand, update_id, preferences[brand, cluster % 2]))
    column_names = [
        "Key",
        "Profile",
        "Created",
        "Updated",
        *{f"tags:{row[4]}" for row in scores},
    ]
    rows_by_table = {
        "profile_scores": scores,
        "brand_votes": votes,
        "brands": [(brand, str(brand), "main") for brand in range(5_000)],
        "extract_columns": list(enumerate(column_names, start=1)),
    }
    return write_tables(tmp_path_factory.mktemp("wide"), rows_by_table)


def test_segmentation_and_pca_scale_to_5000_topics(spark, wide_dir):
    segments = segment_profiles(spark, wide_dir).toPandas()
    true_clusters = segments.profile_id.str[1:].astype(int) % 8
    assert (
        segments.segment.nunique()
        == len(set(zip(true_clusters, segments.segment)))
        == 8
    )
    assert segments.distance.max() < 0.02

    variances = (
        score_components(spark, wide_dir).select("component", "variance").toPandas()
    )
    main_topics = np.eye(8)[np.arange(2_500) % 8] * np.arange(1, 9)
    expected = np.linalg.eigvalsh(np.cov(main_topics.T))[::-1][:5]
    assert len(variances) == 5 * 5_008
    assert np.allclose(
        variances.groupby("component").variance.first(), expected, atol=1e-4
    )


def test_vote_models_scale_to_5000_brands(spark, wide_dir):
    training, held_out = train_test_split_votes(wide_dir)
    assert training.brand_id.nunique() == 5_000
    result = predict_brand_votes(spark, wide_dir).toPandas()
    baseline = result.brand_id.map(training.groupby("brand_id").vote.mean())
    errors = [
        np.linalg.norm(result.actual - predicted)
        for predicted in (result.predicted, baseline)
    ]
    assert len(result) == len(held_out) and errors[0] <= 0.5 * errors[1]

    recommendations = recommend_brands(spark, wide_dir).toPandas()
    assert (
        set(recommendations.groupby("profile_id").brand_id.nunique()) == {10}
        and len(recommendations) == 25_000
    )
    assert recommendations.merge(training, on=VOTE_KEYS).empty
