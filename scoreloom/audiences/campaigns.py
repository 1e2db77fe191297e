"""Campaign planning: audience selection, reach optimization, control groups and weighting."""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    sha2,
)

from scoreloom.audiences.users import (
    NO_VALUE,
    get_age_and_gender,
    get_demographic_label,
    get_user_interests,
)
from scoreloom.functions.times import floor_div
from scoreloom.operators.baskets import TILE_ITEMS, Vocabulary
from scoreloom.operators.filters import distinct_valid_links, filter_cohort
from scoreloom.operators.identity import get_latest_update
from scoreloom.operators.joins import prepare_for_skew_join
from scoreloom.plans.keys import get_candidate_pairs
from scoreloom.runtime import collect_bounded, create_local_df, materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.csv_files import write_quoted_csv
from scoreloom.sources.folders import get_work_folder
from scoreloom.sources.tables import ParquetTables, Tables

_MAX_STRATA = 1_000_000
_DIGEST_PREFIX_LENGTH = 4
_COVERAGE_PLAN_SCHEMA = "round_no int, interest string, new_users long, reached_users long, reached_share double"


@dataclass(frozen=True)
class AudienceRule:
    """Targeting criteria: age bands, included and excluded interests, and an activity window."""

    ages: tuple[str, ...] = ("24-27", "28-33", "34-41")
    wanted: tuple[str, ...] = ("ball games", "far places", "nights out")
    unwanted: tuple[str, ...] = ("gossip",)
    active_days: int = 7


def select_audience(
    tables: Tables, rule: AudienceRule, settings: Settings
) -> DataFrame:
    """Return the users matching a rule, with their matched category count and latest activity."""
    age_matches = get_demographic_label(tables["user_demographics"], "age").where(
        col("subcategory").isin(*rule.ages)
    )
    category = col("category")
    interest_matches = (
        tables["user_categories"]
        .where(category.isin(*rule.wanted, *rule.unwanted))
        .groupBy("user_id")
        .agg(
            count_distinct("category").alias("matched_categories"),
            bool_or(category.isin(*rule.unwanted)).alias("is_unwanted"),
        )
        .where(~col("is_unwanted"))
        .drop("is_unwanted")
    )
    recent_scores = filter_cohort(
        tables["profile_scores"], settings.cohort(rule.active_days), settings.cohort()
    )
    active_users = (
        distinct_valid_links(tables["foreign_keys"], settings)
        .join(prepare_for_skew_join(get_latest_update(recent_scores)), "profile_id")
        .groupBy(col("foreign_key").alias("user_id"))
        .agg(
            count("*").alias("active_profiles"),
            F.max("update_id").alias("last_update_id"),
        )
    )
    return interest_matches.join(age_matches, "user_id", "left_semi").join(
        active_users, "user_id"
    )


def build_audience(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    rule: AudienceRule = AudienceRule(),
) -> DataFrame:
    """Select a campaign's audience and export it as quoted, semicolon-delimited CSV."""
    audience = materialize(
        select_audience(ParquetTables(spark, data_dir), rule, settings)
    )
    write_quoted_csv(
        audience, get_work_folder(spark, "audience", out_dir).next_path("audience")
    )
    return audience


def greedy_max_coverage(
    user_interests: DataFrame, max_interests: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Select interests greedily, choosing the one with the highest incremental reach each round."""
    vocabulary = Vocabulary.of(user_interests.select("interest"), tile_items)
    baskets = unreached = materialize(
        vocabulary.baskets(vocabulary.encode(user_interests), "user_id")
    )
    user_count = baskets.select("user_id").distinct().count()

    plan, selected_items, reached_count = [], [], 0
    while len(plan) < max_interests:
        gains = unreached.select(explode("items").alias("item")).groupBy("item").count()
        best = (
            gains.join(vocabulary.items, "item")
            .orderBy(desc("count"), "interest")
            .first()
        )
        if best is None:
            break
        selected_items.append(best.item)
        reached_count += best["count"]
        plan.append(
            (
                len(selected_items),
                best.interest,
                best["count"],
                reached_count,
                reached_count / user_count,
            )
        )

        is_reached = arrays_overlap("items", lit(selected_items).cast("array<long>"))
        if vocabulary.tiles == 1:
            unreached = baskets.where(~is_reached)
        else:
            unreached = baskets.join(baskets.where(is_reached), "user_id", "left_anti")

    return create_local_df(user_interests.sparkSession, plan, _COVERAGE_PLAN_SCHEMA)


def greedy_reach_plan(spark: SparkSession, data_dir: str, picks: int = 10) -> DataFrame:
    """Select interests greedily to maximize combined reach, and return them in selection order."""
    return greedy_max_coverage(
        get_user_interests(ParquetTables(spark, data_dir)["user_categories"]), picks
    )


def stratified_user_panel(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Sample a deterministic control group, stratified by age and gender.

    The users with the lowest ID hashes in each stratum are selected. Hashes are uniform, so their
    prefixes split each stratum into evenly sized slices. Cumulative counts give each slice's rank
    offset, and only the slices that start within the quota are ranked.
    """
    users = get_age_and_gender(
        ParquetTables(spark, data_dir)["user_demographics"]
    ).fillna(NO_VALUE)
    user_hash = sha2("user_id", 256)
    users = materialize(
        users.withColumn("slice", user_hash.substr(1, _DIGEST_PREFIX_LENGTH))
    )

    stratum_window = Window.partitionBy("age", "gender")
    slices = (
        users.groupBy("age", "gender", "slice")
        .count()
        .withColumn("stratum_users", F.sum("count").over(stratum_window))
        .withColumn("quota", floor_div(col("stratum_users") + one_in - 1, one_in))
        .withColumn(
            "ahead", F.sum("count").over(stratum_window.orderBy("slice")) - col("count")
        )
        .where("ahead < quota")
    )
    slice_window = Window.partitionBy("age", "gender", "slice").orderBy(user_hash)
    return (
        users.join(slices, ["age", "gender", "slice"])
        .withColumn("rank", col("ahead") + row_number().over(slice_window))
        .where("rank <= quota")
        .selectExpr(
            "user_id",
            "age",
            "gender",
            "stratum_users",
            "stratum_users / quota AS weight",
        )
    )


def reweight_daily_audience(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    iterations: int = 50,
) -> DataFrame:
    """Weight yesterday's customers to match the age and gender distributions of all labelled users.

    Users with the same age and gender share a weight, so raking runs on the per-stratum counts.
    """
    tables = ParquetTables(spark, data_dir)
    scores = filter_cohort(tables["profile_scores"], settings.cohort())
    pairs = get_candidate_pairs(scores, tables, settings)
    changed_users = pairs.selectExpr(
        "foreign_key AS user_id", "true AS sampled"
    ).distinct()
    demographics = tables["user_demographics"].where(
        col("category").isin("age", "gender")
    )
    population = materialize(
        get_age_and_gender(demographics).dropna().join(changed_users, "user_id", "left")
    )
    counts = population.groupBy("age", "gender").agg(count("*"), count("sampled"))

    strata = pd.DataFrame(
        collect_bounded(counts, _MAX_STRATA, "combinations of age and gender"),
        columns=["age", "gender", "users", "sampled"],
    )
    weights = create_local_df(
        spark,
        _compute_raking_weights(strata, iterations),
        "age string, gender string, weight double",
    )
    sample = population.where("sampled").join(weights, ["age", "gender"])
    return sample.select("user_id", "age", "gender", "weight")


def _compute_raking_weights(strata: pd.DataFrame, iterations: int) -> list[tuple]:
    """Return (age, gender, weight) per sampled stratum, using iterative proportional fitting."""
    sample = strata[strata["sampled"] > 0]
    targets = {
        dim: sample[dim].map(strata.groupby(dim)["users"].sum())
        for dim in ("age", "gender")
    }
    weighted_counts = sample["sampled"].astype(float)
    for _ in range(iterations):
        for dim, target in targets.items():
            weighted_counts = (
                weighted_counts
                * target
                / weighted_counts.groupby(sample[dim]).transform("sum")
            )
    return list(
        zip(sample["age"], sample["gender"], weighted_counts / sample["sampled"])
    )
