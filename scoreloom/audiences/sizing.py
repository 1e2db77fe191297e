"""Audience sizing, using exact counts or estimates from stored sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from scoreloom.audiences.users import (
    NO_VALUE,
    get_age_and_gender,
    get_demographic_memberships,
    get_distinct_user_categories,
    get_user_interests,
)
from scoreloom.functions.names import TOPIC_PREFIX, depth
from scoreloom.functions.times import cohort_date
from scoreloom.operators.filters import (
    filter_threshold,
    filter_valid_keys,
    named_scores,
)
from scoreloom.operators.joins import prepare_for_skew_join
from scoreloom.operators.merge import union_all
from scoreloom.operators.partitions import clustered
from scoreloom.operators.snapshots import get_current_snapshot
from scoreloom.runtime import materialize, run_concurrently
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.folders import get_work_folder
from scoreloom.sources.stored import store
from scoreloom.sources.tables import ParquetTables, Tables

ALL_VALUES = "(all)"

# Sketches with 2**14 entries have a standard error of 0.8%. At this size, a HyperLogLog sketch uses
# at most 16 KB, and a theta sketch, which also supports intersections, at most 256 KB.
SKETCH_BITS = 14

_SKETCHES_PER_TASK = 32


def audience_size_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by age, gender and interest category, with all subtotals.

    Each user has one age and one gender, so counts are additive across those dimensions. Only
    the rollup over interests needs a separate count.
    """
    tables = ParquetTables(spark, data_dir)
    all_user_rows = union_all(
        [tables["user_demographics"], tables["user_categories"].select("user_id")]
    )
    users = materialize(get_age_and_gender(all_user_rows).fillna(NO_VALUE))
    by_interest = (
        users.join(
            get_distinct_user_categories(tables["user_categories"]), "user_id", "left"
        )
        .fillna(NO_VALUE)
        .withColumn("any_interest", lit(0))
    )
    interest_rollup = users.withColumns(
        {"category": lit(ALL_VALUES), "any_interest": lit(1)}
    )

    interest_cols = ["category", "any_interest"]
    demographic_sets = [["age", "gender"], ["age"], ["gender"], []]
    return (
        by_interest.unionByName(interest_rollup)
        .groupBy("age", "gender", *interest_cols)
        .count()
        .groupingSets(
            [cols + interest_cols for cols in demographic_sets],
            "age",
            "gender",
            *interest_cols
        )
        .agg(
            (4 * grouping("age") + 2 * grouping("gender")).alias("any_demographic"),
            F.sum("count").alias("users"),
        )
        .fillna(ALL_VALUES)
        .selectExpr(
            "any_demographic + any_interest AS rolled_up",
            "age",
            "gender",
            "category AS interest_category",
            "users",
        )
    )


def topic_tree_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the profiles interested in each topic, directly or through any descendant topic."""
    scores = ParquetTables(spark, data_dir)["profile_scores"]
    current_scores = get_current_snapshot(scores, settings, TOPIC_PREFIX)
    levels = sequence(lit(1), depth(col("attribute")) + 1)
    qualifying_scores = filter_threshold(current_scores, settings.interest_threshold)
    # Shuffle before exploding by level, while there is still one row per profile and attribute.
    return (
        clustered(qualifying_scores, ["profile_id"], scores.count())
        .withColumn("levels", explode(levels))
        .withColumn("topic", expr("substring_index(attribute, ':', levels)"))
        .groupBy("topic", "profile_id")
        .agg(
            F.max("value").alias("best"),
            expr("bool_or(attribute = topic)").alias("is_direct"),
        )
        .groupBy("topic", depth(col("topic")).alias("depth"))
        .agg(
            count_if("is_direct").alias("direct_profiles"),
            count("*").alias("total_profiles"),
            avg("best").alias("mean_best"),
        )
    )


def reach_sketches(tables: Tables, settings: Settings) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the keys reached per cohort and attribute.

    Keys are pre-aggregated into one sketch per profile, so profiles with many links do not cause
    join fan-out.
    """
    profile_sketches = (
        filter_valid_keys(tables["foreign_keys"], settings)
        .groupBy("profile_id")
        .agg(hll_sketch_agg("foreign_key", SKETCH_BITS).alias("sketch"))
    )
    qualifying_scores = filter_threshold(
        named_scores(tables["profile_scores"]), settings.interest_threshold
    )
    return (
        qualifying_scores.select("cohort", "attribute", "profile_id")
        .distinct()
        .join(prepare_for_skew_join(profile_sketches), "profile_id")
        .groupBy("cohort", "attribute")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct keys reached per day and per trailing window, using only daily sketches."""
    is_window_end = col("days_later") == 0
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add(cohort_date(col("cohort")), "days_later"), "attribute")
        .agg(
            F.max(when(is_window_end, col("cohort"))).alias("cohort"),
            F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias("day_keys"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_keys"),
        )
        .filter(col("cohort").isNotNull())
        .selectExpr(
            "cohort",
            "attribute",
            "day_keys",
            "greatest(day_keys, week_keys) AS week_keys",
        )
    )


def approx_attribute_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Store a sketch for each day and attribute, and estimate daily and weekly reach from them."""
    sketches = reach_sketches(ParquetTables(spark, data_dir), settings)
    return estimate_rolling_reach(
        store(sketches, get_work_folder(spark, "reach-sketches", out_dir))
    )


def build_user_sketches(labels: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of users per label, grouping by all columns except ``user_id``."""
    # Hash the IDs first because sketches ignore empty strings.
    sketch = theta_sketch_agg(xxhash64("user_id"), SKETCH_BITS)
    return labels.groupBy(labels.drop("user_id").columns).agg(sketch.alias("sketch"))


def estimate_sketch_overlaps(
    group_sketches: DataFrame, interest_sketches: DataFrame
) -> DataFrame:
    """Estimate union and intersection sizes for every group-interest pair, using only sketches.

    The result is inherently a cross join. Interests are hashed into small buckets, and each task
    compares one group's sketch with one bucket, so neither side has to fit on a single node.
    """
    num_buckets = max(1, math.ceil(interest_sketches.count() / _SKETCHES_PER_TASK))
    num_partitions = group_sketches.sparkSession.sparkContext.defaultParallelism
    bucketed_interests = interest_sketches.withColumnRenamed(
        "sketch", "other"
    ).withColumn("lot", pmod(F.hash("interest"), lit(num_buckets)))
    replicated_groups = group_sketches.withColumn(
        "lot", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    union_size = theta_sketch_estimate(theta_union("sketch", "other", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "other"))
    return (
        replicated_groups.repartition(num_partitions, "category", "subcategory", "lot")
        .join(bucketed_interests, "lot")
        .withColumn("either_users", union_size)
        .withColumn("both_users", least(intersection_size, "either_users"))
        .select("category", "subcategory", "interest", "either_users", "both_users")
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch for each demographic group and interest, and estimate their overlap."""
    tables = ParquetTables(spark, data_dir)
    work_dir = get_work_folder(spark, "audience-sketches", out_dir)
    memberships = get_demographic_memberships(tables["user_demographics"])
    user_interests = get_user_interests(tables["user_categories"])
    group_sketches, interest_sketches = run_concurrently(
        spark,
        lambda: store(build_user_sketches(memberships), work_dir / "groups"),
        lambda: store(build_user_sketches(user_interests), work_dir / "interests"),
    )
    return estimate_sketch_overlaps(group_sketches, interest_sketches)
