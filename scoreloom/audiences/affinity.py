"""Affinity and co-occurrence analysis for interests, brands and demographic groups."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    product,
    size,
    sort_array,
)

from scoreloom.audiences.users import (
    get_demographic_memberships,
    get_distinct_user_categories,
    get_user_interests,
)
from scoreloom.functions.names import TOPIC_PREFIX
from scoreloom.operators.baskets import count_co_occurrences, count_self_co_occurrences
from scoreloom.operators.filters import distinct_valid_links, filter_threshold
from scoreloom.operators.joins import prepare_for_skew_join
from scoreloom.operators.ordered import compute_running_aggregates, top_n_per_group
from scoreloom.operators.snapshots import get_current_snapshot
from scoreloom.operators.votes import VOTE_KEYS, standing_votes, get_tenant_votes
from scoreloom.runtime import create_local_df, materialize, materialize_with_count
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.tables import ParquetTables


def interest_affinity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affinity index per demographic group and interest (overall baseline = 100)."""
    tables = ParquetTables(spark, data_dir)
    memberships = get_demographic_memberships(tables["user_demographics"])
    return count_co_occurrences(
        memberships, get_user_interests(tables["user_categories"]), "user_id"
    ).selectExpr(
        "category",
        "subcategory",
        "interest",
        "together AS both_users",
        "left_owners AS group_users",
        "right_owners AS interest_users",
        "100 * (together / left_owners) / (right_owners / owners) AS affinity",
    )


def interest_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap, Jaccard similarity and lift for pairs of interests."""
    pairs = count_self_co_occurrences(
        get_user_interests(ParquetTables(spark, data_dir)["user_categories"]), "user_id"
    )
    return (
        pairs.filter("interest < other_interest")
        .withColumn("jaccard", _jaccard_similarity())
        .selectExpr(
            "interest AS interest_a",
            "other_interest AS interest_b",
            "left_owners AS users_a",
            "right_owners AS users_b",
            "together AS both_users",
            "jaccard",
            "(together / left_owners) * (owners / right_owners) AS lift",
        )
    )


def brand_affinity_by_demographic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each demographic group's voters who like each brand on any profile."""
    tables = ParquetTables(spark, data_dir)
    user_brand_votes = materialize(
        standing_votes(get_tenant_votes(tables, settings))
        .join(distinct_valid_links(tables["foreign_keys"], settings), "profile_id")
        .groupBy(col("foreign_key").alias("user_id"), "brand_id")
        .agg((F.max("vote") > 0).alias("likes"))
    )
    return (
        count_co_occurrences(
            user_brand_votes,
            get_demographic_memberships(tables["user_demographics"]),
            "user_id",
        )
        .groupBy("brand_id", "category", "subcategory")
        .agg(
            F.sum("together").alias("voters"),
            expr("sum(IF(likes, together, 0))").alias("likers"),
        )
        .withColumn("like_share", col("likers") / col("voters"))
    )


def related_brands(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    places: int = 10,
) -> DataFrame:
    """Return each brand's top related brands, ranked by the Jaccard similarity of their fans."""
    tables = ParquetTables(spark, data_dir)
    current_votes = standing_votes(get_tenant_votes(tables, settings))
    fans = materialize(current_votes.filter(col("vote") > 0).select(*VOTE_KEYS))
    pairs = count_self_co_occurrences(fans, "profile_id").withColumn(
        "jaccard", _jaccard_similarity()
    )
    top_pairs = top_n_per_group(
        pairs, ["brand_id"], [desc("jaccard"), "other_brand_id"], places
    )
    return top_pairs.selectExpr(
        "brand_id", "place", "other_brand_id", "together AS shared_fans", "jaccard"
    )


def top_interests_per_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    places: int = 5,
) -> DataFrame:
    """Return each profile's top topics, ranked by its score's percentile within the topic."""
    scores = ParquetTables(spark, data_dir)["profile_scores"]
    topic_scores = materialize(
        get_current_snapshot(scores, settings, TOPIC_PREFIX).drop("update_id")
    )
    counts = materialize(
        topic_scores.groupBy("attribute", "value").agg(count("*").alias("up_to"))
    )
    totals = counts.groupBy("attribute").agg(F.sum("up_to").alias("total"))

    # Scores have nine decimal places, so a 0.001-wide bucket has at most a million distinct values.
    bucket = floor(col("value") * 1_000)
    percentiles = (
        compute_running_aggregates(counts, ["attribute"], "value", bucket, ["up_to"])
        .join(prepare_for_skew_join(totals), "attribute")
        .selectExpr("attribute", "value", "up_to / total AS percentile")
    )
    qualifying_scores = filter_threshold(topic_scores, settings.interest_threshold)
    with_percentiles = qualifying_scores.join(percentiles, ["attribute", "value"])
    order_by = [desc("percentile"), desc("value"), "attribute"]
    return top_n_per_group(with_percentiles, ["profile_id"], order_by, places).select(
        "profile_id", "place", "attribute", "value", "percentile"
    )


def frequent_interest_sets(
    spark: SparkSession,
    data_dir: str,
    min_users: int = 5,
    min_share: Fraction = Fraction(1, 50),
) -> DataFrame:
    """Mine frequent itemsets of interest categories, of any size, with FP-Growth."""
    user_categories = materialize(
        get_distinct_user_categories(ParquetTables(spark, data_dir)["user_categories"])
    )
    user_count = user_categories.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(user_count * min_share))
    frequent_categories = materialize(
        user_categories.groupBy("category").count().filter(col("count") >= min_count)
    )

    # Keep baskets small by including only the few categories that are individually frequent.
    baskets, basket_count = materialize_with_count(
        user_categories.join(frequent_categories, "category", "left_semi")
        .groupBy("user_id")
        .agg(collect_list("category").alias("items"))
        .drop("user_id")
    )
    if basket_count == 0:
        itemsets = create_local_df(spark, [], "items array<string>, freq bigint")
    else:
        num_partitions = spark.sparkContext.defaultParallelism
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count, numPartitions=num_partitions
        )
        itemsets = fp_growth.fit(baskets).freqItemsets

    return (
        itemsets.select(
            sort_array("items").alias("items"),
            "freq",
            explode("items").alias("category"),
        )
        .join(frequent_categories, "category")
        .groupBy("items", "freq")
        .agg(product(col("count") / user_count).alias("by_chance"))
        .select(
            array_join("items", " | ").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("users"),
            (col("freq") / user_count).alias("support"),
            (col("freq") / user_count / col("by_chance")).alias("lift"),
        )
    )


def _jaccard_similarity() -> Column:
    return expr("together / (left_owners + right_owners - together)")
