"""Identity resolution and user matching based on profile-key links or similar interests."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit

from scoreloom.audiences.users import get_demographic_label, get_user_interests
from scoreloom.operators.filters import distinct_valid_links
from scoreloom.operators.graph import connected_components, nearest_sources
from scoreloom.operators.joins import join_lookup
from scoreloom.operators.similarity import find_similar_owners
from scoreloom.runtime import materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.tables import ParquetTables


def identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each linked profile to its connected component in the profile-key graph."""
    links = materialize(
        distinct_valid_links(ParquetTables(spark, data_dir)["foreign_keys"], settings)
    )

    # Link each key's profiles to its lowest profile ID to keep the many unshared keys out of the graph.
    anchors = materialize(
        links.groupBy("foreign_key").agg(F.min("profile_id").alias("anchor"))
    )
    anchored_links = join_lookup(links, anchors, ["foreign_key"])
    edges = anchored_links.filter("profile_id <> anchor").selectExpr(
        "profile_id AS a", "anchor AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "profile_id")

    members = materialize(
        anchored_links.groupBy("profile_id")
        .agg(count_if(col("profile_id") == col("anchor")).alias("keys"))
        .join(components, "profile_id", "left")
        .withColumn("component", coalesce("component", "profile_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("profile_id").alias("cluster_id"),
        count("*").alias("cluster_profiles"),
        F.sum("keys").alias("cluster_keys"),
    )
    return join_lookup(members, clusters, ["component"]).drop("component", "keys")


def inherit_age_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest an age for each unlabelled key from the nearest labelled key in the link graph."""
    tables = ParquetTables(spark, data_dir)
    ages = get_demographic_label(tables["user_demographics"], "age")
    links = materialize(
        distinct_valid_links(tables["foreign_keys"], settings)
        .join(ages.withColumnRenamed("user_id", "foreign_key"), "foreign_key", "left")
        .select(
            "foreign_key",
            _node_id("key", "foreign_key").alias("a"),
            _node_id("profile", "profile_id").alias("b"),
            col("subcategory").isNotNull().alias("is_labelled"),
        )
    )

    # Shortest paths never pass through a labelled key, so those keys only seed their linked profiles.
    seeds = (
        links.filter("is_labelled")
        .groupBy(col("b").alias("node"))
        .agg(lit(1).alias("distance"), F.min("foreign_key").alias("source"))
    )
    unlabelled_links = links.filter(~col("is_labelled"))
    paths = nearest_sources(unlabelled_links, seeds).selectExpr(
        "node AS a", "source AS source_key", "CAST(distance DIV 2 AS int) AS hops"
    )
    suggestions = paths.join(
        ages.withColumnRenamed("user_id", "source_key"), "source_key"
    )
    return (
        unlabelled_links.select("foreign_key", "a")
        .distinct()
        .join(suggestions, "a", "left")
        .select("foreign_key", "source_key", "hops", "subcategory")
    )


def similar_users(
    spark: SparkSession,
    data_dir: str,
    min_interests: int = 5,
    threshold: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Match each user to a potential duplicate with nearly the same interests."""
    user_interests = get_user_interests(
        ParquetTables(spark, data_dir)["user_categories"]
    )
    matches = find_similar_owners(user_interests, "user_id", min_interests, threshold)
    return matches.withColumnRenamed("other", "other_user_id")


def _node_id(node_type: str, id_col: str) -> Column:
    """Build a type-prefixed node ID so that a key and a profile with the same ID do not collide."""
    return concat(lit(f"{node_type}:"), id_col)
