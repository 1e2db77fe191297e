"""Profile reports: retention, join key skew and shared profile detection."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, struct

from scoreloom.functions.times import utc_day, utc_week
from scoreloom.operators.filters import distinct_valid_links
from scoreloom.operators.frequent import find_heavy_hitters
from scoreloom.operators.merge import union_all
from scoreloom.operators.snapshots import VERSION_KEYS, get_version_labels
from scoreloom.operators.votes import VOTE_KEYS
from scoreloom.runtime import run_concurrently
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.tables import ParquetTables

# Join key for each large table.
JOIN_KEYS = {
    "profile_scores": "profile_id",
    "brand_votes": "profile_id",
    "foreign_keys": "foreign_key",
    "user_categories": "user_id",
}


@dataclass(frozen=True)
class SharedProfileThresholds:
    """Inclusive thresholds at which each metric suggests that multiple people share a profile.

    Attributes:
        busiest_day_versions: Score versions created on a single day.
        unsettled_categories: Demographic categories with no majority label across versions.
        contested_brands: Brands that received both a like and a dislike.
        customer_keys: Customer keys with a valid link to the profile.
    """

    busiest_day_versions: int = 20
    unsettled_categories: int = 4
    contested_brands: int = 20
    customer_keys: int = 4


def profile_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly profile retention by tenant and creation week."""
    tables = ParquetTables(spark, data_dir)
    events = union_all(
        [
            tables[name].select(*VERSION_KEYS)
            for name in ("profile_scores", "brand_votes")
        ]
    )
    active_weeks = events.select(
        "profile_id", utc_week(col("update_id")).alias("week")
    ).distinct()

    # A struct key makes the join null-safe, so profiles without a tenant form their own group.
    signup_key = struct("application", utc_week(col("creation")).alias("created_week"))
    profiles = (
        tables["profiles"].dropna(subset="creation").withColumn("intake", signup_key)
    )
    weeks_since_creation = (datediff("week", "intake.created_week") / 7).cast("int")
    return (
        active_weeks.join(profiles, "profile_id")
        .filter(col("week") >= col("intake.created_week"))
        .groupBy("intake", weeks_since_creation.alias("weeks_since"))
        .agg(count("*").alias("active"))
        .join(profiles.groupBy("intake").agg(count("*").alias("created")), "intake")
        .selectExpr(
            "intake.*",
            "weeks_since",
            "active",
            "created",
            "active / created AS retention",
        )
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find skewed join keys in each large table, such as demo profiles and placeholder keys."""
    tables = ParquetTables(spark, data_dir)

    def find_skewed_keys(name: str) -> DataFrame:
        skewed_keys = find_heavy_hitters(tables[name], JOIN_KEYS[name], share)
        return skewed_keys.select(lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(find_skewed_keys, name) for name in JOIN_KEYS)
        )
    )


def flag_shared_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: SharedProfileThresholds = SharedProfileThresholds(),
) -> DataFrame:
    """Compute per-profile metrics and flag likely shared profiles, such as in-store demo devices.

    A very active or inconsistent customer can reach one threshold, so ``is_shared`` requires two.
    """
    tables = ParquetTables(spark, data_dir)
    scores = tables["profile_scores"]
    peak_daily_versions = (
        scores.select(*VERSION_KEYS)
        .distinct()
        .groupBy("profile_id", utc_day(col("update_id")))
        .count()
        .groupBy("profile_id")
        .agg(F.max("count").alias("busiest_day_versions"))
    )
    unstable_category_counts = (
        get_version_labels(scores)
        .groupBy("profile_id", "category", "subcategory")
        .count()
        .groupBy("profile_id", "category")
        .agg((2 * F.max("count") <= F.sum("count")).alias("is_unsettled"))
        .groupBy("profile_id")
        .agg(count_if("is_unsettled").alias("unsettled_categories"))
    )
    vote_conflict_counts = (
        tables["brand_votes"]
        .groupBy(*VOTE_KEYS)
        .agg(((F.max("vote") > 0) & (F.min("vote") < 0)).alias("is_contested"))
        .groupBy("profile_id")
        .agg(count_if("is_contested").alias("contested_brands"))
    )
    customer_key_counts = (
        distinct_valid_links(tables["foreign_keys"], settings)
        .groupBy("profile_id")
        .agg(count("*").alias("customer_keys"))
    )

    metrics = (coalesce(F.max(name), lit(0)).alias(name) for name in asdict(thresholds))
    signal_count = sum(
        (col(name) >= threshold).cast("int")
        for name, threshold in asdict(thresholds).items()
    )
    return (
        union_all(
            [
                peak_daily_versions,
                unstable_category_counts,
                vote_conflict_counts,
                customer_key_counts,
            ]
        )
        .groupBy("profile_id")
        .agg(*metrics)
        .withColumns({"signs": signal_count, "is_shared": signal_count >= 2})
    )
