"""Historical and point-in-time reports built from the vote change log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
)

from scoreloom.functions.times import DAY_MS, midnight_ms, utc_day
from scoreloom.operators.merge import union_all
from scoreloom.operators.ordered import (
    hour_bucket,
    build_validity_periods,
    compute_running_aggregates,
    with_previous_value,
)
from scoreloom.operators.snapshots import VERSION_KEYS
from scoreloom.operators.votes import (
    VOTE_KEYS,
    get_brand_ids,
    get_tenant_votes,
    aggregate_vote_events,
)
from scoreloom.runtime import materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.tables import ParquetTables


def votes_at_every_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the brands each profile had voted on, liked and disliked as of each score version.

    Joining versions to votes would be quadratic for a highly active profile. Instead, each vote
    is converted to count deltas, which are accumulated with a running sum over time.
    """
    tables = ParquetTables(spark, data_dir)
    events = aggregate_vote_events(get_tenant_votes(tables, settings))
    predicates = {"brands_voted": "IS NOT NULL", "liked": "> 0", "disliked": "< 0"}
    deltas = with_previous_value(events, VOTE_KEYS, "update_id", "vote").select(
        *VERSION_KEYS,
        *(
            _vote_count_delta(predicate).alias(name)
            for name, predicate in predicates.items()
        ),
        col("update_id").alias("last_vote_update_id"),
    )
    versions = tables["profile_scores"].select(
        *VERSION_KEYS, lit(True).alias("is_version")
    )
    timeline = materialize(
        union_all([deltas, versions])
        .groupBy(*VERSION_KEYS)
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in predicates),
            F.max("last_vote_update_id").alias("last_vote_update_id"),
            bool_or("is_version").alias("is_version"),
        )
    )
    running_totals = compute_running_aggregates(
        timeline,
        keys=["profile_id"],
        order="update_id",
        block=hour_bucket("update_id"),
        sums=list(predicates),
        maxima=["last_vote_update_id"],
    )
    return running_totals.filter("is_version").drop("is_version")


def vote_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote validity periods per profile and brand, for point-in-time lookups."""
    events = aggregate_vote_events(ParquetTables(spark, data_dir)["brand_votes"])
    periods = build_validity_periods(events, VOTE_KEYS, "update_id", "vote")
    return periods.withColumnRenamed("merged", "event_count")


def brand_daily_standing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 1, 21),
) -> DataFrame:
    """Return each brand's end-of-day like, neutral and dislike totals and daily new voter count."""
    tables = ParquetTables(spark, data_dir)
    votes = get_tenant_votes(tables, settings)
    events = aggregate_vote_events(
        votes.filter(col("update_id") < midnight_ms(last_day) + DAY_MS)
    )

    # Clamp older votes to the first day, so each vote key has at most one row per reported day.
    end_of_day_votes = events.groupBy(
        *VOTE_KEYS, greatest(utc_day(col("update_id")), lit(first_day)).alias("day")
    ).agg(
        max_by("vote", "update_id").alias("vote"), F.min("update_id").alias("earliest")
    )
    vote_window = Window.partitionBy(*VOTE_KEYS).orderBy("day")
    is_new = (row_number().over(vote_window) == 1) & (
        col("earliest") >= midnight_ms(first_day)
    )
    predicates = {"likes": "> 0", "neutrals": "= 0", "dislikes": "< 0"}
    daily_deltas = (
        end_of_day_votes.withColumns(
            {"previous_vote": lag("vote").over(vote_window), "is_new": is_new}
        )
        .groupBy("brand_id", "day")
        .agg(
            *(
                F.sum(_vote_count_delta(predicate)).alias(name)
                for name, predicate in predicates.items()
            ),
            count_if("is_new").alias("new_voters"),
        )
    )
    cumulative_window = Window.partitionBy("brand_id").orderBy("day")
    return (
        get_brand_ids(tables["brands"], settings.tenant)
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .join(daily_deltas, ["brand_id", "day"], "left")
        .fillna(0)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in predicates})
    )


def _vote_count_delta(predicate: str) -> Column:
    """Return a vote's change (1, 0 or -1) to the count of active votes matching a SQL predicate."""
    return expr(f"IF(vote {predicate}, 1, 0) - IF(previous_vote {predicate}, 1, 0)")
