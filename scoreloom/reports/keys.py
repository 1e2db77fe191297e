"""Reports on the daily key set: filter funnel, late-arriving data and key ownership history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, max_by, when

from scoreloom.functions.times import DAY_MS, midnight_ms
from scoreloom.operators.filters import (
    filter_cohort,
    filter_tenant,
    filter_valid_keys,
    in_family,
    filter_public_scores,
)
from scoreloom.operators.identity import (
    join_external_keys,
    join_profiles,
    resolve_identity,
)
from scoreloom.operators.merge import keep_matching, union_all
from scoreloom.operators.snapshots import VERSION_KEYS
from scoreloom.plans.keys import get_candidate_pairs
from scoreloom.runtime import materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.tables import ParquetTables


def key_set_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the profiles remaining after each stage of the daily extract, per day."""
    tables = ParquetTables(spark, data_dir)
    scores = tables["profile_scores"]
    latest_trigger_update = F.max(
        when(in_family(settings.trigger_family), col("update_id"))
    )
    active = materialize(
        scores.groupBy("cohort", "profile_id").agg(
            latest_trigger_update.alias("update_id")
        )
    )
    changed = active.filter(col("update_id").isNotNull())
    in_tenant = join_profiles(
        changed, filter_tenant(tables["profiles"], settings.tenant)
    )
    valid_links = filter_valid_keys(tables["foreign_keys"], settings)
    linked = materialize(join_external_keys(in_tenant, valid_links))
    resolved = materialize(resolve_identity(linked, ["cohort"]))
    public_scores = filter_public_scores(scores, settings)
    extracted = keep_matching(
        resolved.dropna(subset="creation"), public_scores, VERSION_KEYS
    )

    stages = {
        "active": active,
        "changed": changed,
        "in_tenant": in_tenant,
        "linked": linked.select("cohort", "profile_id").distinct(),
        "winners": resolved.select("cohort", "profile_id").distinct(),
        "extracted": extracted.select("cohort", "profile_id").distinct(),
        "customer_keys": resolved.select("cohort", "foreign_key").distinct(),
    }
    stage_dfs = [
        df.select("cohort", lit(name).alias("stage")) for name, df in stages.items()
    ]
    stage_counts = (count_if(col("stage") == name).alias(name) for name in stages)
    return union_all(stage_dfs).groupBy("cohort").agg(*stage_counts)


def late_key_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find keys that were missed or incorrect in yesterday's run due to late-arriving scores.

    The run selects rows by ingestion date. This compares its key set with one based on event
    date, i.e. the day each version was actually created.
    """
    tables = ParquetTables(spark, data_dir)
    scores = tables["profile_scores"]
    day_start_ms = midnight_ms(settings.day())
    by_ingestion_date = filter_cohort(scores, settings.cohort()).withColumn(
        "is_true", lit(False)
    )
    by_event_date = scores.filter(
        col("update_id").between(day_start_ms, day_start_ms + DAY_MS - 1)
    )
    combined_scores = by_ingestion_date.unionByName(
        by_event_date.withColumn("is_true", lit(True))
    )
    versions = (
        get_candidate_pairs(combined_scores, tables, settings, ["is_true"])
        .groupBy("foreign_key")
        .agg(
            F.max(when(~col("is_true"), col("update_id"))).alias("stored_update_id"),
            F.max(when(col("is_true"), col("update_id"))).alias("true_update_id"),
        )
    )
    status = (
        when(col("stored_update_id").isNull(), "missed")
        .when(col("true_update_id").isNull(), "other_day")
        .when(col("stored_update_id") != col("true_update_id"), "other_version")
    )
    return versions.withColumn("status", status).filter(col("status").isNotNull())


def key_ownership_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the profile each customer key resolved to per day, and flag ownership changes."""
    tables = ParquetTables(spark, data_dir)
    owners = (
        get_candidate_pairs(tables["profile_scores"], tables, settings, ["cohort"])
        .distinct()
        .groupBy("cohort", "foreign_key", "update_id")
        .agg(
            F.min("profile_id").alias("profile_id"),
            F.min("creation").alias("creation"),
            count("*").alias("profiles"),
        )
        .groupBy("cohort", "foreign_key")
        .agg(
            max_by("profile_id", "update_id").alias("profile_id"),
            F.max("update_id").alias("update_id"),
            F.min("creation").alias("creation"),
            max_by("profiles", "update_id").alias("winners"),
            F.sum("profiles").alias("candidates"),
        )
    )
    # After aggregation, each key has at most one row per day.
    history_window = Window.partitionBy("foreign_key").orderBy("cohort")
    previous_profile_id = lag("profile_id").over(history_window)
    return owners.withColumns(
        {
            "previous_cohort": lag("cohort").over(history_window),
            "previous_profile_id": previous_profile_id,
            "handed_over": coalesce(
                previous_profile_id != col("profile_id"), lit(False)
            ),
        }
    )
