"""Reports on current scores, score history and score distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    map_from_entries,
    map_values,
    map_zip_with,
    percentile_approx,
    struct,
    when,
)

from scoreloom.functions.arrays import array_count
from scoreloom.functions.names import DEMOGRAPHIC_PREFIX, TOPIC_PREFIX
from scoreloom.operators.filters import filter_cohort, named_scores
from scoreloom.operators.moments import compute_correlations
from scoreloom.operators.ordered import (
    hour_bucket,
    build_validity_periods,
    with_previous_value,
)
from scoreloom.operators.partitions import clustered
from scoreloom.operators.snapshots import (
    VERSION_KEYS,
    get_current_snapshot,
    get_version_labels,
)
from scoreloom.runtime import materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.tables import ParquetTables

PERCENTS = (1, 10, 25, 50, 75, 90, 99)

# A score counts as changed when the absolute difference exceeds this tolerance.
_TOLERANCE = 1e-9
_NUM_BINS = 10
_QUANTILE_ACCURACY = 1_000


def current_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the current score snapshot, with one row per profile and attribute."""
    return get_current_snapshot(
        ParquetTables(spark, data_dir)["profile_scores"], settings
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attributes added, removed, changed and unchanged between consecutive versions."""
    scores = ParquetTables(spark, data_dir)["profile_scores"]
    attribute_scores = named_scores(scores).select(*VERSION_KEYS, "attribute", "value")
    # Add a null-attribute placeholder row per version to retain versions with no attributes.
    padded_scores = attribute_scores.unionByName(
        scores.select(*VERSION_KEYS).distinct(), allowMissingColumns=True
    )
    padded_scores = padded_scores.withColumn("hour", hour_bucket("update_id"))
    map_entry = when(col("attribute").isNotNull(), struct("attribute", "value"))
    versions = (
        clustered(padded_scores, ["profile_id", "hour"], scores.count())
        .groupBy(*VERSION_KEYS, "hour", "attribute")
        .agg(avg("value").alias("value"))
        .groupBy(*VERSION_KEYS, "hour")
        .agg(map_from_entries(collect_list(map_entry)).alias("cells"))
        .withColumn("version", struct("update_id", "cells"))
    )
    version_pairs = with_previous_value(
        versions, ["profile_id"], "update_id", "version", block="hour"
    )

    current_map = col("version.cells")
    previous_map = col("previous_version.cells")
    abs_diffs = map_zip_with(
        current_map, previous_map, lambda _, value, previous: F.abs(value - previous)
    )
    common_count = array_count("moves")
    changed_count = array_count(F.filter("moves", lambda diff: diff > _TOLERANCE))
    return (
        version_pairs.withColumn(
            "previous_update_id", col("previous_version.update_id")
        )
        .dropna(subset=[*VERSION_KEYS, "previous_update_id"])
        .withColumn("moves", array_compact(map_values(abs_diffs)))
        .select(
            *VERSION_KEYS,
            "previous_update_id",
            (array_count(current_map) - common_count).alias("added"),
            (array_count(previous_map) - common_count).alias("removed"),
            changed_count.alias("changed"),
            (common_count - changed_count).alias("unchanged"),
        )
    )


def demographic_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label validity periods for each profile and demographic category."""
    labels = get_version_labels(ParquetTables(spark, data_dir)["profile_scores"])
    periods = build_validity_periods(
        labels, ["profile_id", "category"], "update_id", "subcategory"
    )
    return periods.withColumnRenamed("merged", "versions")


def score_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    baseline_days: int = 7,
) -> DataFrame:
    """Compute each attribute's population stability index (PSI) for yesterday vs. prior days."""
    scores = ParquetTables(spark, data_dir)["profile_scores"]
    recent_scores = filter_cohort(
        scores, settings.cohort(baseline_days + 1), settings.cohort()
    )
    is_target_day = col("cohort") == settings.cohort()
    bin_index = least(
        greatest(floor(col("value") * _NUM_BINS), lit(0)), lit(_NUM_BINS - 1)
    )
    attribute_window = Window.partitionBy("attribute")
    bin_counts = (
        named_scores(recent_scores)
        .groupBy("attribute", bin_index)
        .agg(
            count_if(is_target_day).alias("day"),
            count_if(~is_target_day).alias("baseline"),
        )
        .withColumns(
            {
                f"{period}_rows": F.sum(period).over(attribute_window)
                for period in ("day", "baseline")
            }
        )
    )

    def compute_psi_term(day_count: Column, baseline_count: Column) -> Column:
        day_share = (day_count + 1) / (col("day_rows") + _NUM_BINS)
        baseline_share = (baseline_count + 1) / (col("baseline_rows") + _NUM_BINS)
        return (day_share - baseline_share) * ln(day_share / baseline_share)

    empty_bins_psi = (_NUM_BINS - count("*")) * compute_psi_term(lit(0), lit(0))
    psi = F.sum(compute_psi_term(col("day"), col("baseline"))) + empty_bins_psi
    has_both_periods = (col("day_rows") > 0) & (col("baseline_rows") > 0)
    return bin_counts.groupBy("attribute", "day_rows", "baseline_rows").agg(
        when(has_both_periods, psi).alias("drift")
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate each attribute's quantiles from mergeable sketches, with rank error well under 1%."""
    probabilities = [percent / 100 for percent in percents]
    summaries = (
        named_scores(ParquetTables(spark, data_dir)["profile_scores"])
        .groupBy("attribute")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percent", lit(list(percents)))
    )
    quantiles = summaries.select(
        "attribute", "value_count", inline(arrays_zip("percent", "estimate"))
    )
    return quantiles.select("attribute", "percent", "value_count", "estimate")


def score_correlations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_profiles: int = 3,
) -> DataFrame:
    """Compute the correlation of each demographic score with each topic score across profiles."""
    snapshot = materialize(current_scores(spark, data_dir, settings))

    def select_score_family(prefix: str, alias: str) -> DataFrame:
        family_scores = snapshot.filter(col("attribute").startswith(prefix))
        return family_scores.select(
            "profile_id", col("attribute").alias(alias), "value"
        )

    correlations = compute_correlations(
        select_score_family(DEMOGRAPHIC_PREFIX, "demographic"),
        select_score_family(TOPIC_PREFIX, "topic"),
        "profile_id",
    )
    return correlations.filter(col("owners") >= min_profiles).select(
        "demographic", "topic", col("owners").alias("profile_count"), "correlation"
    )
