"""Dry-run reports that preview a label refresh without modifying the reporting tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    first,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from scoreloom.operators.classify import (
    LABEL_COLUMNS,
    demographic_candidates,
    build_demographic_labels,
    demographic_precedence,
    build_interest_labels,
    collect_allowed_codes,
)
from scoreloom.operators.joins import prepare_for_skew_join
from scoreloom.operators.ordered import first_per_group
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.extracts import ExtractSet
from scoreloom.sources.tables import ParquetTables

THRESHOLDS = (0.01, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75)


def demographic_label_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each top demographic label with its runner-up to expose ties and all-zero categories."""
    tables = ParquetTables(spark, data_dir)
    extracts = ExtractSet.from_lines(tables["extract_lines"], settings)
    sort_order = demographic_precedence(settings)
    candidates = demographic_candidates(extracts, tables["code_dictionary"])
    best_per_label = first_per_group(candidates, LABEL_COLUMNS, sort_order)

    # After deduplication, each user has at most one row per dictionary label.
    rank_window = Window.partitionBy("user_id", "category").orderBy(*sort_order)
    top_label = first(
        struct("subcategory", "file_name", col("value").alias("top_value"))
    )
    return (
        best_per_label.withColumns(
            {
                "winner": top_label.over(rank_window),
                "place": row_number().over(rank_window),
            }
        )
        .filter(col("file_name") == col("winner.file_name"))
        .select("user_id", "category", "winner.*", "place", "value")
        .groupBy(*LABEL_COLUMNS, "file_name", "top_value")
        .agg(
            count_if(col("value") == col("top_value")).alias("tied"),
            F.max(when(col("place") > 1, col("value"))).alias("runner_up_value"),
        )
    )


def demographic_label_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the old-to-new demographic label transitions that a refresh would produce."""
    tables = ParquetTables(spark, data_dir)
    extracts = ExtractSet.from_lines(tables["extract_lines"], settings)
    new_labels = build_demographic_labels(extracts, tables["code_dictionary"])
    old_labels = tables["user_demographics"].withColumnRenamed(
        "subcategory", "old_subcategory"
    )
    old_label_keys = ["category", "was_stored", "old_subcategory"]
    return (
        new_labels.join(
            old_labels.withColumn("was_stored", lit(True)),
            ["user_id", "category"],
            "left",
        )
        .fillna({"was_stored": False})
        .groupBy(*old_label_keys, col("subcategory").alias("new_subcategory"))
        .agg(count("*").alias("users"))
        .withColumn(
            "share",
            col("users") / F.sum("users").over(Window.partitionBy(*old_label_keys)),
        )
    )


def interest_label_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the users a refresh would add, confirm, remove or leave unchanged per interest label.

    A label is *stale* if it is retained because its user appears in the files but qualifies for
    no labels at all.
    """
    tables = ParquetTables(spark, data_dir)
    extracts = ExtractSet.from_lines(tables["extract_lines"], settings)
    allowed_codes = collect_allowed_codes(tables["keep_list"])
    labels = build_interest_labels(extracts, allowed_codes, tables["code_dictionary"])
    new_labels = labels.withColumn("is_new", lit(True))
    old_labels = tables["user_categories"].withColumn("is_new", lit(False))
    extract_records = (
        extracts.select_by_keep_list(allowed_codes)
        .records()
        .withColumn("is_new", lit(False))
    )

    users = (
        extract_records.select("user_id", "is_new")
        .unionByName(new_labels.select("user_id", "is_new"))
        .groupBy("user_id")
        .agg(bool_or("is_new").alias("is_relabelled"))
    )
    label_diff = (
        old_labels.unionByName(new_labels.drop("file_name"))
        .groupBy(*LABEL_COLUMNS)
        .agg(bool_or(~col("is_new")).alias("before"), bool_or("is_new").alias("after"))
    )
    in_old = col("before")
    in_new = col("after")
    is_relabelled = col("is_relabelled")
    return (
        label_diff.join(prepare_for_skew_join(users), "user_id", "left")
        .groupBy("category", "subcategory")
        .agg(
            count_if(in_new & ~in_old).alias("gained"),
            count_if(in_new & in_old).alias("confirmed"),
            count_if(~in_new & is_relabelled).alias("lost"),
            count_if(~is_relabelled).alias("stale"),
            count_if(is_relabelled.isNull()).alias("untouched"),
        )
    )


def interest_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Count the users who would qualify for each allowed interest code at each threshold."""
    tables = ParquetTables(spark, data_dir)
    extracts = ExtractSet.from_lines(tables["extract_lines"], settings)
    threshold_counts = (count_if(col("best") >= threshold) for threshold in thresholds)
    user_counts = (
        extracts.select_by_keep_list(collect_allowed_codes(tables["keep_list"]))
        .user_cells()
        .groupBy("code", "user_id")
        .agg(F.max("value").alias("best"))
        .groupBy("code")
        .agg(
            count("*").alias("scored_users"), array(*threshold_counts).alias("passing")
        )
    )
    return (
        tables["keep_list"]
        .dropna()
        .distinct()
        .join(user_counts, "code", "left")
        .select(
            "*",
            posexplode(lit([float(t) for t in thresholds])).alias("step", "threshold"),
        )
        .select(
            "code", "threshold", "scored_users", get("passing", "step").alias("users")
        )
        .fillna(0)
    )
