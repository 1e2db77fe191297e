"""Source table maintenance: validated ingestion and score history compaction."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from scoreloom.operators.filters import in_family
from scoreloom.operators.joins import join_lookup
from scoreloom.operators.merge import delete_matching, repeat_rows, union_all
from scoreloom.operators.partitions import in_ranges
from scoreloom.operators.snapshots import VERSION_KEYS, join_snapshot
from scoreloom.runtime import (
    materialize,
    run_concurrently,
    session_setting,
    apply_tuning_defaults,
)
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.folders import Folder, get_work_folder
from scoreloom.sources.stored import store
from scoreloom.sources.tables import SOURCE_TABLES, ParquetTables, Tables, check_schema

# Maps each foreign key column to its referenced table and the status assigned to orphan rows.
_FOREIGN_KEY_CHECKS = {
    "profile_id": ("profiles", "unknown_profile"),
    "brand_id": ("brands", "unknown_brand"),
}
_PARTITION_COLUMNS = {"profile_scores": ["cohort"]}


def validate_source_rows(name: str, raw: Tables) -> DataFrame:
    """Return distinct rows with their count (``copies``) and validation error (``fault``), if any.

    The result is range-partitioned, leading with the table's partition columns. Rows are joined
    only to the orphan foreign keys, which are usually few enough to broadcast.
    """
    df, columns = raw[name], raw[name].columns
    error_reason = when(
        reduce(or_, (col(column).isNull() for column in columns)), "null_field"
    )
    for column, (parent_table, status) in _FOREIGN_KEY_CHECKS.items():
        if column in columns and parent_table != name:
            orphan_keys = delete_matching(
                raw[name].select(column).distinct(), raw[parent_table], [column]
            )
            orphan_keys = materialize(orphan_keys.withColumn(status, lit(True)))
            df = join_lookup(df, orphan_keys, [column], "left", counted_in=raw[name])
            error_reason = error_reason.when(col(status), status)
    range_columns = list(dict.fromkeys([*_PARTITION_COLUMNS.get(name, ()), *columns]))
    validated = in_ranges(
        df.select(*columns, error_reason.alias("fault")),
        range_columns,
        raw[name].count(),
    )
    deduplicated = validated.groupBy(*columns, "fault").agg(count("*").alias("copies"))
    return deduplicated.select(*columns, "copies", "fault")


def load_table(name: str, raw: Tables, target: Folder) -> DataFrame:
    """Write deduplicated valid rows, quarantine the rest, and count the written rows by status."""
    columns = raw[name].columns
    validated = materialize(validate_source_rows(name, raw))
    is_valid = col("fault").isNull()
    rejected_rows = validated.filter(~is_valid | (col("copies") > 1)).select(
        *columns,
        coalesce("fault", lit("repeat")).alias("status"),
        (col("copies") - is_valid.cast("int")).alias("copies"),
    )
    valid_rows = validated.filter(is_valid).select(*columns)
    partition_columns = _PARTITION_COLUMNS.get(name, ())
    loaded, quarantined = run_concurrently(
        target.spark,
        lambda: store(
            valid_rows, target / f"loaded/{name}", partition_columns, is_arranged=True
        ),
        lambda: store(
            repeat_rows(rejected_rows, "copies"), target / f"quarantine/{name}"
        ),
    )
    statuses = loaded.select(lit("loaded").alias("status")).union(
        quarantined.select("status")
    )
    return statuses.groupBy(lit(name).alias("table_name"), "status").agg(
        count("*").alias("row_count")
    )


def load_sources(sources: Tables, target: Folder) -> DataFrame:
    """Load the five source tables into ``target``, validating all schemas before any write."""
    raw = {name: check_schema(sources[name], name) for name in SOURCE_TABLES}
    load_tasks = [partial(load_table, name, raw, target) for name in SOURCE_TABLES]
    return union_all(run_concurrently(target.spark, *load_tasks))


def summarize_versions_by_cohort(scores: DataFrame, settings: Settings) -> DataFrame:
    """Count ``rows`` per cohort and version, and flag whether any row ``triggers`` an extract."""
    return scores.groupBy("cohort", *VERSION_KEYS).agg(
        count("*").alias("rows"),
        bool_or(in_family(settings.trigger_family)).alias("triggers"),
    )


def get_reachable_versions(versions: DataFrame) -> DataFrame:
    """Return the versions that a daily extract or a backfill can still select."""
    latest_update_id = F.max("update_id").alias("update_id")
    daily_latest = (
        versions.filter("triggers")
        .groupBy("cohort", "profile_id")
        .agg(latest_update_id)
        .drop("cohort")
    )
    return daily_latest.unionByName(
        versions.groupBy("profile_id").agg(latest_update_id)
    ).distinct()


def load_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the source tables, quarantine rejected rows, and return row counts by status."""
    apply_tuning_defaults(spark)
    # Disable type inference so that existing cohort partition values are not read as numbers.
    with session_setting(
        spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"
    ):
        sources = {
            name: spark.read.parquet(f"{data_dir}/{name}.parquet")
            for name in SOURCE_TABLES
        }
    return load_sources(sources, get_work_folder(spark, "sources", out_dir))


def compact_score_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write only the reachable score versions and return before/after counts per cohort."""
    scores = ParquetTables(spark, data_dir)["profile_scores"]
    versions = materialize(summarize_versions_by_cohort(scores, settings))
    retained_scores = join_snapshot(scores, get_reachable_versions(versions))
    compacted = store(
        retained_scores, get_work_folder(spark, "compact-scores", out_dir), ["cohort"]
    )

    def count_by_cohort(version_summary: DataFrame, suffix: str) -> DataFrame:
        return version_summary.groupBy("cohort").agg(
            F.sum("rows").alias(f"rows_{suffix}"),
            count("*").alias(f"versions_{suffix}"),
        )

    counts_after = count_by_cohort(
        summarize_versions_by_cohort(compacted, settings), "after"
    )
    return (
        count_by_cohort(versions, "before")
        .join(counts_after, "cohort", "left")
        .fillna(0)
        .select(
            "cohort", "rows_before", "rows_after", "versions_before", "versions_after"
        )
    )
