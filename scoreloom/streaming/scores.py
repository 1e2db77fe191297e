"""Streaming jobs for score rows: deduplicated history, daily key sets and current scores."""

from collections import Counter
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    grouping,
    lit,
    struct,
    when,
)

from scoreloom.functions.names import attribute_name
from scoreloom.functions.times import cohort_date, utc_day
from scoreloom.operators.filters import in_family
from scoreloom.operators.identity import get_latest_update, resolve_identity
from scoreloom.operators.joins import join_lookup
from scoreloom.operators.merge import find_new_rows
from scoreloom.operators.ordered import hour_bucket
from scoreloom.operators.partitions import clustered
from scoreloom.operators.snapshots import VERSION_KEYS, round_mean_score
from scoreloom.operators.spans import in_spans, time_spans
from scoreloom.plans.keys import get_candidate_pairs
from scoreloom.runtime import create_local_df, materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.stored import KeyedTable, StoredTable
from scoreloom.streaming.jobs import StreamJob


class ScoreIngestStream(StreamJob):
    """Appends deduplicated score rows to ``scores``, a table partitioned by cohort.

    Each batch is deduplicated only against stored rows in the same cohorts and time ranges.
    """

    inputs = ("profile_scores",)

    @cached_property
    def scores(self) -> StoredTable:
        return StoredTable(
            self.folder / "scores", ["cohort"], ["update_id"], is_arranged=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.scores.has_batch(batch_id):
            return
        if self.scores.exists():
            cohort_counts, spans = _summarize_batch(batch)
            overlaps_batch = col("cohort").isin(list(cohort_counts)) & in_spans(
                "update_id", spans
            )
            stored_df = self.scores.read().filter(overlaps_batch)
            cohort_counts += _count_rows_by_cohort(stored_df)
        else:
            stored_df = batch.limit(0)
            cohort_counts = _count_rows_by_cohort(batch)
        new_scores_df = find_new_rows(
            batch,
            stored_df,
            along=["cohort", "update_id", "profile_id"],
            sizes=cohort_counts,
        )
        self.scores.append(new_scores_df, batch_id)


class KeySetStream(StreamJob):
    """Maintains the daily key sets in ``keys``. A small batch rewrites only the affected keys.

    Each resolved row retains its key's earliest creation time, so resolving the stored rows together
    with a batch's candidates gives the same result as resolving all candidates at once.
    """

    inputs = ("profile_scores",)

    @cached_property
    def keys(self) -> KeyedTable:
        return KeyedTable(self.folder / "keys", ["cohort", "foreign_key"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.keys.has_batch(batch_id):
            return
        candidates_df = materialize(
            get_candidate_pairs(batch, self.tables, self.settings, ["cohort"])
        )
        self.keys.merge(
            candidates_df,
            lambda df: resolve_identity(df, ["cohort"]).distinct(),
            batch_id,
        )


class CurrentScoresStream(StreamJob):
    """Maintains each profile's current snapshot in ``current``, even when a version spans batches.

    ``totals`` holds sums and counts for the current version and for all later ones, since any of
    those becomes current as soon as its first demographics row arrives.
    """

    inputs = ("profile_scores",)

    @cached_property
    def totals(self) -> KeyedTable:
        return KeyedTable(self.folder / "totals", ["profile_id"])

    @cached_property
    def current(self) -> KeyedTable:
        return KeyedTable(self.folder / "current", ["profile_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.totals.has_batch(batch_id):
            self.totals.merge(
                self._as_totals(batch), _aggregate_active_totals, batch_id
            )
        if self.current.has_batch(batch_id):
            return
        changed_df = self.totals.last_written().filter("is_current")
        snapshot_df = changed_df.filter(col("attribute").isNotNull()).select(
            "profile_id",
            "attribute",
            "update_id",
            round_mean_score(expr("total / rows")).alias("value"),
        )
        if self.totals.state.newest is None:
            self.current.overwrite(snapshot_df, batch_id)
        else:
            changed_profiles_df = changed_df.select("profile_id").distinct()
            self.current.replace(snapshot_df, batch_id, also_clear=changed_profiles_df)

    def _as_totals(self, batch: DataFrame) -> DataFrame:
        """Convert each batch row to a partial aggregate. Null or private scores get a null attribute."""
        is_usable = col("value").isNotNull() & ~in_family(self.settings.private_family)
        return batch.select(
            *VERSION_KEYS,
            when(is_usable, attribute_name()).alias("attribute"),
            col("value").alias("total"),
            lit(1).alias("rows"),
            in_family(self.settings.trigger_family).alias("is_current"),
        )


def stream_ingest_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the score rows into a deduplicated table, and return counts per cohort."""
    stored_df = ScoreIngestStream.replayed(
        spark, data_dir, settings, out_dir
    ).scores.read()
    is_late = utc_day(col("update_id")) < cohort_date(col("cohort"))
    return (
        stored_df.groupBy("cohort", *VERSION_KEYS)
        .count()
        .groupBy("cohort")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("profile_id").alias("profile_count"),
            count("*").alias("version_count"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_rows"),
        )
    )


def stream_changed_keys(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the score rows into the daily key sets, and return the key sets."""
    return KeySetStream.replayed(spark, data_dir, settings, out_dir).keys.read()


def stream_current_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the score rows into the current scores table, and summarize each profile's snapshot."""
    current_df = CurrentScoresStream.replayed(
        spark, data_dir, settings, out_dir
    ).current.read()
    return current_df.groupBy(*VERSION_KEYS).agg(
        count("*").alias("attribute_count"),
        F.min(struct(-col("value"), "attribute")).attribute.alias("top_attribute"),
        F.max("value").alias("top_value"),
    )


def _count_rows_by_cohort(scores_df: DataFrame) -> Counter:
    return Counter(dict(scores_df.groupBy("cohort").count().collect()))


def _summarize_batch(batch: DataFrame) -> tuple[Counter, list[tuple[int, int]]]:
    """Compute the batch's row count per cohort and its ``time_spans`` in a single scan."""
    totals = (
        batch.groupBy("cohort", hour_bucket("update_id").alias("hour"))
        .agg(
            *map(
                expr,
                ["count(*) AS rows", "min(update_id) AS low", "max(update_id) AS high"],
            )
        )
        # Collect only one row per cohort and one per hour, rather than every combination.
        .groupingSets([["cohort"], ["hour"]], "cohort", "hour")
        .agg(
            grouping("hour").alias("is_cohort"),
            F.sum("rows").alias("rows"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .collect()
    )
    cohort_counts = Counter({row.cohort: row.rows for row in totals if row.is_cohort})
    time_bounds = [
        (timestamp,)
        for row in totals
        if not row.is_cohort
        for timestamp in (row.low, row.high)
    ]
    time_bounds_df = create_local_df(
        batch.sparkSession, time_bounds, "update_id bigint"
    )
    return cohort_counts, time_spans(time_bounds_df, "update_id")


def _aggregate_active_totals(totals: DataFrame) -> DataFrame:
    """Aggregate the totals for each profile's current and later versions.

    Active versions are selected from a per-version summary, so the scores are shuffled only once.
    """
    versions_df = totals.groupBy(*VERSION_KEYS).agg(
        bool_or("is_current").alias("triggers")
    )
    versions_df = materialize(versions_df)
    current_versions_df = get_latest_update(versions_df.filter("triggers")).toDF(
        "profile_id", "newest"
    )
    active_versions_df = (
        join_lookup(versions_df, current_versions_df, ["profile_id"], "left")
        .filter("newest IS NULL OR update_id >= newest")
        .selectExpr(*VERSION_KEYS, "update_id <=> newest AS is_current")
    )
    return (
        clustered(totals.drop("is_current"), VERSION_KEYS)
        .join(active_versions_df.hint("shuffle_hash"), VERSION_KEYS)
        .groupBy(*VERSION_KEYS, "attribute", "is_current")
        .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    )
