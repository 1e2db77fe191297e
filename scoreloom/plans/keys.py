"""Build the key set: the customers to include in an extract and the profile version for each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scoreloom.functions.times import format_epoch_ms
from scoreloom.operators.filters import (
    filter_cohort,
    filter_tenant,
    filter_valid_keys,
    include_family,
)
from scoreloom.operators.identity import (
    join_external_keys,
    join_profiles,
    get_latest_update,
    resolve_identity,
)
from scoreloom.operators.joins import join_lookup
from scoreloom.operators.merge import distinct_keys, keep_matching
from scoreloom.operators.ordered import number_rows
from scoreloom.operators.sharding import (
    with_shard_file_names,
    compute_shard_bounds,
    plan_shards,
    with_shard_no,
)
from scoreloom.runtime import materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.folders import get_work_folder
from scoreloom.sources.stored import store
from scoreloom.sources.tables import ParquetTables, Tables


def get_candidate_pairs(
    scores: DataFrame,
    tables: Tables,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join the tenant's profiles with demographic changes in ``scores`` to valid external keys."""
    latest_updates = get_latest_update(
        include_family(scores, settings.trigger_family), group_cols
    )
    tenant_profiles = join_profiles(
        latest_updates, filter_tenant(tables["profiles"], settings.tenant)
    )
    return join_external_keys(
        tenant_profiles, filter_valid_keys(tables["foreign_keys"], settings)
    )


def build_key_set(
    scores: DataFrame,
    tables: Tables,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return changed customers' ``foreign_key``, ``profile_id``, ``creation`` and ``update_id``."""
    return resolve_identity(
        materialize(get_candidate_pairs(scores, tables, settings, group_cols)),
        group_cols,
    )


def build_daily_key_set(
    tables: Tables, settings: Settings, days: int = 1, cohorts: Sequence[str] = ()
) -> DataFrame:
    """Build the key set for yesterday, or for the last ``days`` days as a single batch.

    If ``cohorts`` is given, build one key set per listed day instead, identified by ``cohort``.
    """
    if cohorts:
        scores = filter_cohort(tables["profile_scores"], min(cohorts), max(cohorts))
        return build_key_set(
            scores.filter(col("cohort").isin(*cohorts)), tables, settings, ["cohort"]
        )
    scores = filter_cohort(
        tables["profile_scores"], settings.cohort(days), settings.cohort()
    )
    return build_key_set(scores, tables, settings)


def get_backfill_history(tables: Tables) -> DataFrame:
    """Return all score rows for profiles linked to a backfill request, using a single scan."""
    profile_ids = materialize(
        _get_backfill_links(tables).select("profile_id").distinct()
    )
    return materialize(
        join_lookup(tables["profile_scores"], profile_ids, ["profile_id"], "left_semi")
    )


def add_backfill_keys(
    tables: Tables, history: DataFrame, settings: Settings
) -> DataFrame:
    """Combine yesterday's key set with the keys the recipient requested for backfill.

    Requested keys bypass the day, family, tenant and link validity filters. Their profiles use the
    latest version in ``history``, the output of ``get_backfill_history``. The added ``requested``
    column flags these keys.
    """
    latest_profiles = join_profiles(get_latest_update(history), tables["profiles"])
    backfill_pairs = join_external_keys(latest_profiles, _get_backfill_links(tables))
    scores = filter_cohort(tables["profile_scores"], settings.cohort())
    candidate_pairs = get_candidate_pairs(scores, tables, settings).unionByName(
        backfill_pairs
    )
    keys = resolve_identity(materialize(candidate_pairs.distinct()))
    requests = distinct_keys(tables["backfill_requests"], ["foreign_key"])
    flagged_keys = keys.join(
        requests.withColumn("requested", lit(True)), "foreign_key", "left"
    )
    return flagged_keys.fillna({"requested": False})


def changed_keys(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the key set of the customers whose demographics changed yesterday."""
    keys = build_daily_key_set(ParquetTables(spark, data_dir), settings)
    return store(keys, get_work_folder(spark, "keys", out_dir))


def catch_up_keys(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 8,
) -> DataFrame:
    """Build a single key set spanning several days to catch up after missed runs."""
    return build_daily_key_set(ParquetTables(spark, data_dir), settings, days)


def backfill_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return yesterday's key set plus the requested backfill keys at their latest version."""
    tables = ParquetTables(spark, data_dir)
    return add_backfill_keys(tables, get_backfill_history(tables), settings)


def assign_shards(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target_rows: int = 20,
) -> DataFrame:
    """Split yesterday's key set into equal-sized key ranges and assign each a file name."""
    keys = (
        build_daily_key_set(ParquetTables(spark, data_dir), settings)
        .drop("creation")
        .distinct()
    )
    numbered_df, row_count = number_rows(keys, ["foreign_key", "profile_id"])
    sharded_df = with_shard_no(
        numbered_df, plan_shards(row_count, target_rows)
    ).withColumn("last_update", format_epoch_ms(col("update_id"), settings.time_zone))
    assignments = sharded_df.join(
        with_shard_file_names(compute_shard_bounds(sharded_df), settings), "shard_no"
    )
    return assignments.selectExpr(
        "foreign_key", "profile_id", "row_no", "shard_no", "coded_name AS file_name"
    )


def _get_backfill_links(tables: Tables) -> DataFrame:
    return keep_matching(
        tables["foreign_keys"], tables["backfill_requests"], ["foreign_key"]
    )
