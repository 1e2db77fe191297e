"""Brand votes as a change log: a vote is in effect until the profile's next vote on that brand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    max_by,
    rank,
    struct,
)

from scoreloom.functions.names import vote_name
from scoreloom.operators.filters import filter_tenant
from scoreloom.operators.joins import join_lookup
from scoreloom.operators.snapshots import VERSION_KEYS
from scoreloom.runtime import materialize
from scoreloom.settings import Settings
from scoreloom.sources.tables import Tables

VOTE_KEYS = ["profile_id", "brand_id"]


class AmbiguousBrandError(ValueError):
    """A tenant has multiple names for one brand id, so its votes cannot map to a single column."""


def get_distinct_brands(brands: DataFrame, tenant: str) -> DataFrame:
    """Return the tenant's distinct brands as ``brand_id`` and ``column_name``.

    Raises:
        AmbiguousBrandError: If an id has multiple names, even if it has no votes.
    """
    # Wrap the name in a struct so that min and max do not ignore nulls.
    name_struct = struct("name")
    brand_names = materialize(
        filter_tenant(brands, tenant)
        .groupBy("brand_id")
        .agg(F.min(name_struct).alias("lowest"), F.max(name_struct).alias("highest"))
        .withColumn("column_name", vote_name("lowest.name"))
    )
    if conflict := brand_names.filter("lowest <> highest").first():
        raise AmbiguousBrandError(
            f"Brand {conflict.brand_id} of {tenant!r} is named both "
            f"{conflict.lowest.name!r} and {conflict.highest.name!r}"
        )
    return brand_names.select("brand_id", "column_name")


def get_brand_ids(brands: DataFrame, tenant: str) -> DataFrame:
    """Return the tenant's distinct brand ids."""
    return filter_tenant(brands, tenant).select("brand_id").distinct()


def filter_to_tenant_brands(
    votes: DataFrame, brands: DataFrame, tenant: str
) -> DataFrame:
    """Keep only votes on the tenant's brands."""
    return votes.join(filter_tenant(brands, tenant), "brand_id", "left_semi")


def get_tenant_votes(tables: Tables, settings: Settings) -> DataFrame:
    """Return the full vote history for the tenant's brands."""
    return filter_to_tenant_brands(
        tables["brand_votes"], tables["brands"], settings.tenant
    )


def aggregate_vote_events(votes: DataFrame) -> DataFrame:
    """Return one row per profile, brand and update time, averaging simultaneous votes."""
    return votes.groupBy(*VOTE_KEYS, "update_id").agg(avg("vote").alias("vote"))


def standing_votes(votes: DataFrame) -> DataFrame:
    """Return the latest vote and its time per profile and brand. A null vote retracts earlier ones."""
    latest_votes = _get_latest_values(
        aggregate_vote_events(votes), VOTE_KEYS, "update_id", ["vote"]
    )
    return latest_votes.filter(col("vote").isNotNull())


def votes_as_of(versions: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the votes in effect at each score version, using a backward as-of join that keeps ties.

    Duplicate rows are collapsed and counted in ``copies``. Each task keeps only its own latest rows
    before the shuffle, so this scales to long vote histories.
    """
    grouped_votes = _join_prior_votes(versions, votes).groupBy(
        *VERSION_KEYS, "brand_id", "vote_update_id", "vote"
    )
    latest_first = Window.partitionBy(*VERSION_KEYS, "brand_id").orderBy(
        desc("vote_update_id")
    )
    ranked_votes = grouped_votes.agg(
        count("*").alias("copies"), rank().over(latest_first).alias("place")
    )
    return ranked_votes.filter("place = 1").drop("place")


def vote_totals_as_of(versions: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute ``vote_sum`` and ``vote_count`` of the non-null ``votes_as_of`` rows in one scan."""
    group_keys = [*VERSION_KEYS, "brand_id"]
    totals = (
        _join_prior_votes(versions, votes)
        .groupBy(*group_keys, "vote_update_id")
        .agg(F.sum("vote").alias("vote_sum"), count("vote").alias("vote_count"))
    )
    latest_totals = _get_latest_values(
        totals, group_keys, "vote_update_id", ["vote_sum", "vote_count"]
    )
    return latest_totals.filter(col("vote_count") > 0)


def join_votes_to_keys(
    votes: DataFrame, keys: DataFrame, brands: DataFrame
) -> DataFrame:
    """Join votes to ``keys`` on version, including the columns of ``brands``.

    Each version's votes are collected into one array, bounded by its votes in effect. A profile
    shared by many keys is then a hot key on one side only, which ``join_lookup`` need not shuffle.
    """
    brand_votes = votes.join(brands, "brand_id")
    vote_struct = struct(
        *(name for name in brand_votes.columns if name not in VERSION_KEYS)
    )
    votes_by_version = brand_votes.groupBy(*VERSION_KEYS).agg(
        collect_list(vote_struct).alias("votes")
    )
    return join_lookup(keys, votes_by_version, VERSION_KEYS).select(
        *keys.columns, inline("votes")
    )


def _join_prior_votes(versions: DataFrame, votes: DataFrame) -> DataFrame:
    """Join each version to its profile's votes at or before it. Assumes few versions per profile."""
    profile_versions = versions.groupBy("profile_id").agg(
        collect_set("update_id").alias("versions")
    )
    return (
        join_lookup(
            votes.withColumnRenamed("update_id", "vote_update_id"),
            profile_versions,
            ["profile_id"],
        )
        .withColumn("update_id", explode("versions"))
        .filter(col("vote_update_id") <= col("update_id"))
        .drop("versions")
    )


def _get_latest_values(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the values at each group's maximum ``time_col``, which must be unique in the group."""
    return df.groupBy(*keys).agg(
        F.max(time_col).alias(time_col),
        *(max_by(name, time_col).alias(name) for name in value_cols),
    )
