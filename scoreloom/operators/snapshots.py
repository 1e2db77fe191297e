"""Score snapshots. Each version is a full snapshot: no values carry over from earlier versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, substr

from scoreloom.functions.names import DEMOGRAPHIC_PREFIX
from scoreloom.operators.filters import (
    include_family,
    named_scores,
    filter_public_scores,
)
from scoreloom.operators.identity import get_latest_update
from scoreloom.operators.joins import join_lookup
from scoreloom.operators.ordered import first_per_group
from scoreloom.settings import Settings

VERSION_KEYS = ["profile_id", "update_id"]


def join_snapshot(
    scores: DataFrame, versions: DataFrame, hot_key_source: DataFrame | None = None
) -> DataFrame:
    """Return the score rows for exactly the given distinct versions, regardless of cohort.

    ``join_lookup`` detects hot keys in ``hot_key_source`` if given, otherwise in ``scores``.
    """
    return join_lookup(
        scores,
        versions.select(*VERSION_KEYS),
        VERSION_KEYS,
        "left_semi",
        hot_key_source,
    )


def round_mean_score(mean: Column) -> Column:
    """Round a mean score to nine decimals so that equal means tie regardless of summation order."""
    return F.round(mean, 9)


def get_current_snapshot(
    scores: DataFrame, settings: Settings, prefix: str = ""
) -> DataFrame:
    """Return each profile's public scores at its latest version that has demographics.

    ``prefix``, such as ``tags:``, keeps only the attributes that begin with it.
    Returns ``profile_id``, ``attribute``, ``update_id`` and the mean ``value``.
    """
    latest_versions = get_latest_update(include_family(scores, settings.trigger_family))
    public_scores = filter_public_scores(scores, settings)
    if prefix:
        # The parent_name filter is implied by the attribute filter, but can be pushed down to Parquet.
        family_filter = col("parent_name").startswith(prefix.partition(":")[0])
        public_scores = public_scores.filter(
            family_filter & col("attribute").startswith(prefix)
        )
    return (
        join_snapshot(public_scores, latest_versions)
        .groupBy("profile_id", "attribute", "update_id")
        .agg(round_mean_score(avg("value")).alias("value"))
    )


def get_version_labels(scores: DataFrame) -> DataFrame:
    """Return the top-scoring ``subcategory`` per version and demographic ``category``."""
    demographics = named_scores(scores).filter(
        col("parent_name").startswith(DEMOGRAPHIC_PREFIX)
    )
    top_scores = first_per_group(
        demographics, [*VERSION_KEYS, "parent_name"], [desc("value"), "name"]
    )
    category = substr("parent_name", lit(len(DEMOGRAPHIC_PREFIX) + 1))
    return top_scores.select(
        *VERSION_KEYS, category.alias("category"), col("name").alias("subcategory")
    )
