"""Row filters that implement the extract's business rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, col, isnan

from scoreloom.functions.names import attribute_name
from scoreloom.settings import Settings


def filter_cohort(
    scores: DataFrame, start_date: str, end_date: str | None = None
) -> DataFrame:
    """Filter scores to a single cohort date or an inclusive date range."""
    return scores.filter(col("cohort").between(start_date, end_date or start_date))


def in_family(pattern: str) -> Column:
    """Return a predicate that matches ``parent_name`` against a LIKE pattern."""
    return col("parent_name").like(pattern)


def include_family(scores: DataFrame, pattern: str) -> DataFrame:
    """Keep scores whose family matches ``pattern``."""
    return scores.filter(in_family(pattern))


def exclude_family(scores: DataFrame, pattern: str) -> DataFrame:
    """Drop scores whose family matches ``pattern`` or whose ``parent_name`` is null."""
    return scores.filter(~in_family(pattern))


def named_scores(scores: DataFrame) -> DataFrame:
    """Keep scores that have a full name and a value, and add the full name as ``attribute``."""
    is_complete = "parent_name IS NOT NULL AND name IS NOT NULL AND value IS NOT NULL"
    return scores.filter(is_complete).withColumn("attribute", attribute_name())


def filter_public_scores(scores: DataFrame, settings: Settings) -> DataFrame:
    """Return the named scores that can be shared externally, excluding the private family."""
    return exclude_family(named_scores(scores), settings.private_family)


def filter_tenant(df: DataFrame, tenant: str) -> DataFrame:
    """Filter profiles or brands to those whose ``application`` is ``tenant``."""
    return df.filter(col("application") == tenant)


def filter_valid_keys(links: DataFrame, settings: Settings) -> DataFrame:
    """Keep links dated after the cutoff whose key is long enough to rule out a placeholder."""
    return links.filter(
        (char_length("foreign_key") > settings.key_longer_than)
        & (col("cohort_day") > settings.linked_after)
    )


def distinct_valid_links(links: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct (``foreign_key``, ``profile_id``) pairs among the valid links."""
    return (
        filter_valid_keys(links, settings)
        .select("foreign_key", "profile_id")
        .distinct()
    )


def filter_threshold(scores: DataFrame, minimum: float) -> DataFrame:
    """Keep scores of at least ``minimum``. NaN is excluded, although Spark sorts it highest."""
    return scores.filter((col("value") >= minimum) & ~isnan("value"))
