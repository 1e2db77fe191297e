"""Identity resolution: map changed profiles to customers.

A customer, identified by an external key, may have several profiles, and a profile may be linked
to several keys. ``by`` lists grouping columns, such as the cohort; each group is resolved separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.joins import prepare_for_skew_join


def get_latest_update(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest ``update_id`` for each profile in ``scores``."""
    return scores.groupBy(*by, "profile_id").agg(F.max("update_id").alias("update_id"))


def join_profiles(versions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join to ``profiles`` to add ``creation``, dropping unknown profiles."""
    return versions.join(profiles.select("profile_id", "creation"), "profile_id")


def join_external_keys(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``foreign_key``, producing one row per link. Profiles without links are dropped."""
    return prepare_for_skew_join(versions).join(
        links.select("profile_id", "foreign_key"), "profile_id"
    )


def compute_key_lifespan(
    linked_profiles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each key's earliest ``creation`` and latest ``update_id`` across its profiles."""
    return linked_profiles.groupBy(*by, "foreign_key").agg(
        F.min("creation").alias("creation"), F.max("update_id").alias("update_id")
    )


def resolve_identity(linked_profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each key's most recently updated profile, with the key's earliest ``creation``.

    Ties are all kept. Uses an aggregate and a join rather than a window, because a placeholder key
    can be shared by millions of profiles and a window would sort them in one task.
    """
    lifespans = compute_key_lifespan(linked_profiles, by)
    latest_profiles = linked_profiles.drop("creation").join(
        lifespans, [*by, "foreign_key", "update_id"]
    )
    return latest_profiles.select(
        *by, "foreign_key", "profile_id", "creation", "update_id"
    )
