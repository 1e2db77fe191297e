"""Views over the two reporting tables, shared by the audience jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from scoreloom.functions.names import interest_name

NO_VALUE = "(none)"


def get_user_interests(user_categories: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``interest`` for rows with a non-null category, keeping duplicates."""
    labelled = user_categories.filter(col("category").isNotNull())
    return labelled.select("user_id", interest_name().alias("interest"))


def get_distinct_user_categories(user_categories: DataFrame) -> DataFrame:
    """Return distinct pairs of ``user_id`` and non-null interest ``category``."""
    labelled = user_categories.filter(col("category").isNotNull())
    return labelled.select("user_id", "category").distinct()


def get_demographic_memberships(user_demographics: DataFrame) -> DataFrame:
    """Return each user's demographic groups: every ``category`` with a non-null ``subcategory``."""
    return user_demographics.filter(col("subcategory").isNotNull())


def get_demographic_label(user_demographics: DataFrame, category: str) -> DataFrame:
    """Return ``user_id`` and ``subcategory`` for users with a label in the given category."""
    return (
        get_demographic_memberships(user_demographics)
        .filter(col("category") == category)
        .drop("category")
    )


def get_age_and_gender(user_demographics: DataFrame) -> DataFrame:
    """Pivot each user's ``age`` and ``gender`` labels into columns, null where missing."""
    return user_demographics.groupBy("user_id").agg(
        *(
            F.max(when(col("category") == category, col("subcategory"))).alias(category)
            for category in ("age", "gender")
        )
    )
