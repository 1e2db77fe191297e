"""Naming conventions for attributes, votes and interests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    replace,
    when,
)

DEMOGRAPHIC_PREFIX = "demographics:"
TOPIC_PREFIX = "tags:"
VOTE_PREFIX = "votes:"


def attribute_name(
    parent: Column | str = "parent_name", name: Column | str = "name"
) -> Column:
    """Return ``parent:name``, or null if either part is null."""
    return concat(parent, lit(":"), name)


def vote_name(brand_name: Column | str) -> Column:
    """Return the name of the extract column that holds a brand's votes."""
    return concat(lit(VOTE_PREFIX), lower(brand_name))


def interest_name() -> Column:
    """Return ``category:subcategory``, omitting a null subcategory, or null without a category."""
    return when(col("category").isNotNull(), concat_ws(":", "category", "subcategory"))


def depth(attribute: Column) -> Column:
    """Return the depth of an attribute path, measured as its number of colons."""
    return length(attribute) - length(replace(attribute, lit(":")))
