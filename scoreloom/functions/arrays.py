"""Small helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, size


def array_count(values: Column | str) -> Column:
    """Return the array length as a ``bigint``, consistent with other counts."""
    return size(values).cast("long")


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
