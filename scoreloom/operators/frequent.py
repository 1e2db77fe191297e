"""Heavy-hitter detection: find keys that account for a large fraction of a table's rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


def find_heavy_hitters(df: DataFrame, key_col: str, min_fraction: float) -> DataFrame:
    """Return the keys that account for more than ``min_fraction`` of the rows, ignoring null keys.

    Partial aggregation means a hot key is shuffled only once per task. Returns ``key_value``,
    ``estimated_rows`` and ``total_rows``; despite the column name, both counts are exact.
    """
    keys_df = df.select(col(key_col).alias("key_value")).dropna()
    return (
        keys_df.groupBy("key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", keys_df.agg(count("*")).scalar())
        .filter(col("estimated_rows") > min_fraction * col("total_rows"))
    )
