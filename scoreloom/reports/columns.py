"""Column profiling and schema drift reports for the wide extract's fixed column list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    posexplode,
    when,
)

from scoreloom.operators.filters import filter_public_scores
from scoreloom.operators.reshape import WideLayout
from scoreloom.operators.votes import get_distinct_brands
from scoreloom.plans.extract import extract_rows
from scoreloom.plans.keys import build_daily_key_set
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.tables import ParquetTables


def extract_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fill rate and value range of each score and vote column in yesterday's extract."""
    tables = ParquetTables(spark, data_dir)
    layout = WideLayout.from_table(tables["extract_columns"])
    column_stats = (
        extract_rows(build_daily_key_set(tables, settings), tables, layout, settings)
        .select(posexplode("cells").alias("position", "value"))
        .groupBy("position")
        .agg(
            count("value").alias("filled"),
            (count("value") / count("*")).alias("fill_rate"),
            count_if(col("value") > 0).alias("positive"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )
    column_profile = (
        layout.cell_columns(spark)
        .join(column_stats, "position", "left")
        .drop("position")
    )
    return column_profile.fillna({"filled": 0, "positive": 0})


def column_list_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find attributes and brands missing from the column list, and listed columns with no data."""
    tables = ParquetTables(spark, data_dir)
    expected_columns = WideLayout.from_table(tables["extract_columns"]).cell_columns(
        spark
    )
    scores = filter_public_scores(tables["profile_scores"], settings)
    brands = get_distinct_brands(tables["brands"], settings.tenant).dropna()
    votes = tables["brand_votes"].dropna(subset="vote").join(brands, "brand_id")

    # Count distinct profiles only for unlisted columns, so that partial aggregation can collapse
    # the rows of listed columns, which make up most of the data.
    unlisted_profile_id = when(col("column_no").isNull(), col("profile_id"))
    observed_columns = (
        scores.withColumnRenamed("attribute", "column_name")
        .unionByName(votes, allowMissingColumns=True)
        .join(expected_columns, "column_name", "left")
        .groupBy("column_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct(unlisted_profile_id).alias("profile_count"),
            F.min("update_id").alias("first_update_id"),
        )
    )
    status = when(isnull("column_no"), "unlisted").when(isnull("row_count"), "unfilled")
    return (
        observed_columns.join(expected_columns, "column_name", "full")
        .select(
            "column_name",
            status.alias("status"),
            "row_count",
            "profile_count",
            "first_update_id",
        )
        .filter(col("status").isNotNull())
        .fillna({"row_count": 0, "profile_count": 0})
    )
