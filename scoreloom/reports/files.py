"""Content and data quality reports for the coded extract files and their lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    struct,
    when,
)

from scoreloom.functions.fields import MISSING, is_number
from scoreloom.functions.file_names import is_extract, parse_extract_name
from scoreloom.functions.times import truncate_stamp_to_day, stamp
from scoreloom.operators.classify import collect_allowed_codes
from scoreloom.plans.archive import count_values_per_code
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.extracts import ExtractSet, absent_codes, count_code_fields
from scoreloom.sources.folders import get_work_folder
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import ParquetTables


def read_extract_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read all numeric cells from the extract files, regardless of each file's header layout."""
    return ExtractSet.from_lines(
        ParquetTables(spark, data_dir)["extract_lines"], settings
    ).cells()


def validate_extract_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Count records and data quality issues per file, and quarantine malformed lines."""
    tables = ParquetTables(spark, data_dir)
    extracts = ExtractSet.from_lines(tables["extract_lines"], settings)
    StoredTable(get_work_folder(spark, "bad-lines", out_dir)).overwrite(
        extracts.bad_lines()
    )

    invalid_cell_count = count_code_fields(
        lambda field: ~field.isin(*MISSING) & ~is_number(field)
    )
    has_user_id = col("user_id").isNotNull()
    record_counts = (
        extracts.records()
        .withColumn("junk", invalid_cell_count)
        .groupBy("file_name", "user_id")
        .agg(count("*").alias("lines"), F.sum("junk").alias("junk"))
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("records"),
            F.sum(when(~has_user_id, col("lines"))).alias("null_users"),
            count_if(has_user_id & (col("lines") > 1)).alias("repeated_users"),
            F.sum("junk").alias("junk_cells"),
        )
    )
    allowed_codes = collect_allowed_codes(tables["keep_list"])
    missing_code_counts = extracts.headers.select(
        "file_name", size(absent_codes(allowed_codes)).alias("absent_kept_codes")
    )
    file_stats = (
        tables["extract_lines"]
        .groupBy("file_name")
        .agg(count("*").alias("line_count"), count_if(col("line_no") > 1).alias("body"))
        .withColumn("is_extract", is_extract(col("file_name"), settings.file_prefix))
        .join(record_counts, "file_name", "left")
        .fillna(0)
        .join(missing_code_counts, "file_name", "left")
        .fillna(len(allowed_codes))
        .withColumn("bad_lines", col("body") - col("records"))
    )
    metric_columns = [
        "records",
        "bad_lines",
        "null_users",
        "repeated_users",
        "junk_cells",
        "absent_kept_codes",
    ]
    return file_stats.select(
        "file_name",
        "is_extract",
        "line_count",
        *(
            when(col("is_extract"), col(name).cast("long")).alias(name)
            for name in metric_columns
        ),
    )


def extract_name_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the time range in each extract's name with the update times of its records."""
    extracts = ExtractSet.from_lines(
        ParquetTables(spark, data_dir)["extract_lines"], settings
    )
    start, end = parse_extract_name(col("file_name"), settings.file_prefix)
    time_ranges = (
        extracts.records()
        .withColumn("stamp", stamp(col("last_update")))
        .groupBy("file_name")
        .agg(
            truncate_stamp_to_day(F.min("stamp")).alias("data_start"),
            F.max("stamp").alias("data_end"),
            count_if(col("stamp").isNull()).alias("undated"),
            count_if(~col("stamp").between(start, end)).alias("outside"),
        )
    )
    files = extracts.lines.select("file_name").distinct()
    return (
        files.withColumns({"name_start": start, "name_end": end})
        .join(time_ranges, "file_name", "left")
        .fillna(0)
        .withColumn(
            "agrees", expr("data_start <=> name_start AND data_end <=> name_end")
        )
    )


def validate_lookups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each code for consistency across the dictionary, keep list and extract files."""
    tables = ParquetTables(spark, data_dir)
    extract_counts = (
        count_values_per_code(ExtractSet.from_lines(tables["extract_lines"], settings))
        .groupBy("code")
        .agg(count("*").alias("files"), F.sum("filled").alias("cells"))
    )
    dictionary_counts = (
        tables["code_dictionary"]
        .dropna(subset="code")
        .groupBy("code")
        .agg(
            count("*").alias("dictionary_rows"),
            count_distinct(struct("category", "subcategory")).alias("labels"),
        )
    )
    allowed_codes = (
        tables["keep_list"].dropna().distinct().withColumn("kept", lit(True))
    )
    status = (
        when(col("files") == 0, "not_in_files")
        .when(
            ~col("kept") & ~col("code").startswith(settings.demographic_prefix),
            "ignored",
        )
        .when(col("dictionary_rows") == 0, "unmapped")
        .when(col("labels") > 1, "many_labels")
        .when(col("dictionary_rows") > 1, "repeated")
        .otherwise("ok")
    )
    codes = allowed_codes.join(dictionary_counts, "code", "full").join(
        extract_counts, "code", "full"
    )
    return codes.fillna(0).fillna(False).withColumn("status", status)
