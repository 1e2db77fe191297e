"""The input tables and their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.runtime import apply_tuning_defaults
from scoreloom.sources.folders import Folder
from scoreloom.sources.stored import StoredTable

SCHEMAS = {
    "profiles": "profile_id string, creation bigint, application string",
    "profile_scores": (
        "profile_id string, update_id bigint, cohort string, "
        "parent_name string, name string, value double"
    ),
    "foreign_keys": "foreign_key string, profile_id string, cohort_day string",
    "brand_votes": "profile_id string, brand_id bigint, update_id bigint, vote double",
    "brands": "brand_id bigint, name string, application string",
    "backfill_requests": "foreign_key string",
    "extract_columns": "column_no bigint, column_name string",
    "extract_lines": "file_name string, line_no bigint, line string",
    "code_dictionary": "code string, category string, subcategory string",
    "keep_list": "code string",
    "code_columns": "code string, column_name string",
    "user_demographics": "user_id string, category string, subcategory string",
    "user_categories": "user_id string, category string, subcategory string",
}
SOURCE_TABLES = ("profiles", "profile_scores", "foreign_keys", "brand_votes", "brands")

# Jobs look up their inputs by table name, from a folder, a database or a plain dict of DataFrames.
Tables = Mapping[str, DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


class ParquetTables(dict):
    """A mapping that lazily loads ``<folder>/<name>.parquet`` with the table's declared schema.

    Falls back to a ``StoredTable`` at ``<folder>/<name>``, such as an ingested source table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark = spark
        self.folder = Folder(spark, folder)
        apply_tuning_defaults(spark)

    def __missing__(self, name: str) -> DataFrame:
        parquet_name = f"{name}.parquet"
        if self.folder.has(name) and not self.folder.has(parquet_name):
            self[name] = check_schema(StoredTable(self.folder / name).read(), name)
        else:
            self[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.folder.file(parquet_name)
            )
        return self[name]


def column_names(name: str) -> list[str]:
    """Return the column names in a table's declared schema."""
    return [column.split()[0] for column in SCHEMAS[name].split(",")]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the schema of table ``name`` and select the declared columns.

    Raises:
        SchemaMismatchError: If a declared column is missing or has the wrong data type.
    """
    actual_types = dict(df.dtypes)
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatchError(f"{name}: {'; '.join(errors)}")
    return df.select(*expected_schema.names)


def read_lookup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read and validate a lookup table from CSV with a header, Parquet, or a stored table."""
    if path.endswith(".csv"):
        df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    elif (table := StoredTable(Folder(spark, path))).exists():
        df = table.read()
    else:
        df = spark.read.parquet(path)
    return check_schema(df.toDF(*(column.lower() for column in df.columns)), name)
