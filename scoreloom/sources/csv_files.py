"""Readers and writers for the two extract CSV dialects, for datasets whose files share a header.

Wide extracts are comma-separated and quoted only where needed. Coded extracts are
semicolon-separated with every field quoted. Both escape quotes by doubling them, preserve
whitespace and write nulls as empty fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from scoreloom.runtime import create_local_df
from scoreloom.sources.tables import SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_wide_csv(rows: DataFrame, path: str) -> None:
    """Write comma-separated files with headers to a new directory."""
    rows.write.options(**_CSV_OPTIONS).csv(path, emptyValue="")


def write_quoted_csv(rows: DataFrame, path: str) -> None:
    """Write fully quoted, semicolon-separated files with headers to a new directory."""
    rows.write.options(**_CSV_OPTIONS).csv(path, sep=";", quoteAll=True)


def read_wide_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: str
) -> DataFrame:
    """Read comma-separated files, matching columns by position and failing on malformed rows."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        paths, schema, multiLine=True, mode="FAILFAST"
    )


def parse_wide_fields(text: Column, schema: str) -> Column:
    """Parse comma-separated fields into a struct."""
    return from_csv(text, schema, _CSV_OPTIONS)


def read_quoted_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: str
) -> DataFrame:
    """Read semicolon-separated files, matching columns by position and failing on malformed rows."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        paths, schema, sep=";", mode="FAILFAST"
    )


def read_column_list(spark: SparkSession, path: str) -> DataFrame:
    """Build the ``extract_columns`` table from a header-only, comma-separated file."""
    column_names = spark.read.csv(path, escape='"').first()
    return create_local_df(
        spark, list(enumerate(column_names, start=1)), SCHEMAS["extract_columns"]
    )
