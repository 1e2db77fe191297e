"""Combine, deduplicate and drop empty columns from coded extracts with differing headers."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    get,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from scoreloom.functions.fields import is_number, number_or_null, text_or_null
from scoreloom.functions.file_names import recency
from scoreloom.operators.ordered import first_per_group
from scoreloom.operators.reshape import quote_identifier
from scoreloom.runtime import (
    MAX_COLUMNS,
    collect_bounded,
    constant,
    materialize,
    run_concurrently,
    session_setting,
)
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.csv_files import read_quoted_csv, write_quoted_csv
from scoreloom.sources.extracts import (
    ExtractSet,
    count_code_fields,
    resolve_extract_folder,
    identity_columns,
    write_extracts,
)
from scoreloom.sources.folders import get_work_folder
from scoreloom.sources.stored import StoredTable, store
from scoreloom.sources.tables import ParquetTables


def get_all_columns(extracts: ExtractSet) -> list[str]:
    """Return all columns of the usable files in first-seen order, with files sorted by name."""
    first_files = extracts.files.groupBy("layout").agg(
        F.min("file_name").alias("file_name")
    )
    first_seen = (
        extracts.layouts.filter("is_usable")
        .join(first_files, "layout")
        .select("file_name", posexplode("columns").alias("place", "name"))
        .groupBy("name")
        .agg(F.min(struct("file_name", "place")).alias("first"))
    )
    column_rows = collect_bounded(first_seen, MAX_COLUMNS, "extract columns")
    names = [
        column.name for column in sorted(column_rows, key=lambda column: column.first)
    ]
    return names or [extracts.settings.user_column]


def align_to_columns(extracts: ExtractSet, columns: Sequence[str]) -> ExtractSet:
    """Return the extracts with ``places`` holding the header index of each of ``columns``."""
    target_columns = constant(list(columns), "array<string>")
    positions = transform(
        target_columns, lambda name: array_position("columns", name).cast("int") - 1
    )
    return replace(extracts, layouts=extracts.layouts.withColumn("places", positions))


def records_to_wide(
    records: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Expand aligned records into string columns, with null where the source file lacks a column."""
    aligned_df = records.withColumn(
        "aligned", transform("places", lambda position: get("fields", position))
    )
    select_exprs = [
        f"aligned[{position}] AS {quote_identifier(name)}"
        for position, name in enumerate(columns)
    ]
    return aligned_df.selectExpr(*select_exprs, *extra_cols)


def write_compiled_csv(extracts: ExtractSet, path: str) -> list[str]:
    """Write all records as one quoted CSV dataset, aligned by column name, and return its header."""
    columns = get_all_columns(extracts)
    # Codes that differ only in case are different columns.
    with session_setting(
        extracts.lines.sparkSession, "spark.sql.caseSensitive", "true"
    ):
        write_quoted_csv(
            records_to_wide(align_to_columns(extracts, columns).records(), columns),
            path,
        )
    return columns


def describe_compiled(
    spark: SparkSession, path: str, columns: Sequence[str], settings: Settings
) -> DataFrame:
    """Return each compiled record's user, timestamps, value count and highest-scoring code."""
    fields = {name: f"field_{position}" for position, name in enumerate(columns)}
    compiled_df = read_quoted_csv(
        spark, path, ", ".join(f"{field} string" for field in fields.values())
    )
    identity_cols = identity_columns(settings)
    codes = sorted(fields.keys() - identity_cols.values())
    raw_values = expr(
        f"CAST(array({', '.join(fields[code] for code in codes)}) AS array<string>)"
    )
    parsed_df = compiled_df.select(
        *(
            text_or_null(expr(fields.get(name, "CAST(NULL AS string)"))).alias(alias)
            for alias, name in identity_cols.items()
        ),
        transform(raw_values, number_or_null).alias("values"),
    )
    top_position = array_position("values", array_max("values")).cast("int") - 1
    return parsed_df.select(
        *identity_cols,
        size(array_compact("values")).cast("long").alias("filled_cells"),
        get(constant(codes, "array<string>"), top_position).alias("top_code"),
        array_max("values").alias("top_value"),
    )


def latest_records(extracts: ExtractSet) -> DataFrame:
    """Return each user's latest record, with counts of their ``records`` and ``files``.

    Deduplication runs on a narrow index of the records; only the selected records are read again.
    """
    user_records = extracts.records().filter(col("user_id").isNotNull())
    index = materialize(
        user_records.select("user_id", "last_update", "file_name", "line_no")
    )
    latest_first = [
        desc_nulls_last("last_update"),
        recency(col("file_name"), extracts.settings.file_prefix).desc(),
        desc("line_no"),
    ]
    counts = index.groupBy("user_id").agg(
        count("*").alias("records"), count_distinct("file_name").alias("files")
    )
    latest_df = first_per_group(index, ["user_id"], latest_first).join(
        counts, "user_id"
    )
    lines = extracts.lines.join(
        latest_df.drop("user_id", "last_update"), ["file_name", "line_no"]
    )
    return replace(extracts, lines=lines).records()


def count_values_per_code(extracts: ExtractSet) -> DataFrame:
    """Count numeric values per ``file_name`` and code, for files that have records."""
    has_value = (col("text") != "") & is_number(col("text"))
    return (
        extracts.records()
        .select("file_name", posexplode("fields").alias("place", "text"))
        .groupBy("file_name", "place")
        .agg(F.sum(has_value.cast("long")).alias("filled"))
        .join(extracts.headers, "file_name")
        .select("file_name", get("codes", "place").alias("code"), "filled")
        .filter(col("code").isNotNull())
    )


def compile_extracts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Concatenate the extract files under one header and return a summary of each record."""
    work_dir = get_work_folder(spark, "compiled", out_dir)
    inbox = resolve_extract_folder(spark, ParquetTables(spark, data_dir), extract_dir)
    extracts = ExtractSet.from_folder(inbox, settings)
    path = work_dir.next_path("records")
    columns, _ = run_concurrently(
        spark,
        lambda: write_compiled_csv(extracts, path),
        lambda: StoredTable(work_dir / "bad_lines").overwrite(extracts.bad_lines()),
    )
    return describe_compiled(spark, path, columns, settings)


def latest_extract_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Store each user's latest record in one table and return the records' source metadata."""
    extracts = ExtractSet.from_lines(
        ParquetTables(spark, data_dir)["extract_lines"], settings
    )
    columns = get_all_columns(extracts)
    latest_df = latest_records(align_to_columns(extracts, columns))
    value_count = count_code_fields(is_number).alias("filled_cells")
    origin = struct(
        "user_id",
        "file_name",
        "line_no",
        "last_update",
        value_count,
        "records",
        "files",
    )
    wide_df = records_to_wide(
        latest_df.withColumn("_origin", origin),
        _disambiguate_column_names(columns),
        "_origin",
    )
    return store(wide_df, get_work_folder(spark, "latest-records", out_dir)).select(
        "_origin.*"
    )


def drop_empty_columns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Rewrite each extract without its empty code columns and report which columns were kept."""
    extracts = ExtractSet.from_lines(
        ParquetTables(spark, data_dir)["extract_lines"], settings
    )
    value_counts = materialize(count_values_per_code(extracts))
    empty_codes = collect_list(when(col("filled") == 0, col("code"))).alias("empty")
    keep_mask = transform("names", lambda name: ~array_contains("empty", name)).alias(
        "stays"
    )
    files = materialize(
        value_counts.groupBy("file_name")
        .agg(empty_codes)
        .join(extracts.headers, "file_name")
        .select(
            "file_name",
            "layout",
            keep_mask,
            array_except("names", "empty").alias("staying"),
        )
    )
    retained_fields = F.filter("fields", lambda _, position: get("stays", position))
    write_extracts(
        files.select("file_name", col("staying").alias("columns")),
        replace(extracts, files=files).records().withColumn("fields", retained_fields),
        get_work_folder(spark, "slim-extracts", out_dir),
    )
    is_retained = col("filled") > 0
    new_position = when(is_retained, array_position("staying", col("code"))).cast("int")
    return value_counts.join(files, "file_name").select(
        "file_name",
        "code",
        "filled",
        is_retained.alias("kept"),
        new_position.alias("new_column_no"),
    )


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append ``#2``, ``#3``, etc. to column names that are case-insensitive duplicates."""
    name_counts, unique_names = Counter(), []
    for name in names:
        name_counts[name.lower()] += 1
        unique_names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}#{name_counts[name.lower()]}"
        )
    return unique_names
