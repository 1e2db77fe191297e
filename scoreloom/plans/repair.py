"""Repair the coded extracts and build the delivery manifest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_replace,
    row_number,
    substring_index,
    when,
)

from scoreloom.functions.fields import format_quoted_line
from scoreloom.functions.file_names import (
    encrypted_name,
    header_name,
    is_header,
    format_manifest_line,
    manifest_name,
    parse_extract_name,
)
from scoreloom.operators.sharding import compute_batch_bounds
from scoreloom.runtime import run_concurrently
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.extracts import ExtractSet, resolve_extract_folder
from scoreloom.sources.folders import Folder, open_day_folder, get_work_folder
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import ParquetTables
from scoreloom.sources.text_files import write_named_files


def manifest_count(extracts: ExtractSet) -> DataFrame:
    """Compute each file's ``entry_count``: distinct user IDs (null counts once) plus one."""
    user_rows = (
        extracts.records().select("file_name", "user_id").distinct().select("file_name")
    )
    file_rows = extracts.files.select("file_name")
    return (
        user_rows.unionByName(file_rows)
        .groupBy("file_name")
        .agg(count("*").alias("entry_count"))
    )


def build_manifest(extracts: ExtractSet) -> DataFrame:
    """Build the manifest lines: one per extract, followed by one for the delivery's header file."""
    settings = extracts.settings
    start, end = parse_extract_name(col("file_name"), settings.file_prefix)
    batch_bounds = compute_batch_bounds(
        extracts.files.select(start.alias("start"), end.alias("end"))
    )
    header_file_name = header_name(col("start"), col("end"), settings)
    entries = manifest_count(extracts).select(
        lit(False).alias("is_last"),
        format_manifest_line(
            encrypted_name(col("file_name")), col("entry_count")
        ).alias("line"),
    )
    header_entry = batch_bounds.select(
        lit(True), format_manifest_line(header_file_name, lit(settings.header_count))
    )
    return entries.union(header_entry).select(
        lit(manifest_name(settings)).alias("file_name"),
        lit(0).alias("split"),
        row_number().over(Window.orderBy("is_last", "line")).alias("line_no"),
        "line",
    )


def get_repaired_lines(extracts: ExtractSet) -> DataFrame:
    """Return the repaired header and valid records of each file in a folder, preserving splits."""
    is_header_line = col("line_no") == 1
    record = format_quoted_line(col("fields"), blank_missing=True)
    line = when(is_header_line, format_quoted_line(col("columns"))).otherwise(record)
    valid_lines = extracts.judged().filter(is_header_line | col("reason").isNull())
    return valid_lines.select("file_name", "split", "line_no", line.alias("line"))


def repair_extracts(extracts: ExtractSet, target: Folder, quarantine: Folder) -> None:
    """Rewrite extracts with repaired headers and only valid records, and write their manifest.

    The manifest is committed to ``target`` last and acts as the success marker. Malformed lines go
    to a table in ``quarantine``. No manifest is written if there are no extracts.
    """
    manifest_file_name = manifest_name(extracts.settings)
    with target.staging() as staging_dir:
        run_concurrently(
            target.spark,
            lambda: write_named_files(build_manifest(extracts), target / staging_dir),
            lambda: write_named_files(get_repaired_lines(extracts), target),
            lambda: StoredTable(quarantine).overwrite(extracts.bad_lines()),
        )
        if target.has(f"{staging_dir}/{manifest_file_name}"):
            target.adopt_one(
                target.file(f"{staging_dir}/{manifest_file_name}"), manifest_file_name
            )


def parse_manifest_entries(lines: DataFrame, settings: Settings) -> DataFrame:
    """Parse lines from one or more manifests into entries."""
    entry_name = regexp_replace("line", ";[^;]*$", "")
    return lines.select(
        entry_name.alias("entry_name"),
        substring_index("line", ";", -1).try_cast("long").alias("entry_count"),
        "line",
        is_header(entry_name, settings).alias("is_last"),
        col("file_name").alias("manifest_name"),
    )


def read_manifest(folder: Folder, settings: Settings) -> DataFrame:
    """Read the day's manifest entries, or return an empty DataFrame if there is no manifest."""
    name = manifest_name(settings)
    lines = folder.spark.read.text(
        [folder.literal(name)] if folder.has(name) else [], lineSep="\n"
    )
    return parse_manifest_entries(
        lines.toDF("line").withColumn("file_name", lit(name)), settings
    )


def repair_and_manifest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Repair the extract files and return their manifest entries."""
    work_folder = open_day_folder(get_work_folder(spark, "repair", out_dir), settings)
    inbox = resolve_extract_folder(spark, ParquetTables(spark, data_dir), extract_dir)
    repair_extracts(
        ExtractSet.from_folder(inbox, settings),
        work_folder / "repaired",
        work_folder / "bad_lines",
    )
    return read_manifest(work_folder / "repaired", settings)
