"""Export the wide extract as CSV shard files named by time range."""

import csv
import io
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    transform,
    url_decode,
)

from scoreloom.functions.arrays import array_count
from scoreloom.functions.fields import escape_csv_field
from scoreloom.functions.file_names import header_name
from scoreloom.operators.ordered import number_stored_rows
from scoreloom.operators.reshape import IDENTITY_COLUMNS, WideLayout
from scoreloom.operators.sharding import (
    compute_batch_bounds,
    with_shard_file_names,
    compute_shard_bounds,
    plan_shards,
    with_shard_no,
)
from scoreloom.plans.extract import extract_rows
from scoreloom.plans.keys import build_daily_key_set
from scoreloom.runtime import materialize, run_concurrently
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.csv_files import parse_wide_fields, read_wide_csv
from scoreloom.sources.folders import (
    Folder,
    WorkFolderMismatchError,
    open_day_folder,
    get_output_settings,
    get_work_folder,
)
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import ParquetTables, Tables
from scoreloom.sources.text_files import SPLIT_BYTES, scan_lines, write_named_files


@dataclass(frozen=True)
class Export:
    """A completed export. ``shards`` holds each shard's number, timestamps and file names."""

    folder: Folder
    layout: WideLayout
    shards: DataFrame
    settings: Settings
    has_line_breaks: bool

    def files(self) -> DataFrame:
        """List the shard files committed to the folder under their final names."""
        return _list_shard_files(self.folder, self.settings)

    def read(self) -> DataFrame:
        """Read the shard files as packed rows with their ``file_name``. Cells remain strings."""
        return self.read_in_order().drop("line_no")

    def read_in_order(self) -> DataFrame:
        """Read the packed rows with a per-file ``line_no`` that increases from 2 and may have gaps."""
        df = self._read_as_csv() if self.has_line_breaks else self._read_as_lines()
        return df.fillna("", IDENTITY_COLUMNS)

    def filled_cells(self) -> DataFrame:
        """Return each exported row's file name, identity columns and count of non-empty cells."""
        non_empty_count = array_count(array_remove("cells", ""))
        return self.read().select(
            "file_name", *IDENTITY_COLUMNS, non_empty_count.alias("filled_cells")
        )

    def summary(self) -> DataFrame:
        """Return one summary row per shard, computed from the written files."""
        file_stats = materialize(
            self.filled_cells()
            .groupBy("file_name")
            .agg(
                count("*").alias("row_count"),
                F.min("last_update").alias("first_update"),
                F.max("last_update").alias("last_update"),
                F.sum("filled_cells").alias("cells"),
            )
        )
        header_file_name = header_name(col("start"), col("end"), self.settings)
        return file_stats.join(self.shards, "file_name").select(
            col("shard_no").cast("int"),
            "row_count",
            "first_update",
            "last_update",
            "file_name",
            "coded_name",
            compute_batch_bounds(self.shards)
            .select(header_file_name)
            .scalar()
            .alias("header_name"),
            file_stats.agg(F.sum("cells")).scalar().alias("batch_cells"),
        )

    def _read_as_lines(self) -> DataFrame:
        """Read cells by splitting on commas: they are never quoted, and it is 10x faster than parsing."""
        fields, width = col("fields"), self.layout.width
        cell_offset = size(fields) - width
        identity = parse_wide_fields(
            array_join(F.slice(fields, 1, cell_offset), ","),
            _build_string_schema(IDENTITY_COLUMNS),
        )
        return (
            scan_lines(self.files())
            .filter(col("line") != _format_header_line(self.layout))
            .withColumn("fields", split("line", ","))
            .withColumns(
                {"identity": identity, "cells": F.slice(fields, cell_offset + 1, width)}
            )
            .withColumn("line_no", col("split") * SPLIT_BYTES + col("place") + 1)
            .select("file_name", "identity.*", "cells", "line_no")
        )

    def _read_as_csv(self) -> DataFrame:
        cell_cols = [f"cell_{position}" for position in range(self.layout.width)]
        path_prefix = self.folder.literal(self.settings.wide_stem)
        paths = [] if self.shards.isEmpty() else [f"{path_prefix}-*.csv"]
        df = read_wide_csv(
            self.folder.spark,
            paths,
            _build_string_schema([*IDENTITY_COLUMNS, *cell_cols]),
        )
        # Spark returns _metadata.file_name percent-encoded.
        file_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
        return df.select(
            file_name.alias("file_name"),
            *IDENTITY_COLUMNS,
            transform(array(*cell_cols), lambda cell: coalesce(cell, lit(""))).alias(
                "cells"
            ),
            (monotonically_increasing_id() + 2).alias("line_no"),
        )


def write_named_shards(
    stored_df: DataFrame, layout: WideLayout, folder: Folder, settings: Settings
) -> Export:
    """Write the packed rows of a stored table as shard files in a dedicated folder.

    Rows are assigned to shards by their position in the table, so a rerun on the same table
    produces the same shards and writes only the missing ones.
    """
    multiline_rows = stored_df.filter(
        concat("foreign_key", "profile_id").contains("\n")
    )
    (numbered_df, row_count), has_line_breaks = run_concurrently(
        folder.spark,
        lambda: number_stored_rows(stored_df, ["foreign_key", "profile_id"]),
        lambda: "\n" in _format_header_line(layout) or multiline_rows.count() > 0,
    )
    plan = plan_shards(row_count, settings.shard_rows)
    sharded_df = with_shard_no(numbered_df, plan)
    shards = materialize(
        with_shard_file_names(compute_shard_bounds(sharded_df), settings)
    )
    export = Export(folder, layout, shards, settings, has_line_breaks)
    pending_shards = (
        shards.join(export.files(), "file_name", "left_anti")
        if folder.exists()
        else shards
    )

    identity = array(*(escape_csv_field(col(name)) for name in IDENTITY_COLUMNS))
    fields = concat(identity, col("cells").cast("array<string>"))
    data_lines = sharded_df.join(pending_shards, "shard_no").select(
        "file_name",
        (col("row_no") - (col("shard_no") - 1) * plan.size).alias("line_no"),
        array_join(fields, ",", "").alias("line"),
    )
    headers = pending_shards.select(
        "file_name",
        lit(0).alias("line_no"),
        lit(_format_header_line(layout)).alias("line"),
    )
    write_named_files(data_lines.unionByName(headers), folder)
    return export


def export_extract(
    tables: Tables, staging: Folder, target: Folder, settings: Settings
) -> Export:
    """Export yesterday's extract from the source tables to shard files in ``target``.

    The rows are first snapshotted to a table in ``staging``. A restart resumes from that snapshot,
    so no customer is dropped or duplicated even if the sources have changed since.

    Raises:
        WorkFolderMismatchError: If the settings or columns have changed since the export started,
            or if ``target`` contains shards from another export.
    """
    layout = WideLayout.from_table(tables["extract_columns"])
    staging.bind("plan.json", get_output_settings(settings) | {"columns": layout.names})
    snapshot = StoredTable(staging)
    if not snapshot.exists():
        if target.exists() and not _list_shard_files(target, settings).isEmpty():
            raise WorkFolderMismatchError(
                f"{target.path} holds the shards of another export"
            )
        snapshot.overwrite(
            extract_rows(
                build_daily_key_set(tables, settings), tables, layout, settings
            )
        )
    return write_named_shards(snapshot.read(), layout, target, settings)


def export_extract_shards(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write yesterday's extract as shard files and return a per-file summary."""
    tables = ParquetTables(spark, data_dir)
    work_folder = open_day_folder(get_work_folder(spark, "export", out_dir), settings)
    return export_extract(
        tables, work_folder / "rows", work_folder / "shards", settings
    ).summary()


def _list_shard_files(folder: Folder, settings: Settings) -> DataFrame:
    name = col("file_name")
    return folder.files().filter(
        name.startswith(f"{settings.wide_stem}-") & name.endswith(".csv")
    )


def _build_string_schema(column_names: list[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


def _format_header_line(layout: WideLayout) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(layout.names)
    return buffer.getvalue().removesuffix("\r\n")
