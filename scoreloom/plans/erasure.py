"""Apply customer erasure requests to the source history, reporting tables and extracts."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from scoreloom.operators.merge import delete_matching, keep_matching, union_all
from scoreloom.runtime import materialize, run_concurrently
from scoreloom.settings import Settings
from scoreloom.sources.extracts import ExtractSet
from scoreloom.sources.folders import Folder, temporary_scratch
from scoreloom.sources.stored import StoredTable, store
from scoreloom.sources.tables import Tables
from scoreloom.sources.text_files import scan_lines, write_named_files

log = logging.getLogger(__name__)

# Maps each table containing personal data to the column that identifies the data subject.
ERASURE_KEY_BY_TABLE = {
    "profiles": "profile_id",
    "profile_scores": "profile_id",
    "brand_votes": "profile_id",
    "foreign_keys": "profile_id",
    "user_demographics": "user_id",
    "user_categories": "user_id",
}


def erase_keys(
    requests: DataFrame,
    tables: Tables,
    archive: Folder,
    copies: Folder,
    settings: Settings,
) -> DataFrame:
    """Erase each requested ``foreign_key``, and every profile linked to it, from stored copies.

    ``copies`` holds a stored table for each entry in ``ERASURE_KEY_BY_TABLE``, plus the extract
    files in its latest ``extracts-<n>`` folder. Missing copies are created from the read-only
    ``tables`` or ``archive``, with erased rows filtered out before writing. Bad lines are also
    dropped from extract files because they cannot be attributed to a user. The job's own scratch
    data is removed.

    Versions written by previous runs still contain the erased data and are not deleted here. Their
    paths are listed in ``copies/retired-<n>.txt`` and must be removed to complete the erasure.

    Returns one row per ``store`` with ``rows_before``, ``rows_after`` and the number of distinct
    ``erased_ids``.
    """
    stored_tables = {name: StoredTable(copies / name) for name in ERASURE_KEY_BY_TABLE}
    source_dfs = {
        name: table.read() if table.exists() else tables[name]
        for name, table in stored_tables.items()
    }
    generations = sorted(copies.glob("extracts-*"), key=lambda name: (len(name), name))
    if generations:
        archive = copies / generations[-1]

    with temporary_scratch(copies.spark):
        keys = materialize(requests.select("foreign_key").dropna().distinct())
        links = keep_matching(source_dfs["foreign_keys"], keys, ["foreign_key"])
        profile_ids = materialize(links.select("profile_id").distinct())
        ids_to_erase = {"user_id": keys.toDF("user_id"), "profile_id": profile_ids}

        def erase_table(name: str) -> DataFrame:
            join_keys = [ERASURE_KEY_BY_TABLE[name]]
            stored_tables[name].overwrite(
                delete_matching(source_dfs[name], ids_to_erase[join_keys[0]], join_keys)
            )
            counts = _count_erasure_matches(
                source_dfs[name], ids_to_erase[join_keys[0]], []
            )
            return counts.withColumns(
                {
                    "store": lit(name),
                    "rows_after": lit(stored_tables[name].read().count()),
                }
            )

        # Erase foreign_keys last so a retry after an interruption can still resolve the profiles.
        table_tasks = (
            partial(erase_table, name)
            for name in ERASURE_KEY_BY_TABLE
            if name != "foreign_keys"
        )
        extract_task = partial(
            _erase_extracts, archive, copies, ids_to_erase["user_id"], settings
        )
        store_reports = [
            *run_concurrently(copies.spark, extract_task, *table_tasks),
            erase_table("foreign_keys"),
        ]
        report = union_all(store_reports).select(
            "store", "rows_before", "rows_after", "erased_ids"
        )
        report = store(report.fillna(0), copies / "report")

    retired_paths = [
        path for table in stored_tables.values() for path in table.discard_superseded()
    ]
    if retired_paths := [*retired_paths, *map(copies.file, generations)]:
        name = f"retired-{len(copies.glob('retired-*.txt')) + 1}.txt"
        copies.write(name, "".join(f"{path}\n" for path in retired_paths).encode())
        log.warning(
            "To complete the erasure, remove the folders listed in %s",
            copies.file(name),
        )
    return report


def _erase_extracts(
    archive: Folder, copies: Folder, users: DataFrame, settings: Settings
):
    """Write the next generation of extract files without ``users`` and return per-file counts."""
    extracts = ExtractSet.from_folder(archive, settings)
    line_cols = ["file_name", "line_no", "line"]
    valid_records = (
        extracts.body().filter(col("reason").isNull()).select(*line_cols, "user_id")
    )
    retained_lines = delete_matching(valid_records, users, ["user_id"]).select(
        *line_cols
    )
    generation_numbers = (
        int(name.rpartition("-")[2]) for name in copies.glob("extracts-*")
    )
    next_generation = f"extracts-{max(generation_numbers, default=0) + 1}"
    with copies.staging() as staging_dir:
        headers = extracts.lines.filter("line_no = 1").select(*line_cols)
        write_named_files(headers.union(retained_lines), copies / staging_dir)
        copies.rename(staging_dir, next_generation)

    written_lines = scan_lines((copies / next_generation).files())
    counts_after = written_lines.groupBy("file_name").agg(
        (count("*") - 1).alias("rows_after")
    )
    counts = counts_after.join(
        _count_erasure_matches(valid_records, users, ["file_name"]), "file_name", "left"
    )
    return counts.withColumnRenamed("file_name", "store")


def _count_erasure_matches(
    df: DataFrame, ids_to_erase: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count each group's rows (``rows_before``) and distinct IDs to erase (``erased_ids``)."""
    counts_by_id = df.groupBy(*group_cols, *ids_to_erase.columns).count()
    flagged_counts = counts_by_id.join(
        ids_to_erase.withColumn("is_doomed", lit(True)), ids_to_erase.columns, "left"
    )
    return flagged_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("rows_before"), count("is_doomed").alias("erased_ids")
    )
