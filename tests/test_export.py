"""Tests for shard export: sizing, file naming, CSV dialect, restarts and the coding step."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoreloom.operators.classify import build_demographic_labels
from scoreloom.operators.reshape import IDENTITY_COLUMNS, WideLayout
from scoreloom.operators.sharding import ShardPlan, plan_shards
from scoreloom.plans.coding import assign_codes, encode_shards, code_wide_extract
from scoreloom.plans.export import (
    export_extract,
    export_extract_shards,
    write_named_shards,
)
from scoreloom.runtime import create_local_df, materialize
from scoreloom.settings import DEFAULT_SETTINGS
from scoreloom.sources.extracts import ExtractSet
from scoreloom.sources.folders import Folder, WorkFolderMismatchError
from scoreloom.sources.stored import store
from scoreloom.sources.tables import ParquetTables
from tests.support import (
    assert_results_equal,
    run_reference_query,
    snapshot_files,
    local_path,
    to_sorted_rows,
)

SMALL_SHARD_SETTINGS = replace(DEFAULT_SETTINGS, shard_rows=4)


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    return Folder(spark, tmp_path_factory.mktemp("export"))


@pytest.fixture(scope="module")
def export(spark, odd_dir, work):
    return export_extract(
        ParquetTables(spark, odd_dir),
        work / "rows",
        work / "shards",
        SMALL_SHARD_SETTINGS,
    )


@pytest.mark.parametrize(
    ("rows", "shards", "size"),
    [(9_999, 1, 9_999), (29_999, 1, 29_999), (30_000, 2, 15_000), (50_000, 3, 16_666)],
)
def test_shard_count_rounds_half_up(rows, shards, size):
    assert plan_shards(rows, 20_000) == ShardPlan(shards, size)


@given(st.integers(1, 10**12), st.integers(1, 10**6))
def test_shard_plan_remainder_is_less_than_shard_count(row_count, target_size):
    plan = plan_shards(row_count, target_size)
    assert 0 <= row_count - plan.shards * plan.size < plan.shards


def test_shards_are_evenly_sized_and_named_by_time_range(export, odd_dir):
    shards = export.summary().orderBy("shard_no").collect()
    expected = run_reference_query("exported_rows", odd_dir)
    plan = plan_shards(expected.num_rows, SMALL_SHARD_SETTINGS.shard_rows)
    assert [shard.row_count for shard in shards[:-1]] == [plan.size] * (plan.shards - 1)
    assert {shard.batch_cells for shard in shards} == {
        sum(expected["filled_cells"].to_pylist())
    }

    time_ranges = []
    for shard in shards:
        first, last = (
            "".join(filter(str.isdigit, timestamp)) for timestamp in shard[2:4]
        )
        time_range = first[:8] + "000000", last
        suffix = f"-{shard.shard_no}" if time_range in time_ranges else ""
        time_ranges.append(time_range)
        assert (
            shard.file_name
            == f"profile-wide-{time_range[0]}-{time_range[1]}{suffix}.csv"
        )
        assert (
            shard.coded_name == f"EXTRACT_{time_range[0]}_{time_range[1]}{suffix}.csv"
        )
    assert len(set(time_ranges)) < len(time_ranges)
    starts, ends = zip(*time_ranges)
    assert (
        shards[0].header_name == f"EXTRACT_PROFILE_HEADER_{min(starts)}_{max(ends)}.enc"
    )


def test_restart_keeps_completed_shards_and_ignores_source_changes(
    spark, export, work, odd_dir, empty_dir, folder, tmp_path
):
    class FailingFolder(Folder):
        def adopt(self, staged):
            super().adopt(materialize(staged).limit(2))
            raise OSError("storage is gone")

    tables = ParquetTables(spark, empty_dir)
    tables["extract_columns"] = ParquetTables(spark, odd_dir)["extract_columns"]
    with pytest.raises(OSError, match="storage is gone"):
        export_extract(
            tables, work / "rows", FailingFolder(spark, tmp_path), SMALL_SHARD_SETTINGS
        )
    completed_shards = snapshot_files(tmp_path)
    assert len(completed_shards) == 2

    resumed = export_extract(tables, work / "rows", folder, SMALL_SHARD_SETTINGS)
    assert completed_shards.items() <= snapshot_files(tmp_path).items()
    assert_results_equal(
        resumed.filled_cells().drop("file_name"),
        run_reference_query("exported_rows", odd_dir),
    )


def test_resume_rejects_different_settings_or_rows(spark, export, work, odd_dir):
    tables = ParquetTables(spark, odd_dir)
    original_files = snapshot_files(local_path(export.folder))
    for override in ({"shard_rows": 10}, {"tenant": "other"}):
        with pytest.raises(WorkFolderMismatchError, match="".join(override)):
            export_extract(
                tables,
                work / "rows",
                export.folder,
                replace(SMALL_SHARD_SETTINGS, **override),
            )
    with pytest.raises(WorkFolderMismatchError, match="another export"):
        export_extract(tables, work / "other rows", export.folder, SMALL_SHARD_SETTINGS)
    assert snapshot_files(local_path(export.folder)) == original_files


def test_exports_are_isolated_by_tenant(spark, odd_dir, folder):
    assert (
        export_extract_shards(spark, odd_dir, DEFAULT_SETTINGS, folder.path).count()
        == 1
    )
    other_tenant_settings = replace(DEFAULT_SETTINGS, tenant="../main")
    assert (
        export_extract_shards(
            spark, odd_dir, other_tenant_settings, folder.path
        ).count()
        == 0
    )


@pytest.mark.parametrize("key", ["two\nlines\r\n", "#return\r"])
def test_keys_with_line_breaks_round_trip(spark, folder, key):
    layout = WideLayout.from_names(["Key", "Profile", "Created", "Updated", "tags:x"])
    row = (key, "", "2024-01-01 00:00:00", "2024-01-15 12:00:00", [None])
    schema = ", ".join(
        [*(f"{name} string" for name in IDENTITY_COLUMNS), "cells array<double>"]
    )
    stored = store(create_local_df(spark, [row], schema), folder / "rows")
    (written_row,) = to_sorted_rows(
        write_named_shards(stored, layout, folder, DEFAULT_SETTINGS).read()
    )
    assert written_row[1:] == (*row[:4], [""])


def test_empty_input_writes_no_shards(spark, empty_dir, tmp_path):
    assert export_extract_shards(spark, empty_dir, out_dir=str(tmp_path)).count() == 0
    assert not list(Path(tmp_path).rglob("*.csv"))


def test_coded_files_preserve_scores(spark, odd_dir):
    coded_df = code_wide_extract(spark, odd_dir).select(
        "user_id", "column_name", "value"
    )
    cells = run_reference_query("wide_cells", odd_dir).to_pylist()
    expected_scores = [
        (cell["foreign_key"], cell["column_name"], cell["value"])
        for cell in cells
        if cell["kind"] == "20240115" and cell["is_vote"] is False
    ]
    assert to_sorted_rows(coded_df) == [
        pytest.approx(score) for score in sorted(expected_scores)
    ]


def test_coded_files_can_be_classified_with_their_dictionary(export, folder):
    codes = assign_codes(export.layout, DEFAULT_SETTINGS)
    assert [code[:3] for code in (codes[1], codes[4])] == [
        ("D002", "age", "75+"),
        ("I001", "ball games", None),
    ]
    dictionary = encode_shards(export, folder, folder / "dictionary")
    labels_df = build_demographic_labels(
        ExtractSet.from_folder(folder, DEFAULT_SETTINGS), dictionary
    )
    assert {row.subcategory for row in labels_df.collect()} == {
        "24-27",
        "75+",
        "man",
        "woman",
    }
