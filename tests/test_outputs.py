"""Tests for the files and tables that jobs write in addition to their returned rows."""

import csv
from collections import Counter

import pytest

from scoreloom.audiences.campaigns import build_audience
from scoreloom.plans.archive import (
    compile_extracts,
    drop_empty_columns,
    latest_extract_records,
)
from scoreloom.plans.loading import load_source_tables
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import SOURCE_TABLES, ParquetTables
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import to_sorted_rows

FIRST, SECOND = (f"EXTRACT_20240101000000_2024011{day}000000.csv" for day in (4, 5))


@pytest.fixture(scope="module")
def two_files(tmp_path_factory):
    """Write two extracts with differing columns and column order, plus a synthetic bad line."""
    files = {
        FIRST: ["USER_ID;Last.Update;D1;D2", "a;early;1;NA", "a;early;1;NA", "short"],
        SECOND: ["d1;Last Update;D1;USER_ID", "2;late;;a"],
    }
    lines = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    ]
    return write_tables(tmp_path_factory.mktemp("two-files"), {"extract_lines": lines})


def test_compiled_files_share_header_and_preserve_duplicates(
    spark, two_files, folder, tmp_path
):
    compile_extracts(spark, two_files, out_dir=folder.path)
    parts = [path.read_text().splitlines() for path in tmp_path.glob("records-1/*.csv")]
    assert {part[0] for part in parts} == {'"USER_ID";"Last Update";"D1";"D2";"d1"'}
    assert Counter(line for part in parts for line in part[1:]) == {
        '"a";"early";"1";"NA";""': 2,
        '"a";"late";"";"";"2"': 1,
    }
    bad_lines_df = StoredTable(folder / "bad_lines").read()
    assert to_sorted_rows(bad_lines_df) == [(FIRST, 4, "short", "wrong field count")]


def test_drops_empty_columns_per_file(spark, two_files, folder):
    drop_empty_columns(spark, two_files, out_dir=folder.path)
    assert (
        folder.read(FIRST)
        == b'"USER_ID";"Last.Update";"D1"\n' + b'"a";"early";"1"\n' * 2
    )
    assert folder.read(SECOND) == b'"d1";"Last Update";"USER_ID"\n"2";"late";"a"\n'


def test_latest_record_is_not_filled_from_older_records(spark, two_files, folder):
    latest_extract_records(spark, two_files, out_dir=folder.path)
    (record,) = StoredTable(folder).read().drop("_origin").collect()
    assert record.asDict() == {
        "USER_ID": "a",
        "Last Update": "late",
        "D1": "",
        "D2": None,
        "d1#2": "2",
    }


def test_every_source_row_is_either_loaded_once_or_quarantined(spark, odd_dir, folder):
    load_source_tables(spark, odd_dir, out_dir=folder.path)
    for name in SOURCE_TABLES:
        loaded = Counter(
            to_sorted_rows(ParquetTables(spark, folder.file("loaded"))[name])
        )
        quarantined_df = (
            StoredTable(folder / f"quarantine/{name}").read().drop("status")
        )
        assert set(loaded.values()) == {1}
        assert loaded + Counter(to_sorted_rows(quarantined_df)) == Counter(
            make_edge_case_tables()[name]
        )


def test_exported_audience_matches_returned_rows(spark, odd_dir, tmp_path):
    audience_df = build_audience(spark, odd_dir, out_dir=str(tmp_path))
    written = []
    for path in tmp_path.glob("audience-1/*.csv"):
        header, *lines = csv.reader(path.read_text("utf-8").splitlines(), delimiter=";")
        assert header == audience_df.columns
        written += [(user, *map(int, counts)) for user, *counts in lines]
    assert sorted(written) == to_sorted_rows(audience_df) != []
