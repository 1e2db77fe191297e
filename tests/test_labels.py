"""Tests for labeling rules and reporting tables. The malformed line is synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from scoreloom.operators.classify import collect_allowed_codes
from scoreloom.plans.labels import (
    InterestTable,
    union_label_tables,
    append_label_history,
    open_label_tables,
    purge_unlinked_users,
    refresh_labels,
)
from scoreloom.runtime import create_local_df
from scoreloom.settings import DEFAULT_SETTINGS
from scoreloom.sources.extracts import ExtractSet
from scoreloom.sources.folders import Folder
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import SCHEMAS, ParquetTables
from tests.odd_tables import write_tables
from tests.support import to_sorted_rows

OLD, NEW, INCOMPLETE = (
    f"EXTRACT_20240101000000_2024011{day}000000.csv" for day in (3, 4, 5)
)
FILES = {
    OLD: ["USER_ID;D1;D2;I1;I2", "moved;1;0;1;", "only-old;1;0;;1", "broken"],
    NEW: [
        "USER_ID;D2;D1;I1;I2",
        "moved;0.2;0.1;0.0999;0.1",
        "tied;0;0;NaN;",
        "only-old;NA;;0;0",
        "weak;;;0.05;",
    ],
    INCOMPLETE: ["USER_ID;D1;I1", "partial;1;1"],
}
TABLES = {
    "code_dictionary": [
        ("D1", "age", "a"),
        ("D2", "age", "b"),
        ("I1", "x", None),
        ("I2", "y", "z"),
    ],
    "keep_list": [("I1",), ("I2",)],
    "user_demographics": [("moved", "age", "stored"), ("moved", "gender", "stored")],
    "user_categories": [("moved", "stored", None), *[("weak", "stored", None)] * 2],
}
EXPECTED_REFRESHED_LABELS = [
    ("user_categories", "moved", "y", "z"),
    ("user_categories", "only-old", "y", "z"),
    ("user_categories", "weak", "stored", None),
    ("user_categories", "weak", "stored", None),
    ("user_demographics", "moved", "age", "b"),
    ("user_demographics", "moved", "gender", "stored"),
    ("user_demographics", "only-old", "age", "a"),
    ("user_demographics", "partial", "age", "a"),
    ("user_demographics", "tied", "age", "b"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: create_local_df(spark, rows, SCHEMAS[name])
        for name, rows in TABLES.items()
    }


@pytest.fixture(scope="module")
def inbox(spark, tmp_path_factory):
    inbox = Folder(spark, tmp_path_factory.mktemp("inbox"))
    for name, lines in FILES.items():
        inbox.write(name, "\n".join(lines).encode())
    return inbox


def test_refresh_labels_users_and_reports_rejected_input(inbox, tables, folder):
    demographics, interests = open_label_tables(folder, tables)
    refresh_labels(inbox, [demographics, interests], folder / "bad", DEFAULT_SETTINGS)
    assert (
        to_sorted_rows(union_label_tables([demographics, interests]))
        == EXPECTED_REFRESHED_LABELS
    )
    reloaded_df = ParquetTables(folder.spark, folder.path)["user_categories"]
    assert to_sorted_rows(reloaded_df) == to_sorted_rows(interests.read())
    assert to_sorted_rows(interests.rejections.read()) == [(INCOMPLETE, ["I2"])]
    bad_lines_df = StoredTable(folder / "bad").read()
    assert to_sorted_rows(bad_lines_df) == [(OLD, 4, "broken", "wrong field count")]


def test_refresh_is_consistent_across_late_files_failures_and_reruns(
    inbox, tables, folder, monkeypatch
):
    def fail_publish(commit):
        raise OSError("storage is gone")

    targets = open_label_tables(folder, tables)
    newer_files_df = create_local_df(
        folder.spark, [(NEW,), (INCOMPLETE,)], "file_name string"
    )
    refresh_labels(inbox, targets, folder / "bad", DEFAULT_SETTINGS, newer_files_df)
    before_failure = to_sorted_rows(targets[1].read())
    monkeypatch.setattr(targets[1].rows, "publish", fail_publish)
    with pytest.raises(OSError, match="storage is gone"):
        refresh_labels(inbox, targets, folder / "bad", DEFAULT_SETTINGS)

    targets = open_label_tables(folder, tables)
    assert to_sorted_rows(targets[1].read()) == before_failure
    pending_demographics, pending_interests = (
        target.due(inbox.files(), DEFAULT_SETTINGS) for target in targets
    )
    assert pending_demographics is None and to_sorted_rows(
        pending_interests.select("file_name")
    ) == [(OLD,)]
    refresh_labels(inbox, targets, folder / "bad", DEFAULT_SETTINGS)
    assert to_sorted_rows(union_label_tables(targets)) == EXPECTED_REFRESHED_LABELS

    versions = [target.rows.state.version for target in targets]
    refresh_labels(inbox, targets, folder / "bad", DEFAULT_SETTINGS)
    assert [target.rows.state.version for target in targets] == versions


def test_append_label_history_is_idempotent(spark, inbox, tables, folder):
    history = StoredTable(folder)
    history.append(
        create_local_df(spark, [], SCHEMAS["user_categories"] + ", source_file string")
    )
    extracts = ExtractSet.from_folder(inbox, DEFAULT_SETTINGS)
    for _ in range(2):
        append_label_history(history, extracts, tables)
    assert to_sorted_rows(history.read()) == [
        ("moved", "x", None, OLD),
        ("moved", "y", "z", NEW),
        ("only-old", "y", "z", OLD),
    ]


def test_reprocesses_files_when_rules_or_contents_change(
    spark, tables, folder, tmp_path
):
    def run_refresh(threshold: float = 0.1, **overrides) -> tuple[list, int]:
        lookups = {
            name: create_local_df(spark, rows, SCHEMAS[name])
            for name, rows in overrides.items()
        }
        (target,) = open_label_tables(folder, tables | lookups, [InterestTable])
        settings = replace(DEFAULT_SETTINGS, interest_threshold=threshold)
        refresh_labels(folder / "inbox", [target], folder / "bad", settings)
        categories_df = target.read().filter("user_id = 'u'").select("category")
        return [
            category for (category,) in to_sorted_rows(categories_df)
        ], target.rejections.read().count()

    (folder / "inbox").write(OLD, b"USER_ID;I1;I2\nu;0.5;0\n")
    (folder / "inbox").write(NEW, b"USER_ID;I1;I2\nu;0;0.2\n")
    assert run_refresh(keep_list=[("I1",), ("mistyped",)]) == ([], 2)
    assert run_refresh() == (["y"], 0)
    assert run_refresh(threshold=0.4) == (["x"], 0)
    renamed = [("I1", "first", None), ("I2", "second", None)]
    assert run_refresh(code_dictionary=renamed) == (["second"], 0)
    (tmp_path / "inbox" / NEW).write_bytes(b"USER_ID;I1;I2\nu;0;0.0\n")
    assert run_refresh(code_dictionary=renamed) == (["first"], 0)


def test_purge_removes_unlinked_users_from_all_data_files(spark, tmp_path):
    linked_key = "k" * 16
    rows_by_table = {
        "profiles": [("p", 0, "main"), ("q", 0, "other")],
        "foreign_keys": [(linked_key, "p", "20171109")] * 2
        + [("g" * 16, "q", "20171109")],
        "user_demographics": [(linked_key, "age", "a"), ("g" * 16, "age", "a")],
        "user_categories": [("g" * 16, "x", None)] * 2,
    }
    report_df = purge_unlinked_users(
        spark, write_tables(tmp_path, rows_by_table), out_dir=f"{tmp_path}/out"
    )
    assert to_sorted_rows(report_df) == [
        ("g" * 16, False, 0, 0, 3),
        (linked_key, True, 1, 0, 0),
    ]
    files = [pq.ParquetFile(path).read() for path in tmp_path.glob("out/**/*.parquet")]
    assert [user for file in files for user in file["user_id"].to_pylist()] == [
        linked_key
    ]


def test_collect_allowed_codes_deduplicates_large_allowlist(spark):
    assert collect_allowed_codes(spark.range(50_001).selectExpr("'I1' AS code")) == [
        "I1"
    ]
