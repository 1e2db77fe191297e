"""Tests for stored tables, named files, CSV dialects, schemas and scratch space."""

from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from scoreloom.runtime import (
    TooManyRowsError,
    collect_bounded,
    create_local_df,
    materialize,
    run_concurrently,
    get_shared_root,
)
from scoreloom.sources import csv_files
from scoreloom.sources.folders import Folder, temporary_scratch
from scoreloom.sources.stored import KeyedTable, StoredTable
from scoreloom.sources.tables import SchemaMismatchError, check_schema, read_lookup
from scoreloom.sources.text_files import read_lines, write_named_files
from tests.support import snapshot_files, to_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key string, value bigint")


def test_failed_write_leaves_table_unchanged(spark, folder, pairs):
    table = StoredTable(folder)
    table.overwrite(pairs(("a", 1)))
    with pytest.raises(Exception, match="task failed"):
        table.overwrite(
            spark.range(1).select(raise_error("task failed").cast("string"))
        )
    assert to_sorted_rows(StoredTable(folder).read()) == [("a", 1)]


def test_concurrent_write_conflict_rejects_later_commit(folder, pairs, monkeypatch):
    def publish_after_concurrent_write(commit):
        StoredTable(folder).append(pairs(("faster", 1)))
        StoredTable.publish(table, commit)

    table = StoredTable(folder)
    monkeypatch.setattr(table, "publish", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.append(pairs(("slower", 1)))
    assert to_sorted_rows(table.read()) == [("faster", 1)]


def test_append_compacts_only_partitions_over_folder_limit(folder, pairs):
    table = StoredTable(folder, ["key"], max_folders=2)
    table.append(pairs(("007", 1), ("b", 1)))
    table.append(pairs(("b", 2)), batch_id=4)
    snapshot_df = table.read()
    untouched_folder = table.state.folders[0]
    table.append(pairs(("b", 9), ("c", 9)), batch_id=5)
    rows = [("007", 1), ("b", 1), ("b", 2), ("b", 9), ("c", 9)]
    assert to_sorted_rows(StoredTable(folder).read()) == rows
    assert to_sorted_rows(snapshot_df) == rows[:3]
    assert untouched_folder in table.state.folders and len(table.state.folders) == 3
    assert (table.has_batch(5), table.has_batch(6), len(table.superseded())) == (
        True,
        False,
        3,
    )

    table.compact()
    assert to_sorted_rows(table.read()) == rows
    assert (table.has_batch(5), len(table.superseded())) == (True, 4)


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, folder, pairs):
    table = KeyedTable(folder, ["key"], max_deltas=1, bucket_bytes=200_000)
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "id AS value"))
    initial_state = table.state
    assert initial_state.buckets == len(initial_state.folders) >= 8
    for value in (-1, -2):
        updates_df = table.with_stored(pairs(("7", value)))
        assert len({path.split("/")[-2] for path in updates_df.inputFiles()}) == 1
        table.replace(updates_df)
        assert to_sorted_rows(table.last_written()) == [
            ("7", v) for v in [*range(value, 0), 7]
        ]
    assert (
        not table.state.deltas
        and len(set(initial_state.folders) - set(table.state.folders)) == 1
    )
    assert table.discard_superseded() == []
    assert StoredTable(folder).read().count() == 50_002


def test_folder_count_stays_bounded_over_50_batches(spark, folder, pairs):
    append_table = StoredTable(folder / "log")
    keyed_table = KeyedTable(folder / "keyed", ["key"])

    def measure_peak_folders(table, write_batch) -> int:
        counts = []
        for batch_id in range(50):
            write_batch(pairs((str(batch_id % 20), batch_id)), batch_id)
            table.discard_superseded()
            counts.append(len(table.folder.glob("data/*")))
        return max(counts)

    jobs = [
        partial(measure_peak_folders, append_table, append_table.append),
        partial(measure_peak_folders, keyed_table, keyed_table.replace),
    ]
    assert max(run_concurrently(spark, *jobs)) <= 9
    assert sorted(value for _, value in to_sorted_rows(append_table.read())) == list(
        range(50)
    )
    assert sorted(value for _, value in to_sorted_rows(keyed_table.read())) == list(
        range(30, 50)
    )


def test_superseded_folders_from_previous_run_are_listed_but_not_deleted(folder, pairs):
    StoredTable(folder).overwrite(pairs(("earlier", 1)))
    table = StoredTable(folder)
    snapshot_df = table.read()
    for value in (2, 3):
        table.overwrite(pairs(("own", value)))
    assert (len(table.superseded()), len(table.discard_superseded())) == (2, 1)
    assert to_sorted_rows(snapshot_df) == [("earlier", 1)]


@pytest.mark.parametrize("max_deltas", [1, 16])
def test_replaces_all_rows_per_key_with_or_without_delta_compaction(
    folder, pairs, max_deltas
):
    table = KeyedTable(folder, ["key"], max_deltas)
    table.replace(pairs(("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 1)))
    table.replace(pairs(("a", 3), ("d", 3), ("e", 3)))
    table.replace(
        pairs(("a", None), ("a", 4)), also_clear=pairs(("a", 0), ("c", 0), ("d", 0))
    )
    assert to_sorted_rows(table.read()) == [
        ("a", None),
        ("a", 4),
        ("b", 1),
        ("b", 1),
        ("e", 3),
    ]


def test_long_files_preserve_line_order_across_chunks_and_splits(
    spark, folder, tmp_path
):
    line_counts = {"long [é] 5%+:.txt": 2_000, "short.txt": 2}
    lines = [
        (name, line_no, "x" * (line_no % 7))
        for name in line_counts
        for line_no in range(1, line_counts[name] + 1)
    ]
    lines_df = create_local_df(
        spark, lines[::-1], "file_name string, line_no bigint, line string"
    )
    write_named_files(lines_df, folder, piece_lines=170)
    written = snapshot_files(tmp_path)
    assert sorted(written) == list(line_counts)
    assert to_sorted_rows(read_lines(folder.files(), split_bytes=1_000)) == lines

    write_named_files(lines_df, folder)
    with pytest.raises(Exception, match="exists already, with other content"):
        write_named_files(lines_df.filter("line_no > 1"), folder)
    assert snapshot_files(tmp_path) == written


@pytest.mark.parametrize("split_bytes", [1, 3, 100_000])
def test_reads_each_line_once_regardless_of_split_boundaries(folder, split_bytes):
    files = {
        "empty": "",
        "blank": "\n\n",
        "open": "ab\n\ncdé\r\nf",
        "long": "x" * 300 + "\ny\n",
    }
    for name, text in files.items():
        folder.write(name, text.encode())
    assert to_sorted_rows(read_lines(folder.files(), split_bytes)) == sorted(
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(
            text.removesuffix("\n").split("\n") if text else [], start=1
        )
    )


@pytest.mark.parametrize("name", ["../outside", "/absolute", "a//b", ""])
def test_folder_rejects_path_traversal_and_invalid_names(folder, name):
    with pytest.raises(ValueError, match="inside"):
        folder.file(name)


@pytest.mark.parametrize(
    ("write", "read", "text"),
    [
        (csv_files.write_wide_csv, csv_files.read_wide_csv, 'a,b,c\n"q""\\,;",, x \n'),
        (
            csv_files.write_quoted_csv,
            csv_files.read_quoted_csv,
            '"a";"b";"c"\n"q""\\,;";"";" x "\n',
        ),
    ],
)
def test_csv_dialects(spark, tmp_path, write, read, text):
    schema = "a string, b string, c string"
    row = ('q"\\,;', None, " x ")
    write(create_local_df(spark, [row], schema), str(tmp_path / "out"))
    assert [path.read_text() for path in tmp_path.glob("out/*.csv")] == [text]
    assert to_sorted_rows(read(spark, str(tmp_path / "out"), schema)) == [row]


def test_reads_manually_maintained_lookups_from_csv(spark, folder):
    folder.write("columns.csv", b'Key,"a,b",tags:it\'s <3\n')
    folder.write("sheet.csv", b"Code,Note,Category,Subcategory\nI001 ,ask,pets,\n")
    columns_df = csv_files.read_column_list(spark, folder.file("columns.csv"))
    assert to_sorted_rows(columns_df) == [(1, "Key"), (2, "a,b"), (3, "tags:it's <3")]
    lookup_df = read_lookup(spark, folder.file("sheet.csv"), "code_dictionary")
    assert to_sorted_rows(lookup_df) == [("I001 ", "pets", None)]


def test_check_schema_reports_missing_columns_and_type_mismatches(spark):
    profiles_df = create_local_df(spark, [], "profile_id string, creation int")
    with pytest.raises(
        SchemaMismatchError, match="creation should be bigint but is int; application"
    ):
        check_schema(profiles_df, "profiles")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "names")) == 5
    with pytest.raises(TooManyRowsError, match="at most 4 names"):
        collect_bounded(spark.range(5), 4, "names")


def test_temporary_scratch_removes_only_its_own_data(spark):
    root = Folder(spark, get_shared_root(spark))
    retained_df = materialize(spark.range(1))
    with temporary_scratch(spark):
        (temporary_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    relative_paths = [
        df.inputFiles()[0].rpartition("/scoreloom/")[2]
        for df in (retained_df, temporary_df)
    ]
    assert [root.has(path) for path in relative_paths] == [True, False]
