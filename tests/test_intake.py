"""Tests for extract reading, normalization and erasure. Malformed lines are synthetic."""

import hashlib

import pyarrow.parquet as pq
import pytest

from scoreloom.plans.erasure import erase_keys
from scoreloom.plans.normalize import normalize_extracts
from scoreloom.plans.repair import get_repaired_lines
from scoreloom.runtime import create_local_df
from scoreloom.settings import DEFAULT_SETTINGS
from scoreloom.sources.extracts import ExtractSet
from scoreloom.sources.tables import SCHEMAS
from scoreloom.sources.text_files import write_named_files
from tests.support import snapshot_files, local_path, get_physical_plan, to_sorted_rows

MARKED, CRLF, COLON = (
    f"EXTRACT_20240101000000_20240115000000{suffix}.csv" for suffix in "ab:"
)
FILES = {
    MARKED: "\ufeffD1;USER_ID\n1;a\n",
    CRLF: 'USER_ID;D1;D2\r\nb;1;2\r\r\n"c\r";3;4\r\nshort\r',
    COLON: '"USER_ID";"D1"\n"d";"5"\n"d"; "6"\n"too";"many";"fields"\n',
}


@pytest.fixture
def received(folder, tmp_path):
    (tmp_path / "received").mkdir()
    for name, text in FILES.items():
        (tmp_path / "received" / name).write_bytes(text.encode())
    return folder / "received"


def test_from_files_matches_from_lines(spark, received, caplog):
    lines = [
        (name, line_no, line)
        for name, text in FILES.items()
        for line_no, line in enumerate(text.removesuffix("\n").split("\n"), start=1)
    ]
    lines_df = create_local_df(spark, lines, SCHEMAS["extract_lines"])
    from_table = ExtractSet.from_lines(lines_df, DEFAULT_SETTINGS)
    from_folder = ExtractSet.from_files(
        received.files(), DEFAULT_SETTINGS, split_bytes=16
    )
    assert to_sorted_rows(from_folder.cells()) == to_sorted_rows(from_table.cells())
    assert to_sorted_rows(from_folder.bad_lines()) == to_sorted_rows(
        from_table.bad_lines()
    )
    assert from_folder.cells().filter(f"file_name = '{COLON}'").count() == 2
    assert "2 files" in caplog.text and "CRLF" in caplog.text


def test_repair_avoids_extra_split_and_shuffle(received, folder):
    repaired_df = get_repaired_lines(
        ExtractSet.from_files(received.files(), DEFAULT_SETTINGS, split_bytes=16)
    )
    assert not any(
        operator in get_physical_plan(repaired_df)
        for operator in ("split(", "hashpartitioning")
    )
    write_named_files(repaired_df, folder / "repaired")
    written = snapshot_files(local_path(folder / "repaired"))
    assert written[COLON][1] == b'"USER_ID";"D1"\n"d";"5"\n"d";"6"\n'


@pytest.mark.parametrize("chunk_bytes", [7, 1_000])
def test_normalization_only_strips_bom_and_converts_crlf(
    received, folder, tmp_path, chunk_bytes
):
    normalized = FILES | {MARKED: "D1;USER_ID\n1;a\n"}
    normalized |= {CRLF: 'USER_ID;D1;D2\nb;1;2\r\n"c\r";3;4\nshort\r'}
    checksums = {
        name: hashlib.sha256(text.encode()).hexdigest()
        for name, text in normalized.items()
    }
    before = snapshot_files(tmp_path / "received")
    assert to_sorted_rows(
        normalize_extracts(received, folder / "clean", DEFAULT_SETTINGS, chunk_bytes)
    ) == [
        (COLON, False, 0, checksums[COLON], 2, 2),
        (MARKED, True, 0, checksums[MARKED], 1, 1),
        (CRLF, False, 3, checksums[CRLF], 2, 3),
    ]
    assert snapshot_files(tmp_path / "received") == before


def test_erasure_removes_customers_from_all_output_files(spark, folder, tmp_path):
    rows_by_table = {
        "profiles": [("shared", 0, "main"), ("chained", 0, "main")],
        "foreign_keys": [
            ("gone", "shared", None),
            ("other", "shared", "20200101"),
            ("other", "chained", "20200101"),
        ],
        "profile_scores": [("shared", 1, "20240115", "tags", "x", 1.0)] * 2,
        "brand_votes": [("chained", 1, 1, 1.0)],
        "user_demographics": [("gone", "age", "a"), ("other", "age", "a")],
        "user_categories": [],
    }
    tables = {
        name: create_local_df(spark, rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
    (folder / "archive").write(
        CRLF, b'USER_ID;D1\ngone;1\n"gone";2\ngone\nother; "3"\nNA;4\n'
    )
    requests_df = create_local_df(
        spark, [("gone",), ("gone",), ("NA",), (None,)], "foreign_key string"
    )

    def run_erasure() -> list[tuple]:
        archive = folder / "archive"
        copies = folder / "copies"
        return to_sorted_rows(
            erase_keys(requests_df, tables, archive, copies, DEFAULT_SETTINGS)
        )

    report = run_erasure()
    assert report == [
        (CRLF, 4, 2, 1),
        ("brand_votes", 1, 1, 0),
        ("foreign_keys", 3, 1, 1),
        ("profile_scores", 2, 0, 1),
        ("profiles", 2, 1, 1),
        ("user_categories", 0, 0, 0),
        ("user_demographics", 2, 1, 1),
    ]
    assert folder.read(f"copies/extracts-1/{CRLF}") == b'USER_ID;D1\nother; "3"\nNA;4\n'
    stored = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in tmp_path.rglob("*.parquet")
        ]
    )
    assert "chained" in stored and "gone" not in stored and "shared" not in stored

    assert run_erasure() == [
        (store, rows_after, rows_after, 0) for store, _, rows_after, _ in report
    ]
    assert len(folder.read("copies/retired-1.txt").splitlines()) == len(report)
