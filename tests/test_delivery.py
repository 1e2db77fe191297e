"""Tests for extract repair, encryption, publishing and recipient-side reconciliation.

The passphrase, header file and malformed lines are synthetic test data.
"""

import hashlib
import random
import shutil
import subprocess
from dataclasses import replace
from datetime import date

import pytest

from scoreloom.plans.daily import DailyRun, StageFailedError
from scoreloom.plans.delivery import (
    Delivery,
    Outbox,
    encrypt_extract_files,
    build_encryption_report,
)
from scoreloom.plans.receipt import describe_manifests, describe_outbox, reconcile
from scoreloom.runtime import create_local_df
from scoreloom.settings import DEFAULT_SETTINGS
from scoreloom.sources.encrypted_files import Secret, decrypt_files, encrypt_files
from scoreloom.sources.extracts import resolve_extract_folder
from scoreloom.sources.folders import Folder, WorkFolderMismatchError
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import ParquetTables
from tests.support import (
    assert_results_equal,
    run_reference_query,
    snapshot_files,
    local_path,
    to_sorted_rows,
)

SECRET = Secret("made-up phrase é".encode())
HEADER = b"\x00made-up header\xff"
EXTRACT_NAME = "EXTRACT_20240115000000_20240115120000.csv"
MANIFEST_NAME = "EXTRACT_20240115_000000_001.txt"


def make_delivery(inbox, work_folder):
    work_folder.write("header", HEADER)
    return Delivery(
        inbox,
        work_folder,
        Outbox(work_folder / "outbox"),
        SECRET,
        work_folder.file("header"),
        DEFAULT_SETTINGS,
    )


@pytest.fixture(scope="module")
def delivered(spark, odd_dir, tmp_path_factory):
    inbox = resolve_extract_folder(spark, ParquetTables(spark, odd_dir))
    delivery = make_delivery(inbox, Folder(spark, tmp_path_factory.mktemp("delivery")))
    delivery.run()
    return delivery


def test_repair_rewrites_records_and_counts_distinct_users(folder):
    lines = [
        '"Last.Update"; "USER_ID"',
        'NA; "a""b"',
        '"x";"a""b"',
        '"cut off',
        '"";" c "',
        "1;NaN",
    ]
    (folder / "inbox").write(EXTRACT_NAME, "\n".join(lines).encode())
    delivery = make_delivery(folder / "inbox", folder)
    delivery.repair()
    assert delivery.repaired.read(EXTRACT_NAME) == (
        b'"Last Update";"USER_ID"\n"";"a""b"\n"x";"a""b"\n"";" c "\n"1";""\n'
    )
    assert delivery.repaired.read(MANIFEST_NAME) == (
        b"EXTRACT_20240115000000_20240115120000.enc;4\n"
        b"EXTRACT_PROFILE_HEADER_20240115000000_20240115120000.enc;1399\n"
    )
    bad_lines_df = StoredTable(folder / "main/20240115/bad_lines").read()
    assert to_sorted_rows(bad_lines_df) == [
        (EXTRACT_NAME, 4, '"cut off', "unclosed quote")
    ]


@pytest.mark.skipif(not shutil.which("openssl"), reason="needs the openssl command")
@pytest.mark.parametrize("digest", ["sha256", "md5"])
def test_openssl_decrypts_files_with_any_chunk_count(folder, digest):
    plaintexts = {
        f"{size}.bin": random.Random(size).randbytes(size)
        for size in (0, 1, 16, 64, 65, 150, 400)
    }
    for name, plaintext in plaintexts.items():
        folder.write(name, plaintext)
    secret = replace(SECRET, digest=digest)
    encrypt_files(folder.files(), folder / "sealed", secret, chunk_bytes=64)
    decrypt_files(
        (folder / "sealed").files(), folder / "opened", secret, chunk_bytes=32
    )

    command = [
        "openssl",
        "enc",
        "-d",
        "-aes-256-cbc",
        "-md",
        digest,
        "-k",
        SECRET.passphrase,
    ]
    ciphertexts = {name: (folder / "sealed").read(name) for name in plaintexts}
    for name, plaintext in plaintexts.items():
        result = subprocess.run(
            command, input=ciphertexts[name], capture_output=True, check=True
        )
        assert result.stdout == plaintext == (folder / "opened").read(name)
    assert len({ciphertext[8:16] for ciphertext in ciphertexts.values()}) == len(
        ciphertexts
    )


def test_encryption_writes_no_output_if_any_file_fails(folder):
    folder.write("here", b"text")
    files = [(name, folder.file(name), 4) for name in ("here", "gone")]
    files = create_local_df(
        folder.spark, files, "file_name string, path string, size long"
    )
    with pytest.raises(Exception, match="FileNotFoundError.*gone"):
        encrypt_files(files, folder / "sealed", SECRET)
    assert (folder / "sealed").files().count() == 0


def test_passphrase_is_first_line_of_key_file_and_hidden_from_repr(spark, folder):
    folder.write("key", b"first line \nsecond line\n")
    secret = Secret.from_key_file(spark, folder.file("key"))
    assert secret.passphrase == b"first line "
    assert "first" not in repr(secret)


def test_encryption_report_matches_written_files(folder):
    folder.write(EXTRACT_NAME, b"x" * 40)
    names = encrypt_extract_files(folder, folder / "sealed", SECRET, DEFAULT_SETTINGS)
    ((name, *report),) = build_encryption_report(
        names, folder / "sealed", SECRET
    ).collect()
    ciphertext = (folder / "sealed").read(name)
    digests = [
        hashlib.sha256(content).hexdigest() for content in (ciphertext, b"x" * 40)
    ]
    assert report == [40, 64, ciphertext[8:16].hex(), *digests]


def test_outbox_contains_exactly_the_expected_files(delivered, odd_dir):
    outbox = delivered.outbox.folder
    expected = run_reference_query("delivered_files", odd_dir)
    assert_results_equal(describe_outbox(outbox, SECRET, DEFAULT_SETTINGS), expected)
    assert sorted(snapshot_files(local_path(outbox))) == sorted(
        expected["file_name"].to_pylist()
    )
    assert outbox.read(outbox.glob("*HEADER*")[0]) == HEADER


def test_valid_delivery_reconciles(delivered, odd_dir):
    report_df = reconcile(delivered.outbox.folder, SECRET, DEFAULT_SETTINGS)
    assert_results_equal(report_df, run_reference_query("reconciled_files", odd_dir))


def test_reconcile_reports_each_missing_or_corrupt_file(delivered, folder, tmp_path):
    original_paths = sorted(local_path(delivered.outbox.folder).glob("EXTRACT_2*.enc"))
    swapped, missing, truncated, corrupted, *intact = original_paths
    for path in [*intact, original_paths[0].with_name(MANIFEST_NAME)]:
        shutil.copy(path, tmp_path)
    folder.write(swapped.name, missing.read_bytes())
    folder.write(truncated.name, truncated.read_bytes()[:-16])
    folder.write(corrupted.name, b"Unsalted" + corrupted.read_bytes()[8:])

    statuses = dict(
        reconcile(folder, SECRET, DEFAULT_SETTINGS)
        .select("enc_name", "status")
        .collect()
    )
    assert [statuses[path.name] for path in original_paths[:4]] == [
        "mismatch",
        "missing",
        *["unreadable"] * 2,
    ]
    assert {statuses[path.name] for path in intact} == {"match", "repeated_users"}


def test_restart_publishes_each_file_once_and_manifest_last(
    delivered, folder, tmp_path
):
    first, second = delivered.outbox.folder.glob("*.enc")[:2]

    class FailingOutbox(Outbox):
        def release(self, uploaded):
            super().release(uploaded.filter(uploaded.file_name == first))
            (tmp_path / f"{second}.tmp").write_bytes(b"half")
            raise OSError("connection lost")

    class OrderCheckingOutbox(Outbox):
        def release_manifest(self, name):
            assert self.folder.glob("*.tmp") == [f"{MANIFEST_NAME}.tmp"]
            super().release_manifest(name)

    with pytest.raises(OSError, match="connection lost"):
        replace(delivered, outbox=FailingOutbox(folder)).run()
    after_failure = snapshot_files(tmp_path)
    assert [name for name in after_failure if not name.endswith(".tmp")] == [first]
    delivery = replace(delivered, outbox=OrderCheckingOutbox(folder))
    delivery.run()
    after_restart = snapshot_files(tmp_path)
    delivery.run()

    assert snapshot_files(tmp_path) == after_restart
    assert after_restart[first] == after_failure[first]
    assert sorted(after_restart) == delivered.outbox.folder.glob("*")
    assert all(
        folder.read(name) == delivered.outbox.folder.read(name)
        for name in after_restart
    )


def test_daily_run_stops_at_failed_stage_and_resumes(spark, delivered, odd_dir, folder):
    tables = ParquetTables(spark, odd_dir)
    delivery = make_delivery(delivered.inbox, folder)
    tables["brands"] = tables["brands"].replace("other", "main")
    with pytest.raises(StageFailedError, match="stage 2, 'extract'"):
        DailyRun(tables, delivery).run()
    assert not folder.has("outbox") and not folder.has("main/20240115/shards")

    report_df = DailyRun(ParquetTables(spark, odd_dir), delivery).run()
    assert_results_equal(report_df, run_reference_query("daily_stage_counts", odd_dir))


def test_daily_delivery_is_incremental_and_rejects_modified_files(folder, tmp_path):
    def run_delivery(day: int, work_dir: str = "") -> None:
        settings = replace(DEFAULT_SETTINGS, run_date=date(2024, 1, day))
        replace(
            delivery, settings=settings, work=Folder(folder.spark, tmp_path / work_dir)
        ).run()

    next_day_name = EXTRACT_NAME.replace("0115", "0116")
    delivery = make_delivery(folder / "inbox", folder)
    delivery.inbox.write(EXTRACT_NAME, b"USER_ID\na\n")
    run_delivery(16)
    (tmp_path / "inbox" / EXTRACT_NAME).touch()
    delivery.inbox.write(next_day_name, b"USER_ID\nb\nb\n")
    run_delivery(17)
    run_delivery(18)
    entries_df = describe_manifests(
        delivery.outbox.folder, SECRET, DEFAULT_SETTINGS
    ).filter("NOT is_last")
    assert to_sorted_rows(entries_df) == [
        (MANIFEST_NAME, EXTRACT_NAME.replace(".csv", ".enc"), 2, False, 2),
        (
            MANIFEST_NAME.replace("0115", "0116"),
            next_day_name.replace(".csv", ".enc"),
            2,
            False,
            3,
        ),
    ]

    published = snapshot_files(tmp_path / "outbox")
    (tmp_path / "inbox" / EXTRACT_NAME).write_bytes(b"USER_ID\na\nb\nc\n")
    with pytest.raises(Exception, match="was delivered before with other content"):
        run_delivery(19)
    with pytest.raises(Exception, match="exists already, with other content"):
        run_delivery(19, work_dir="without the record")
    assert snapshot_files(tmp_path / "outbox") == published


def test_resume_rejects_changed_settings(delivered):
    with pytest.raises(WorkFolderMismatchError, match="header_count"):
        replace(delivered, settings=replace(DEFAULT_SETTINGS, header_count=7)).run()
