"""Tests for the command-line interface. The key and header files contain dummy values."""

import pytest

from scoreloom.cli import main
from scoreloom.sources.tables import ParquetTables
from scoreloom.sources.text_files import write_named_files
from tests.support import assert_results_equal, run_reference_query, snapshot_files


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    def run(*command, options, run_date="2024-01-16"):
        path_args = [
            f"--{name}={odd_dir if name == 'data' else tmp_path / name}"
            for name in options
        ]
        return main([*command, *path_args, f"--run-date={run_date}"])

    return run


@pytest.fixture
def inbox(spark, folder, odd_dir):
    write_named_files(ParquetTables(spark, odd_dir)["extract_lines"], folder / "inbox")


def test_list_prints_job_descriptions(capsys):
    assert main(["list"]) == 0
    assert "profile_extract: Write yesterday's wide table" in capsys.readouterr().out


def test_job_accepts_parameters_and_saves_result(spark, run, odd_dir, tmp_path):
    command = "job", "catch_up_keys", "--set", "days=1"
    assert run(*command, options=["data", "save"], run_date="2024-01-15") == 0
    key_sets = run_reference_query("daily_key_sets", odd_dir)
    expected = key_sets.filter(
        [cohort == "20240114" for cohort in key_sets["cohort"].to_pylist()]
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "save")), expected.drop_columns("cohort")
    )


@pytest.mark.usefixtures("inbox")
def test_daily_is_idempotent_and_reconcile_detects_corruption(spark, run, tmp_path):
    (tmp_path / "key-file").write_text("made-up phrase\n")
    (tmp_path / "header-file").write_text("made-up header")
    options = ["data", "inbox", "work", "outbox", "key-file", "header-file"]
    assert run("daily", options=options) == 0
    snapshot = snapshot_files(tmp_path)
    assert run("daily", options=options) == 0
    assert snapshot_files(tmp_path) == snapshot

    assert run("reconcile", options=["outbox", "key-file"]) == 0
    min(tmp_path.glob("outbox/*.enc")).write_text("made-up damage")
    assert run("reconcile", options=["outbox", "key-file", "save"]) == 1
    report = spark.read.parquet(str(tmp_path / "save"))
    assert report.count() == len(list(tmp_path.glob("outbox/EXTRACT_2*.enc")))


@pytest.mark.usefixtures("inbox")
def test_label_stream_resumes_from_batch_job_state(run, tmp_path, capsys):
    assert run("labels", options=["data", "inbox", "work"]) == 0
    assert "users_after" in capsys.readouterr().out
    snapshot = snapshot_files(tmp_path / "work/user_categories")
    assert run("stream", "labels", options=["data", "inbox", "work"]) == 0
    assert snapshot_files(tmp_path / "work/user_categories") == snapshot


@pytest.mark.usefixtures("inbox")
def test_archive_writes_one_row_per_input_line(spark, run, odd_dir, tmp_path):
    assert run("archive", options=["inbox", "save"]) == 0
    expected = ParquetTables(spark, odd_dir)["extract_lines"].toArrow()
    assert_results_equal(spark.read.parquet(str(tmp_path / "save")), expected)


def test_daily_without_inbox_encodes_exported_shards_for_labelling(
    run, odd_dir, tmp_path, capsys
):
    (tmp_path / "key-file").write_text("made-up phrase\n")
    (tmp_path / "header-file").write_text("made-up header")
    assert (
        run("daily", options=["data", "work", "outbox", "key-file", "header-file"]) == 0
    )
    day_dir = tmp_path / "work/main/20240115"
    (coded_file,) = day_dir.glob("repaired/*.csv")
    assert (
        coded_file.read_bytes().count(b"\n")
        == 1 + run_reference_query("exported_rows", odd_dir).num_rows
    )

    input_args = (
        f"--inbox={day_dir}/repaired",
        f"--code-dictionary={day_dir}/code_dictionary",
    )
    assert run("labels", *input_args, options=["data", "work"]) == 0
    assert "users_after" in capsys.readouterr().out


def test_missing_directory_raises_error(run, tmp_path):
    (tmp_path / "key-file").write_text("made-up phrase\n")
    with pytest.raises(FileNotFoundError, match="inbox"):
        run("labels", options=["data", "inbox", "work"])
    with pytest.raises(SystemExit, match="no manifest"):
        run("reconcile", options=["outbox", "key-file"])
