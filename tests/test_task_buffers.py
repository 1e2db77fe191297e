"""Python workers buffer only a few megabytes of a file at a time. All test data is synthetic."""

import pyarrow as pa
import pytest

from scoreloom.sources import encrypted_files, task_files, text_files
from scoreloom.sources.encrypted_files import Secret, decrypt_files, encrypt_files
from tests.support import local_path

MAX_BUFFER_BYTES = 5 << 20
LINE, LINES = b"x" * 1_023 + b"\n", 22 * 1_024


@pytest.fixture
def large_file(folder):
    """Write one file several times larger than the worker buffer limit and return its listing."""
    (local_path(folder) / "large.csv").write_bytes(LINE * LINES)
    return folder.files()


def test_large_file_is_encrypted_and_decrypted_in_small_chunks(
    folder, large_file, monkeypatch
):
    def bounded_read(path, offset, length):
        if length > MAX_BUFFER_BYTES:
            raise MemoryError(f"{length} bytes at once")
        return task_files.read_range(path, offset, length)

    monkeypatch.setattr(encrypted_files, "read_range", bounded_read)
    # Dummy passphrase used only for this test.
    secret = Secret(b"made-up-phrase")
    encrypt_files(large_file, folder / "sealed", secret)
    decrypt_files((folder / "sealed").files(), folder / "opened", secret)
    assert (local_path(folder) / "opened/large.csv").read_bytes() == LINE * LINES


def test_part_file_is_written_without_buffering_all_lines(folder):
    allocated_bytes = []

    def generate_batches():
        for start in range(0, LINES, 1_024):
            allocated_bytes.append(pa.total_allocated_bytes())
            common_fields = {"file_name": "large.csv", "split": 0, "line": LINE}
            rows = [
                common_fields | {"line_no": start + offset} for offset in range(1_024)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    (result_batch,) = text_files._write_part_files(folder.path, generate_batches())
    assert b"".join(task_files.stream(result_batch["piece"][0].as_py())) == LINE * LINES
    assert max(allocated_bytes) - allocated_bytes[0] < MAX_BUFFER_BYTES


def test_large_file_is_read_in_small_splits(large_file):
    split_counts = text_files.scan_lines(large_file).groupBy("split").count().collect()
    assert sum(line_count for _, line_count in split_counts) == LINES
    assert (
        max(line_count for _, line_count in split_counts) * len(LINE) < MAX_BUFFER_BYTES
    )
