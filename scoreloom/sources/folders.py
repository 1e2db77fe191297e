"""Shared storage directories, with DataFrame file listings and small marker file I/O."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreloom.runtime import (
    with_unknown_size,
    new_scratch_path,
    scratch_under,
    get_shared_root,
)
from scoreloom.settings import Settings
from scoreloom.sources import task_files

FILE_LISTING_SCHEMA = "file_name string, path string, size long, modified long"

# These settings only affect labels, which separately track the rules that produced them.
_LABEL_SETTINGS = ("interest_threshold",)


class WorkFolderMismatchError(RuntimeError):
    """Raised when a work folder was initialized with different metadata and cannot be resumed."""


class Folder:
    """A directory on shared storage. Operations that scale with data volume run on executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(str(path))
        file_system = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = file_system.makeQualified(input_path)
        self.path: str = self._root.toString()
        # Use the raw local file system to avoid writing checksum sidecar files.
        self._fs = (
            file_system.getRaw() if self.path.startswith("file:") else file_system
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.file(name))

    def file(self, name: str) -> str:
        """Return the full path of an entry, rejecting path traversal."""
        return task_files.inside(self.path, name)

    def literal(self, name: str) -> str:
        """Return the full path of an entry with glob characters escaped for Spark readers."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.file(name))

    def next_path(self, stem: str) -> str:
        """Return the first unused ``<stem>-<n>`` path, from 1, to preserve earlier output."""
        return self.file(
            next(name for i in count(1) if not self.has(name := f"{stem}-{i}"))
        )

    def _entry(self, name: str):
        return self._hadoop_path(self.file(name))

    def create(self) -> None:
        if not self._fs.mkdirs(self._root):
            raise OSError(f"Could not create {self.path}")

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def require(self) -> "Folder":
        """Return this folder, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"There is no folder {self.path}")
        return self

    def files(self, file_names_df: DataFrame | None = None) -> DataFrame:
        """List files non-recursively as ``FILE_LISTING_SCHEMA`` rows.

        If ``file_names_df`` is given, only its ``file_name`` values are looked up. The listing runs
        on executors each time the result is evaluated, and is empty if the folder does not exist.
        ``modified`` is in nanoseconds.
        """
        root = self.path

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for names in (batch["file_name"].to_pylist() for batch in batches):
                requested = (
                    task_files.get_file_info(task_files.inside(root, name))
                    for name in names
                )
                file_infos = (
                    task_files.list_directory(root) if names == [None] else requested
                )
                rows = [
                    (
                        info.base_name,
                        f"{root}/{info.base_name}",
                        info.size,
                        info.mtime_ns,
                    )
                    for info in file_infos
                    if info.is_file
                ]
                if rows:
                    columns = list(map(list, zip(*rows)))
                    yield pa.record_batch(
                        columns, ["file_name", "path", "size", "modified"]
                    )

        if file_names_df is not None:
            return (
                file_names_df.select("file_name")
                .distinct()
                .mapInArrow(list_files, FILE_LISTING_SCHEMA)
            )
        sentinel_df = self.spark.sql("SELECT string(NULL) AS file_name")
        return with_unknown_size(sentinel_df).mapInArrow(
            list_files, FILE_LISTING_SCHEMA
        )

    def adopt(self, staged_df: DataFrame) -> None:
        """Concatenate each row's ``pieces`` on an executor and commit them as ``file_name``.

        Existing files are never overwritten; one with different content raises an error.
        """
        root = self.path

        def commit_file(file_name: str, pieces: list[str]) -> None:
            task_files.commit_part_files(pieces, task_files.inside(root, file_name))

        task_files.run_in_tasks(staged_df.select("file_name", "pieces"), commit_file)

    def adopt_one(self, path: str, name: str) -> None:
        """Commit a single complete file like ``adopt``, without launching a Spark job."""
        task_files.commit_part_files([path], self.file(name))

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        matches = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(
            entry.getPath().toString()[len(self.path) + 1 :] for entry in matches
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        source = self._entry(name)
        target = self._entry(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.file(new_name))
        if "/" in new_name:
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(source, target):
            raise OSError(f"Could not rename {self.file(name)} to {new_name}")

    def read(self, name: str) -> bytes:
        """Read a small file into driver memory."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def bind(self, name: str, metadata: Mapping[str, object]) -> None:
        """Save run metadata to a marker file, or validate it against the existing file.

        Raises:
            WorkFolderMismatchError: If a value in ``metadata`` differs from the stored value.
        """
        payload = json.dumps(metadata, default=str, indent=1)
        if not self.has(name):
            self.write(name, payload.encode())
        stored = json.loads(self.read(name))
        current = json.loads(payload)
        if changed_keys := [key for key in current if stored.get(key) != current[key]]:
            raise WorkFolderMismatchError(
                f"The work in {self.path} began with other {', '.join(changed_keys)}"
            )

    def remove_own(self, name: str) -> None:
        """Recursively delete an entry.

        Use only for uniquely named entries that the caller created during this run.
        """
        self._fs.delete(self._entry(name), True)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subfolder, yield its name, and delete it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        try:
            yield name
        finally:
            self.remove_own(name)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    parent, _, name = Folder(spark, path).path.rpartition("/")
    return Folder(spark, f"{parent}/").read(name)


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Read the first line of a small file, such as a passphrase file."""
    return read_small_file(spark, path).partition(b"\n")[0]


def get_work_folder(
    spark: SparkSession, purpose: str, path: str | None = None
) -> Folder:
    """Return the folder at ``path``, defaulting to a new one in shared scratch space."""
    return Folder(spark, path or new_scratch_path(spark, purpose))


def open_day_folder(work_folder: Folder, settings: Settings) -> Folder:
    """Open the work subfolder for a tenant and day. Resuming requires the same output settings."""
    day_folder = work_folder / f"{quote(settings.tenant, safe='')}/{settings.cohort()}"
    day_folder.bind("settings.json", get_output_settings(settings))
    return day_folder


def get_output_settings(settings: Settings) -> dict[str, object]:
    """Return the settings that affect the contents of the daily extract and delivery."""
    return {
        name: value
        for name, value in asdict(settings).items()
        if name not in _LABEL_SETTINGS
    }


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, invalidating any DataFrames backed by it."""
    root = Folder(spark, get_shared_root(spark))
    with root.staging() as staging_name, scratch_under(root.file(staging_name)):
        yield
