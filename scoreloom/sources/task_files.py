"""Executor-side file operations. Spark has no built-in sink with custom output file names."""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BUFFER_BYTES = 8 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
    return file_system, f"{root.rstrip('/')}/{relative_path}"


def inside(folder: str, name: str) -> str:
    """Join ``folder`` and ``name`` into a path, rejecting path traversal."""
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(f"{name!r} does not name a file inside {folder}")
    return f"{folder}/{name}"


def get_file_info(path: str) -> pyarrow.fs.FileInfo:
    """Return file system metadata for a path, which need not exist."""
    file_system, location = _resolve_filesystem(path)
    return file_system.get_file_info(location)


def list_directory(folder: str) -> list[pyarrow.fs.FileInfo]:
    """List a folder non-recursively, returning an empty list if it does not exist."""
    file_system, location = _resolve_filesystem(folder)
    return file_system.get_file_info(
        pyarrow.fs.FileSelector(location, allow_not_found=True)
    )


def read_range(path: str, offset: int, length: int) -> bytes:
    """Read up to ``length`` bytes from a file, starting at ``offset``."""
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_file(location) as source:
        return source.read_at(min(length, max(source.size() - offset, 0)), offset)


def read_parquet_column(path: str, column_name: str) -> pa.ChunkedArray:
    """Read a single column from a Parquet file."""
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_file(location) as source:
        return pq.ParquetFile(source).read([column_name], use_threads=False)[
            column_name
        ]


def stream(path: str) -> Iterator[bytes]:
    """Yield a file's content one buffer at a time."""
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_stream(location, compression=None) as source:
        while buffer := source.read(BUFFER_BYTES):
            yield buffer


def write(path: str, buffers: Iterable[bytes]) -> int:
    """Write buffers to a file and return the number of bytes written."""
    file_system, location = _resolve_filesystem(path)
    with file_system.open_output_stream(location, compression=None) as target:
        return sum(target.write(buffer) for buffer in buffers)


def write_part_file(folder: str, buffers: Iterable[bytes]) -> str:
    """Write a uniquely named part file and return its path.

    Unique names prevent collisions between attempts of the same task. Only the path returned by
    the successful attempt is used.
    """
    path = f"{folder}/piece-{uuid.uuid4().hex}"
    write(path, buffers)
    return path


def sha256(*paths: str) -> str:
    """Return the SHA-256 hex digest of the files' concatenated content."""
    digest = hashlib.sha256()
    for buffer in chain.from_iterable(map(stream, paths)):
        digest.update(buffer)
    return digest.hexdigest()


def check_existing_target(target: str, sources: Sequence[str]) -> bool:
    """Return whether ``target`` exists, raising if it differs from the concatenated sources."""
    target_info = get_file_info(target)
    if target_info.is_file:
        is_same_size = target_info.size == sum(
            get_file_info(source).size for source in sources
        )
        if not is_same_size or sha256(target) != sha256(*sources):
            raise FileExistsError(f"{target} exists already, with other content")
    return target_info.is_file


def commit_part_files(part_paths: Sequence[str], target: str) -> None:
    """Concatenate part files into ``target`` unless it already exists. Safe to retry."""
    was_moved = (
        not get_file_info(part_paths[0]).is_file and get_file_info(target).is_file
    )
    if was_moved or check_existing_target(target, part_paths):
        return
    staged_path = part_paths[0]
    if len(part_paths) > 1:
        staged_path = write_part_file(
            staged_path.rpartition("/")[0], chain.from_iterable(map(stream, part_paths))
        )
    file_system, location = _resolve_filesystem(target)
    if get_file_info(target.rpartition("/")[0]).type == pyarrow.fs.FileType.NotFound:
        file_system.create_dir(location.rpartition("/")[0])
    file_system.move(_resolve_filesystem(staged_path)[1], location)


def distribute_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition work items across all cores, as Spark would not parallelize so little data."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def chunks(files_df: DataFrame, chunk_bytes: int, start_offset: int = 0) -> DataFrame:
    """Explode each file into one row per chunk ``offset`` (at least one) and repartition."""
    max_offset = greatest(col("size") - 1, lit(start_offset))
    offsets = explode(
        sequence(lit(start_offset).cast("long"), max_offset, lit(chunk_bytes))
    )
    return distribute_work(
        files_df.withColumn("offset", offsets), "file_name", "offset"
    )


def map_in_tasks(
    df: DataFrame, func: Callable[..., Sequence | None], schema: str
) -> DataFrame:
    """Apply ``func`` to each file or chunk row on executors, passing columns as keyword arguments.

    ``func`` returns the values of one output row, or None to emit nothing.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                if (
                    values := func(**batch.slice(row_index, 1).to_pylist()[0])
                ) is not None:
                    yield pa.record_batch(
                        [[value] for value in values], schema=arrow_schema
                    )

    return df.mapInArrow(map_batches, schema)


def run_in_tasks(df: DataFrame, func: Callable[..., None]) -> None:
    """Eagerly call ``func`` for each row on executors, passing columns as keyword arguments."""
    map_in_tasks(df, func, "nothing int").write.format("noop").mode("append").save()
