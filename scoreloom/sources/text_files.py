"""Read and write named text files as DataFrames of ``file_name``, ``line_no`` and ``line``.

Lines are split on line feeds; all other bytes are preserved, including carriage returns and BOMs.
Input files are listed in a DataFrame (see ``Folder.files``), so reads scale to any number of files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from scoreloom.functions.times import floor_div
from scoreloom.runtime import materialize
from scoreloom.sources import task_files
from scoreloom.sources.folders import Folder

# Maximum lines that a task sorts and writes per part file. A typical shard fits in one part.
LINES_PER_PART = 32_000
# Bytes that a task reads from a file at a time. It holds several copies in off-heap memory.
SPLIT_BYTES = 4 << 20

_LINES_PER_BATCH = 4_096


def scan_lines(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read files in parallel splits into rows of ``file_name`` and ``line``.

    Each row also has its zero-based ``split`` index, its zero-based position within the split
    (``place``), and the split's line count (``split_lines``).
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            lines = _read_split_lines(split["path"], split["offset"], split_bytes)
            columns = {
                "file_name": pa.repeat(split["file_name"], len(lines)),
                "split": np.full(len(lines), split["offset"] // split_bytes),
                "place": np.arange(len(lines)),
                "split_lines": np.full(len(lines), len(lines)),
                "line": lines.view(pa.string()),
            }
            yield from pa.table(columns).to_batches(_LINES_PER_BATCH)

    splits_df = task_files.chunks(
        files_df.select("file_name", "path", "size"), split_bytes
    )
    schema = "file_name string, split long, place long, split_lines long, line string"
    return splits_df.mapInArrow(read_splits, schema)


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Replace per-split positions with a one-based ``line_no`` within each file.

    ``scanned_df`` must be materialized ``scan_lines`` output. Only one row per split is shuffled.
    """
    running_total = F.sum("split_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = scanned_df.filter("place = 0").select(
        "file_name", "split", (running_total - col("split_lines")).alias("before")
    )
    joined_df = scanned_df.join(materialize(offsets_df), ["file_name", "split"])
    line_no = expr("before + place + 1")
    return joined_df.withColumn("line_no", line_no).drop(
        "before", "place", "split_lines"
    )


def read_lines(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the lines of the given files, numbered from 1 within each file."""
    scanned_df = materialize(scan_lines(files_df, split_bytes))
    return number_lines(scanned_df).select("file_name", "line_no", "line")


def collect_ordered_parts(parts_df: DataFrame, order_col: str) -> DataFrame:
    """Aggregate ``piece`` paths per ``file_name`` into ``pieces``, sorted by ``order_col``."""
    sorted_parts = sort_array(collect_list(struct(order_col, "piece"))).piece
    return (
        task_files.distribute_work(parts_df, "file_name")
        .groupBy("file_name")
        .agg(sorted_parts.alias("pieces"))
    )


@contextmanager
def staged_files(
    lines: DataFrame, folder: Folder, piece_lines: int = LINES_PER_PART
) -> Iterator[DataFrame]:
    """Yield a DataFrame of each ``file_name`` and its part file paths (``pieces``).

    Parts are written lazily to a hidden staging subfolder of ``folder``. Lines that still have
    their input ``split`` column are already co-located and need no shuffle. Otherwise they are
    first repartitioned into parts of up to ``piece_lines`` lines.
    """
    if "split" not in lines.columns:
        lines = lines.withColumn("split", floor_div(col("line_no"), piece_lines))
        lines = lines.repartition("file_name", "split")
    sorted_df = lines.sortWithinPartitions("file_name", "line_no").select(
        "file_name",
        "split",
        "line_no",
        concat("line", lit("\n")).cast("binary").alias("line"),
    )
    with folder.staging() as staging_name:
        write_parts = partial(_write_part_files, folder.file(staging_name))
        parts_df = sorted_df.mapInArrow(
            write_parts, "file_name string, first long, piece string"
        )
        yield collect_ordered_parts(parts_df, "first")


def write_named_files(
    lines: DataFrame, folder: Folder, piece_lines: int = LINES_PER_PART
) -> None:
    """Write one file for each ``file_name``, in ``line_no`` order.

    Each file is moved to its final path only when complete. Existing files with identical content
    are skipped, so an interrupted job can safely be rerun; different content raises an error.
    """
    with staged_files(lines, folder, piece_lines) as staged_df:
        folder.adopt(staged_df)


def _read_split_lines(path: str, offset: int, length: int) -> pa.Array:
    """Read the lines that start within a byte range. The last line may extend past the range."""
    start = max(offset - 1, 0)
    data = task_files.read_range(path, start, offset + length - start)
    buffers = [data.partition(b"\n")[2] if offset else data]
    if not buffers[0]:
        return pa.array([], pa.binary())
    end, read_size = start + len(data), 1 << 16
    while not buffers[-1].endswith(b"\n") and (
        chunk := task_files.read_range(path, end, read_size)
    ):
        buffers.append(b"".join(chunk.partition(b"\n")[:2]))
        end, read_size = end + read_size, 2 * read_size
    text = pa.array([b"".join(buffers).removesuffix(b"\n")])
    return pc.split_pattern(text, b"\n").flatten()


def _write_part_files(
    staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one part file per file name and split, streaming one batch at a time."""
    for (file_name, _), group in groupby(
        _slice_batches_by_split(batches), key=lambda item: item[0]
    ):
        slices = (batch for _, batch in group)
        head = next(slices)
        lines = (
            batch["line"].drop_null().to_numpy(False) for batch in chain([head], slices)
        )
        part_path = task_files.write_part_file(staging, map(b"".join, lines))
        first_line_no = head["line_no"][0].as_py()
        yield pa.record_batch(
            {"file_name": [file_name], "first": [first_line_no], "piece": [part_path]}
        )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slice batches wherever ``(file_name, split)`` changes and yield ``(key, slice)`` pairs."""
    for batch in (batch for batch in batches if batch.num_rows):
        file_names, splits = batch["file_name"], batch["split"]
        key_changed = pc.or_(
            *(pc.not_equal(key[1:], key[:-1]) for key in (file_names, splits))
        )
        starts = [0, *(np.flatnonzero(key_changed.to_numpy(False)) + 1)]
        for start, end in pairwise([*starts, batch.num_rows]):
            yield (file_names[start].as_py(), splits[start].as_py()), batch[start:end]
