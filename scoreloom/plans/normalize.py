"""Normalize extract files saved with CRLF line endings or a byte-order mark (BOM).

The readers preserve every byte of a line, so a BOM would end up in the first column's name, and a
carriage return in the last column's name and values.
"""

from codecs import BOM_UTF8

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scoreloom.functions.fields import is_number
from scoreloom.runtime import materialize
from scoreloom.settings import Settings
from scoreloom.sources import task_files
from scoreloom.sources.extracts import (
    ExtractSet,
    count_code_fields,
    filter_extract_files,
)
from scoreloom.sources.folders import Folder
from scoreloom.sources.text_files import SPLIT_BYTES, collect_ordered_parts


def normalize_extracts(
    source: Folder, target: Folder, settings: Settings, chunk_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Copy each extract to ``target``, stripping one leading BOM and converting CRLF to LF.

    All other bytes are preserved, and ``source`` is not modified. Returns one row per
    ``file_name``, with ``had_mark`` and ``crlf_lines`` for the original file, and
    ``clean_sha256``, ``records`` and ``filled_cells`` for the normalized copy.
    """
    files = filter_extract_files(source.require().files(), settings).select(
        "file_name", "path", "size"
    )
    with target.staging() as staging_dir:
        staging_path = target.file(staging_dir)

        def normalize_chunk(file_name: str, path: str, offset: int) -> tuple:
            chunk_with_lookahead = task_files.read_range(path, offset, chunk_bytes + 1)
            chunk = chunk_with_lookahead[:chunk_bytes]
            if chunk_with_lookahead[chunk_bytes:] == b"\n":
                chunk = chunk.removesuffix(b"\r")
            if had_bom := offset == 0 and chunk.startswith(BOM_UTF8):
                chunk = chunk.removeprefix(BOM_UTF8)
            part_file = task_files.write_part_file(
                staging_path, [chunk.replace(b"\r\n", b"\n")]
            )
            return (
                file_name,
                offset,
                part_file,
                had_bom,
                chunk_with_lookahead.count(b"\r\n"),
            )

        schema = "file_name string, offset long, piece string, had_mark boolean, crlf_lines long"
        chunks = task_files.chunks(files, chunk_bytes).drop("size")
        parts = materialize(task_files.map_in_tasks(chunks, normalize_chunk, schema))
        target.adopt(collect_ordered_parts(parts, "offset"))

    changes = parts.groupBy("file_name").agg(
        F.max("had_mark").alias("had_mark"), F.sum("crlf_lines").alias("crlf_lines")
    )
    normalized_files = materialize(target.files(changes))
    checksums = task_files.map_in_tasks(
        task_files.distribute_work(
            normalized_files.select("file_name", "path"), "file_name"
        ),
        lambda file_name, path: (file_name, task_files.sha256(path)),
        "file_name string, clean_sha256 string",
    )
    record_stats = (
        ExtractSet.from_files(normalized_files, settings)
        .records()
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            F.sum(count_code_fields(is_number)).alias("filled"),
        )
        .withColumnRenamed("filled", "filled_cells")
    )
    report = changes.join(materialize(checksums), "file_name").join(
        record_stats, "file_name", "left"
    )
    return report.fillna(0, ["records", "filled_cells"])
