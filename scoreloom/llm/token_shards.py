"""Store a tokenized corpus as a folder of wavelet matrix files that can be read back and searched.

Files are written and read inside tasks. Each task attempt uses unique file names, and the
manifest, which Spark commits last, lists only the files from successful attempts.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scoreloom.llm.arrays import lengths_to_offsets, iter_text_blocks
from scoreloom.llm.frames import share, stage
from scoreloom.llm.tokenizing import TextEncoder
from scoreloom.llm.wavelet import WaveletMatrix, serialize_wavelet_matrix
from scoreloom.operators.ordered import compute_running_aggregates
from scoreloom.sources import task_files
from scoreloom.sources.folders import Folder

_BLOCK_BYTES = 10 << 20


@dataclass(frozen=True)
class TokenShards:
    """Token shards in ``folder``. Positions are token offsets from the start of the first shard."""

    folder: Folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: Folder,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 23,
    ) -> "TokenShards":
        """Tokenize each ``text`` in full, append ``end_id``, and write shards in ``doc_id`` order.

        Documents never span shards; a shard is closed once it reaches ``shard_tokens`` tokens. Null
        or empty text encodes to just ``end_id``. Null ids sort first, rows with duplicate ids are
        all written, sorted by text, and other columns are ignored. Empty input produces no shards.
        Raises ``FileExistsError`` if the folder already contains a manifest.
        """
        if folder.has("manifest"):
            raise FileExistsError(f"{folder.path} holds token shards already.")
        encoder = share(docs.sparkSession, TextEncoder(tokenizer_path))
        folder.create()
        root = folder.path

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Each task has one core, so tokenizer threads would only compete with other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            partition_id = TaskContext.get().partitionId()
            shards = _iter_shards(batches, encoder.value, end_id, shard_tokens)
            for shard_no, (tokens, documents) in enumerate(shards):
                filename = (
                    f"tokens-{partition_id:06d}-{shard_no:05d}-{uuid.uuid4().hex}.wvm"
                )
                task_files.write(
                    f"{root}/{filename}", [serialize_wavelet_matrix(tokens, documents)]
                )
                entry = {
                    "part": partition_id,
                    "no": shard_no,
                    "file": filename,
                    "n_tokens": len(tokens),
                }
                yield pa.RecordBatch.from_pylist([entry])

        texts = docs.selectExpr("CAST(doc_id AS long)", "text")
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        files = sorted_texts.mapInArrow(
            write_partition, "part long, no long, file string, n_tokens long"
        )
        files = stage(files).withColumn("end", col("n_tokens"))
        file_offsets = compute_running_aggregates(files, [], "no", col("part"), ["end"])
        manifest = file_offsets.selectExpr(
            "file", "end - n_tokens AS start", "n_tokens"
        )
        manifest.write.parquet(folder.file("manifest"))
        return cls(folder)

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` position and ``n_tokens``."""
        return self.folder.spark.read.parquet(self.folder.file("manifest"))

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        The end id is included. ``ids`` is a binary column of little-endian unsigned 32-bit
        integers, ready for use in a training loop.
        """

        def read_documents(matrix: WaveletMatrix, shard_start: int) -> dict:
            documents = matrix.documents()
            offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())
            buffers = [(4 * offsets).astype(np.int32), matrix.tokens().astype("<u4")]
            ids = pa.Array.from_buffers(
                pa.binary(), len(documents), [None, *map(pa.py_buffer, buffers)]
            )
            columns = {
                "doc_id": documents["doc_id"],
                "start": shard_start + offsets[:-1],
            }
            return columns | {"n_tokens": documents["n_tokens"], "ids": ids}

        return self._each_shard(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``."""

        def read_tokens(matrix: WaveletMatrix, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(end, shard_start + matrix.length)
            )
            return {
                "position": positions,
                "token": matrix.access(positions - shard_start),
            }

        overlaps_range = f"start < {end:d} AND start + n_tokens > {start:d}"
        return self._each_shard(
            read_tokens, "position long, token long", overlaps_range
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` across all shards without decoding them."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(matrix: WaveletMatrix, _: int) -> dict:
            counts = [matrix.count(token) for token in unique_tokens.tolist()]
            return {"token": unique_tokens, "occurrences": np.array(counts, np.int64)}

        shard_counts = self._each_shard(count_tokens, "token long, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def locate(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(matrix: WaveletMatrix, shard_start: int) -> dict:
            documents = matrix.documents()
            positions = matrix.occurrences(token)
            offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())
            doc_indices = offsets.searchsorted(positions, "right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": documents["doc_id"].take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }

        return self._each_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _each_shard(
        self,
        func: Callable[[WaveletMatrix, int], dict],
        schema: str,
        condition: str = "true",
    ) -> DataFrame:
        """Apply ``func`` to each shard and its start position in a task, returning its columns."""
        root = self.folder.path

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch.to_pylist()):
                matrix = WaveletMatrix(
                    partial(task_files.read_range, f"{root}/{shard['file']}")
                )
                yield from pa.table(func(matrix, shard["start"])).to_batches()

        # Repartition explicitly: the manifest is so small that Spark would not parallelize the work.
        num_partitions = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.manifest()
            .filter(condition)
            .repartition(num_partitions)
            .mapInArrow(process_partition, schema)
        )


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield the token array and document table of each shard."""
    token_dtype = np.min_scalar_type(max(encoder.largest_id, end_id))
    tokens = np.empty(0, token_dtype)
    documents = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()}).empty_table()
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        ids = encoder.encode(block["text"])
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        block_tokens = np.insert(
            ids.flatten().to_numpy().astype(token_dtype), np.cumsum(lengths), end_id
        )
        block_docs = pa.table([block["doc_id"], lengths + 1], schema=documents.schema)
        tokens = np.append(tokens, block_tokens)
        documents = pa.concat_tables([documents, block_docs])
        while len(tokens) >= shard_tokens:
            end_offsets = np.cumsum(documents["n_tokens"].to_numpy())
            last_doc = end_offsets.searchsorted(shard_tokens)
            yield tokens[: end_offsets[last_doc]], documents[
                : last_doc + 1
            ].combine_chunks()
            tokens = tokens[end_offsets[last_doc] :]
            documents = documents[last_doc + 1 :]
    if len(tokens):
        yield tokens, documents.combine_chunks()
