"""Encrypting and decrypting folders of files, compatibly with ``openssl enc -aes-256-cbc``.

Tasks read the files in chunks, Spark's AES functions transform the chunks, and tasks write the
results, so a file may be of any size.
"""

import os
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull

from scoreloom.functions.cipher import (
    BLOCK_BYTES,
    MAGIC,
    PREAMBLE_BYTES,
    SALT_BYTES,
    decrypt_chunk,
    derive_key,
    encrypt_chunk,
)
from scoreloom.runtime import materialize
from scoreloom.sources import task_files
from scoreloom.sources.folders import Folder, read_first_line
from scoreloom.sources.task_files import map_in_tasks, read_range, write_part_file
from scoreloom.sources.text_files import collect_ordered_parts

# Must be a multiple of the cipher block size. A task runs one Python worker per chunk in a job,
# and each worker holds several copies of its chunk, so this bounds memory use outside the heap.
CHUNK_BYTES = 4 << 20

_CHUNKS_PER_JOB = 4
_CIPHER_INPUT_SCHEMA = "data binary, key binary, iv binary, is_last boolean"
# Per-file encryption state. It contains no secrets, so it is safe to persist between jobs.
_CBC_STATE_SCHEMA = "file_name string, path string, size long, salt binary, tail binary, pieces array<string>"


@dataclass(frozen=True)
class Secret:
    """A passphrase and the digest that the recipient's OpenSSL uses for key derivation.

    The passphrase never appears in a query plan or in this object's ``repr``.
    """

    passphrase: bytes = field(repr=False)
    digest: str = "sha256"

    @classmethod
    def from_key_file(
        cls, spark: SparkSession, path: str, digest: str = "sha256"
    ) -> "Secret":
        """Read the passphrase from the first line of a file."""
        passphrase = read_first_line(spark, path)
        if not passphrase:
            raise ValueError(f"The first line of {path} is empty")
        return cls(passphrase, digest)


def encrypt_files(
    files: DataFrame, target: Folder, secret: Secret, chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Encrypt the file at each ``path`` with a fresh salt, writing ``file_name`` in ``target``.

    In CBC mode each chunk depends on the previous one. The first job encrypts the first chunk of
    every file, and each later job encrypts several more chunks of the unfinished files. Outputs
    are committed only if all files succeed. Files already in ``target`` are not overwritten.
    """
    cbc_state = files.select("file_name", "path", "size")
    num_chunks = 1
    has_more_chunks = F.size("pieces").cast("long") * chunk_bytes < col("size")
    with target.staging() as staging_name:
        advance = partial(
            _advance_encryption,
            target.path,
            target.file(staging_name),
            secret,
            chunk_bytes,
        )
        while num_chunks:
            cbc_state = task_files.distribute_work(cbc_state, "file_name")
            for _ in range(num_chunks):
                chunks = map_in_tasks(
                    cbc_state,
                    partial(advance, True),
                    f"{_CBC_STATE_SCHEMA}, {_CIPHER_INPUT_SCHEMA}",
                )
                ciphertext = encrypt_chunk(
                    chunks.data, chunks.key, chunks.iv, chunks.is_last
                )
                cbc_state = chunks.withColumn("sealed", ciphertext).drop(
                    "data", "key", "iv", "is_last"
                )
            cbc_state = materialize(
                map_in_tasks(cbc_state, partial(advance, False), _CBC_STATE_SCHEMA)
            )
            num_chunks = (
                _CHUNKS_PER_JOB if cbc_state.filter(has_more_chunks).count() else 0
            )
        target.adopt(task_files.distribute_work(cbc_state, "file_name"))


def decrypt_files(
    files: DataFrame, target: Folder, secret: Secret, chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Decrypt the file at each ``path``, writing ``file_name`` in ``target``.

    All chunks are decrypted in parallel. Corrupt files are skipped.
    """

    def read_chunk(file_name: str, path: str, size: int, offset: int) -> tuple:
        preamble = read_range(path, 0, PREAMBLE_BYTES)
        key, iv = derive_key(secret.passphrase, preamble[len(MAGIC) :], secret.digest)
        if offset > PREAMBLE_BYTES:
            iv = read_range(path, offset - BLOCK_BYTES, BLOCK_BYTES)
        data = (
            read_range(path, offset, chunk_bytes)
            if preamble.startswith(MAGIC)
            else None
        )
        return file_name, offset, data, key, iv, offset + chunk_bytes >= size

    size = col("size")
    valid_size_files = files.filter((size % BLOCK_BYTES == 0) & (size > PREAMBLE_BYTES))
    chunks = task_files.chunks(
        valid_size_files["file_name", "path", "size"], chunk_bytes, PREAMBLE_BYTES
    )
    encrypted = map_in_tasks(
        chunks, read_chunk, f"file_name string, offset long, {_CIPHER_INPUT_SCHEMA}"
    )
    plaintext = decrypt_chunk(
        encrypted.data, encrypted.key, encrypted.iv, encrypted.is_last
    )
    decrypted = encrypted.select("file_name", "offset", plaintext.alias("data"))
    with target.staging() as staging_name:
        staging = target.file(staging_name)

        def write_chunk(file_name: str, offset: int, data: bytes | None) -> tuple:
            return (
                file_name,
                offset,
                None if data is None else write_part_file(staging, [data]),
            )

        parts = map_in_tasks(
            decrypted, write_chunk, "file_name string, offset long, piece string"
        )
        target.adopt(
            collect_ordered_parts(parts, "offset").filter(forall("pieces", isnotnull))
        )


def _advance_encryption(
    target: str,
    staging: str,
    secret: Secret,
    chunk_bytes: int,
    loads_next: bool,
    *,
    file_name: str,
    path: str,
    size: int,
    salt: bytes | None = None,
    tail: bytes | None = None,
    pieces: list[str] | None = None,
    sealed: bytes | None = None,
) -> tuple | None:
    """Write any ciphertext in ``sealed`` to a part file, and read the next chunk if requested."""
    if (
        salt is None
        and task_files.get_file_info(task_files.inside(target, file_name)).is_file
    ):
        return None
    salt = salt or os.urandom(SALT_BYTES)
    pieces = pieces or []
    if sealed is not None:
        preamble = b"" if pieces else MAGIC + salt
        pieces = [*pieces, write_part_file(staging, [preamble, sealed])]
        tail = sealed[-BLOCK_BYTES:]
    cbc_state = file_name, path, size, salt, tail, pieces
    if not loads_next:
        return cbc_state
    offset = len(pieces) * chunk_bytes
    data = (
        read_range(path, offset, chunk_bytes) if offset < size or not pieces else None
    )
    key, iv = derive_key(secret.passphrase, salt, secret.digest)
    return *cbc_state, data, key, tail or iv, offset + chunk_bytes >= size
