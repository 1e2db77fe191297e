"""Chunked AES-256-CBC encryption and decryption in OpenSSL's salted file format.

A file consists of ``Salted__``, an 8-byte salt and the ciphertext. Spark's AES functions pad every
value and prepend the IV; these expressions strip both so that chunks concatenate into one stream.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_encrypt,
    concat,
    length,
    lit,
    substr,
    try_aes_decrypt,
    when,
)

MAGIC = b"Salted__"
SALT_BYTES = 8
PREAMBLE_BYTES = len(MAGIC) + SALT_BYTES
BLOCK_BYTES = 16
KEY_BYTES = 32


def derive_key(
    passphrase: bytes, salt: bytes, digest: str = "sha256"
) -> tuple[bytes, bytes]:
    """Derive the key and IV as ``openssl enc`` does. OpenSSL before 1.1.0 defaulted to ``md5``."""
    key_material = block = b""
    while len(key_material) < KEY_BYTES + BLOCK_BYTES:
        block = hashlib.new(digest, block + passphrase + salt).digest()
        key_material += block
    return key_material[:KEY_BYTES], key_material[KEY_BYTES : KEY_BYTES + BLOCK_BYTES]


def _encrypt_with_padding(plaintext: Column, key: Column, iv: Column) -> Column:
    iv_and_ciphertext = aes_encrypt(plaintext, key, lit("CBC"), lit("PKCS"), iv)
    return substr(iv_and_ciphertext, lit(BLOCK_BYTES + 1))


def encrypt_chunk(
    plaintext: Column, key: Column, iv: Column, is_last: Column
) -> Column:
    """Encrypt a chunk, keeping the padding only for the last chunk of a file.

    ``iv`` is the file's IV for the first chunk and the previous ciphertext block for later chunks.
    """
    output_length = length(plaintext) + when(is_last, BLOCK_BYTES).otherwise(0)
    return substr(_encrypt_with_padding(plaintext, key, iv), lit(1), output_length)


def decrypt_chunk(
    ciphertext: Column, key: Column, iv: Column, is_last: Column
) -> Column:
    """Decrypt a chunk, returning null if decryption fails.

    Non-final chunks are unpadded, so a padding block that continues the CBC chain is appended.
    """
    padding = _encrypt_with_padding(
        lit(b""), key, substr(ciphertext, lit(-BLOCK_BYTES))
    )
    padded = concat(iv, ciphertext, when(is_last, lit(b"")).otherwise(padding))
    return try_aes_decrypt(padded, key, lit("CBC"), lit("PKCS"))
