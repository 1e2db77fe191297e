"""Verify a delivery from the recipient's side, using only the folder and the passphrase."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    left,
    length,
    lit,
    struct,
    when,
)

from scoreloom.functions.file_names import MANIFEST_ENDING, is_header
from scoreloom.plans.repair import parse_manifest_entries
from scoreloom.settings import Settings
from scoreloom.sources.encrypted_files import Secret, decrypt_files
from scoreloom.sources.extracts import ExtractSet
from scoreloom.sources.folders import Folder, get_work_folder
from scoreloom.sources.text_files import scan_lines

VALID_STATUSES = ("match", "repeated_users")

# Appended to an encrypted file's name so that its decrypted copy is recognized as an extract.
_DECRYPTED_SUFFIX = ".csv"


def describe_outbox(folder: Folder, secret: Secret, settings: Settings) -> DataFrame:
    """List each outbox file with its ``kind``, ``line_count`` and ``manifest_count``."""
    files = folder.files().withColumn("kind", _classify_file(settings))
    manifests = files.filter("kind = 'manifest'").drop("kind")
    line_counts = _count_lines_per_file(
        _decrypt_readable_files(files.filter("kind = 'data'"), secret).union(manifests)
    )
    entries = parse_manifest_entries(scan_lines(manifests), settings).selectExpr(
        "entry_name AS file_name", "entry_count AS manifest_count"
    )
    file_kinds = files.select("file_name", "kind")
    return file_kinds.join(line_counts, "file_name", "left").join(
        entries, "file_name", "left"
    )


def describe_manifests(folder: Folder, secret: Secret, settings: Settings) -> DataFrame:
    """List all manifest entries in an outbox, with the decrypted ``line_count`` for data files."""
    files = folder.files().withColumn("kind", _classify_file(settings))
    line_counts = _count_lines_per_file(
        _decrypt_readable_files(files.filter("kind = 'data'"), secret)
    )
    return (
        parse_manifest_entries(scan_lines(files.filter("kind = 'manifest'")), settings)
        .join(
            line_counts.withColumnRenamed("file_name", "entry_name"),
            "entry_name",
            "left",
        )
        .select("manifest_name", "entry_name", "entry_count", "is_last", "line_count")
    )


def reconcile(folder: Folder, secret: Secret, settings: Settings) -> DataFrame:
    """Reconcile manifest counts against the actual contents of each listed data file.

    ``status`` is ``missing``, ``unreadable``, ``match``, ``repeated_users`` (the manifest counts
    distinct users, so duplicates account for the extra lines) or ``mismatch``.
    """
    files = folder.files()
    entries = (
        parse_manifest_entries(
            scan_lines(files.filter(_classify_file(settings) == "manifest")), settings
        )
        .filter(~col("is_last"))
        .selectExpr("entry_name AS file_name", "entry_count AS manifest_count")
    )
    decrypted_files = _decrypt_readable_files(
        files.join(entries, "file_name", "left_semi"), secret
    )
    extract_files = decrypted_files.withColumn(
        "file_name", concat("file_name", lit(_DECRYPTED_SUFFIX))
    )
    user_counts = (
        ExtractSet.from_files(extract_files, settings)
        .records()
        .groupBy(
            left("file_name", length("file_name") - len(_DECRYPTED_SUFFIX)).alias(
                "file_name"
            )
        )
        .agg(count_distinct(struct("user_id")).alias("users"))
    )
    is_readable = col("is_readable").isNotNull()
    status = (
        when(col("size").isNull(), "missing")
        .when(~is_readable, "unreadable")
        .when(col("line_count") == col("manifest_count"), "match")
        .when(col("distinct_users") + 1 == col("manifest_count"), "repeated_users")
        .otherwise("mismatch")
    )
    return (
        entries.join(files, "file_name", "left")
        .join(
            decrypted_files.selectExpr("file_name", "true AS is_readable"),
            "file_name",
            "left",
        )
        .join(_count_lines_per_file(decrypted_files), "file_name", "left")
        .join(user_counts, "file_name", "left")
        .withColumn("line_count", when(is_readable, coalesce("line_count", lit(0))))
        .withColumn("distinct_users", when(is_readable, coalesce("users", lit(0))))
        .withColumns({"enc_name": col("file_name"), "status": status})
        .select("enc_name", "manifest_count", "line_count", "distinct_users", "status")
    )


def _classify_file(settings: Settings) -> Column:
    name = col("file_name")
    return (
        when(~name.startswith(settings.file_prefix), "stray")
        .when(name.endswith(MANIFEST_ENDING), "manifest")
        .when(~name.endswith(".enc"), "stray")
        .when(is_header(name, settings), "header")
        .otherwise("data")
    )


def _decrypt_readable_files(files: DataFrame, secret: Secret) -> DataFrame:
    """Return decrypted copies under their original file names, skipping unreadable files."""
    decrypted_folder = get_work_folder(files.sparkSession, "decrypted")
    decrypt_files(files, decrypted_folder, secret)
    return decrypted_folder.files()


def _count_lines_per_file(files: DataFrame) -> DataFrame:
    return scan_lines(files).groupBy("file_name").agg(count("*").alias("line_count"))
