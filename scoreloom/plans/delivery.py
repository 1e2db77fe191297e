"""Deliver coded extracts: repair, count, encrypt and publish them to the recipient's outbox."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, when

from scoreloom.functions.cipher import MAGIC, SALT_BYTES
from scoreloom.functions.file_names import encrypted_name, manifest_name
from scoreloom.plans.repair import read_manifest, repair_extracts
from scoreloom.settings import Settings
from scoreloom.sources import task_files
from scoreloom.sources.encrypted_files import Secret, decrypt_files, encrypt_files
from scoreloom.sources.extracts import ExtractSet, filter_extract_files
from scoreloom.sources.folders import (
    FILE_LISTING_SCHEMA,
    Folder,
    open_day_folder,
    get_work_folder,
)

TEMP_SUFFIX = ".tmp"

# The daily delivery record is renamed from _CHOSEN to _DELIVERED once the manifest is published.
_CHOSEN = "chosen_files"
_DELIVERED = "delivered_files"
_DELIVERY_RECORD_SCHEMA = f"{FILE_LISTING_SCHEMA}, sha256 string"


class Outbox:
    """The recipient's pickup folder. Files get their final names only once fully written."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def publish(self, files: DataFrame, manifest_path: str) -> None:
        """Publish each ``path`` under its ``file_name``, then publish the manifest.

        Already published files are skipped and partial uploads are overwritten. If a target exists
        with different content, this fails before anything new is published.
        """
        target_path = self.folder.file(manifest_path.rpartition("/")[2])
        if task_files.check_existing_target(target_path, [manifest_path]):
            return
        self.folder.create()
        self.release(self.upload(task_files.distribute_work(files, "file_name")))
        task_files.write(target_path + TEMP_SUFFIX, task_files.stream(manifest_path))
        self.release_manifest(manifest_path.rpartition("/")[2])

    def upload(self, files: DataFrame) -> DataFrame:
        """Copy unpublished files to temporary paths in Spark tasks and return each ``file_name``.

        The shuffle between the two steps is a barrier: no copy starts until all targets are checked.
        """
        root = self.folder.path
        schema = "file_name string, path string"

        def skip_if_published(file_name: str, path: str) -> tuple | None:
            is_published = task_files.check_existing_target(
                task_files.inside(root, file_name), [path]
            )
            return None if is_published else (file_name, path)

        def copy_to_temp(file_name: str, path: str) -> list[str]:
            temp_path = task_files.inside(root, file_name + TEMP_SUFFIX)
            if (
                task_files.write(temp_path, task_files.stream(path))
                != task_files.get_file_info(temp_path).size
            ):
                raise OSError(f"{temp_path} did not arrive whole")
            return [file_name]

        pending_files = task_files.map_in_tasks(
            files.select("file_name", "path"), skip_if_published, schema
        )
        return task_files.map_in_tasks(
            task_files.distribute_work(pending_files, "file_name"),
            copy_to_temp,
            "file_name string",
        )

    def release(self, uploaded_files: DataFrame) -> None:
        """Rename uploads to their final names. The shuffle ensures all uploads finish first."""
        temp_path = concat(lit(f"{self.folder.path}/"), "file_name", lit(TEMP_SUFFIX))
        staged_files = task_files.distribute_work(uploaded_files, "file_name")
        self.folder.adopt(staged_files.withColumn("pieces", array(temp_path)))

    def release_manifest(self, name: str) -> None:
        """Rename the uploaded manifest to its final name, completing the delivery."""
        self.folder.rename(name + TEMP_SUFFIX, name)


@dataclass(frozen=True)
class Delivery:
    """A daily delivery of the inbox files that have not been delivered before.

    Each step skips work completed by a previous run. Files that arrive after the day's manifest is
    created are deferred to the next day. Reusing a delivered name for different content is an error.

    Attributes:
        inbox: Read-only folder of coded extracts to deliver.
        work: Work folder holding the delivery record, repaired plaintext files, encrypted files
            and bad lines for each tenant and day.
        outbox: Where the recipient picks up the files.
        secret: The passphrase shared with the recipient.
        header_file: Path of the header file, which is published unchanged.
    """

    inbox: Folder
    work: Folder
    outbox: Outbox
    secret: Secret
    header_file: str
    settings: Settings

    @cached_property
    def day(self) -> Folder:
        """The tenant's work folder for the day."""
        return open_day_folder(self.work, self.settings)

    @property
    def repaired(self) -> Folder:
        """The folder of the manifest and plaintext files, kept out of the outbox for classification."""
        return self.day / "repaired"

    def run(self) -> None:
        self.repair()
        self.publish()

    def repair(self) -> None:
        """Select the day's files and write repaired copies along with their manifest."""
        if self.day.has(_CHOSEN) or self.day.has(_DELIVERED):
            return
        with self.day.staging() as staging_dir:
            record_path = f"{staging_dir}/files"
            self._new_files().write.parquet(self.day.file(record_path))
            files = self.day.spark.read.schema(_DELIVERY_RECORD_SCHEMA).parquet(
                self.day.file(record_path)
            )
            extracts = ExtractSet.from_files(files, self.settings)
            repair_extracts(extracts, self.repaired, self.day / "bad_lines")
            if self.repaired.has(manifest_name(self.settings)):
                self.day.rename(record_path, _CHOSEN)

    def publish(self) -> None:
        """Encrypt all data files, then publish them with the header file and the manifest.

        The manifest is published last, so its presence guarantees every listed file is complete.
        """
        if not (self.day.has(_CHOSEN) or self.day.has(_DELIVERED)):
            return
        encrypted_folder = self.day / "encrypted"
        encrypt_extract_files(
            self.repaired, encrypted_folder, self.secret, self.settings
        )
        header_path = lit(Folder(self.work.spark, self.header_file).path)
        data_path = concat(lit(f"{encrypted_folder.path}/"), "entry_name")
        manifest_files = read_manifest(self.repaired, self.settings).select(
            col("entry_name").alias("file_name"),
            when(col("is_last"), header_path).otherwise(data_path).alias("path"),
        )
        self.outbox.publish(
            manifest_files, self.repaired.file(manifest_name(self.settings))
        )
        if self.day.has(_CHOSEN):
            self.day.rename(_CHOSEN, _DELIVERED)

    def _new_files(self) -> DataFrame:
        """Return undelivered inbox files with digests, without reading unmodified delivered ones."""
        files = filter_extract_files(self.inbox.require().files(), self.settings)
        tenant_folder = Folder(self.day.spark, self.day.path.rpartition("/")[0])
        record_paths = [
            tenant_folder.file(name) for name in tenant_folder.glob(f"*/{_DELIVERED}")
        ]
        if record_paths:
            delivered = tenant_folder.spark.read.schema(
                _DELIVERY_RECORD_SCHEMA
            ).parquet(*record_paths)
            new_or_modified = files.join(
                delivered, ["file_name", "size", "modified"], "left_anti"
            )
            files = new_or_modified.join(
                delivered.select("file_name", "sha256"), "file_name", "left"
            )

        def build_record_if_new(
            file_name, path, size, modified, sha256=None
        ) -> tuple | None:
            digest = task_files.sha256(path)
            if sha256 not in (None, digest):
                raise FileExistsError(
                    f"{file_name} was delivered before with other content"
                )
            return None if sha256 else (file_name, path, size, modified, digest)

        return task_files.map_in_tasks(
            task_files.distribute_work(files, "file_name"),
            build_record_if_new,
            _DELIVERY_RECORD_SCHEMA,
        )


def encrypt_extract_files(
    plaintext_folder: Folder,
    encrypted_folder: Folder,
    secret: Secret,
    settings: Settings,
) -> DataFrame:
    """Encrypt each extract as is and return the plaintext file listing with the encrypted names."""
    files = filter_extract_files(plaintext_folder.require().files(), settings)
    renamed_files = files.withColumn("file_name", encrypted_name(col("file_name")))
    encrypt_files(renamed_files, encrypted_folder, secret)
    return renamed_files


def build_encryption_report(
    plaintext_files: DataFrame, encrypted_folder: Folder, secret: Secret
) -> DataFrame:
    """Report each encrypted file's sizes, salt and digests, decrypting it for round-trip checks."""
    decrypted_folder = get_work_folder(encrypted_folder.spark, "decrypted")
    decrypt_files(encrypted_folder.files(), decrypted_folder, secret)
    encrypted_root = encrypted_folder.path
    decrypted_root = decrypted_folder.path

    def build_report_row(file_name: str, size: int) -> tuple:
        path = task_files.inside(encrypted_root, file_name)
        salt = task_files.read_range(path, len(MAGIC), SALT_BYTES)
        digests = map(
            task_files.sha256, [path, task_files.inside(decrypted_root, file_name)]
        )
        return (
            file_name,
            size,
            task_files.get_file_info(path).size,
            salt.hex(),
            *digests,
        )

    return task_files.map_in_tasks(
        task_files.distribute_work(
            plaintext_files.select("file_name", "size"), "file_name"
        ),
        build_report_row,
        "enc_name string, plain_bytes long, enc_bytes long, "
        "salt_hex string, enc_sha256 string, decrypted_sha256 string",
    )
