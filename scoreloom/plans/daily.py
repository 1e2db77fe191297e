"""The daily run: key set, wide extract, shard files, delivery and labels, in that order."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.reshape import WideLayout
from scoreloom.plans.coding import encode_shards, encode_shards_with_mapping
from scoreloom.plans.delivery import Delivery, Outbox
from scoreloom.plans.export import Export, write_named_shards
from scoreloom.plans.extract import extract_rows
from scoreloom.plans.keys import build_daily_key_set
from scoreloom.plans.labels import LabelTable, refresh_labels
from scoreloom.plans.repair import read_manifest
from scoreloom.runtime import create_local_df, materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.encrypted_files import Secret
from scoreloom.sources.extracts import filter_extract_files
from scoreloom.sources.folders import Folder, open_day_folder
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import Tables
from scoreloom.sources.text_files import scan_lines

log = logging.getLogger(__name__)

_CODING_DONE_MARKER = "coded.done"


class StageFailedError(RuntimeError):
    """A stage of the daily run failed, and no later stage has run."""

    def __init__(self, stage_no: int, stage: str):
        super().__init__(f"The daily run stopped at stage {stage_no}, {stage!r}")
        self.stage = stage


class DailyRun:
    """A daily pipeline run for the run date and tenant in the delivery's settings.

    Each stage writes its output to the tenant's daily work folder and computes its count from that
    output. Existing outputs are reused, so a failed run resumes where it stopped and rerunning a
    completed one is a no-op. Resuming with different settings is an error.

    An external tool populates the delivery's inbox unless ``codes_shards`` is set. In that case the
    run encodes the shards itself, using the ``code_columns`` mapping if given. Any ``targets`` are
    refreshed from the delivered files.
    """

    def __init__(
        self,
        tables: Tables,
        delivery: Delivery,
        codes_shards: bool = False,
        code_columns: DataFrame | None = None,
        targets: Sequence[LabelTable] = (),
    ):
        self.tables = tables
        self.codes_shards = codes_shards
        self.code_columns = code_columns
        self.targets = targets
        self.delivery = delivery
        self.settings = delivery.settings
        self.work = delivery.day
        self.key_table = StoredTable(self.work / "keys")
        self.wide_table = StoredTable(self.work / "extract")

    def run(self) -> DataFrame:
        """Run all stages and return ``stage_no``, ``stage`` and the output count ``items`` for each.

        Raises:
            StageFailedError: At the first stage that fails, chained from the original exception.
        """
        stages: dict[str, Callable[[], int]] = {
            "keys": self.keys,
            "extract": self.extract,
            "export": self.export,
            "repair": self.repair,
            "manifest": self.manifest,
            "publish": self.publish,
        }
        if self.targets:
            stages["labels"] = self.labels
        report = []
        for stage_no, (stage, run_stage) in enumerate(stages.items(), start=1):
            try:
                report.append((stage_no, stage, run_stage()))
            except Exception as error:
                raise StageFailedError(stage_no, stage) from error
            log.info("Stage %d, %s: %d items", *report[-1])
        return create_local_df(
            self.work.spark, report, "stage_no int, stage string, items bigint"
        )

    def keys(self) -> int:
        """Store the key set and return its row count."""
        if not self.key_table.exists():
            self.key_table.overwrite(build_daily_key_set(self.tables, self.settings))
        return self.key_table.read().count()

    def extract(self) -> int:
        """Store the wide table and return its row count."""
        if not self.wide_table.exists():
            layout = WideLayout.from_table(self.tables["extract_columns"])
            extract_df = extract_rows(
                self.key_table.read(), self.tables, layout, self.settings
            )
            if self.codes_shards:
                # Labels can depend on which file holds a record, so sort for deterministic sharding.
                extract_df = materialize(extract_df).orderBy(
                    "foreign_key", "profile_id"
                )
            self.wide_table.overwrite(layout.conform(extract_df))
        return self.wide_table.read().count()

    def export(self) -> int:
        """Write the shards, encode them if ``codes_shards`` is set, and return the shard count."""
        wide_df = self.wide_table.read()
        layout = WideLayout.from_names(wide_df.columns)
        shards = write_named_shards(
            layout.pack(wide_df), layout, self.work / "shards", self.settings
        )
        if self.codes_shards and not self.work.has(_CODING_DONE_MARKER):
            self._code(shards)
        return shards.files().count()

    def repair(self) -> int:
        """Write the repaired files and the manifest, and return the files' total record count."""
        self.delivery.repair()
        lines = scan_lines(
            filter_extract_files(self.delivery.repaired.files(), self.settings)
        )
        return lines.filter("split > 0 OR place > 0").count()

    def manifest(self) -> int:
        """Read the manifest and return the sum of its entry counts."""
        entries = read_manifest(self.delivery.repaired, self.settings)
        return entries.agg(F.sum("entry_count")).first()[0] or 0

    def publish(self) -> int:
        """Encrypt and publish the delivery, and return the number of files in the outbox."""
        self.delivery.publish()
        return self.delivery.outbox.folder.files().count()

    def labels(self) -> int:
        """Refresh the reporting tables from the repaired files and return their total row count."""
        quarantine = self.work / "label_bad_lines"
        refresh_labels(self.delivery.repaired, self.targets, quarantine, self.settings)
        return sum(target.read().count() for target in self.targets)

    def _code(self, shards: Export) -> None:
        if self.code_columns is None:
            encode_shards(shards, self.delivery.inbox, self.work / "code_dictionary")
        else:
            encode_shards_with_mapping(shards, self.code_columns, self.delivery.inbox)
        self.work.write(_CODING_DONE_MARKER, b"")


def run_daily_pipeline(
    spark: SparkSession,
    tables: Tables,
    *,
    run_date: date,
    tenant: str,
    inbox: str | None,
    work: str,
    outbox: str,
    key_file: str,
    header_file: str,
    code_columns: DataFrame | None = None,
    targets: Sequence[LabelTable] = (),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the daily pipeline from the source tables to the outbox, and report each stage's count.

    Args:
        tables: The five source tables and ``extract_columns``.
        run_date: The date of the run; the extract covers the previous day.
        tenant: The application whose profiles and brands are extracted.
        inbox: The folder of the day's coded extracts, or None to encode the day's shards.
        work: The folder for each day's key set, wide table, shards and repaired files.
        outbox: The folder that the recipient watches.
        key_file: A file whose first line is the passphrase.
        header_file: The header file to deliver with the extracts.
        code_columns: The code-to-column mapping for encoding shards; codes are generated if omitted.
        targets: Reporting tables, with their lookups, to refresh from the delivered files.
        settings: The remaining pipeline configuration.
    """
    settings = replace(settings, run_date=run_date, tenant=tenant)
    coded_dir = open_day_folder(Folder(spark, work), settings) / "coded"
    delivery = Delivery(
        inbox=Folder(spark, inbox) if inbox else coded_dir,
        work=Folder(spark, work),
        outbox=Outbox(Folder(spark, outbox)),
        secret=Secret.from_key_file(spark, key_file, settings.key_digest),
        header_file=header_file,
        settings=settings,
    )
    return DailyRun(tables, delivery, inbox is None, code_columns, targets).run()
