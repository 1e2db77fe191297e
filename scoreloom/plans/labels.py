"""Incrementally refresh the two user label reporting tables from the coded extracts."""

import hashlib
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)

from scoreloom.functions.file_names import recency
from scoreloom.operators.classify import (
    LABEL_COLUMNS,
    build_demographic_labels,
    build_interest_labels,
    build_interest_labels_by_file,
    collect_allowed_codes,
    find_rejected_files,
)
from scoreloom.operators.filters import filter_tenant, filter_valid_keys
from scoreloom.operators.merge import delete_matching, distinct_keys, union_all
from scoreloom.runtime import (
    materialize,
    materialize_with_count,
    run_concurrently,
    side_by_side,
)
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.extracts import (
    ExtractSet,
    filter_extract_files,
    resolve_extract_folder,
)
from scoreloom.sources.folders import Folder, get_work_folder
from scoreloom.sources.stored import KeyedTable, StoredTable
from scoreloom.sources.tables import ParquetTables, Tables

log = logging.getLogger(__name__)

_LEDGER_COLUMNS = ["file_name", "size", "modified", "rules"]


class LabelTable(ABC):
    """A reporting table of labels, with a ledger of ingested extract files.

    Each stored label records its ``source_file`` and a ``rules`` digest of the lookups and settings
    that produced it. Under the same rules, a label is never overwritten by an older file, so files
    may arrive out of order and ingestion is idempotent. If the rules or an ingested file change,
    all files in the folder are reprocessed.
    """

    name: str
    keys: Sequence[str]

    def __init__(self, folder: Folder, lookups: Tables):
        self.folder = folder
        self.lookups = lookups
        self.rows = KeyedTable(folder, self.keys)
        self.ledger = KeyedTable(folder / "files", ["file_name"])

    @abstractmethod
    def classify(self, extracts: ExtractSet) -> DataFrame:
        """Return the labels derived from a batch of files, each with its ``file_name``."""

    @abstractmethod
    def own_rules(self, settings: Settings) -> list:
        """Return the table-specific classification inputs other than the files and dictionary."""

    def rules(self, settings: Settings) -> str:
        """Return a digest of all lookups and settings that affect classification."""
        entry_hash = xxhash64(to_json(struct("code", "category", "subcategory")))
        dictionary_checksum = self.lookups["code_dictionary"].agg(
            F.sum(entry_hash.cast("decimal(38, 0)"))
        )
        digest_inputs = [
            *dictionary_checksum.first(),
            settings.user_column,
            *self.own_rules(settings),
        ]
        return hashlib.sha256(repr(digest_inputs).encode()).hexdigest()[:16]

    def start_from(self, seed_df: DataFrame) -> None:
        """Initialize the table from ``seed_df`` if it does not exist."""
        if not self.rows.exists():
            self.rows.overwrite(
                _with_null_source_file(seed_df).withColumn("rules", col("source_file"))
            )

    def read(self) -> DataFrame:
        return self.rows.read().select(*LABEL_COLUMNS)

    def due(self, files: DataFrame, settings: Settings) -> DataFrame | None:
        """Return the files that need processing, or None if the table is up to date."""
        if not self.ledger.exists():
            return files
        ledger = self.ledger.read()
        candidates = files.withColumn("rules", lit(self.rules(settings)))
        unprocessed, count = materialize_with_count(
            delete_matching(candidates, ledger, _LEDGER_COLUMNS).drop("rules")
        )
        if count == 0:
            return None
        return (
            unprocessed
            if unprocessed.join(ledger, "file_name", "left_semi").isEmpty()
            else files
        )

    def take_in(
        self, extracts: ExtractSet, files: DataFrame, rules_digest: str
    ) -> None:
        """Upsert the labels from the given files in a single atomic commit."""
        batch = replace(
            extracts, files=extracts.files.join(files, "file_name", "left_semi")
        )
        labels = self.classify(batch).withColumnRenamed("file_name", "source_file")
        labels = labels.withColumn("rules", lit(rules_digest))
        # A newly seeded table has no labels from files, so it needs no staleness check.
        if self.rows.state.version > 1 or self.ledger.exists():
            labels = self._unless_outdated(labels, files, extracts.settings.file_prefix)
        self.rows.replace(labels)

    def note_done(self, files: DataFrame, rules_digest: str) -> None:
        """Record the given files as processed in the ledger."""
        self.ledger.replace(
            files.withColumn("rules", lit(rules_digest)).select(*_LEDGER_COLUMNS)
        )

    def keep_users(self, users: DataFrame) -> list[str]:
        """Rewrite the table with only the rows for ``users`` and delete this run's superseded files.

        Returns the folders from previous runs that still contain other users' rows.
        """
        self.rows.overwrite(self.rows.read().join(users, "user_id", "left_semi"))
        return self.rows.discard_superseded()

    def _unless_outdated(
        self, labels: DataFrame, files: DataFrame, prefix: str
    ) -> DataFrame:
        """Drop labels whose key and rules match a stored label from a newer file in another batch."""
        labels = materialize(labels)
        join_keys = [*self.keys, "rules"]
        ingested_labels = self.rows.read_near(labels).filter(
            col("source_file").isNotNull()
        )
        batch_files = files.selectExpr("file_name AS source_file")
        other_batch_labels = delete_matching(
            ingested_labels, batch_files, ["source_file"]
        )
        existing_keys = distinct_keys(
            other_batch_labels, [*join_keys, "source_file"]
        ).alias("old")
        join_conditions = [col(f"new.{key}") == col(f"old.{key}") for key in join_keys]
        new_recency, old_recency = (
            recency(col(f"{side}.source_file"), prefix) for side in ("new", "old")
        )
        return labels.alias("new").join(
            existing_keys, [*join_conditions, new_recency < old_recency], "left_anti"
        )


class DemographicTable(LabelTable):
    """A table with one label per user and category. New labels are upserted."""

    name = "user_demographics"
    keys = ("user_id", "category")

    def classify(self, extracts: ExtractSet) -> DataFrame:
        return build_demographic_labels(extracts, self.lookups["code_dictionary"])

    def own_rules(self, settings: Settings) -> list:
        return [settings.demographic_prefix]


class InterestTable(LabelTable):
    """A table with any number of labels per user. A user's new labels replace all existing ones.

    A file missing an allowed code would incorrectly remove that interest from its users, so the
    whole file is rejected and recorded in the ``rejections`` table with its missing codes.
    """

    name = "user_categories"
    keys = ("user_id",)

    def __init__(self, folder: Folder, lookups: Tables):
        super().__init__(folder, lookups)
        self.rejections = KeyedTable(folder / "rejections", ["file_name"])

    def classify(self, extracts: ExtractSet) -> DataFrame:
        allowed_codes = collect_allowed_codes(self.lookups["keep_list"])
        rejected_files = find_rejected_files(extracts, allowed_codes)
        labels, _ = run_concurrently(
            self.folder.spark,
            lambda: build_interest_labels(
                extracts, allowed_codes, self.lookups["code_dictionary"]
            ),
            lambda: self.rejections.replace(rejected_files, also_clear=extracts.files),
        )
        return labels

    def own_rules(self, settings: Settings) -> list:
        return [
            settings.interest_threshold,
            *collect_allowed_codes(self.lookups["keep_list"]),
        ]


LABEL_TABLE_TYPES = (DemographicTable, InterestTable)


def open_label_tables(
    work_folder: Folder,
    tables: Tables,
    table_types: Sequence[type[LabelTable]] = LABEL_TABLE_TYPES,
) -> list[LabelTable]:
    """Open the reporting tables under ``work_folder``, seeding missing ones from ``tables``."""
    targets = [
        table_type(work_folder / table_type.name, tables) for table_type in table_types
    ]
    run_concurrently(
        work_folder.spark,
        *(partial(target.start_from, tables[target.name]) for target in targets),
    )
    return targets


def refresh_labels(
    inbox: Folder,
    targets: Sequence[LabelTable],
    quarantine: Folder,
    settings: Settings,
    file_names: DataFrame | None = None,
) -> None:
    """Apply pending extracts from ``inbox`` to each table, optionally limited to ``file_names``.

    The files are read once for all tables, and bad lines are written to a table in ``quarantine``.
    Safe to retry after a failure: completed tables are skipped and the others are still unchanged.
    """
    spark = inbox.spark
    input_files = materialize(
        filter_extract_files(inbox.require().files(file_names), settings)
    )
    pending_files = run_concurrently(
        spark, *(partial(target.due, input_files, settings) for target in targets)
    )
    pending_by_table = {
        target: files
        for target, files in zip(targets, pending_files)
        if files is not None
    }
    if not pending_by_table:
        return
    if all(files is not input_files for files in pending_by_table.values()):
        input_files = union_all(list(pending_by_table.values())).distinct()

    digest_tasks = (partial(target.rules, settings) for target in pending_by_table)
    read_files = partial(ExtractSet.from_files, input_files, settings)
    extracts, *rules_digests = run_concurrently(spark, read_files, *digest_tasks)
    quarantine_table = KeyedTable(quarantine, ["file_name"])
    with side_by_side(spark) as submit:
        quarantine_future = submit(
            lambda: quarantine_table.replace(
                extracts.bad_lines(), also_clear=input_files
            )
        )

        def refresh_table(target: LabelTable, rules_digest: str) -> None:
            target.take_in(extracts, pending_by_table[target], rules_digest)
            quarantine_future.result()
            target.note_done(pending_by_table[target], rules_digest)

        run_concurrently(
            spark,
            *(
                partial(refresh_table, *args)
                for args in zip(pending_by_table, rules_digests)
            ),
        )


def union_label_tables(targets: Sequence[LabelTable]) -> DataFrame:
    """Union the reporting tables, tagging each row with its ``table_name``."""
    return union_all(
        [
            target.read().select(lit(target.name).alias("table_name"), *LABEL_COLUMNS)
            for target in targets
        ]
    )


def union_labels_with_refresh_flag(
    targets: Sequence[LabelTable], files: DataFrame
) -> DataFrame:
    """Union the tables like ``union_label_tables``, flagging rows from ``files`` as ``refreshed``."""
    labels = union_all(
        [
            target.rows.read().withColumn("table_name", lit(target.name))
            for target in targets
        ]
    )
    refreshed_files = materialize(
        files.selectExpr("file_name AS source_file", "true AS refreshed")
    )
    ingested_labels = labels.filter(col("source_file").isNotNull()).join(
        refreshed_files, "source_file", "left"
    )
    flagged_labels = union_all(
        [ingested_labels, labels.filter(col("source_file").isNull())]
    )
    return flagged_labels.select(
        "table_name", *LABEL_COLUMNS, col("refreshed").isNotNull().alias("refreshed")
    )


def compare_category_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count rows and users per table and category in two ``union_label_tables`` snapshots."""
    combined_df = before_df.withColumn("is_after", lit(False)).unionByName(
        after_df.withColumn("is_after", lit(True))
    )
    return (
        combined_df.groupBy("table_name", "category", "user_id")
        .agg(
            count_if(~col("is_after")).alias("before"),
            count_if("is_after").alias("after"),
        )
        .groupBy("table_name", "category")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            count_if(col("before") > 0).alias("users_before"),
            count_if(col("after") > 0).alias("users_after"),
        )
    )


def append_label_history(
    history: StoredTable, extracts: ExtractSet, lookups: Tables
) -> None:
    """Append interest labels from files not yet recorded as a ``source_file`` in ``history``."""
    ingested_files = history.read().select(col("source_file").alias("file_name"))
    new_extracts = replace(
        extracts, files=delete_matching(extracts.files, ingested_files, ["file_name"])
    )
    allowed_codes = collect_allowed_codes(lookups["keep_list"])
    labels = build_interest_labels_by_file(
        new_extracts, allowed_codes, lookups["code_dictionary"]
    )
    history.append(labels.withColumnRenamed("file_name", "source_file"))


def get_linked_users(tables: Tables, settings: Settings) -> DataFrame:
    """Return each distinct ``user_id`` with a valid link to one of the tenant's profiles."""
    profiles = filter_tenant(tables["profiles"], settings.tenant)
    links = filter_valid_keys(tables["foreign_keys"], settings)
    tenant_links = links.join(profiles, "profile_id", "left_semi")
    return tenant_links.select(col("foreign_key").alias("user_id")).distinct()


def classify_demographics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Upsert each user's top-scoring value per demographic category and return the table."""
    _, after_df = _refresh_label_tables(
        spark, data_dir, settings, out_dir, extract_dir, [DemographicTable]
    )
    return after_df.select(*LABEL_COLUMNS)


def classify_interests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Replace each user's interests with those that meet the threshold and return the table."""
    _, after_df = _refresh_label_tables(
        spark, data_dir, settings, out_dir, extract_dir, [InterestTable]
    )
    return after_df.select(*LABEL_COLUMNS)


def refresh_user_labels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Refresh both reporting tables from the same files and return before/after category counts."""
    return compare_category_counts(
        *_refresh_label_tables(
            spark, data_dir, settings, out_dir, extract_dir, LABEL_TABLE_TYPES
        )
    )


def append_interest_labels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Append each file's interest labels to a history table and return its row counts per label."""
    tables = ParquetTables(spark, data_dir)
    history = StoredTable(get_work_folder(spark, "label-history", out_dir))
    if not history.exists():
        history.append(_with_null_source_file(tables["user_categories"]))
    append_label_history(
        history, ExtractSet.from_lines(tables["extract_lines"], settings), tables
    )
    return (
        history.read()
        .groupBy(*LABEL_COLUMNS)
        .agg(
            count_if(col("source_file").isNull()).alias("old_rows"),
            F.count("source_file").alias("new_rows"),
            count_distinct("source_file").alias("files"),
        )
    )


def purge_unlinked_users(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Delete users without a valid link from both tables and return per-user row counts.

    No file written by this run retains a purged user's labels. Folders from previous runs that
    still contain them are logged for the storage administrator to remove.
    """
    tables = ParquetTables(spark, data_dir)
    targets, linked_users = run_concurrently(
        spark,
        lambda: open_label_tables(get_work_folder(spark, "labels", out_dir), tables),
        lambda: materialize(get_linked_users(tables, settings)),
    )
    before_df = materialize(union_label_tables(targets).select("user_id"))
    for superseded_paths in run_concurrently(
        spark, *(partial(target.keep_users, linked_users) for target in targets)
    ):
        for path in superseded_paths:
            log.warning("%s is superseded, but still holds purged users", path)

    table_name = col("table_name")
    counts = (
        union_all([before_df, union_label_tables(targets)])
        .groupBy("user_id")
        .agg(
            count_if(table_name == DemographicTable.name).alias("demographic_rows"),
            count_if(table_name == InterestTable.name).alias("interest_rows"),
            (count_if(table_name.isNull()) - F.count(table_name)).alias("deleted_rows"),
        )
    )
    flagged_counts = counts.join(
        linked_users.withColumn("linked", lit(True)), "user_id", "left"
    )
    return flagged_counts.fillna({"linked": False}).select(
        "user_id", "linked", "demographic_rows", "interest_rows", "deleted_rows"
    )


def _refresh_label_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    out_dir: str | None,
    extract_dir: str | None,
    table_types: Sequence[type[LabelTable]],
) -> tuple[DataFrame, DataFrame]:
    """Apply the extract files to the selected tables and return their rows before and after."""
    tables = ParquetTables(spark, data_dir)
    work_folder = get_work_folder(spark, "labels", out_dir)
    targets, inbox = run_concurrently(
        spark,
        lambda: open_label_tables(work_folder, tables, table_types),
        lambda: resolve_extract_folder(spark, tables, extract_dir),
    )
    before_df = union_label_tables(targets)
    refresh_labels(inbox, targets, work_folder / "bad_lines", settings)
    return before_df, union_label_tables(targets)


def _with_null_source_file(df: DataFrame) -> DataFrame:
    return df.select(*LABEL_COLUMNS, lit(None).cast("string").alias("source_file"))
