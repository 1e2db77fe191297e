"""Streaming classification of coded extract files as they arrive in a landing folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, ntile, substring_index

from scoreloom.functions.file_names import is_extract, recency
from scoreloom.plans.labels import (
    LabelTable,
    union_label_tables,
    open_label_tables,
    refresh_labels,
)
from scoreloom.runtime import materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.text_files import staged_files
from scoreloom.streaming.jobs import REPLAY_BATCHES, StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class LabelStream(StreamJob):
    """Incrementally updates both reporting tables. Files must reach the landing folder atomically.

    The stream contains only the names of new files; each file is then parsed using its own header.
    """

    inputs = ("extract_lines",)

    @cached_property
    def targets(self) -> list[LabelTable]:
        return open_label_tables(self.folder, self.tables)

    def source(self) -> DataFrame:
        self.landing.create()
        reader = self.landing.spark.readStream.format("binaryFile").schema(
            _BINARY_FILE_SCHEMA
        )
        files_df = reader.load(self.landing.path, maxBytesPerTrigger=self.batch_bytes)
        return files_df.select(substring_index("path", "/", -1).alias("file_name"))

    def stored_tables(self) -> list[StoredTable]:
        return [
            table for target in self.targets for table in (target.rows, target.ledger)
        ]

    def check_progress(self) -> None:
        """Skip progress validation, since the tables track processed files rather than batch IDs."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        refresh_labels(
            self.landing, self.targets, self.folder / "bad_lines", self.settings, batch
        )

    def replay(self, batches: int = REPLAY_BATCHES) -> None:
        """Replay archived files in batches, newest first, since recent files determine most labels."""
        file_name = col("file_name")
        prefix = self.settings.file_prefix
        recency_window = Window.partitionBy(is_extract(file_name, prefix)).orderBy(
            recency(file_name, prefix).desc()
        )
        with staged_files(self.tables["extract_lines"], self.landing) as staged_df:
            batched_df = materialize(
                staged_df.withColumn("batch", ntile(batches).over(recency_window))
            )
            for batch_number in range(1, batches + 1):
                self.landing.adopt(batched_df.filter(col("batch") == batch_number))
                self.catch_up()


def stream_label_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the extract files into both reporting tables, and return all their rows."""
    return union_label_tables(
        LabelStream.replayed(spark, data_dir, settings, out_dir).targets
    )
