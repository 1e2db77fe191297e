"""Base class for streaming jobs, with support for replaying historical tables."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from scoreloom.runtime import run_concurrently, session_setting
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.folders import Folder, temporary_scratch, get_work_folder
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import SCHEMAS, ParquetTables, Tables

REPLAY_BATCHES = 3

# Subfolder of the landing folder that holds pending replay batches.
_REPLAY_DIR = "_replay"
# Allowing more concurrent file writers than batches lets tasks skip sorting their rows by batch.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class StreamJob(ABC):
    """Base class for jobs that stream from landing folders into stored tables.

    Attributes:
        inputs: Names of the streaming input tables, read as Parquet from ``<landing>/<table>``.
        folder: Location of the job's tables and checkpoint, which must be kept together.
        tables: The static input tables.
        batch_bytes: Input size limit per micro-batch. Any remaining backlog goes to later batches.
        keeps_history: If false, each batch first deletes the superseded folders written by this
            run, so readers of the tables have one batch interval to finish.
    """

    inputs: Sequence[str]
    batch_bytes = 32 << 30
    keeps_history = True

    def __init__(
        self,
        landing: Folder,
        folder: Folder,
        tables: Tables,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.landing = landing
        self.folder = folder
        self.tables = tables
        self.settings = settings

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently apply one micro-batch to the job's tables."""

    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""
        (table_name,) = self.inputs
        return self.arrivals(table_name)

    def arrivals(self, table_name: str) -> DataFrame:
        """Read an input table's landing folder as a stream."""
        input_folder = self.landing / table_name
        input_folder.create()
        reader = input_folder.spark.readStream.schema(SCHEMAS[table_name])
        reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.parquet(input_folder.path, recursiveFileLookup=True)

    def stored_tables(self) -> list[StoredTable]:
        """Return the stored tables that the job has opened so far."""
        return [
            value for value in vars(self).values() if isinstance(value, StoredTable)
        ]

    def check_progress(self) -> None:
        """Fail if the checkpoint differs from the one used to populate the tables.

        Tables track applied batches by ID. A new checkpoint resets the IDs, so new rows would be
        skipped as already applied.
        """
        stream_id = json.loads(self.folder.read("progress/metadata"))["id"]
        self.folder.bind(
            "stream.json", {"saved progress": stream_id, "job": type(self).__name__}
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start from the checkpoint, with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.source()
            .writeStream.foreachBatch(self._apply_and_tidy)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.folder.file("progress")).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def replay(self, num_batches: int = REPLAY_BATCHES) -> None:
        """Backfill a new job by landing its historical input tables in several batches.

        Rows are assigned round-robin, so batches are evenly sized and not in time order. The job
        stops after each batch and resumes from its checkpoint.
        """
        if not self.landing.has(_REPLAY_DIR):
            with self.landing.staging() as staging_name:
                staging = self.landing / staging_name
                writers = (
                    partial(self._deal_out, name, staging, num_batches)
                    for name in self.inputs
                )
                with session_setting(
                    staging.spark, _MAX_FILE_WRITERS_KEY, str(num_batches + 1)
                ):
                    run_concurrently(staging.spark, *writers)
                self.landing.rename(staging_name, _REPLAY_DIR)
        for batch_index in range(num_batches):
            for batch_dir in (self.landing / _REPLAY_DIR).glob(
                f"*/batch={batch_index}"
            ):
                self.landing.rename(
                    f"{_REPLAY_DIR}/{batch_dir}", batch_dir.replace("batch=", "replay-")
                )
            self.catch_up()

    @classmethod
    def replayed(
        cls, spark: SparkSession, data_dir: str, settings: Settings, out_dir: str | None
    ) -> Self:
        """Create a job, replay the tables in ``data_dir`` through it, and return it."""
        work_folder = get_work_folder(spark, "stream", out_dir)
        job = cls(
            work_folder / "landing",
            work_folder,
            ParquetTables(spark, data_dir),
            settings,
        )
        job.replay()
        return job

    def _deal_out(self, table_name: str, target: Folder, num_batches: int) -> None:
        df = self.tables[table_name]
        batched_df = df.withColumn("batch", monotonically_increasing_id() % num_batches)
        batched_df.write.partitionBy("batch").parquet(target.file(table_name))
        # Write one empty file for an empty input so that the job still creates its tables.
        if not target.glob(f"{table_name}/batch=*"):
            df.write.parquet(target.file(f"{table_name}/batch=0"))

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        self.check_progress()
        for table in [] if self.keeps_history else self.stored_tables():
            table.discard_superseded()
        with temporary_scratch(self.folder.spark):
            self.apply(batch_df, batch_id)
