"""Spark session setup, shared scratch storage and safe data transfer to and from the driver."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance settings tuned for these tables. None of them affects results.
TUNING_CONF = {
    # Split skewed join partitions even when an aggregation on the same key follows. By default
    # Spark skips this to save a shuffle, a poor trade-off with demo profiles and placeholder keys.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hot-key rows compress well, so a skewed partition can have many rows but few bytes.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # One megabyte of scores is about 250,000 rows, so even small inputs benefit from more
    # parallelism, and default-sized partitions would spill during sorts and aggregations.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A Python task holds several working copies of a batch outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Reuse the sort order of sorted bucketed tables to avoid sorting them again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

# Settings that must be set at session creation. The last two reduce planning time for long jobs.
_STARTUP_CONF = {
    "spark.ui.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 2_000,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}

# Maximum number of columns per file or table, since column names are held in driver memory.
MAX_COLUMNS = 50_000

# Scratch data is only read by the job that just wrote it, so it needs no _SUCCESS marker.
_SCRATCH_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_MAX_CONCURRENT_ACTIONS = 8
_scratch_root: ContextVar[str | None] = ContextVar("scratch_root", default=None)


class TooManyRowsError(RuntimeError):
    """Raised when a DataFrame expected to hold small metadata exceeds its row limit."""


def build_session(
    app_name: str = "scoreloom", master: str | None = None, **conf
) -> SparkSession:
    """Get or create a tuned SparkSession. Unspecified settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_CONF | conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_tuning_defaults(spark)
    return spark


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply each ``TUNING_CONF`` setting unless the cluster or the caller has already set it."""
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage, by default under ``spark.checkpoint.dir``."""
    return (
        f"{_scratch_root.get() or get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_under(path: str) -> Iterator[None]:
    """Temporarily override the shared root directory used by ``new_scratch_path``."""
    token = _scratch_root.set(path)
    try:
        yield
    finally:
        _scratch_root.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the result only if it is small enough.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and also return its row count, which only reads Parquet footers."""
    materialized = materialize(df)
    return materialized, materialized.count()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def with_unknown_size(df: DataFrame) -> DataFrame:
    """Drop size statistics so rows that tasks expand are not broadcast on an underestimate."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata, such as column names, raising if there are more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local metadata rows, using Arrow so that Spark knows it is small."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def constant(value: Any, data_type: str) -> Column:
    """Build a constant column from a list or dict, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


@contextmanager
def side_by_side(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits Spark actions to a thread pool, and wait for them on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        inherit_session = inheritable_thread_target(spark)
        yield lambda action: pool.submit(copy_context().run, inherit_session(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with side_by_side(spark) as submit:
        futures = [submit(action) for action in actions]
        return [future.result() for future in futures]


def get_shared_root(spark: SparkSession) -> str:
    """Return scoreloom's path in the checkpoint directory, which must be set outside local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scoreloom-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/scoreloom"
