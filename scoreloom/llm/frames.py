"""Corpus table readers and DataFrame utilities shared by several operators."""

import os
import pickle
import string
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    min_by,
    octet_length,
    pmod,
    struct,
    to_json,
    translate,
    xxhash64,
)

from scoreloom.runtime import new_scratch_path, session_setting, apply_tuning_defaults
from scoreloom.sources.folders import get_work_folder
from scoreloom.sources.task_files import read_parquet_column

# Whitespace characters used to split words and trim lines.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 256
_BINS_PER_DOUBLING = 8
_DRAWS, _SPARE_ROWS = 1 << 53, 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session tuning defaults and read ``<data_dir>/<name>.parquet``."""
    apply_tuning_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in shared scratch storage so that it survives executor loss.

    Corpora are large, so the output uses zstd and shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def stage_lookup(df: DataFrame) -> DataFrame:
    """Stage the smaller side of a join, and broadcast it if its estimated size is under 64 MB."""
    staged_df = stage(df)
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    (total_bytes,) = staged_df.agg(F.sum(row_bytes)).first()
    return broadcast(staged_df) if (total_bytes or 0) < _BROADCAST_BYTES else staged_df


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code, so executors do not need the package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def broadcast_columns(staged_df: DataFrame) -> Broadcast:
    """Broadcast a bounded numeric table as one array per column, sorted by the first column.

    Only file paths are broadcast, so the rows are never collected to the driver. Each worker reads
    them once from shared scratch storage and caches them like any other broadcast value.
    """
    folder = get_work_folder(staged_df.sparkSession, "columns")
    column_names = staged_df.columns
    staged_df.coalesce(1).write.parquet(folder.path)
    paths = [folder.file(name) for name in folder.glob("part-*")]

    def read_column(name: str) -> np.ndarray:
        return np.concatenate(
            [read_parquet_column(path, name).to_numpy() for path in paths]
        )

    def load_columns() -> list[np.ndarray]:
        order = np.argsort(read_column(column_names[0]))
        return [read_column(name)[order] for name in column_names]

    class LazyColumnLoader:
        def __reduce__(self) -> tuple:
            return load_columns, ()

    return share(staged_df.sparkSession, LazyColumnLoader())


def approx_top_k(staged_df: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest positive weights, without a global sort.

    The cutoff comes from a log-scale histogram, so ties are kept or dropped together.
    """
    weight_bin = floor(log2(weight) * _BINS_PER_DOUBLING)
    histogram = sorted(staged_df.groupBy(weight_bin).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return staged_df.filter(weight_bin >= top_bins[-1] if top_bins else lit(False))


def bounded_sample(df: DataFrame, hash_cols: Sequence[str], limit: int) -> DataFrame:
    """Sample up to ``limit`` rows deterministically, ordered by a hash of ``hash_cols``.

    Only about twice ``limit`` rows are sorted, regardless of the input size.
    """
    uniform = pmod(xxhash64(*hash_cols), lit(_DRAWS)) / _DRAWS
    return (
        df.filter(uniform * df.count() < 2 * limit + _SPARE_ROWS)
        .orderBy(uniform)
        .limit(limit)
    )


def deduplicate_by_id(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key``, ordered by ``order``. Rows with a null key are all kept.

    In the expected case that keys are already unique, only the key column is scanned.
    """
    keyed_df = df.filter(col(key).isNotNull())
    null_key_df = df.filter(col(key).isNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    deduped_df = keyed_df.groupBy(key).agg(
        min_by(struct("*"), struct(*order)).alias("row")
    )
    return deduped_df.select("row.*").unionByName(null_key_df)
