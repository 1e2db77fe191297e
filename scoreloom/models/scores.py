"""Audience segmentation (k-means) and principal component analysis of the current scores.

Features are indexed in a table and rows stay sparse, so any number of features is supported.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from scoreloom.functions.names import TOPIC_PREFIX, depth
from scoreloom.operators.baskets import list_parent_indices
from scoreloom.operators.moments import sum_batch_matrices, to_lists
from scoreloom.operators.ordered import number_rows
from scoreloom.operators.reshape import collect_sparse_cells
from scoreloom.operators.snapshots import get_current_snapshot
from scoreloom.runtime import (
    create_local_df,
    materialize,
    materialize_with_count,
    run_concurrently,
    new_scratch_path,
)
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.folders import get_work_folder
from scoreloom.sources.stored import StoredTable, store
from scoreloom.sources.tables import ParquetTables

_LOADINGS_SCHEMA = "component int, attribute string, variance double, variance_share double, loading double"
_SEGMENTS_SCHEMA = "profile_id string, topic_count bigint, segment int, distance double"

# Number of vectors multiplied per pass over the data, and of such blocks retained in the basis.
_BLOCK_DIRECTIONS, _KEPT_BLOCKS = 64, 6
_TOLERANCE = 1e-9


def index_features(scores: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct ``attribute`` with a zero-based ``position``, and the feature count."""
    indexed, num_features = number_rows(
        scores.select("attribute").distinct(), ["attribute"]
    )
    return (
        materialize(indexed.selectExpr("attribute", "int(row_no - 1) AS position")),
        num_features,
    )


def build_sparse_rows(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Collect each profile's scores into a sparse ``cells`` array, sorted by position."""
    by_profile = scores.join(features, "attribute").groupBy("profile_id")
    return by_profile.agg(sort_array(collect_sparse_cells()).alias("cells"))


def segment_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    num_segments: int = 8,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster profiles by their top-level topic scores, and save each segment's centroid.

    k-means can converge to a poor local optimum, so the lowest-cost run is kept. New profiles can
    be assigned with ``assign_segments``.
    """
    scores = ParquetTables(spark, data_dir)["profile_scores"]
    topics = get_current_snapshot(scores, settings, TOPIC_PREFIX)
    topics = materialize(topics.filter(depth(col("attribute")) == 1))
    features, num_features = index_features(topics)
    if not num_features:
        return create_local_df(spark, [], _SEGMENTS_SCHEMA)
    vectors = _to_ml_vectors(build_sparse_rows(topics, features), num_features)

    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(vectors).withColumnRenamed(
        "prediction", "segment"
    )

    mean = vector_to_array(Summarizer.mean(col("features")))
    centroids = (
        assignments.groupBy("segment")
        .agg(mean.alias("mean"))
        .select("segment", posexplode("mean").alias("position", "mean"))
        .join(features, "position")
        .select("segment", "attribute", "mean")
    )
    centroids = store(centroids, get_work_folder(spark, "segment-means", out_dir))

    # The squared distance is the centroid's squared norm plus a correction for each score present.
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean * mean) AS squares")
    )
    return (
        topics.join(assignments, "profile_id")
        .join(centroids, ["segment", "attribute"])
        .groupBy("profile_id", "segment")
        .agg(
            count("*").alias("topic_count"),
            expr("sum(value * (value - 2 * mean)) AS change"),
        )
        .join(materialize(squared_norms), "segment")
        .withColumn("distance", expr("greatest(squares + change, 0)"))
        .select("profile_id", "topic_count", "segment", "distance")
    )


def assign_segments(current_scores: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each profile to the ``segment`` with the nearest stored centroid.

    In the squared distance, only the centroid's squared norm and its dot product with the profile's
    scores vary between segments, so missing scores need no rows.
    """
    squared_norms = materialize(
        centroids.groupBy("segment").agg(expr("sum(mean * mean) AS squares"))
    )
    return (
        current_scores.join(centroids, "attribute")
        .groupBy("profile_id", "segment")
        .agg(F.sum(col("value") * col("mean")).alias("products"))
        .join(squared_norms, "segment")
        .groupBy("profile_id")
        .agg(min_by("segment", expr("squares - 2 * products")).alias("segment"))
    )


def gram_product(sparse_rows: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix of sparse rows by ``vectors`` in one pass, without forming it."""

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        cells = batch["cells"].flatten()
        row_idx = list_parent_indices(batch["cells"])
        col_idx = cells.field("position").to_numpy()
        values = cells.field("value").to_numpy()
        projections = (
            np.bincount(row_idx, values * vector[col_idx]) for vector in vectors.T
        )
        columns = [
            np.bincount(col_idx, values * proj[row_idx], len(vectors))
            for proj in projections
        ]
        return np.stack(columns, axis=1)

    return sum_batch_matrices(
        sparse_rows.select("cells"), multiply_batch, vectors.shape
    )


def leading_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenpairs of a symmetric matrix by block Krylov iteration.

    The matrix is accessed only through ``matmul``, and memory use is linear in ``dim``.
    """
    block_size = min(max(_BLOCK_DIRECTIONS, 2 * k), dim)
    next_block = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, block_size))).Q
    basis = products = np.empty((dim, 0))
    while next_block.size:
        basis = np.hstack([basis, next_block])
        products = np.hstack([products, matmul(next_block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1]
        eigvecs = eigvecs[:, ::-1][:, : block_size * _KEPT_BLOCKS]
        basis = basis @ eigvecs
        products = products @ eigvecs
        residuals = products[:, :block_size] - basis @ (
            basis.T @ products[:, :block_size]
        )
        if np.abs(residuals[:, :k]).max() <= _TOLERANCE * max(eigvals[0], 1e-3):
            break
        next_block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
    return np.maximum(eigvals[:k], 0), basis[:, :k]


def score_components(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    num_components: int = 5,
) -> DataFrame:
    """Return PCA loadings for the scores in ``extract_columns``, and save profile coordinates."""
    tables = ParquetTables(spark, data_dir)
    selected_attributes = tables["extract_columns"].selectExpr(
        "column_name AS attribute"
    )
    current_scores = get_current_snapshot(tables["profile_scores"], settings)
    scores = materialize(
        current_scores.join(selected_attributes, "attribute", "left_semi")
    )
    features, num_features = index_features(scores)
    sparse_rows, num_rows = materialize_with_count(build_sparse_rows(scores, features))
    if num_rows < 2:
        return create_local_df(spark, [], _LOADINGS_SCHEMA)

    sums = scores.join(features, "attribute").groupBy("position")
    sums = (
        sums.agg(F.sum("value"), expr("sum(value * value)"))
        .toArrow()
        .sort_by("position")
    )
    mean = sums[1].to_numpy() / num_rows
    total_variance = float(sums[2].to_numpy().sum() - num_rows * mean @ mean) / (
        num_rows - 1
    )

    def multiply_covariance(vectors: np.ndarray) -> np.ndarray:
        mean_correction = num_rows * np.outer(mean, mean @ vectors)
        return (gram_product(sparse_rows, vectors) - mean_correction) / (num_rows - 1)

    variances, axes = leading_eigenvectors(
        multiply_covariance, num_features, num_components
    )
    loadings_table = pa.table(
        {"position": np.arange(num_features), "loadings": to_lists(axes)}
    )
    loadings = materialize(
        features.join(spark.createDataFrame(loadings_table), "position")
    )
    coordinates = (
        (F.sum(col("value") * col("loadings")[i]) - projected_mean).alias(
            f"component_{i + 1}"
        )
        for i, projected_mean in enumerate((mean @ axes).tolist())
    )
    table = StoredTable(get_work_folder(spark, "score-coordinates", out_dir))
    table.overwrite(
        scores.join(loadings, "attribute").groupBy("profile_id").agg(*coordinates)
    )

    variance = get(lit(variances.tolist()), "no")
    return loadings.select(
        "attribute", posexplode("loadings").alias("no", "loading")
    ).select(
        (col("no") + 1).alias("component"),
        "attribute",
        variance.alias("variance"),
        try_divide(variance, lit(max(total_variance, 0.0))).alias("variance_share"),
        "loading",
    )


def _to_ml_vectors(sparse_rows: DataFrame, num_features: int) -> DataFrame:
    """Convert sparse rows to MLlib ``features`` by a Parquet round trip in VectorUDT's layout."""
    spark = sparse_rows.sparkSession
    path = new_scratch_path(sparse_rows.sparkSession, "vectors")
    vector = struct(lit(0), lit(num_features), "cells.position", "cells.value")
    storage_type = (
        "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    )
    sparse_rows.select(
        "profile_id", vector.cast(storage_type).alias("features")
    ).write.parquet(path)
    schema = StructType().add("profile_id", "string").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)
