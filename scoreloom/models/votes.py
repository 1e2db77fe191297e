"""Linear latent factor model that predicts brand votes from a profile's other votes.

A vote is the brand's mean vote, plus the dot product of the profile and brand factors, plus noise.
The model is a table with one row per brand, fitted by expectation-maximisation (Tipping and Bishop,
1999). Tasks infer their profiles' factors and emit only partial sums per brand, which avoids skew
from popular brands and supports any number of brands.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from scoreloom.functions.arrays import array_sum
from scoreloom.operators.baskets import list_parent_indices
from scoreloom.operators.merge import union_all
from scoreloom.operators.moments import (
    sum_arrays_elementwise,
    sum_batch_matrices,
    sum_rows_by_group,
    to_dense,
    to_lists,
    to_matrix,
)
from scoreloom.operators.ordered import top_n_per_group
from scoreloom.operators.reshape import collect_sparse_cells
from scoreloom.operators.votes import VOTE_KEYS, standing_votes, get_tenant_votes
from scoreloom.runtime import create_local_df, materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.folders import get_work_folder
from scoreloom.sources.stored import store
from scoreloom.sources.tables import ParquetTables, Tables

# Votes whose timestamp is divisible by this are held out for evaluation.
HOLD_OUT_EVERY = 5

_NUM_FACTORS = 8
# L2 regularization strength for the factors, expressed as an equivalent number of voters.
_SHRINKAGE = 50.0
_MIN_NOISE_FRACTION = 0.1

# Initializing from the covariances among the most voted brands saves many EM iterations.
_SEED_BRANDS = 512
_SEED_STEPS = 30

_BRANDS_PER_TILE = 2_000
_PROFILE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class VoteModel:
    """Factor model whose ``brands`` hold each trained brand's ``mean`` vote and ``factors``."""

    brands: DataFrame
    noise: float
    overall_mean: float

    def to_table(self) -> DataFrame:
        """Return the full model as a DataFrame with one row per brand."""
        return self.brands.withColumns(
            {"noise": lit(self.noise), "overall_mean": lit(self.overall_mean)}
        )

    def tastes(self, votes: DataFrame) -> DataFrame:
        """Return each profile's most likely factors (``taste``) and the brands it ``voted`` on."""
        noise = self.noise

        def infer_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                profile_factors = to_lists(_posterior(batch, noise)[0])
                yield batch.select(["profile_id", "voted"]).append_column(
                    "taste", profile_factors
                )

        profile_votes = self._ballots(votes).withColumn("voted", col("votes.brand_id"))
        schema = "profile_id string, voted array<long>, taste array<double>"
        return profile_votes.mapInArrow(infer_factors, schema)

    def improved(self, votes: DataFrame) -> "VoteModel":
        """Return the model after one EM step, regressing each brand's votes on profile factors."""
        noise = self.noise

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                means, covariances = _posterior(batch, noise)
                second_moments = (covariances + _outer_products(means)).reshape(
                    len(means), -1
                )
                flat_votes = batch["votes"].flatten()
                profile_idx = list_parent_indices(batch["votes"])
                ids, brand_idx = np.unique(
                    flat_votes.field("brand_id").to_numpy(), return_inverse=True
                )
                products = (
                    means[profile_idx]
                    * flat_votes.field("deviation").to_numpy()[:, None]
                )
                sums = sum_rows_by_group(
                    brand_idx,
                    np.hstack([products, second_moments[profile_idx]]),
                    len(ids),
                )
                yield pa.record_batch({"brand_id": ids, "sums": to_lists(sums)})

        @arrow_udf("array<double>")
        def solve_factors(sums: pa.Array) -> pa.Array:
            products, second_moments = np.hsplit(to_matrix(sums), [_NUM_FACTORS])
            gram = second_moments.reshape(
                -1, _NUM_FACTORS, _NUM_FACTORS
            ) + noise * _SHRINKAGE * np.eye(_NUM_FACTORS)
            return to_lists(np.linalg.solve(gram, products[..., None])[..., 0])

        partial_sums = self._ballots(votes).mapInArrow(
            compute_partial_sums, "brand_id long, sums array<double>"
        )
        brand_sums = partial_sums.groupBy("brand_id").agg(
            sum_arrays_elementwise("sums").alias("sums")
        )
        brands = self.brands.join(brand_sums, "brand_id").withColumn(
            "factors", solve_factors("sums")
        )
        return VoteModel(materialize(brands.drop("sums")), noise, self.overall_mean)

    def recommend(self, votes: DataFrame, places: int) -> DataFrame:
        """Return the top ``places`` brands by predicted vote that each profile has not voted on.

        Tasks score one tile of brands at a time and emit only its top candidates for final ranking.
        """
        profile_factors = materialize(self.tastes(votes))
        num_tiles = self.brands.count() // _BRANDS_PER_TILE + 1
        tile_id = pmod(xxhash64("brand_id"), lit(num_tiles))
        candidates = union_all(
            [
                profile_factors.mapInArrow(
                    partial(
                        _top_brands_in_tile,
                        self.brands.filter(tile_id == i).toArrow(),
                        places,
                    ),
                    "profile_id string, brand_id long, score double",
                )
                for i in range(num_tiles)
            ]
        )
        ranked = top_n_per_group(
            candidates, ["profile_id"], [desc("score"), "brand_id"], places
        )
        return ranked.select("profile_id", "place", "brand_id", "score")

    def _ballots(self, votes: DataFrame) -> DataFrame:
        vote = struct("brand_id", expr("vote - mean AS deviation"), "factors")
        by_profile = votes.join(self.brands, "brand_id").groupBy("profile_id")
        return by_profile.agg(collect_list(vote).alias("votes"))


def fit_vote_model(train_votes: DataFrame, num_iterations: int = 2) -> VoteModel:
    """Fit the factor model to standing (currently effective) votes."""
    brands = materialize(
        train_votes.groupBy("brand_id").agg(
            avg("vote").alias("mean"), count("*").alias("votes")
        )
    )
    (overall_mean,) = brands.agg(expr("sum(mean * votes) / sum(votes)")).first()
    seed_factors, noise = _initialize_factors(train_votes, brands)
    factors = coalesce("factors", array_repeat(lit(0.0), _NUM_FACTORS)).alias("factors")
    initial_brands = brands.join(seed_factors, "brand_id", "left").select(
        "brand_id", "mean", factors
    )
    model = VoteModel(materialize(initial_brands), noise, overall_mean or 0.0)
    for _ in range(num_iterations):
        model = model.improved(train_votes)
    return model


def split_standing_votes(
    tables: Tables, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split the standing votes on the tenant's brands into training and holdout sets."""
    votes = materialize(standing_votes(get_tenant_votes(tables, settings)))
    is_held_out = col("update_id") % HOLD_OUT_EVERY == 0
    return votes.filter(~is_held_out), votes.filter(is_held_out)


def predict_brand_votes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save the vote model, and return actual and predicted votes for the holdout set."""
    train_votes, holdout_votes = split_standing_votes(
        ParquetTables(spark, data_dir), settings
    )
    model = fit_vote_model(train_votes)
    brands = store(model.to_table(), get_work_folder(spark, "vote-model", out_dir))
    dot_product = array_sum(zip_with("taste", "factors", lambda a, b: a * b))
    predicted = coalesce("mean", lit(model.overall_mean)) + coalesce(
        dot_product, lit(0.0)
    )
    return (
        holdout_votes.join(brands, "brand_id", "left")
        .join(model.tastes(train_votes), "profile_id", "left")
        .select(*VOTE_KEYS, col("vote").alias("actual"), predicted.alias("predicted"))
    )


def recommend_brands(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
    places: int = 10,
) -> DataFrame:
    """Save each profile's top ``places`` recommendations, excluding brands it has voted on."""
    train_votes, _ = split_standing_votes(ParquetTables(spark, data_dir), settings)
    recommendations = fit_vote_model(train_votes).recommend(train_votes, places)
    return store(recommendations, get_work_folder(spark, "recommendations", out_dir))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PROFILE_BATCH_SIZE):
            yield batch.slice(start, _PROFILE_BATCH_SIZE)


def _outer_products(vectors: np.ndarray) -> np.ndarray:
    return vectors[:, :, None] * vectors[:, None, :]


def _posterior(batch: pa.RecordBatch, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior mean and covariance of each profile's factors, given its votes."""
    flat_votes = batch["votes"].flatten()
    profile_idx = list_parent_indices(batch["votes"])
    factors = to_matrix(flat_votes.field("factors"))
    deviations = flat_votes.field("deviation").to_numpy()
    gram_rows = [
        sum_rows_by_group(profile_idx, factors * factor[:, None], len(batch))
        for factor in factors.T
    ]
    inverse = np.linalg.inv(np.stack(gram_rows, axis=1) + noise * np.eye(_NUM_FACTORS))
    rhs = sum_rows_by_group(profile_idx, factors * deviations[:, None], len(batch))
    return (inverse @ rhs[..., None])[..., 0], noise * inverse


def _top_brands_in_tile(
    tile: pa.Table, places: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids = tile["brand_id"].to_numpy()
    means = tile["mean"].to_numpy()
    factors = (
        pc.list_flatten(tile["factors"]).to_numpy().reshape(len(ids), _NUM_FACTORS)
    )
    for batch in _slice_batches(batches):
        scores = means + to_matrix(batch["taste"]) @ factors.T
        voted_idx = (
            pc.index_in(batch["voted"].flatten(), pa.array(ids))
            .fill_null(-1)
            .to_numpy()
        )
        scores[
            list_parent_indices(batch["voted"])[voted_idx >= 0],
            voted_idx[voted_idx >= 0],
        ] = -np.inf
        top_idx = np.argsort(-scores, axis=1)[:, :places]
        profile_idx, ranks = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_idx, axis=1))
        )
        brand_idx = top_idx[profile_idx, ranks]
        columns = [
            batch["profile_id"].take(profile_idx),
            ids[brand_idx],
            scores[profile_idx, brand_idx],
        ]
        yield pa.record_batch(columns, ["profile_id", "brand_id", "score"])


def _initialize_factors(
    train_votes: DataFrame, brands: DataFrame
) -> tuple[DataFrame, float]:
    """Return initial ``factors`` for the most voted brands, and the residual noise variance.

    The factors approximate the covariances between these brands. Each pair is weighted by its
    number of common voters, which limits the effect of spurious correlations in small samples.
    """
    seeds = brands.orderBy(desc("votes"), "brand_id").take(_SEED_BRANDS)
    spark, num_seeds = brands.sparkSession, len(seeds)
    index_rows = [
        (position, seed.brand_id, seed.mean) for position, seed in enumerate(seeds)
    ]
    seed_index = create_local_df(
        spark, index_rows, "position int, brand_id long, mean double"
    )
    profile_votes = (
        train_votes.join(seed_index, "brand_id")
        .withColumn("value", col("vote") - col("mean"))
        .groupBy("profile_id")
        .agg(collect_sparse_cells().alias("cells"))
    )

    def compute_pair_sums(batch: pa.RecordBatch) -> np.ndarray:
        deviations, voted_mask = to_dense(batch["cells"], num_seeds)
        return np.vstack([deviations.T @ deviations, voted_mask.T @ voted_mask])

    sums = sum_batch_matrices(
        profile_votes.select("cells"), compute_pair_sums, (2 * num_seeds, num_seeds)
    )
    products = sums[:num_seeds]
    voter_counts = sums[num_seeds:]
    off_diagonal = 1 - np.eye(num_seeds)
    eigvals, eigvecs = np.linalg.eigh(
        products * off_diagonal / (voter_counts + _SHRINKAGE)
    )
    factors = np.pad(
        eigvecs * np.sqrt(np.maximum(eigvals, 0)), [(0, 0), (_NUM_FACTORS, 0)]
    )
    factors = factors[:, -_NUM_FACTORS:]
    for _ in range(_SEED_STEPS):
        gram = np.tensordot(voter_counts * off_diagonal, _outer_products(factors), 1)
        rhs = (products * off_diagonal @ factors)[..., None]
        solution = np.linalg.solve(gram + _SHRINKAGE * np.eye(_NUM_FACTORS), rhs)[
            ..., 0
        ]
        factors = (factors + solution) / 2

    num_votes = max(np.trace(voter_counts), 1)
    variance = np.trace(products) / num_votes or 1.0
    explained_variance = (
        np.diag(voter_counts) @ np.square(factors).sum(axis=1) / num_votes
    )
    rows = [
        (seed.brand_id, brand_factors) for seed, brand_factors in zip(seeds, factors)
    ]
    noise = float(max(variance - explained_variance, _MIN_NOISE_FRACTION * variance))
    return create_local_df(spark, rows, "brand_id long, factors array<double>"), noise
