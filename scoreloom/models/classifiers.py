"""Logistic regression classifiers that predict a user's label from their other traits."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    lit,
    pmod,
    sha2,
    signum,
    when,
    zip_with,
)

from scoreloom.audiences.users import (
    get_demographic_label,
    get_demographic_memberships,
    get_distinct_user_categories,
)
from scoreloom.operators.filters import distinct_valid_links
from scoreloom.operators.merge import union_all
from scoreloom.operators.votes import standing_votes, get_tenant_votes
from scoreloom.runtime import constant, materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.folders import Folder, get_work_folder
from scoreloom.sources.tables import ParquetTables

NUM_FEATURES = 2**13

# Traits are hashed into this many buckets, which caps the array size for even the most active user.
_TRAIT_VALUES = 2**18
# The N most frequent labels get their own class. The rest, such as misspellings, share one more.
_OWN_CLASSES = 15


def is_held_out(user_id: Column | str = "user_id") -> Column:
    """Return whether a user is in the holdout set: 3 in 16 users, selected by a hash of the id."""
    return sha2(user_id, 256).substr(1, 1).isin("0", "1", "2")


def trait(*cols: Column | str) -> Column:
    """Hash a combination of values into a trait id."""
    return pmod(F.hash(*cols), lit(_TRAIT_VALUES))


@dataclass(frozen=True)
class TraitClassifier:
    """Classifier that predicts the probability of each of ``labels`` from a ``traits`` array.

    Rare labels share the last class, which is named after its most frequent label. ``last_share``
    is that label's fraction of the class. With fewer than two labels there is nothing to train, so
    ``pipeline`` is None.
    """

    labels: Sequence
    last_share: float
    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, users: DataFrame, label_col: str) -> "TraitClassifier":
        """Train on all given users with a non-null label."""
        labelled = users.filter(col(label_col).isNotNull())
        label_frequencies = (
            labelled.groupBy(label_col).count().orderBy(desc("count"), label_col)
        )
        counts = dict(label_frequencies.take(_OWN_CLASSES + 1))
        if len(counts) < 2:
            return cls(list(counts), 1.0, None)
        *top_labels, last_label = counts
        rank = array_position(lit(top_labels), col(label_col))
        examples = labelled.withColumn(
            "label", when(rank > 0, rank - 1).otherwise(len(top_labels))
        )
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
        )
        regression = LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4)
        pipeline = Pipeline(stages=[hashing_tf, regression]).fit(
            examples.select("traits", "label")
        )
        last_class_size = labelled.count() - sum(map(counts.get, top_labels))
        return cls(list(counts), counts[last_label] / last_class_size, pipeline)

    @classmethod
    def load(cls, folder: Folder) -> "TraitClassifier":
        """Load a model from a folder written by ``save``."""
        pipeline = (
            PipelineModel.load(folder.file("pipeline"))
            if folder.has("pipeline")
            else None
        )
        return cls(**json.loads(folder.read("labels.json")), pipeline=pipeline)

    def save(self, folder: Folder) -> None:
        """Save the model, including its feature hashing stage, to a new folder."""
        if self.pipeline:
            self.pipeline.save(folder.file("pipeline"))
        metadata = {"labels": self.labels, "last_share": self.last_share}
        folder.write("labels.json", json.dumps(metadata).encode())

    def with_chances(self, users: DataFrame) -> DataFrame:
        """Add a ``chances`` column with the probability of each label, in ``labels`` order."""
        weights = constant(
            [1.0] * (len(self.labels) - 1) + [self.last_share], "array<double>"
        )
        if self.pipeline is None:
            return users.withColumn("chances", F.slice(weights, 1, len(self.labels)))
        probabilities = zip_with(
            vector_to_array(col("probability")), weights, lambda a, b: a * b
        )
        return self.pipeline.transform(users).select(
            *users.columns, probabilities.alias("chances")
        )


def fit_predict_probabilities(
    users: DataFrame, label_col: str, folder: Folder
) -> tuple[DataFrame, Sequence]:
    """Train on the labelled users who are not ``held_out``, save the model, and score all users.

    ``users`` must have a ``traits`` array. Returns the users with a ``chances`` probability array,
    and the labels in matching order. Both the array and the labels are empty if no training user
    has a label.
    """
    users = materialize(users)
    model = TraitClassifier.fit(users.filter(~col("held_out")), label_col)
    model.save(Folder(folder.spark, folder.next_path("model")))
    return model.with_chances(users), model.labels


def predict_missing_gender(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's gender label from the brands that their profiles like and dislike."""
    tables = ParquetTables(spark, data_dir)
    genders = get_demographic_label(tables["user_demographics"], "gender").toDF(
        "user_id", "actual"
    )
    users = (
        standing_votes(get_tenant_votes(tables, settings))
        .join(distinct_valid_links(tables["foreign_keys"], settings), "profile_id")
        .groupBy(col("foreign_key").alias("user_id"))
        .agg(collect_set(trait("brand_id", signum("vote").cast("int"))).alias("traits"))
        .join(genders, "user_id", "left")
        .withColumn("held_out", is_held_out())
    )
    scored, classes = fit_predict_probabilities(
        users, "actual", get_work_folder(spark, "gender-model", out_dir)
    )
    predicted_idx = array_position("chances", array_max("chances")).cast("int") - 1
    return scored.select(
        "user_id",
        "held_out",
        "actual",
        get(constant(classes, "array<string>"), predicted_idx).alias("predicted"),
        array_max("chances").alias("probability"),
    )


def lookalike_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Score all users by similarity to members of a ``target`` category, by default the largest."""
    tables = ParquetTables(spark, data_dir)
    labels = tables["user_categories"]
    demographics = tables["user_demographics"]
    if target is None:
        category_counts = (
            get_distinct_user_categories(labels).groupBy("category").count()
        )
        largest = category_counts.orderBy(desc("count"), "category").first()
        target = largest.category if largest else None

    is_target = coalesce(col("category") == lit(target), lit(False))
    label_traits = array(
        trait(lit("topic"), "category"), trait(lit("label"), "category", "subcategory")
    )
    user_sources = [
        labels.select("user_id", is_target.alias("is_member")),
        labels.filter(~is_target).select(
            "user_id", explode(label_traits).alias("trait")
        ),
        demographics.select("user_id"),
        get_demographic_memberships(demographics).select(
            "user_id", trait("category", "subcategory").alias("trait")
        ),
    ]
    users = (
        union_all(user_sources)
        .groupBy("user_id")
        .agg(
            bool_or("is_member").alias("is_member"),
            collect_set("trait").alias("traits"),
        )
        .withColumn("held_out", is_held_out())
    )
    scored, classes = fit_predict_probabilities(
        users, "is_member", get_work_folder(spark, "lookalike-model", out_dir)
    )
    score = col("chances")[classes.index(True)] if True in classes else lit(0.0)
    return scored.select(
        "user_id",
        lit(target).cast("string").alias("target_category"),
        "is_member",
        "held_out",
        score.alias("score"),
    )
