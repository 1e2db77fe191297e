"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the input columns. Handling of nulls, empty text and duplicate rows is documented
by the operator that each stage calls. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, sha2, size, struct

from scoreloom.llm.bpe import Vocabulary, encode_texts
from scoreloom.llm.decontamination import drop_contaminated_docs, find_leaks
from scoreloom.llm.frames import read_table, stage, resolve_tokenizer_path
from scoreloom.llm.jaccard import drop_near_duplicates
from scoreloom.llm.language import (
    count_contexts,
    compute_coverage_thresholds,
    filter_known_languages,
)
from scoreloom.llm.line_dedup import deduplicate_lines
from scoreloom.llm.queries import BYTE_VOCABULARY
from scoreloom.runtime import new_scratch_path, apply_tuning_defaults
from scoreloom.sources.folders import temporary_scratch


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the documents that have a ``lang``, and drop those matching no known language.

    Documents whose text is null or has no letters are dropped. A null ``lang`` gets no special
    treatment when filtering. Each language's coverage threshold is fitted on held-out documents.
    """
    apply_tuning_defaults(spark)
    context_counts = stage(count_contexts(docs))
    return filter_known_languages(
        docs, context_counts, floors=compute_coverage_thresholds(docs, context_counts)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document, keeping every row and recomputing ``n_chars``."""
    deduplicated = deduplicate_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", char_length("text").cast("long"))
    return deduplicated.select(row.alias("row")).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated_docs(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and the SHA-256 of the decoded text."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_VOCABULARY))
    return encode_texts(docs, vocabulary, decode=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared directory and read back. The stage's own scratch
    data is deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = new_scratch_path(spark, stage_name)
        with temporary_scratch(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs
