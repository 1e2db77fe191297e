"""Jobs that run each corpus operator on a directory of tables, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from scoreloom.llm.bpe import Vocabulary, encode_texts
from scoreloom.llm.decontamination import find_leaks, flag_leaks
from scoreloom.llm.embedding_dedup import cluster_by_cosine_similarity
from scoreloom.llm.frames import read_table, resolve_tokenizer_path
from scoreloom.llm.jaccard import cluster_by_jaccard_similarity
from scoreloom.llm.language import count_contexts, identify_language
from scoreloom.llm.line_dedup import deduplicate_lines
from scoreloom.llm.sharding import assign_shards, write_shards
from scoreloom.llm.token_shards import TokenShards
from scoreloom.llm.url_filter import apply_url_rules
from scoreloom.runtime import create_local_df
from scoreloom.sources.folders import get_work_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

# Crawl policy rules as (verdict, host, path) tuples.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    docs = read_table(spark, data_dir, "documents")
    return flag_leaks(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard_similarity(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl policy. Pages that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document and summarize what remains of each document."""
    docs = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "n_lines", "n_dropped", sha2(_text(), 256).alias("kept_sha256")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to searchable shards and summarize the written data."""
    shards = TokenShards.write(
        read_table(spark, data_dir, "documents"),
        get_work_folder(spark, "token-shards", out_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    return shards.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into 24 shards of equal row counts and summarize the written data."""
    sharded_docs = assign_shards(read_table(spark, data_dir, "documents"), shards=24)
    return write_shards(
        sharded_docs, get_work_folder(spark, "shards", out_dir).path
    ).select(
        "doc_id",
        (octet_length(_text()).cast("long") + 8).alias("size"),
        crc32(_text()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def byte_pair_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE, hashing the token ids and decoded text."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.93, keeping one per cluster."""
    return cluster_by_cosine_similarity(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, count_contexts(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _text() -> Column:
    return coalesce("text", lit(""))
