"""Tests for removing lines seen in earlier documents, using an LSM-style index of line hashes."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex

from scoreloom.llm.line_dedup import LineIndex, deduplicate_lines
from scoreloom.llm.queries import deduplicated_lines
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    run_reference_query,
    documents,
    make_random_text,
)
from tests.support import assert_results_equal, get_physical_plan


def test_job_matches_reference_query(spark, small_dir):
    assert_results_equal(
        deduplicated_lines(spark, small_dir),
        run_reference_query("deduplicated_lines", small_dir),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(make_random_text(i, 4) for i in range(20_000))
    cases = [
        (1, "shared line one\nshared line one\nnine char", None, 3, 0),
        (
            2,
            " \tSHARED line one\r\nnine char\nÉcole normale",
            "nine char\nÉcole normale",
            3,
            1,
        ),
        (3, "école normale\n\nshared line one\n", "école normale\n\n", 4, 1),
        (4, "shared line one", "", 1, 1),
        (4, "shared line one", "", 1, 1),
        (4, "its own line\n\xa0shared line one", None, 2, 0),
        (5, None, None, 1, 0),
        (6, "", None, 1, 0),
        (7, "🙂" * 9 + "\n" + "🙂" * 10, None, 2, 0),
        (8, "🙂" * 9 + "\n" + "🙂" * 10, "🙂" * 9, 2, 1),
        (9, long_text, None, 20_000, 0),
        (10, long_text + "\nthe only new line", "the only new line", 20_001, 20_000),
        (None, "shared line one\nthe only new line", None, 2, 0),
    ]
    result = deduplicate_lines(documents(spark, [case[:2] for case in cases]))
    assert collect_multiset(result) == Counter(
        (
            doc_id,
            text if deduped_text is None else deduped_text,
            *CONFLICTING_COLUMN_NAMES,
            *counts,
        )
        for doc_id, text, deduped_text, *counts in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_incremental_batches_use_compacted_runs_and_are_idempotent(spark, folder):
    def ingest_batch(batch_id: int) -> str:
        text = "\n".join(f"line number {line}" for line in range(batch_id + 1))
        index = LineIndex(folder, fanout=2, buckets=2)
        return (
            deduplicate_lines(documents(spark, [(-batch_id, text)]), index, batches=1)
            .first()
            .text
        )

    for batch_id in (0, 1, 2, 2, 3):
        assert ingest_batch(batch_id) == f"line number {batch_id}"
    index = LineIndex(folder)
    assert [len(level) for level in index.levels] == [1, 0, 1]
    compacted_df = spark.read.parquet(folder.file(index.levels[2][0]))
    assert compacted_df.count() == 3 and len(compacted_df.inputFiles()) <= index.buckets

    # Only the incoming batch is shuffled and sorted; the stored runs need neither.
    batch_df = spark.range(9).select(
        col("id").alias("doc_id"), unhex(F.hex("id")).alias("hash")
    )
    plan = get_physical_plan(index.unseen(batch_df)).split("\n\n")[0]
    assert (plan.count("SortMergeJoin LeftAnti"), plan.count(" Sort (")) == (2, 1)
    assert plan.count("Exchange") == 2
